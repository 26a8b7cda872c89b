"""Tests that inserts, updates and deletes follow database semantics for nulls, defaults and rounding."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from waybill.functions.money import increase_by_rate
from waybill.operators.mutations import (
    conform_to_schema,
    delete_where,
    update_where,
    upsert,
)
from waybill.plans.workshop.totals import close_audit_rows
from waybill.schema import VEHICLE_AUDIT

pytestmark = pytest.mark.concurrent

NOON = datetime(2025, 11, 1, 12)


def test_missing_column_gets_default_and_explicit_null_is_preserved(spark):
    missing_column_df = spark.sql("SELECT 7 AS key_col")
    explicit_null_df = missing_column_df.withColumn("changed_at", F.lit(None))
    assert conform_to_schema(
        missing_column_df, VEHICLE_AUDIT.fields, NOON
    ).collect() == [("7", None, None, NOON)]
    assert conform_to_schema(
        explicit_null_df, VEHICLE_AUDIT.fields, NOON
    ).collect() == [("7", None, None, None)]
    assert (
        conform_to_schema(missing_column_df, VEHICLE_AUDIT.fields).first().changed_at
        is not None
    )


def test_update_uses_original_values_and_null_condition_matches_nothing(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 2), (NULL, 3), (-1, 4) AS t (a, b)")
    swapped_df = update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})
    assert collect_sorted_rows(swapped_df) == [(None, 3), (-1, 4), (2, 1)]
    assert collect_sorted_rows(delete_where(df, F.col("a") > 0)) == [(None, 3), (-1, 4)]


def test_upsert_replaces_row_with_null_key(spark):
    target_df = spark.sql("SELECT * FROM VALUES (NULL, 1), ('van', 2) AS t (kind, n)")
    source_df = spark.sql("SELECT * FROM VALUES (NULL, 3), ('truck', 4) AS t (kind, n)")
    assert collect_sorted_rows(upsert(target_df, source_df, ["kind"])) == [
        (None, 3),
        ("truck", 4),
        ("van", 2),
    ]


def test_increase_by_rate_rounds_half_away_from_zero(spark):
    amounts_df = spark.sql("SELECT explode(array(0.15, -0.15, 0.14)) AS amount")
    increased_df = amounts_df.select(
        increase_by_rate(F.col("amount"), Decimal("0.1")).cast("string")
    )
    assert increased_df.collect() == [("0.17",), ("-0.17",), ("0.15",)]


def test_close_audit_rows_fills_only_open_rows_of_known_vehicles(spark):
    audit_df = spark.sql(
        "SELECT * FROM VALUES ('1', 5), ('1', NULL), ('2', NULL), ('x', NULL) AS t (key_col, aft_total)"
    )
    vehicles_df = spark.sql("SELECT 1L AS vehicle_id, 9 AS total_maintenance_cost")
    closed_df = close_audit_rows(
        conform_to_schema(audit_df, VEHICLE_AUDIT.fields, NOON), vehicles_df
    )
    assert collect_sorted_rows(closed_df, "key_col", "aft_total") == [
        ("1", 5),
        ("1", 9),
        ("2", None),
        ("x", None),
    ]
