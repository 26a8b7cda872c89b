"""Tests that prefiltering by batch keys keeps every match and drops most other rows before the shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_formatted_plan, collect_sorted_rows, configure_small_files
from waybill.operators.membership import (
    build_bloom_filter,
    prefilter_if_large,
    semi_join_batch,
    prefilter_by_keys,
)
from waybill.plans.workshop.changes import cross_store_foreign_key
from waybill.session import materialize

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("key_type", ["long", "int", "string"])
def test_prefilter_keeps_all_matches_with_false_positive_rate_below_two_percent(
    spark, key_type
):
    table_df = materialize(spark.range(200_000).select(F.col("id").cast(key_type)))
    batch_df = spark.range(0, 200_000, 100).union(
        spark.sql("SELECT * FROM VALUES (NULL), (100), (1099511627776)")
    )
    filtered_df = prefilter_by_keys(table_df, batch_df, "id")
    assert filtered_df.filter(F.col("id").cast("long") % 100 == 0).count() == 2_000
    assert filtered_df.count() < 2_000 + 198_000 / 50


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(-5_000, 5_000)
    assert df.filter(build_bloom_filter(df, "id", expected_keys=3)).count() == 10_000


def test_empty_batch_matches_nothing_and_small_table_skips_prefilter(spark):
    table_df = materialize(spark.range(100))
    assert (
        prefilter_by_keys(table_df, table_df.limit(0), "id").isEmpty()
        and prefilter_if_large(table_df, table_df.limit(0), "id") is table_df
    )
    configure_small_files(spark)
    assert collect_sorted_rows(
        semi_join_batch(
            spark.sql("SELECT explode(array(7, 7, NULL, 999)) AS id"), table_df, "id"
        )
    ) == [(7,)]


def test_cross_store_foreign_key_prefilters_vehicles_before_shuffle(spark, sample_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_formatted_plan(cross_store_foreign_key(spark, sample_dir))
    plan_nodes = re.split(r"\n\n(?=\(\d+\) )", plan)
    scan_node, filter_node, shuffle_node = next(
        plan_nodes[i : i + 3]
        for i, node in enumerate(plan_nodes)
        if "vehicles.parquet" in node
    )
    assert (
        "GreaterThanOrEqual(vehicle_id" in scan_node
        and "ReadSchema: struct<vehicle_id:bigint>" in scan_node
    )
    assert (
        ") Filter" in filter_node
        and "xxhash64(vehicle_id" in filter_node
        and ") Exchange" in shuffle_node
    )
