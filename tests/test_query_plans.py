"""Tests for query plan properties that determine scalability: pruning, predicate pushdown and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_plans_scalable,
    get_formatted_plan,
    plans_written,
    collect_sorted_rows,
)
from waybill.operators.joins import prepare_for_skew_join
from waybill.plans.distribution.fragments import (
    build_status_filter,
    shipment_fragmentation,
)
from waybill.plans.distribution.updates import remote_overdue_shipments
from waybill.plans.lookups.dispatch import vehicle_work_sheet
from waybill.plans.quality.checks import check_range
from waybill.plans.reports.crews import top_driver, top_drivers_per_route
from waybill.plans.reports.finance import vehicle_balance
from waybill.plans.reports.routes import shipments_per_route
from waybill.session import materialize
from waybill.sources.bucketed import create_bucketed_source

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize(
    "step",
    [
        lambda df: df.mapInArrow(lambda batches: batches, "id long"),
        lambda df: df.crossJoin(df.toDF("other")),
    ],
)
def test_plan_check_detects_unscalable_step_hidden_by_materialization(spark, step):
    with plans_written(spark) as plans:
        result_df = materialize(step(spark.range(3)))
    assert_plans_scalable([get_formatted_plan(result_df)])
    with pytest.raises(AssertionError):
        assert_plans_scalable(plans)


def test_shipments_per_route_reads_one_column_and_shuffles_once(spark, sample_dir):
    plan = get_formatted_plan(shipments_per_route(spark, sample_dir))
    assert "ReadSchema: struct<route_id:bigint>" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_vehicle_balance_prunes_description_column(spark, sample_dir):
    assert "description" not in get_formatted_plan(vehicle_balance(spark, sample_dir))


def test_work_sheet_scans_payments_once_without_grouping_by_shipment(spark, sample_dir):
    plan = get_formatted_plan(vehicle_work_sheet(spark, sample_dir))
    assert (
        len(
            re.findall(
                r"ReadSchema: struct<(payment_id:bigint,)?shipment_id:bigint(,amount.*)?>",
                plan,
            )
        )
        == 1
    )
    assert not re.search(r"Keys \[1\]: \[shipment_id", plan)


def test_top_driver_pushes_down_filter_and_avoids_global_sort(spark, sample_dir):
    plan = get_formatted_plan(top_driver(spark, sample_dir))
    assert "EqualTo(status,Delivered)" in plan and "TakeOrderedAndProject" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_formatted_plan(top_drivers_per_route(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [(check_range, "LessThan(cost"), (remote_overdue_shipments, "IsNull(end_date)")],
)
def test_row_filters_are_pushed_down_without_shuffle(spark, sample_dir, job, pushed):
    plan = get_formatted_plan(job(spark, sample_dir))
    assert pushed in plan and "Exchange" not in plan


def test_status_filter_prunes_scan_to_one_fragment(spark, awkward_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    shipment_fragmentation(spark, awkward_dir)
    plan = get_formatted_plan(
        spark.table("shipment_all").filter(build_status_filter("Delivered"))
    )
    assert "/shipment_b/" in plan and "/shipment_a/" not in plan
    sql_plan = get_formatted_plan(
        spark.sql("SELECT * FROM shipment_all WHERE status = 'Delivered'")
    )
    (scan,) = re.findall("Location: .*", sql_plan)
    assert "/shipment_b/" in scan and scan.endswith("=Delivered]")


def test_bucketed_tables_join_without_shuffle(spark, sample_dir, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unbucketed_df = vehicle_balance(spark, sample_dir)
    bucketed_df = vehicle_balance(
        spark, create_bucketed_source(spark, sample_dir, "november", str(tmp_path), 4)
    )
    assert "hashpartitioning(shipment_id" in get_formatted_plan(unbucketed_df)
    assert "hashpartitioning(shipment_id" not in get_formatted_plan(bucketed_df)
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(unbucketed_df)


def test_skewed_key_is_split_when_joining_rows_to_their_own_aggregate(spark):
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        spark.conf.set(f"spark.sql.{setting}", value)
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 999)
    df = spark.range(60_000, numPartitions=8).withColumn("key", join_key)
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key", "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_formatted_plan(joined_df)
