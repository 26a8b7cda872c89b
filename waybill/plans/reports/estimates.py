"""Approximate reports with a small, bounded error, computed from fixed-size sketches merged across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import MICROS_PER_SECOND, month_start
from waybill.functions.nulls import all_not_null
from waybill.operators.joins import prepare_for_skew_join
from waybill.plans.measures import delivered, transit_time_micros, trips
from waybill.schema import (
    DEPARTED_STATUSES,
    MAINTENANCE,
    MONEY,
    ROUTES,
    SHIPMENTS,
    VEHICLES,
)
from waybill.session import get_shuffle_partitions
from waybill.sources.inputs import Source, read_table, read_tables

# 2**14 registers give a standard error of 0.8% on a distinct count.
_DISTINCT_PRECISION = 14
# A percentile's rank error is at most the group's size divided by the accuracy.
_TRANSIT_ACCURACY = 500
_COST_ACCURACY = 2_000
# The count error of a frequent id is less than 2 / _MAX_TRACKED_IDS of all rows.
_MAX_TRACKED_IDS = 3_000

_TRANSIT_PERCENTILES = (50, 90, 99)
_RESOURCES = ("vehicle", "driver", "route")


def approx_active_fleet(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct active vehicles and drivers per month and route type."""
    shipments, routes = read_tables(spark, source, SHIPMENTS, ROUTES)
    return (
        shipments.filter(
            F.col("status").isin(*DEPARTED_STATUSES) & F.col("start_date").isNotNull()
        )
        .join(routes, "route_id")
        .groupBy(
            month_start("start_date").alias("month_start"),
            F.col("type").alias("route_type"),
        )
        .agg(
            F.count("*").alias("total_shipments"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("vehicle_id", _DISTINCT_PRECISION)
            ).alias("approx_vehicles"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("driver_id", _DISTINCT_PRECISION)
            ).alias("approx_drivers"),
        )
    )


def approx_transit_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each route's transit time, in whole seconds."""
    seconds = F.call_function("div", transit_time_micros(), F.lit(MICROS_PER_SECOND))
    fractions = [percent / 100 for percent in _TRANSIT_PERCENTILES]
    percentiles = F.percentile_approx("seconds", fractions, _TRANSIT_ACCURACY)
    return (
        trips(delivered(read_table(spark, source, SHIPMENTS)))
        .filter(all_not_null("route_id"))
        .withColumn("seconds", seconds)
        .groupBy("route_id")
        .agg(
            F.count("*").alias("deliveries"),
            *(
                percentiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(_TRANSIT_PERCENTILES)
            ),
        )
    )


def approx_busiest_resources(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Return the vehicles, drivers and routes that account for at least `share` of all shipments.

    There are no false negatives, but ids just below the threshold may be included. Shipments are read
    once and only frequent-item sketches are shuffled. They are merged in two stages so that no task
    has to merge a sketch from every file.
    """
    adjusted_share = share - 2 / _MAX_TRACKED_IDS
    if adjusted_share < 2 / _MAX_TRACKED_IDS:
        raise ValueError(
            f"The sketch cannot tell shares below {4 / _MAX_TRACKED_IDS:.2%} apart"
        )
    max_items = F.lit(_MAX_TRACKED_IDS)
    resource_ids = read_table(spark, source, SHIPMENTS).select(
        *(F.col(f"{name}_id").alias(name) for name in _RESOURCES)
    )
    sketches = (
        resource_ids.unpivot([], list(_RESOURCES), "resource", "id")
        .withColumn("part", F.spark_partition_id() % get_shuffle_partitions(spark))
        .groupBy("resource", "part")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", F.col("id"), max_items).alias(
                "ids"
            ),
        )
        .groupBy("resource")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_combine", F.col("ids"), max_items).alias(
                "ids"
            ),
        )
    )
    return (
        sketches.select(
            "resource",
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("ids"), max_items)),
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("rows") * adjusted_share)
        )
        .select(
            "resource",
            F.col("item").alias("resource_id"),
            F.col("count").alias("approx_shipments"),
        )
    )


def approx_costly_bills(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Return the approximate top `share` of each vehicle type's bills by cost, for review, with the cutoff used."""
    maintenance, vehicles = read_tables(spark, source, MAINTENANCE, VEHICLES)
    # Wrap the type in a struct to make the join to its cutoff null-safe.
    bills = (
        maintenance.filter(F.col("cost") >= 0)
        .join(vehicles, "vehicle_id")
        .select("maintenance_id", "vehicle_id", F.struct("type").alias("peers"), "cost")
    )
    cutoffs = bills.groupBy("peers").agg(
        F.percentile_approx("cost", 1 - share, _COST_ACCURACY)
        .cast(MONEY)
        .alias("cutoff")
    )
    return (
        bills.join(prepare_for_skew_join(cutoffs), "peers")
        .filter(F.col("cost") >= F.col("cutoff"))
        .select(
            "maintenance_id",
            "vehicle_id",
            F.col("peers.type").alias("vehicle_type"),
            "cost",
            "cutoff",
        )
    )
