"""Shipment volume and yield reports per route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import MICROS_PER_HOUR
from waybill.functions.money import cast_to_total
from waybill.functions.nulls import all_not_null, coalesce_zero
from waybill.operators.ordered import OrderedGroups, sum_before, sum_of_group
from waybill.plans.measures import (
    delivered,
    aggregate_income_by,
    transit_time_micros,
    trips,
)
from waybill.schema import PAYMENTS, ROUTES, SHIPMENTS
from waybill.sources.inputs import Source, read_table, read_tables


def shipments_per_route(spark: SparkSession, source: Source) -> DataFrame:
    """Count the shipments on each route that has any, including routes missing from the routes table."""
    return (
        read_table(spark, source, SHIPMENTS)
        .groupBy("route_id")
        .agg(F.count("*").alias("total_shipments"))
    )


def _median_transit_hours(deliveries: DataFrame) -> DataFrame:
    """Compute each route's exact median transit time by rank, so that no task has to hold all of a route's rows."""
    durations = (
        trips(deliveries)
        .filter(all_not_null("route_id"))
        .withColumn("micros", transit_time_micros())
    )
    ranked = OrderedGroups.of(
        durations, ["route_id"], ["micros", "shipment_id"]
    ).running(
        durations, {"faster": sum_before(F.lit(1)), "timed": sum_of_group(F.lit(1))}
    )
    slower_count = F.col("timed") - 1 - F.col("faster")
    median_rows = ranked.filter(F.abs(F.col("faster") - slower_count) <= 1)
    return median_rows.groupBy("route_id").agg(
        (F.avg("micros") / MICROS_PER_HOUR).alias("median_hours")
    )


def route_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Return every route's revenue per kilometre driven and median transit time, over its delivered shipments."""
    routes, shipments, payments = read_tables(
        spark, source, ROUTES, SHIPMENTS, PAYMENTS
    )
    deliveries = delivered(shipments)
    delivery_counts = deliveries.groupBy("route_id").agg(
        F.count("*").alias("deliveries")
    )
    km_driven = F.col("deliveries") * F.col("distance_km")
    return (
        routes.join(delivery_counts, "route_id", "left")
        .join(aggregate_income_by("route_id", deliveries, payments), "route_id", "left")
        .join(_median_transit_hours(deliveries), "route_id", "left")
        .select(
            "route_id",
            coalesce_zero("deliveries").alias("delivered"),
            cast_to_total("income").alias("revenue"),
            F.when(
                km_driven > 0,
                coalesce_zero("income").cast("double") / km_driven.cast("double"),
            ).alias("revenue_per_km"),
            "median_hours",
        )
    )
