"""Dispatch queries on shipments, schedules and routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import add_days
from waybill.functions.nulls import all_not_null
from waybill.operators.checksums import CHECKSUM_MODULUS
from waybill.plans.measures import delivered
from waybill.schema import (
    OPEN_STATUSES,
    PAYMENTS,
    PLANNED_TRIP_DAYS,
    ROUTES,
    SHIPMENTS,
    VEHICLES,
)
from waybill.sources.inputs import Source, read_table, read_tables


def open_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments that are pending or in transit."""
    return read_table(spark, source, SHIPMENTS).filter(
        F.col("status").isin(*OPEN_STATUSES)
    )


def unfinished_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments with a start date but no end date, regardless of status."""
    return read_table(spark, source, SHIPMENTS).filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNull()
    )


def departure_board(spark: SparkSession, source: Source) -> DataFrame:
    """Return all shipments ordered by start date, with nulls last."""
    return read_table(spark, source, SHIPMENTS).orderBy(
        F.asc_nulls_last("start_date"), "shipment_id"
    )


def planned_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the planned arrival time of each shipment."""
    due_at = add_days(F.col("start_date"), PLANNED_TRIP_DAYS)
    return read_table(spark, source, SHIPMENTS).select(
        "shipment_id", "start_date", due_at.alias("due_at")
    )


def late_delivery_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery with a `late_flag` of 1 if it took longer than planned, or 0 if on time or unknown."""
    is_late = F.col("end_date") > add_days(F.col("start_date"), PLANNED_TRIP_DAYS)
    deliveries = delivered(read_table(spark, source, SHIPMENTS))
    return deliveries.select(
        "shipment_id", F.when(is_late, 1).otherwise(0).alias("late_flag")
    )


def route_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Format a consignment note label for each route with non-null locations and distance."""
    label_columns = ["start_location", "end_location", "distance_km"]
    routes = read_table(spark, source, ROUTES).filter(all_not_null(*label_columns))
    return routes.select(
        "route_id", F.format_string("%s to %s (%s km)", *label_columns).alias("label")
    )


def average_route_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average distance per route type, as a decimal with scale 6."""
    routes = read_table(spark, source, ROUTES)
    return routes.groupBy(F.col("type").alias("route_type")).agg(
        F.avg("distance_km").alias("avg_distance_km")
    )


def working_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct departure dates per `driver_id`."""
    day_count = F.count_distinct(F.to_date("start_date"))
    return (
        read_table(spark, source, SHIPMENTS)
        .groupBy("driver_id")
        .agg(day_count.alias("working_days"))
    )


def shipment_key_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count shipments by ID modulo `CHECKSUM_MODULUS`, to narrow down a checksum mismatch."""
    remainder = (F.col("shipment_id") % CHECKSUM_MODULUS).alias("remainder")
    return (
        read_table(spark, source, SHIPMENTS)
        .groupBy(remainder)
        .agg(F.count("*").alias("row_count"))
    )


def vehicle_work_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return every vehicle with its shipments and their payments, including idle vehicles and unpaid shipments."""
    vehicles, shipments, payments = read_tables(
        spark, source, VEHICLES, SHIPMENTS, PAYMENTS
    )
    vehicle_shipments = shipments.join(
        vehicles.select("vehicle_id", "plate_no"), "vehicle_id"
    )
    # Spark cannot split a skewed key on the nullable side of an outer join, so idle vehicles are unioned in separately.
    idle_vehicles = vehicles.join(
        shipments.select("vehicle_id").distinct(), "vehicle_id", "left_anti"
    )
    # A shipment should have one payment, so finding the distinct paid IDs first would hash about as many keys as payments.
    report = vehicle_shipments.join(payments, "shipment_id", "left").unionByName(
        idle_vehicles, True
    )
    return report.select(
        "vehicle_id", "plate_no", "shipment_id", "payment_id", "amount"
    )
