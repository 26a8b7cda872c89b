"""Vehicle maintenance frequency and cost reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.money import cast_to_total, to_cents, total
from waybill.functions.nulls import all_not_null, coalesce_zero
from waybill.plans.measures import (
    delivered,
    aggregate_vehicle_downtime,
    aggregate_vehicle_spending,
    with_distance,
)
from waybill.schema import MAINTENANCE, ROUTES, SHIPMENTS, VEHICLES
from waybill.sources.inputs import Source, read_table, read_tables
from waybill.sources.stores import Stores


def vehicle_downtime(spark: SparkSession, source: Source) -> DataFrame:
    """Return the downtime of each serviced vehicle, counted as the number of days with maintenance."""
    return aggregate_vehicle_downtime(read_table(spark, source, MAINTENANCE))


def maintenance_count_by_plate(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Count maintenance bills per plate, highest first, joining across the two stores.

    Vehicles that share a plate are counted together.
    """
    stores = stores or Stores.trial(spark, data_dir)
    return (
        aggregate_vehicle_spending(stores.read(MAINTENANCE))
        .join(stores.read(VEHICLES).select("vehicle_id", "plate_no"), "vehicle_id")
        .groupBy("plate_no")
        .agg(F.sum("bills").alias("maintenance_count"))
        .orderBy(F.desc("maintenance_count"), F.asc_nulls_last("plate_no"))
    )


def most_maintained_vehicle(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Return the plate with the most maintenance bills. Ties are broken by lowest plate."""
    return maintenance_count_by_plate(spark, data_dir, stores).limit(1)


def top_avg_maintenance_cost(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the `top` vehicles by average maintenance cost. Ties are broken by lowest id."""
    # Use a single division of two exact integers, so that equal averages produce identical doubles.
    average = F.sum(to_cents(F.col("cost"))) / (F.count("*") * 100)
    return (
        read_table(spark, source, MAINTENANCE)
        .filter(F.col("vehicle_id").isNotNull() & F.col("cost").isNotNull())
        .groupBy("vehicle_id")
        .agg(average.alias("avg_cost"))
        .orderBy(F.desc("avg_cost"), "vehicle_id")
        .limit(top)
    )


def model_cost_per_km(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vehicle model's downtime and maintenance cost per delivered kilometre."""
    vehicles, maintenance, shipments, routes = read_tables(
        spark, source, VEHICLES, MAINTENANCE, SHIPMENTS, ROUTES
    )
    maintenance_totals = maintenance.groupBy("vehicle_id").agg(
        total("cost").alias("cost"),
        F.count_distinct(F.to_date("maintenance_date")).alias("days"),
    )
    distances = (
        with_distance(delivered(shipments), routes)
        .groupBy("vehicle_id")
        .agg(total("distance_km").alias("km"))
    )
    cost_per_km = F.try_divide(
        F.col("total_maintenance_cost").cast("double"),
        F.col("delivered_km").cast("double"),
    )
    return (
        vehicles.join(maintenance_totals, "vehicle_id", "left")
        .join(distances, "vehicle_id", "left")
        .groupBy("model")
        .agg(
            F.count("*").alias("vehicle_count"),
            total("cost").alias("total_maintenance_cost"),
            coalesce_zero(F.sum("days")).alias("downtime_days"),
            total("km").alias("delivered_km"),
        )
        .withColumn("cost_per_km", cost_per_km)
    )


def distance_between_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days, deliveries and kilometres between each vehicle's consecutive maintenance visits.

    A delivery that ends on the day of a visit counts towards the next one. Visits and deliveries
    are aggregated to one row per vehicle and day, so window partitions are bounded by the number
    of days and no range join is needed.
    """
    maintenance, shipments, routes = read_tables(
        spark, source, MAINTENANCE, SHIPMENTS, ROUTES
    )
    visits = maintenance.select(
        "vehicle_id",
        F.to_date("maintenance_date").alias("day"),
        F.lit(True).alias("visit"),
    )
    deliveries = with_distance(delivered(shipments), routes).select(
        "vehicle_id",
        F.to_date("end_date").alias("day"),
        F.lit(False).alias("visit"),
        "distance_km",
    )
    daily = (
        visits.unionByName(deliveries, allowMissingColumns=True)
        .filter(all_not_null("vehicle_id", "day"))
        .groupBy("vehicle_id", "day")
        .agg(
            F.max("visit").alias("visit"),
            F.count_if(~F.col("visit")).alias("jobs"),
            total("distance_km").alias("km"),
        )
    )
    by_day = Window.partitionBy("vehicle_id").orderBy("day")
    preceding_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = daily.withColumns(
        {
            name: coalesce_zero(F.sum(name).over(preceding_days))
            for name in ("jobs", "km")
        }
    )
    return cumulative.filter(F.col("visit")).select(
        "vehicle_id",
        F.col("day").alias("service_day"),
        F.datediff("day", F.lag("day").over(by_day)).alias("days_since_previous"),
        (F.col("jobs") - F.lag("jobs", default=0).over(by_day)).alias("deliveries"),
        cast_to_total(F.col("km") - F.lag("km", default=0).over(by_day)).alias(
            "delivered_km"
        ),
    )
