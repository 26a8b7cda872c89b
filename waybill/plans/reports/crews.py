"""Driver rankings by number of completed shipments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.money import cast_to_total
from waybill.functions.nulls import coalesce_zero
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.ordered import OrderedGroups, sum_before
from waybill.plans.measures import delivered, aggregate_income_by, with_distance
from waybill.schema import (
    CANCELLED_STATUSES,
    DELIVERED,
    DRIVERS,
    PAYMENTS,
    ROUTES,
    SHIPMENTS,
)
from waybill.session import materialize
from waybill.sources.inputs import Source, read_tables

COMPLETED_COLUMN = "total_completed_shipments"


def get_top_drivers(
    drivers: DataFrame, shipments: DataFrame, top: int = 1
) -> DataFrame:
    """Return the `top` drivers in `drivers` by delivered shipments. Ties are broken by lowest id."""
    completed = (
        delivered(shipments)
        .groupBy("driver_id")
        .agg(F.count("*").alias(COMPLETED_COLUMN))
    )
    with_names = drivers.select("driver_id", "full_name").join(completed, "driver_id")
    return with_names.orderBy(F.desc(COMPLETED_COLUMN), "driver_id").limit(top)


def top_driver(spark: SparkSession, source: Source, top: int = 1) -> DataFrame:
    """Return the `top` drivers by completed shipments."""
    return get_top_drivers(*read_tables(spark, source, DRIVERS, SHIPMENTS), top)


def top_drivers_per_route(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Return the drivers with the most completed shipments on each route, ranked from 1 to `top`."""
    shipments, drivers, routes = read_tables(spark, source, SHIPMENTS, DRIVERS, ROUTES)
    rank_window = Window.partitionBy("route_id").orderBy(
        F.desc(COMPLETED_COLUMN), "driver_id"
    )
    # Spark also applies the rank limit before the shuffle, so a high-volume route does not skew a task.
    return (
        delivered(shipments)
        .groupBy("route_id", "driver_id")
        .agg(F.count("*").alias(COMPLETED_COLUMN))
        .join(routes, "route_id", "left_semi")
        .join(drivers, "driver_id")
        .select(
            "route_id",
            F.row_number().over(rank_window).alias("place"),
            "driver_id",
            "full_name",
            COMPLETED_COLUMN,
        )
        .filter(F.col("place") <= top)
    )


def driver_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all drivers by completed shipments, with their cancellations, distance and revenue.

    Ties share a rank. Ranks are derived from driver counts per score, to avoid sorting all drivers in one task.
    """
    drivers, shipments, routes, payments = read_tables(
        spark, source, DRIVERS, SHIPMENTS, ROUTES, PAYMENTS
    )
    is_delivered = F.col("status") == DELIVERED
    counts = {
        "total_shipments": F.count("*"),
        "delivered": F.count_if(is_delivered),
        "cancelled": F.count_if(F.col("status").isin(*CANCELLED_STATUSES)),
    }
    km = F.sum(F.when(is_delivered, F.col("distance_km"))).alias("km")
    stats = (
        with_distance(shipments, routes)
        .groupBy("driver_id")
        .agg(km, *(expr.alias(name) for name, expr in counts.items()))
    )
    scorecards = materialize(
        drivers.join(stats, "driver_id", "left")
        .join(
            aggregate_income_by("driver_id", shipments, payments), "driver_id", "left"
        )
        .select(
            "driver_id",
            "full_name",
            *(coalesce_zero(name).alias(name) for name in counts),
            cast_to_total("km").alias("delivered_km"),
            cast_to_total("income").alias("revenue"),
        )
    )
    scores = (
        scorecards.groupBy("delivered")
        .count()
        .withColumn("best_first", -F.col("delivered"))
    )
    cumulative_counts = OrderedGroups.of(scores, [], ["best_first"]).running(
        scores, {"ahead": sum_before("count")}
    )
    ranks = cumulative_counts.select(
        "delivered", (F.col("ahead") + 1).alias("delivered_rank")
    )
    return scorecards.join(prepare_for_skew_join(ranks), "delivered", "left").select(
        *scorecards.columns, "delivered_rank"
    )
