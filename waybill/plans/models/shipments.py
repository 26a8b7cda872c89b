"""Models that predict shipment transit time and cancellation risk."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import MICROS_PER_HOUR, as_of_or_now
from waybill.plans.measures import delivered, transit_time_micros
from waybill.plans.models.training import (
    TRAINING_CUTOFF,
    FeatureSpec,
    predict_probability,
    predict_log_linear,
)
from waybill.schema import (
    CANCELLED_STATUSES,
    DELIVERED,
    DRIVERS,
    ROUTES,
    SHIPMENTS,
    VEHICLES,
)
from waybill.sources.inputs import Source, read_tables


def _read_enriched_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Read shipments with their route, vehicle and driver attributes, null where there is no match."""
    shipments, routes, vehicles, drivers = read_tables(
        spark, source, SHIPMENTS, ROUTES, VEHICLES, DRIVERS
    )
    return (
        shipments.join(
            routes.select("route_id", "distance_km", F.col("type").alias("route_type")),
            "route_id",
            "left",
        )
        .join(
            vehicles.select("vehicle_id", F.col("type").alias("vehicle_type")),
            "vehicle_id",
            "left",
        )
        .join(drivers.select("driver_id", "experience_years"), "driver_id", "left")
    )


def _build_categorical_features() -> dict[str, Column]:
    years = F.col("experience_years")
    return {
        "route": F.col("route_type"),
        "vehicle": F.col("vehicle_type"),
        # Bucket on a log scale, since the first years of experience matter most.
        "experience": F.when(years >= 0, F.floor(2 * F.log2(years + 1.0))),
    }


def _train_test_split(
    shipments: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("start_date") < as_of_or_now(cutoff)
    return shipments.filter(is_before_cutoff), shipments.filter(~is_before_cutoff)


def transit_time_model(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a transit time model and predict hours for deliveries that start on or after `cutoff`.

    The features are route distance and type, vehicle type, driver experience
    and departure hour.
    """
    deliveries = (
        delivered(_read_enriched_shipments(spark, source))
        .filter((F.col("distance_km") > 0) & (F.col("end_date") > F.col("start_date")))
        .withColumn("actual_hours", transit_time_micros() / MICROS_PER_HOUR)
    )
    # The target is hours per km. The distance bucket is both categorical and numeric, to generalize to unseen buckets.
    km = F.col("distance_km").cast("double")
    distance_bucket = F.floor(5 * F.log(km)) / 5
    features = FeatureSpec(
        _build_categorical_features()
        | {"hour": F.hour("start_date"), "band": distance_bucket},
        {"length": distance_bucket},
    )
    predictions = predict_log_linear(
        *_train_test_split(deliveries, cutoff), features, F.col("actual_hours") / km
    )
    return predictions.select(
        "shipment_id",
        "actual_hours",
        (F.col("prediction") * km).alias("predicted_hours"),
    )


def cancellation_risk_model(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a cancellation classifier and score the shipments that start on or after `cutoff`.

    The features are route type, vehicle type, driver experience and day of week.
    """
    labeled_shipments = (
        _read_enriched_shipments(spark, source)
        .filter(F.col("status").isin(DELIVERED, *CANCELLED_STATUSES))
        .withColumn("cancelled", F.col("status") != DELIVERED)
    )
    features = FeatureSpec(
        _build_categorical_features() | {"weekday": F.dayofweek("start_date")}
    )
    predictions = predict_probability(
        *_train_test_split(labeled_shipments, cutoff), features, F.col("cancelled")
    )
    return predictions.select(
        "shipment_id", "cancelled", F.col("prediction").alias("risk")
    )
