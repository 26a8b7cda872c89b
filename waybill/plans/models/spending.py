"""Models that estimate repair costs and forecast maintenance spend per vehicle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import as_of_or_now, truncate_to_day
from waybill.functions.money import cast_to_total
from waybill.functions.nulls import coalesce_zero
from waybill.functions.text import normalize_text
from waybill.operators.joins import prepare_for_skew_join
from waybill.plans.models.training import (
    MAX_VOCAB_SIZE,
    TRAINING_CUTOFF,
    FeatureSpec,
    predict_log_linear,
)
from waybill.schema import MAINTENANCE, VEHICLES
from waybill.session import materialize
from waybill.sources.inputs import Source, read_tables

# Half-life of the exponential decay applied to a bill's weight in the forecast.
_HALF_LIFE_MONTHS = 9
# Pseudo-count of bills used to smooth a vehicle's average cost towards the average for its type.
_PRIOR_BILLS = 10
# Last year's seasonal ratio gets half weight when the sparser of its two periods has bills on this many days.
_PRIOR_DAYS = 10


def repair_cost_model(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = TRAINING_CUTOFF,
    max_words: int = MAX_VOCAB_SIZE,
) -> DataFrame:
    """Train a repair cost model and predict the expected cost of each bill dated on or after `cutoff`.

    The features are vehicle type and a bag of words from the description. The `max_words` most frequent
    words get their own coefficients. Digits are stripped to exclude job numbers and readings.
    """
    maintenance, vehicles = read_tables(spark, source, MAINTENANCE, VEHICLES)
    bills = maintenance.filter(F.col("cost") > 0).join(vehicles, "vehicle_id", "left")
    features = FeatureSpec(
        {"vehicle": F.col("type")}, text=F.col("description"), max_words=max_words
    )
    is_before_cutoff = F.col("maintenance_date") < as_of_or_now(cutoff)
    predictions = predict_log_linear(
        bills.filter(is_before_cutoff),
        bills.filter(~is_before_cutoff),
        features,
        F.col("cost"),
    )
    return predictions.select(
        "maintenance_id", "cost", F.col("prediction").alias("expected_cost")
    )


def maintenance_spend_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = TRAINING_CUTOFF,
    months: int = 3,
) -> DataFrame:
    """Return each vehicle's forecast and actual spend over the `months` starting at `cutoff`.

    The fleet forecast is the previous period's spend, scaled by the seasonal ratio between the same
    two periods a year earlier. The ratio shrinks towards 1 when few days of data support it. The total
    is allocated to vehicles in proportion to their recency-weighted visit count times their average
    cost per visit, which is smoothed towards the average for the vehicle type.
    """
    vehicles, maintenance = read_tables(spark, source, VEHICLES, MAINTENANCE)
    date = F.col("maintenance_date")
    cost = F.col("cost")

    def is_in_period(month_offset: int) -> Column:
        """Check if a bill is in the period starting `month_offset` months from the cutoff, which caps past periods."""
        start, end = (
            as_of_or_now(cutoff) + F.make_ym_interval(months=F.lit(n))
            for n in (month_offset, month_offset + months)
        )
        return (
            (date >= start)
            & (date < end)
            & (date < as_of_or_now(cutoff) if month_offset < 0 else F.lit(True))
        )

    def sum_period_cost(month_offset: int) -> Column:
        return F.sum(F.when(is_in_period(month_offset), cost))

    age_months = F.months_between(F.to_date(as_of_or_now(cutoff)), F.to_date(date))
    decay_weight = F.when(
        date < as_of_or_now(cutoff), F.pow(0.5, age_months / _HALF_LIFE_MONTHS)
    )
    history = (
        maintenance.filter(cost >= 0)
        .groupBy("vehicle_id")
        .agg(
            F.sum(decay_weight).alias("visits"),
            F.sum(decay_weight * cost).alias("billed"),
            sum_period_cost(0).alias("actual"),
            sum_period_cost(-months).alias("last"),
            sum_period_cost(-12).alias("year_ago"),
            sum_period_cost(-12 - months).alias("before_year_ago"),
        )
    )
    vehicle_types = vehicles.select(
        "vehicle_id", normalize_text(F.col("type")).alias("peers")
    )
    fleet = materialize(vehicle_types.join(history, "vehicle_id", "left"))

    type_averages = fleet.groupBy("peers").agg(
        F.try_divide(F.sum("billed"), F.sum("visits")).alias("typical_bill")
    )
    smoothed_cost = (F.col("billed") + _PRIOR_BILLS * F.col("typical_bill")) / (
        F.col("visits") + _PRIOR_BILLS
    )
    shares = fleet.join(
        prepare_for_skew_join(type_averages), "peers", "left"
    ).withColumn("share", coalesce_zero(F.col("visits") * smoothed_cost))

    seasonal_ratio = F.try_divide(
        F.sum("year_ago").cast("double"), F.sum("before_year_ago")
    )
    billed_days = maintenance.filter(cost >= 0).select(
        truncate_to_day("maintenance_date").alias("maintenance_date")
    )
    observed_days = F.least(
        F.count_if(is_in_period(-12)), F.count_if(is_in_period(-12 - months))
    )
    seasonal_weight = (
        billed_days.distinct()
        .agg(observed_days / (observed_days + _PRIOR_DAYS))
        .first()[0]
    )
    seasonal_factor = F.when(
        seasonal_ratio > 0, F.pow(seasonal_ratio, seasonal_weight)
    ).otherwise(1.0)
    cost_per_share = shares.agg(
        F.try_divide(F.sum("last") * seasonal_factor, F.sum("share"))
    ).scalar()
    forecast = coalesce_zero(F.col("share") * cost_per_share)
    return shares.select(
        "vehicle_id",
        cast_to_total("actual").alias("actual_cost"),
        forecast.alias("forecast_cost"),
    )
