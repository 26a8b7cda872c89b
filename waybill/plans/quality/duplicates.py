"""Detection of duplicate bills, which inflate totals and trigger the spending limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.nulls import all_not_null
from waybill.functions.text import normalize_text
from waybill.operators.joins import prepare_for_skew_join
from waybill.schema import MAINTENANCE
from waybill.sources.inputs import Source, read_table


def duplicate_maintenance_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate maintenance bills, each with the lowest id in its group as `original_id`.

    Bills are duplicates if they match on vehicle, day, cost and full description, ignoring
    case and surrounding spaces.
    """
    dedup_keys = ["vehicle_id", "day", "cost", "wording"]
    bills = (
        read_table(spark, source, MAINTENANCE)
        .filter(all_not_null("vehicle_id", "maintenance_date", "cost"))
        .withColumns(
            {
                "day": F.to_date("maintenance_date"),
                "wording": normalize_text(F.col("description")),
            }
        )
    )
    duplicate_groups = (
        bills.groupBy(*dedup_keys)
        .agg(
            F.min("maintenance_id").alias("original_id"), F.count("*").alias("entries")
        )
        .filter(F.col("entries") > 1)
    )
    return (
        bills.join(prepare_for_skew_join(duplicate_groups), dedup_keys)
        .filter(F.col("maintenance_id") != F.col("original_id"))
        .select("maintenance_id", "original_id", "vehicle_id", "cost")
    )
