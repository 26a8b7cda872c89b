"""Vehicle status history (SCD Type 2), derived from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import to_micros
from waybill.operators.changelog import filter_by_op
from waybill.operators.ordered import OrderedGroups, max_before, min_after
from waybill.schema import DELETE, OPS, VEHICLE_CHANGES
from waybill.sources.inputs import read_table
from waybill.sources.stores import Stores

HISTORY = "vehicle_status_history"


def build_status_periods(change_log: DataFrame) -> DataFrame:
    """Return one row per continuous period that a vehicle spent in a status, based on event time."""
    # Wrap the status in a struct to distinguish a deleted vehicle (null state) from a null status.
    changes = filter_by_op(change_log, *OPS).select(
        "vehicle_id",
        to_micros(F.col("changed_at")).alias("at"),
        "change_id",
        "changed_at",
        F.when(F.col("op") != DELETE, F.struct("status")).alias("state"),
    )
    is_transition = ~F.col("state").eqNullSafe(F.col("previous.state"))
    windowed_changes = OrderedGroups.of(
        changes, ["vehicle_id"], ["at", "change_id"]
    ).running(
        changes.distinct(),
        {"previous": max_before(F.struct("at", "change_id", "state"))},
        {"valid_to": min_after(F.when(is_transition, F.col("changed_at")))},
    )
    return windowed_changes.filter(is_transition & F.col("state").isNotNull()).select(
        "change_id",
        "vehicle_id",
        "state.status",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def vehicle_status_history(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Rebuild the status history table. Open periods have a null `valid_to`."""
    stores = stores or Stores.trial(spark, data_dir)
    periods = build_status_periods(read_table(spark, data_dir, VEHICLE_CHANGES))
    return stores.operations.refresh(
        lambda transaction: transaction.replace(HISTORY, periods)
    ).written(HISTORY)
