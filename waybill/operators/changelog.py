"""Helpers for change logs, which may contain late-arriving and duplicate records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import prepare_for_skew_join


def filter_by_op(changelog: DataFrame, *ops: str) -> DataFrame:
    """Return the records whose `op` is one of `ops`."""
    return changelog.filter(F.col("op").isin(*ops))


def deduplicate_changes(changelog: DataFrame, *columns: str) -> DataFrame:
    """Return `change_id` and `columns` once per change, dropping duplicate deliveries.

    Duplicates are identical in every column, so a plain distinct removes them before the shuffle.
    """
    return changelog.select("change_id", *columns).distinct()


def with_transaction_order(changes: DataFrame, changelog: DataFrame) -> DataFrame:
    """Add the execution order column `turn`: the lowest change id of each change's transaction in `changelog`."""
    txn_order = changelog.groupBy("txn_id").agg(F.min("change_id").alias("turn"))
    return changes.join(prepare_for_skew_join(txn_order), "txn_id", "left").select(
        *changes.columns, "turn"
    )


def get_latest_changes(
    changelog: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ("change_id",),
) -> DataFrame:
    """Return the `order` and `columns` values of the latest change for each key.

    Uses an aggregate instead of a window function, so hot keys are reduced map-side. It also
    works on streaming DataFrames.
    """
    latest = F.max(F.struct(*order, *columns)).alias("last")
    return changelog.groupBy(*keys).agg(latest).select(*keys, "last.*")
