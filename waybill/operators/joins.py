"""Many-to-one join helpers that let adaptive query execution (AQE) split skewed partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import get_shuffle_partitions


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate with one row per key for a join with data that is skewed on that key.

    Spark splits a skewed partition only when both sides of the join come directly from a shuffle,
    but an aggregate on the join key reuses its existing partitioning. The coalesce merges no partitions;
    it forces a shuffle after the aggregation, which also gives Spark the actual size before it picks a join strategy.
    """
    return aggregated.coalesce(get_shuffle_partitions(aggregated.sparkSession))


def flag_matches(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row's `key` is in `lookup`. Lookup keys must be unique, and null keys never match."""
    flagged_keys = lookup.select(key, F.lit(True).alias(flag_col))
    return df.join(flagged_keys, key, "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )
