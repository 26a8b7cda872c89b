"""Generate consecutive surrogate keys without shuffling all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.ranges import array_literal
from waybill.session import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def highest_id(df: DataFrame, key: str) -> int:
    """Return the maximum value of `key`, or 0 if the table is empty."""
    return df.agg(F.max(key)).first()[0] or 0


def assign_ids(
    df: DataFrame, key: str, order_by: Column | str, after: int = 0
) -> DataFrame:
    """Set `key` to consecutive IDs starting at `after + 1`, sorted by `order_by`, which must be unique.

    Rows are range-partitioned, sorted and materialized. Each ID is the row's index in its partition,
    offset by the sizes of earlier partitions, so the driver collects only one count per partition.
    """
    sorted_df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    indexed_df = materialize(sorted_df.withColumn(key, F.monotonically_increasing_id()))
    partition_id = F.shiftright(key, _ROW_BITS).cast("int")
    row_index = F.col(key).bitwiseAND(2**_ROW_BITS - 1)
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    return indexed_df.withColumn(
        key, F.get(array_literal(list(offsets), "long"), partition_id) + row_index
    )
