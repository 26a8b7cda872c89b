"""Diff two copies of a table using a Merkle-style tree of content digests over id ranges.

Each leaf covers a few hundred consecutive ids, and its digest is the row count and the sum of the row
hashes. Sums are order-independent, so digests are additive across files, fragments and adjacent ranges.
The trees are compared top-down, descending only into mismatched nodes, and only rows in mismatched
leaves are shuffled. A difference goes undetected only if the 64-bit hashes cancel out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.membership import id_ranges, in_ranges
from waybill.session import materialize, get_shuffle_partitions

# Ids that differ only in this many low-order bits share a leaf.
LEAF_BITS = 8
# Right shift that maps a leaf id to its node at each tree level, from the top down.
_LEVEL_BITS = (20, 10, 0)

_DIGEST_COLUMNS = ("rows", "high", "low")


def compute_leaf_digests(
    df: DataFrame, key: str, columns: Sequence[str], *group_cols: str
) -> DataFrame:
    """Return each `leaf` with its row count (`rows`) and the sums of the `high` and `low` halves of its row hashes."""
    # Spark's hash skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return (
        df.select(
            *group_cols,
            F.shiftright(key, LEAF_BITS).alias("leaf"),
            row_hash.alias("content")
        )
        .groupBy(*group_cols, "leaf")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.shiftrightunsigned("content", 32)).alias("high"),
            F.sum(F.col("content").bitwiseAND(2**32 - 1)).alias("low"),
        )
    )


def find_mismatched_leaves(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Return each `leaf` that differs between two stored digest tables, with their combined row count as `size`.

    Either input may contain several partial digests for one leaf.
    """
    signed_digests = ours.select("leaf", *_DIGEST_COLUMNS).union(
        theirs.select("leaf", *map(F.negative, _DIGEST_COLUMNS))
    )
    mismatch_flags = [
        F.sum(F.col(column).cast("decimal(20,0)")) != 0 for column in _DIGEST_COLUMNS
    ]
    size = F.sum(F.abs("rows")).alias("size")
    for bits in _LEVEL_BITS:
        node = F.shiftright("leaf", bits)
        compared = signed_digests.groupBy(node.alias("node")).agg(
            F.greatest(*mismatch_flags).alias("differs"), size
        )
        mismatched = materialize(
            compared.filter(F.col("differs")).select("node", "size")
        )
        if mismatched.isEmpty():
            break
        signed_digests = signed_digests.join(
            mismatched, node == F.col("node"), "left_semi"
        )
    return mismatched.toDF("leaf", "size")


def filter_by_leaves(df: DataFrame, key: str, leaves: DataFrame) -> DataFrame:
    """Return the rows covered by `leaves`, using range predicates to skip unrelated files."""
    ranges = [
        (low << LEAF_BITS, ((high + 1) << LEAF_BITS) - 1)
        for low, high in id_ranges(leaves, "leaf")
    ]
    return df.filter(in_ranges(key, ranges)).join(
        leaves, F.shiftright(key, LEAF_BITS) == leaves["leaf"], "left_semi"
    )


def _compare_whole_rows(
    signed_rows: DataFrame, key: str, leaves: DataFrame
) -> DataFrame:
    columns = signed_rows.drop("_surplus").columns
    count_diff = F.col("_surplus")
    row = F.struct(*columns)
    return (
        filter_by_leaves(signed_rows, key, leaves)
        .groupBy(*columns)
        .agg(F.sum(count_diff).alias("_surplus"))
        .filter(count_diff != 0)
        .groupBy(key)
        .agg(
            F.max(F.when(count_diff > 0, row)).alias("ours"),
            F.max(F.when(count_diff < 0, row)).alias("theirs"),
        )
    )


def _pair_by_key(signed_rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each key's `columns` as `ours` and `theirs` structs. Both are invalid if `repeats` flags a duplicate key."""
    count_diff = F.sum("_surplus")

    def aggregate_side(sign: int) -> Column:
        values = (
            F.max(F.when(F.col("_surplus") == sign, F.col(name))).alias(name)
            for name in columns
        )
        return F.when(sign * count_diff >= 0, F.struct(*values))

    has_duplicates = F.count("*") + F.abs(count_diff) > 2
    # Each task reads only one copy, so map-side aggregation would not combine any rows.
    grouped = signed_rows.repartition(
        get_shuffle_partitions(signed_rows.sparkSession), key
    ).groupBy(key)
    return grouped.agg(
        aggregate_side(1).alias("ours"),
        aggregate_side(-1).alias("theirs"),
        has_duplicates.alias("repeats"),
    )


def _compare_columns(
    signed_rows: DataFrame, key: str, leaves: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Read and compare only `columns`, falling back to whole rows for leaves with duplicate keys."""
    is_mismatch = ~F.col("ours").eqNullSafe(F.col("theirs"))
    leaf = F.shiftright(key, LEAF_BITS)
    # A leaf with more rows than ids must contain duplicates. Excluding it keeps a hot key from overloading one task.
    is_oversized = F.col("size") > 2 * 2**LEAF_BITS
    pairs = _pair_by_key(
        filter_by_leaves(signed_rows, key, leaves.filter(~is_oversized)), key, columns
    )
    pairs = materialize(pairs.filter(is_mismatch | F.col("repeats")))
    fallback_leaves = (
        leaves.filter(is_oversized)
        .select("leaf")
        .union(pairs.filter("repeats").select(leaf))
    )
    if fallback_leaves.isEmpty():
        return pairs.drop("repeats")

    def project_side(side: str) -> Column:
        return F.when(
            F.isnotnull(side),
            F.struct(*(F.col(side)[name].alias(name) for name in columns)),
        ).alias(side)

    fallback_leaves = materialize(fallback_leaves.distinct())
    row_diffs = _compare_whole_rows(signed_rows, key, fallback_leaves).select(
        key, project_side("ours"), project_side("theirs")
    )
    column_diffs = pairs.drop("repeats").join(
        fallback_leaves, leaf == F.col("leaf"), "left_anti"
    )
    return column_diffs.unionByName(row_diffs.filter(is_mismatch))


def find_mismatched_rows(
    ours: DataFrame,
    theirs: DataFrame,
    key: str,
    leaves: DataFrame,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return each mismatched `key` within `leaves`, with the row found only in `ours` or only in `theirs`.

    A row that occurs more often in one copy is treated as exclusive to that copy. If `columns` is
    given, both rows are projected to those columns, and keys whose projections match are excluded.
    """
    signed_rows = ours.withColumn("_surplus", F.lit(1)).unionByName(
        theirs.withColumn("_surplus", F.lit(-1))
    )
    return (
        _compare_columns(signed_rows, key, leaves, columns)
        if columns
        else _compare_whole_rows(signed_rows, key, leaves)
    )
