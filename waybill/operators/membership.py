"""Prefilter a large table by a batch's join keys before joining the two.

A join shuffles every row on both sides, even when a small batch can match only a few. Two filters
drop most non-matching rows at scan time. Id range predicates are pushed down to the files or database
for data skipping. A Bloom filter then drops nearly all non-matching rows within those ranges.
Neither filter has false negatives, so the subsequent join is still exact.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from waybill.operators.joins import prepare_for_skew_join
from waybill.session import SMALL_TABLE_BYTES, estimate_size_bytes, get_int_setting

# Approximate maximum number of id ranges per batch, which bounds the data collected to the driver.
MAX_RANGES = 64
# The Bloom filter is sent to every task, so skip it for batches with more keys than this (an 8 MB filter).
MAX_FILTER_KEYS = 4_000_000

_BLOCK_BITS = (*range(12, 60, 4), 63)
# Four keys per 64-bit word and five bits per key give a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5


def id_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a small set of ranges that cover all values of an integer column while excluding large gaps."""
    block_counts = df.agg(
        *(F.approx_count_distinct(F.shiftright(key, bits), 0.2) for bits in _BLOCK_BITS)
    ).first()
    bits = next(
        bits for bits, count in zip(_BLOCK_BITS, block_counts) if count <= MAX_RANGES
    )
    ranges = (
        df.groupBy(F.shiftright(key, bits))
        .agg(F.min(key), F.max(key))
        .dropna()
        .collect()
    )
    return [(low, high) for _, low, high in ranges]


def in_ranges(key: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a predicate that tests whether `key` is in any of the ranges and can be pushed down to the source."""
    return reduce(
        or_, (F.col(key).between(low, high) for low, high in ranges), F.lit(False)
    )


def build_bloom_filter(df: DataFrame, key: str, expected_keys: int) -> Column:
    """Build a Bloom filter predicate from the non-null `key` values in `df`, for a column of the same type.

    Each key sets a few bits within a single word. The words are OR-ed together before the shuffle
    and sent to the tasks as an array through a scalar subquery.
    """
    num_words = expected_keys // _KEYS_PER_WORD + 1
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    bit_hash = F.xxhash64(key, F.lit(1))
    bit_positions = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    zero_words = df.sparkSession.range(num_words, numPartitions=1).select(
        F.col("id").alias("word"), F.lit(0).alias("bits")
    )
    words = (
        zero_words.union(df.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bitset, word_index.cast("int")).bitwiseAND(mask) == mask


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `table` to rows whose `key` is in `batch`, without shuffling it. The result may include false positives."""
    key_type = table.schema[key].dataType
    keys = batch.select(F.col(key).try_cast(key_type).alias(key)).filter(
        F.isnotnull(key)
    )
    if isinstance(key_type, IntegralType):
        table = table.filter(
            in_ranges(
                key, id_ranges(keys.withColumn(key, F.col(key).cast("long")), key)
            )
        )
    expected_keys = keys.agg(F.approx_count_distinct(key)).first()[0]
    return (
        table.filter(build_bloom_filter(keys, key, expected_keys))
        if expected_keys <= MAX_FILTER_KEYS
        else table
    )


def prefilter_if_large(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Apply `prefilter_by_keys` unless the table is too small to justify the extra passes over the batch."""
    is_small = estimate_size_bytes(table) <= get_int_setting(
        table.sparkSession, SMALL_TABLE_BYTES
    )
    return table if is_small else prefilter_by_keys(table, batch, key)


def semi_join_batch(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of `table` whose `key` is in `batch`. Duplicate batch keys do not affect the result."""
    matched = prefilter_if_large(table, batch, key).join(
        prepare_for_skew_join(batch.select(key).distinct()), key, "left_semi"
    )
    return matched.select(*table.columns)
