"""Sort-based exact deduplication using only DataFrame operations.

Normalised texts are range-partitioned on sampled boundaries into partitions of roughly equal size.
Spark's external sort makes equal texts adjacent within a partition, and each text is compared in
full with the previous one. Equality never depends on a hash.

Range keys end in a hashed id that acts as a salt, so a boundary can fall inside a duplicate group
and spread a very large group across many partitions. A second, small sort over the group's first
row in each partition merges the partial results.
"""

import string
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.ranges import get_range_index
from waybill.session import materialize, get_shuffle_partitions

# Cap the key sample because it is collected to the driver. Each key is 64 characters.
SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 1_000_000
MAX_RANGES = 50_000
_HEAD_WIDTH, _LENGTH_WIDTH, _ID_WIDTH = 38, 10, 16
# Approximate per-row sort overhead, excluding the text.
_ROW_BYTES = 100

_ADDED_COLUMNS = ["keep_id", "group_size", "kept", "text_sha256"]


def _normalize_text(text: Column) -> Column:
    """Lowercase ASCII letters only, treating null as an empty string."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.when(is_ascii, F.lower(text)), translated, F.lit(""))


def _sort_prefix(text: Column) -> Column:
    """Build a fixed-width range key prefix from the text's normalised leading characters and byte length."""
    head = F.rpad(_normalize_text(F.substring(text, 1, _HEAD_WIDTH)), _HEAD_WIDTH, " ")
    return F.concat(
        head,
        F.lpad(
            F.coalesce(F.octet_length(text), F.lit(0)).cast("string"),
            _LENGTH_WIDTH,
            "0",
        ),
    )


def _range_key(doc_id: Column, text: Column) -> Column:
    return F.concat(
        _sort_prefix(text), F.lpad(F.hex(F.xxhash64(doc_id)), _ID_WIDTH, "0")
    )


def _sample_range_boundaries(documents: DataFrame, num_ranges: int) -> list[str]:
    """Return range keys that split a sample evenly by byte size. Boundary placement does not affect correctness."""
    fraction = min(
        1.0,
        min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES) / max(documents.count(), 1),
    )
    key = _range_key(F.col("doc_id"), F.col("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    sample = sorted(
        documents.sample(fraction, seed=0)
        .select(key.alias("key"), size.alias("size"))
        .collect()
    )
    end_offsets = list(accumulate(row.size for row in sample))
    return sorted(
        {
            sample[bisect_left(end_offsets, end_offsets[-1] * i / num_ranges)].key
            for i in range(1, num_ranges)
            if sample
        }
    )


def _find_duplicate_runs(
    df: DataFrame, boundaries: list[str], keep_order: Column
) -> DataFrame:
    """Sort each range partition and annotate every row with its run of consecutive equal texts.

    A run is identified by `range` and `run_start`. Its first row by `keep_order` has `leads` set and supplies `run_id`.
    """
    doc_id = F.col("document.doc_id")
    text = F.col("document.text")
    content_window = Window.partitionBy("range").orderBy("content", keep_order)
    running_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn(
            "range", get_range_index(_range_key(doc_id, text), boundaries, "string")
        )
        .repartitionById(len(boundaries) + 1, "range")
        .withColumns({"id": doc_id, "content": _normalize_text(text).cast("binary")})
        .withColumns(
            {
                "leads": ~F.col("content").eqNullSafe(
                    F.lag("content").over(content_window)
                ),
                "position": F.row_number().over(content_window),
            }
        )
        .select(
            "document",
            "range",
            "leads",
            F.sha2("content", 256).alias("text_sha256"),
            F.max(F.when(F.col("leads"), F.struct("position", "id")))
            .over(running_window)
            .alias("leader"),
        )
        .withColumns(
            {"run_start": F.col("leader.position"), "run_id": F.col("leader.id")}
        )
        .withColumn(
            "run_size", F.count("*").over(Window.partitionBy("range", "run_start"))
        )
        .drop("leader")
    )


def _annotate_duplicates(
    documents: DataFrame, keep: str, num_ranges: int | None
) -> DataFrame:
    """Return each input row as a `document` struct, plus the columns described in `mark_exact_duplicates`."""
    sort_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]
    boundaries = _sample_range_boundaries(
        documents,
        min(num_ranges or get_shuffle_partitions(documents.sparkSession), MAX_RANGES),
    )
    may_span_ranges = _sort_prefix(F.col("text")).isin(
        sorted({boundary[:-_ID_WIDTH] for boundary in boundaries})
    )
    document = F.struct("*").alias("document")

    unsplit_groups = _find_duplicate_runs(
        documents.filter(~may_span_ranges).select(document),
        boundaries,
        sort_order("id"),
    )
    unsplit_groups = unsplit_groups.withColumnsRenamed(
        {"run_id": "keep_id", "run_size": "group_size", "leads": "kept"}
    )

    # Each text has at most one run leader per range, which bounds the size of the window partitions.
    partial_runs = materialize(
        _find_duplicate_runs(
            documents.filter(may_span_ranges).select(document),
            boundaries,
            sort_order("id"),
        )
    )
    leader_window = Window.partitionBy(_normalize_text(F.col("document.text"))).orderBy(
        sort_order("run_id"), "range"
    )
    unbounded_window = leader_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = partial_runs.filter(F.col("leads")).select(
        "range",
        "run_start",
        F.first("run_id").over(unbounded_window).alias("keep_id"),
        F.sum("run_size").over(unbounded_window).alias("group_size"),
        (F.row_number().over(leader_window) == 1).alias("is_best_part"),
    )
    split_groups = partial_runs.join(merged, ["range", "run_start"]).withColumn(
        "kept", F.col("leads") & F.col("is_best_part")
    )

    columns = ["document", *_ADDED_COLUMNS]
    return unsplit_groups.select(*columns).union(split_groups.select(*columns))


def mark_exact_duplicates(
    documents: DataFrame, keep: str = "smallest", num_ranges: int | None = None
) -> DataFrame:
    """Mark each row of `documents` (`doc_id`, `text`, ...) as kept or as an exact duplicate.

    Texts are duplicates if they are identical after lowercasing ASCII letters. Each group keeps the row with
    the `"smallest"` or `"largest"` id, as set by `keep`. `num_ranges` defaults to the session's shuffle partition count.

    Returns the input with `keep_id` (the id of the kept row), `group_size`, `kept` and
    `text_sha256` (of the normalised text). Existing columns with these names are replaced.

    Null text is treated as empty, and texts are compared in full regardless of length. Identical rows all
    count towards `group_size`, and only one is kept. Null ids rank last. Empty input returns no rows.
    """
    return _annotate_duplicates(
        documents.drop(*_ADDED_COLUMNS), keep, num_ranges
    ).select("document.*", *_ADDED_COLUMNS)


def drop_exact_duplicates(
    documents: DataFrame, keep: str = "smallest", num_ranges: int | None = None
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all input columns unchanged."""
    return (
        _annotate_duplicates(documents, keep, num_ranges)
        .filter(F.col("kept"))
        .select("document.*")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest (highest-id) document with the same normalised text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return mark_exact_duplicates(documents, keep="largest").drop("text")
