"""Resample the sources of a corpus to target mixture weights, using only DataFrame operations.

A word budget is allocated to the sources in proportion to their weights. A source that would exceed
`max_epochs` epochs is capped, and its excess is redistributed among the others until no source is
over its cap (capped water-filling). Every document of a source is then included once per whole epoch.
For the remaining fractional epoch, documents are sampled in seeded hash order until the target is met.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.operators.sequences import assign_ids
from waybill.session import materialize, get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_SLICE_BITS = 8


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents. It depends only on the row, so it is stable across retries and reruns."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def compute_document_sizes(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize the columns needed to plan a mix: `doc_id`, `source`, `size` (word count) and `draw` (sampling key)."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize(
        documents.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_key(seed).alias("draw"),
        )
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    ranked_sources = assign_ids(
        documents.select("source").distinct(), "rank", F.col("source").asc_nulls_last()
    )
    weight_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def _allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column: the source's weight times a shared scale factor, limited to the source's cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        # The scale only increases when another source hits its cap. The tolerance absorbs rounding error in the sums.
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, slice_totals: DataFrame, sources: DataFrame
) -> DataFrame:
    """Find each source's `last_draw`: the sampling key cutoff whose cumulative word count is closest to `remainder`.

    The cumulative sum runs over the slice totals first, and then over the documents of the one
    slice where it reaches the remainder, so no task ever holds an entire source.
    """
    preceding_slices = (
        Window.partitionBy("key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    words_before = F.col("words_before")
    cutoff_slices = (
        slice_totals.withColumns(
            {
                "words_before": F.coalesce(
                    F.sum("words").over(preceding_slices), F.lit(0)
                ),
                "draw_before": F.max("highest_draw").over(preceding_slices),
            }
        )
        .join(sources.select("key", "remainder"), "key")
        .filter(
            (words_before < F.col("remainder"))
            & (F.col("remainder") <= words_before + F.col("words"))
        )
        .select(
            "key",
            "slice",
            "draw_before",
            (F.col("remainder") - words_before).alias("wanted"),
        )
    )
    words_to_midpoint = (
        F.sum("words").over(Window.partitionBy("key").orderBy("draw"))
        - F.col("words") / 2
    )
    return (
        doc_sizes.join(cutoff_slices, ["key", "slice"])
        .groupBy("key", "draw_before", "wanted", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "reached",
            F.when(words_to_midpoint <= F.col("wanted"), F.col("draw")).otherwise(
                F.col("draw_before")
            ),
        )
        .groupBy("key")
        .agg(F.max("reached").alias("last_draw"))
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3,
) -> DataFrame:
    """Compute how much to sample from each source, given the output of `compute_document_sizes`.

    `weights` has `source` and `weight` columns, and the budget is `budget_share` times the total word count.
    Returns `source`, `source_size`, `target` in words, `whole_epochs` and `last_draw`, the sampling key up
    to which documents get one extra copy. Each source ends up within half a document of its target.

    Null is treated as a regular source. Duplicate weights for a source are summed, and a source
    with no positive weight or no words is allocated nothing. If the budget exceeds the combined
    caps, every weighted source is allocated its cap. Empty input returns no rows.
    """
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source").alias("key")
    slice_bits = max(
        get_shuffle_partitions(doc_sizes.sparkSession).bit_length(), _MIN_SLICE_BITS
    )
    doc_sizes = doc_sizes.select(
        join_key, "size", "draw", F.shiftright("draw", 64 - slice_bits).alias("slice")
    )
    slice_totals = materialize(
        doc_sizes.groupBy("key", "slice").agg(
            F.sum("size").alias("words"), F.max("draw").alias("highest_draw")
        )
    )
    sources = materialize(
        slice_totals.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(
            weights.groupBy(join_key).agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            "key",
            "left",
        )
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    sources = (
        _allocate_source_targets(sources, budget_share, max_epochs)
        .withColumn(
            "whole_epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn(
            "remainder", F.col("target") - F.col("whole_epochs") * F.col("source_size")
        )
    )
    plan = sources.join(
        _find_sampling_cutoffs(doc_sizes, slice_totals, sources), "key", "left"
    )
    return materialize(
        plan.select("key.source", "source_size", "target", "whole_epochs", "last_draw")
    )


def add_repeat_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows with `source` and `draw` columns to the plan, and add `repeats`: each row's number of copies in the mix."""
    plan = plan.withColumnRenamed("source", "planned_source")
    extra_repeat = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return (
        df.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
        .withColumn("repeats", F.col("whole_epochs") + extra_repeat)
        .drop("planned_source", "whole_epochs", "last_draw")
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row of `documents` (`doc_id`, `text`, `source`, ...) repeated as planned.

    Rows are never truncated or modified, regardless of their length or other columns. A null or empty
    text has size 0 and is repeated like any other. Duplicate rows (same id and text, including nulls)
    each count towards their source and get the same repeat count, as do rows whose sampling keys collide.
    See `plan_mix` for allocation details.
    """
    plan = plan_mix(
        compute_document_sizes(documents, seed), weights, budget_share, max_epochs
    )
    keyed_documents = documents.select(
        F.struct("*").alias("document"), "source", _sampling_key(seed).alias("draw")
    )
    return (
        add_repeat_counts(keyed_documents, plan)
        .select(
            "document",
            F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int"))),
        )
        .select("document.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (`taken`) for a corpus-sized mix with weights 1, 2, 3 and at most 3 epochs."""
    doc_sizes = compute_document_sizes(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    with_repeats = add_repeat_counts(
        doc_sizes, plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes))
    )
    sampled_words = F.col("size") * F.col("repeats")
    return with_repeats.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "repeats",
    )
