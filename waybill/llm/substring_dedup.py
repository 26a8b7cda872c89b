"""Exact substring deduplication using prefix-partitioned, word-level suffix trees.

In a corpus suffix tree, the suffixes under an internal node share a prefix as long as the node's
depth. Under a node at least one window deep, every suffix except the earliest therefore starts a
duplicate window, and consecutive duplicate windows form a maximal duplicate passage. The tree is
never built in full or deeper than one window:

1. Prune suffixes known to be unique. A window's anchor is its half-window n-gram with the lowest
   hash, and a window cannot be a duplicate if its anchor is not an anchor anywhere else.
2. Co-locate similar spans of the remaining suffixes. Each task builds a local tree and emits one suffix
   per full-depth node, so a passage with a million copies is emitted once per task.
3. Find hot prefixes, which are shared by too many of those suffixes. Each suffix is keyed by its
   shortest non-hot prefix: one word for rare text, many for boilerplate.
4. Shuffle the suffixes by prefix and build subtrees for as many prefixes as fit in memory. Each suffix
   carries a window of words, so prefixes are processed in multiple passes if needed to limit disk usage.

Hashes are only used to route suffixes. The trees compare the actual words, so the result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    MEGABYTE,
    TokenizedTexts,
    to_list_array,
    byte_lengths,
    iter_batch_slices,
    expand_group_indices,
    group_sums,
    hash_words,
    split_words,
)
from waybill.llm.resources import shuffles_freed, configure_small_arrow_batches
from waybill.session import materialize, scratch_scope

# Columns that identify a document and define its order in the corpus.
_DOCUMENT_KEY = ["rank", "tie"]
# A run of consecutive windows in a document, stored as the range of their starting word offsets.
_RUN_SCHEMA = "rank long, tie long, start int, stop int"

# Prefixes are counted in a fixed number of hash slots, which bounds the bitmap sent to each task.
# A collision with a hot prefix only makes a prefix longer than necessary.
_SLOT_BITS = 22
_PREFIXES_PER_GROUP = 16
_SAMPLES_PER_PREFIX = 16
_WINDOWS_PER_SPAN = 4_096


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Deduplication settings. Only `window`, the minimum duplicate length in words, affects the result.

    A task holds subtrees for about `group_suffixes` suffixes at a time. The suffixes shuffled in one
    pass are limited to `shuffle_ratio` times the corpus size in bytes.
    """

    window: int = 20
    group_suffixes: int = 65_536
    shuffle_ratio: float = 2.0

    def __post_init__(self) -> None:
        if min(self.window, self.group_suffixes, self.shuffle_ratio) <= 0:
            raise ValueError(
                "The window, the group and the shuffle must all have room for something"
            )


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> 29)) + values) * np.uint64(0x9E3779B97F4A7C15)


def _ngram_hashes(sequence: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` values starting at each position, zero-padding past the end."""
    hashes = np.zeros(len(sequence), np.uint64)
    padded = np.pad(sequence.astype(np.uint64), (0, width))
    for shift in range(width):
        hashes = _combine_hashes(hashes, padded[shift : shift + len(hashes)])
    return hashes


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_batch_slices(batch["text"], MEGABYTE):
            yield batch[rows]


def _find_runs(
    mask: np.ndarray, is_boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of true values in `mask`. A boundary starts a new run."""
    continues_run = mask & np.r_[False, mask][:-1] & ~is_boundary
    run_starts = np.flatnonzero(mask & ~continues_run)
    return (
        run_starts,
        np.flatnonzero(mask & ~np.r_[continues_run, False][1:]) + 1 - run_starts,
    )


def _to_runs_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> pa.RecordBatch:
    bounds = {
        "start": starts.astype(np.int32),
        "stop": (starts + lengths).astype(np.int32),
    }
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | bounds
    )


def _coverage_mask(
    word_counts: np.ndarray, runs: pa.ListArray, beyond: int = 0
) -> np.ndarray:
    """Return a mask of the words covered by their text's runs, extending each run by `beyond` words."""
    text_offsets = np.repeat(
        np.cumsum(word_counts) - word_counts,
        pc.list_value_length(runs).fill_null(0).to_numpy(),
    )
    starts, stops = (
        text_offsets + bounds.to_numpy() for bounds in runs.flatten().flatten()
    )
    size = word_counts.sum() + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(stops + beyond, minlength=size)
        )[:-1]
        > 0
    )


def _join_words(
    words: TokenizedTexts, codes: np.ndarray, word_counts: np.ndarray
) -> pa.Array:
    return pc.binary_join(
        to_list_array(words.distinct.cast(pa.string()).take(codes), word_counts), " "
    )


def _gather_span_codes(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the word codes of the spans defined by `starts` and `lengths`."""
    span_indices, offsets = expand_group_indices(lengths)
    return words.codes[starts[span_indices] + offsets]


def _attach_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Left join each document to an array of its `runs`. The array's size scales with the text length."""
    run_lists = (
        runs.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "stop")))
    )
    return documents.join(run_lists.toDF(*_DOCUMENT_KEY, "runs"), _DOCUMENT_KEY, "left")


def _add_document_order(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` with their sort key. If ids are unique, `tie` is a constant to avoid overhead."""
    doc_id = F.col("doc_id").cast("long")
    ranked = documents.select(
        doc_id.alias("doc_id"),
        "text",
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("rank"),
    )
    has_unique_ids = ranked.groupBy("rank").count().filter(F.col("count") > 1).isEmpty()
    return ranked.withColumn(
        "tie", F.lit(0).cast("long") if has_unique_ids else F.xxhash64("doc_id", "text")
    )


def _find_unique_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return runs of windows known to be unique because their anchor occurs only once."""
    anchor_width = (window + 1) // 2

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words = split_words(batch["text"])
            rows, positions = expand_group_indices(words.counts)
            num_words = len(rows)
            hashes = np.pad(
                _ngram_hashes(hash_words(words.distinct)[words.codes], anchor_width),
                (0, window),
            )
            anchors = hashes[:num_words].copy()
            for shift in range(1, window - anchor_width + 1):
                np.minimum(anchors, hashes[shift : shift + num_words], out=anchors)

            # A run covers one occurrence of its anchor, so it also ends when that occurrence leaves the window.
            is_boundary = (
                (positions == 0)
                | (anchors != np.roll(anchors, 1))
                | np.roll(anchors == hashes[:num_words], 1)
            )
            run_starts, lengths = _find_runs(
                positions + window <= words.counts[rows], is_boundary
            )
            runs = _to_runs_batch(
                batch, rows[run_starts], positions[run_starts], lengths
            )
            yield runs.append_column(
                "anchor", pa.array(anchors[run_starts].view(np.int64))
            )

    columns = [*_DOCUMENT_KEY, "start", "stop"]
    return (
        documents.select(*_DOCUMENT_KEY, "text")
        .mapInArrow(extract_anchors, f"{_RUN_SCHEMA}, anchor long")
        .groupBy("anchor")
        .agg(F.count("*").alias("uses"), *(F.min(name).alias(name) for name in columns))
        .filter(F.col("uses") == 1)
        .select(*columns)
    )


def _extract_candidate_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return runs of possible duplicate windows with their `text` and a MinHash similarity key, `likeness`."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words = split_words(batch["text"])
            rows, positions = expand_group_indices(words.counts)
            is_candidate = (positions + window <= words.counts[rows]) & ~_coverage_mask(
                words.counts, batch["runs"]
            )
            run_starts, lengths = _find_runs(
                is_candidate, positions % _WINDOWS_PER_SPAN == 0
            )
            span_sizes = lengths + window - 1
            codes = _gather_span_codes(words, run_starts, span_sizes)
            # Twelve consecutive word lengths are a sufficient fingerprint and avoid hashing the words themselves.
            fingerprints = _ngram_hashes(byte_lengths(words.distinct)[codes], 12).view(
                np.int64
            )
            runs = _to_runs_batch(
                batch, rows[run_starts], positions[run_starts], lengths
            )
            runs = runs.append_column("text", _join_words(words, codes, span_sizes))
            yield runs.append_column(
                "likeness",
                pa.array(
                    np.minimum.reduceat(
                        fingerprints, np.cumsum(span_sizes) - span_sizes
                    )
                ),
            )

    with_unique_runs = _attach_runs(
        documents.select(*_DOCUMENT_KEY, "text"),
        _find_unique_windows(documents, window),
    )
    return with_unique_runs.mapInArrow(
        extract_spans, f"{_RUN_SCHEMA}, text string, likeness long"
    )


def find_first_occurrences(suffixes: np.ndarray) -> np.ndarray:
    """Find each suffix's first occurrence by building a suffix tree breadth-first from rows of word codes.

    Returns the index of the first suffix under the same full-depth node, or the suffix's own index if it is unique.
    """
    num_suffixes, max_depth = suffixes.shape
    first_indices = np.arange(num_suffixes)
    active = np.arange(num_suffixes)
    node_sizes = np.array([num_suffixes])
    while len(active):
        nodes = np.repeat(np.arange(len(node_sizes)), node_sizes)
        node_starts = np.cumsum(node_sizes) - node_sizes
        representatives = active[node_starts][nodes]
        # A node's depth is the length of the longest common prefix (LCP) of its suffixes.
        mismatches = suffixes.take(active, axis=0) != suffixes.take(
            representatives, axis=0
        )
        lcp_lengths = mismatches.argmax(axis=1)
        lcp_lengths[~mismatches[np.arange(len(active)), lcp_lengths]] = max_depth
        depths = np.minimum.reduceat(lcp_lengths, node_starts)[nodes]
        at_max_depth = depths == max_depth
        first_indices[active[at_max_depth]] = representatives[at_max_depth]

        active = active[~at_max_depth]
        nodes = nodes[~at_max_depth]
        depths = depths[~at_max_depth]
        child_keys = nodes << 32 | suffixes[active, depths]
        order = np.argsort(child_keys, kind="stable")
        node_sizes = np.diff(
            np.flatnonzero(np.diff(child_keys[order], prepend=-1, append=-1))
        )
        active = active[order][np.repeat(node_sizes > 1, node_sizes)]
        node_sizes = node_sizes[node_sizes > 1]
    return first_indices


class _Suffixes(NamedTuple):
    """Suffixes of a batch of spans in corpus order, each with its row index, start offset and window of word codes."""

    stretches: pa.RecordBatch
    words: TokenizedTexts
    rows: np.ndarray
    starts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, spans: pa.RecordBatch, window: int) -> "_Suffixes":
        spans = spans.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
        )
        words = split_words(spans["text"])
        rows, offsets = expand_group_indices(words.counts - window + 1)
        codes = sliding_window_view(words.codes, window)[
            (np.cumsum(words.counts) - words.counts)[rows] + offsets
        ]
        return cls(spans, words, rows, spans["start"].to_numpy()[rows] + offsets, codes)

    def grow_tree(self) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return runs of suffixes that duplicate an earlier one in this batch, and a mask of first occurrences."""
        first_indices = find_first_occurrences(self.codes)
        position_keys = [
            *(self.stretches[name].to_numpy()[self.rows] for name in _DOCUMENT_KEY),
            self.starts,
        ]
        is_duplicate = np.any(
            [key != key[first_indices] for key in position_keys], axis=0
        )
        run_starts, lengths = _find_runs(
            is_duplicate, self.rows != np.roll(self.rows, 1)
        )
        duplicates = _to_runs_batch(
            self.stretches, self.rows[run_starts], self.starts[run_starts], lengths
        )
        return duplicates, first_indices == np.arange(len(first_indices))


def deduplicate_within_tasks(spans: DataFrame, window: int) -> DataFrame:
    """Deduplicate suffixes map-side, returning first-occurrence spans with `text` and duplicates with null `text`."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sorted_spans, words, rows, starts, _ = suffixes = _Suffixes.of(
                batch, window
            )
            duplicates, is_first = suffixes.grow_tree()
            yield duplicates.append_column(
                "text", pa.nulls(len(duplicates), pa.string())
            )
            run_starts, lengths = _find_runs(is_first, rows != np.roll(rows, 1))
            # Account for the last `window - 1` words of each preceding span, which do not start a suffix.
            codes = _gather_span_codes(
                words,
                run_starts + rows[run_starts] * (window - 1),
                lengths + window - 1,
            )
            runs = _to_runs_batch(
                sorted_spans, rows[run_starts], starts[run_starts], lengths
            )
            yield runs.append_column(
                "text", _join_words(words, codes, lengths + window - 1)
            )

    return spans.mapInArrow(deduplicate_batches, f"{_RUN_SCHEMA}, text string")


def _hash_to_slots(prefix_hashes: np.ndarray) -> np.ndarray:
    return (prefix_hashes >> (64 - _SLOT_BITS)).astype(np.int32)


def find_hot_prefixes(spans: DataFrame, settings: SubstringDedupSettings) -> np.ndarray:
    """Return a bitmap of the hash slots whose prefixes account for too large a fraction of a suffix group.

    Counts are estimated from a uniform sample of suffixes across all spans. They affect group sizes, not the result.
    """
    hot_threshold = max(settings.group_suffixes // _PREFIXES_PER_GROUP, 1)
    sample_step = max(hot_threshold // _SAMPLES_PER_PREFIX, 1)

    def sample_prefix_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            suffixes = _Suffixes.of(batch, settings.window)
            ranks = suffixes.stretches["rank"].to_numpy()[suffixes.rows]
            is_sampled = (
                _combine_hashes(
                    ranks.astype(np.uint64), suffixes.starts.astype(np.uint64)
                )
                >> 32
            ) % sample_step == 0
            prefix_hashes = np.zeros(is_sampled.sum(), np.uint64)
            for next_hashes in hash_words(suffixes.words.distinct)[
                suffixes.codes[is_sampled]
            ].T:
                prefix_hashes = _combine_hashes(prefix_hashes, next_hashes)
                yield pa.record_batch({"slot": _hash_to_slots(prefix_hashes)})

    slot_counts = (
        spans.mapInArrow(sample_prefix_slots, "slot int").groupBy("slot").count()
    )
    is_hot = np.zeros(2**_SLOT_BITS, bool)
    is_hot[
        slot_counts.filter(F.col("count") * sample_step > hot_threshold)
        .select("slot")
        .toArrow()[0]
        .to_numpy()
    ] = True
    return np.packbits(is_hot)


def _hash_shortest_prefixes(
    word_hashes: np.ndarray, codes: np.ndarray, is_hot: np.ndarray
) -> np.ndarray:
    """Hash each suffix's shortest non-hot prefix, falling back to its full window."""
    prefix_hashes = np.zeros(len(codes), np.uint64)
    active = np.arange(len(codes))
    for next_codes in codes.T:
        prefix_hashes[active] = _combine_hashes(
            prefix_hashes[active], word_hashes[next_codes[active]]
        )
        active = active[is_hot[_hash_to_slots(prefix_hashes[active])]]
    return prefix_hashes.view(np.int64)


def key_suffixes_by_prefix(
    spans: DataFrame,
    hot_bitmap: np.ndarray,
    window: int,
    pass_index: int = 0,
    num_passes: int = 1,
) -> DataFrame:
    """Return the suffixes assigned to `pass_index`, each as a single-window span with its `prefix` key."""

    def assign_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_hot = np.unpackbits(hot_bitmap).view(bool)
        for batch in _parts(batches):
            sorted_spans, words, rows, starts, codes = _Suffixes.of(batch, window)
            prefix_hashes = _hash_shortest_prefixes(
                hash_words(words.distinct), codes, is_hot
            )
            selected = np.flatnonzero((prefix_hashes >> 32) % num_passes == pass_index)
            keyed = _to_runs_batch(
                sorted_spans, rows[selected], starts[selected], 1
            ).append_column("prefix", pa.array(prefix_hashes[selected]))
            yield keyed.append_column(
                "text",
                _join_words(
                    words, codes[selected].ravel(), np.full(len(selected), window)
                ),
            )

    return spans.mapInArrow(assign_prefixes, f"{_RUN_SCHEMA}, prefix long, text string")


def _find_repeats_in_subtrees(
    keyed_suffixes: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the suffixes from `key_suffixes_by_prefix` that duplicate an earlier suffix."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        remaining_capacity = settings.group_suffixes
        for batch in batches:
            buffer = [*buffer, batch]
            remaining_capacity = remaining_capacity - len(batch)
            if remaining_capacity <= 0:
                suffixes = _Suffixes.of(pa.concat_batches(buffer), settings.window)
                duplicates, is_first = suffixes.grow_tree()
                yield duplicates
                # Carry over the last prefix's first occurrences, since that prefix may continue in the next batch.
                carry_over = is_first & (
                    suffixes.stretches["prefix"].to_numpy()
                    == batch["prefix"][-1].as_py()
                )
                buffer = [suffixes.stretches.filter(carry_over)]
                remaining_capacity = settings.group_suffixes
        if remaining_capacity < settings.group_suffixes:
            yield _Suffixes.of(pa.concat_batches(buffer), settings.window).grow_tree()[
                0
            ]

    return (
        keyed_suffixes.repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(find_duplicates, _RUN_SCHEMA)
    )


def _find_repeated_windows(
    documents: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return runs of windows that duplicate an earlier window in the corpus."""
    window = settings.window
    num_windows = F.col("stop") - F.col("start")
    text_bytes = F.octet_length("text")
    # Unlike hash partitioning, range partitioning can split a large group of duplicates across partitions.
    sort_keys = ["likeness", *_DOCUMENT_KEY, "start"]
    with scratch_scope(documents.sparkSession) as materialize_output:
        candidates = (
            materialize(_extract_candidate_spans(documents, window))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        local_results = materialize_output(deduplicate_within_tasks(candidates, window))
    spans = local_results.filter(F.isnotnull("text"))
    duplicates = [local_results.filter(F.isnull("text")).drop("text")]

    suffix_bytes = (
        spans.agg(
            F.sum(text_bytes / (num_windows + window - 1) * window * num_windows)
        ).first()[0]
        or 1
    )
    num_passes = math.ceil(
        suffix_bytes
        / (documents.agg(F.sum(text_bytes)).first()[0] or 1)
        / settings.shuffle_ratio
    )
    hot_bitmap = find_hot_prefixes(spans, settings)
    for pass_index in range(num_passes):
        keyed_suffixes = key_suffixes_by_prefix(
            spans, hot_bitmap, window, pass_index, num_passes
        )
        duplicates.append(
            materialize(_find_repeats_in_subtrees(keyed_suffixes, settings))
        )
    return reduce(DataFrame.unionByName, duplicates)


def remove_duplicate_substrings(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove from `documents` (`doc_id`, `text`) every word in a window that duplicates an earlier window.

    Windows are ordered by document id, then by position, and are always compared against the original
    input. Words are split on ASCII whitespace and compared without normalization. Returns one row per
    input row: `doc_id`, `n_words`, `n_removed`, the maximal `removed` passages as `start` and `stop` word
    offsets, and `kept_text` joined with single spaces.

    Null or blank texts have no words and an empty `kept_text`. Texts shorter than a window lose no
    words, and long texts are searched in full. Null ids sort last. Different texts with the same id are
    ordered by hash, while duplicate rows are treated as one document and get the same result. Other
    columns are ignored. Empty input returns no rows.
    """

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words = split_words(batch["text"])
            rows, positions = expand_group_indices(words.counts)
            is_removed = _coverage_mask(
                words.counts, batch["runs"], beyond=settings.window - 1
            )
            run_starts, lengths = _find_runs(is_removed, positions == 0)
            passages = pa.StructArray.from_arrays(
                [positions[run_starts], positions[run_starts] + lengths],
                ["start", "stop"],
            )
            n_removed = group_sums(is_removed, words.counts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_removed": n_removed,
                    "removed": to_list_array(
                        passages, np.bincount(rows[run_starts], minlength=len(batch))
                    ),
                    "kept_text": _join_words(
                        words, words.codes[~is_removed], words.counts - n_removed
                    ),
                }
            )

    spark = documents.sparkSession
    documents = _add_document_order(documents)
    with scratch_scope(spark) as materialize_output, shuffles_freed(spark):
        duplicates = materialize_output(
            _find_repeated_windows(documents, settings).distinct()
        )
    base_schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
    return _attach_runs(documents, duplicates).mapInArrow(
        remove_passages, f"{base_schema}, kept_text string"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words, returning each document's word counts and remaining text's SHA-256."""
    configure_small_arrow_batches(spark)
    deduplicated = remove_duplicate_substrings(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
