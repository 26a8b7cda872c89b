"""Exact Jaccard similarity self-join on word shingles, using dual-tree traversal of signature trees.

A signature tree has one leaf per shingle set. Each node stores the bitwise OR of its descendants'
shingle bitmaps and their min and max set sizes. Two trees are traversed together from the roots, and
a node pair is pruned as soon as its overlap upper bound is too low to meet the threshold.

A single tree over the whole corpus would have saturated bitmaps near the root, so Spark builds many
small trees and compares only those that could contain a link (a pair that meets the threshold):

1. Compute each shingle's document frequency. A shingle that occurs once adds to a document's size
   but never to an overlap, so documents with too many unique shingles are pruned here. Documents with
   the same size and shared shingles are interchangeable and are deduplicated into one set.
2. Apply prefix filtering: with shingles sorted by ascending frequency, two similar sets must share
   a shingle in their prefixes. Each set is assigned to the tree of its anchor, the prefix shingle
   that appears in the most prefixes. Oversized trees are split.
3. Join each tree with itself and with the trees that share a prefix shingle with it.
   A traversal returns one row per set rather than one per pair.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    BATCH_BYTES,
    MEGABYTE,
    to_list_array,
    iter_batch_slices,
    expand_group_indices,
    find_component_labels,
    release_memory_and_return,
    split_words,
)
from waybill.llm.resources import shuffles_freed
from waybill.operators.components import connected_components
from waybill.operators.joins import prepare_for_skew_join
from waybill.session import materialize, scratch_scope, get_shuffle_partitions

# Maximum number of linked row keys (about 50 bytes each) to broadcast. Above this, the texts are shuffled.
MAX_BROADCAST_ROWS = 1_000_000

_FAN_OUT = 4
# Maximum bitmap words gathered per traversal step, to bound memory usage.
_WORDS_PER_STEP = 2**20


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings. The partition sizes do not affect the result.

    `shard_bytes` is the amount of text a task shingles at a time. A tree holds about `tree_sets` sets
    or `tree_shingles` shingles, whichever is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    shard_bytes: int = 8 * MEGABYTE
    tree_sets: int = 512
    tree_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def is_similar(self, overlap, size, other_size):
        """Return whether sets with the given overlap and sizes meet the threshold. Accepts arrays or columns."""
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the number of hashes per text."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad texts that are shorter than one shingle.
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded_hashes = np.insert(
        word_hashes[words.codes], np.repeat(np.cumsum(words.counts), padding), 0
    )
    lengths = words.counts + padding
    counts = np.maximum(lengths - shingle_words + 1, 0)
    text_indices, positions = expand_group_indices(counts)
    starts = (np.cumsum(lengths) - lengths)[text_indices] + positions
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = (hashes ^ (hashes >> 29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + padded_hashes[starts + offset]

    for start, stop in pairwise([0, *np.cumsum(counts).tolist()]):
        hashes[start:stop].sort()
    is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], np.bincount(
        text_indices[is_first_occurrence], minlength=len(counts)
    )


def _hash_to_slots(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map shingle hashes to counter slots, with the bucket in the high 32 bits and the key in the low 32 bits.

    Collisions only overestimate shingle frequencies, which adds work but never drops a link.
    """
    return (
        (((hashes >> 32) * np.uint64(num_buckets)) >> 32 << 32) | (hashes & 0xFFFFFFFF)
    ).astype(np.int64)


def _compute_document_signatures(
    documents: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Materialize each document's `doc_id`, `text_hash`, `size` and shared-shingle signature.

    Documents that share enough shingles to have a link get a `digest` of their size and shared shingles.
    The first document per digest in each shard also stores those `shingles`, by ascending frequency.

    Per-shard counts are shuffled to shingle buckets as arrays, at a few bytes per shingle, and
    only totals above 1 are shuffled back. This pre-aggregation limits skew: a shingle that occurs
    in every document is still sent only once per shard.
    """
    spark = documents.sparkSession
    text_bytes = (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[
            0
        ]
        or 0
    )
    num_partitions = max(
        math.ceil(text_bytes / settings.shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    shards = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_partitions))
        .cast("int")
        .alias("shard"),
    ).repartitionById(num_partitions, "shard")

    def iter_shingled_batches(
        shard: pa.Table,
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in shard.to_batches():
            for batch_slice in iter_batch_slices(batch["text"], MEGABYTE):
                yield batch[batch_slice], *_compute_shingle_sets(
                    batch["text"][batch_slice], settings.shingle_words
                )

    def count_shard_shingles(shard: pa.Table) -> pa.Table:
        slots = np.concatenate(
            [
                _hash_to_slots(hashes, num_partitions)
                for _, hashes, _ in iter_shingled_batches(shard)
            ]
        )
        slots, counts = np.unique(slots, return_counts=True)
        buckets, lengths = np.unique((slots >> 32).astype(np.int32), return_counts=True)
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(buckets)),
                "bucket": buckets,
                "keys": to_list_array(slots.astype(np.int32), lengths),
                "counts": to_list_array(counts.astype(np.int32), lengths),
            }
        )

    def aggregate_bucket_counts(bucket_counts: pa.Table) -> pa.Table:
        keys = pc.list_flatten(bucket_counts["keys"]).to_numpy()
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        sums = np.add.reduceat(
            pc.list_flatten(bucket_counts["counts"]).to_numpy()[order],
            group_starts,
            dtype=np.int64,
        )
        totals = np.empty_like(keys)
        totals[order] = np.repeat(
            np.minimum(sums, 2**31 - 1), np.diff(group_starts, append=len(keys))
        )
        shared_indices = np.flatnonzero(totals > 1)
        ends = np.searchsorted(
            shared_indices,
            np.cumsum(pc.list_value_length(bucket_counts["keys"]).to_numpy()),
        )
        lengths = np.diff(ends, prepend=0)
        shared_counts = {
            "keys": to_list_array(keys[shared_indices], lengths),
            "counts": to_list_array(totals[shared_indices], lengths),
        }
        return pa.table(
            {
                "shard": bucket_counts["shard"],
                "bucket": bucket_counts["bucket"],
                **shared_counts,
            }
        ).filter(lengths > 0)

    def build_shard_signatures(shard: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shared_counts = shared_counts.sort_by("bucket")
        buckets = np.repeat(
            shared_counts["bucket"].to_numpy(),
            pc.list_value_length(shared_counts["keys"]).to_numpy(),
        )
        keys = pc.list_flatten(shared_counts["keys"]).to_numpy().astype(np.uint32)
        shared_slots = np.append(
            buckets.astype(np.int64) << 32 | keys, np.iinfo(np.int64).max
        )
        shared_totals = pc.list_flatten(shared_counts["counts"]).to_numpy()

        batches, seen_digests = [], set()
        for batch, hashes, sizes in iter_shingled_batches(shard):
            slots = _hash_to_slots(hashes, num_partitions)
            slot_indices = np.searchsorted(shared_slots, slots)
            shared_indices = np.flatnonzero(shared_slots[slot_indices] == slots)
            hashes = hashes[shared_indices].view(np.int64)
            totals = shared_totals[slot_indices[shared_indices]]
            ends = np.searchsorted(shared_indices, np.cumsum(sizes))
            num_shared = np.diff(ends, prepend=0)

            digests = [None] * len(sizes)
            shingles = [None] * len(sizes)
            # Upper bound on similarity: a document's best possible match contains exactly its shared shingles.
            for row in np.flatnonzero(
                (sizes > 0) & settings.is_similar(num_shared, sizes, num_shared)
            ):
                doc_slice = slice(ends[row] - num_shared[row], ends[row])
                digests[row] = xxhash.xxh3_128_digest(
                    hashes[doc_slice].tobytes(), seed=int(sizes[row])
                )
                if digests[row] not in seen_digests:
                    seen_digests.add(digests[row])
                    shingles[row] = hashes[doc_slice][
                        np.argsort(totals[doc_slice], kind="stable")
                    ]
            batches.append(
                batch.select(["doc_id", "text_hash"])
                .append_column("size", pa.array(sizes))
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("shingles", pa.array(shingles, pa.list_(pa.int64())))
            )
        return pa.Table.from_batches(batches)

    counts_schema = "shard int, bucket int, keys array<int>, counts array<int>"
    partial_counts = shards.groupBy("shard").applyInArrow(
        lambda shard: release_memory_and_return(count_shard_shingles(shard)),
        counts_schema,
    )
    buckets = partial_counts.repartitionById(num_partitions, "bucket").groupBy("bucket")
    total_counts = buckets.applyInArrow(
        lambda bucket_counts: release_memory_and_return(
            aggregate_bucket_counts(bucket_counts)
        ),
        counts_schema,
    )
    signatures = (
        shards.groupBy("shard")
        .cogroup(total_counts.repartitionById(num_partitions, "shard").groupBy("shard"))
        .applyInArrow(
            lambda shard, shared_counts: release_memory_and_return(
                build_shard_signatures(shard, shared_counts)
            ),
            "doc_id long, text_hash long, size long, digest binary, shingles array<long>",
        )
    )
    with shuffles_freed(spark):
        return materialize(signatures)


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Materialize one row per digest, with a `set_id`, the document count (`copies`) and the lowest document id."""
    return materialize(
        signatures.filter(F.col("digest").isNotNull())
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_doc_id"),
            F.first("shingles", ignorenulls=True).alias("shingles"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _assign_sets_to_trees(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Materialize the `tree` and shared `prefix` shingles of each set whose prefix overlaps another set's."""
    numerator, denominator = settings.ratio
    min_overlap = F.ceil(F.col("size") * numerator / denominator)
    prefix = F.slice("shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int"))
    postings = sets.select("set_id", "size", F.explode(prefix).alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    anchored_sets = materialize(
        postings.join(prepare_for_skew_join(shared_shingles), "shingle")
        .groupBy("set_id", "size")
        .agg(
            F.max(F.struct("holders", "shingle"))["shingle"].alias("anchor"),
            F.collect_list("shingle").alias("prefix"),
        )
    )
    load_factor = F.greatest(
        F.count("*") / settings.tree_sets, F.sum("size") / settings.tree_shingles
    )
    split_counts = (
        anchored_sets.groupBy("anchor")
        .agg(F.ceil(load_factor).alias("trees"))
        .filter(F.col("trees") > 1)
    )
    tree_id = F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), "trees"))
    with_split_counts = anchored_sets.join(
        prepare_for_skew_join(split_counts), "anchor", "left"
    )
    return materialize(
        with_split_counts.select("set_id", "prefix", "anchor", tree_id.alias("tree"))
    )


class _TreeLevel(NamedTuple):
    """One level of a signature tree. The children of node `i` start at index `i * _FAN_OUT` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def _build_signature_tree(
    bitmaps: np.ndarray, sizes: np.ndarray, height: int
) -> list[_TreeLevel]:
    """Build the levels of a signature tree bottom-up from sets sorted by size."""
    levels = [_TreeLevel(bitmaps, sizes, sizes)]
    for _ in range(height):
        child_level = levels[-1]
        child_starts = np.arange(0, len(child_level.bitmaps), _FAN_OUT)
        levels.append(
            _TreeLevel(
                np.bitwise_or.reduceat(child_level.bitmaps, child_starts),
                np.minimum.reduceat(child_level.smallest, child_starts),
                np.maximum.reduceat(child_level.largest, child_starts),
            )
        )
    return levels


def _dual_tree_join(
    left: list[_TreeLevel], right: list[_TreeLevel], settings: JoinSettings
) -> np.ndarray:
    """Return similar leaf pairs as a (2, n) array of leaf indices. A self-join returns each pair once."""
    batch_size = max(_WORDS_PER_STEP // max(left[0].bitmaps.shape[1], _FAN_OUT**2), 1)
    child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    matches = [np.zeros((2, 0), np.int64)]
    stack = [(len(left) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        left_nodes, right_nodes = (
            _TreeLevel(*(column[nodes] for column in tree[height]))
            for tree, nodes in zip((left, right), pairs)
        )
        common_bits = np.bitwise_count(left_nodes.bitmaps & right_nodes.bitmaps).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits, np.minimum(left_nodes.largest, right_nodes.largest)
        )
        # The overlap and size bounds are exact at the leaves.
        min_sizes = np.maximum(left_nodes.smallest, max_overlap), np.maximum(
            right_nodes.smallest, max_overlap
        )
        pairs = pairs[:, settings.is_similar(max_overlap, *min_sizes)]
        if height == 0:
            matches.append(pairs[:, pairs[0] < pairs[1]] if left is right else pairs)
            continue
        pairs = (pairs[:, :, None] * _FAN_OUT + child_offsets).reshape(2, -1)
        in_bounds = (pairs[0] < len(left[height - 1].bitmaps)) & (
            pairs[1] < len(right[height - 1].bitmaps)
        )
        pairs = pairs[
            :, in_bounds & (pairs[0] <= pairs[1]) if left is right else in_bounds
        ]
        stack += [
            (height - 1, pairs[:, start : start + batch_size])
            for start in range(0, pairs.shape[1], batch_size)
        ]
    return np.concatenate(matches, axis=1)


def _build_bitmaps(shingles: pa.ChunkedArray) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit for each shingle that occurs in at least two of the sets."""
    codes = (
        pc.list_flatten(shingles)
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    set_indices = np.repeat(
        np.arange(len(shingles)), pc.list_value_length(shingles).to_numpy()
    )
    is_shared = np.bincount(codes) > 1
    set_indices = set_indices[is_shared[codes]]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    words_per_set = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(shingles) * words_per_set, np.uint64)
    np.add.at(
        bitmaps,
        set_indices * words_per_set + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, words_per_set)


def _walk_trees(
    sets: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Group candidate sets by tree pair (`tree`, `other`), including self-pairs, and find each pair's links.

    Materializes one row per tree pair and linked set: `links` counts the linked documents in other sets,
    and `root` is the representative set of its connected component within that tree pair.
    """

    def join_tree_pair(pair_sets: pa.Table) -> pa.Table:
        pair_sets = pair_sets.sort_by(
            [("is_right", "ascending"), ("size", "ascending")]
        )
        set_ids, sizes, copies = (
            pair_sets[name].to_numpy() for name in ("set_id", "size", "copies")
        )
        bitmaps = _build_bitmaps(pair_sets["shingles"])
        height = 0
        while _FAN_OUT**height < len(set_ids):
            height += 1
        num_left = len(set_ids) - int(pair_sets["is_right"].to_numpy().sum())
        left_tree = _build_signature_tree(bitmaps[:num_left], sizes[:num_left], height)
        if num_left == len(set_ids):
            left_indices, right_indices = _dual_tree_join(
                left_tree, left_tree, settings
            )
        else:
            left_indices, right_indices = _dual_tree_join(
                left_tree,
                _build_signature_tree(bitmaps[num_left:], sizes[num_left:], height),
                settings,
            )
            right_indices = right_indices + num_left
        link_counts = np.zeros(len(set_ids), np.int64)
        np.add.at(
            link_counts,
            np.r_[left_indices, right_indices],
            copies[np.r_[right_indices, left_indices]],
        )
        roots = set_ids[
            find_component_labels(len(set_ids), left_indices, right_indices)
        ]
        is_linked = link_counts > 0
        return pa.table(
            {
                "set_id": set_ids[is_linked],
                "root": roots[is_linked],
                "links": link_counts[is_linked],
            }
        )

    return materialize(
        candidates.select(
            "set_id",
            F.least("tree", "other").alias("left_tree"),
            F.greatest("tree", "other").alias("right_tree"),
            (F.col("tree") > F.col("other")).alias("is_right"),
        )
        .join(sets.select("set_id", "size", "copies", "shingles"), "set_id")
        # Tree joins are compute-heavy relative to their input size, so small partitions must not be coalesced.
        .repartition(
            get_shuffle_partitions(sets.sparkSession), "left_tree", "right_tree"
        )
        .groupBy("left_tree", "right_tree")
        .applyInArrow(join_tree_pair, "set_id long, root long, links long")
    )


def _find_cross_tree_candidates(postings: DataFrame) -> DataFrame:
    """Pair the probe sets (flagged `seeks`) with all sets in other trees that have the same prefix `shingle`.

    Only the sets containing such a shingle become candidates for a tree pair, not the entire trees.
    """
    # Avoid skew: Spark would otherwise keep partitioning by shingle alone, putting all rows of a hot key in one task.
    postings = postings.repartition("shingle", "tree")
    posting_lists = postings.groupBy("shingle", "tree", "seeks").agg(
        F.collect_list("set_id").alias("sets")
    )
    other_posting_lists = posting_lists.select(
        "shingle", F.col("tree").alias("other"), F.col("sets").alias("other_sets")
    )
    forward_pair = F.struct("tree", "other", "sets")
    reverse_pair = F.struct(
        F.col("other").alias("tree"),
        F.col("tree").alias("other"),
        F.col("other_sets").alias("sets"),
    )
    return (
        posting_lists.filter(F.col("seeks"))
        .join(other_posting_lists, "shingle")
        .filter(F.col("tree") != F.col("other"))
        .select(F.inline(F.array(forward_pair, reverse_pair)))
        .groupBy("tree", "other")
        .agg(F.array_distinct(F.flatten(F.collect_list("sets"))).alias("sets"))
        .select(F.explode("sets").alias("set_id"), "tree", "other")
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked `set_id` with its connected component `label`."""
    edges = links.select(F.col("set_id").alias("source"), F.col("root").alias("target"))
    return connected_components(
        edges.filter(F.col("source") != F.col("target"))
    ).withColumnRenamed("node", "set_id")


def _find_all_links(
    sets: DataFrame, trees: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Join every candidate tree pair, finding each link exactly once."""
    postings = trees.select(
        "set_id",
        "tree",
        F.explode("prefix").alias("shingle"),
        F.lit(True).alias("seeks"),
    )
    same_tree_candidates = trees.select("set_id", "tree", F.col("tree").alias("other"))
    return _walk_trees(
        sets,
        same_tree_candidates.union(_find_cross_tree_candidates(postings)),
        settings,
    )


def _find_spanning_links(
    sets: DataFrame, trees: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find enough links to span every connected component, avoiding all-pairs comparison in large clusters.

    First, trees split from the same anchor are joined with one representative tree, which connects most
    of a large cluster. Next, for each shingle, sets outside its majority component are joined with one
    tree of that component. Any sets still outside it are then joined with all others that have the shingle.
    """

    def flag_most_frequent(df: DataFrame, value_col: str, flag_col: str) -> DataFrame:
        value_counts = df.groupBy("shingle", value_col).count()
        most_frequent = value_counts.groupBy("shingle").agg(
            F.max(F.struct("count", value_col))[value_col].alias(flag_col)
        )
        return df.join(prepare_for_skew_join(most_frequent), "shingle").withColumn(
            flag_col, F.col(value_col) == F.col(flag_col)
        )

    def find_cross_component_postings(links: DataFrame) -> DataFrame:
        """Return the postings of shingles that span multiple components, with a `with_majority` flag."""
        labelled_postings = materialize(
            trees.join(_label_components(links), "set_id", "left")
        ).select(
            "set_id",
            "tree",
            F.coalesce("label", "set_id").alias("label"),
            F.explode("prefix").alias("shingle"),
        )
        shingle_flags = labelled_postings.groupBy("shingle").agg(
            (F.min("label") < F.max("label")).alias("is_divided")
        )
        cross_component_postings = materialize(
            labelled_postings.join(
                prepare_for_skew_join(shingle_flags.filter(F.col("is_divided"))),
                "shingle",
                "left_semi",
            )
        )
        return materialize(
            flag_most_frequent(cross_component_postings, "label", "with_majority")
        )

    anchor_postings = flag_most_frequent(
        trees.select("set_id", "tree", F.col("anchor").alias("shingle")),
        "tree",
        "seeks",
    )
    same_tree_candidates = trees.select("set_id", "tree", F.col("tree").alias("other"))
    links = _walk_trees(
        sets,
        same_tree_candidates.union(_find_cross_tree_candidates(anchor_postings)),
        settings,
    )

    postings = find_cross_component_postings(links)
    in_majority = F.col("with_majority")
    if postings.isEmpty():
        return links
    majority_probes = flag_most_frequent(
        postings.filter(in_majority), "tree", "seeks"
    ).filter(F.col("seeks"))
    minority_postings = postings.filter(~in_majority).withColumn("seeks", F.lit(False))
    new_links = _walk_trees(
        sets,
        _find_cross_tree_candidates(majority_probes.unionByName(minority_postings)),
        settings,
    )
    if not new_links.isEmpty():
        links = links.union(new_links)
        postings = find_cross_component_postings(links)
    return links.union(
        _walk_trees(
            sets,
            _find_cross_tree_candidates(postings.withColumn("seeks", ~in_majority)),
            settings,
        )
    )


def _cluster_documents(
    documents: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `size` for all rows, plus `label`, `lowest_id` and `n_links` for linked rows."""
    signatures = _compute_document_signatures(documents, settings)
    sets = _deduplicate_sets(signatures)
    links = (_find_all_links if count_links else _find_spanning_links)(
        sets, _assign_sets_to_trees(sets, settings), settings
    )

    # The intersection of two documents in the same set is exactly that set's shared shingles.
    copies_are_similar = settings.is_similar(
        F.size("shingles").cast("long"), F.col("size"), F.col("size")
    )
    linked_sets = materialize(
        sets.withColumn(
            "own_links", F.when(copies_are_similar, F.col("copies") - 1).otherwise(0)
        )
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .withColumn("n_links", F.col("own_links") + F.coalesce("links", F.lit(0)))
        .filter(F.col("n_links") > 0)
        .join(_label_components(links), "set_id", "left")
        .select(
            "digest",
            "first_doc_id",
            "n_links",
            F.coalesce("label", "set_id").alias("label"),
        )
    )
    min_doc_ids = linked_sets.groupBy("label").agg(
        F.min("first_doc_id").alias("lowest_id")
    )
    clusters = linked_sets.join(
        prepare_for_skew_join(min_doc_ids), "label", "left"
    ).drop("first_doc_id")

    doc_digests = signatures.drop("shingles")
    is_candidate = F.col("digest").isNotNull()
    clustered_docs = doc_digests.filter(is_candidate).join(clusters, "digest", "left")
    return clustered_docs.unionByName(
        doc_digests.filter(~is_candidate), allowMissingColumns=True
    ).drop("digest")


def jaccard_join(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Link `documents` (`doc_id`, `text`) whose shingle sets have a Jaccard similarity at or above the threshold.

    Text is ASCII-lowercased and split on ASCII whitespace. Returns one row per input row:
    `doc_id`, `n_shingles`, `component_id` (the lowest id in its connected component, including its own)
    and, if `count_links` is set, `n_links` (the number of other rows it links to directly).

    Counting links requires pairwise comparison of the distinct near-duplicates in a component, distributed
    in blocks across executors. Computing only the components takes time linear in the component size.

    A text shorter than one shingle yields a single shingle. Null or blank texts have no shingles and are
    never linked. Long texts are not truncated, and the threshold is inclusive. Duplicate rows
    link to each other. Rows with a null id are linked normally but never supply the
    component id. Other columns are ignored, and empty input returns no rows.
    """
    with scratch_scope(documents.sparkSession) as retain:
        clustered_docs = retain(_cluster_documents(documents, settings, count_links))
    return clustered_docs.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("lowest_id", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the row with the lowest id in each `jaccard_join` component, preserving all columns.

    Null ids sort last, and exact duplicates are reduced to one row. Rows without words are always kept.
    """
    # Ids may not be unique, so rows are keyed by id and text hash.
    row_key = F.struct(
        F.isnull("doc_id").alias("is_null"),
        F.col("doc_id").cast("long").alias("id"),
        "text_hash",
    )
    with scratch_scope(documents.sparkSession) as retain:
        clustered_docs = _cluster_documents(documents, settings, count_links=False)
        member_keys = retain(
            clustered_docs.filter(F.col("label").isNotNull()).select(
                row_key.alias("row_key"), "label"
            )
        )
    canonical_keys = member_keys.groupBy("label").agg(F.min("row_key").alias("row_key"))
    if member_keys.count() <= MAX_BROADCAST_ROWS:
        member_keys = F.broadcast(member_keys)
        canonical_keys = F.broadcast(canonical_keys)

    keyed_docs = documents.select(
        F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    keyed_docs = keyed_docs.select("document", row_key.alias("row_key"))
    unmatched_docs = keyed_docs.join(member_keys, "row_key", "left_anti")
    canonical_docs = keyed_docs.join(
        canonical_keys, "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return unmatched_docs.unionByName(canonical_docs).select("document.*")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.75 Jaccard threshold."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return jaccard_join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), count_links=False
    )
