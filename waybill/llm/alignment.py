"""Align the tokens of two tokenizers by divide and conquer on their shared token boundaries.

A is a byte-level BPE from the `tokenizers` library and B is a SentencePiece model with byte fallback.
Both losslessly encode the text with a leading space, so each token ends at a known byte offset. The
text is split recursively at a shared boundary near each interval's midpoint, found by binary search.
An interval with no interior shared boundary is a group: the smallest run of A tokens that decodes to
the same bytes as a run of B tokens. Within a group, every A token is linked to every B token.

Alignment runs within each partition. Only the counts of linked id pairs are shuffled.
"""

import hashlib
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from waybill.llm.arrays import (
    BATCH_BYTES,
    MEGABYTE,
    TokenizedTexts,
    to_list_array,
    byte_lengths,
    iter_batch_slices,
    expand_group_indices,
    flatten_to_bytes,
    group_sums,
    texts_from_bytes,
)
from waybill.llm.resources import configure_small_arrow_batches
from waybill.session import materialize

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
# Maximum number of pair counts (17 bytes each) to broadcast to every task. Rarer pairs are joined.
MAX_BROADCAST_PAIRS = 2_000_000

_PACKED_COLUMNS = ["id_bytes", "a_ids", "a_cuts", "b_ids", "b_cuts"]
_ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "id_bytes int, a_ids binary, a_cuts binary, b_ids binary, b_cuts binary"
)

# UTF-8 leading bytes that can never start a whitespace character.
_IS_WORD_START_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])
_WORDS_PER_LINE = 64
_MAX_CACHED_WORDS = 1_000_000
# Sized so that the arrays for one block of text fit in the CPU cache.
_BLOCK_BYTES = MEGABYTE // 4


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, serialized with each task."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(
        cls, byte_level_path: str | None = None, pieces_path: str | None = None
    ) -> "TokenizerPair":
        """Read the tokenizer files on the driver, from `$TOKENIZER_DIR` by default."""
        byte_level_file = Path(
            byte_level_path or Path(os.environ["TOKENIZER_DIR"]) / BYTE_LEVEL_FILE
        )
        pieces_file = Path(
            pieces_path or Path(os.environ["TOKENIZER_DIR"]) / PIECES_FILE
        )
        return cls(
            byte_level_file.read_text(encoding="utf-8"), pieces_file.read_bytes()
        )


class _Codec(NamedTuple):
    """A tokenizer's encode function, which expects space-prefixed texts, and the bytes each id decodes to."""

    encode: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array

    def ids(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self.encode(texts.to_pylist()), pa.list_(pa.int32()))

    def spells_out(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.spellings.take(ids.values)), b""
        )
        return pc.equal(decoded, texts.cast(pa.binary()))


def _load_byte_level_codec(tokenizer_json: str) -> _Codec:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The vocabulary stores printable bytes as themselves and maps the rest to code points from 256 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    vocab = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return _Codec(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in vocab
            ],
            pa.binary(),
        ),
    )


def _load_sentencepiece_codec(model: bytes) -> _Codec:
    processor = SentencePieceProcessor(model_proto=model)

    def decode_piece(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    # The model adds the leading space itself.
    return _Codec(
        lambda texts: processor.encode([text[1:] for text in texts], num_threads=1),
        pa.array(map(decode_piece, range(processor.get_piece_size())), pa.binary()),
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the single spaces that precede a word. Neither tokenizer merges across these boundaries."""
    is_start = np.zeros(len(data), bool)
    is_start[1:-1] = (
        (data[1:-1] == ord(" "))
        & (data[:-2] != ord(" "))
        & _IS_WORD_START_BYTE[data[2:]]
    )
    return is_start


class _PairEncoder:
    """Encodes texts with both tokenizers, caching ids per word if a probe shows that word-level encoding is safe."""

    def __init__(self, tokenizers: TokenizerPair):
        self.codecs = _load_byte_level_codec(
            tokenizers.byte_level
        ), _load_sentencepiece_codec(tokenizers.pieces)
        probe = [
            " One",
            " of",
            " the",
            " two,\n",
            " it's  three.\t\n\n",
            " 4",
            " 5",
            " in",
            " a",
            " row ",
        ]
        self.by_word = all(
            sum(codec.encode(probe), []) == codec.encode(["".join(probe)])[0]
            for codec in self.codecs
        )
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = (
            pa.array([], pa.large_string()),
            [pa.array([], pa.list_(pa.int32()))] * 2,
        )

    def _encode_words(self, codec: _Codec, words: pa.Array) -> pa.ListArray:
        """Return each word's ids, or null if they do not round-trip. Words are batched into lines for speed."""
        data, lengths = flatten_to_bytes(words)
        word_ends = np.cumsum(lengths)
        continues_line = (
            _word_start_mask(data)[word_ends - lengths]
            & (np.arange(len(words)) % _WORDS_PER_LINE > 0)
            & self.by_word
        )
        ids = codec.ids(
            texts_from_bytes(
                data, np.diff((word_ends - lengths)[~continues_line], append=len(data))
            )
        ).values
        token_ends = np.cumsum(byte_lengths(codec.spellings.take(ids)))
        ids_per_word = to_list_array(
            ids,
            np.diff(
                np.searchsorted(token_ends, word_ends[:-1], "right"),
                prepend=0,
                append=len(ids),
            ),
        )
        if pc.all(codec.spells_out(ids_per_word, words)).as_py():
            return ids_per_word
        ids_per_word = codec.ids(words)
        return pc.if_else(codec.spells_out(ids_per_word, words), ids_per_word, None)

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Prepend a space and split texts into words, as indices into `words` and `ids`. Null or empty texts have none."""
        texts = texts.cast(pa.string())
        data, lengths = flatten_to_bytes(
            pc.binary_join_element_wise(
                "", pc.if_else(pc.equal(texts, ""), None, texts), " "
            )
        )
        is_start = _word_start_mask(data) & self.by_word
        is_start[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        starts = np.flatnonzero(is_start)
        encoded = texts_from_bytes(
            data, np.diff(starts, append=len(data))
        ).dictionary_encode()

        if (
            len(self.words) > _MAX_CACHED_WORDS
            or self.words.nbytes > 32 * _MAX_CACHED_WORDS
        ):
            self._forget()
        dictionary_indices = pc.index_in(self.words, encoded.dictionary)
        codes = np.full(len(encoded.dictionary), -1)
        codes[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        new_words = encoded.dictionary.filter(codes < 0)
        codes[codes < 0] = len(self.words) + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words, new_words])
        for side, codec in enumerate(self.codecs):
            new_ids = [
                self._encode_words(codec, new_words[rows])
                for rows in iter_batch_slices(new_words, _BLOCK_BYTES // 4)
            ]
            self.ids[side] = pa.concat_arrays([self.ids[side], *new_ids])
        word_counts = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
        return TokenizedTexts(
            word_counts, codes[encoded.indices.to_numpy()], self.words
        )

    def tokens(
        self, word_counts: np.ndarray, codes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return flattened ids and per-text token counts for A and B. A text has no tokens unless both round-trip it."""
        a_ids, b_ids = (ids.take(codes) for ids in self.ids)
        is_invalid_word = pc.or_(a_ids.is_null(), b_ids.is_null()).to_numpy(
            zero_copy_only=False
        )
        is_valid_text = group_sums(is_invalid_word, word_counts) == 0
        valid_ids = (
            (
                ids
                if is_valid_text.all()
                else ids.filter(np.repeat(is_valid_text, word_counts))
            )
            for ids in (a_ids, b_ids)
        )
        text_ends = np.cumsum(word_counts * is_valid_text)
        return [
            (
                ids.values.to_numpy(),
                np.diff(ids.offsets.to_numpy()[text_ends], prepend=0),
            )
            for ids in valid_ids
        ]


def _find_shared_boundary_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of the shared boundary nearest the midpoint of each range of A tokens.

    The A index is -1 if the range has none. The search window doubles each step, so long ranges need few steps.
    """
    midpoint = (first + last + 1) // 2
    b_indices = np.searchsorted(b_ends, a_ends[midpoint])
    a_indices = np.where(b_ends[b_indices] == a_ends[midpoint], midpoint, -1)
    pending = np.flatnonzero((a_indices < 0) & (last > first))
    n_probed = 1
    while len(pending):
        steps = np.arange(n_probed, 2 * n_probed)
        offsets = np.where(steps % 2, -1, 1) * ((steps + 1) // 2)
        a_candidates = np.clip(
            midpoint[pending, None] + offsets, first[pending, None], last[pending, None]
        )
        b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
        is_shared = b_ends[b_candidates] == a_ends[a_candidates]
        nearest = np.arange(len(pending)), is_shared.argmax(axis=1)
        a_indices[pending], b_indices[pending] = (
            np.where(is_shared[nearest], a_candidates[nearest], -1),
            b_candidates[nearest],
        )
        n_probed *= 2
        pending = pending[
            ~is_shared[nearest] & (last[pending] - first[pending] >= n_probed)
        ]
    return a_indices, b_indices


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the A tokens and B tokens that end a group.

    The ends are increasing byte offsets into the concatenated texts, and the counts are the number of
    tokens per text. All intervals at the same recursion depth are split in one vectorised step.
    """
    boundary_masks = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    # First and last token index of every interval, for each tokenizer.
    last_indices = [
        np.cumsum(counts)[counts > 0] - 1 for counts in (a_counts, b_counts)
    ]
    first_indices = [np.r_[0, last + 1][:-1] for last in last_indices]
    while len(last_indices[0]):
        for is_boundary, last in zip(boundary_masks, last_indices):
            is_boundary[last] = True
        splittable = np.flatnonzero(
            (last_indices[0] > first_indices[0]) & (last_indices[1] > first_indices[1])
        )
        splits = _find_shared_boundary_near_midpoint(
            a_ends,
            b_ends,
            first_indices[0][splittable],
            last_indices[0][splittable] - 1,
        )
        is_split = splits[0] >= 0
        split_intervals, splits = splittable[is_split], [
            split[is_split] for split in splits
        ]
        first_indices = [
            np.column_stack([first[split_intervals], split + 1]).ravel()
            for first, split in zip(first_indices, splits)
        ]
        last_indices = [
            np.column_stack([split, last[split_intervals]]).ravel()
            for last, split in zip(last_indices, splits)
        ]
    return boundary_masks


class _AlignedTokens(NamedTuple):
    """One tokenizer's side of an alignment: flattened `ids`, the group-end mask `cuts` and per-document `counts`."""

    ids: np.ndarray
    cuts: np.ndarray
    counts: np.ndarray

    @property
    def groups(self) -> np.ndarray:
        """The group index of each token."""
        return np.cumsum(self.cuts) - self.cuts

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each group."""
        return np.diff(np.flatnonzero(self.cuts), prepend=-1)


def _pack_alignment(
    doc_ids: pa.Array, a: _AlignedTokens, b: _AlignedTokens, id_bytes: int
) -> pa.RecordBatch:
    n_groups = group_sums(a.cuts, a.counts)
    columns = {
        "doc_id": doc_ids,
        "n_a": a.counts,
        "n_b": b.counts,
        "n_groups": n_groups,
    }
    columns |= {
        "n_links": group_sums(a.sizes * b.sizes, n_groups),
        "id_bytes": np.full(len(doc_ids), id_bytes, "i4"),
    }
    for prefix, side in (("a", a), ("b", b)):
        doc_offsets = np.cumsum(side.counts)[:-1]
        columns[f"{prefix}_ids"] = [
            ids.tobytes()
            for ids in np.split(side.ids.astype(f"<u{id_bytes}"), doc_offsets)
        ]
        columns[f"{prefix}_cuts"] = [
            np.packbits(mask).tobytes() for mask in np.split(side.cuts, doc_offsets)
        ]
    return pa.record_batch(columns)


def _unpack_alignment(packed: pa.StructArray) -> Iterator[list[_AlignedTokens]]:
    """Yield the unpacked A and B tokens for each block of aligned documents."""
    for rows in iter_batch_slices(packed.field("a_ids"), _BLOCK_BYTES):
        block, sides = packed[rows], []
        id_bytes = block.field("id_bytes")[0].as_py()
        for prefix in "ab":
            (ids, lengths), (bits, _) = flatten_to_bytes(
                block.field(f"{prefix}_ids")
            ), flatten_to_bytes(block.field(f"{prefix}_cuts"))
            counts = lengths // id_bytes
            is_token = np.repeat(
                [True, False] * len(counts),
                np.column_stack([counts, -counts % 8]).ravel(),
            )
            sides.append(
                _AlignedTokens(
                    ids.view(f"<u{id_bytes}"),
                    np.unpackbits(bits)[is_token].view(bool),
                    counts,
                )
            )
        yield sides


def align_tokens(
    documents_df: DataFrame,
    tokenizers: TokenizerPair | None = None,
    documents_per_task: int = 50_000,
) -> DataFrame:
    """Encode each document's `text`, prefixed with a space, with both tokenizers and align the tokens into groups.

    Returns one row per input row: `doc_id`, the counts `n_a`, `n_b`, `n_groups` and `n_links`, the token
    ids `a_ids` and `b_ids` as little-endian unsigned integers of `id_bytes` bytes, and the bitmaps `a_cuts`
    and `b_cuts`, with one bit per token (most significant first) set where a group ends. Every task
    re-encodes the common words, so small partitions are coalesced to about `documents_per_task` rows.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to round-trip
    it. Special token strings are treated as plain text, and long texts are not truncated. Duplicate rows
    and rows with null ids are all aligned. Other columns are ignored, and empty input returns no rows.
    """
    tokenizers = tokenizers or TokenizerPair.read()

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _PairEncoder(tokenizers)
        a_lengths, b_lengths = (
            byte_lengths(codec.spellings) for codec in encoder.codecs
        )
        id_bytes = 2 if max(len(a_lengths), len(b_lengths)) <= 2**16 else 4
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"], BATCH_BYTES)
        ):
            words = encoder.split(chunk["text"])
            doc_offsets = np.r_[0, np.cumsum(words.counts)]
            for rows in iter_batch_slices(chunk["text"], _BLOCK_BYTES):
                codes = words.codes[doc_offsets[rows.start] : doc_offsets[rows.stop]]
                (a_ids, n_a), (b_ids, n_b) = encoder.tokens(words.counts[rows], codes)
                a_boundaries, b_boundaries = find_shared_boundaries(
                    np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids]), n_a, n_b
                )
                yield _pack_alignment(
                    chunk["doc_id"][rows],
                    _AlignedTokens(a_ids, a_boundaries, n_a),
                    _AlignedTokens(b_ids, b_boundaries, n_b),
                    id_bytes,
                )

    texts_df = documents_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.try_validate_utf8("text").alias("text"),
    )
    n_partitions = max(
        math.ceil(texts_df.count() / documents_per_task),
        documents_df.sparkSession.sparkContext.defaultParallelism,
    )
    return texts_df.coalesce(n_partitions).mapInArrow(align_partition, _ALIGNED_SCHEMA)


def _extract_links(
    a: _AlignedTokens, b: _AlignedTokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct id pairs of every group, each pair's link count, and the number of pairs per document.

    Duplicate ids are aggregated before pairing; otherwise one long group could produce millions of links.
    """
    (a_keys, a_counts), (b_keys, b_counts) = (
        np.unique(side.groups << 32 | side.ids, return_counts=True) for side in (a, b)
    )
    a_sizes = np.bincount(a_keys >> 32)
    b_sizes = np.bincount(b_keys >> 32)
    a_indices, b_positions = expand_group_indices(np.repeat(b_sizes, a_sizes))
    b_indices = np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes * b_sizes) + b_positions
    pairs_per_doc = group_sums(a_sizes * b_sizes, group_sums(a.cuts, a.counts))
    return (
        a_keys[a_indices] << 32 | b_keys[b_indices] & 0xFFFFFFFF,
        a_counts[a_indices] * b_counts[b_indices],
        pairs_per_doc,
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the `documents` that link each `a_id` and `b_id` pair. Duplicate rows are counted separately.

    `is_best` marks the most frequent pairs for each A id, including ties. Counts are pre-aggregated before the shuffle.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_pairs_by_doc = []
            for sides in _unpack_alignment(batch[0]):
                pairs, _, pairs_per_doc = _extract_links(*sides)
                distinct_pairs_by_doc += map(
                    pd.unique, np.split(pairs, np.cumsum(pairs_per_doc))
                )
            pairs, doc_counts = np.unique(
                np.concatenate(distinct_pairs_by_doc), return_counts=True
            )
            yield pa.record_batch(
                {
                    "a_id": pairs >> 32,
                    "b_id": pairs & 0xFFFFFFFF,
                    "documents": doc_counts,
                }
            )

    partial_counts_df = aligned_df.select(F.struct(*_PACKED_COLUMNS)).mapInArrow(
        count_pairs, "a_id long, b_id long, documents long"
    )
    totals_df = partial_counts_df.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    return totals_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace each document's tokens with `n_best` (number of best links) and `count_sum` (counts summed over all links).

    `counts_df` comes from `count_links`, and missing pairs count as 0. The most frequent pairs are
    broadcast for a map-side lookup. The rest are joined, and are too rare to cause skew.
    """
    pair_key = F.shiftleft("a_id", 32).bitwiseOR(F.col("b_id")).alias("pair")
    counts_df = materialize(
        counts_df.select(pair_key, "documents", F.col("is_best").cast("byte"))
    )
    count_bits = F.length(F.bin("documents"))
    histogram = sorted(counts_df.groupBy(count_bits).count().collect(), reverse=True)
    cumulative_sizes = zip(histogram, accumulate(n_pairs for _, n_pairs in histogram))
    max_rare_bits = next(
        (bits for (bits, _), size in cumulative_sizes if size > max_broadcast_pairs), 0
    )
    common_pairs, *metrics = (
        column.to_numpy()
        for column in counts_df.where(count_bits > max_rare_bits).toArrow()
    )

    @F.arrow_udf(
        "struct<count_sum: long, n_best: long, rare: array<struct<pair: long, times: long>>>"
    )
    def score_common_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair_index, (doc_counts, is_best) = pd.Index(common_pairs), (
            np.r_[metric, 0] for metric in metrics
        )
        for packed in batches:
            blocks = []
            for sides in _unpack_alignment(packed):
                pairs, link_counts, pairs_per_doc = _extract_links(*sides)
                positions = pair_index.get_indexer(pairs)
                rare_pairs = pa.StructArray.from_arrays(
                    [pairs[positions < 0], link_counts[positions < 0]],
                    ["pair", "times"],
                )
                sums = [
                    group_sums(link_counts * metric[positions], pairs_per_doc)
                    for metric in (doc_counts, is_best)
                ]
                columns = [
                    *sums,
                    to_list_array(rare_pairs, group_sums(positions < 0, pairs_per_doc)),
                ]
                blocks.append(
                    pa.StructArray.from_arrays(columns, ["count_sum", "n_best", "rare"])
                )
            yield pa.concat_arrays(blocks)

    document_struct = F.struct(
        *(
            name
            for name in aligned_df.columns
            if name not in (*_PACKED_COLUMNS, "n_best", "count_sum")
        )
    )
    scored_df = aligned_df.select(
        document_struct.alias("document"),
        score_common_pairs(F.struct(*_PACKED_COLUMNS)).alias("found"),
    )
    if not max_rare_bits:
        return scored_df.select("document.*", "found.n_best", "found.count_sum")

    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    weight_columns = {"n_best": "is_best", "count_sum": "documents"}
    rare_scores_df = (
        scored_df.select("row", F.inline("found.rare"))
        .join(counts_df.where(count_bits <= max_rare_bits), "pair")
        .groupBy("row")
        .agg(
            *(
                F.sum(F.col("times") * F.col(weight)).alias(name)
                for name, weight in weight_columns.items()
            )
        )
    )
    totals = (
        (F.col("found")[name] + F.coalesce(name, F.lit(0))).alias(name)
        for name in weight_columns
    )
    return scored_df.join(rare_scores_df, "row", "left").select("document.*", *totals)


def groups_digest() -> Column:
    """Return the SHA-256 of a document's groups serialized as `a1,a2|b1;a3|b2,b3`, or "" if it has no tokens."""

    @F.arrow_udf("string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Lookup table with three labels per id, one for each trailing separator.
        labels = pa.array([], pa.string())
        for packed in batches:
            digests = []
            for a, b in _unpack_alignment(packed):
                label_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
                is_a = np.repeat(
                    np.resize([True, False], 2 * len(a.sizes)),
                    np.c_[a.sizes, b.sizes].ravel(),
                )
                label_indices[is_a], label_indices[~is_a] = (
                    np.int64(3) * a.ids + a.cuts,
                    np.int64(3) * b.ids + 2 * b.cuts,
                )
                if len(labels) <= (max_index := label_indices.max(initial=0)):
                    labels = pa.array(
                        [
                            f"{token_id}{separator}"
                            for token_id in range(max_index // 2 + 1)
                            for separator in ",|;"
                        ]
                    )
                serialized = pc.binary_join(
                    to_list_array(labels.take(label_indices), a.counts + b.counts), ""
                ).cast(pa.binary())
                digests += (
                    hashlib.sha256(text[:-1]).hexdigest() if text else ""
                    for text in serialized.to_pylist()
                )
            yield pa.array(digests, pa.string())

    return digest(F.struct(*_PACKED_COLUMNS))


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizers: TokenizerPair | None = None
) -> DataFrame:
    """Align the tokens of two tokenizers in every document and score the links by corpus frequency."""
    configure_small_arrow_batches(spark)
    aligned_df = materialize(
        align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizers)
    )
    scored_df = score_links(
        aligned_df.withColumn("groups_sha256", groups_digest()), count_links(aligned_df)
    )
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
