"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each partition streams its documents through a fixed number of open context windows (the bins). A
document goes into the window with the tightest fit. If it fits in none, the fullest window is emitted
and a new one is opened. Windows still open at the end of each partition are then merged in rounds,
with a bounded number of partitions per task, until at most one window can be underfilled.
"""

import math
import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from waybill.llm.arrays import (
    BATCH_BYTES,
    MEGABYTE,
    to_list_array,
    iter_batch_slices,
    flatten_to_bytes,
    split_words,
    texts_from_bytes,
    then_release,
)
from waybill.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
# `token_ids` holds little-endian, unsigned 32-bit ids.
TOKEN_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)
# A sequence id packs the merge round, the partition id and a counter. This is the bit width of each of the last two.
_ID_BITS = 28
_MAX_CACHED_WORDS = 1_000_000
# Uncached words are joined into lines with a rare separator character, which makes encoding twice as fast.
_WORDS_PER_LINE, _SEPARATOR = 64, "\x01"


@dataclass(frozen=True)
class PackingSettings:
    """Settings for the sequence length and the trade-off between padding and splitting documents.

    A window is emitted with up to `max_padding` unused tokens. If the fullest window has more free space,
    the document that did not fit is split to fill it. Set `max_padding` to `capacity` to disable this.

    Every task re-encodes the common words and leaves partially filled windows, so small partitions are
    coalesced to about `documents_per_task` documents. Each merge task repacks the leftovers of `merge_fan_in` tasks.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    end_id: int = 1
    documents_per_task: int = 50_000
    merge_fan_in: int = 64

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_windows, self.merge_fan_in - 1) < 1:
            raise ValueError(
                "Packing needs a window with room for a token, and a fan-in of at least 2"
            )


def _normalize_word_forms(texts: pa.Array) -> pa.Array:
    """Lowercase capitalized words and insert a space between a word and its trailing comma or period."""
    data, lengths = flatten_to_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    data = data.copy()
    inner_bytes = data[1:-1]
    inner_bytes[
        (inner_bytes >= ord("A"))
        & (inner_bytes <= ord("Z"))
        & (data[:-2] <= ord(" "))
        & is_lowercase[2:]
    ] += 32
    insert_positions = (
        np.flatnonzero(
            is_lowercase[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        )
        + 1
    )
    inserted_counts = np.diff(
        np.searchsorted(insert_positions, np.cumsum(lengths)), prepend=0
    )
    return texts_from_bytes(
        np.insert(data, insert_positions, ord(" ")), lengths + inserted_counts
    )


class _Encoder:
    """Encodes texts as token ids, caching the ids of each distinct word if the tokenizer discards whitespace.

    A probe string detects whether it does, and whether it also ignores case and splits off punctuation.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = f" One, two\tThree.\r\n\n4  five's... {added_tokens} {added_tokens.title()} "
        probe_ids = self._ids([probe])[0].tolist()
        self.by_word = self._ids(probe.split())[0].tolist() == probe_ids
        self.merges_forms = (
            self._ids(_normalize_word_forms(pa.array([probe])).to_pylist())[0].tolist()
            == probe_ids
        )
        self.separator_ids = self._ids([_SEPARATOR])[0]
        self._forget()

    def _forget(self) -> None:
        self.words, self.word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        token_ids = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
        )
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:]

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        line_sizes = np.diff(
            np.arange(0, len(words), _WORDS_PER_LINE), append=len(words)
        )
        delimited_words = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        token_ids, _ = self._ids(
            pc.binary_join(to_list_array(delimited_words, line_sizes), " ").to_pylist()
        )
        is_separator = np.isin(token_ids, self.separator_ids)
        if is_separator.sum() == len(words):
            return to_list_array(
                token_ids[~is_separator],
                np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            )
        # A word's own tokens include the separator id, so fall back to encoding each word separately.
        token_ids, end_offsets = self._ids(words.to_pylist())
        return to_list_array(token_ids, np.diff(end_offsets, prepend=0))

    def _remember(self, words: pa.Array) -> None:
        new_ids = (
            self._ids_of_words(words[chunk])
            for chunk in iter_batch_slices(words, MEGABYTE // 16)
        )
        self.words, self.word_ids = pa.concat_arrays(
            [self.words, words]
        ), pa.concat_arrays([self.word_ids, *new_ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self.by_word:
            return self._ids(texts.fill_null("").to_pylist())
        if len(self.words) > _MAX_CACHED_WORDS:
            self._forget()
        words = split_words(
            (_normalize_word_forms(texts) if self.merges_forms else texts).cast(
                pa.string()
            )
        )
        # Look up the cached words in the batch so that the hash table is built on the smaller side.
        batch_indices = pc.index_in(self.words, words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            cache_indices[is_cache_miss] = len(self.words) + np.arange(
                is_cache_miss.sum()
            )
            self._remember(words.distinct.filter(is_cache_miss))
        token_ids = self.word_ids.take(cache_indices[words.codes])
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[np.cumsum(words.counts)],
        )


class _WindowPacker:
    """Best-fit packer for one task. Tracks the open windows and buffers the pieces of emitted windows."""

    def __init__(self, settings: PackingSettings, merge_round: int):
        self.settings = settings
        self.next_id = (
            merge_round << _ID_BITS | TaskContext.get().partitionId()
        ) << _ID_BITS
        self.by_room: list[tuple[int, int, list[tuple]]] = []
        self.emitted: list[tuple] = []

    def place(
        self, doc_id: int | None, start: int, doc_tokens: int, token_ids: np.ndarray
    ) -> None:
        """Pack `token_ids`, which begin at offset `start` of their document, into windows."""
        capacity = self.settings.capacity
        while len(token_ids):
            best_fit = bisect_left(self.by_room, (len(token_ids),))
            if best_fit < len(self.by_room):
                free_space, sequence_id, pieces = self.by_room.pop(best_fit)
            elif (
                len(token_ids) >= capacity
                or len(self.by_room) < self.settings.open_windows
            ):
                free_space = capacity
                sequence_id = self.next_id
                pieces = []
                self.next_id += 1
            else:
                free_space, sequence_id, pieces = self.by_room.pop(0)
                if free_space <= self.settings.max_padding:
                    self.emitted += pieces
                    continue
            piece_tokens = token_ids[:free_space]
            token_ids = token_ids[free_space:]
            pieces.append(
                (
                    doc_id,
                    start,
                    doc_tokens,
                    piece_tokens.tobytes(),
                    sequence_id,
                    capacity - free_space,
                )
            )
            start = start + len(piece_tokens)
            free_space = free_space - len(piece_tokens)
            if free_space:
                insort(self.by_room, (free_space, sequence_id, pieces))
            else:
                self.emitted += pieces

    def take_emitted(self) -> pa.RecordBatch:
        """Return the pieces of the windows emitted since the last call and clear the buffer."""
        pieces, self.emitted = self.emitted, []
        return _to_record_batch(pieces, is_leftover=False)

    def leftovers(self) -> pa.RecordBatch:
        """Return the pieces of the windows that are still open."""
        return _to_record_batch(
            (piece for _, _, pieces in self.by_room for piece in pieces),
            is_leftover=True,
        )


def _to_record_batch(pieces: Iterable[tuple], is_leftover: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array([(*piece, is_leftover) for piece in pieces], pa.struct(_PIECE_SCHEMA))
    )


def _repack_leftovers(
    leftovers: DataFrame, num_tasks: int, settings: PackingSettings, merge_round: int
) -> DataFrame:
    """Repack the pieces of partially filled windows, longest first."""
    # When documents may be split to fill a window, use one open window so each task has at most one left over.
    settings = (
        replace(settings, open_windows=1)
        if settings.max_padding < settings.capacity
        else settings
    )

    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _WindowPacker(settings, merge_round)
        for batch in batches:
            for piece in batch.to_pylist():
                token_ids = np.frombuffer(piece["token_ids"], TOKEN_TYPE)
                packer.place(
                    piece["doc_id"], piece["start"], piece["doc_tokens"], token_ids
                )
            yield packer.take_emitted()
        yield packer.leftovers()

    return materialize(
        leftovers.repartitionById(
            num_tasks, F.pmod(F.xxhash64("sequence_id"), F.lit(num_tasks)).cast("int")
        )
        .sortWithinPartitions(F.length("token_ids").desc(), "sequence_id", "offset")
        .mapInArrow(repack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`), append `settings.end_id` to each, and pack them into sequences.

    `tokenizer_path` points to a `tokenizers` file on the driver and defaults to the word BPE in
    `$TOKENIZER_DIR`. Every token belongs to exactly one piece. Returns one row per piece: `doc_id`,
    `start` and `length` within the document's `doc_tokens` tokens, `token_ids`, `sequence_id` and
    `offset` within that sequence. The pieces of a sequence are contiguous from offset 0.
    Sequence ids are unique but not consecutive.

    A null or empty text produces only the end token, and a long text spans as many sequences as needed.
    Duplicate rows and rows with a null id are all packed. Best-fit ties go to the oldest
    window. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    ).read_text(encoding="utf-8")

    def tokenize_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder(tokenizer_json)
        packer = _WindowPacker(settings, merge_round=0)
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], BATCH_BYTES):
                token_ids, end_offsets = encoder.encode(batch["text"][chunk])
                token_ids = np.insert(token_ids, end_offsets, settings.end_id).astype(
                    TOKEN_TYPE, copy=False
                )
                token_ids_per_doc = np.split(
                    token_ids, end_offsets + np.arange(1, len(end_offsets) + 1)
                )
                for doc_id, doc_token_ids in zip(
                    batch["doc_id"][chunk].to_pylist(), token_ids_per_doc
                ):
                    packer.place(doc_id, 0, len(doc_token_ids), doc_token_ids)
                yield packer.take_emitted()
        yield packer.leftovers()

    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    num_tasks = max(
        math.ceil(texts.count() / settings.documents_per_task),
        spark.sparkContext.defaultParallelism,
    )
    packed = materialize(
        texts.coalesce(num_tasks).mapInArrow(
            lambda batches: then_release(tokenize_and_pack(batches)),
            from_arrow_schema(_PIECE_SCHEMA),
        )
    )
    is_leftover = F.col("is_leftover")
    pieces = packed.where(~is_leftover)
    merge_round = 0
    while merge_round == 0 or num_tasks > 1:
        merge_round = merge_round + 1
        num_tasks = max(math.ceil(num_tasks / settings.merge_fan_in), 1)
        packed = _repack_leftovers(
            packed.where(is_leftover), num_tasks, settings, merge_round
        )
        pieces = pieces.union(packed.where(~is_leftover) if num_tasks > 1 else packed)

    length = (F.length("token_ids") / TOKEN_TYPE.itemsize).cast("long")
    return pieces.select(
        "doc_id",
        "start",
        length.alias("length"),
        "token_ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its unpadded `token_ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    pieces = pack_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
