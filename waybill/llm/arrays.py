"""Vectorised Arrow and NumPy helpers shared by the tasks of several operators."""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MEGABYTE = 2**20
# Bytes of text sent to Python per batch. The JVM and the worker both hold a batch, and Spark's default is 64 MB.
BATCH_BYTES = 4 * MEGABYTE


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: per-text word `counts`, and all words in order as `codes` that index `distinct`."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` each, to bound a task's working memory."""
    lengths = byte_lengths(texts)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // max_bytes, return_index=True
    )
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop)
    # Release unused Arrow memory, which an idle worker would otherwise retain.
    pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses workers across tasks, so each would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through libc, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def then_release(results: Iterator) -> Iterator:
    """Yield a task's results, then release its working memory."""
    yield from results
    release_memory()


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the working memory used to process a large group, then return its result."""
    release_memory()
    return result


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the length of each. Nulls are treated as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def texts_from_bytes(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Build a string array from concatenated bytes and per-text lengths. The inverse of `flatten_to_bytes`."""
    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]))
    return pa.LargeStringArray.from_buffers(len(lengths), offsets, pa.py_buffer(data))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace. Null and blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    )
    return TokenizedTexts(word_counts, encoded.indices.to_numpy(), encoded.dictionary)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def normalize_to_letters(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace every non-letter ASCII character with a space. Nulls become empty strings."""
    data, lengths = flatten_to_bytes(pc.utf8_lower(texts))
    translation_table = bytes(
        byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
    )
    return texts_from_bytes(data.tobytes().translate(translation_table), lengths)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for contiguous groups of the given sizes."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return group_indices, np.arange(len(group_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each group, for contiguous groups of the given sizes."""
    return np.diff(
        np.r_[0, np.cumsum(values, dtype=np.int64)][np.cumsum(counts)], prepend=0
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes, without copying them."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def find_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the lowest node in their connected component, given edges `src`-`dst`.

    Tasks use this to reduce their edges to at most one per node before the shuffle.
    """
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels
