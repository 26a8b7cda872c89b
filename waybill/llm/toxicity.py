"""Compression-based toxicity classifier, using one zstandard dictionary for toxic text and one for non-toxic text.

Each text is split into short, overlapping windows, and each window is compressed with both
dictionaries. A window that compresses a few bytes smaller with the toxic dictionary contains wording
specific to toxic texts. Logistic regression converts the number of windows that reach each savings
threshold into a calibrated probability.

Toxic documents consist mostly of non-toxic words, so dictionaries trained on whole documents would
differ far more by noise than by toxicity. A first pass therefore scores all short passages (word
n-grams) of the toxic texts, and zstandard trains the toxic dictionary on each text's top few. The
non-toxic dictionary is appended to it, so its contribution cancels out. Because toxic and non-toxic
words share substrings, a short checksum is appended to every word: a whole-word match then saves
clearly more bytes than partial matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    BATCH_BYTES,
    MEGABYTE,
    TokenizedTexts,
    to_list_array,
    iter_batch_slices,
    expand_group_indices,
    flatten_to_bytes,
    normalize_to_letters,
    split_words,
)

WINDOW_BYTES = 128
WINDOW_STRIDE = 104
CHECKSUM_BYTES = 6
SAVING_THRESHOLDS = range(1, 13)

_ORDINARY_DICTIONARY_BYTES = 2**16
_TOXIC_DICTIONARY_BYTES = 2**13
_SEGMENT_BYTES = 256
# Maximum words per toxic passage, and maximum training passages per toxic text.
_PASSAGE_WORDS, _PASSAGES_PER_TEXT = 4, 4
# Minimum ratio of a passage's frequency in toxic text to its frequency in non-toxic text.
_TOXIC_RATIO = 20
_CALIBRATION_FOLDS = 5
# In a trained dictionary, the content follows the three initial repeat offsets 1, 4 and 8 (RFC 8878).
_END_OF_DICTIONARY_HEADER = np.array([1, 4, 8], "<u4").tobytes()


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the trained toxic and non-toxic dictionaries."""

    toxic: bytes
    ordinary: bytes

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Build the toxic and non-toxic compressors. Padding keeps the non-toxic content at the same offsets in both."""
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=6,
            window_log=17,
            hash_log=17,
            chain_log=16,
            search_log=6,
        )
        compressors = []
        for prefix in (self.toxic, bytes(len(self.toxic))):
            content = bytes(8) + prefix + bytes(8) + self.ordinary
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )
        return compressors


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic regression weights for the output of `compute_window_features`."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray


def _train_dictionary(samples: list[bytes], size: int, segment_bytes: int) -> bytes:
    """Train a zstandard dictionary and return its raw content. Samples are repeated if there are too few to train on."""
    total_bytes = sum(map(len, samples))
    if not total_bytes:
        return b""
    trained = zstandard.train_dictionary(
        size,
        samples * (8 * size // total_bytes + 1),
        k=segment_bytes,
        d=6,
        split_point=1.0,
    )
    return trained.as_bytes().partition(_END_OF_DICTIONARY_HEADER)[2]


def _append_checksums(words: pa.Array) -> list[bytes]:
    encoded_words = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [
        word + xxhash.xxh3_64_digest(word)[:CHECKSUM_BYTES] for word in encoded_words
    ]


def _build_compressor_input(words: TokenizedTexts) -> pa.Array:
    """Encode each text as space-separated words with checksums, plus a leading and a trailing space."""
    checksummed = pa.array(_append_checksums(words.distinct), pa.large_binary())
    space = pa.scalar(b" ", checksummed.type)
    empty = pa.scalar(b"", checksummed.type)
    joined = pc.binary_join(
        to_list_array(checksummed.take(words.codes), words.counts), space
    )
    return pc.binary_join_element_wise(empty, joined, empty, space)


class _Passages(NamedTuple):
    """Distinct n-grams of `length` words per text: the n-gram id (`number`), `text` index and `start` offset."""

    length: int
    number: np.ndarray
    text: np.ndarray
    start: np.ndarray


def _iter_passages(words: TokenizedTexts) -> Iterator[_Passages]:
    text_ids, positions = expand_group_indices(words.counts)
    starts, ngram_ids = np.arange(len(text_ids)), np.zeros(len(text_ids), np.int64)
    for length in range(1, _PASSAGE_WORDS + 1):
        in_bounds = positions[starts] + length <= words.counts[text_ids[starts]]
        starts = starts[in_bounds]
        ngram_ids = pd.factorize(
            ngram_ids[in_bounds] << 32 | words.codes[starts + length - 1]
        )[0]
        is_first = ~pd.Index(ngram_ids << 32 | text_ids[starts]).duplicated()
        # Prune n-grams that occur in only one text: neither they nor their extensions carry any signal.
        is_shared = np.bincount(ngram_ids, is_first)[ngram_ids] > 1
        yield _Passages(
            length,
            *(
                column[is_first & is_shared]
                for column in (ngram_ids, text_ids[starts], starts)
            ),
        )
        starts, ngram_ids = starts[is_shared], ngram_ids[is_shared]


def _select_toxic_passages(
    words: TokenizedTexts,
    passages: list[_Passages],
    is_toxic: np.ndarray,
    is_train: np.ndarray,
) -> TokenizedTexts:
    """Return the top-scoring passages of each toxic training text, preferring longer passages on ties.

    A passage's score is the number of toxic texts that contain it. It is excluded if it is too common in
    non-toxic texts, or if its count could be due to chance given how many passages are equally frequent.
    """
    toxic_share = words.counts[is_toxic & is_train].sum() / max(
        words.counts[is_train].sum(), 1
    )
    candidates = []
    for length, ngram_id, text_id, start in passages:
        in_toxic = (is_toxic & is_train)[text_id]
        toxic_freq = np.bincount(ngram_id, in_toxic)
        doc_freq = np.bincount(ngram_id, is_train[text_id]).astype(np.int64)
        expected_by_chance = np.bincount(doc_freq)[doc_freq] * toxic_share**toxic_freq
        meets_ratio = (
            toxic_freq * (1 - toxic_share)
            >= _TOXIC_RATIO * (doc_freq - toxic_freq) * toxic_share
        )
        is_informative = meets_ratio & (toxic_freq > 1) & (expected_by_chance < 1)
        columns = np.stack(
            [
                start,
                np.full(len(start), -length),
                -toxic_freq[ngram_id].astype(np.int64),
                text_id,
            ]
        )
        candidates.append(columns[:, in_toxic & is_informative[ngram_id]])
    candidates = np.hstack(candidates)
    starts, neg_lengths, _, text_ids = candidates[:, np.lexsort(candidates)]
    is_top_k = expand_group_indices(np.bincount(text_ids))[1] < _PASSAGES_PER_TEXT
    passage_ids, positions = expand_group_indices(-neg_lengths[is_top_k])
    used_codes, codes = np.unique(
        words.codes[starts[is_top_k][passage_ids] + positions], return_inverse=True
    )
    return TokenizedTexts(
        -neg_lengths[is_top_k], codes, words.distinct.take(used_codes)
    )


def compute_window_savings(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the bytes saved by the toxic dictionary for every window of every text."""
    data, lengths = flatten_to_bytes(
        _build_compressor_input(split_words(normalize_to_letters(texts)))
    )
    text_ids, positions = expand_group_indices(
        np.maximum(-(-(lengths - WINDOW_BYTES) // WINDOW_STRIDE) + 1, 1)
    )
    offsets = np.maximum(
        np.minimum(positions * WINDOW_STRIDE, lengths[text_ids] - WINDOW_BYTES), 0
    )
    starts = (np.cumsum(lengths) - lengths)[text_ids] + offsets
    segments = np.stack([starts, np.minimum(lengths[text_ids], WINDOW_BYTES)], axis=1)
    windows = zstandard.BufferWithSegments(
        data.tobytes(), segments.astype(np.uint64).tobytes()
    )
    toxic_sizes, ordinary_sizes = (
        np.fromiter(
            map(len, compressor.multi_compress_to_buffer(windows)),
            np.int64,
            len(text_ids),
        )
        for compressor in compressors
    )
    return text_ids, ordinary_sizes - toxic_sizes


def compute_window_features(
    texts: pa.Array, dictionaries: CompressionDictionaries
) -> np.ndarray:
    """Return features per text: scaled count and share of windows at each threshold, log window count and intercept."""
    features = np.ones((len(texts), 2 * len(SAVING_THRESHOLDS) + 2))
    compressors = dictionaries.compressors()
    for batch_slice in iter_batch_slices(texts, 2 * MEGABYTE):
        text_ids, savings = compute_window_savings(texts[batch_slice], compressors)
        window_counts = np.bincount(text_ids)[:, None]
        hits = np.stack(
            [
                np.bincount(text_ids, savings >= threshold)
                for threshold in SAVING_THRESHOLDS
            ],
            axis=1,
        )
        features[batch_slice, :-1] = np.hstack(
            [np.log1p(hits), np.sqrt(hits / window_counts), np.log(window_counts)]
        )
    return features


def _calibrate(
    features: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method. Empty input yields all-zero weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (sample_weights * (predicted - is_toxic)) + ridge * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def fit_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, toxic_share: float
) -> ToxicityModel:
    """Train the dictionaries on labelled texts and calibrate to the class prior `toxic_share`.

    Calibration uses out-of-fold features: each text is compressed with a toxic dictionary trained without it.
    """
    words = split_words(normalize_to_letters(texts))
    passages = list(_iter_passages(words))
    ordinary_text = flatten_to_bytes(
        _build_compressor_input(words).filter(~is_toxic & (words.counts > 0))
    )[0].tobytes()
    chunks = [
        ordinary_text[start : start + _SEGMENT_BYTES]
        for start in range(0, len(ordinary_text), _SEGMENT_BYTES)
    ]
    ordinary_dict = _train_dictionary(
        chunks, _ORDINARY_DICTIONARY_BYTES, segment_bytes=32
    )

    def build_dictionaries(is_train: np.ndarray) -> CompressionDictionaries:
        samples = _build_compressor_input(
            _select_toxic_passages(words, passages, is_toxic, is_train)
        ).to_pylist()
        return CompressionDictionaries(
            _train_dictionary(samples, _TOXIC_DICTIONARY_BYTES, _SEGMENT_BYTES),
            ordinary_dict,
        )

    folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
    fold_order = np.argsort(folds, kind="stable")
    features = np.vstack(
        [
            compute_window_features(
                texts.filter(folds == fold), build_dictionaries(folds != fold)
            )
            for fold in range(_CALIBRATION_FOLDS)
        ]
    )
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    sample_weights = (
        len(texts) * np.where(is_toxic, toxic_share, 1 - toxic_share) / class_sizes
    )
    return ToxicityModel(
        build_dictionaries(folds >= 0),
        _calibrate(features, is_toxic[fold_order], sample_weights[fold_order]),
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 3_000,
    bytes_per_class: int = 8 * MEGABYTE,
) -> ToxicityModel:
    """Fit a model on a sample of the `documents` labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The sample is collected to the driver. It has about `documents_per_class` whole texts per class,
    capped at `bytes_per_class` bytes. Texts are deduplicated. Null labels and null or empty texts
    are skipped, and a document is toxic if any of its labels is. With no training data, the model
    scores every text 0.5.
    """
    doc_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
    )
    toxic_count, ordinary_count = doc_labels.agg(
        F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
    ).first()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    sampled_labels = doc_labels.where(
        sample_key * F.when(F.col("is_toxic"), toxic_count).otherwise(ordinary_count)
        < documents_per_class
    )
    sampled_labels = sampled_labels.orderBy(sample_key).limit(4 * documents_per_class)

    class_window = Window.partitionBy("is_toxic").orderBy("order")
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.octet_length("text").between(1, bytes_per_class))
        .groupBy("text")
        .agg(F.max("is_toxic").alias("is_toxic"))
        .withColumn("order", F.xxhash64("text"))
        .withColumn("bytes_so_far", F.sum(F.octet_length("text")).over(class_window))
        .where(F.col("bytes_so_far") <= bytes_per_class)
        .toArrow()
        .sort_by("order")
    )
    texts = sample["text"].combine_chunks()
    is_toxic = sample["is_toxic"].to_numpy().astype(bool)
    return fit_toxicity_model(
        texts, is_toxic, toxic_count / max(toxic_count + ordinary_count, 1)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that `text` is toxic.

    Windows cover the full text regardless of length. Null is treated as empty text: one window with
    zero savings. Rows are scored independently, including duplicates. Empty input returns no rows.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                1
                + np.tanh(
                    compute_window_features(texts, model.dictionaries)
                    @ model.weights
                    / 2
                )
            )
            / 2
        )

    return documents.withColumn("score", score("text"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% `held_out` split.

    A score equal to the threshold is `predicted` as 1. Documents with a null id are scored and have a null `held_out`.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
