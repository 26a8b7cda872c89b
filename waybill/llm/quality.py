"""Document quality classifier using histogram-based gradient-boosted trees over text statistics.

Statistics are computed for all documents on the executors. The trees are trained on a bounded
sample of the labelled documents and stored as flat arrays, so inference is vectorized across
both documents and trees.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    BATCH_BYTES,
    MEGABYTE,
    to_list_array,
    byte_lengths,
    iter_batch_slices,
    expand_group_indices,
    flatten_to_bytes,
    split_words,
)
from waybill.session import materialize

# Byte classes whose proportions are used as features. Unlisted ASCII bytes count as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "non_ascii": bytes(range(0x80, 0x100)),
}


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(byte_values)] = class_id
    data, lengths = flatten_to_bytes(texts)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), lengths)
        + byte_to_class[data]
    )
    counts = np.bincount(
        flat_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), -1)
    ratios = counts / np.maximum(lengths, 1)[:, None]
    return {"bytes": lengths} | {
        f"{class_name}_share": column
        for class_name, column in zip(_BYTE_CLASSES, ratios.T)
    }


def _repetition_ratios(
    text_indices: np.ndarray, codes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    keys, counts = np.unique(
        text_indices << 40 | codes.astype(np.int64) & (2**40 - 1), return_counts=True
    )
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, keys >> 40, counts)
    totals = np.maximum(np.bincount(text_indices, minlength=num_texts), 1)
    return np.bincount(keys >> 40, counts - 1, num_texts) / totals, max_counts / totals


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_indices, positions = expand_group_indices(words.counts)

    def mean_over_words(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        values = np.asarray(vocab_values, float)[words.codes]
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    lengths = pc.utf8_length(words.distinct).to_numpy().astype(float)
    mean_length = mean_over_words(lengths)
    duplicate_word_ratio, top_word_ratio = _repetition_ratios(
        text_indices, words.codes, len(texts)
    )
    ends = np.flatnonzero(positions >= 2)
    codes = words.codes.astype(np.int64)
    trigrams = (codes[ends - 2] * 0x2545F491 + codes[ends - 1]) * 0x4F6CDD1D + codes[
        ends
    ]
    duplicate_trigram_ratio, top_trigram_ratio = _repetition_ratios(
        text_indices[ends], trigrams, len(texts)
    )
    return {
        "words": words.counts,
        "mean_word_length": mean_length,
        "word_length_variance": mean_over_words(lengths**2) - mean_length**2,
        "short_word_share": mean_over_words(lengths <= 3),
        "plain_word_share": mean_over_words(pc.utf8_is_alpha(words.distinct)),
        "capitals_word_share": mean_over_words(pc.utf8_is_upper(words.distinct)),
        "repeated_word_share": duplicate_word_ratio,
        "commonest_word_share": top_word_ratio,
        "repeated_trigram_share": duplicate_trigram_ratio,
        "commonest_trigram_share": top_trigram_ratio,
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_empty = byte_lengths(lines) > 0
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(line_lists).to_numpy()
    )[is_non_empty]
    lines = lines.filter(is_non_empty)
    counts = np.bincount(text_indices, minlength=len(texts))
    data, lengths = flatten_to_bytes(lines)
    has_end_punctuation = np.isin(data[np.cumsum(lengths) - 1], list(b".!?"))
    duplicate_ratio, top_ratio = _repetition_ratios(
        text_indices, lines.dictionary_encode().indices.to_numpy(), len(texts)
    )
    return {
        "lines": counts,
        "mean_line_bytes": np.bincount(text_indices, lengths, len(texts))
        / np.maximum(counts, 1),
        "finished_line_share": np.bincount(
            text_indices, has_end_punctuation, len(texts)
        )
        / np.maximum(counts, 1),
        "repeated_line_share": duplicate_ratio,
        "commonest_line_share": top_ratio,
    }


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all statistics over each full text, keyed by name. All are 0 for a null or empty text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Materialize `doc_id` and a `statistics` array for each row of `documents`. Other columns are ignored."""

    @F.arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        chunks = (
            compute_text_statistics(texts[rows]).values()
            for rows in iter_batch_slices(texts, 2 * MEGABYTE)
        )
        matrix = np.concatenate(
            [np.stack(list(chunk), axis=1) for chunk in chunks]
        ).astype(np.float32)
        return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    return materialize(
        documents.select("doc_id", compute_statistics("text").alias("statistics"))
    )


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. `max_rows` caps the number of labelled documents used for training."""

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    ridge: float = 1.0
    min_leaf_rows: int = 5
    max_rows: int = 50_000


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node `i` has children `2i + 1` and `2i + 2`.

    A document goes to the right child if its feature value exceeds the node's threshold. Nodes
    with no useful split have an infinite threshold.
    """

    base_log_odds: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Predict a probability for each row, traversing all trees together one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(statistics), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                statistics, self.features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return 1 / (
            1
            + np.exp(
                -self.base_log_odds
                - self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
            )
        )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges, shifted halfway to the next value so a clean split has a margin on both sides."""
    sorted_values = np.sort(values.astype(float))
    quantiles = sorted_values[np.arange(1, num_bins) * len(values) // num_bins]
    return (
        quantiles
        + np.append(sorted_values, np.inf)[
            np.searchsorted(sorted_values, quantiles, "right")
        ]
    ) / 2


def _find_best_splits(
    histograms: np.ndarray, edges: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, ...]:
    """Return each node's best split feature and threshold from its gradient, hessian and row count histograms."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.ridge)

    cumulative = histograms.cumsum(axis=-1)
    left = cumulative[..., :-1]
    total = cumulative[..., -1:]
    right = total - left
    gains = (leaf_score(left) + leaf_score(right) - leaf_score(total)) * (
        np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    )
    features, bin_indices = np.unravel_index(
        gains.reshape(len(gains), -1).argmax(axis=1), edges.shape
    )
    return features, np.where(
        gains.max(axis=(1, 2)) > 1e-9, edges[features, bin_indices], np.inf
    )


def fit_forest(
    statistics: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit boosted trees with logistic loss, choosing each level's splits from gradient histograms.

    Empty input produces a forest with no trees, which predicts 0.5 for every document.
    """
    (num_rows, num_features), num_bins = statistics.shape, settings.bins
    num_trees = settings.trees if num_rows else 0
    num_leaves = 2**settings.depth
    forest = Forest(
        base_log_odds=float(np.log((labels.sum() + 1) / (num_rows - labels.sum() + 1))),
        features=np.zeros((num_trees, num_leaves - 1), np.int64),
        thresholds=np.full((num_trees, num_leaves - 1), np.inf),
        leaves=np.zeros((num_trees, num_leaves)),
    )
    if not num_rows:
        return forest

    edges = np.stack([_bin_edges(column, num_bins) for column in statistics.T])
    binned = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, statistics.T)
        ],
        axis=1,
    )
    flat_bins = binned + np.arange(num_features) * num_bins
    log_odds = np.full(num_rows, forest.base_log_odds)
    for tree in range(num_trees):
        predicted = 1 / (1 + np.exp(-log_odds))
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        weights = (
            np.repeat(gradients, num_features),
            np.repeat(hessians, num_features),
            None,
        )
        nodes = np.zeros(num_rows, np.int64)
        for level_size in 2 ** np.arange(settings.depth):
            node_bins = (flat_bins + nodes[:, None] * num_features * num_bins).ravel()
            histograms = np.stack(
                [
                    np.bincount(node_bins, weight, level_size * num_features * num_bins)
                    for weight in weights
                ]
            )
            features, thresholds = _find_best_splits(
                histograms.reshape(3, level_size, num_features, num_bins),
                edges,
                settings,
            )
            level = slice(level_size - 1, 2 * level_size - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                features,
                thresholds,
            )
            nodes = 2 * nodes + (
                statistics[np.arange(num_rows), features[nodes]] > thresholds[nodes]
            )
        gradient_sums = np.bincount(nodes, gradients, num_leaves)
        hessian_sums = np.bincount(nodes, hessians, num_leaves)
        forest.leaves[tree] = (
            -settings.learning_rate * gradient_sums / (hessian_sums + settings.ridge)
        )
        log_odds += forest.leaves[tree, nodes]
    return forest


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a forest on at most `settings.max_rows` documents that have a `quality` of 0 or 1 in `labels`.

    Null labels and labels with no matching document are ignored. Multiple labels for one `doc_id` are averaged.
    """
    mean_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    examples = materialize(statistics.join(mean_labels, "doc_id"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    downsampled = examples.filter(
        sample_key < settings.max_rows / max(examples.count(), 1)
    )
    sample = (
        downsampled.orderBy(sample_key, "statistics").limit(settings.max_rows).toArrow()
    )
    values = pc.list_flatten(sample["statistics"]).to_numpy()
    return fit_forest(
        values.reshape(len(sample), -1 if len(sample) else 0),
        sample["label"].to_numpy(),
        settings,
    )


def score_quality(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Return `doc_id` and `score` (probability of good quality) for each row from `compute_document_statistics`.

    The score depends only on the text. Null and empty texts are scored on all-zero statistics, and
    long texts are not truncated. Duplicate rows and rows with null ids are preserved. Empty input
    returns no rows.
    """

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(
            forest.probabilities(vectors.flatten().to_numpy().reshape(len(vectors), -1))
        )

    return statistics.select("doc_id", predict("statistics").alias("score"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% `held_out` split.

    `predicted` is 1 for scores at or above the threshold. Documents with a null id are scored, with null `held_out`.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    statistics = compute_document_statistics(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    forest = train_quality_model(
        statistics, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    scored = score_quality(statistics, forest)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
