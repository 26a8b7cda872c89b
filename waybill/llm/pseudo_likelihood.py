"""Score documents by their pseudo-likelihood under a small masked language model.

A fixed-window network predicts a word from its left and right context. A document's score is the sum
of the log-probabilities of all its words, each conditioned on its context.

The model is fitted on the full corpus. Spark counts all words, and the counts stay in a DataFrame
that grows with the corpus. The network is then trained in rounds. Each round's documents are hash-partitioned
by content into shards of a target size, so the model does not depend on the input partitioning.
One task per shard runs Adagrad in NumPy with a random fraction of the words masked, and Spark
averages the tasks' updates to both the weights and the optimizer state.

Texts are split on ASCII whitespace and lowercased. The most frequent words each have their own id. The
rest, the tail, are hashed into the remaining ids, both as context and as target. The network predicts an
id, and a tail word's probability given that id comes from the counts. The most frequent tail words are
scored from a bounded lookup table ("listed"), and the rest through a join ("unlisted"). Only words found
nowhere else in the corpus fall back to a byte-level model, which penalizes unknown strings.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    BATCH_BYTES,
    MEGABYTE,
    TokenizedTexts,
    to_list_array,
    iter_batch_slices,
    flatten_to_bytes,
    split_words,
)
from waybill.llm.resources import shuffles_freed
from waybill.session import materialize, scratch_scope

# Longer words always go in the tail, which keeps the vocabulary sent to every task small.
MAX_WORD_BYTES = 64
# Maximum number of tail words sent to scoring tasks with their counts: 22 MB if all have the maximum length.
MAX_LISTED_WORDS = 2**18

_SCORING_BLOCK = 2_048
_WEIGHTS_PER_ROW = 2_048


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    The context is `reach` words on each side. A hierarchical softmax predicts one of `classes` groups of ids
    and then one of the `class_size` ids in that group. Up to `common_words` words have their own id, and the
    tail shares the rest. An epoch reads every document once, split over `rounds` rounds, and masks a
    `mask_rate` fraction of the words. Each task trains on about `shard_bytes` of text per round.
    """

    reach: int = 2
    hidden: int = 32
    classes: int = 128
    class_size: int = 64
    common_words: int = 4_096
    epochs: int = 1
    rounds: int = 3
    mask_rate: float = 0.15
    shard_bytes: int = 16 * MEGABYTE
    batch_size: int = 8_192
    learning_rate: float = 0.1
    seed: int = 0


class _Layers(NamedTuple):
    """Views into the flat weights. `inputs` has one embedding table per context position, whose last row is for padding."""

    inputs: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray
    word_weights: np.ndarray
    word_biases: np.ndarray


def _layer_shapes(settings: NetworkSettings) -> list[tuple[int, ...]]:
    num_classes = settings.classes
    class_size = settings.class_size
    hidden_size = settings.hidden
    embedding_shape = (2 * settings.reach, num_classes * class_size + 1, hidden_size)
    return [
        embedding_shape,
        (num_classes, hidden_size),
        (num_classes, 1),
        (num_classes, class_size, hidden_size),
        (num_classes, class_size, 1),
    ]


def _unpack_layers(weights: np.ndarray, settings: NetworkSettings) -> _Layers:
    shapes = _layer_shapes(settings)
    parts = np.split(weights, np.cumsum([math.prod(shape) for shape in shapes]))
    return _Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Vocabulary, network weights and tail statistics. `words[i]` has id `i`; other words hash into the remaining ids.

    `tail` holds each remaining `word` of the corpus with its `count` and the `total` count for its id. It
    is a DataFrame, so it is omitted from the copy of the model sent to tasks. `unseen_share` is the
    fraction of a hashed id's probability mass reserved for unseen words. These are scored with `spelling`,
    which holds the log-probability of each byte, followed by that of the end-of-word symbol.
    """

    settings: NetworkSettings
    words: pa.Array
    spelling: np.ndarray
    weights: np.ndarray
    tail: DataFrame | None = None
    unseen_share: float = 0.5


class _EncodedTexts(NamedTuple):
    """One `sequence` of ids with padding around each text, plus each word's position (`places`) and text index (`owners`)."""

    sequence: np.ndarray
    places: np.ndarray
    owners: np.ndarray


def _encode(
    texts: pa.Array | TokenizedTexts, model: MaskedLanguageModel
) -> _EncodedTexts:
    words = (
        texts
        if isinstance(texts, TokenizedTexts)
        else split_words(pc.utf8_lower(texts))
    )
    settings = model.settings
    pad_id = settings.classes * settings.class_size
    ids = pc.index_in(words.distinct, model.words).fill_null(-1).to_numpy().copy()
    tail_words = (
        words.distinct.filter(ids < 0)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(zlib.crc32, tail_words), np.int64, len(tail_words))
    ids[ids < 0] = len(model.words) + hashes % (pad_id - len(model.words))

    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    positions = np.arange(len(text_indices)) + settings.reach * (text_indices + 1)
    sequence = np.full(
        len(text_indices) + settings.reach * (len(words.counts) + 1), pad_id, np.int32
    )
    sequence[positions] = ids[words.codes]
    return _EncodedTexts(sequence, positions, text_indices)


def _get_context_ids(
    sequence: np.ndarray, positions: np.ndarray, context_radius: int
) -> list[np.ndarray]:
    """Return the context ids on both sides of each position, excluding the position itself."""
    return [
        sequence[positions + offset]
        for offset in range(-context_radius, context_radius + 1)
        if offset
    ]


def _compute_hidden_layer(layers: _Layers, contexts: list[np.ndarray]) -> np.ndarray:
    embedding_sum = layers.inputs[0].take(contexts[0], axis=0)
    for embedding_table, ids in zip(layers.inputs[1:], contexts[1:]):
        embedding_sum += embedding_table.take(ids, axis=0)
    return np.tanh(embedding_sum, out=embedding_sum)


def _softmax(weights: np.ndarray, biases: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Apply a linear layer and softmax, returning probabilities with one row per outcome and one column per example."""
    logits = weights @ hidden.T
    logits += biases
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _group_by_class(
    ids: np.ndarray, settings: NetworkSettings
) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Return the indices that sort examples by word class, and a (class, start, stop) range for each non-empty class."""
    class_ids = (ids // settings.class_size).astype(np.uint16)
    bounds = enumerate(pairwise([0, *np.cumsum(np.bincount(class_ids)).tolist()]))
    class_ranges = [
        (word_class, start, stop)
        for word_class, (start, stop) in bounds
        if stop > start
    ]
    return np.argsort(class_ids, kind="stable"), class_ranges


def word_log_probabilities(
    texts: pa.Array | TokenizedTexts, model: MaskedLanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and the log-probability of its id given its context, in input order.

    `texts` may be raw strings or already lowercased and tokenized.
    """
    encoded = _encode(texts, model)
    settings = model.settings
    layers = _unpack_layers(model.weights, settings)
    ids = encoded.sequence[encoded.places]
    sort_order, class_ranges = _group_by_class(ids, settings)
    probabilities = np.zeros(len(ids))
    for word_class, class_start, class_stop in class_ranges:
        for start in range(class_start, class_stop, _SCORING_BLOCK):
            block = sort_order[start : min(start + _SCORING_BLOCK, class_stop)]
            hidden = _compute_hidden_layer(
                layers,
                _get_context_ids(
                    encoded.sequence, encoded.places[block], settings.reach
                ),
            )
            class_probs = _softmax(layers.class_weights, layers.class_biases, hidden)[
                word_class
            ]
            within_class_probs = _softmax(
                layers.word_weights[word_class], layers.word_biases[word_class], hidden
            )
            probabilities[block] = (
                class_probs
                * within_class_probs[
                    ids[block] % settings.class_size, np.arange(len(block))
                ]
            )
    return encoded.owners, np.log(np.maximum(probabilities, np.finfo(np.float32).tiny))


def _loss_gradient(
    weights: np.ndarray,
    sequence: np.ndarray,
    positions: np.ndarray,
    settings: NetworkSettings,
) -> np.ndarray:
    """Compute the gradient of the summed cross-entropy loss for the words at `positions` by backpropagation."""
    gradient = np.zeros_like(weights)
    layers = _unpack_layers(weights, settings)
    layer_grads = _unpack_layers(gradient, settings)
    sort_order, class_ranges = _group_by_class(sequence[positions], settings)
    ids = sequence[positions[sort_order]]
    contexts = _get_context_ids(sequence, positions[sort_order], settings.reach)
    hidden = _compute_hidden_layer(layers, contexts)

    logit_grad = _softmax(layers.class_weights, layers.class_biases, hidden)
    logit_grad[ids // settings.class_size, np.arange(len(ids))] -= 1
    layer_grads.class_weights[:], layer_grads.class_biases[:, 0] = (
        logit_grad @ hidden,
        logit_grad.sum(axis=1),
    )
    hidden_grad = logit_grad.T @ layers.class_weights
    for word_class, start, stop in class_ranges:
        logit_grad = _softmax(
            layers.word_weights[word_class],
            layers.word_biases[word_class],
            hidden[start:stop],
        )
        logit_grad[ids[start:stop] % settings.class_size, np.arange(stop - start)] -= 1
        layer_grads.word_weights[word_class] = logit_grad @ hidden[start:stop]
        layer_grads.word_biases[word_class, :, 0] = logit_grad.sum(axis=1)
        hidden_grad[start:stop] += logit_grad.T @ layers.word_weights[word_class]

    hidden_grad *= 1 - hidden**2
    for embedding_grad, context in zip(layer_grads.inputs, contexts):
        flat_indices = context[:, None] * settings.hidden + np.arange(settings.hidden)
        np.add.at(embedding_grad.reshape(-1), flat_indices.ravel(), hidden_grad.ravel())
    return gradient


def count_words(documents: DataFrame) -> DataFrame:
    """Return each `word` in the corpus with its `count`. Counts are pre-aggregated map-side before the shuffle."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch[0], BATCH_BYTES):
                words = split_words(pc.utf8_lower(batch[0][chunk]))
                yield pa.record_batch(
                    {"word": words.distinct, "count": np.bincount(words.codes)}
                )

    partial_counts = documents.select("text").mapInArrow(
        count_partition_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _byte_log_probabilities(word_counts: DataFrame) -> np.ndarray:
    """Return the log-probability of each byte, followed by that of the end-of-word symbol, weighted by word frequency."""

    def count_partition_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, lengths), counts = (
                flatten_to_bytes(batch["word"]),
                batch["count"].to_numpy(),
            )
            partial_counts = np.append(
                np.bincount(data, np.repeat(counts, lengths), 256), counts.sum()
            )
            yield pa.record_batch(
                {"symbol": np.arange(257), "uses": partial_counts.astype(np.int64)}
            )

    totals = (
        word_counts.mapInArrow(count_partition_bytes, "symbol long, uses long")
        .groupBy("symbol")
        .sum("uses")
        .toArrow()
    )
    symbol_counts = np.ones(257)
    symbol_counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log(symbol_counts / symbol_counts.sum())


def _initialize_model(
    documents: DataFrame, settings: NetworkSettings
) -> MaskedLanguageModel:
    """Build the vocabulary and tail statistics, and initialize the model to predict unigram frequencies."""
    vocab_size = settings.classes * settings.class_size
    with scratch_scope(documents.sparkSession) as materialize_result:
        word_counts = materialize(count_words(documents))
        top_words = materialize(
            word_counts.filter(F.octet_length("word") <= MAX_WORD_BYTES)
            .orderBy(F.desc("count"), "word")
            .limit(min(settings.common_words, vocab_size - 1))
        )
        sorted_top_words = top_words.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        words = sorted_top_words["word"].combine_chunks()

        # Must match the hash in `_encode`.
        tail_id = len(words) + F.crc32(F.col("word").cast("binary")) % (
            vocab_size - len(words)
        )
        tail = word_counts.join(F.broadcast(top_words), "word", "left_anti").withColumn(
            "id", tail_id
        )
        counts_by_id = materialize(
            tail.groupBy("id").agg(
                F.sum("count").alias("total"),
                F.count_if(F.col("count") == 1).alias("seen_once"),
            )
        )
        tail = materialize_result(
            tail.join(F.broadcast(counts_by_id), "id").select("word", "count", "total")
        )
        tail_totals = counts_by_id.toArrow()
        byte_log_probs = _byte_log_probabilities(word_counts)

    # Good-Turing estimate: unseen words are about as frequent as words seen exactly once.
    unseen_count = tail_totals["seen_once"].to_numpy().sum() + 1
    unseen_share = float(
        unseen_count / (tail_totals["total"].to_numpy().sum() + unseen_count + 1)
    )
    counts = np.full(vocab_size, 1 / (vocab_size - len(words)))
    counts[: len(words)] = sorted_top_words["count"].to_numpy()
    counts[tail_totals["id"].to_numpy()] += tail_totals["total"].to_numpy()
    counts_by_class = counts.reshape(settings.classes, -1)

    weights = np.zeros(sum(map(math.prod, _layer_shapes(settings))), np.float32)
    layers = _unpack_layers(weights, settings)
    rng = np.random.default_rng(settings.seed)
    layers.inputs[:] = rng.normal(0, 0.05, layers.inputs.shape)
    layers.class_biases[:, 0] = np.log(counts_by_class.sum(axis=1) / counts.sum())
    layers.word_biases[..., 0] = np.log(
        counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
    )
    return MaskedLanguageModel(
        settings, words, byte_log_probs, weights, tail, unseen_share
    )


def _train_round(
    shards: DataFrame, model: MaskedLanguageModel, state: np.ndarray, step: int
) -> np.ndarray:
    """Train a copy of the network on each shard and average the updates, weighted by the number of examples.

    `state` has two rows: the weights and Adagrad's accumulated squared gradients. Returns the updated state.
    """
    settings = model.settings

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state, num_examples = state.copy(), 0
        weights, squared_grad_sums = local_state
        rng = np.random.default_rng(
            [settings.seed, step, TaskContext.get().partitionId()]
        )
        for batch in batches:
            for chunk in iter_batch_slices(batch[0], BATCH_BYTES):
                encoded = _encode(batch[0][chunk], model)
                masked_positions = rng.permutation(
                    encoded.places[rng.random(len(encoded.places)) < settings.mask_rate]
                )
                for start in range(0, len(masked_positions), settings.batch_size):
                    positions = masked_positions[start : start + settings.batch_size]
                    gradient = _loss_gradient(
                        weights, encoded.sequence, positions, settings
                    )
                    squared_grad_sums += gradient**2
                    weights -= (
                        settings.learning_rate * gradient / np.sqrt(squared_grad_sums)
                    )
                num_examples += len(masked_positions)
        if num_examples:
            offsets = np.arange(0, local_state.size, _WEIGHTS_PER_ROW)
            updates = to_list_array(
                (local_state - state).ravel(), np.diff(offsets, append=local_state.size)
            )
            yield pa.record_batch(
                {
                    "start": offsets,
                    "examples": np.full(len(offsets), num_examples),
                    "change": updates,
                }
            )

    def average_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, num_examples = 0.0, 0
        for batch in batches:
            weighted_sum += batch["examples"].to_numpy() @ batch[
                "change"
            ].flatten().to_numpy().reshape(len(batch), -1)
            num_examples += pc.sum(batch["examples"]).as_py()
        yield pa.record_batch(
            {
                "start": [key[0].as_py()],
                "change": [(weighted_sum / num_examples).astype(np.float32)],
            }
        )

    updates = (
        shards.mapInArrow(train_shard, "start long, examples long, change array<float>")
        .groupBy("start")
        .applyInArrow(average_updates, "start long, change array<float>")
        .toArrow()
        .sort_by("start")
    )
    return (
        state + pc.list_flatten(updates["change"]).to_numpy().reshape(2, -1)
        if updates
        else state
    )


def train_masked_model(
    documents: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> MaskedLanguageModel:
    """Train a model on the `text` column of `documents`. If there are no words, the model is returned untrained.

    Only the common words and the weights, both bounded by `settings`, are collected to the driver. The
    tail is a scratch table, so the model is only valid within the enclosing `scratch_scope`, if any.
    """
    # Include `doc_id` in the hash so that duplicate texts with different ids are spread across shards.
    key_columns = [name for name in ("doc_id", "text") if name in documents.columns]
    texts = documents.select("text", F.xxhash64(*key_columns).alias("draw"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(text_bytes / settings.rounds / settings.shard_bytes)
    with shuffles_freed(documents.sparkSession):
        model = _initialize_model(texts, settings)
        vocab_only_model = replace(model, weights=np.zeros(0), tail=None)
        state = np.stack([model.weights, np.ones_like(model.weights)])
        for step in range(settings.epochs * settings.rounds):
            round_texts = texts.filter(
                F.pmod(F.shiftright("draw", 40), F.lit(settings.rounds))
                == step % settings.rounds
            )
            shards = round_texts.repartitionById(
                num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
            )
            state = _train_round(
                shards.sortWithinPartitions("draw").select("text"),
                vocab_only_model,
                state,
                step,
            )
    return replace(model, weights=state[0])


def _split_tail(
    tail: DataFrame, max_listed_words: int
) -> tuple[pa.RecordBatch, DataFrame]:
    """Split the tail into a lookup table of up to `max_listed_words` most frequent words and a DataFrame of the rest."""
    is_short = F.octet_length("word") <= MAX_WORD_BYTES
    count_histogram = (
        tail.filter(is_short).groupBy("count").agg(F.count("*").alias("words"))
    )
    top_counts = (
        count_histogram.orderBy(F.desc("count")).limit(max_listed_words + 1).toArrow()
    )
    excluded_counts = top_counts["count"].to_numpy()[
        np.cumsum(top_counts["words"].to_numpy()) > max_listed_words
    ]
    is_listed = is_short & (F.col("count") > int(excluded_counts.max(initial=0)))
    tail_lookup = tail.filter(is_listed).toArrow()
    return pa.record_batch(
        {name: tail_lookup[name].combine_chunks() for name in tail.columns}
    ), tail.filter(~is_listed)


def _score_listed_tail_words(
    words: TokenizedTexts,
    model: MaskedLanguageModel,
    tail_lookup: pa.RecordBatch,
    in_corpus: bool,
) -> np.ndarray:
    """Sum log P(word | id) per text over the words in `tail_lookup`, using the same formula as `_score_unlisted_tail_words`."""
    num_texts = len(words.counts)
    lookup_indices = (
        pc.index_in(words.distinct, tail_lookup["word"])
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    text_indices = np.repeat(np.arange(num_texts), words.counts)
    is_listed = lookup_indices >= 0
    pair_keys, term_freqs = np.unique(
        lookup_indices[is_listed].astype(np.int64) * num_texts
        + text_indices[is_listed],
        return_counts=True,
    )
    lookup_indices, text_indices = np.divmod(pair_keys, num_texts)

    held_out = term_freqs if in_corpus else 0
    count = tail_lookup["count"].to_numpy()[lookup_indices] - held_out
    total = tail_lookup["total"].to_numpy()[lookup_indices] - held_out
    is_seen = count > 0
    log_probs = np.empty(len(pair_keys))
    log_probs[is_seen] = np.log(count[is_seen] / total[is_seen]) + math.log1p(
        -model.unseen_share
    )
    data, lengths = flatten_to_bytes(tail_lookup["word"].take(lookup_indices[~is_seen]))
    fallback_log_probs = (
        np.add.reduceat(model.spelling[data], np.cumsum(lengths) - lengths)
        + model.spelling[-1]
    )
    log_probs[~is_seen] = fallback_log_probs + math.log(model.unseen_share)
    return np.bincount(text_indices, term_freqs * log_probs, num_texts)


def _score_unlisted_tail_words(
    texts: DataFrame,
    model: MaskedLanguageModel,
    listed_words: pa.Array,
    unlisted_tail: DataFrame,
    in_corpus: bool,
) -> DataFrame:
    """Return `within_ids`, the sum of log P(word | id) over unlisted tail words, for each `row` that contains any."""
    scored_words = pa.chunked_array([model.words, listed_words])

    def build_inverted_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Shuffle each word only once per chunk, with the ids of the rows that contain it and its frequency in each.
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], BATCH_BYTES):
                row_ids = batch["row"][chunk].to_numpy()
                words = split_words(pc.utf8_lower(batch["text"][chunk]))
                is_unlisted = ~pc.is_in(words.distinct, scored_words).to_numpy(
                    zero_copy_only=False
                )
                pair_keys = words.codes.astype(np.int64) * len(row_ids) + np.repeat(
                    np.arange(len(row_ids)), words.counts
                )
                pair_keys, term_freqs = np.unique(
                    pair_keys[is_unlisted[words.codes]], return_counts=True
                )
                codes, text_indices = np.divmod(pair_keys, len(row_ids))
                lengths = np.bincount(codes, minlength=len(is_unlisted))[is_unlisted]
                columns = [
                    words.distinct.filter(is_unlisted),
                    to_list_array(row_ids[text_indices], lengths),
                    to_list_array(term_freqs, lengths),
                ]
                yield pa.record_batch(columns, ["word", "rows", "times"])

    # Decode as Latin-1 to get exactly one character per byte.
    characters = F.split(F.decode(F.col("word").cast("binary"), "ISO-8859-1"), "")
    *byte_log_probs, end_log_prob = model.spelling.tolist()
    fallback_log_prob = F.aggregate(
        characters,
        F.lit(end_log_prob),
        lambda acc, byte: acc + F.lit(byte_log_probs)[F.ascii(byte)],
    )
    held_out = F.col("times") if in_corpus else F.lit(0)
    count = F.col("count") - held_out
    total = F.col("total") - held_out
    seen_log_prob = F.log(count / total) + math.log1p(-model.unseen_share)
    log_prob = F.when(count > 0, seen_log_prob).otherwise(
        fallback_log_prob + math.log(model.unseen_share)
    )
    # In-corpus words with a count of 1 use the byte-level fallback just like unmatched words, so drop them before the join.
    tail_counts = (
        unlisted_tail.filter(F.col("count") > 1) if in_corpus else unlisted_tail
    )
    return (
        texts.mapInArrow(
            build_inverted_index, "word string, rows array<long>, times array<long>"
        )
        .join(tail_counts, "word", "left")
        .select(
            "word",
            "count",
            "total",
            F.inline(F.arrays_zip("rows", "times")).alias("row", "times"),
        )
        .select("row", (F.col("times") * log_prob).alias("log_share"))
        .groupBy("row")
        .agg(F.sum("log_share").alias("within_ids"))
    )


def score_pseudo_likelihood(
    documents: DataFrame,
    model: MaskedLanguageModel,
    in_corpus: bool = False,
    max_listed_words: int = MAX_LISTED_WORDS,
) -> DataFrame:
    """Add `n_tokens`, summed `log_likelihood` and `log_perplexity` columns to `documents`, computed over the full `text`.

    Set `in_corpus` if the model was trained on these documents. Each document's own occurrences are then
    subtracted from the tail word counts (leave-one-out), so junk text cannot inflate its own score. Up to
    `max_listed_words` tail words are scored without a shuffle; this limit does not affect the scores.

    A null or blank text has 0 tokens, a log-likelihood of 0 and a null perplexity. Every row, including
    duplicates, is scored on its text alone. Existing columns with the output names are overwritten,
    and empty input returns no rows.
    """
    executor_model = replace(model, tail=None)
    tail_lookup, unlisted_tail = _split_tail(model.tail, max_listed_words)

    @F.arrow_udf("struct<n_tokens: long, total: double>")
    def score(texts: pa.Array) -> pa.Array:
        num_tokens = np.zeros(len(texts), np.int64)
        totals = np.zeros(len(texts))
        for chunk in iter_batch_slices(texts, BATCH_BYTES):
            words = split_words(pc.utf8_lower(texts[chunk]))
            totals[chunk] = _score_listed_tail_words(
                words, executor_model, tail_lookup, in_corpus
            )
            text_indices, log_probs = word_log_probabilities(words, executor_model)
            num_tokens[chunk] = np.bincount(
                text_indices, minlength=chunk.stop - chunk.start
            )
            totals[chunk] += np.bincount(
                text_indices, log_probs, chunk.stop - chunk.start
            )
        return pa.StructArray.from_arrays([num_tokens, totals], ["n_tokens", "total"])

    row_id = F.monotonically_increasing_id().alias("row")
    text = F.col("document.text").alias("text")
    indexed_documents = materialize(
        documents.select(row_id, F.struct("*").alias("document"))
    )
    num_tokens = F.col("scored.n_tokens")
    log_likelihood = F.col("scored.total") + F.coalesce("within_ids", F.lit(0.0))
    score_columns = {
        "n_tokens": num_tokens,
        "log_likelihood": log_likelihood,
        "log_perplexity": F.try_divide(-log_likelihood, num_tokens),
    }
    output_columns = {
        name: F.col("document")[name] for name in documents.columns
    } | score_columns
    unlisted_scores = _score_unlisted_tail_words(
        indexed_documents.select("row", text),
        model,
        tail_lookup["word"],
        unlisted_tail,
        in_corpus,
    )
    return (
        indexed_documents.withColumn("scored", score(text))
        .join(unlisted_scores, "row", "left")
        .select(*(column.alias(name) for name, column in output_columns.items()))
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full corpus and return each document's pseudo-likelihood. High perplexity indicates anomalous text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    scored = score_pseudo_likelihood(
        documents, train_masked_model(documents), in_corpus=True
    )
    return scored.select("doc_id", "n_tokens", "log_likelihood", "log_perplexity")
