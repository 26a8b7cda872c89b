"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language assigns a probability to every subword piece. A word's likelihood is the sum over
all of its possible segmentations, which the forward algorithm computes in a single pass. The
probabilities are trained with expectation-maximisation (EM): tasks compute expected piece counts
over all segmentations, and Spark aggregates them.
"""

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    BATCH_BYTES,
    MEGABYTE,
    byte_lengths,
    iter_batch_slices,
    expand_group_indices,
    flatten_to_bytes,
    normalize_to_letters,
    release_memory,
    split_words,
)
from waybill.session import materialize

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Bounds the model size: it has one value per piece and language, is held on the driver and is sent to every task.
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_COLUMNS = ["lang_pred", "score", "log_likelihood", "letter_bytes"]
_MIN_PROBABILITY = 1e-9
# The probability floor prevents underflow for this many bytes of a word. Later positions are summed in log space.
_PLAIN_BYTES = 32
# Interpolation weight of the cross-language mean, which smooths each model against loanwords and noise.
_POOLED_SHARE = 0.05
# Number of lattice cells (word bytes times languages) that a task scores per batch.
_LATTICE_CELLS = MEGABYTE // 2
# Log-likelihood margin given to every text, so that one unusual word does not get a short text rejected.
_ALLOWANCE = 20


class PieceTrie(NamedTuple):
    """A vocabulary stored as a trie. `edges` is sorted and holds `node * 256 + byte`; edge `i` leads to node `i + 1`."""

    edges: np.ndarray
    piece_at_edge: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> "PieceTrie":
        """Build a trie, assigning piece ids in input order and appending any missing single-byte pieces."""
        piece_ids = {
            piece: i
            for i, piece in enumerate(
                dict.fromkeys([*pieces, *(bytes([b]) for b in range(256))])
            )
        }
        prefixes = {
            piece[:length] for piece in piece_ids for length in range(len(piece) + 1)
        }
        node_ids = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        non_empty_prefixes = list(node_ids)[1:]
        return cls(
            np.array(
                [
                    node_ids[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in non_empty_prefixes
                ],
                np.int32,
            ),
            np.array(
                [piece_ids.get(prefix, -1) for prefix in non_empty_prefixes], np.int32
            ),
            len(piece_ids),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `probabilities` has one row per language and one column per piece.

    `usual_fit` is the 10th percentile of per-byte log-likelihood over each language's training texts.
    """

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray
    usual_fit: list[float] | None = None


class _Lattice(NamedTuple):
    """Segmentation lattice for a batch of words, with a node at every byte boundary.

    `arcs` holds (position in word, start nodes, end nodes, piece ids) tuples, sorted by position.
    Nodes are unique within each array.
    """

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    arcs: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read the pieces from a tiktoken rank file, defaulting to the multilingual vocabulary in `$TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return [
        piece for line in lines if (piece := base64.b64decode(line.partition(b" ")[0]))
    ]


def _build_lattice(words: pa.Array, trie: PieceTrie) -> _Lattice:
    """Build a lattice of all piece matches at every position. Words get a leading space, as in the vocabulary."""
    data, lengths = flatten_to_bytes(words)
    data = np.insert(data, np.cumsum(lengths) - lengths, 0x20)
    lengths = lengths + 1
    last_nodes = np.cumsum(lengths + 1) - 1
    node_bytes, (_, positions) = np.insert(
        data.astype(np.int32), np.cumsum(lengths), -1
    ), expand_group_indices(lengths + 1)

    # Sort nodes by position, then by next byte, to speed up the trie lookups.
    arcs = []
    starts = np.argsort(positions * 257 + node_bytes)
    trie_nodes = np.zeros(len(starts), np.int32)
    length = 0
    while len(starts):
        next_bytes = node_bytes[starts + length]
        edge_keys = trie_nodes * 256 + next_bytes
        edges = np.minimum(np.searchsorted(trie.edges, edge_keys), len(trie.edges) - 1)
        active_indices = np.flatnonzero(
            (trie.edges[edges] == edge_keys) & (next_bytes >= 0)
        )
        starts = starts[active_indices]
        edges = edges[active_indices]
        length = length + 1
        trie_nodes = edges.astype(np.int32) + 1
        piece_ids = trie.piece_at_edge[edges]
        match_starts = starts[piece_ids >= 0]
        piece_ids = piece_ids[piece_ids >= 0]
        for start, stop in pairwise(
            np.flatnonzero(
                np.diff(positions[match_starts], prepend=-1, append=-1)
            ).tolist()
        ):
            arcs.append(
                (
                    positions[match_starts[start]],
                    match_starts[start:stop],
                    match_starts[start:stop] + length,
                    piece_ids[start:stop],
                )
            )
    return _Lattice(
        last_nodes - lengths, last_nodes, sorted(arcs, key=lambda arc: arc[0])
    )


def _forward_pass(lattice: _Lattice, probabilities: np.ndarray) -> np.ndarray:
    """Return each node's log forward probability, summed over all segmentations of its word up to that node.

    `probabilities` has one row per piece. Both it and the result have one column per language.
    """
    alpha = np.zeros((lattice.last_nodes[-1] + 1, probabilities.shape[1]))
    alpha[lattice.first_nodes] = 1
    log_space_start = sum(position < _PLAIN_BYTES for position, *_ in lattice.arcs)
    for _, starts, ends, piece_ids in lattice.arcs[:log_space_start]:
        alpha[ends] = alpha.take(ends, axis=0) + alpha.take(
            starts, axis=0
        ) * probabilities.take(piece_ids, axis=0)
    with np.errstate(divide="ignore"):
        np.log(alpha, out=alpha)
    for _, starts, ends, piece_ids in lattice.arcs[log_space_start:]:
        alpha[ends] = np.logaddexp(
            alpha[ends], alpha[starts] + np.log(probabilities[piece_ids])
        )
    return alpha


def word_log_likelihoods(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's log-likelihood, marginalised over its segmentations, with one row per language."""
    result = np.zeros((len(model.languages), len(words)))
    piece_probabilities = np.ascontiguousarray(model.probabilities.T)
    for batch_slice in iter_batch_slices(words, _LATTICE_CELLS // len(model.languages)):
        lattice = _build_lattice(words[batch_slice], model.trie)
        result[:, batch_slice] = _forward_pass(lattice, piece_probabilities)[
            lattice.last_nodes
        ].T
    return result


def _compute_expected_counts(
    texts: pa.Array, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in `texts` using the forward-backward algorithm."""
    words = split_words(normalize_to_letters(texts))
    word_counts = np.bincount(words.codes)
    expected_counts = np.zeros(trie.size)
    for batch_slice in iter_batch_slices(words.distinct, _LATTICE_CELLS // 4):
        lattice = _build_lattice(words.distinct[batch_slice], trie)
        log_alpha = _forward_pass(lattice, probabilities[:, None])[:, 0]
        # Expected boundary count per node, propagated back to incoming arcs by their share of its forward probability.
        boundary_counts = np.zeros_like(log_alpha)
        boundary_counts[lattice.last_nodes] = word_counts[batch_slice]
        for _, starts, ends, piece_ids in reversed(lattice.arcs):
            arc_counts = (
                boundary_counts[ends]
                * probabilities[piece_ids]
                * np.exp(log_alpha[starts] - log_alpha[ends])
            )
            boundary_counts[starts] += arc_counts
            np.add.at(expected_counts, piece_ids, arc_counts)
    return expected_counts


def _run_em_step(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one EM iteration over `examples` and return the updated piece probabilities."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                language_index = model.languages.index(language.as_py())
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for batch_slice in iter_batch_slices(texts, BATCH_BYTES):
                    counts = _compute_expected_counts(
                        texts[batch_slice],
                        model.trie,
                        model.probabilities[language_index],
                    )
                    piece_ids = np.flatnonzero(counts)
                    yield pa.record_batch(
                        {
                            "cell": language_index * model.trie.size + piece_ids,
                            "uses": counts[piece_ids],
                        }
                    )

    totals = (
        examples.mapInArrow(compute_partial_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    expected_counts = np.zeros_like(model.probabilities)
    expected_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    probabilities = expected_counts / np.maximum(
        expected_counts.sum(axis=1, keepdims=True), 1
    )
    return (
        (1 - _POOLED_SHARE) * probabilities
        + _POOLED_SHARE * probabilities.mean(axis=0)
        + _MIN_PROBABILITY
    )


def train_language_model(
    labelled_docs: DataFrame,
    pieces: list[bytes],
    documents_per_language: int = 2_000,
    rounds: int = 3,
) -> LanguageModel:
    """Train piece probabilities for each `lang` on the full `text` of a sample of `labelled_docs`.

    The sample is stratified to about `documents_per_language` documents per language and then
    deduplicated. Rows with no language label or no letters are skipped. If no rows remain, the
    returned model has no languages.
    """
    labelled_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select("lang", "text")
    doc_counts = dict(
        labelled_docs.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")
    trie = PieceTrie.of(pieces)
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    model = LanguageModel(
        trie,
        list(doc_counts),
        log_priors,
        np.full((len(doc_counts), trie.size), 1 / trie.size),
    )
    if not doc_counts:
        return model

    sample_fractions = F.lit(
        [documents_per_language / count for count in doc_counts.values()]
    )
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    sample = labelled_docs.filter(
        uniform_hash
        < F.map_from_arrays(F.lit(model.languages), sample_fractions)[F.col("lang")]
    )
    examples = materialize(sample.distinct())
    for _ in range(rounds):
        model = LanguageModel(
            trie, model.languages, log_priors, _run_em_step(examples, model)
        )

    log_likelihood_per_byte = F.try_divide("log_likelihood", "letter_bytes")
    baselines = dict(
        identify_languages(examples, model)
        .groupBy("lang")
        .agg(F.percentile(log_likelihood_per_byte, 0.1))
        .collect()
    )
    return replace(
        model,
        usual_fit=[
            baselines.get(language) or -math.inf for language in model.languages
        ],
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels, (scores, log_likelihoods, letter_bytes) = np.full(
        len(texts), UNDETERMINED, object
    ), np.zeros((3, len(texts)))
    if model.languages:
        words = split_words(normalize_to_letters(texts))
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        word_log_probs = word_log_likelihoods(words.distinct, model)
        text_log_probs = np.stack(
            [
                np.bincount(text_indices, row[words.codes], len(texts))
                for row in word_log_probs
            ],
            axis=1,
        )
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        joint_log_probs = text_log_probs[has_letter] + model.log_priors
        best_indices = joint_log_probs.argmax(axis=1)
        labels[has_letter] = np.array(model.languages, object)[best_indices]
        scores[has_letter] = 1 / np.exp(
            joint_log_probs - joint_log_probs.max(axis=1, keepdims=True)
        ).sum(axis=1)
        log_likelihoods[has_letter] = text_log_probs[has_letter, best_indices]
        letter_bytes[has_letter] = np.bincount(
            text_indices, (byte_lengths(words.distinct) + 1)[words.codes], len(texts)
        )[has_letter]
    columns = [
        pa.array(labels, pa.string()),
        scores,
        log_likelihoods,
        letter_bytes.astype(np.int64),
    ]
    return pa.StructArray.from_arrays(columns, _PREDICTION_COLUMNS)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each document's full `text` as `lang_pred`, and its posterior as `score`.

    Also adds the text's `log_likelihood` under that language and the number of bytes scored, `letter_bytes`.

    Null texts and texts without letters get `und` and zeros, as do all texts if the model has no
    languages. Ties resolve to the first language in code point order. Each row is scored
    independently on its text, including duplicates. Existing columns with the same names are
    overwritten, and empty input returns no rows.
    """

    @F.arrow_udf(
        "struct<lang_pred: string, score: double, log_likelihood: double, letter_bytes: long>"
    )
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _predict_languages(texts[batch_slice], model)
                    for batch_slice in iter_batch_slices(texts, BATCH_BYTES)
                ]
            )
        release_memory()

    # Mark the UDF nondeterministic so that Spark does not inline it into a downstream filter and evaluate it twice.
    predictions = documents.drop(*_PREDICTION_COLUMNS).withColumn(
        "lang_pred", identify.asNondeterministic()("text")
    )
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in _PREDICTION_COLUMNS}
    )


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    tolerance: float = 1.5,
) -> DataFrame:
    """Return the rows, unchanged, that match one of the model's languages with a score of at least `min_score`.

    The score is only relative to the other languages. To catch gibberish and unknown scripts, a text is also
    dropped if its per-byte negative log-likelihood exceeds `tolerance` times its language's baseline.
    Null texts and texts without letters are always dropped. A model with no languages drops only those.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(_LETTER_PATTERN))
    is_confident = (F.col("letter_bytes") > 0) & (F.col("score") >= min_score)
    if model.usual_fit:
        baseline = F.map_from_arrays(F.lit(model.languages), F.lit(model.usual_fit))[
            F.col("lang_pred")
        ]
        is_confident &= F.col(
            "log_likelihood"
        ) + _ALLOWANCE >= tolerance * baseline * F.col("letter_bytes")
    predictions = identify_languages(
        documents.select(F.struct("*").alias("document"), "text"), model
    )
    return predictions.filter(is_confident).select("document.*")


def document_languages(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Predict the language of every document, excluding a third of them (`held_out`) from training.

    Documents with a null id are also excluded from training and have a null `held_out`.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(
        documents.filter(~is_held_out), read_pieces(vocabulary)
    )
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
