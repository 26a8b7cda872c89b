"""Tests for the masked language model's gradients, probability normalization and use of bidirectional context."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import read_rows, collect_sorted_rows
from waybill.llm.pseudo_likelihood import (
    MaskedLanguageModel,
    NetworkSettings,
    _encode,
    _layer_shapes,
    _unpack_layers,
    _loss_gradient,
    _split_tail,
    _score_unlisted_tail_words,
    count_words,
    pseudo_likelihood_scores,
    score_pseudo_likelihood,
    train_masked_model,
    word_log_probabilities,
)

TINY_NETWORK_SETTINGS = NetworkSettings(hidden=4, classes=2, class_size=3)
WORDS = ["a", "b", "c", "d", "e"]


def make_random_model(weights=None):
    """Build a model with a single tail ID shared by all words outside WORDS. Weights are random by default."""
    num_weights = sum(map(math.prod, _layer_shapes(TINY_NETWORK_SETTINGS)))
    weights = (
        np.random.default_rng(0).normal(size=num_weights)
        if weights is None
        else weights
    )
    return MaskedLanguageModel(
        TINY_NETWORK_SETTINGS, pa.array(WORDS), np.zeros(257), weights
    )


def test_probabilities_at_masked_position_sum_to_one():
    _, log_probs = word_log_probabilities(
        pa.array([f"a b {word} e c" for word in [*WORDS, "other"]]), make_random_model()
    )
    assert np.exp(log_probs[2::5]).sum() == pytest.approx(1)


def test_context_window_does_not_cross_document_boundaries():
    texts = ["a b c", None, "d", "e e a b"]
    unbatched_log_probs = [
        word_log_probabilities(pa.array([text], pa.string()), make_random_model())[1]
        for text in texts
    ]
    assert word_log_probabilities(pa.array(texts), make_random_model())[
        1
    ] == pytest.approx(np.concatenate(unbatched_log_probs))


def test_backpropagation_matches_finite_differences():
    texts = pa.array(["a b other c a e", "d d"])
    model = make_random_model()
    encoded = _encode(texts, model)

    def compute_loss(weights):
        return -word_log_probabilities(texts, make_random_model(weights))[1].sum()

    steps = np.eye(len(model.weights)) * 1e-6
    numerical_gradient = [
        (compute_loss(model.weights + step) - compute_loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert _loss_gradient(
        model.weights, encoded.sequence, encoded.places, TINY_NETWORK_SETTINGS
    ) == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.concurrent
def test_training_learns_from_bidirectional_context(spark):
    # In this synthetic grammar, the middle word is jointly determined by its left and right neighbours.
    rng = random.Random(0)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(3_000)]
    rows = [
        (doc_id, f"left{a} middle{a}{b} right{b} {doc_id}")
        for doc_id, (a, b) in enumerate(pairs)
    ]
    settings = NetworkSettings(
        classes=4, class_size=4, epochs=2, rounds=2, mask_rate=0.8, batch_size=32
    )
    model = train_masked_model(table(spark, rows).repartition(2), settings)

    candidates = [
        "left0 middle01 right1 7",
        "left2 middle01 right1 7",
        "left0 middle01 right2 7",
    ]
    correct_prob, wrong_left_prob, wrong_right_prob = np.exp(
        word_log_probabilities(pa.array(candidates), model)[1][1::4]
    )
    assert correct_prob > 0.9 and wrong_left_prob < 0.1 and wrong_right_prob < 0.1


@pytest.mark.concurrent
def test_model_is_independent_of_partitioning_and_scores_match_reference(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_random_text(rng, rng.randint(1, 40))) for doc_id in range(120)
    ]
    settings = NetworkSettings(
        hidden=8,
        classes=4,
        class_size=8,
        common_words=20,
        batch_size=16,
        shard_bytes=2_000,
    )
    model, multi_partition_model = (
        train_masked_model(table(spark, rows).repartition(num_partitions), settings)
        for num_partitions in (1, 32)
    )
    assert multi_partition_model.weights == pytest.approx(model.weights, abs=1e-5)

    layers = _unpack_layers(model.weights.astype(float), settings)
    common_words = model.words.to_pylist()
    word_counts = Counter(word for _, text in rows for word in text.split())
    id_counts = Counter()
    word_ids = {
        word: (
            common_words.index(word)
            if word in common_words
            else 20 + zlib.crc32(word.encode()) % 12
        )
        for word in word_counts
    }
    for word, count in word_counts.items():
        id_counts[word_ids[word]] += count

    def log_softmax(weights, biases, hidden, target):
        logits = weights @ hidden + biases[:, 0]
        return logits[target] - np.logaddexp.reduce(logits)

    def reference_log_probability(words, position):
        context_ids = [
            word_ids[words[i]] if 0 <= i < len(words) else -1
            for i in (position - 2, position - 1, position + 1, position + 2)
        ]
        hidden = np.tanh(
            sum(
                embeddings[context_id]
                for embeddings, context_id in zip(layers.inputs, context_ids)
            )
        )
        word = words[position]
        class_id, index_in_class = divmod(word_ids[word], settings.class_size)
        id_log_prob = log_softmax(
            layers.class_weights, layers.class_biases, hidden, class_id
        )
        id_log_prob += log_softmax(
            layers.word_weights[class_id],
            layers.word_biases[class_id],
            hidden,
            index_in_class,
        )
        if word in common_words:
            return id_log_prob
        if count_in_other_docs := word_counts[word] - words.count(word):
            return id_log_prob + math.log(
                (1 - model.unseen_share)
                * count_in_other_docs
                / (id_counts[word_ids[word]] - words.count(word))
            )
        return (
            id_log_prob
            + math.log(model.unseen_share)
            + model.spelling[[*word.encode(), -1]].sum()
        )

    assert layers.class_weights.any()
    for row in score_pseudo_likelihood(
        table(spark, rows), model, in_corpus=True
    ).collect():
        words = row.text.split()
        assert row.log_likelihood == pytest.approx(
            sum(
                reference_log_probability(words, position)
                for position in range(len(words))
            ),
            1e-5,
        )


@pytest.mark.concurrent
def test_counts_and_scores_every_word_in_edge_case_rows(spark):
    documents = with_conflicting_columns(table(spark, generate_edge_case_texts()))
    expected = Counter(
        word.lower()
        for _, text in generate_edge_case_texts()
        for word in split_on_whitespace(text)
    )
    counts = dict(count_words(documents).collect())
    assert expected.total() == sum(counts.values())
    assert all(
        counts[word] == count for word, count in expected.items() if word.isascii()
    )

    scored = score_pseudo_likelihood(documents, train_masked_model(documents)).collect()
    assert len(scored) == len(generate_edge_case_texts())
    for row in scored:
        assert row.n_tokens == len(split_on_whitespace(row.text))
        if row.n_tokens:
            assert -math.inf < row.log_likelihood < 0
        else:
            assert (row.log_likelihood, row.log_perplexity) == (0, None)


@pytest.mark.concurrent
def test_tail_word_probability_is_proportional_to_count(spark):
    counts = {f"wé{i:04}": 1 + i % 7 for i in range(9_000)}
    corpus = table(
        spark, [(0, " ".join([word] * count)) for word, count in counts.items()]
    )
    model = train_masked_model(corpus, NetworkSettings(epochs=0))
    common_words = set(model.words.to_pylist())
    scored = [
        row
        for row in score_pseudo_likelihood(corpus, model).collect()
        if row.text.split()[0] not in common_words
    ]
    probs_per_occurrence = [
        math.exp(-row.log_perplexity) / row.n_tokens for row in scored
    ]
    assert {row.n_tokens for row in scored} == {1, 2, 3, 4}
    assert max(probs_per_occurrence) / min(probs_per_occurrence) == pytest.approx(
        1, abs=1e-3
    )
    assert model.tail.count() + len(common_words) == len(counts)


@pytest.mark.concurrent
def test_joins_only_tail_words_missing_from_bounded_lookup(spark):
    rows = [
        (0, "a b c d e " * 9),
        (1, "often " * 4),
        (2, "tied " * 2),
        (3, "also " * 2),
        (4, f"{'long' * 20} " * 5),
    ]
    model = train_masked_model(table(spark, rows), TINY_NETWORK_SETTINGS)
    tail_lookup, unlisted_tail = _split_tail(model.tail, 2)
    assert tail_lookup["word"].to_pylist() == ["often"]
    texts = table(spark, rows).withColumnRenamed("doc_id", "row")
    assert collect_sorted_rows(
        _score_unlisted_tail_words(
            texts, model, tail_lookup["word"], unlisted_tail, True
        ),
        "row",
    ) == [(2,), (3,), (4,)]


@pytest.mark.concurrent
@pytest.mark.parametrize("in_corpus", [False, True])
def test_lookup_scores_match_join_scores(spark, in_corpus):
    rng = random.Random(2)
    rows = [
        *generate_edge_case_texts(),
        (None, "Ówn ówn ówn once"),
        *((i % 9, generate_random_text(rng, 30)) for i in range(40)),
    ]
    model = train_masked_model(table(spark, rows), TINY_NETWORK_SETTINGS)
    documents = table(spark, [*rows, (99, "stranger ówn ówn ówn ówn once")])
    join_result, *lookup_results = (
        collect_sorted_rows(
            score_pseudo_likelihood(documents, model, in_corpus, max_lookup_words),
            "doc_id",
            "text",
            "log_likelihood",
        )
        for max_lookup_words in (0, 20, 10**6)
    )
    for scored in lookup_results:
        assert scored == [
            (*document, pytest.approx(score, rel=1e-11))
            for *document, score in join_result
        ]


@pytest.mark.concurrent
def test_model_learns_tail_word_cooccurrence(spark):
    filler = " ".join(f"common{i}" for i in range(4_096))
    rows = [(0, filler)] * 31 + [(1, f"ask{i} reply{i}") for i in range(4)] * 30
    settings = NetworkSettings(epochs=3, rounds=1, mask_rate=1.0, batch_size=2_048)
    model = train_masked_model(table(spark, rows).coalesce(1), settings)
    assert all(word.startswith("common") for word in model.words.to_pylist())
    matched_log_prob, mismatched_log_prob = word_log_probabilities(
        pa.array(["ask0 reply0", "ask1 reply0"]), model
    )[1][1::2]
    assert matched_log_prob > mismatched_log_prob + 1


@pytest.mark.concurrent
def test_unseen_words_fall_back_to_corpus_byte_frequencies(spark):
    corpus = "a b c d e " * 9 + "ééé ééé z"
    model = train_masked_model(table(spark, [(0, corpus)]), TINY_NETWORK_SETTINGS)
    scored = score_pseudo_likelihood(table(spark, [(1, "q"), (2, "qé")]), model)
    short_word_score, long_word_score = (
        row.log_likelihood for row in scored.orderBy("doc_id").collect()
    )
    smoothed_total = len(corpus.encode()) + 1 + 257
    assert long_word_score - short_word_score == pytest.approx(
        2 * math.log((6 + 1) / smoothed_total)
    )


@pytest.mark.concurrent
def test_in_corpus_scoring_uses_leave_one_document_out_counts(spark):
    corpus = table(
        spark, [(0, "a b c d e " * 9), (1, "shared"), (1, "shared"), (2, "own own")]
    )
    model = train_masked_model(corpus, TINY_NETWORK_SETTINGS)
    full_corpus_scores, leave_one_out_scores = (
        dict(
            score_pseudo_likelihood(corpus, model, in_corpus)
            .select("doc_id", "log_likelihood")
            .collect()
        )
        for in_corpus in (False, True)
    )
    assert leave_one_out_scores[1] - full_corpus_scores[1] == pytest.approx(
        math.log((1 / 3) / (2 / 4))
    )
    assert leave_one_out_scores[2] < full_corpus_scores[2] - 20


@pytest.mark.concurrent
def test_empty_training_set_yields_usable_model(spark):
    model = train_masked_model(table(spark, []))
    assert score_pseudo_likelihood(table(spark, []), model).collect() == []
    assert (
        -math.inf
        < score_pseudo_likelihood(table(spark, [(1, "word")]), model)
        .first()
        .log_likelihood
        < 0
    )


@pytest.mark.concurrent
def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    training = documents.where(documents.doc_id % 5 != 0)
    held_out = documents.where(documents.doc_id % 5 == 0)
    baseline_scores, trained_scores = (
        score_pseudo_likelihood(
            held_out, train_masked_model(training, NetworkSettings(epochs=epochs))
        ).toPandas()
        for epochs in (0, 1)
    )
    assert (
        trained_scores.log_likelihood.sum() - baseline_scores.log_likelihood.sum()
    ) / baseline_scores.n_tokens.sum() > 0.1


@pytest.mark.concurrent
def test_low_quality_documents_have_higher_perplexity(spark, sample_dir):
    scores = {
        row.doc_id: row.log_perplexity
        for row in pseudo_likelihood_scores(spark, sample_dir).collect()
    }
    labels = read_rows(sample_dir, "labels")
    low_quality_scores, high_quality_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert len(scores) == len(read_rows(sample_dir, "documents"))
    assert np.mean(low_quality_scores) > 1.2 * np.mean(high_quality_scores)
