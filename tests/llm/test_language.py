"""Tests that the forward algorithm sums over all segmentations and trained models classify held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows
from waybill.llm.language import (
    LanguageModel,
    PieceTrie,
    _compute_expected_counts,
    document_languages,
    identify_languages,
    filter_by_language_confidence,
    read_pieces,
    train_language_model,
    word_log_likelihoods,
)

PIECES = [
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    b"bab",
    "é".encode(),
    b"ta",
    b"zu",
    b" ko",
]
PIECE_IDS = {
    piece: piece_id
    for piece_id, piece in enumerate([*PIECES, *(bytes([byte]) for byte in range(256))])
}
# Syllables used to generate text in two synthetic languages.
SYLLABLES = {"aa": "ta re mi so", "zz": "zu ko ßy é"}


def enumerate_segmentations(data: bytes):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in PIECE_IDS:
            yield from (
                [PIECE_IDS[data[:length]], *rest]
                for rest in enumerate_segmentations(data[length:])
            )


def reference_forward_pass(word: str, probabilities: np.ndarray) -> float:
    data, log_alpha = f" {word}".encode(), [0.0]
    for end in range(1, len(data) + 1):
        piece_starts = [
            start
            for start in range(max(end - 5, 0), end)
            if data[start:end] in PIECE_IDS
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[i] + math.log(probabilities[PIECE_IDS[data[i:end]]])
                    for i in piece_starts
                ]
            )
        )
    return log_alpha[-1]


def train_two_language_model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_random_text(rng, 30, SYLLABLES[lang]), lang, None)
        for doc_id, lang in enumerate(["aa", "zz"] * 10)
    ]
    rows += [
        (None, None, "aa", None),
        (50, "123", "digits", None),
        (51, "no label", None, None),
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), PIECES, rounds=2
    )


def test_word_likelihood_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECE_IDS)), size=2)
    words = ["a", "abababa", "babé", "東京", "q"]
    model = LanguageModel(
        PieceTrie.of(PIECES), ["aa", "zz"], np.zeros(2), probabilities
    )
    expected = [
        [
            math.log(
                sum(
                    row[segmentation].prod()
                    for segmentation in enumerate_segmentations(f" {word}".encode())
                )
            )
            for word in words
        ]
        for row in probabilities
    ]
    assert word_log_likelihoods(pa.array(words), model) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.concurrent
def test_long_word_and_document_scores_match_reference_forward_pass(spark):
    rng = random.Random(2)
    probabilities = (
        np.random.default_rng(2).dirichlet(np.ones(len(PIECE_IDS)), size=2) + 1e-9
    )
    model = LanguageModel(
        PieceTrie.of(PIECES), ["aa", "zz"], np.log([0.3, 0.7]), probabilities
    )
    words = [
        "".join(rng.choices(["a", "b", "ab", "é", "東"], k=size))
        for size in [*range(1, 40), 500, 3_000]
    ]
    expected = np.array(
        [[reference_forward_pass(word, row) for word in words] for row in probabilities]
    )
    assert word_log_likelihoods(pa.array(words), model) == pytest.approx(expected)

    doc_word_indices = [
        rng.choices(range(len(words)), k=size) for size in (1, 1, 2, 5, 60)
    ]
    documents = table(
        spark,
        [
            (doc_id, ", ".join(words[i] for i in indices).upper())
            for doc_id, indices in enumerate(doc_word_indices)
        ],
    )
    for row in identify_languages(documents, model).collect():
        log_likelihoods = expected[:, doc_word_indices[row.doc_id]].sum(axis=1)
        posteriors = np.exp(
            log_likelihoods
            + model.log_priors
            - np.logaddexp.reduce(log_likelihoods + model.log_priors)
        )
        best_index = posteriors.argmax()
        assert row.lang_pred == model.languages[best_index]
        assert (row.score, row.log_likelihood) == pytest.approx(
            (posteriors[best_index], log_likelihoods[best_index])
        )


def test_expected_counts_are_weighted_by_segmentation_posterior():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECE_IDS)))
    expected = np.zeros(len(PIECE_IDS))
    for word in ["ababa", "ababa", "bab"]:
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for segmentation in segmentations:
            np.add.at(
                expected,
                segmentation,
                probabilities[segmentation].prod()
                / sum(probabilities[other].prod() for other in segmentations),
            )
    actual = _compute_expected_counts(
        pa.array(["ABABA, bab!", None, "ababa"]), PieceTrie.of(PIECES), probabilities
    )
    assert actual == pytest.approx(expected)


@pytest.mark.concurrent
def test_handles_edge_cases_and_does_not_truncate_long_text(spark):
    model = train_two_language_model(spark)
    rng = random.Random(1)
    mixed_language_text = f"{generate_random_text(rng, 3_000, SYLLABLES['aa'])} {generate_random_text(rng, 9_000, SYLLABLES['zz'])}"
    documents = with_conflicting_columns(
        table(spark, [*generate_edge_case_texts(), (99, mixed_language_text)])
    )
    predictions = identify_languages(documents, model).collect()

    assert model.languages == ["aa", "zz"] and len(predictions) == documents.count()
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert 0.5 <= row.score <= 1 and row.lang_pred in model.languages
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (8, 99)
    } == {8: "aa", 99: "zz"}
    documents_with_letters = documents.filter(F.col("text").rlike("[a-zA-Z]"))
    assert collect_sorted_rows(
        filter_by_language_confidence(documents, model, tolerance=math.inf)
    ) == collect_sorted_rows(documents_with_letters)
    assert collect_sorted_rows(
        filter_by_language_confidence(documents, model), "doc_id"
    ) == [(99,)]
    assert identify_languages(documents.limit(0), model).count() == 0


@pytest.mark.concurrent
def test_tie_resolves_to_first_language_and_fails_confidence_filter(spark):
    model = LanguageModel(
        PieceTrie.of(PIECES),
        ["aa", "mm", "zz"],
        np.zeros(3),
        np.full((3, len(PIECE_IDS)), 0.001),
    )
    documents = table(spark, [(1, "anything")])
    assert collect_sorted_rows(
        identify_languages(documents, model), "lang_pred", "score"
    ) == [("aa", pytest.approx(1 / 3))]
    assert filter_by_language_confidence(documents, model).count() == 0


@pytest.mark.concurrent
def test_empty_training_set_yields_undetermined_language(spark):
    model = train_language_model(table(spark, [], DOCUMENTS_SCHEMA), PIECES)
    documents = table(spark, [(1, "text"), (2, "3")])
    assert (
        collect_sorted_rows(identify_languages(documents, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language_confidence(documents, model)) == [
        (1, "text")
    ]


@pytest.mark.concurrent
def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "hidden"
    ).otherwise(F.col("lang"))
    documents.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }

    result = document_languages(spark, str(tmp_path)).collect()
    assert len(result) == len(true_labels) and "hidden" not in {
        row.lang_pred for row in result
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.97
    )


@pytest.mark.concurrent
def test_filter_drops_gibberish_and_unseen_scripts_but_keeps_clean_documents(
    spark, sample_dir
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rng = random.Random(3)
    model = train_language_model(
        documents.filter(F.col("doc_id") % 2 == 0), read_pieces()
    )
    gibberish = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(30)
    )
    out_of_distribution_texts = [
        gibberish,
        "Поезд отправляется с третьего пути",
        "東京駅まで歩いて十分です",
        "x" * 200,
    ]
    assert (
        filter_by_language_confidence(
            table(spark, list(enumerate(out_of_distribution_texts))), model
        ).collect()
        == []
    )

    high_quality_labels = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        F.col("quality") == 1
    )
    clean_documents = documents.join(high_quality_labels, "doc_id", "left_semi")
    assert (
        filter_by_language_confidence(clean_documents, model).count()
        >= 0.99 * clean_documents.count()
        > 100
    )
