"""Test the quality and toxicity classifiers on held-out labels and edge cases. The toxic words are made up."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows
from waybill.llm.quality import (
    BoostingSettings,
    compute_document_statistics,
    fit_forest,
    quality_scores,
    compute_text_statistics,
    train_quality_model,
)
from waybill.llm.toxicity import (
    CHECKSUM_BYTES,
    SAVING_THRESHOLDS,
    WINDOW_BYTES,
    WINDOW_STRIDE,
    score_toxicity,
    toxicity_scores,
    train_toxicity_model,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TOXIC_WORDS = ["grumblewort", "snivelfoot", "blockwhistle", "dunderquag"]
CLASSIFIERS = [quality_scores, toxicity_scores]


def write_inputs(data_dir, documents, labels):
    documents.write.parquet(str(data_dir / "documents.parquet"))
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_text_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(
        pa.array([None, "Go on.\n\nGO 42 é\nGo on.", ""])
    )
    assert all(values[0] == values[2] == 0 for values in statistics.values())
    expected = {
        "bytes": 23,
        "upper_case_share": 4 / 23,
        "non_ascii_share": 2 / 23,
        "words": 7,
        "mean_word_length": 15 / 7,
        "capitals_word_share": 1 / 7,
        "repeated_word_share": 2 / 7,
        "repeated_trigram_share": 0,
        "lines": 3,
        "finished_line_share": 2 / 3,
        "commonest_line_share": 2 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)


def test_boosting_learns_feature_interaction_and_vectorized_inference_matches_tree_traversal():
    points = np.random.default_rng(0).uniform(-1, 1, (3_000, 4)).astype(np.float32)
    labels = (points[:, 0] ** 2 + points[:, 1] ** 2 < 0.5) ^ (points[:, 2] > 0.5)
    forest = fit_forest(points[:2_500], labels[:2_500].astype(float))
    assert (
        np.mean((forest.probabilities(points[2_500:]) > 0.5) == labels[2_500:]) > 0.93
    )

    def predict_by_traversal(point):
        log_odds = forest.base_log_odds
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        return 1 / (1 + math.exp(-log_odds))

    assert forest.probabilities(points[:20]) == pytest.approx(
        [predict_by_traversal(point) for point in points[:20]]
    )


@pytest.mark.concurrent
def test_quality_training_respects_max_rows(spark):
    documents = table(spark, [(doc_id, "fine") for doc_id in range(500)])
    labels = table(spark, [(doc_id, 1, 0) for doc_id in range(500)], LABELS_SCHEMA)
    forest = train_quality_model(
        compute_document_statistics(documents), labels, BoostingSettings(max_rows=40)
    )
    assert math.log(21) < forest.base_log_odds <= math.log(41)


@pytest.mark.concurrent
def test_detects_toxic_words_at_end_of_text(spark):
    rng = random.Random(0)

    def make_toxic_text(num_words):
        return " ".join(
            f"{generate_random_text(rng, num_words // 3)} {toxic_word}"
            for toxic_word in rng.sample(TOXIC_WORDS, 3)
        )

    lengths = [rng.randint(20, 600) for _ in range(300)]
    rows = [
        (
            doc_id,
            (
                generate_random_text(rng, num_words)
                if doc_id % 4
                else make_toxic_text(num_words)
            ),
        )
        for doc_id, num_words in enumerate(lengths)
    ]
    labels = table(
        spark, [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    model = train_toxicity_model(table(spark, rows), labels)
    clean_text = generate_random_text(rng, 800)
    test_df = table(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} {make_toxic_text(30).upper()}!"),
            (3, None),
            (4, make_toxic_text(100)),
        ],
    )
    assert [
        score > 0.5
        for _, score in collect_sorted_rows(
            score_toxicity(test_df, model), "doc_id", "score"
        )
    ] == [0, 1, 0, 1]
    assert all(word.encode() in model.dictionaries.toxic for word in TOXIC_WORDS)


@pytest.mark.concurrent
def test_detects_toxic_phrase_of_benign_words_and_matches_per_window_reference(spark):
    rng, phrase = random.Random(1), "ta remi so luka"

    def make_text(is_toxic: bool) -> str:
        return f"{generate_random_text(rng, rng.randint(0, 150))} {phrase * is_toxic} {generate_random_text(rng, rng.randint(0, 150))}"

    labels = table(
        spark,
        [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(400)],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(
        table(spark, [(doc_id, make_text(doc_id % 4 == 0)) for doc_id in range(400)]),
        labels,
    )
    test_rows = [(doc_id, make_text(doc_id < 50)) for doc_id in range(100)] + [
        (100, ""),
        (101, "so"),
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(table(spark, test_rows), model), "doc_id", "score"
        )
    ]
    assert (
        sum(score >= 0.5 for score in scores[:50]) >= 45
        and sum(score >= 0.5 for score in scores[50:]) <= 5
    )

    toxic_compressor, benign_compressor = model.dictionaries.compressors()

    def reference_score(text: str) -> float:
        checksummed_words = (
            word + xxhash.xxh3_64_digest(word)[:CHECKSUM_BYTES]
            for word in text.encode().split()
        )
        data = b" " + b" ".join(checksummed_words) + b" "
        last_start = max(len(data) - WINDOW_BYTES, 0)
        windows = [
            data[start : start + WINDOW_BYTES]
            for start in [*range(0, last_start, WINDOW_STRIDE), last_start]
        ]
        savings = [
            len(benign_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in windows
        ]
        window_counts = np.array(
            [
                sum(saving >= threshold for saving in savings)
                for threshold in SAVING_THRESHOLDS
            ]
        )
        features = [
            *np.log1p(window_counts),
            *np.sqrt(window_counts / len(windows)),
            math.log(len(windows)),
            1,
        ]
        return 1 / (1 + math.exp(-model.weights @ features))

    assert scores == pytest.approx([reference_score(text) for _, text in test_rows])


@pytest.mark.concurrent
@pytest.mark.parametrize("query", CLASSIFIERS)
def test_threshold_is_inclusive_and_null_id_has_no_split(spark, tmp_path, query):
    data_dir = write_inputs(
        tmp_path, table(spark, [(None, "some text")]), table(spark, [], LABELS_SCHEMA)
    )
    assert query(spark, data_dir, threshold=0.5).collect() == [(None, None, 0.5, 1)]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.9)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, least
):
    true_labels = {row["doc_id"]: row[label] for row in read_rows(sample_dir, "labels")}
    result = query(spark, sample_dir).orderBy("doc_id").collect()
    held_out_pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([predicted == actual for predicted, actual in held_out_pairs]) >= least
    )
    for value in (0, 1):
        assert (
            np.mean(
                [
                    predicted == actual
                    for predicted, actual in held_out_pairs
                    if actual == value
                ]
            )
            > 0.6
        )

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_labels = labels.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    texts = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .repartition(3)
    )
    flipped_result = (
        query(spark, write_inputs(tmp_path, texts, flipped_labels))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in flipped_result] == pytest.approx(
        [row.score for row in result]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("query", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels",
    [
        [
            (1, 0, 1),
            (2, 1, 0),
            (5, 0, 1),
            (5, 1, 0),
            (6, None, None),
            (8, 1, 0),
            (10, 0, 1),
            (None, 1, 1),
            (77, 0, 0),
        ],
        [(doc_id, 1, 1) for doc_id in range(11)],
        [(doc_id, 0, 0) for doc_id in range(11)],
        [],
    ],
    ids=["mixed", "all ones", "all zeros", "none"],
)
def test_scores_every_edge_case_row(spark, tmp_path, query, labels):
    documents = with_conflicting_columns(table(spark, generate_edge_case_texts()))
    result = query(
        spark,
        write_inputs(
            tmp_path,
            documents,
            with_conflicting_columns(table(spark, labels, LABELS_SCHEMA)),
        ),
    )
    scores = collect_sorted_rows(result, "doc_id", "score")
    assert [(doc_id,) for doc_id, _ in scores] == collect_sorted_rows(
        documents, "doc_id"
    )
    assert all(0 <= score <= 1 if labels else score == 0.5 for _, score in scores)
    assert dict(scores)[1] == pytest.approx(dict(scores)[2])


@pytest.mark.concurrent
@pytest.mark.parametrize("query", CLASSIFIERS)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert (
        query(
            spark,
            write_inputs(tmp_path, table(spark, []), table(spark, [], LABELS_SCHEMA)),
        ).collect()
        == []
    )
