"""Tests that spelling variant grouping matches a brute-force comparison of all word pairs."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    ascii_lower,
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows
from waybill.llm.spelling import (
    VariantSettings,
    generate_candidate_pairs,
    group_variants,
    spelling_variants,
    extract_word_occurrences,
)

pytestmark = pytest.mark.concurrent


def is_one_edit_apart(word: str, other: str) -> bool:
    if abs(len(word) - len(other)) > 1 or (
        len(word) > 2 and word[0] != other[0] and word[-1] != other[-1]
    ):
        return False
    if len(word) == len(other):
        return sum(map(str.__ne__, word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_variants(texts, settings: VariantSettings) -> list[tuple]:
    raw_counts = Counter(
        word for text in texts for word in re.findall("[a-zÀ-ÿ]+", ascii_lower(text))
    )
    counts = {
        word: n
        for word, n in raw_counts.items()
        if len(word) >= settings.min_length and n >= settings.min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    parents = {
        word: other
        for word, other in most_frequent_neighbour.items()
        if counts[other] >= settings.dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.mark.parametrize(
    "settings", [VariantSettings(1, 1, 2, bucket_words=1), VariantSettings(4, 2, 1.5)]
)
def test_dense_vocabulary_matches_brute_force(spark, settings):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_random_text(rng, 100, "a ab É é B aa"))
        for doc_id in range(40)
    ]
    grouped = group_variants(extract_word_occurrences(table(spark, rows)), settings)
    assert collect_sorted_rows(grouped) == brute_force_variants(
        [text for _, text in rows], settings
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [row for row in generate_edge_case_texts() if row[0] not in (8, 9)] + [
        (11, f"{'x' * 19_999} {'x' * 19_999}y " * 5)
    ]
    occurrences = with_conflicting_columns(
        extract_word_occurrences(with_conflicting_columns(table(spark, rows)))
    )
    settings = VariantSettings(min_length=2, min_count=1)
    assert collect_sorted_rows(
        group_variants(occurrences, settings)
    ) == brute_force_variants([text for _, text in rows], settings)


def test_handles_ties_thresholds_and_transitive_variants(spark):
    counts = {
        "grammar": 125,
        "grammer": 25,
        "gramper": 25,
        "gramxer": 5,
        "gramxers": 4,
        "grxmmar": 26,
        None: 9,
    }
    occurrences = table(
        spark, [(word,) for word, n in counts.items() for _ in range(n)], "word string"
    )
    assert collect_sorted_rows(group_variants(occurrences)) == [
        ("grammar", None, "grammar", 125, 2, None),
        ("grammer", "grammar", "grammar", 25, 3, 125),
        ("gramper", None, "gramper", 25, 2, None),
        ("gramxer", "grammer", "grammar", 5, 2, 25),
        ("grxmmar", None, "grxmmar", 26, 1, None),
    ]


def test_shared_prefix_does_not_produce_quadratic_candidate_pairs(spark):
    rng = random.Random(5)
    words = {
        "international" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        for _ in range(5_000)
    }
    pairs = generate_candidate_pairs(
        table(spark, [(word,) for word in words], "word string"), bucket_words=16
    )
    assert pairs.count() < 20 * len(words)


def test_empty_input_returns_no_rows(spark):
    assert group_variants(extract_word_occurrences(table(spark, []))).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    assert collect_sorted_rows(
        spelling_variants(spark, sample_dir)
    ) == brute_force_variants(texts, VariantSettings())
