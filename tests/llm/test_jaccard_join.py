"""Tests that the signature-tree join matches a brute-force all-pairs comparison, regardless of partitioning."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_query_matches_sql,
    ascii_lower,
    min_id_per_component,
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import sort_rows, collect_sorted_rows
from waybill.llm.jaccard_join import (
    JoinSettings,
    _build_bitmaps,
    _dual_tree_join,
    _build_signature_tree,
    _walk_trees,
    drop_near_duplicates,
    jaccard_join,
    near_copy_groups,
)

SMALL_PARTITION_SETTINGS = JoinSettings(shard_bytes=60_000, tree_sets=4)


def brute_force_jaccard_join(rows, settings):
    width = settings.shingle_words
    threshold_pct = round(100 * settings.threshold)
    tokenized_texts = [split_on_whitespace(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized_texts
    ]
    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(
            doc_ids,
            map(len, shingle_sets),
            min_id_per_component(doc_ids, neighbours),
            map(len, neighbours),
        )
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def generate_near_duplicate_corpus():
    """Return clustered and chained near-duplicates, shared passages, unrelated texts, exact duplicates and edge cases."""
    rng = random.Random(1)
    base_text = generate_random_text(rng, 80)
    shared_passage = generate_random_text(rng, 50)
    chain_words = generate_random_text(rng, 400).split()
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 300, 7)]
    texts += [
        f"{shared_passage} {generate_random_text(rng, rng.randint(1, 14))}"
        for _ in range(60)
    ]
    texts += [generate_random_text(rng, rng.randint(1, 40)) for _ in range(40)]
    texts += rng.choices(texts, k=30)
    return [
        *generate_edge_case_texts(),
        *zip(rng.sample(range(100, 10**6), len(texts)), texts),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        SMALL_PARTITION_SETTINGS,
        replace(SMALL_PARTITION_SETTINGS, shingle_words=2, threshold=0.9),
    ],
)
def test_links_and_components_match_brute_force(spark, settings):
    rows = generate_near_duplicate_corpus()
    joined = jaccard_join(with_conflicting_columns(table(spark, rows)), settings)
    assert collect_sorted_rows(joined) == sort_rows(
        brute_force_jaccard_join(rows, settings)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "settings",
    [
        SMALL_PARTITION_SETTINGS,
        replace(SMALL_PARTITION_SETTINGS, tree_sets=1, threshold=0.85),
    ],
)
def test_components_match_brute_force_without_link_counts(spark, settings):
    rows = generate_near_duplicate_corpus()
    joined = jaccard_join(table(spark, rows), settings, count_links=False)
    assert collect_sorted_rows(joined) == sort_rows(
        row[:3] for row in brute_force_jaccard_join(rows, settings)
    )


def test_tree_visits_scale_roughly_linearly_with_near_duplicates(spark, monkeypatch):
    rng, visit_counts = random.Random(2), []
    base_text = generate_random_text(rng, 200)

    def count_visits(sets, visits, settings):
        if sets.sparkSession is spark:
            visit_counts[-1] += visits.count()
        return _walk_trees(sets, visits, settings)

    monkeypatch.setattr("waybill.llm.jaccard_join._walk_trees", count_visits)
    for num_docs in (500, 2_000):
        visit_counts.append(0)
        documents = table(
            spark,
            [
                (doc_id, apply_random_edits(rng, base_text, 2))
                for doc_id in range(num_docs)
            ],
        )
        components = jaccard_join(
            documents, JoinSettings(tree_sets=32), count_links=False
        ).select("component_id")
        assert components.distinct().collect() == [(0,)]
    assert visit_counts[1] <= 6 * visit_counts[0]


@pytest.mark.concurrent
def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_numbered_text("a", 79)),
        (2, make_numbered_text("a", 104)),
        (3, make_numbered_text("b", 79)),
        (4, make_numbered_text("b", 105)),
    ]
    assert collect_sorted_rows(jaccard_join(table(spark, rows))) == [
        (1, 75, 1, 1),
        (2, 100, 1, 1),
        (3, 75, 3, 0),
        (4, 101, 4, 0),
    ]


@pytest.mark.concurrent
def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    rows = generate_edge_case_texts()
    documents = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    expected_dropped = [
        (6, "two\twords "),
        (None, "TWO WORDS"),
        next(row for row in rows if row[0] == 9),
    ]
    assert deduplicated.dtypes == documents.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        set(rows) - set(expected_dropped)
    )


@pytest.mark.concurrent
def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).count() == 0


@pytest.mark.concurrent
def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, near_copy_groups, sample_dir, "documents")


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.sampled_from([0.5, 0.75, 1.0]),
)
def test_node_pruning_preserves_all_matching_leaf_pairs(sets, threshold):
    bitmaps = _build_bitmaps(pa.chunked_array([[sorted(members) for members in sets]]))
    tree = _build_signature_tree(
        bitmaps, np.array([len(members) for members in sets]), height=3
    )
    matched_pairs = _dual_tree_join(tree, tree, JoinSettings(threshold=threshold))
    assert sorted(map(tuple, matched_pairs.T.tolist())) == [
        (i, j)
        for i, left in enumerate(sets)
        for j, right in enumerate(sets)
        if i < j and len(left & right) >= threshold * len(left | right)
    ]
