"""Tests that source targets match a water-filling reference and sampling meets them to the nearest whole document."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import read_rows, collect_sorted_rows
from waybill.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_documents,
    plan_mix,
    source_mix,
)

pytestmark = pytest.mark.concurrent

SOURCED = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def water_fill(sizes, weights, budget, max_epochs):
    targets, unallocated = {}, set(sizes)
    while unallocated:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        over_cap = {
            source
            for source in unallocated
            if weights[source] * level > max_epochs * sizes[source]
        }
        targets |= {
            source: min(weights[source] * level, max_epochs * sizes[source])
            for source in over_cap or unallocated
        }
        unallocated -= over_cap or unallocated
    return targets


def generate_skewed_corpus():
    """Return rows with source sizes chosen so that capping one source pushes the next over its cap."""
    rng = random.Random(0)
    counts = {"web": 900, "Books": 200, "code": 85, "é": 40, "": 6, None: 25}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (100 + i, generate_random_text(rng, rng.randint(1, 60)), source)
        for i, source in enumerate(sources)
    ]
    return (
        rows
        + [(*row, "odd") for row in generate_edge_case_texts() if row[0] not in (8, 9)]
        + [(99, None, "wordless")]
    )


def assert_mix_matches_reference(spark, data_dir):
    documents = read_rows(data_dir, "documents")
    sizes, max_doc_sizes = Counter(), defaultdict(int)
    for row in documents:
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
        max_doc_sizes[row["source"]] = max(
            max_doc_sizes[row["source"]], len(split_on_whitespace(row["text"]))
        )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_fill(
        sizes,
        {source: i % 3 + 1 for i, source in enumerate(sorted_sources)},
        sizes.total(),
        3,
    )

    result = source_mix(spark, data_dir).collect()
    sampled_sizes = Counter()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (row["doc_id"], len(split_on_whitespace(row["text"]))) for row in documents
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * row.repeats and 0 <= row.repeats <= 3
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )
    return sum(targets[source] == 3 * sizes[source] for source in sizes)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    assert_mix_matches_reference(spark, sample_dir)


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark, tmp_path):
    table(spark, generate_skewed_corpus(), SOURCED).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert assert_mix_matches_reference(spark, str(tmp_path)) >= 5


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents = table(spark, generate_skewed_corpus(), SOURCED)
    weights = assign_cyclic_weights(documents)
    mixed = collect_sorted_rows(mix_documents(documents, weights), "doc_id")
    assert (
        collect_sorted_rows(mix_documents(documents.repartition(5), weights), "doc_id")
        == mixed
    )
    assert (
        collect_sorted_rows(mix_documents(documents, weights, seed=1), "doc_id")
        != mixed
    )


def test_oversized_budget_is_capped_and_unweighted_sources_get_zero_target(spark):
    documents = table(
        spark,
        [(doc_id, "three short words", "abcd"[doc_id % 4]) for doc_id in range(40)],
        SOURCED,
    )
    weights = table(
        spark,
        [
            ("a", 1.0),
            ("b", 0.5),
            ("b", 4.0),
            ("c", -1.0),
            ("unknown", 9.0),
            (None, None),
        ],
        WEIGHTS,
    )
    plan = plan_mix(
        compute_document_sizes(documents), weights, budget_share=5, max_epochs=2.5
    )
    assert collect_sorted_rows(plan, "source", "target", "whole_epochs") == [
        ("a", 75, 2),
        ("b", 75, 2),
        ("c", 0, 0),
        ("d", 0, 0),
    ]


def test_upsampling_preserves_edge_case_rows_and_schema(spark):
    documents = with_conflicting_columns(
        table(spark, [(*row, None) for row in generate_edge_case_texts()], SOURCED)
    )
    mixed = mix_documents(documents, assign_cyclic_weights(documents), budget_share=2)
    assert mixed.dtypes == documents.dtypes
    assert collect_sorted_rows(mixed) == collect_sorted_rows(documents.union(documents))


def test_empty_input_returns_no_rows(spark):
    documents = table(spark, [], SOURCED)
    assert mix_documents(documents, assign_cyclic_weights(documents)).count() == 0
