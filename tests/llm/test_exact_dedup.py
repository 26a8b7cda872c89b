"""Test that sort-based deduplication groups equal texts exactly, regardless of the range partition boundaries."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_query_matches_sql,
    ascii_lower,
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from waybill.llm.exact_dedup import (
    _sample_range_boundaries,
    _find_duplicate_runs,
    drop_exact_duplicates,
    exact_copies,
    mark_exact_duplicates,
)

pytestmark = pytest.mark.concurrent


def reference_exact_dedup(rows, keep):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(
            key=lambda doc_id: (
                doc_id is None,
                (doc_id or 0) * (1 if keep == "smallest" else -1),
            )
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    ("keep", "ranges"), [("smallest", 1), ("smallest", 30), ("largest", 7)]
)
def test_duplicate_groups_match_reference(spark, keep, ranges):
    rng = random.Random(0)
    prefix = generate_random_text(rng, 30)
    texts = [rng.choice(["A hot text", "a HOT text"]) for _ in range(200)]
    # Equal-length texts with a long common prefix can only be distinguished by comparing the full text.
    texts += [f"{prefix} {rng.randrange(100, 160)}" for _ in range(200)]
    texts += [generate_random_text(rng, rng.randint(1, 3)) for _ in range(200)]
    rows = [
        *generate_edge_case_texts(),
        *zip(rng.sample(range(-5_000, 5_000), 600), texts),
    ]

    marked = mark_exact_duplicates(table(spark, rows), keep, ranges)
    assert collect_sorted_rows(marked.drop("text")) == sort_rows(
        reference_exact_dedup(rows, keep)
    )


def test_skewed_group_is_split_across_ranges(spark):
    text = F.when(F.col("id") % 3 == 0, "the same").otherwise(
        F.col("id").cast("string")
    )
    documents = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    boundaries = _sample_range_boundaries(documents, 30)
    runs = _find_duplicate_runs(
        documents.select(F.struct("*").alias("document")), boundaries, F.asc("id")
    )
    assert runs.groupBy("range").count().agg(F.max("count")).first()[0] < 2_500


def test_long_texts_with_common_prefix_are_balanced_by_byte_size(spark):
    text = F.rpad(
        F.lit("The same opening"),
        F.when(F.col("id") % 10 == 0, 5_000).otherwise(50),
        ".",
    )
    documents = spark.range(10_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    boundaries = _sample_range_boundaries(documents, 20)
    runs = _find_duplicate_runs(
        documents.select(F.struct("*").alias("document")), boundaries, F.asc("id")
    )
    sizes = [
        size
        for _, size in runs.groupBy("range")
        .agg(F.sum(F.length("document.text")))
        .collect()
    ]
    assert max(sizes) < 2 * sum(sizes) / 20


def test_preserves_input_columns_with_conflicting_names(spark):
    documents = with_conflicting_columns(
        table(
            spark, [(2, "Same"), (2, "Same"), (3, "same"), (None, "other"), (4, None)]
        )
    )
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        with_conflicting_columns(
            table(spark, [(2, "Same"), (None, "other"), (4, None)])
        )
    )
    assert (
        collect_sorted_rows(mark_exact_duplicates(documents), "kept")
        == [(False,)] * 2 + [(True,)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(table(spark, [])).count() == 0


def test_query_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, exact_copies, sample_dir, "documents")
