"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_query_matches_sql,
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import sort_rows, collect_sorted_rows
from waybill.llm.substring_dedup import (
    SubstringDedupSettings,
    find_hot_prefixes,
    find_first_occurrences,
    key_suffixes_by_prefix,
    remove_duplicate_substrings,
    repeated_passages,
    deduplicate_within_tasks,
)


def brute_force_substring_dedup(documents, window: int) -> list[tuple]:
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text")).collect()
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0], row[2])):
        words = split_on_whitespace(row.text)
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed[start : start + window] = [True] * window
            seen.add(ngram)
        spans = (
            list(indices)
            for is_removed, indices in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        )
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        results[row] = (
            row.doc_id,
            len(words),
            sum(removed),
            [(span[0], span[-1] + 1) for span in spans],
            deduped_text,
        )
    return sort_rows(map(results.get, rows))


def generate_overlapping_texts(seed: int) -> list[tuple]:
    """Generate documents that mix random text, overlapping excerpts of one passage, and short repeated phrases."""
    rng = random.Random(seed)
    passage = generate_random_text(rng, 150).split()

    def generate_segment() -> str:
        start = rng.randrange(len(passage))
        excerpt = " ".join(passage[start : start + rng.randint(15, 60)])
        return rng.choice(
            [
                generate_random_text(rng, 25),
                excerpt,
                f"{generate_random_text(rng, rng.randint(1, 3), 'a')}\n"
                * rng.randint(5, 30),
            ]
        )

    return [
        (doc_id, " ".join(generate_segment() for _ in range(rng.randint(0, 5))))
        for doc_id in rng.sample(range(-50, 500), 200)
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(20, 65_536), (20, 16), (7, 200), (2, 1), (1, 50)]
)
def test_matches_brute_force_across_group_sizes(spark, window, group_suffixes):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = table(spark, generate_overlapping_texts(window))
    deduped_df = remove_duplicate_substrings(
        documents.repartition(3), SubstringDedupSettings(window, group_suffixes)
    )
    assert collect_sorted_rows(deduped_df) == brute_force_substring_dedup(
        documents, window
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("window", [2, 20])
def test_handles_edge_case_rows_and_conflicting_columns(spark, window):
    line = generate_random_text(random.Random(1), 30)
    extra_rows = [
        (None, line),
        (None, f"{line} too"),
        (20, f"so {line}"),
        (21, f"{line}! " * 3),
        (21, f"{line}! " * 3),
    ]
    documents = table(spark, generate_edge_case_texts() + extra_rows)
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(documents), SubstringDedupSettings(window)
    )
    assert collect_sorted_rows(deduped_df) == brute_force_substring_dedup(
        documents, window
    )


@pytest.mark.concurrent
def test_requires_full_window_match_and_keeps_first_occurrence(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [
        (3, " ".join(["x", *words, "y"])),
        (1, "\t".join(words)),
        (2, " ".join(words[1:] + ["z"])),
    ]
    actual = collect_sorted_rows(
        remove_duplicate_substrings(table(spark, rows)),
        "doc_id",
        "n_removed",
        "removed",
    )
    assert actual == [(1, 0, []), (2, 0, []), (3, 20, [(1, 21)])]


@pytest.mark.concurrent
def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


@pytest.mark.concurrent
def test_hot_prefix_extension_and_map_side_dedup_prevent_skew(spark):
    rng = random.Random(2)
    texts = [
        f"all rights are reserved by {generate_random_text(rng, 3)}"
        for _ in range(3_000)
    ]
    texts += ["the same eight words " * 2] * 3_000
    rows = [(rank, 0, 0, 1, text.strip()) for rank, text in enumerate(texts)]
    spans_df = deduplicate_within_tasks(
        table(spark, rows, "rank long, tie long, start int, stop int, text string"), 8
    )
    spans_df = spans_df.filter(F.isnotnull("text"))
    hot_prefixes = find_hot_prefixes(
        spans_df, SubstringDedupSettings(8, group_suffixes=1_600)
    )
    keyed_df = key_suffixes_by_prefix(spans_df, hot_prefixes, window=8)
    assert max(count for _, count in keyed_df.groupBy("prefix").count().collect()) < 200


@given(st.lists(st.lists(st.integers(0, 2), min_size=4, max_size=4), max_size=60))
def test_maps_each_suffix_to_its_first_occurrence(suffixes):
    first_indices = find_first_occurrences(np.array(suffixes, np.int32).reshape(-1, 4))
    assert first_indices.tolist() == [suffixes.index(suffix) for suffix in suffixes]


@pytest.mark.concurrent
def test_job_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, repeated_passages, sample_dir, "documents")
