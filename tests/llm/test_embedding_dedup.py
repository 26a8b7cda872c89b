"""Test that random-projection LSH finds the same pairs as a brute-force comparison, with no false positives."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import min_id_per_component, table, with_conflicting_columns
from tests.support import sort_rows, read_rows, collect_sorted_rows
from waybill.llm.embedding_dedup import (
    ProjectionSettings,
    _build_lsh_index,
    _find_oversized_ranges,
    _prepare_vectors,
    find_near_duplicate_vectors,
    estimate_link_recall,
    near_vector_groups,
)

pytestmark = pytest.mark.concurrent

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_near_duplicates(rows, threshold=0.93):
    def normalize(vector):
        values = np.array(
            [math.nan if value is None else value for value in vector or [0]],
            np.float32,
        ).astype(float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else None
        )

    unit_vectors = [normalize(vector) for _, vector, _ in rows]
    adjacency = [[] for _ in rows]
    groups = {}
    for row, (_, _, label) in enumerate(rows):
        if label is not None and unit_vectors[row] is not None:
            groups.setdefault((label, len(unit_vectors[row])), []).append(row)
    for members in groups.values():
        matrix = np.array([unit_vectors[row] for row in members])
        for a, b in np.argwhere(matrix @ matrix.T >= threshold):
            if a != b:
                adjacency[members[a]].append(members[b])
    ids = [vec_id for vec_id, _, _ in rows]
    min_ids = min_id_per_component(ids, adjacency)
    return sort_rows(
        (vec_id, len(links), min_id, vec_id == min_id)
        for vec_id, links, min_id in zip(ids, adjacency, min_ids)
    )


def make_vector_at_cosine(rng, vector, cosine):
    """Return a vector with a random norm and the given cosine similarity to `vector`."""
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ direction) * direction
    return (
        cosine * direction
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ) * rng.uniform(0.1, 10)


def make_embedding_rows(rng, vectors):
    return [
        (int(vec_id), vector.tolist(), 0)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


def test_finds_all_links_in_clusters_much_larger_than_window(spark):
    rng = np.random.default_rng(0)
    tight_centroid = rng.standard_normal(32)
    loose_centroid = rng.standard_normal(32)
    chain = [rng.standard_normal(32)]
    for _ in range(30):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.98))
    vectors = (
        [tight_centroid] * 60
        + [make_vector_at_cosine(rng, tight_centroid, 0.995) for _ in range(100)]
        + chain
        + [loose_centroid]
    )
    vectors += [
        make_vector_at_cosine(rng, loose_centroid, rng.uniform(0.96, 0.999))
        for _ in range(120)
    ] + list(rng.standard_normal((200, 32)))
    rows = make_embedding_rows(rng, vectors)
    settings = ProjectionSettings(window=16, block_rows=40, passes_per_shuffle=6)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), settings)
    ) == brute_force_near_duplicates(rows)


def test_recalls_pairs_just_above_threshold_and_rejects_pairs_below(spark):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((2_000, 64))
    perturbed = [
        make_vector_at_cosine(rng, vector, 0.9301 if i % 2 else 0.9299)
        for i, vector in enumerate(originals)
    ]
    rows = make_embedding_rows(rng, [*originals, *perturbed])
    settings = ProjectionSettings(window=64, recall=0.99, passes_per_shuffle=10)
    actual = {
        row
        for row in collect_sorted_rows(
            find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), settings)
        )
        if row[1]
    }
    expected = {row for row in brute_force_near_duplicates(rows) if row[1]}
    assert len(expected) == 2_000
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_large_star_cluster_is_linked_through_its_original(spark):
    # The near-duplicates are similar to the original but not to each other, and displace it from their windows.
    rng = np.random.default_rng(2)
    original = rng.standard_normal(384)
    near_duplicates = [make_vector_at_cosine(rng, original, 0.935) for _ in range(600)]
    rows = make_embedding_rows(
        rng, [original, *near_duplicates, *rng.standard_normal((400, 384))]
    )
    settings = ProjectionSettings(window=16, block_rows=256, passes_per_shuffle=12)
    result = collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), settings)
    )
    actual, expected = (
        {row[0] for row in output_rows if row[1]}
        for output_rows in (result, brute_force_near_duplicates(rows))
    )
    assert len(expected) == 601
    assert actual <= expected
    assert len(actual) >= 0.995 * len(expected)


def test_recalls_pairs_in_anisotropic_label(spark):
    rng = np.random.default_rng(3)
    centroid = rng.standard_normal(128)
    originals = [make_vector_at_cosine(rng, centroid, 0.93) for _ in range(1_000)]
    rows = make_embedding_rows(
        rng,
        [
            *originals,
            *(make_vector_at_cosine(rng, vector, 0.931) for vector in originals),
        ],
    )
    settings = ProjectionSettings(window=16, block_rows=256, passes_per_shuffle=14)
    result = collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), settings)
    )
    actual, expected = (
        {row for row in output_rows if row[1]}
        for output_rows in (result, brute_force_near_duplicates(rows))
    )
    assert len(expected) == 2_000
    assert actual <= expected
    assert len(actual) >= 0.995 * len(expected)


def test_mean_centered_hashing_recalls_links_near_and_far_from_centroid(spark):
    rng = np.random.default_rng(4)
    centroid, other_label_vector = rng.standard_normal((2, 128))
    outer_vectors = [make_vector_at_cosine(rng, centroid, 0.85) for _ in range(1_700)]
    inner_vectors = [make_vector_at_cosine(rng, centroid, 0.935) for _ in range(20)]
    rows = make_embedding_rows(
        rng,
        [
            centroid,
            *inner_vectors,
            *outer_vectors,
            *(
                make_vector_at_cosine(rng, vector, 0.931)
                for vector in outer_vectors[:300]
            ),
        ],
    )
    rows += [
        (5_000, other_label_vector.tolist(), 1),
        (5_001, make_vector_at_cosine(rng, other_label_vector, 0.95).tolist(), 1),
    ]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    settings = ProjectionSettings(window=64, passes_per_shuffle=30)
    assert _build_lsh_index(_prepare_vectors(embeddings)[1], len(rows), settings)[
        1
    ] > settings.passes(len(rows))
    result = collect_sorted_rows(find_near_duplicate_vectors(embeddings, settings))
    actual, expected = (
        {row for row in output_rows if row[1]}
        for output_rows in (result, brute_force_near_duplicates(rows))
    )
    assert len(expected) == 623
    assert actual <= expected
    assert len(actual) >= 0.995 * len(expected)


def test_comparisons_grow_subquadratically_in_anisotropic_label(spark):
    rng = np.random.default_rng(5)
    settings = ProjectionSettings()
    centroid = rng.standard_normal(128)
    empty_components = table(spark, [], "row long, label long")

    def count_comparisons(num_rows):
        rows = make_embedding_rows(
            rng, [make_vector_at_cosine(rng, centroid, 0.87) for _ in range(num_rows)]
        )
        positions, num_passes, _ = _build_lsh_index(
            _prepare_vectors(table(spark, rows, EMBEDDINGS_SCHEMA))[1],
            num_rows,
            settings,
        )
        oversized_ranges = _find_oversized_ranges(
            positions, empty_components, settings.prefix_bits(num_rows), settings.window
        )
        return (num_passes + 1) * num_rows * settings.window + (
            oversized_ranges.agg(F.sum("size")).first()[0] or 0
        )

    assert count_comparisons(16_000) <= 8 * count_comparisons(4_000)


def test_recall_estimate_samples_every_twentieth_id(spark):
    x_axis, y_axis = [1.0, 0.0], [0.0, 1.0]
    rows = [
        (20, x_axis, 1),
        (21, x_axis, 1),
        (None, x_axis, 1),
        (22, x_axis, 2),
        (40, y_axis, 1),
        (41, y_axis, 1),
        (42, y_axis, 1),
    ]
    embeddings = table(
        spark, [*rows, (60, None, 1), (80, x_axis, None)], EMBEDDINGS_SCHEMA
    )
    link_counts = table(
        spark, [(20, 2), (21, 2), (40, 1), (60, 0)], "vec_id long, n_links long"
    )
    assert estimate_link_recall(embeddings, link_counts) == 0.75
    assert (
        estimate_link_recall(table(spark, [], EMBEDDINGS_SCHEMA), link_counts.limit(0))
        == 1
    )


def test_invalid_vectors_have_no_links(spark):
    base_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, math.inf, 3.0],
    ]
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (4, base_vector, 1),
        (4, base_vector, 1),
        (None, base_vector, 1),
        (3, [1e-30, 2e-30, 3e-30], 1),
        (9, [1e30, 2e30, 3e30], 1),
    ]
    rows += [
        (1, base_vector, None),
        (2, base_vector, None),
        (5, base_vector, 2),
        (6, [*base_vector, 0.0], 1),
        (7, [-1.0, -2.0, -3.0], 1),
    ]
    rows += [(None, None, None)]
    result = collect_sorted_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
        )
    )
    assert result == brute_force_near_duplicates(rows)
    assert [row[0] for row in result if row[1]] == [None, 3, 4, 4, 9]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(sample_dir, "embeddings")
    ]
    assert collect_sorted_rows(
        near_vector_groups(spark, sample_dir)
    ) == brute_force_near_duplicates(rows)
