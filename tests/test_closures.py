"""Tests that a transitive closure maintained through incremental inserts and deletes matches a full recompute."""

import random

import pytest

from tests.support import (
    SimulatedCrash,
    collect_sorted_rows,
    inject_crash_at_commit,
    configure_small_files,
    write_input_tables,
)
from waybill.plans.graphs.closures import (
    INFERENCES,
    PATHS,
    delete_facts,
    delete_links,
    hierarchy_link_load,
    isa_fact_load,
)
from waybill.plans.graphs.facts import isa_closure
from waybill.sources.stores import Stores

pytestmark = pytest.mark.concurrent


def generate_random_edge_batches(seed: int) -> list[list[tuple]]:
    rng = random.Random(seed)
    return [
        [(rng.randrange(14), rng.randrange(14)) for _ in range(9)] for _ in range(3)
    ]


BATCHES = {
    "a diamond that then closes into loops": [
        [(1, 2), (2, 4), (4, 5)],
        [(1, 3), (3, 4)],
        [(5, 1), (4, 4), (1, 5)],
    ],
    "a ring of old and new links in turn": [
        [(n, (n + 1) % 22) for n in range(start, 22, 2)] for start in (0, 1)
    ],
    "a tangle": generate_random_edge_batches(seed=3),
}


def open_test_stores(spark, tmp_path, run_id) -> Stores:
    return Stores.at(spark, tmp_path / "operations", tmp_path / "support", str(run_id))


@pytest.mark.parametrize("shape", BATCHES)
def test_incremental_inferences_match_full_recompute(spark, tmp_path, shape):
    batches = [
        [(f"t{src}", "isA", f"t{dst}") for src, dst in edges]
        for edges in BATCHES[shape]
    ]
    depths = {}
    for batch_id, facts in enumerate(batches):
        if batch_id == 2:
            configure_small_files(spark)
        stores = open_test_stores(spark, tmp_path, batch_id)
        data_dir = write_input_tables(tmp_path / str(batch_id), triple=facts)
        for subject, inferred, depth, old_depth in isa_fact_load(
            spark, data_dir, stores
        ).collect():
            assert old_depth == depths.get((subject, inferred)) != depth
            depths[subject, inferred] = depth
    expected = collect_sorted_rows(
        isa_closure(
            spark, write_input_tables(tmp_path / "all", triple=sum(batches, []))
        )
    )
    assert sorted((*pair, depth) for pair, depth in depths.items()) == expected
    assert collect_sorted_rows(stores.operations.read(INFERENCES)) == expected


@pytest.mark.parametrize("published", [False, True])
def test_invalid_edges_are_quarantined_and_retry_is_idempotent(
    spark, tmp_path, published
):
    hierarchy_link_load(
        spark,
        write_input_tables(tmp_path / "first", hier=[(1, 2)]),
        open_test_stores(spark, tmp_path, 1),
    )
    batch_dir = write_input_tables(
        tmp_path / "second", hier=[(1, 2), (2, 3), (2, 3), (None, 3)]
    )
    with pytest.raises(SimulatedCrash):
        hierarchy_link_load(
            spark,
            batch_dir,
            inject_crash_at_commit(
                open_test_stores(spark, tmp_path, 2), "insert-links", published
            ),
        )
    stores = open_test_stores(spark, tmp_path, 2)
    assert collect_sorted_rows(hierarchy_link_load(spark, batch_dir, stores)) == [
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert (
        collect_sorted_rows(stores.operations.read("hier")) == [(1, 2), (2, 3)]
        and stores.operations.read(PATHS).count() == 3
    )
    rejected = [
        (None, 3, "not_null:parent_id"),
        (1, 2, "primary_key:parent_id+child_id"),
    ]
    assert collect_sorted_rows(stores.operations.read("hier_rejected")) == rejected


def brute_force_paths(edges) -> list[tuple]:
    """Enumerate all simple paths (no repeated nodes) as sorted (end node, start node, length) tuples."""
    paths = [[src, dst] for src, dst in set(edges) if src != dst]
    for path in paths:
        paths += [
            [*path, dst]
            for src, dst in set(edges)
            if src == path[-1] and dst not in path
        ]
    return sorted((path[-1], path[0], len(path) - 1) for path in paths)


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "parent_id long, child_id long")


@pytest.mark.parametrize("shape", BATCHES)
def test_deleting_edges_removes_only_dependent_paths(spark, tmp_path, shape):
    edges = set(sum(BATCHES[shape], []))
    hierarchy_link_load(
        spark,
        write_input_tables(tmp_path / "all", hier=sorted(edges)),
        open_test_stores(spark, tmp_path, "load"),
    )
    for batch_id, batch in enumerate(reversed(BATCHES[shape])):
        store = open_test_stores(spark, tmp_path, batch_id).operations
        before = brute_force_paths(edges)
        edges = edges - set(batch)
        removed = collect_sorted_rows(delete_links(store, make_edges_df(spark, batch)))
        assert collect_sorted_rows(
            store.read(PATHS), "child_id", "root_id", "depth"
        ) == brute_force_paths(edges)
        assert sorted(
            removed + brute_force_paths(edges)
        ) == before and collect_sorted_rows(store.read("hier")) == sorted(edges)


@pytest.mark.parametrize("shape", BATCHES)
def test_deleting_facts_increases_depth_or_removes_inferences(spark, tmp_path, shape):
    def compute_min_depths(facts):
        return {
            (src, dst): depth
            for dst, src, depth in reversed(
                brute_force_paths([(s, o) for s, _, o in facts])
            )
        }

    batches = [
        [(f"t{src}", "isA", f"t{dst}") for src, dst in edges]
        for edges in BATCHES[shape]
    ]
    facts = set(sum(batches, []))
    isa_fact_load(
        spark,
        write_input_tables(tmp_path / "all", triple=sorted(facts)),
        open_test_stores(spark, tmp_path, "load"),
    )
    for batch_id, batch in enumerate([batches[-1], batches[-2]]):
        if batch_id and shape == "a tangle":
            configure_small_files(spark)
        store, before, facts = (
            open_test_stores(spark, tmp_path, batch_id).operations,
            compute_min_depths(facts),
            facts - set(batch),
        )
        changes_df, after = delete_facts(
            store, spark.createDataFrame(batch, "s string, p string, o string")
        ), compute_min_depths(facts)
        expected = [
            (*pair, after.get(pair), depth)
            for pair, depth in before.items()
            if after.get(pair) != depth
        ]
        assert collect_sorted_rows(changes_df) == sorted(expected)
        assert collect_sorted_rows(store.read(INFERENCES)) == sorted(
            (*pair, depth) for pair, depth in after.items()
        )
