"""Tests for graph traversal on inputs that exceed a fixed depth limit: long chains, long cycles and random graphs."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_job_matches_sql,
    collect_sorted_rows,
    configure_small_slices,
    write_input_tables,
)
from waybill.operators.components import connected_components
from waybill.operators.paths import top_n_simple_paths, reachable, simple_paths
from waybill.plans.graphs.hierarchy import hierarchy_balance_rollup, hierarchy_cycles
from waybill.plans.graphs.network import route_network_distances

pytestmark = pytest.mark.concurrent


def links(spark, edges):
    return spark.createDataFrame(edges, "source long, target long")


def test_diamond_graph_yields_two_paths_for_one_reachable_pair(spark):
    diamond_df = links(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 1), (4, 4)])
    assert collect_sorted_rows(
        simple_paths(diamond_df).filter(F.col("source") == 1)
    ) == [(1, 2, 1), (1, 3, 1), (1, 4, 2), (1, 4, 2)]
    assert collect_sorted_rows(reachable(diamond_df).filter(F.col("source") == 1)) == [
        (1, 2, 1),
        (1, 3, 1),
        (1, 4, 2),
    ]
    assert top_n_simple_paths(diamond_df, 5).collect() == [
        (1, 2, 1),
        (1, 3, 1),
        (1, 4, 2),
        (1, 4, 2),
        (2, 4, 1),
    ]


@pytest.mark.parametrize("search", [simple_paths, reachable])
def test_search_traverses_cycle_deeper_than_100_levels(spark, search):
    num_nodes = 130
    paths_df = search(
        links(spark, [(node, (node + 1) % num_nodes) for node in range(num_nodes)])
    )
    assert collect_sorted_rows(paths_df) == [
        (a, b, (b - a) % num_nodes)
        for a in range(num_nodes)
        for b in range(num_nodes)
        if a != b
    ]


def test_cycle_detection_finds_long_cycles_and_excludes_connecting_chain(
    spark, tmp_path
):
    upstream_edges = [(node, (node - 1) % 300) for node in range(300)]
    chain_edges = [(node, node + 1) for node in range(299, 600)]
    downstream_edges = [(600, 601), (601, 600), (601, 602), (603, 603)]
    cycles_df = hierarchy_cycles(
        spark,
        write_input_tables(
            tmp_path, hier=upstream_edges + chain_edges + downstream_edges
        ),
    )
    assert collect_sorted_rows(cycles_df) == [(node, 0, 300) for node in range(300)] + [
        (600, 600, 2),
        (601, 600, 2),
        (603, 603, 1),
    ]


def test_cycle_detection_matches_sql_on_many_small_connected_cycles(spark, tmp_path):
    rng = random.Random(2)
    edges = [(node, node + rng.randint(-3, 8)) for node in range(400) for _ in range(2)]
    assert_job_matches_sql(
        spark, hierarchy_cycles, write_input_tables(tmp_path, hier=edges)
    )


def test_route_distances_match_sql_on_long_bidirectional_chain_ending_in_cycle(
    spark, tmp_path
):
    chain_edges = [(n, n + 1, 1 + n % 3) for n in range(300)] + [
        (n + 1, n, 2) for n in range(300)
    ]
    cycle_edges = [(n, n + 1, 1) for n in range(300, 500)] + [(500, 300, 1)]
    edges = [(0, -1, 1), (0, 150, 300), (7, 7, 1), *chain_edges, *cycle_edges]
    routes = [
        (key, f"{a:03}", f"{b:03}", km, "Rural") for key, (a, b, km) in enumerate(edges)
    ]
    assert_job_matches_sql(
        spark, route_network_distances, write_input_tables(tmp_path, routes=routes)
    )


def test_connected_components_handles_long_chains_with_shuffled_ids(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 2000)
    chains = nodes[:1500], nodes[1500:]
    components_df = connected_components(
        links(spark, [edge for chain in chains for edge in zip(chain, chain[1:])])
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


@pytest.mark.parametrize(
    "job", [hierarchy_cycles, hierarchy_balance_rollup, route_network_distances]
)
def test_job_matches_sql_on_random_graph(spark, tmp_path, job):
    configure_small_slices(spark)
    rng = random.Random(1)
    edges = [(node, node + rng.randint(-9, 12)) for node in range(60) for _ in range(2)]
    input_dir = write_input_tables(
        tmp_path,
        hier=edges,
        vehicles=[{"vehicle_id": node} for node in range(0, 60, 3)],
        maintenance=[(node, node, None, node, None) for node in range(60)],
        routes=[
            (key, str(a // 2), str(b // 2), rng.randint(1, 3), "Rural")
            for key, (a, b) in enumerate(edges)
        ],
    )
    assert_job_matches_sql(spark, job, input_dir)
