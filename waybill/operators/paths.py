"""Path algorithms for a directed graph, given as distinct, non-null (`source`, `target`) edges.

Every search runs to convergence, with no depth or row limit, and handles cycles safely. Each
iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.nulls import all_not_null
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.membership import prefilter_if_large, semi_join_batch
from waybill.schema import TOTAL
from waybill.session import materialize

# Shortest-distance searches that converge within this many iterations skip building shortcut edges.
_STEPS_BEFORE_SHORTCUTS = 16
_SHORTCUT_DOUBLINGS = 20


def build_edges(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return the distinct edges between two columns, skipping rows where either is null."""
    return (
        df.filter(all_not_null(source_col, target_col))
        .select(source_col, target_col)
        .toDF("source", "target")
        .distinct()
    )


def reverse_edges(links: DataFrame) -> DataFrame:
    """Swap the source and target of each edge."""
    return links.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )


def _one_hop_paths(links: DataFrame) -> DataFrame:
    return links.filter(F.col("source") != F.col("target")).select(
        "source", "target", F.lit(1).alias("depth")
    )


def _join_paths(heads: DataFrame, tails: DataFrame) -> DataFrame:
    return heads.alias("head").join(
        tails.alias("tail"), F.col("head.target") == F.col("tail.source")
    )


def _compose_path_endpoints(heads: DataFrame, tails: DataFrame) -> DataFrame:
    """Join each head to the tails starting at its target and return the endpoints, if different, and total `depth`."""
    depth = (F.col("head.depth") + F.col("tail.depth")).alias("depth")
    pairs = _join_paths(heads, tails).select("head.source", "tail.target", depth)
    return pairs.filter(F.col("source") != F.col("target"))


def _extend_simple_paths(heads: DataFrame, tails: DataFrame) -> DataFrame:
    """Extend each head with every tail that starts at its target and does not create a cycle."""
    has_cycle = F.arrays_overlap(
        "head.passed", F.array_append("tail.passed", F.col("tail.target"))
    )
    endpoints = {"source": F.col("head.source"), "target": F.col("tail.target")}
    path_cols = endpoints | {"passed": F.concat("head.passed", "tail.passed")}
    # All remaining columns are lengths, so sum them.
    columns = (
        path_cols.get(name, F.col(f"head.{name}") + F.col(f"tail.{name}")).alias(name)
        for name in heads.columns
    )
    return _join_paths(heads, tails).filter(~has_cycle).select(*columns)


def _enumerate_path_chains(segments: DataFrame, length_col: str) -> DataFrame:
    """Enumerate all simple paths formed by concatenating segments whose `length_col` is 1.

    Any path longer than those found so far has exactly one of the longest as its prefix, so each
    join doubles the maximum length without producing duplicates.
    """
    results, max_length = [materialize(segments)], 1
    while not (
        frontier := results[-1].filter(F.col(length_col) == max_length)
    ).isEmpty():
        results.append(
            materialize(
                _extend_simple_paths(frontier, reduce(DataFrame.unionByName, results))
            )
        )
        max_length *= 2
    return reduce(DataFrame.unionByName, results)


def simple_paths_with_nodes(links: DataFrame) -> DataFrame:
    """Return `simple_paths` with a `passed` column listing the nodes visited before the target."""
    return _enumerate_path_chains(
        _one_hop_paths(links).withColumn("passed", F.array("source")), "depth"
    )


def simple_paths(links: DataFrame) -> DataFrame:
    """Return the `source`, `target` and `depth` of every path with no repeated nodes."""
    return simple_paths_with_nodes(links).drop("passed")


def find_new_simple_paths(existing_paths: DataFrame, links: DataFrame) -> DataFrame:
    """Return the rows that new `links` add to `simple_paths_with_nodes`, given its full previous result.

    Splitting a new path before each new edge gives an optional existing path, then segments made of
    one new edge and an optional existing path. This decomposition is unique, so there are no duplicates.
    """
    new_edges = materialize(
        _one_hop_paths(links).withColumn("passed", F.array("source"))
    )
    downstream_paths = prefilter_if_large(
        existing_paths, reverse_edges(new_edges), "source"
    )
    segments = new_edges.unionByName(
        _extend_simple_paths(new_edges, downstream_paths)
    ).withColumn("new_links", F.lit(1))
    tails = _enumerate_path_chains(segments, "new_links").drop("new_links")
    return tails.unionByName(
        _extend_simple_paths(
            prefilter_if_large(existing_paths, reverse_edges(new_edges), "target"),
            tails,
        )
    )


def find_paths_using_edges(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct rows of `simple_paths_with_nodes` that traverse any edge in `links`.

    Such a path ends at or downstream of an edge's target, so only those paths are exploded into edges.
    """
    links = materialize(_one_hop_paths(links).drop("depth"))
    downstream_paths = semi_join_batch(reverse_edges(links), paths, "source")
    candidates = semi_join_batch(
        materialize(downstream_paths.select("target").union(links.select("target"))),
        paths,
        "target",
    )
    next_nodes = F.slice(F.array_append("passed", F.col("target")), 2, F.size("passed"))
    path_edges = candidates.select(
        "*", F.inline(F.arrays_zip("passed", next_nodes)).alias("leaves", "enters")
    )
    matched_edges = path_edges.join(
        links.toDF("leaves", "enters"), ["leaves", "enters"], "left_semi"
    )
    return matched_edges.select(*paths.columns).distinct()


def top_n_simple_paths(links: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows of `simple_paths`, ordered by source, depth and target.

    A path sorts before all of its extensions, so only the current top `n` paths need extending
    and the rest of the graph is never expanded.
    """
    edges = materialize(_one_hop_paths(links)).withColumn("passed", F.array("source"))

    def take_top_n(paths: DataFrame) -> DataFrame:
        return paths.orderBy("source", "depth", "target").limit(n)

    top_paths, depth = take_top_n(edges), 1
    while not (frontier := top_paths.filter(F.col("depth") == depth)).isEmpty():
        top_paths = materialize(
            take_top_n(top_paths.unionByName(_extend_simple_paths(frontier, edges)))
        )
        depth += 1
    return take_top_n(top_paths).drop("passed")


def reachable(links: DataFrame) -> DataFrame:
    """Compute the transitive closure, excluding self-pairs, with the minimum hop count as `depth`.

    Any shortest path beyond the current depth has a node at exactly that depth, so each join doubles the depth.
    """
    results = [materialize(_one_hop_paths(links))]
    depth = 1
    while not (frontier := results[-1].filter(F.col("depth") == depth)).isEmpty():
        closure = reduce(DataFrame.unionByName, results)
        candidates = (
            _join_paths(frontier, closure)
            .filter(F.col("head.source") != F.col("tail.target"))
            .groupBy("head.source", "tail.target")
            .agg(F.min(F.col("head.depth") + F.col("tail.depth")).alias("depth"))
        )
        results.append(
            materialize(candidates.join(closure, ["source", "target"], "left_anti"))
        )
        depth *= 2
    return reduce(DataFrame.unionByName, results)


def find_shortened_pairs(closure: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pairs that new `links` add to or shorten in a full `reachable` result, with their `old_depth`.

    The search starts only from the sources of the new edges, using segments made of one new edge and
    an optional existing pair. Each join doubles the number of new edges a path can contain.
    """

    def merge_min_depth(current: DataFrame, proposed: DataFrame) -> DataFrame:
        combined = current.withColumn("old_depth", F.col("depth")).unionByName(
            proposed, allowMissingColumns=True
        )
        return combined.groupBy("source", "target").agg(
            *(F.min(name).alias(name) for name in ("depth", "old_depth"))
        )

    new_edges = materialize(_one_hop_paths(links))
    is_improved = ~F.col("depth").eqNullSafe(F.col("old_depth"))
    shortest = materialize(
        merge_min_depth(
            new_edges,
            _compose_path_endpoints(
                new_edges,
                prefilter_if_large(closure, reverse_edges(new_edges), "source"),
            ),
        )
    )
    while True:
        shortest = materialize(
            merge_min_depth(shortest, _compose_path_endpoints(shortest, shortest))
        )
        if shortest.filter(is_improved).isEmpty():
            break
    candidates = shortest.drop("old_depth").unionByName(
        _compose_path_endpoints(
            prefilter_if_large(closure, reverse_edges(new_edges), "target"), shortest
        )
    )
    candidates = materialize(
        candidates.groupBy("source", "target").agg(F.min("depth").alias("depth"))
    )
    return merge_min_depth(
        prefilter_if_large(closure, candidates, "source"), candidates
    ).filter(is_improved)


def find_lengthened_pairs(
    closure: DataFrame, removed_links: DataFrame, remaining_links: DataFrame
) -> DataFrame:
    """Return the `reachable` pairs lengthened by `removed_links`, with their `old_depth`.

    Pairs that become unreachable have a null `depth`. A pair is affected if one of its shortest paths
    used a removed edge. Its new shortest path stays among the affected sources, then takes one edge to
    its target or to an unaffected pair, so only the `remaining_links` between those sources are searched.
    """
    pair_keys = ["source", "target"]
    removed_edges = materialize(_one_hop_paths(removed_links))
    tails = removed_edges.unionByName(
        _compose_path_endpoints(
            removed_edges,
            prefilter_if_large(closure, reverse_edges(removed_edges), "source"),
        )
    )
    old_paths = materialize(
        tails.unionByName(
            _compose_path_endpoints(
                prefilter_if_large(closure, reverse_edges(removed_edges), "target"),
                tails,
            )
        )
    )
    affected = materialize(
        prefilter_if_large(closure, old_paths, "source").join(
            old_paths, [*pair_keys, "depth"], "left_semi"
        )
    )

    first_hops = materialize(
        _one_hop_paths(semi_join_batch(affected, remaining_links, "source"))
    )
    unaffected = prefilter_if_large(closure, reverse_edges(first_hops), "source").join(
        affected, pair_keys, "left_anti"
    )
    exit_paths = materialize(
        first_hops.unionByName(_compose_path_endpoints(first_hops, unaffected)).join(
            affected, pair_keys, "left_semi"
        )
    )
    internal_paths = reachable(
        semi_join_batch(reverse_edges(affected), first_hops, "target")
    )
    new_paths = (
        exit_paths.unionByName(_compose_path_endpoints(internal_paths, exit_paths))
        .groupBy(*pair_keys)
        .agg(F.min("depth").alias("depth"))
    )
    recomputed = affected.withColumnRenamed("depth", "old_depth").join(
        new_paths, pair_keys, "left"
    )
    return recomputed.filter(~F.col("depth").eqNullSafe(F.col("old_depth"))).select(
        *pair_keys, "depth", "old_depth"
    )


def reachable_from(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the `reachable` rows for every `source` in `start_nodes`. Other sources may also appear.

    Nodes that are neither a start node nor the target of an edge are pruned before the search. In a
    child-to-parent hierarchy, this removes most nodes.
    """
    relevant_nodes = (
        start_nodes.select("source").union(links.select("target")).distinct()
    )
    return reachable(
        links.join(prepare_for_skew_join(relevant_nodes), "source", "left_semi")
    )


def _build_chain_shortcuts(links: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges spanning 2, 4, 8, ... hops through nodes with exactly two neighbours.

    Each edge has at most one such continuation, so no batch is larger than the previous one.
    """
    endpoints = links.select("source", "target")
    chain_nodes = (
        endpoints.union(reverse_edges(endpoints))
        .distinct()
        .groupBy("source")
        .count()
        .filter(F.col("count") == 2)
    )
    chain_nodes = materialize(chain_nodes.select("source"))
    for _ in range(_SHORTCUT_DOUBLINGS):
        links = materialize(
            _join_paths(links, links.join(chain_nodes, "source", "left_semi"))
            .filter(F.col("head.source") != F.col("tail.target"))
            .select(
                "head.source",
                "tail.target",
                (F.col("head.length") + F.col("tail.length"))
                .cast(TOTAL)
                .alias("length"),
                (F.col("head.legs") + F.col("tail.legs")).alias("legs"),
            )
        )
        if links.isEmpty():
            return
        yield links


def shortest_distances(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute the minimum `distance` from any start node to each `node`, breaking ties by fewest `legs`.

    Edges must have a positive `length`. Each iteration relaxes only the outgoing edges of nodes that
    just improved. Long-running searches add progressively longer shortcut edges along chains of nodes.
    """
    grouped_edges = links.filter(F.col("source") != F.col("target")).groupBy(
        "source", "target"
    )
    links = materialize(
        grouped_edges.agg(
            F.min("length").cast(TOTAL).alias("length"), F.lit(1).alias("legs")
        )
    )
    shortcut_batches = chain(
        [None] * _STEPS_BEFORE_SHORTCUTS, _build_chain_shortcuts(links)
    )

    initial_cost = F.struct(
        F.lit(0).cast(TOTAL).alias("distance"), F.lit(0).alias("legs")
    )
    distances = materialize(
        start_nodes.select(
            "node", initial_cost.alias("best"), F.lit(True).alias("improved")
        )
    )
    candidate_cost = F.struct(
        (F.col("best.distance") + F.col("length")).cast(TOTAL).alias("distance"),
        (F.col("best.legs") + F.col("legs")).alias("legs"),
    )
    while not (frontier := distances.filter(F.col("improved"))).isEmpty():
        if (shortcuts := next(shortcut_batches, None)) is not None:
            links = links.unionByName(shortcuts)
        candidates = frontier.join(links, F.col("node") == F.col("source")).select(
            F.col("target").alias("node"), candidate_cost.alias("best")
        )
        distances = materialize(
            distances.select("node", "best", F.col("best").alias("held"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("best").alias("best"),
                (~F.min("best").eqNullSafe(F.min("held"))).alias("improved"),
            )
        )
    return distances.select("node", "best.*")
