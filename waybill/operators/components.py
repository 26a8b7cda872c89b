"""Connected and strongly connected components of a graph with integer `source` and `target` edge columns.

Both algorithms keep one row per node and never enumerate the pairs within a component, so a single
component can span most of the graph.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.paths import reverse_edges
from waybill.session import materialize, map_concurrently

# Keep trimming while each pass retains no more than this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.8


def _explode_endpoints(links: DataFrame) -> DataFrame:
    return links.select(
        F.explode(F.array("source", "target")).alias("node"), "source", "target"
    )


def _propagate_min_labels(links: DataFrame, symmetric: bool = False) -> DataFrame:
    """Set the `label` of each `node` to the lowest node id that can reach it, including its own.

    Each node receives labels from its predecessors and from the node its label points to (pointer
    jumping). In a symmetric graph, it also sends its label to the node its previous label pointed to.
    These shortcuts propagate a label along a long chain in a logarithmic number of iterations.
    """
    initial_label = F.least(F.min("source"), F.col("node"))
    labels = materialize(
        _explode_endpoints(links)
        .groupBy("node")
        .agg(initial_label.alias("label"), F.col("node").alias("previous"))
    )
    while True:
        edge_sets = [
            links,
            labels.select(
                F.col("label").alias("source"), F.col("node").alias("target")
            ),
        ]
        if symmetric:
            edge_sets.append(
                labels.select(
                    F.col("node").alias("source"), F.col("previous").alias("target")
                )
            )
        messages = (
            reduce(DataFrame.unionByName, edge_sets)
            .join(labels.select(F.col("node").alias("source"), "label"), "source")
            .select(F.col("target").alias("node"), "label")
        )
        labels = materialize(
            labels.withColumn("previous", F.col("label"))
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("previous").alias("previous"))
        )
        if labels.filter(F.col("label") != F.col("previous")).isEmpty():
            return labels.drop("previous")


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` in `links` with its `label`, the lowest id in its component. Edge direction is ignored."""
    return _propagate_min_labels(
        materialize(links.unionByName(reverse_edges(links)).distinct()), symmetric=True
    )


def _trim_acyclic_edges(links: DataFrame) -> tuple[DataFrame, int]:
    """Trim edges with no predecessor or no successor, which cannot be on a cycle. Return the rest and their count."""
    links = materialize(links)
    count = links.count()
    while count:
        with_incoming = links.select(F.col("target").alias("source"))
        with_outgoing = links.select(F.col("source").alias("target"))
        non_sink_edges = links.join(
            prepare_for_skew_join(with_outgoing.distinct()), "target", "left_semi"
        )
        links = materialize(
            non_sink_edges.join(
                prepare_for_skew_join(with_incoming.distinct()), "source", "left_semi"
            )
        )
        previous_count, count = count, links.count()
        if count > previous_count * _TRIM_RATIO_THRESHOLD:
            break
    return links, count


def _split_by_min_labels(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve some strongly connected components and return their members and the remaining edges.

    Nodes in a component share their lowest ancestor and lowest descendant. If those are the same
    node, its component is resolved. An edge whose endpoints differ in either cannot be on a cycle.
    """
    min_ancestors, min_descendants = map_concurrently(
        links.sparkSession, _propagate_min_labels, [links, reverse_edges(links)]
    )
    labels = min_ancestors.join(
        min_descendants.withColumnRenamed("label", "below"), "node"
    )
    is_resolved = F.col("label") == F.col("below")
    non_root_members = labels.filter(is_resolved & (F.col("node") != F.col("label")))
    unresolved = labels.filter(~is_resolved)
    remaining_edges = links.join(
        unresolved.withColumnRenamed("node", "source"), "source"
    ).join(unresolved.withColumnRenamed("node", "target"), ["target", "label", "below"])
    members = non_root_members.select(
        F.explode(F.array("node", "label")).alias("node"), "label"
    )
    return members, remaining_edges.select("source", "target")


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` that lies on a cycle, with a `label` identifying its strongly connected component.

    Alternates between trimming and splitting, each run in parallel, until no edges remain.
    """
    # Ids often increase along a chain, which would defeat pointer jumping. This hash is bijective on a single bigint.
    hashed_edges = links.select(
        F.xxhash64("source").alias("source"), F.xxhash64("target").alias("target")
    )
    is_self_loop = F.col("source") == F.col("target")
    members = [
        hashed_edges.filter(is_self_loop).select(
            F.col("source").alias("node"), F.col("source").alias("label")
        )
    ]
    remaining_edges, count = _trim_acyclic_edges(hashed_edges.filter(~is_self_loop))
    while count:
        new_members, remaining_edges = _split_by_min_labels(remaining_edges)
        members.append(new_members)
        remaining_edges, count = _trim_acyclic_edges(remaining_edges)

    labels = (
        reduce(DataFrame.unionByName, members)
        .groupBy("node")
        .agg(F.min("label").alias("label"))
    )
    original_ids = links.select("source").distinct()
    return original_ids.join(labels, F.xxhash64("source") == F.col("node")).select(
        F.col("source").alias("node"), "label"
    )
