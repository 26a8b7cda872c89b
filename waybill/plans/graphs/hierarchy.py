"""The hierarchy of business units, vehicles and equipment. A node may have several parents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import total
from waybill.operators.components import strongly_connected_components
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.paths import (
    build_edges,
    reachable_from,
    reverse_edges,
    simple_paths,
)
from waybill.plans.measures import with_balance
from waybill.schema import HIER, MAINTENANCE, PAYMENTS, SHIPMENTS, VEHICLES
from waybill.sources.inputs import Source, read_table, read_tables


def _read_hierarchy_edges(spark: SparkSession, source: Source) -> DataFrame:
    return build_edges(read_table(spark, source, HIER), "parent_id", "child_id")


def hierarchy_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Return every path from an ancestor (`root_id`) to a descendant (`child_id`), with its depth.

    Multiple paths between the same nodes produce one row each. No path visits a node twice.
    """
    paths = simple_paths(_read_hierarchy_edges(spark, source))
    closure = paths.select(
        F.col("target").alias("child_id"), F.col("source").alias("root_id"), "depth"
    )
    return closure.orderBy("root_id", "depth", "child_id")


def hierarchy_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return nodes in cycles, grouped by strongly connected component, so the hierarchy can be repaired."""
    components = strongly_connected_components(_read_hierarchy_edges(spark, source))
    component_stats = components.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    cycle_nodes = components.join(
        prepare_for_skew_join(component_stats), "label", "left"
    )
    return cycle_nodes.select(F.col("node").alias("node_id"), "group_id", "group_size")


def hierarchy_balance_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up vehicle maintenance cost, income and balance to each ancestor node.

    A vehicle counts once per ancestor regardless of the number of paths, and in full under each parent.
    """
    vehicles, *activity_tables = read_tables(
        spark, source, VEHICLES, SHIPMENTS, PAYMENTS, MAINTENANCE
    )
    start_nodes = vehicles.select(F.col("vehicle_id").alias("source"))
    ancestors = reachable_from(
        reverse_edges(_read_hierarchy_edges(spark, source)), start_nodes
    )
    metric_columns = ("total_maintenance_cost", "total_income", "net_balance")
    return (
        with_balance(vehicles, *activity_tables)
        .join(ancestors, F.col("vehicle_id") == F.col("source"))
        .groupBy(F.col("target").alias("node_id"))
        .agg(
            F.count("*").alias("vehicle_count"),
            *(total(name).alias(name) for name in metric_columns)
        )
    )
