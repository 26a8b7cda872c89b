"""Materialized transitive closures of the hierarchy and the facts, updated incrementally with each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.nulls import all_not_null
from waybill.operators.constraints import (
    NOT_NULL,
    PRIMARY_KEY,
    Constraint,
    reason,
    build_row_constraints,
)
from waybill.operators.membership import prefilter_if_large
from waybill.operators.paths import (
    find_paths_using_edges,
    find_lengthened_pairs,
    build_edges,
    find_new_simple_paths,
    reachable,
    find_shortened_pairs,
    simple_paths_with_nodes,
)
from waybill.plans.graphs.facts import IS_A
from waybill.schema import HIER, TRIPLE, Table
from waybill.sources.inputs import read_table
from waybill.sources.layout import RangePartitionedTable
from waybill.sources.store import Store, Transaction
from waybill.sources.stores import Stores

PATHS = "hier_paths"
DELETED_PATHS = "hier_paths_deleted"
INFERENCES = "isa_inferences"
INFERENCE_CHANGES = "isa_inference_changes"

_PATH_COLUMNS = ["root_id", "child_id", "depth", "passed"]
_INFERENCE_COLUMNS = ["subject", "inferred_object", "depth"]


def _append_valid_rows(
    transaction: Transaction,
    table: Table,
    batch: DataFrame,
    destination: str,
    constraint: Constraint,
) -> DataFrame:
    """Deduplicate the batch, then append its valid rows to `destination` and return them.

    A valid row has no nulls and satisfies `constraint`, which checks `is_stored`. Other rows go to `<table>_rejected`.
    """
    batch = batch.to(table.schema)
    existing = prefilter_if_large(
        transaction.store.read(table.name), batch, table.key[0]
    ).distinct()
    flagged = batch.distinct().join(
        existing.withColumn("is_stored", F.lit(True)), table.key, "left"
    )
    constraints = [*build_row_constraints(table.fields, [NOT_NULL]), constraint]
    validated = flagged.select(*table.columns, reason(constraints).alias("reason"))
    transaction.append_or_set_aside(destination, f"{table.name}_rejected", validated)
    return transaction.written(destination)


def _replace_rows(
    transaction: Transaction,
    table_name: str,
    deletes: DataFrame,
    key: list[str],
    inserts: DataFrame | None = None,
) -> None:
    """Delete rows that match `deletes` on `key` and add `inserts`. Only files with a matching row are rewritten."""
    RangePartitionedTable(transaction.store, table_name, key[0]).rewrite(
        transaction,
        lambda existing: prefilter_if_large(existing, deletes, key[0]).join(
            deletes, key, "left_semi"
        ),
        lambda affected: affected.join(deletes, key, "left_anti"),
        inserts,
    )


def _append_new(transaction: Transaction, table: Table, batch: DataFrame) -> DataFrame:
    """Append and return the batch rows that are not already in the table."""
    return _append_valid_rows(
        transaction,
        table,
        batch,
        table.name,
        Constraint(PRIMARY_KEY, "+".join(table.key), F.col("is_stored")),
    )


def _delete_existing(
    transaction: Transaction, table: Table, batch: DataFrame
) -> DataFrame:
    """Move the stored rows that match the batch to `<table>_deleted`, and return them."""
    match_constraint = Constraint(
        "no_match",
        "+".join(table.key),
        all_not_null(*table.key) & F.isnull("is_stored"),
    )
    deleted = _append_valid_rows(
        transaction, table, batch, f"{table.name}_deleted", match_constraint
    )
    _replace_rows(transaction, table.name, deleted, table.key)
    return deleted


def rebuild_hierarchy_paths(store: Store) -> None:
    """Fully recompute `hier_paths` from the stored edges. The `passed` column holds each path's visited nodes."""
    store.create({HIER.name: HIER.schema})

    def rebuild(transaction: Transaction) -> None:
        paths = simple_paths_with_nodes(build_edges(store.read(HIER.name), *HIER.key))
        transaction.replace(
            PATHS, paths.toDF(*_PATH_COLUMNS).sortWithinPartitions("root_id")
        )

    store.refresh(rebuild)


def insert_links(store: Store, batch: DataFrame) -> DataFrame:
    """Insert edges (`parent_id`, `child_id`) into the stored hierarchy, and append only the paths they create.

    Existing paths are not recomputed or rewritten, and only those adjacent to a new edge are
    joined. Returns `child_id`, `root_id` and `depth` for each new simple path (no repeated nodes).
    """
    if not store.has(PATHS):
        rebuild_hierarchy_paths(store)

    def apply_inserts(transaction: Transaction) -> None:
        new_edges = _append_new(transaction, HIER, batch).toDF("source", "target")
        paths = find_new_simple_paths(
            store.read(PATHS).toDF("source", "target", "depth", "passed"), new_edges
        )
        transaction.append(
            PATHS, paths.toDF(*_PATH_COLUMNS).sortWithinPartitions("root_id")
        )

    return (
        store.commit("insert-links", apply_inserts)
        .written(PATHS)
        .select("child_id", "root_id", "depth")
    )


def delete_links(store: Store, batch: DataFrame) -> DataFrame:
    """Delete edges (`parent_id`, `child_id`) from the stored hierarchy, along with the paths that use them.

    No paths are recomputed, and only files containing a deleted edge or path are rewritten. Requests with
    a null or an unknown edge go to `hier_rejected`. Returns `child_id`, `root_id` and `depth`
    for each deleted path.
    """
    if not store.has(PATHS):
        rebuild_hierarchy_paths(store)

    def apply_deletes(transaction: Transaction) -> None:
        deleted_edges = _delete_existing(transaction, HIER, batch).toDF(
            "source", "target"
        )
        paths = find_paths_using_edges(
            store.read(PATHS).toDF("source", "target", "depth", "passed"), deleted_edges
        )
        paths = transaction.append(DELETED_PATHS, paths.toDF(*_PATH_COLUMNS))
        _replace_rows(transaction, PATHS, paths, _PATH_COLUMNS)

    return (
        store.commit("delete-links", apply_deletes)
        .written(DELETED_PATHS)
        .select("child_id", "root_id", "depth")
    )


def _build_is_a_edges(facts: DataFrame) -> DataFrame:
    return build_edges(facts.filter(F.col("p") == IS_A), "s", "o")


def rebuild_inferences(store: Store) -> None:
    """Fully recompute `isa_inferences` from the stored facts: every class of each term, at its minimum depth."""
    store.create({TRIPLE.name: TRIPLE.schema})

    def rebuild(transaction: Transaction) -> None:
        inferences = reachable(_build_is_a_edges(store.read(TRIPLE.name)))
        transaction.replace(
            INFERENCES,
            inferences.toDF(*_INFERENCE_COLUMNS).sortWithinPartitions("subject"),
        )

    store.refresh(rebuild)


def _apply_inference_changes(transaction: Transaction, changes: DataFrame) -> None:
    """Journal and apply inference changes. A null `old_depth` marks an insert, and a null `depth` a delete."""
    changes = transaction.append(
        INFERENCE_CHANGES, changes.toDF(*_INFERENCE_COLUMNS, "old_depth")
    )
    outdated = changes.filter(F.isnotnull("old_depth"))
    current = changes.filter(F.isnotnull("depth"))
    _replace_rows(transaction, INFERENCES, outdated, _INFERENCE_COLUMNS[:2], current)


def insert_facts(store: Store, batch: DataFrame) -> DataFrame:
    """Insert facts (`s`, `p`, `o`) into a store, and update its inferences incrementally.

    A new fact can add classes to a term or shorten the path to an existing one. Returns those inferences with
    their `depth` and `old_depth` (null if new). Only files containing a shortened inference are rewritten.
    """
    if not store.has(INFERENCES):
        rebuild_inferences(store)

    def apply_inserts(transaction: Transaction) -> None:
        new_edges = _build_is_a_edges(_append_new(transaction, TRIPLE, batch))
        inferences = store.read(INFERENCES).toDF("source", "target", "depth")
        _apply_inference_changes(
            transaction, find_shortened_pairs(inferences, new_edges)
        )

    return store.commit("insert-facts", apply_inserts).written(INFERENCE_CHANGES)


def delete_facts(store: Store, batch: DataFrame) -> DataFrame:
    """Delete facts (`s`, `p`, `o`) from a store, and recompute only the inferences that depended on them.

    A term can lose a class or keep it through a longer path. Returns those inferences with their `old_depth`
    and `depth` (null if removed). Requests with a null or an unknown fact go to `triple_rejected`.
    """
    if not store.has(INFERENCES):
        rebuild_inferences(store)

    def apply_deletes(transaction: Transaction) -> None:
        deleted_edges = _build_is_a_edges(_delete_existing(transaction, TRIPLE, batch))
        remaining_edges = _build_is_a_edges(store.read(TRIPLE.name)).join(
            deleted_edges, ["source", "target"], "left_anti"
        )
        inferences = store.read(INFERENCES).toDF("source", "target", "depth")
        _apply_inference_changes(
            transaction,
            find_lengthened_pairs(inferences, deleted_edges, remaining_edges),
        )

    return store.commit("delete-facts", apply_deletes).written(INFERENCE_CHANGES)


def hierarchy_link_load(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Load the input edges into the operations store's hierarchy, and return the new paths.

    Edges that contain a null or already exist are quarantined in `hier_rejected`. All paths are stored
    in `hier_paths`. A trial run starts with no edges.
    """
    return insert_links(
        (stores or Stores.empty(spark)).operations, read_table(spark, data_dir, HIER)
    )


def isa_fact_load(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Load the input facts into the operations store, and return the new or shortened inferences.

    Facts that contain a null or already exist are quarantined in `triple_rejected`. All inferences
    are stored in `isa_inferences`. A trial run starts with no facts.
    """
    return insert_facts(
        (stores or Stores.empty(spark)).operations, read_table(spark, data_dir, TRIPLE)
    )
