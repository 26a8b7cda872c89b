"""Audit and repair copies of the shipments table: a replica in another store, and the fragments.

A key checksum can only suggest that a row is missing and cannot detect a modified one. These jobs compare
content digests, then diff only the id ranges whose digests differ. A store can cache per-file digests,
so later comparisons read only newly written files and the mismatched ranges.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.nulls import coalesce_zero
from waybill.operators.digests import (
    find_mismatched_leaves,
    find_mismatched_rows,
    compute_leaf_digests,
)
from waybill.plans.distribution.fragments import (
    FRAGMENT_TABLES,
    sync_fragments,
    fragment_for_status,
    get_fragment_table,
    read_fragment,
    ensure_fragments,
)
from waybill.schema import SHIPMENTS
from waybill.session import materialize, map_concurrently
from waybill.sources.layout import (
    FILE_COLUMN,
    AutoIncrementTable,
    RangePartitionedTable,
    aggregate_by_file,
)
from waybill.sources.store import Store, Transaction
from waybill.sources.stores import Stores

REPLICA_REPAIRS = "replica_repairs"
FRAGMENT_REPAIRS = "fragment_repairs"


def _compute_current_digests(store: Store, table_name: str, by_file: bool) -> DataFrame:
    """Compute a table's digests. `by_file` is only needed for caching, and can yield a row for every file-leaf pair."""

    def compute_digests(df: DataFrame) -> DataFrame:
        df = df if by_file else df.withColumn(FILE_COLUMN, F.lit(None).cast("string"))
        return compute_leaf_digests(df, SHIPMENTS.id, SHIPMENTS.columns, FILE_COLUMN)

    digest_table = f"{table_name}_digests"
    return aggregate_by_file(
        store,
        table_name,
        compute_digests,
        store.read(digest_table) if store.has(digest_table) else None,
    )


def refresh_digests(store: Store, table_name: str = SHIPMENTS.name) -> DataFrame:
    """Refresh and return `<table_name>_digests`, the cached digests of a shipments table."""
    digest_table = f"{table_name}_digests"
    store.refresh(
        lambda transaction: transaction.replace(
            digest_table, _compute_current_digests(store, table_name, by_file=True)
        )
    )
    return store.read(digest_table)


def _diff_tables(left_store: Store, right_store: Store, *columns: str) -> DataFrame:
    def materialize_digests(store: Store) -> DataFrame:
        return materialize(
            _compute_current_digests(store, SHIPMENTS.name, by_file=False)
        )

    stores = left_store, right_store
    digests = map_concurrently(left_store.spark, materialize_digests, stores)
    shipment_dfs = (store.read(SHIPMENTS.name).to(SHIPMENTS.schema) for store in stores)
    return find_mismatched_rows(
        *shipment_dfs, SHIPMENTS.id, find_mismatched_leaves(*digests), columns
    )


def compare_replicas(operations: Store, support: Store) -> DataFrame:
    """Return shipments that are missing from one store or differ in status. Neither store is modified."""
    operations_row = F.col("ours")
    support_row = F.col("theirs")
    difference = (
        F.when(support_row.isNull(), "only_operations")
        .when(operations_row.isNull(), "only_support")
        .when(~operations_row["status"].eqNullSafe(support_row["status"]), "status")
    )
    status_columns = operations_row["status"].alias("operations_status"), support_row[
        "status"
    ].alias("support_status")
    mismatches = _diff_tables(operations, support, "status").filter(
        difference.isNotNull()
    )
    return mismatches.select(
        "shipment_id", difference.alias("difference"), *status_columns
    )


def repair_replica(primary: Store, replica: Store) -> DataFrame:
    """Sync every column of a replica's shipments with the primary, rewriting only the files that differ.

    Returns each repaired shipment with its `repair` type (`added`, `removed` or `corrected`) and
    current `status`. These rows are also appended to the replica's `replica_repairs` table.
    """

    def apply_repairs(transaction: Transaction) -> None:
        repair_type = (
            F.when(F.isnull("theirs"), "added")
            .when(F.isnull("ours"), "removed")
            .otherwise("corrected")
        )
        repairs = _diff_tables(primary, replica).select(
            "shipment_id", repair_type.alias("repair"), "ours.status"
        )
        repairs = transaction.append(REPLICA_REPAIRS, repairs)
        primary_rows = materialize(
            RangePartitionedTable.of(primary, SHIPMENTS).look_up(repairs)
        )
        AutoIncrementTable.of(replica, SHIPMENTS).merge(
            transaction, repairs, primary_rows
        )

    return replica.commit("repair-replica", apply_repairs).written(REPLICA_REPAIRS)


def fragment_audit(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Verify that each shipment appears exactly once, unmodified, in the correct fragment, and repair any discrepancies.

    Digests are cached, so later audits read only newly written files. Repaired shipments are logged in
    `fragment_repairs`, and the fragments are created first if needed. Returns each fragment's pre-repair
    `row_count`, number of `id_ranges`, and number of incorrect or missing rows (`faulty`).
    """
    stores = stores or Stores.trial(spark, data_dir)
    ensure_fragments(stores)
    tables = [
        RangePartitionedTable.of(stores.operations, SHIPMENTS),
        *(get_fragment_table(stores, name) for name in FRAGMENT_TABLES),
    ]
    source_digests, *fragment_digests = map_concurrently(
        spark, lambda table: refresh_digests(table.store, table.name), tables
    )

    fragment_dfs = (
        read_fragment(stores, name).withColumn("fragment", F.lit(name))
        for name in FRAGMENT_TABLES
    )
    fragment_rows = reduce(DataFrame.unionByName, fragment_dfs)
    mismatched_leaves = find_mismatched_leaves(
        source_digests, reduce(DataFrame.unionByName, fragment_digests)
    )
    mismatches = find_mismatched_rows(
        stores.read(SHIPMENTS).to(SHIPMENTS.schema),
        fragment_rows.drop("fragment"),
        SHIPMENTS.id,
        mismatched_leaves,
    )
    expected_fragment = fragment_for_status(
        F.coalesce("ours", "theirs")["status"]
    ).alias("fragment")
    # Only files not partitioned by status can contain misplaced rows, so this scan skips all other files.
    misplaced = fragment_rows.filter(
        fragment_for_status(F.col("status")) != F.col("fragment")
    ).select("shipment_id", "fragment")
    discrepancies = materialize(
        mismatches.select("shipment_id", expected_fragment).union(misplaced).distinct()
    )
    if not discrepancies.isEmpty():
        stores.operations.refresh(
            lambda transaction: transaction.append(FRAGMENT_REPAIRS, discrepancies)
        )
        sync_fragments(stores, "audit", discrepancies, run_id=uuid.uuid4().hex)

    aggregations = coalesce_zero(F.sum("rows")).alias("row_count"), F.count_distinct(
        "leaf"
    ).alias("id_ranges")
    metric_dfs = (
        digests.agg(F.lit(name).alias("fragment"), *aggregations)
        for name, digests in zip(FRAGMENT_TABLES, fragment_digests)
    )
    discrepancy_counts = discrepancies.groupBy("fragment").agg(
        F.count("*").alias("faulty")
    )
    return (
        reduce(DataFrame.unionByName, metric_dfs)
        .join(discrepancy_counts, "fragment", "left")
        .fillna(0)
    )
