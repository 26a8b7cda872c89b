"""Horizontal fragmentation of shipments by status: fragment A in the local store, fragment B in the remote one.

The operations store is local and the support store is remote. Shipments whose status matches neither
fragment go to a separate table in the local store. Each fragment is partitioned by status, so queries
on the union view benefit from partition pruning.

The `shipments` table remains the single source of truth. Every job reads from it and commits to it
first, then propagates the changed shipments to the fragments, if they exist.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.checksums import ReconciliationError, compute_checksums
from waybill.schema import SHIPMENTS, VEHICLES
from waybill.session import run_concurrently, materialize, map_concurrently
from waybill.sources.layout import RangePartitionedTable
from waybill.sources.store import PARTITION_COLUMN, Store, Transaction
from waybill.sources.stores import Stores

# The statuses that each fragment holds.
FRAGMENT_STATUSES = {
    "A": ("Pending", "Cancelled", "Canceled"),
    "B": ("In Transit", "Delivered"),
}
ROUTABLE_STATUSES = (*FRAGMENT_STATUSES["A"], *FRAGMENT_STATUSES["B"])
UNMATCHED_FRAGMENT = "unmatched"

FRAGMENT_TABLES = {
    "A": "shipment_a",
    "B": "shipment_b",
    UNMATCHED_FRAGMENT: "shipment_unmatched",
}
UNION_VIEW = "shipment_all"
REMOTE_PREFIX = "remote_"


def fragment_for_status(status: Column) -> Column:
    """Map a status to its fragment name."""
    cases = (
        F.when(status.isin(*statuses), name)
        for name, statuses in FRAGMENT_STATUSES.items()
    )
    return F.coalesce(*cases, F.lit(UNMATCHED_FRAGMENT))


def get_fragment_table(stores: Stores, fragment: str) -> RangePartitionedTable:
    """Return a fragment's table in the store that hosts it."""
    store = stores.support if fragment == "B" else stores.operations
    statuses = FRAGMENT_STATUSES.get(fragment, ())
    return RangePartitionedTable(
        store,
        FRAGMENT_TABLES[fragment],
        SHIPMENTS.id,
        "status" if statuses else None,
        statuses,
    )


def _check_fragments_exist(stores: Stores) -> list[bool]:
    return [
        get_fragment_table(stores, fragment).store.has(table_name)
        for fragment, table_name in FRAGMENT_TABLES.items()
    ]


def read_fragment(stores: Stores, fragment: str) -> DataFrame:
    """Read a fragment and conform it to the shipments schema."""
    return get_fragment_table(stores, fragment).read().to(SHIPMENTS.schema)


def _write_by_status(
    transaction: Transaction, fragments: list[str], df: DataFrame
) -> None:
    """Overwrite the given fragments of one store in a single pass, with no shuffle, so id ranges stay clustered."""
    partitions_by_table = {
        FRAGMENT_TABLES[fragment]: FRAGMENT_STATUSES.get(fragment, [UNMATCHED_FRAGMENT])
        for fragment in fragments
    }
    partition = F.when(
        F.col("status").isin(*ROUTABLE_STATUSES), F.col("status")
    ).otherwise(UNMATCHED_FRAGMENT)
    transaction.replace_in_parts(
        partitions_by_table,
        df.withColumn(PARTITION_COLUMN, partition).sortWithinPartitions(
            PARTITION_COLUMN, SHIPMENTS.id
        ),
    )


def write_fragment(transaction: Transaction, fragment: str, df: DataFrame) -> None:
    """Overwrite a fragment. The write fails if any row's status maps to a different fragment."""
    error_message = F.format_string(
        f"Shipment %d does not belong in fragment {fragment}", "shipment_id"
    )
    status = F.when(
        fragment_for_status(F.col("status")) == fragment, F.col("status")
    ).otherwise(F.raise_error(error_message))
    _write_by_status(transaction, [fragment], df.withColumn("status", status))


def _commit_to_both_stores(
    stores: Stores,
    step: str,
    write: Callable[[Transaction, list[str]], None],
    run_id: str | None = None,
) -> None:
    def commit(store: Store, fragments: list[str]) -> None:
        store.commit(step, lambda transaction: write(transaction, fragments), run_id)

    run_concurrently(
        stores.spark,
        lambda: commit(stores.operations, ["A", UNMATCHED_FRAGMENT]),
        lambda: commit(stores.support, ["B"]),
    )


def _split_into_fragments(stores: Stores, step: str, run_id: str | None = None) -> None:
    shipments = stores.read(SHIPMENTS)
    status = F.col("status")
    remote_statuses = FRAGMENT_STATUSES["B"]

    def write_store_fragments(transaction: Transaction, fragments: list[str]) -> None:
        belongs_to_store = (
            status.isin(*remote_statuses)
            if fragments == ["B"]
            else status.isNull() | ~status.isin(*remote_statuses)
        )
        _write_by_status(transaction, fragments, shipments.filter(belongs_to_store))

    _commit_to_both_stores(stores, step, write_store_fragments, run_id)


def sync_fragments(
    stores: Stores, step: str, changed: DataFrame | None, run_id: str | None = None
) -> None:
    """Propagate the shipment changes made by `step` to the fragments and their view, if fragments exist.

    `changed` holds the `shipment_id` of every inserted, updated or deleted row, and only the files
    containing those ids are rewritten. The current version of each row is copied, because another job may
    have modified it while this one was interrupted. Pass None for a full refresh.
    """

    def apply_changes(transaction: Transaction, fragments: list[str]) -> None:
        current_rows = materialize(
            RangePartitionedTable.of(stores.operations, SHIPMENTS).look_up(changed)
        )

        def merge_fragment(fragment: str) -> None:
            fragment_rows = current_rows.filter(
                fragment_for_status(F.col("status")) == fragment
            )
            get_fragment_table(stores, fragment).merge(
                transaction, changed, fragment_rows
            )

        map_concurrently(stores.spark, merge_fragment, fragments)

    if not any(fragments_exist := _check_fragments_exist(stores)):
        return
    if changed is not None and all(fragments_exist):
        _commit_to_both_stores(stores, f"{step}-in-fragments", apply_changes, run_id)
    else:
        _split_into_fragments(stores, f"{step}-in-fragments", run_id)
    union_fragments(stores)


def ensure_fragments(stores: Stores) -> None:
    """Split shipments into fragments and register the union view, unless all fragments already exist."""
    if not all(_check_fragments_exist(stores)):
        _split_into_fragments(stores, "split-shipments")
        union_fragments(stores)


def union_fragments(stores: Stores) -> DataFrame:
    """Union fragments A and B with a `fragment` column, and register the result as the `shipment_all` view.

    Ids can collide when fragments generate their own, and such rows are never deduplicated.
    """
    fragment_dfs = (
        read_fragment(stores, name).select(F.lit(name).alias("fragment"), "*")
        for name in FRAGMENT_STATUSES
    )
    reduce(DataFrame.unionByName, fragment_dfs).createOrReplaceTempView(UNION_VIEW)
    return stores.spark.table(UNION_VIEW)


def build_status_filter(*statuses: str) -> Column:
    """Build a status filter for `shipment_all` that also prunes fragments, so only the relevant databases are queried."""
    matching_fragments = [
        fragment
        for fragment, fragment_statuses in FRAGMENT_STATUSES.items()
        if set(fragment_statuses) & set(statuses)
    ]
    return F.col("fragment").isin(matching_fragments) & F.col("status").isin(*statuses)


def _link_remote_fragment(
    spark: SparkSession, data_dir: str, stores: Stores | None
) -> tuple[Stores, DataFrame]:
    """Return the stores and a local view of the support store's fragment B. A trial run writes the fragment first."""
    if stores is None:
        stores = Stores.trial(spark, data_dir)
        remote_shipments = stores.read(SHIPMENTS).filter(
            F.col("status").isin(*FRAGMENT_STATUSES["B"])
        )
        stores.support.commit(
            "place-remote-fragment",
            lambda transaction: write_fragment(transaction, "B", remote_shipments),
        )
    stores.support.link([FRAGMENT_TABLES["B"]], REMOTE_PREFIX)
    return stores, stores.spark.table(REMOTE_PREFIX + FRAGMENT_TABLES["B"]).to(
        SHIPMENTS.schema
    )


def shipment_fragmentation(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Split shipments across both stores, register the union view, and reconcile the fragments.

    Returns independently computed row counts and key checksums for `A`, `B`, `unmatched` and the view
    (`ALL`). Raises `ReconciliationError` if the totals do not match the shipments table.
    """
    stores = stores or Stores.trial(spark, data_dir)
    _split_into_fragments(stores, "split-shipments")

    dfs_by_name = {name: read_fragment(stores, name) for name in FRAGMENT_TABLES}
    dfs_by_name |= {"ALL": union_fragments(stores), "whole": stores.read(SHIPMENTS)}
    metric_dfs = [
        compute_checksums(df, SHIPMENTS.id, fragment=name)
        for name, df in dfs_by_name.items()
    ]
    metrics = materialize(reduce(DataFrame.unionByName, metric_dfs))
    metric_rows = metrics.collect()
    for metric in ("row_count", "checksum"):
        totals = {row.fragment: row[metric] for row in metric_rows}
        if (
            totals["A"] + totals["B"] != totals["ALL"]
            or totals["ALL"] + totals[UNMATCHED_FRAGMENT] != totals["whole"]
        ):
            raise ReconciliationError(
                f"The fragments do not add up in {metric}: {totals}"
            )
    return metrics.filter(F.col("fragment") != "whole")


def shipments_by_status(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Count shipments by status across both fragments, creating the fragments first if needed."""
    stores = stores or Stores.trial(spark, data_dir)
    ensure_fragments(stores)
    return (
        union_fragments(stores)
        .groupBy("status")
        .agg(F.count("*").alias("total_shipments"))
        .orderBy("status")
    )


def remote_shipments_by_status(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Count the remote fragment's shipments by status, including only those whose vehicle exists in the local store.

    Raises `LookupError` if the given support store has no such fragment.
    """
    stores, remote_shipments = _link_remote_fragment(spark, data_dir, stores)
    return (
        remote_shipments.groupBy("vehicle_id", "status")
        .count()
        .join(stores.read(VEHICLES), "vehicle_id", "left_semi")
        .groupBy("status")
        .agg(F.sum("count").alias("shipment_count"))
    )


def remote_fragment_preview(
    spark: SparkSession, data_dir: str, stores: Stores | None = None, top: int = 5
) -> DataFrame:
    """Return the first `top` rows of the remote fragment by id, as a connectivity check.

    Raises `LookupError` if the given support store has no such fragment.
    """
    _, remote_shipments = _link_remote_fragment(spark, data_dir, stores)
    return remote_shipments.orderBy("shipment_id").limit(top)
