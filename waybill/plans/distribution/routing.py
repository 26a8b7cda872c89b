"""Apply the full shipment changelog (bookings, updates and deletes) in a single rewrite of the affected files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.constraints import TableReader, deleted
from waybill.operators.membership import prefilter_if_large, semi_join_batch
from waybill.operators.mutations import conform_to_schema, delete_where
from waybill.plans.distribution.bookings import (
    BOOKINGS,
    ROLLED_BACK,
    in_doubt,
    record_bookings,
    commit_booking_payments,
)
from waybill.plans.distribution.fragments import (
    ROUTABLE_STATUSES,
    FRAGMENT_TABLES,
    sync_fragments,
    fragment_for_status,
    read_fragment,
    ensure_fragments,
)
from waybill.plans.distribution.updates import (
    DELETE_JOURNAL,
    UPDATE_REQUESTS,
    record_deletes,
    record_status_updates,
)
from waybill.schema import PAYMENTS, SHIPMENT_CHANGES, SHIPMENTS
from waybill.session import run_concurrently
from waybill.sources.inputs import read_table
from waybill.sources.layout import AutoIncrementTable, RangePartitionedTable
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

SHIPMENT_MOVES = "shipment_moves"


def apply_shipment_log(
    transaction: Transaction,
    read: TableReader,
    changelog: DataFrame,
    allowed_statuses: Sequence[str],
    roll_back: bool = False,
) -> None:
    """Record new changelog entries, quarantine rejected ones, and apply the rest to shipments in a single write.

    Only `allowed_statuses` may be written. Updates and deletes apply only to pre-existing shipments.
    If `roll_back` is set, in-doubt bookings are deleted too. Payments for new bookings are written
    separately by `commit_booking_payments`.
    """
    shipments = read(SHIPMENTS)
    updates, deletes, bookings = run_concurrently(
        changelog.sparkSession,
        lambda: record_status_updates(transaction, read, changelog, allowed_statuses),
        lambda: record_deletes(transaction, read, changelog),
        lambda: record_bookings(transaction, read, changelog, allowed_statuses),
    )
    deleted_ids = deleted(deletes).select("shipment_id")
    if roll_back:
        incomplete = in_doubt(changelog, shipments, read(PAYMENTS)).join(
            deleted_ids, "shipment_id", "left_anti"
        )
        deleted_ids = deleted_ids.union(
            transaction.append(ROLLED_BACK, incomplete).select("shipment_id")
        )

    changes = updates.select("shipment_id", F.col("status").alias("new_status")).join(
        deleted_ids.withColumn("is_removed", F.lit(True)), "shipment_id", "full"
    )
    affected_ids = deleted_ids.union(updates.select("shipment_id"))

    def apply_changes(df: DataFrame) -> DataFrame:
        retained_rows = delete_where(
            df.join(changes, "shipment_id", "left"), F.col("is_removed")
        )
        return retained_rows.withColumn(
            "status", F.coalesce("new_status", "status")
        ).select(*SHIPMENTS.columns)

    table = AutoIncrementTable.of(transaction.store, SHIPMENTS)
    inserts = conform_to_schema(bookings, SHIPMENTS.fields)
    table.rewrite(
        transaction,
        lambda df: semi_join_batch(affected_ids, df, "shipment_id"),
        apply_changes,
        inserts,
    )


def get_affected_shipment_ids(transaction: Transaction) -> DataFrame:
    """Return the `shipment_id` of every shipment that `apply_shipment_log` may have changed in the transaction."""
    change_dfs = [
        transaction.written(name)
        for name in (UPDATE_REQUESTS, BOOKINGS, ROLLED_BACK)
        if name in transaction.writes
    ]
    change_dfs.append(deleted(transaction.written(DELETE_JOURNAL)))
    return reduce(
        DataFrame.unionByName, (df.select("shipment_id") for df in change_dfs)
    )


def fragment_write_routing(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Apply the shipment changelog under the fragment constraints, and return every shipment with its `fragment`.

    Bookings and updates need a status that maps to fragment A or B, and shipments referenced by a payment
    cannot be deleted. Each booking's payment is written to the support store with the new shipment's id.
    The fragments are created if needed.
    """
    stores = stores or Stores.trial(spark, data_dir)
    changelog = read_table(spark, data_dir, SHIPMENT_CHANGES)
    routing_commit = stores.operations.commit(
        "route-shipments",
        lambda transaction: apply_shipment_log(
            transaction, stores.read, changelog, ROUTABLE_STATUSES
        ),
    )
    commit_booking_payments(stores, routing_commit.written(BOOKINGS), "route-payments")
    sync_fragments(stores, "route-shipments", get_affected_shipment_ids(routing_commit))
    ensure_fragments(stores)
    fragment_dfs = [
        read_fragment(stores, name).select(F.lit(name).alias("fragment"), "*")
        for name in FRAGMENT_TABLES
    ]
    return reduce(DataFrame.unionByName, fragment_dfs)


def fragment_migration(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Update each shipment to its latest status and move it to the matching fragment.

    The fragments are created if needed. Returns the shipments that changed fragment.
    """
    stores = stores or Stores.trial(spark, data_dir)

    def migrate(transaction: Transaction) -> None:
        shipments = RangePartitionedTable.of(stores.operations, SHIPMENTS)
        changelog = read_table(spark, data_dir, SHIPMENT_CHANGES)
        updates = record_status_updates(
            transaction, stores.read, changelog, ROUTABLE_STATUSES
        )
        status_changes = (
            prefilter_if_large(
                shipments.read(), transaction.written(UPDATE_REQUESTS), "shipment_id"
            )
            .select("shipment_id", F.col("status").alias("old_status"))
            .join(updates, "shipment_id")
            .filter(~F.col("status").eqNullSafe(F.col("old_status")))
            .select(
                "shipment_id",
                fragment_for_status(F.col("old_status")).alias("from_fragment"),
                fragment_for_status(F.col("status")).alias("to_fragment"),
                "old_status",
                F.col("status").alias("new_status"),
            )
        )
        shipments.update_from(
            transaction,
            transaction.append(SHIPMENT_MOVES, status_changes),
            {"status": F.col("source.new_status")},
        )

    moves = stores.operations.commit("migrate-shipments", migrate).written(
        SHIPMENT_MOVES
    )
    sync_fragments(stores, "migrate-shipments", moves)
    ensure_fragments(stores)
    return moves.filter(F.col("from_fragment") != F.col("to_fragment"))
