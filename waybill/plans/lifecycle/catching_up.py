"""Replay the three change logs against the stores, enforcing all rules and applying all side effects."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import DEFAULT_AS_OF
from waybill.operators.changelog import filter_by_op
from waybill.operators.checksums import compute_checksums
from waybill.operators.constraints import DELETED
from waybill.operators.mutations import delete_keys
from waybill.operators.replay import APPLIED, applied
from waybill.plans.distribution import bookings, updates
from waybill.plans.distribution.fragments import sync_fragments
from waybill.plans.distribution.routing import (
    apply_shipment_log,
    get_affected_shipment_ids,
)
from waybill.plans.lifecycle.loading import fleet_store_load
from waybill.plans.measures import with_maintenance_totals
from waybill.plans.register import transactions
from waybill.plans.workshop.books import BillChange, Books, mark_serviced
from waybill.plans.workshop.changes import (
    JOURNAL,
    TOTAL_CHANGES,
    journal_maintenance_log,
)
from waybill.plans.workshop.limits import (
    active_threshold,
    read_spending_rules,
    threshold_to_cents,
)
from waybill.plans.workshop.totals import build_total_change_audit
from waybill.schema import (
    CORE_TABLES,
    INSERT,
    MAINTENANCE,
    SHIPMENT_CHANGES,
    SHIPMENT_STATUSES,
    SHIPMENTS,
    VEHICLE_AUDIT,
    VEHICLES,
    Table,
)
from waybill.session import run_concurrently, materialize
from waybill.sources.inputs import read_table
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores


def _count_skipped_changes(stores: Stores) -> DataFrame:
    """Count the unapplied changes per table, as recorded in the journals and quarantine tables."""
    operations = stores.operations
    outcome = F.col("outcome")
    skipped_changes = (
        (VEHICLES, operations.read(transactions.JOURNAL).filter(outcome != APPLIED)),
        (SHIPMENTS, operations.read(updates.QUARANTINE)),
        (SHIPMENTS, operations.read(bookings.QUARANTINE)),
        (SHIPMENTS, operations.read(updates.DELETE_JOURNAL).filter(outcome != DELETED)),
        (MAINTENANCE, stores.support.read(JOURNAL).filter(outcome != APPLIED)),
    )
    labeled_changes = [
        df.select(F.lit(table.name).alias("table_name"))
        for table, df in skipped_changes
    ]
    return (
        reduce(DataFrame.unionByName, labeled_changes)
        .groupBy("table_name")
        .agg(F.count("*").alias("changes_set_aside"))
    )


def full_change_replay(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the three change logs to the core tables, enforcing all rules.

    If `stores` is omitted, the input tables are first loaded into new stores. There is no global
    ordering across the logs, so parent tables are processed first:

    1. Vehicle transactions, with deletes cascading to the vehicles' bills.
    2. Shipments: status updates, bookings with their payments, deletes that no payment restricts,
       and the rollback of in-doubt bookings.
    3. Concurrently with step 2, bill transactions, subject to the spending limit. Serviced vehicles are
       marked as under maintenance, all totals are refreshed, and changed totals are audited.

    Each table is written once, across three commits: the bills, the whole operations store, and the new
    payments. An interrupted run resumes under the same run ID. Returns each core table's final
    `row_count`, key `checksum` and number of skipped changes.
    """
    if stores is None:
        stores = Stores.empty(spark)
        fleet_store_load(spark, data_dir, stores)

    def replay_operations(transaction: Transaction) -> None:
        vehicles, deleted_vehicles = transactions.journal_vehicle_log(
            transaction, stores, data_dir
        )
        vehicles, bills = materialize(vehicles), delete_keys(
            stores.read(MAINTENANCE), deleted_vehicles, "vehicle_id"
        )

        def read_replayed(table: Table) -> DataFrame:
            return (
                vehicles
                if table is VEHICLES
                else bills if table is MAINTENANCE else stores.read(table)
            )

        def merge_bills(support_txn: Transaction) -> None:
            books = Books(stores)
            limit_cents = threshold_to_cents(
                active_threshold(read_spending_rules(stores, data_dir))
            )
            cascade_change, log_change = run_concurrently(
                spark,
                lambda: BillChange.of(
                    books.bills.look_up(deleted_vehicles, "vehicle_id"),
                    {},
                    is_deleted=True,
                ),
                lambda: journal_maintenance_log(
                    support_txn,
                    read_replayed,
                    data_dir,
                    transactional=True,
                    ceiling=limit_cents,
                ),
            )
            audit_rows = build_total_change_audit(
                with_maintenance_totals(vehicles, bills), log_change.deltas(), as_of
            )
            change = cascade_change.joined_with(log_change)
            run_concurrently(
                spark,
                lambda: books.write(support_txn, change),
                lambda: support_txn.append(TOTAL_CHANGES, audit_rows),
            )

        def replay_bills() -> None:
            bills_commit = stores.support.commit("replay-bills", merge_bills)
            updated_vehicles = mark_serviced(
                vehicles, filter_by_op(applied(bills_commit.written(JOURNAL)), INSERT)
            )
            transaction.replace(
                VEHICLES.name,
                with_maintenance_totals(updated_vehicles, stores.read(MAINTENANCE)),
            )
            transaction.append(VEHICLE_AUDIT.name, bills_commit.written(TOTAL_CHANGES))

        def replay_shipments() -> None:
            changelog = read_table(spark, data_dir, SHIPMENT_CHANGES)
            apply_shipment_log(
                transaction, read_replayed, changelog, SHIPMENT_STATUSES, roll_back=True
            )

        run_concurrently(spark, replay_bills, replay_shipments)

    operations_commit = stores.operations.commit("replay-operations", replay_operations)
    bookings.commit_booking_payments(
        stores, operations_commit.written(bookings.BOOKINGS), "replay-payments"
    )
    sync_fragments(
        stores, "replay-operations", get_affected_shipment_ids(operations_commit)
    )

    table_checksums = [
        compute_checksums(stores.read(table), table.id, table_name=table.name)
        for table in CORE_TABLES
    ]
    summary = reduce(DataFrame.unionByName, table_checksums)
    return summary.join(_count_skipped_changes(stores), "table_name", "left").fillna(0)
