"""Jobs that apply the maintenance change log to the stores.

Each change is journaled with its outcome in the same commit as the bills, so it is never
reprocessed. Changes that were not applied are also written to a quarantine table with the reason.
If the vehicles table stores totals, every job here propagates its changes to them.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import DEFAULT_AS_OF
from waybill.functions.money import cast_to_total, increase_by_rate
from waybill.functions.nulls import all_not_null, is_true, coalesce_zero
from waybill.operators.changelog import deduplicate_changes, filter_by_op
from waybill.operators.constraints import TableReader
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.membership import prefilter_if_large, prefilter_by_keys
from waybill.operators.ordered import OrderedGroups, max_before, sum_before
from waybill.operators.replay import (
    APPLIED,
    FAILURE_OUTCOMES,
    INVALID,
    REFUSED,
    applied,
)
from waybill.plans.workshop.bills import (
    build_bill_inserts,
    group_by_vehicle_in_arrival_order,
    build_bill_changes,
    enforce_limit_on_inserts,
    evaluate_maintenance_changes,
    get_skipped_changes,
    filter_well_formed_inserts,
    with_outcomes,
)
from waybill.plans.workshop.books import DELTAS, BillChange, Books
from waybill.plans.workshop.limits import active_threshold, read_spending_rules
from waybill.plans.workshop.totals import build_total_change_audit
from waybill.schema import (
    DELETE,
    INSERT,
    MAINTENANCE,
    MAINTENANCE_CHANGES,
    MAX_MONEY,
    OPS,
    UNDER_MAINTENANCE,
    UPDATE,
    VEHICLE_AUDIT,
    VEHICLE_TOTAL,
    VEHICLES,
)
from waybill.session import run_concurrently, materialize
from waybill.sources.inputs import read_table, read_unprocessed_changes
from waybill.sources.layout import AutoIncrementTable, RangePartitionedTable
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

JOURNAL = "maintenance_journal"
QUARANTINE = "maintenance_quarantine"
TOTAL_CHANGES = "vehicle_total_changes"

_log = logging.getLogger(__name__)


def journal_maintenance_log(
    transaction: Transaction, reader: TableReader, data_dir: str, **options
) -> BillChange:
    """Evaluate and journal unprocessed changes, quarantine skipped ones, and return the rest as a `BillChange`.

    `reader` supplies the initial bills and vehicles. `options` are passed to `evaluate_maintenance_changes`.
    """
    store = transaction.store
    maintenance = reader(MAINTENANCE)
    vehicles = reader(VEHICLES)
    changelog = read_unprocessed_changes(store, JOURNAL, data_dir, MAINTENANCE_CHANGES)
    outcomes = evaluate_maintenance_changes(changelog, maintenance, vehicles, **options)
    evaluated = transaction.append(JOURNAL, with_outcomes(changelog, outcomes))
    change, _ = run_concurrently(
        store.spark,
        lambda: build_bill_changes(
            AutoIncrementTable.of(store, MAINTENANCE), maintenance, evaluated
        ),
        lambda: transaction.append(
            QUARANTINE,
            get_skipped_changes(
                evaluated, prefilter_if_large(vehicles, evaluated, "vehicle_id")
            ),
        ),
    )
    return change


def merge_maintenance_log(
    books: Books, step: str, data_dir: str, **options
) -> Transaction:
    """Merge the change log into the bills in one commit, then update any stored totals."""

    def merge(transaction: Transaction) -> None:
        books.write(
            transaction,
            journal_maintenance_log(
                transaction,
                books.stores.read,
                data_dir,
                totals=books.totals(),
                **options,
            ),
        )

    committed_txn = books.stores.support.commit(step, merge)
    books.follow(f"{step}-in-totals")
    return committed_txn


def maintenance_change_merge(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Merge new bills, cost corrections and deletes into the maintenance table, and return it.

    Changes are applied individually. A change that would store an invalid bill is skipped as
    `invalid`, and one that matches no stored bill as `no_match`.
    """
    stores = stores or Stores.trial(spark, data_dir)
    merge_maintenance_log(Books(stores), "merge-bills", data_dir)
    return stores.read(MAINTENANCE)


def incremental_vehicle_totals(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Merge the maintenance change log and incrementally update the stored totals with its signed deltas.

    A full recompute runs only before the merge, and only if the totals are missing or may be stale.
    Returns every vehicle's stored total and the `delta` applied by this run.
    """
    stores = stores or Stores.trial(spark, data_dir)
    if not (books := Books(stores)).in_step:
        books.recompute()
    deltas = merge_maintenance_log(books, "merge-bills", data_dir).written(DELTAS)
    vehicles_with_deltas = stores.read(VEHICLES).join(deltas, "vehicle_id", "left")
    return vehicles_with_deltas.select(
        "vehicle_id", VEHICLE_TOTAL.name, cast_to_total("delta").alias("delta")
    )


def maintenance_transactions(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Apply each transaction in the maintenance change log atomically.

    Returns each transaction's commit status, first failing change, and applied change counts by op.
    """
    stores = stores or Stores.trial(spark, data_dir)
    committed_txn = merge_maintenance_log(
        Books(stores), "run-transactions", data_dir, transactional=True
    )
    first_failed_id = F.min(
        F.when(F.col("outcome").isin(*FAILURE_OUTCOMES), F.col("change_id"))
    )
    return (
        committed_txn.written(JOURNAL)
        .groupBy("txn_id")
        .agg(
            first_failed_id.isNull().alias("committed"),
            first_failed_id.alias("failed_change_id"),
            *(
                F.count_if((F.col("op") == op) & (F.col("outcome") == APPLIED)).alias(
                    f"{op}s"
                )
                for op in OPS
            ),
        )
    )


def maintenance_change_audit(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge the maintenance change log, refresh every vehicle's stored total, and audit those that changed.

    The changed totals are committed with the bills, so they can still be audited if a run fails
    before the operations store commit. Returns the audit rows written by this run.
    """
    stores = stores or Stores.trial(spark, data_dir)
    books = Books(stores)

    def merge(transaction: Transaction) -> None:
        totals = books.totals()
        deltas = books.write(
            transaction, journal_maintenance_log(transaction, stores.read, data_dir)
        )
        transaction.append(
            TOTAL_CHANGES, build_total_change_audit(totals, deltas, as_of)
        )

    audit_rows = stores.support.commit("merge-audited-bills", merge).written(
        TOTAL_CHANGES
    )
    committed_txn = books.store_totals(
        "audit-totals",
        also=lambda transaction: transaction.append(VEHICLE_AUDIT.name, audit_rows),
    )
    return committed_txn.written(VEHICLE_AUDIT.name)


def maintenance_ingest(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Ingest new bills: validate them, enforce the spending limit, append them and update their vehicles.

    Invalid and refused bills are quarantined with the reason. A vehicle with an accepted bill is marked
    as under maintenance. Returns every vehicle's status, total, and bill counts by outcome.
    """
    stores = stores or Stores.trial(spark, data_dir)
    books = Books(stores)

    def ingest_bills(transaction: Transaction) -> None:
        inserts = filter_by_op(
            read_unprocessed_changes(
                stores.support, JOURNAL, data_dir, MAINTENANCE_CHANGES
            ),
            INSERT,
        )
        bills = filter_well_formed_inserts(inserts)
        limit_results = enforce_limit_on_inserts(
            deduplicate_changes(bills, "vehicle_id", "cost"),
            books.totals(bills),
            active_threshold(read_spending_rules(stores, data_dir)),
            group_by_vehicle_in_arrival_order(bills),
        ).select("change_id", "accepted")
        outcome = (
            F.when(F.col("accepted"), APPLIED)
            .when(~F.col("accepted"), REFUSED)
            .otherwise(INVALID)
        )
        evaluated = (
            inserts.distinct()
            .join(limit_results, "change_id", "left")
            .withColumn("outcome", outcome)
        )
        evaluated = transaction.append(JOURNAL, evaluated.drop("accepted"))
        vehicles = prefilter_if_large(stores.read(VEHICLES), evaluated, "vehicle_id")
        run_concurrently(
            spark,
            lambda: books.write(
                transaction, build_bill_inserts(books.bills, evaluated)
            ),
            lambda: transaction.append(
                QUARANTINE, get_skipped_changes(evaluated, vehicles)
            ),
        )

    evaluated = stores.support.commit("ingest-bills", ingest_bills).written(JOURNAL)
    books.store_totals("update-billed-vehicles", serviced=applied(evaluated))
    vehicles = stores.read(VEHICLES)
    outcomes = {"accepted": APPLIED, "refused": REFUSED, "invalid": INVALID}
    counts = evaluated.groupBy("vehicle_id").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in outcomes.items()
        )
    )
    return vehicles.join(counts, "vehicle_id", "left").select(
        "vehicle_id",
        "status",
        VEHICLE_TOTAL.name,
        *(coalesce_zero(name).alias(name) for name in outcomes),
    )


def mark_under_maintenance(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Mark every vehicle with a valid new bill as under maintenance, and return all vehicles."""
    stores = stores or Stores.trial(spark, data_dir)
    serviced_ids = (
        filter_well_formed_inserts(read_table(spark, data_dir, MAINTENANCE_CHANGES))
        .select("vehicle_id")
        .distinct()
    )
    vehicles = RangePartitionedTable.of(stores.operations, VEHICLES)
    assignments = {"status": F.lit(UNDER_MAINTENANCE)}
    stores.operations.commit(
        "mark-serviced",
        lambda transaction: vehicles.update_from(
            transaction, serviced_ids, assignments
        ),
    )
    return vehicles.read().select(*VEHICLES.columns)


def cross_store_foreign_key(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Return new bills the support store must reject because their vehicle is not in the operations store.

    Vehicles are prefiltered by the batch's join keys before the shuffle.
    """
    stores = stores or Stores.trial(spark, data_dir)
    unknown_vehicle_message = F.concat(
        F.lit("The operations store has no vehicle "),
        F.col("vehicle_id").cast("string"),
    )
    message = F.coalesce(unknown_vehicle_message, F.lit("The bill names no vehicle"))
    inserts = filter_by_op(read_table(spark, data_dir, MAINTENANCE_CHANGES), INSERT)
    vehicles = prefilter_by_keys(
        stores.read(VEHICLES).select("vehicle_id"), inserts, "vehicle_id"
    )
    orphans = deduplicate_changes(inserts, "vehicle_id").join(
        vehicles, "vehicle_id", "left_anti"
    )
    return orphans.select("change_id", "vehicle_id", message.alias("message"))


def maintenance_cost_rise(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    rate: Decimal = Decimal("0.1"),
    status: str = UNDER_MAINTENANCE,
    vehicle_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Increase the selected vehicles' bill costs by `rate`, and return all bills.

    Vehicles are selected by `vehicle_ids` if given, and otherwise by `status`.
    The update is atomic: if any new cost would overflow its column, no bill is changed.
    """
    stores = stores or Stores.trial(spark, data_dir)
    books = Books(stores)

    def increase_costs(transaction: Transaction) -> None:
        vehicle_filter = (
            F.col("status") == status
            if vehicle_ids is None
            else F.col("vehicle_id").isin(list(vehicle_ids))
        )
        bills = books.bills.look_up(
            stores.read(VEHICLES).filter(vehicle_filter), "vehicle_id"
        )
        new_cost = increase_by_rate(F.col("cost"), rate)
        overflow_row = (
            bills.filter(F.abs(new_cost) > MAX_MONEY).select("maintenance_id").first()
        )
        if overflow_row:
            _log.warning(
                "No cost was raised, because that of bill %d would overflow",
                overflow_row[0],
            )
        else:
            books.write(transaction, BillChange.of(bills, {"cost": new_cost}))

    stores.support.commit("raise-costs", increase_costs)
    books.follow("raise-costs-in-totals")
    return stores.read(MAINTENANCE)


def bill_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates and deletes blocked by another transaction's earlier change to the same bill.

    Each row includes the last blocking change, the number of `transactions_ahead`, whether any blocking
    change has an equal or later `changed_at` (`overtaken`), and whether any was a delete (`after_delete`).
    """
    edits = filter_by_op(
        read_table(spark, data_dir, MAINTENANCE_CHANGES), UPDATE, DELETE
    ).filter(all_not_null("maintenance_id"))
    first_changes = edits.groupBy("maintenance_id", "txn_id").agg(
        F.min("change_id").alias("first_change_id")
    )
    changes = deduplicate_changes(edits, "txn_id", "op", "changed_at", "maintenance_id")
    changes = materialize(
        changes.join(
            prepare_for_skew_join(first_changes), ["maintenance_id", "txn_id"], "left"
        )
    )

    txn_id = F.col("txn_id")
    is_first = (F.col("change_id") == F.col("first_change_id")).cast("long")
    delete_txn_id = F.when(F.col("op") == DELETE, txn_id)
    other_txn_previous = F.when(F.col("previous.txn_id") != txn_id, F.col("previous"))
    other_txn_latest_ts = F.when(
        F.col("newest.txn_id") != txn_id, F.col("newest.changed_at")
    )
    changes_with_history = OrderedGroups.of(
        changes, ["maintenance_id"], ["change_id"]
    ).running(
        changes,
        {
            "previous": max_before(F.struct("change_id", "txn_id")),
            "newest": max_before(F.struct("changed_at", "txn_id")),
            "transactions": sum_before(is_first),
            "highest_deleter": max_before(delete_txn_id),
            "lowest_deleter_inverted": max_before(F.bitwise_not(delete_txn_id)),
        },
        # Fallbacks for when the `previous` or `newest` change belongs to the current row's transaction.
        {
            "before_own_run": max_before(other_txn_previous),
            "second_newest": max_before(
                F.when(
                    other_txn_latest_ts.isNotNull(),
                    F.least("changed_at", other_txn_latest_ts),
                )
            ),
        },
    )
    blocker = F.coalesce(other_txn_previous, "before_own_run")
    deleted_by_other_txn = (F.col("highest_deleter") != txn_id) | (
        F.bitwise_not("lowest_deleter_inverted") != txn_id
    )
    return changes_with_history.filter(blocker.isNotNull()).select(
        "change_id",
        "txn_id",
        "maintenance_id",
        blocker["change_id"].alias("blocker_change_id"),
        blocker["txn_id"].alias("blocker_txn_id"),
        (F.col("transactions") + is_first - 1).alias("transactions_ahead"),
        (F.coalesce(other_txn_latest_ts, "second_newest") >= F.col("changed_at")).alias(
            "overtaken"
        ),
        is_true(deleted_by_other_txn).alias("after_delete"),
    )
