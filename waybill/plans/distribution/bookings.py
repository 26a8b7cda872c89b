"""Booking jobs that write a shipment to the operations store and its payment to the support store.

There is no atomic commit across the two stores, so the first commit records everything the second
needs. The recovery jobs detect and roll back bookings from other writers whose payment was lost.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import truncate_to_day, add_days
from waybill.operators.changelog import deduplicate_changes, filter_by_op
from waybill.operators.checksums import ReconciliationError
from waybill.operators.constraints import (
    TableReader,
    join_parent_tables,
    reason,
    build_row_constraints,
)
from waybill.operators.membership import prefilter_if_large
from waybill.operators.mutations import conform_to_schema
from waybill.operators.sequences import assign_ids, highest_id
from waybill.plans.distribution.fragments import sync_fragments
from waybill.schema import (
    INSERT,
    MONEY,
    PAYMENTS,
    PLANNED_TRIP_DAYS,
    SHIPMENT_CHANGES,
    SHIPMENT_STATUSES,
    SHIPMENTS,
)
from waybill.session import run_concurrently, materialize
from waybill.sources.inputs import read_table
from waybill.sources.layout import AutoIncrementTable
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

BOOKINGS = "bookings"
QUARANTINE = "booking_quarantine"
ROLLED_BACK = "rolled_back_bookings"

_BOOKING_COLUMNS = ("vehicle_id", "driver_id", "route_id", "status", "amount", "method")


def validate_bookings(
    changelog: DataFrame, read: TableReader, allowed_statuses: Sequence[str]
) -> DataFrame:
    """Return bookings that have no id yet, with `reason` set if the shipment or payment is invalid."""
    pending = filter_by_op(changelog, INSERT).filter(F.col("shipment_id").isNull())
    bookings = deduplicate_changes(
        pending.select("*", "payment.*"), "changed_at", *_BOOKING_COLUMNS
    )
    joined, fk_constraints = join_parent_tables(
        bookings,
        SHIPMENTS.foreign_keys,
        lambda parent: prefilter_if_large(read(parent), pending, parent.id),
    )
    fields = (
        field
        for field in SHIPMENTS.fields + PAYMENTS.fields
        if field.name in _BOOKING_COLUMNS
    )
    row_constraints = build_row_constraints(
        (
            replace(field, allowed=tuple(allowed_statuses))
            if field.name == "status"
            else field
        )
        for field in fields
    )
    return joined.select(
        *bookings.columns, reason(row_constraints + fk_constraints).alias("reason")
    )


def assign_booking_ids(
    valid_bookings: DataFrame, last_shipment_id: int, last_payment_id: int
) -> DataFrame:
    """Assign the next shipment and payment ids to valid bookings in arrival order, and derive their dates."""
    booking_date = truncate_to_day("changed_at")
    return assign_ids(valid_bookings, "number", "change_id").select(
        "change_id",
        (F.col("number") + last_shipment_id).alias("shipment_id"),
        (F.col("number") + last_payment_id).alias("payment_id"),
        "vehicle_id",
        "driver_id",
        "route_id",
        booking_date.alias("start_date"),
        add_days(booking_date, PLANNED_TRIP_DAYS).alias("end_date"),
        "status",
        F.col("amount").cast(MONEY),
        "method",
        booking_date.alias("payment_date"),
    )


def record_bookings(
    transaction: Transaction,
    read: TableReader,
    changelog: DataFrame,
    allowed_statuses: Sequence[str] = SHIPMENT_STATUSES,
) -> DataFrame:
    """Record and return the changelog's new valid bookings with ids assigned, and quarantine the invalid ones."""
    validated, *last_ids = run_concurrently(
        changelog.sparkSession,
        lambda: materialize(
            validate_bookings(
                transaction.store.not_in(BOOKINGS, changelog), read, allowed_statuses
            )
        ),
        AutoIncrementTable.of(transaction.store, SHIPMENTS).last_id,
        lambda: highest_id(read(PAYMENTS), PAYMENTS.id),
    )
    is_valid = F.col("reason").isNull()
    bookings_with_ids, _ = run_concurrently(
        changelog.sparkSession,
        lambda: assign_booking_ids(validated.filter(is_valid), *last_ids),
        lambda: transaction.append_new_changes(QUARANTINE, validated.filter(~is_valid)),
    )
    return transaction.append(BOOKINGS, bookings_with_ids)


def commit_booking_payments(stores: Stores, bookings: DataFrame, step: str) -> None:
    """Complete recorded bookings by committing their payments to the support store."""
    stores.support.commit(
        step,
        lambda transaction: transaction.append(
            PAYMENTS.name, conform_to_schema(bookings, PAYMENTS.fields)
        ),
    )


def booking_linked_insert(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Insert each pending booking as a shipment in one store and a payment referencing it in the other.

    Both records are validated before either is written, and invalid bookings are quarantined. A run
    interrupted between the two commits reuses its ids on restart. Returns the inserted bookings.
    """
    stores = stores or Stores.trial(spark, data_dir)

    def insert_shipments(transaction: Transaction) -> None:
        bookings = record_bookings(
            transaction, stores.read, read_table(spark, data_dir, SHIPMENT_CHANGES)
        )
        transaction.append(
            SHIPMENTS.name, conform_to_schema(bookings, SHIPMENTS.fields)
        )

    bookings = stores.operations.commit("book-shipments", insert_shipments).written(
        BOOKINGS
    )
    commit_booking_payments(stores, bookings, "book-payments")
    sync_fragments(stores, "book-shipments", bookings)
    return bookings


def in_doubt(
    changelog: DataFrame, shipments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return stored shipments that have a booking but no payment, with a `booked_at` column."""
    bookings = (
        filter_by_op(changelog, INSERT)
        .groupBy("shipment_id")
        .agg(F.min("changed_at").alias("booked_at"))
    )
    paid_ids = prefilter_if_large(
        payments.select("shipment_id"), changelog, "shipment_id"
    ).distinct()
    return prefilter_if_large(shipments, changelog, "shipment_id").join(
        bookings.join(paid_ids, "shipment_id", "left_anti"), "shipment_id"
    )


def find_incomplete_writes(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Return in-doubt bookings (shipment committed, payment missing), newest first.

    An unpaid shipment that was not booked with a payment is valid and is excluded.
    """
    stores = stores or Stores.trial(spark, data_dir)
    incomplete = in_doubt(
        read_table(spark, data_dir, SHIPMENT_CHANGES),
        stores.read(SHIPMENTS),
        stores.read(PAYMENTS),
    )
    # The global transaction ids (GIDs) identify each store's side of a booking.
    return incomplete.select(
        "shipment_id",
        "booked_at",
        F.format_string("local_tx_%s", "shipment_id").alias("local_gid"),
        F.format_string("remote_tx_%s", "shipment_id").alias("remote_gid"),
    ).orderBy(F.desc("booked_at"), "shipment_id")


def incomplete_booking_rollback(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Roll back booked shipments whose payment was lost, and return the remaining shipments.

    Deleted rows are archived in `rolled_back_bookings`. The table is rechecked after the write,
    and `ReconciliationError` is raised if any booking is still in doubt.
    """
    stores = stores or Stores.trial(spark, data_dir)
    changelog = read_table(spark, data_dir, SHIPMENT_CHANGES)

    def find_incomplete() -> DataFrame:
        return in_doubt(changelog, stores.read(SHIPMENTS), stores.read(PAYMENTS))

    def roll_back(transaction: Transaction) -> None:
        archived = transaction.append(ROLLED_BACK, find_incomplete())
        AutoIncrementTable.of(stores.operations, SHIPMENTS).delete_keys(
            transaction, archived
        )

    rolled_back = stores.operations.commit("roll-back-bookings", roll_back).written(
        ROLLED_BACK
    )
    sync_fragments(stores, "roll-back-bookings", rolled_back)
    if incomplete_count := find_incomplete().count():
        raise ReconciliationError(
            f"{incomplete_count} bookings are still in doubt after the rollback"
        )
    return stores.read(SHIPMENTS)


def incomplete_booking_completion(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Complete in-doubt bookings by replaying their payments from the changelog.

    This is the alternative to rolling them back. Each shipment's earliest booking with a valid payment
    is used, and shipments with none stay in doubt. Returns the inserted payments.
    """
    stores = stores or Stores.trial(spark, data_dir)

    def insert_payments(transaction: Transaction) -> None:
        changelog = read_table(spark, data_dir, SHIPMENT_CHANGES)
        payments = stores.read(PAYMENTS)
        constraints = build_row_constraints(
            field for field in PAYMENTS.fields if field.name in _BOOKING_COLUMNS
        )
        valid_payments = (
            filter_by_op(changelog, INSERT)
            .select("*", "payment.*")
            .filter(reason(constraints).isNull())
        )
        first_payment = F.min(
            F.struct(
                "change_id",
                "amount",
                "method",
                truncate_to_day("changed_at").alias("payment_date"),
            )
        )
        incomplete = in_doubt(changelog, stores.read(SHIPMENTS), payments)
        missing_payments = (
            valid_payments.groupBy("shipment_id")
            .agg(first_payment.alias("first"))
            .join(incomplete, "shipment_id", "left_semi")
        )
        missing_payments = materialize(
            missing_payments.select("shipment_id", "first.*")
        )
        payments_with_ids = assign_ids(
            missing_payments,
            PAYMENTS.id,
            "change_id",
            after=highest_id(payments, PAYMENTS.id),
        )
        transaction.append(
            PAYMENTS.name, conform_to_schema(payments_with_ids, PAYMENTS.fields)
        )

    return stores.support.commit("complete-bookings", insert_payments).written(
        PAYMENTS.name
    )
