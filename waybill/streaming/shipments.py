"""Streaming jobs for shipments and payments. Late rows are never dropped, so no watermarks are used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import total
from waybill.functions.nulls import all_not_null
from waybill.operators.changelog import get_latest_changes, filter_by_op
from waybill.operators.joins import prepare_for_skew_join
from waybill.plans.distribution.updates import filter_valid_status_updates
from waybill.plans.measures import payments_with_vehicle_type
from waybill.schema import INSERT, PAYMENTS, SHIPMENT_CHANGES, SHIPMENTS, VEHICLES
from waybill.session import materialize
from waybill.sources.inputs import read_stream
from waybill.sources.stores import Stores
from waybill.streaming.sinks import (
    MicroBatch,
    KeyedTable,
    run_idempotent_stream,
    upsert_streaming_aggregate,
)

LATEST_STATUSES = "latest_shipment_statuses"
DAILY_REVENUE = "daily_revenue"
BOOKING_STATES = "booking_states"
PAYMENTS_SEEN = "payments_seen"

_BOOKING_COLUMNS = ["change_id", "shipment_id", "day"]
_PAYMENT_COLUMNS = ["payment_id", "shipment_id", "day"]


def stream_shipment_status(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each shipment's latest status. A late-arriving update never overwrites a newer one."""
    stores = stores or Stores.trial(spark, data_dir)
    updates = filter_valid_status_updates(
        read_stream(spark, data_dir, SHIPMENT_CHANGES, files_per_batch)
    )
    latest_updates = get_latest_changes(
        updates, ["shipment_id"], ["status", "node"], order=["changed_at", "change_id"]
    )
    statuses = latest_updates.select(
        "shipment_id", "status", "node", "changed_at", "change_id"
    )
    return upsert_streaming_aggregate(
        statuses, stores.operations, LATEST_STATUSES, ["shipment_id"]
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate revenue by day and vehicle type. Late payments count toward their payment date.

    Each batch's sums are added to the stored totals. Unlike joins in a stateful stream, per-batch
    joins can split a skewed shipment or vehicle key. Shipments are stored in ID order, so a batch
    reads only the files containing the shipment IDs that its payments reference.
    """
    stores = stores or Stores.trial(spark, data_dir)
    keys = ["payment_day", "vehicle_type"]
    shipments = stores.read(SHIPMENTS)
    vehicles = stores.read(VEHICLES)
    payments = read_stream(spark, data_dir, PAYMENTS, files_per_batch).filter(
        all_not_null("amount", "payment_date")
    )
    payments = payments.select(
        "shipment_id", "amount", F.to_date("payment_date").alias("payment_day")
    )

    def aggregate_revenue(payments_df: DataFrame, shipments_df: DataFrame) -> DataFrame:
        grouped_payments = payments_with_vehicle_type(
            payments_df, shipments_df, vehicles
        ).groupBy(*keys)
        return grouped_payments.agg(
            F.count("*").alias("payment_count"), total("amount").alias("total_revenue")
        )

    def add_revenue(batch: MicroBatch) -> None:
        revenue_table.add(
            batch,
            aggregate_revenue(
                batch.rows, shipments.filter(batch.touches("shipment_id"))
            ),
        )

    revenue_table = KeyedTable(stores.support, DAILY_REVENUE, keys).create(
        aggregate_revenue(payments, shipments).schema
    )
    run_idempotent_stream(payments, stores.support, DAILY_REVENUE, add_revenue)
    return revenue_table.read()


def _get_min_payment_ids(payments: DataFrame) -> DataFrame:
    return payments.groupBy("shipment_id", "day").agg(
        F.min("payment_id").alias("payment_id")
    )


def _match_bookings_to_payments(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Match each booking to the lowest payment ID for its shipment on the booking day or the next day."""
    candidate_payments = payments.join(
        bookings.select("shipment_id").distinct(), "shipment_id", "left_semi"
    )
    payments_by_booking_day = _get_min_payment_ids(
        candidate_payments.withColumn(
            "day", F.explode(F.array("day", F.date_sub("day", 1)))
        )
    )
    return bookings.join(
        prepare_for_skew_join(payments_by_booking_day), ["shipment_id", "day"], "left"
    ).select(*_BOOKING_COLUMNS, "payment_id")


def stream_payment_match(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match stored bookings to payments as both arrive, and flag unmatched bookings as `in_doubt`.

    Either side may arrive first, with unbounded delay. A stream-stream join cannot emit an unpaid
    booking without a watermark, so each batch matches its new bookings, plus existing bookings whose
    shipment has a new payment, against the payments seen so far. Both tables are range-partitioned
    by shipment ID, and a batch reads only the relevant files.
    """
    support_store = (stores or Stores.trial(spark, data_dir)).support
    changelog = read_stream(spark, data_dir, SHIPMENT_CHANGES, files_per_batch)
    bookings = (
        filter_by_op(changelog, INSERT)
        .withColumn("day", F.to_date("changed_at"))
        .select(*_BOOKING_COLUMNS)
    )
    payments = read_stream(spark, data_dir, PAYMENTS, files_per_batch)
    payments = payments.withColumn("day", F.to_date("payment_date")).select(
        *_PAYMENT_COLUMNS
    )
    events = bookings.unionByName(payments, allowMissingColumns=True).filter(
        all_not_null("shipment_id", "day")
    )
    state_table = KeyedTable(
        support_store, BOOKING_STATES, ["change_id"], laid_out_by="shipment_id"
    ).create(events.schema)

    def match_batch(batch: MicroBatch) -> None:
        shipment_filter = batch.touches("shipment_id")
        existing_payments = support_store.read(PAYMENTS_SEEN).filter(shipment_filter)
        existing_bookings = state_table.read().filter(shipment_filter)
        new_payments = materialize(
            _get_min_payment_ids(batch.rows.filter(all_not_null("payment_id"))).select(
                *_PAYMENT_COLUMNS
            )
        )
        batch.append(PAYMENTS_SEEN, new_payments, "shipment_id")
        bookings_to_rematch = existing_bookings.join(
            prepare_for_skew_join(new_payments.select("shipment_id").distinct()),
            "shipment_id",
            "left_semi",
        )
        affected_bookings = (
            batch.rows.filter(all_not_null("change_id"))
            .unionByName(bookings_to_rematch)
            .select(*_BOOKING_COLUMNS)
            .distinct()
        )
        state_table.upsert(
            batch,
            _match_bookings_to_payments(
                affected_bookings, existing_payments.union(new_payments)
            ),
        )

    support_store.create({PAYMENTS_SEEN: payments.schema})
    run_idempotent_stream(events, support_store, BOOKING_STATES, match_batch)
    return state_table.read().select(
        "change_id",
        "shipment_id",
        "payment_id",
        F.isnull("payment_id").alias("in_doubt"),
    )
