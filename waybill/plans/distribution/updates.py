"""Updates, deletes and queries that both nodes run against shipments in the operations store.

Requests are recorded as they are applied, so a duplicate in a later batch is a no-op.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import DEFAULT_AS_OF, as_of_or_now, add_days
from waybill.functions.nulls import all_not_null, is_true
from waybill.operators.changelog import (
    get_latest_changes,
    deduplicate_changes,
    filter_by_op,
)
from waybill.operators.constraints import (
    DOMAIN,
    NOT_FOUND,
    TableReader,
    deleted,
    evaluate_deletes,
)
from waybill.operators.joins import flag_matches
from waybill.operators.membership import semi_join_batch
from waybill.plans.distribution.fragments import sync_fragments
from waybill.schema import (
    DELETE,
    OPEN_STATUSES,
    PLANNED_TRIP_DAYS,
    SHIPMENT_CHANGES,
    SHIPMENT_STATUSES,
    SHIPMENTS,
    UPDATE,
)
from waybill.sources.inputs import Source, read_table
from waybill.sources.layout import AutoIncrementTable, RangePartitionedTable
from waybill.sources.store import Transaction
from waybill.sources.stores import OPERATIONS, SUPPORT, Stores

UPDATE_REQUESTS = "status_update_requests"
QUARANTINE = "status_update_quarantine"
DELETE_REQUESTS = "shipment_delete_requests"
DELETE_JOURNAL = "shipment_delete_journal"


def filter_valid_status_updates(
    changelog: DataFrame, statuses: Sequence[str] = SHIPMENT_STATUSES
) -> DataFrame:
    """Return updates with a non-null `shipment_id` and a status in `statuses`. Supports streaming input."""
    return filter_by_op(changelog, UPDATE).filter(
        F.col("shipment_id").isNotNull() & F.col("status").isin(*statuses)
    )


def record_status_updates(
    transaction: Transaction,
    reader: TableReader,
    changelog: DataFrame,
    statuses: Sequence[str] = SHIPMENT_STATUSES,
) -> DataFrame:
    """Record new update requests, quarantine invalid ones, and return the latest `status` for each shipment."""
    updates = deduplicate_changes(
        filter_by_op(changelog, UPDATE),
        "node",
        "op",
        "changed_at",
        "shipment_id",
        "status",
    )
    requests = transaction.append_new_changes(UPDATE_REQUESTS, updates)
    matched = semi_join_batch(requests, reader(SHIPMENTS), "shipment_id")
    reason = F.when(~is_true(F.col("status").isin(*statuses)), f"{DOMAIN}:status").when(
        ~F.col("found"), NOT_FOUND
    )
    validated = flag_matches(requests, matched, "shipment_id", "found").select(
        *requests.columns, reason.alias("reason")
    )
    transaction.append(QUARANTINE, validated.filter(F.isnotnull("reason")))
    return get_latest_changes(
        filter_valid_status_updates(requests, statuses), ["shipment_id"], ["status"]
    )


def record_deletes(
    transaction: Transaction, reader: TableReader, changelog: DataFrame
) -> DataFrame:
    """Record new delete requests, then journal and return the outcome for each requested shipment."""
    requests = transaction.append_new_changes(
        DELETE_REQUESTS,
        deduplicate_changes(filter_by_op(changelog, DELETE), "shipment_id"),
    )
    return transaction.append(
        DELETE_JOURNAL, evaluate_deletes(requests, SHIPMENTS, reader)
    )


def remote_status_update(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Apply the latest status update from either node to each stored shipment, and return all shipments.

    Updates with an invalid status or an unknown shipment are quarantined.
    Only files that contain an updated shipment are rewritten.
    """
    stores = stores or Stores.trial(spark, data_dir)

    def apply_updates(transaction: Transaction) -> None:
        latest_updates = record_status_updates(
            transaction, stores.read, read_table(spark, data_dir, SHIPMENT_CHANGES)
        )
        RangePartitionedTable.of(stores.operations, SHIPMENTS).update_from(
            transaction, latest_updates, {"status": F.col("source.status")}
        )

    requests = stores.operations.commit("update-statuses", apply_updates).written(
        UPDATE_REQUESTS
    )
    sync_fragments(stores, "update-statuses", filter_valid_status_updates(requests))
    return stores.read(SHIPMENTS)


def shipment_restrict_delete(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Delete the requested shipments unless a payment references them, and return the outcome for each."""
    stores = stores or Stores.trial(spark, data_dir)

    def apply_deletes(transaction: Transaction) -> None:
        outcomes = record_deletes(
            transaction, stores.read, read_table(spark, data_dir, SHIPMENT_CHANGES)
        )
        AutoIncrementTable.of(stores.operations, SHIPMENTS).delete_keys(
            transaction, deleted(outcomes)
        )

    outcomes = stores.operations.commit("delete-shipments", apply_deletes).written(
        DELETE_JOURNAL
    )
    sync_fragments(stores, "delete-shipments", deleted(outcomes))
    return outcomes.select(
        "shipment_id", "outcome", F.col("blocking").alias("blocking_payments")
    )


def find_update_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments updated by both nodes, with each node's latest update and whether the statuses differ."""
    nodes = (OPERATIONS, SUPPORT)
    updates = filter_by_op(read_table(spark, source, SHIPMENT_CHANGES), UPDATE)
    latest_updates = updates.groupBy("shipment_id").agg(
        *(
            F.max(F.when(F.col("node") == node, F.struct("change_id", "status"))).alias(
                node
            )
            for node in nodes
        )
    )
    return latest_updates.filter(all_not_null("shipment_id", *nodes)).select(
        "shipment_id",
        *(
            F.col(node)[field].alias(f"{node}_{field}")
            for node in nodes
            for field in ("change_id", "status")
        ),
        (~F.col(OPERATIONS)["status"].eqNullSafe(F.col(SUPPORT)["status"])).alias(
            "differs"
        ),
    )


def remote_overdue_shipments(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Query the operations store for open shipments that have exceeded the planned two-day trip.

    Every predicate compares a stored column with a constant, so it can be pushed down to the store.
    """
    stores = stores or Stores.trial(spark, data_dir)
    now = as_of_or_now(as_of)
    due_at = add_days(F.col("start_date"), PLANNED_TRIP_DAYS)
    return (
        stores.read(SHIPMENTS)
        .to(SHIPMENTS.schema)
        .filter(F.col("status").isin(*OPEN_STATUSES) & F.col("end_date").isNull())
        .filter(F.col("start_date") < add_days(now, -PLANNED_TRIP_DAYS))
        .select(
            "shipment_id",
            "vehicle_id",
            "status",
            due_at.alias("due_at"),
            F.datediff(F.to_date(now), F.to_date(due_at)).alias("days_overdue"),
        )
    )
