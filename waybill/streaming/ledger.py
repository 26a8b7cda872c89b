"""Incrementally maintain bills and vehicle totals from a stream of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.nulls import is_true, coalesce_zero
from waybill.operators.changelog import filter_by_op
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.mutations import conform_to_schema, delete_keys
from waybill.operators.ordered import sum_before
from waybill.operators.replay import applied
from waybill.operators.sequences import assign_ids
from waybill.plans.workshop.bills import (
    group_by_vehicle_in_arrival_order,
    build_bill_edits,
    evaluate_maintenance_changes,
    aggregate_net_edits,
    get_skipped_changes,
    filter_well_formed_inserts,
    with_outcomes,
)
from waybill.plans.workshop.books import BillChange, Books
from waybill.schema import (
    DELETE,
    MAINTENANCE,
    MAINTENANCE_CHANGES,
    UPDATE,
    VEHICLE_TOTAL,
    WIDE_TOTAL,
)
from waybill.session import run_concurrently, materialize
from waybill.sources.inputs import read_stream
from waybill.sources.stores import Stores
from waybill.streaming.sinks import MicroBatch, commit_batch, run_foreach_batch

LEDGER = "bill_ledger"
SET_ASIDE = "bill_ledger_set_aside"

_ENTRY_COLUMNS = ["change_id", "op", "maintenance_id", "vehicle_id"]
_LEDGER_SCHEMA = "change_id long, op string, maintenance_id long, vehicle_id long, bef_total decimal(38,2), aft_total decimal(38,2)"


def _judge(
    changes: DataFrame, inserts: DataFrame, bills: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add the `outcome` column. `bills` includes `inserts`, but a change cannot match a bill inserted after it."""
    insert_change_ids = inserts.select(
        "maintenance_id", F.col("change_id").alias("added_by")
    )
    visible_bill_id = F.when(
        ~is_true(F.col("change_id") < F.col("added_by")), F.col("maintenance_id")
    )
    resolved_changes = changes.join(
        insert_change_ids, "maintenance_id", "left"
    ).withColumn("maintenance_id", visible_bill_id)
    return materialize(
        with_outcomes(
            changes, evaluate_maintenance_changes(resolved_changes, bills, vehicles)
        )
    )


def _compute_deltas(
    evaluated_changes: DataFrame, inserts: DataFrame, bills: DataFrame
) -> DataFrame:
    """Return each applied change with its bill ID, vehicle ID and delta to the vehicle's total (`effect`)."""
    # A delete is always a bill's last applied change, so it subtracts the cost after all updates.
    last_cost = (coalesce_zero("cost") + coalesce_zero("delta")).alias("last_cost")
    edited_bills = bills.join(
        aggregate_net_edits(evaluated_changes), "maintenance_id"
    ).select("maintenance_id", "vehicle_id", last_cost)
    edits = (
        filter_by_op(applied(evaluated_changes), UPDATE, DELETE)
        .drop("vehicle_id")
        .join(prepare_for_skew_join(edited_bills), "maintenance_id")
    )
    delta = F.when(F.col("op") == DELETE, -F.col("last_cost")).otherwise(
        F.col("cost_delta")
    )
    return materialize(
        edits.select(*_ENTRY_COLUMNS, delta.alias("effect")).union(
            inserts.select(*_ENTRY_COLUMNS, "cost")
        )
    )


def _build_ledger_entries(deltas: DataFrame, totals: DataFrame) -> DataFrame:
    opening_totals = totals.select("vehicle_id", VEHICLE_TOTAL.name)
    running_sums = group_by_vehicle_in_arrival_order(deltas).running(
        deltas.join(prepare_for_skew_join(opening_totals), "vehicle_id", "left"),
        {"earlier": sum_before("effect")},
    )
    total_before = F.col(VEHICLE_TOTAL.name) + F.col("earlier")
    total_columns = {
        "bef_total": total_before,
        "aft_total": total_before + F.col("effect"),
    }
    return running_sums.select(
        *_ENTRY_COLUMNS,
        *(
            column.cast(WIDE_TOTAL).alias(name)
            for name, column in total_columns.items()
        ),
    )


def _apply_batch(batch: MicroBatch, books: Books) -> None:
    """Apply a batch's new changes to the bills and record each in the ledger or the skipped-changes table."""
    spark = books.stores.spark
    changes = materialize(batch.new_changes(LEDGER, SET_ASIDE))
    last_id, vehicles, existing_bills = run_concurrently(
        spark,
        books.bills.last_id,
        lambda: materialize(books.vehicles.look_up(changes).select("vehicle_id")),
        lambda: materialize(books.bills.look_up(changes)),
    )
    valid_inserts = filter_well_formed_inserts(changes).join(
        vehicles, "vehicle_id", "left_semi"
    )
    inserts = assign_ids(valid_inserts, MAINTENANCE.id, "change_id", after=last_id)
    new_bills = conform_to_schema(inserts, MAINTENANCE.fields)
    bills = existing_bills.unionByName(new_bills)
    evaluated_changes = _judge(changes, inserts, bills, vehicles)
    deltas, bill_edits, _ = run_concurrently(
        spark,
        lambda: _compute_deltas(evaluated_changes, inserts, bills),
        lambda: build_bill_edits(bills, evaluated_changes),
        # A bill inserted and deleted in the same batch is never stored, but still consumes an ID.
        lambda: books.bills.note_last_id(batch.transaction, last_id + inserts.count()),
    )

    unedited_new_bills = delete_keys(new_bills, bill_edits.before, MAINTENANCE.id)
    bill_change = BillChange(
        bill_edits.before.filter(F.col(MAINTENANCE.id) <= last_id),
        bill_edits.after.unionByName(unedited_new_bills),
    )
    totals = books.totals(deltas)
    run_concurrently(
        spark,
        lambda: books.write(batch.transaction, bill_change),
        lambda: batch.append(
            LEDGER, materialize(_build_ledger_entries(deltas, totals))
        ),
        lambda: batch.append(
            SET_ASIDE, materialize(get_skipped_changes(evaluated_changes, vehicles))
        ),
    )


def stream_bill_ledger(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply streamed inserts, updates and deletes to the bills and the stored vehicle totals.

    Files must arrive in `change_id` order, except for duplicates. Changes are applied individually, with
    no spending limit. Updates and deletes also apply to newly inserted bills, and IDs are never reused.
    A batch rewrites only the files of the affected bills and vehicles, and aggregates no other bills.

    Skipped changes are written to `bill_ledger_set_aside` with a reason. Returns the ledger: one row per
    applied change, with the vehicle's total before and after it (null for an unknown vehicle).
    """
    stores = stores or Stores.trial(spark, data_dir)
    skipped_schema = MAINTENANCE_CHANGES.schema.add("reason", "string")
    stores.support.create(
        {LEDGER: StructType.fromDDL(_LEDGER_SCHEMA), SET_ASIDE: skipped_schema}
    )
    if not (initial_books := Books(stores)).in_step:
        initial_books.recompute()

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        books = Books(stores)
        commit_batch(
            stores.support,
            LEDGER,
            batch_id,
            batch_df,
            lambda batch: _apply_batch(batch, books),
        )
        books.store_totals(f"totals-{batch_id}", run_id=LEDGER)

    run_foreach_batch(
        read_stream(spark, data_dir, MAINTENANCE_CHANGES, files_per_batch),
        stores.support,
        LEDGER,
        process_batch,
    )
    return stores.support.read(LEDGER)
