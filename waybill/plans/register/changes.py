"""Jobs that insert, upsert and delete vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import cast_to_total
from waybill.operators.changelog import (
    get_latest_changes,
    deduplicate_changes,
    filter_by_op,
)
from waybill.operators.constraints import (
    PRIMARY_KEY,
    UNIQUE,
    Constraint,
    deleted,
    evaluate_deletes,
    build_row_constraints,
)
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.mutations import add_column
from waybill.schema import (
    DELETE,
    INSERT,
    MAINTENANCE,
    OPS,
    VEHICLE_CHANGES,
    VEHICLE_TOTAL,
    VEHICLES,
)
from waybill.session import run_concurrently, materialize
from waybill.sources.inputs import read_table, read_unprocessed_changes
from waybill.sources.layout import AutoIncrementTable, RangePartitionedTable
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

INSERT_JOURNAL = "vehicle_insert_journal"
DELETE_REQUESTS = "vehicle_delete_requests"
DELETE_JOURNAL = "vehicle_delete_journal"
QUARANTINE = "vehicle_quarantine"
VERSIONS = "vehicle_versions"

APPENDED = "appended"


def validate_vehicle_inserts(inserts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add `broken_rules` and `outcome` to deduplicated inserts from the vehicle change log.

    If an id or plate already exists or appears in multiple inserts, every insert using it is rejected.
    One `rejected` row marks the rest of its transaction as `rolled_back`.
    """
    rules = build_row_constraints(VEHICLES.fields)
    flagged = inserts
    for kind, column in ((PRIMARY_KEY, "vehicle_id"), (UNIQUE, "plate_no")):
        key_groups = (
            inserts.select(column).unionByName(vehicles.select(column)).groupBy(column)
        )
        flagged = flagged.join(
            prepare_for_skew_join(
                key_groups.agg((F.count("*") > 1).alias(kind)).filter(F.col(kind))
            ),
            column,
            "left",
        )
        rules.append(Constraint(kind, column, F.col(kind)))
    violated_kinds = F.array_distinct(
        F.array(*(F.when(rule.broken, rule.kind) for rule in rules))
    )
    validated = materialize(
        flagged.select(
            *inserts.columns, F.array_join(violated_kinds, ",").alias("broken_rules")
        )
    )

    is_rejected = F.col("broken_rules") != ""
    failed_txns = (
        validated.filter(is_rejected)
        .groupBy("txn_id")
        .agg(F.count("*").alias("rejections"))
    )
    outcome = (
        F.when(is_rejected, "rejected")
        .when(F.col("rejections") > 0, "rolled_back")
        .otherwise(APPENDED)
    )
    return validated.join(prepare_for_skew_join(failed_txns), "txn_id", "left").select(
        *validated.columns, outcome.alias("outcome")
    )


def vehicle_validated_append(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Append new vehicles in atomic transactions, and quarantine the failed transactions.

    Returns each insert with its constraint violations and outcome.
    """
    stores = stores or Stores.trial(spark, data_dir)

    def append_vehicles(transaction: Transaction) -> None:
        vehicles = stores.read(VEHICLES)
        inserts = filter_by_op(
            read_unprocessed_changes(
                stores.operations, INSERT_JOURNAL, data_dir, VEHICLE_CHANGES
            ),
            INSERT,
        )
        outcomes = transaction.append(
            INSERT_JOURNAL, validate_vehicle_inserts(inserts.distinct(), vehicles)
        )
        accepted = outcomes.filter(F.col("outcome") == APPENDED)
        transaction.append(
            VEHICLES.name, add_column(accepted, VEHICLE_TOTAL).select(*vehicles.columns)
        )
        transaction.append(QUARANTINE, outcomes.filter(F.col("outcome") != APPENDED))

    outcomes = stores.operations.commit("append-vehicles", append_vehicles).written(
        INSERT_JOURNAL
    )
    return outcomes.select(
        "change_id", "txn_id", "vehicle_id", "broken_rules", "outcome"
    )


def apply_latest_changes(
    vehicles: DataFrame, changes: DataFrame, order_by: list[str]
) -> DataFrame:
    """Apply the latest change for each vehicle, which either upserts the full row or deletes it."""
    latest = get_latest_changes(
        changes, ["vehicle_id"], ["op", *VEHICLES.columns[1:]], order_by
    )
    merged = vehicles.join(
        latest.select("vehicle_id", F.struct(*latest.columns).alias("change")),
        "vehicle_id",
        "full",
    )
    is_unchanged = F.col("change").isNull()
    updated_columns = {
        name: F.when(is_unchanged, F.col(name)).otherwise(F.col("change")[name])
        for name in VEHICLES.columns[1:]
    }
    if VEHICLE_TOTAL.name in vehicles.columns:
        updated_columns[VEHICLE_TOTAL.name] = cast_to_total(VEHICLE_TOTAL.name)
    return (
        merged.filter(is_unchanged | (F.col("change.op") != DELETE))
        .withColumns(updated_columns)
        .select(*vehicles.columns)
    )


def upsert_vehicles(transaction: Transaction, change_log: DataFrame) -> None:
    """Merge each vehicle's latest change, unless `vehicle_versions` already has the same or a newer version."""
    store = transaction.store
    order_by = ["changed_at", "change_id"]
    vehicles = RangePartitionedTable.of(store, VEHICLES)
    versions = RangePartitionedTable(store, VERSIONS, "vehicle_id")
    latest = get_latest_changes(
        filter_by_op(change_log, *OPS),
        ["vehicle_id"],
        ["op", *VEHICLES.columns[1:]],
        order_by,
    )
    if has_versions := store.has(VERSIONS):
        stored_versions = versions.look_up(change_log).select(
            "vehicle_id", F.struct(*order_by).alias("known")
        )
        latest = latest.join(stored_versions, "vehicle_id", "left").filter(
            F.isnull("known") | (F.struct(*order_by) > F.col("known"))
        )
    latest = materialize(latest)
    updated_vehicles = apply_latest_changes(vehicles.look_up(latest), latest, order_by)
    new_versions = latest.select("vehicle_id", *order_by)
    run_concurrently(
        store.spark,
        lambda: vehicles.merge(transaction, latest, materialize(updated_vehicles)),
        lambda: (
            versions.merge(transaction, latest, new_versions)
            if has_versions
            else transaction.append(VERSIONS, new_versions)
        ),
    )


def vehicle_upsert(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Upsert a change log with late-arriving and duplicate rows into a copy of the register, without validation.

    Each vehicle takes its latest change by event time, regardless of batch order. That timestamp is
    retained in `vehicle_versions`, even after a delete. Returns the resulting vehicles.
    """
    stores = stores or Stores.trial(spark, data_dir)
    change_log = read_table(spark, data_dir, VEHICLE_CHANGES)
    stores.operations.commit(
        "upsert-vehicles", lambda transaction: upsert_vehicles(transaction, change_log)
    )
    return stores.read(VEHICLES).select(*VEHICLES.columns)


def cascade_delete_bills(
    stores: Stores, deleted_vehicles: DataFrame, step: str
) -> None:
    """Cascade vehicle deletes to the support store by rewriting the files that contain their bills."""
    bills = AutoIncrementTable.of(stores.support, MAINTENANCE)
    stores.support.commit(
        step,
        lambda transaction: bills.delete_keys(
            transaction, deleted_vehicles, "vehicle_id"
        ),
    )


def vehicle_cascade_delete(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Delete the requested vehicles that no shipment references, and cascade the delete to their bills.

    The outcomes are committed with the vehicle deletes, so a run that fails between the two stores'
    commits can resume the cascade from the journal. Returns the outcome for each requested vehicle.
    """
    stores = stores or Stores.trial(spark, data_dir)

    def delete_vehicles(transaction: Transaction) -> None:
        deletes = filter_by_op(read_table(spark, data_dir, VEHICLE_CHANGES), DELETE)
        requests = transaction.append_new_changes(
            DELETE_REQUESTS, deduplicate_changes(deletes, "vehicle_id")
        )
        outcomes = transaction.append(
            DELETE_JOURNAL, evaluate_deletes(requests, VEHICLES, stores.read)
        )
        RangePartitionedTable.of(stores.operations, VEHICLES).delete_keys(
            transaction, deleted(outcomes)
        )

    outcomes = stores.operations.commit("delete-vehicles", delete_vehicles).written(
        DELETE_JOURNAL
    )
    cascade_delete_bills(stores, deleted(outcomes), "cascade-to-bills")
    return outcomes.withColumnsRenamed(
        {"blocking": "blocking_shipments", "cascading": "maintenance_deleted"}
    )
