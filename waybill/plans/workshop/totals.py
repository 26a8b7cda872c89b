"""Maintain each vehicle's stored total maintenance cost and its audit trail."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import DEFAULT_AS_OF
from waybill.functions.money import increase_by_rate
from waybill.functions.nulls import coalesce_zero
from waybill.operators.changelog import filter_by_op
from waybill.operators.constraints import NOT_FOUND
from waybill.operators.membership import prefilter_if_large
from waybill.operators.mutations import conform_to_schema, update_from, update_where
from waybill.operators.ordered import OrderedGroups, sum_before
from waybill.operators.replay import REFUSED
from waybill.plans.measures import with_maintenance_totals
from waybill.plans.workshop.books import BillChange, Books
from waybill.plans.workshop.limits import (
    active_threshold,
    exceeds_threshold,
    read_spending_rules,
)
from waybill.schema import (
    ID,
    MAINTENANCE,
    MAX_MONEY,
    UNDER_MAINTENANCE,
    UPDATE,
    VEHICLE_AUDIT,
    VEHICLE_CHANGES,
    VEHICLE_TOTAL,
    VEHICLES,
    WIDE_TOTAL,
)
from waybill.session import materialize
from waybill.sources.inputs import read_table
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

REPRICINGS = "vehicle_repricings"
REPRICED = "repriced"

_TOTAL_COLUMN = VEHICLE_TOTAL.name


def read_vehicles_with_totals(stores: Stores) -> DataFrame:
    """Read vehicles with their stored totals, computing the totals from the bills if the column is missing."""
    vehicles = stores.read(VEHICLES)
    return (
        vehicles
        if _TOTAL_COLUMN in vehicles.columns
        else with_maintenance_totals(vehicles, stores.read(MAINTENANCE))
    )


def build_total_change_audit(
    vehicles: DataFrame, deltas: DataFrame, as_of: datetime
) -> DataFrame:
    """Build audit rows for vehicles with a non-zero delta. `vehicles` must hold the totals before the change."""
    changed = vehicles.join(deltas.filter(F.col("delta") != 0), "vehicle_id")
    audit_columns = {
        "key_col": F.col("vehicle_id"),
        "bef_total": F.col(_TOTAL_COLUMN),
        "aft_total": F.col(_TOTAL_COLUMN) + F.col("delta"),
    }
    return conform_to_schema(
        changed.withColumns(audit_columns), VEHICLE_AUDIT.fields, as_of
    )


def open_audit_rows(vehicles: DataFrame, as_of: datetime | None) -> DataFrame:
    """Build audit rows that record each vehicle's total before a change, leaving `aft_total` null."""
    totals_before = vehicles.select(
        F.col("vehicle_id").alias("key_col"), F.col(_TOTAL_COLUMN).alias("bef_total")
    )
    return conform_to_schema(totals_before, VEHICLE_AUDIT.fields, as_of)


def close_audit_rows(audit: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fill each null `aft_total` with the total of the vehicle referenced by `key_col`."""
    is_open = F.col("aft_total").isNull()
    open_rows = audit.filter(is_open).withColumn(
        "vehicle_id", F.col("key_col").try_cast(ID)
    )
    closed_rows = update_from(
        open_rows,
        vehicles,
        "vehicle_id",
        {"aft_total": F.col(f"source.{_TOTAL_COLUMN}")},
    )
    return audit.filter(~is_open).unionByName(closed_rows.drop("vehicle_id"))


def recompute_vehicle_totals(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Give the stored vehicles a `total_maintenance_cost` column if they lack it, and recompute it.

    From then on, every job that changes bills moves the totals by just the difference that it makes.
    """
    stores = stores or Stores.trial(spark, data_dir)
    Books(stores).recompute()
    return stores.read(VEHICLES)


def audit_total_rise(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    rate: Decimal = Decimal("0.1"),
    as_of: datetime = DEFAULT_AS_OF,
    vehicle_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Increase the stored totals of `vehicle_ids` (default: all vehicles) by `rate`, and audit the old and new values.

    Bills are not updated, so the next change to any of them reverts the increase. Returns this run's audit rows.
    """
    stores = stores or Stores.trial(spark, data_dir)
    is_selected = (
        F.lit(True)
        if vehicle_ids is None
        else F.col("vehicle_id").isin(list(vehicle_ids))
    )

    def increase_totals(transaction: Transaction) -> None:
        vehicles = read_vehicles_with_totals(stores)
        transaction.append(
            VEHICLE_AUDIT.name, open_audit_rows(vehicles.filter(is_selected), as_of)
        )
        transaction.replace(
            VEHICLES.name,
            update_where(
                vehicles,
                is_selected,
                {_TOTAL_COLUMN: increase_by_rate(F.col(_TOTAL_COLUMN), rate)},
            ),
        )

    def record_new_totals(transaction: Transaction) -> None:
        transaction.replace(
            VEHICLE_AUDIT.name,
            close_audit_rows(
                stores.read(VEHICLE_AUDIT), increase_commit.written(VEHICLES.name)
            ),
        )

    increase_commit = stores.operations.commit("raise-totals", increase_totals)
    stores.operations.commit("record-raised-totals", record_new_totals)
    return close_audit_rows(
        increase_commit.written(VEHICLE_AUDIT.name),
        increase_commit.written(VEHICLES.name),
    )


def evaluate_repricing(
    target_ids: DataFrame,
    vehicles: DataFrame,
    maintenance: DataFrame,
    rate: Decimal,
    threshold: Column,
) -> DataFrame:
    """Return the `outcome`, `bef_total` and `aft_total` of repricing each target vehicle's bills sequentially."""
    bills = materialize(
        prefilter_if_large(maintenance, target_ids, "vehicle_id")
        .filter(F.col("cost").isNotNull())
        .join(target_ids, "vehicle_id", "left_semi")
        .select(
            "vehicle_id",
            "maintenance_id",
            "cost",
            increase_by_rate(F.col("cost"), rate).alias("new_cost"),
        )
    )
    cost_summary = (
        OrderedGroups.of(bills, ["vehicle_id"], ["maintenance_id"])
        .running(bills, {"risen_by": sum_before(F.col("new_cost") - F.col("cost"))})
        .groupBy("vehicle_id")
        .agg(
            F.sum("cost").alias("old_total"),
            F.sum("new_cost").alias("new_total"),
            F.max("risen_by").alias("risen_by"),
            F.max(F.abs("new_cost")).alias("largest_cost"),
        )
    )
    is_refused = (F.col("largest_cost") > MAX_MONEY) | exceeds_threshold(
        F.col("old_total") + F.col("risen_by"), threshold
    )
    outcomes = vehicles.join(cost_summary, "vehicle_id", "left").select(
        "vehicle_id",
        F.when(is_refused, REFUSED).otherwise(REPRICED).alias("outcome"),
        coalesce_zero("old_total").cast(WIDE_TOTAL).alias("bef_total"),
        F.when(is_refused, F.col("old_total"))
        .otherwise(coalesce_zero("new_total"))
        .cast(WIDE_TOTAL)
        .alias("aft_total"),
    )
    return target_ids.join(outcomes, "vehicle_id", "left").fillna(
        {"outcome": NOT_FOUND}
    )


def listed_vehicle_repricing(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    vehicle_ids: Sequence[int] | None = None,
    rate: Decimal = Decimal("0.1"),
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Increase the bills of each vehicle in `vehicle_ids` by `rate`, then refresh and audit the totals.

    Defaults to the vehicles that the change log updates to Under Maintenance. A vehicle is `refused`,
    with all its costs unchanged, if a new cost would overflow or its total exceeds the limit immediately
    before any bill is repriced. Returns each target vehicle's `outcome` and its totals before and after.
    """
    stores = stores or Stores.trial(spark, data_dir)
    books = Books(stores)
    is_repriced = F.col("outcome") == REPRICED
    if vehicle_ids is None:
        updates = filter_by_op(read_table(spark, data_dir, VEHICLE_CHANGES), UPDATE)
        target_ids = updates.filter(F.col("status") == UNDER_MAINTENANCE).select(
            "vehicle_id"
        )
    else:
        target_ids = spark.createDataFrame(
            [(vehicle_id,) for vehicle_id in vehicle_ids], "vehicle_id long"
        )

    def reprice_bills(transaction: Transaction) -> None:
        maintenance = stores.read(MAINTENANCE)
        threshold = active_threshold(read_spending_rules(stores, data_dir))
        outcomes = evaluate_repricing(
            target_ids.distinct(), stores.read(VEHICLES), maintenance, rate, threshold
        )
        repriced = transaction.append(REPRICINGS, outcomes).filter(is_repriced)
        bills = books.bills.look_up(repriced, "vehicle_id")
        books.write(
            transaction,
            BillChange.of(bills, {"cost": increase_by_rate(F.col("cost"), rate)}),
        )

    def append_audit_rows(transaction: Transaction) -> None:
        audit_rows = outcomes.filter(is_repriced).withColumnRenamed(
            "vehicle_id", "key_col"
        )
        transaction.append(
            VEHICLE_AUDIT.name,
            conform_to_schema(audit_rows, VEHICLE_AUDIT.fields, as_of),
        )

    outcomes = stores.support.commit("reprice-bills", reprice_bills).written(REPRICINGS)
    books.store_totals("audit-repriced-totals", also=append_audit_rows)
    return outcomes
