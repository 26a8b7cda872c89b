"""Correct maintenance bills by updating their cost and reassigning them to another vehicle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.nulls import is_true, coalesce_zero
from waybill.operators.changelog import get_latest_changes, deduplicate_changes
from waybill.operators.folds import NO_MATCH
from waybill.operators.joins import flag_matches, prepare_for_skew_join
from waybill.operators.membership import prefilter_if_large
from waybill.operators.ordered import OrderedGroups, max_before, sum_before
from waybill.operators.replay import APPLIED, applied
from waybill.plans.workshop.books import BillChange, Books
from waybill.schema import MAX_MONEY, MONEY, TOTAL, VEHICLE_TOTAL
from waybill.session import run_concurrently, materialize
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

JOURNAL = "bill_correction_journal"
QUARANTINE = "bill_correction_quarantine"

UNKNOWN_VEHICLE = "unknown_vehicle"
INVALID_COST = "invalid_cost"


def _with_outcomes(corrections: DataFrame, books: Books) -> DataFrame:
    """Add the `stored` bill and the `outcome`. Corrections never insert or delete bills, so outcomes are independent."""
    stored_bill = F.struct("vehicle_id", "cost").alias("stored")
    bills = prefilter_if_large(
        books.bills.read(), corrections, "maintenance_id"
    ).select("maintenance_id", stored_bill)
    vehicles = prefilter_if_large(books.vehicles.read(), corrections, "vehicle_id")
    outcome = (
        F.when(F.isnull("stored"), NO_MATCH)
        .when(~F.col("known"), UNKNOWN_VEHICLE)
        .when(~is_true(F.col("cost").between(0, MAX_MONEY)), INVALID_COST)
        .otherwise(APPLIED)
    )
    enriched = flag_matches(
        corrections.join(bills, "maintenance_id", "left"),
        vehicles,
        "vehicle_id",
        "known",
    )
    return enriched.select(*corrections.columns, "stored", outcome.alias("outcome"))


def _moves(accepted: DataFrame) -> DataFrame:
    """Return the bill's vehicle and cost before and after each accepted correction."""
    accepted = accepted.withColumn("cost", F.col("cost").cast(MONEY))
    by_bill = OrderedGroups.of(accepted, ["maintenance_id"], ["change_id"])
    with_previous = by_bill.running(
        accepted, {"previous": max_before(F.struct("change_id", "vehicle_id", "cost"))}
    )
    old_values = F.coalesce(F.col("previous").dropFields("change_id"), "stored")
    return with_previous.select(
        "change_id",
        *(old_values[name].alias(f"old_{name}") for name in ("vehicle_id", "cost")),
        *(F.col(name).alias(f"new_{name}") for name in ("vehicle_id", "cost")),
    )


def _compute_totals_after_moves(moves: DataFrame, books: Books) -> DataFrame:
    """Compute the running totals of the old and new vehicle immediately after each move."""

    def build_leg(side: str, leg_index: int, amount: Column) -> Column:
        vehicle_id = F.col(f"{side}_vehicle_id").alias("vehicle_id")
        return F.struct(
            vehicle_id,
            F.lit(leg_index).alias("leg"),
            amount.cast(TOTAL).alias("amount"),
        )

    both_legs = F.array(
        build_leg("old", 0, -coalesce_zero("old_cost")),
        build_leg("new", 1, F.col("new_cost")),
    )
    is_same_vehicle = is_true(F.col("old_vehicle_id") == F.col("new_vehicle_id")).alias(
        "stays"
    )
    legs = moves.select("change_id", is_same_vehicle, F.inline(both_legs))
    opening_totals = books.totals(legs).select("vehicle_id", VEHICLE_TOTAL.name)
    by_vehicle = OrderedGroups.of(legs, ["vehicle_id"], ["change_id", "leg"])
    running_totals = by_vehicle.running(
        legs.join(prepare_for_skew_join(opening_totals), "vehicle_id"),
        {"moved": sum_before("amount")},
    )

    total_after = (F.col(VEHICLE_TOTAL.name) + F.col("moved") + F.col("amount")).cast(
        TOTAL
    )
    is_incoming = F.col("leg") == 1
    return running_totals.groupBy("change_id").agg(
        # If the vehicle is unchanged, read its total after the incoming leg so that it includes the corrected bill.
        F.max(F.when(is_incoming == F.col("stays"), total_after)).alias(
            "old_vehicle_total"
        ),
        F.max(F.when(is_incoming, total_after)).alias("new_vehicle_total"),
    )


def reassign_bills(stores: Stores, corrections: DataFrame) -> DataFrame:
    """Update the vehicle and cost of bills, keeping both vehicles' stored totals consistent.

    `corrections` has `change_id`, `maintenance_id`, `vehicle_id` and `cost`, and is applied in `change_id`
    order. Corrections are deduplicated within and across runs. A correction is quarantined if its bill
    does not exist, its vehicle is not in the operations store, or its cost is null or out of range.

    Returns each correction's `outcome`. Applied corrections also include the bill's old and new vehicle
    and cost, and both vehicles' totals immediately afterwards. The total is null for an unknown vehicle.
    """
    books = Books(stores)

    def apply_corrections(transaction: Transaction) -> None:
        unprocessed = deduplicate_changes(
            stores.support.not_in(JOURNAL, corrections),
            "maintenance_id",
            "vehicle_id",
            "cost",
        )
        outcomes = materialize(_with_outcomes(materialize(unprocessed), books))
        moves = materialize(_moves(applied(outcomes)))
        moves_with_totals = moves.join(
            _compute_totals_after_moves(moves, books), "change_id"
        )
        rejected = (
            outcomes.filter(F.col("outcome") != APPLIED)
            .drop("stored")
            .withColumnRenamed("outcome", "reason")
        )
        journal = outcomes.select("change_id", "maintenance_id", "outcome").join(
            moves_with_totals, "change_id", "left"
        )

        latest_changes = get_latest_changes(
            applied(outcomes), ["maintenance_id"], ["vehicle_id", "cost"]
        )
        latest_changes = latest_changes.select(
            "maintenance_id", F.struct("vehicle_id", "cost").alias("last")
        )
        bills = prefilter_if_large(
            books.bills.read(), applied(outcomes), "maintenance_id"
        ).join(latest_changes, "maintenance_id")
        assignments = {name: F.col("last")[name] for name in ("vehicle_id", "cost")}
        run_concurrently(
            stores.spark,
            lambda: transaction.append(JOURNAL, journal),
            lambda: transaction.append(QUARANTINE, rejected),
            lambda: books.write(transaction, BillChange.of(bills, assignments)),
        )

    correction_commit = stores.support.commit("correct-bills", apply_corrections)
    books.store_totals("correct-totals")
    return correction_commit.written(JOURNAL)
