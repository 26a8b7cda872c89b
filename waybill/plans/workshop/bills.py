"""Shared transformations for evaluating and applying the maintenance change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.money import cast_to_total, to_cents
from waybill.functions.nulls import is_true, coalesce_zero
from waybill.operators.changelog import (
    deduplicate_changes,
    filter_by_op,
    with_transaction_order,
)
from waybill.operators.joins import flag_matches, prepare_for_skew_join
from waybill.operators.membership import prefilter_if_large
from waybill.operators.mutations import conform_to_schema
from waybill.operators.ordered import OrderedGroups, sum_before
from waybill.operators.replay import APPLIED, INVALID, REFUSED, ReplayOptions, applied
from waybill.operators.sequences import assign_ids
from waybill.plans.measures import with_maintenance_totals
from waybill.plans.workshop.books import BillChange
from waybill.plans.workshop.limits import exceeds_threshold
from waybill.schema import (
    DELETE,
    INSERT,
    MAINTENANCE,
    MAX_MONEY,
    MONEY,
    UPDATE,
    VEHICLE_TOTAL,
)
from waybill.session import run_concurrently
from waybill.sources.layout import AutoIncrementTable

OK = "ok"


def is_well_formed() -> Column:
    """Check that a new bill has a date and an in-range cost. Vehicle existence must be checked separately."""
    return F.col("maintenance_date").isNotNull() & F.col("cost").between(0, MAX_MONEY)


def filter_well_formed_inserts(changelog: DataFrame) -> DataFrame:
    """Return the well-formed inserts, without deduplicating them or checking that their vehicle exists."""
    return filter_by_op(changelog, INSERT).filter(is_well_formed())


def validate_new_bills(bills: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add a `verdict` column holding `ok` or the first validation error. `bills` may be a streaming DataFrame."""
    validation_result = (
        F.when(
            F.col("vehicle_id").isNull()
            | F.col("maintenance_date").isNull()
            | F.col("cost").isNull(),
            "null_value",
        )
        .when(F.col("cost") < 0, "negative_cost")
        .when(F.col("cost") > MAX_MONEY, "overflow")
        .when(~F.col("known"), "unknown_vehicle")
        .otherwise(OK)
    )
    return flag_matches(bills, vehicles, "vehicle_id", "known").select(
        *bills.columns, validation_result.alias("verdict")
    )


def group_by_vehicle_in_arrival_order(bills: DataFrame) -> OrderedGroups:
    """Group new bills by vehicle in `change_id` order, the order in which the spending limit is checked."""
    return OrderedGroups.of(bills, ["vehicle_id"], ["change_id"])


def enforce_limit_on_inserts(
    bills: DataFrame, totals: DataFrame, threshold: Column, groups: OrderedGroups
) -> DataFrame:
    """Add `total_before` and `accepted` to the well-formed bills of the vehicles in `totals`.

    A bill is refused only if its vehicle is already over the limit, so the bill that crosses it is
    accepted. Costs are non-negative, so a vehicle never drops back under the limit. A running sum
    of all earlier bills, accepted or not, is therefore enough to determine acceptance.
    """
    opening_total = F.col(VEHICLE_TOTAL.name)
    is_accepted = ~exceeds_threshold(opening_total + F.col("submitted"), threshold)
    running_totals = groups.running(
        bills.join(
            prepare_for_skew_join(totals.select("vehicle_id", opening_total)),
            "vehicle_id",
        ),
        {"submitted": sum_before("cost")},
        {"let_in": sum_before(F.when(is_accepted, F.col("cost")))},
    )
    return running_totals.select(
        *bills.columns,
        cast_to_total(opening_total + F.col("let_in")).alias("total_before"),
        is_accepted.alias("accepted"),
    ).withColumn("cost", F.col("cost").cast(MONEY))


def evaluate_maintenance_changes(
    changelog: DataFrame,
    maintenance: DataFrame,
    vehicles: DataFrame,
    *,
    edits: bool = True,
    transactional: bool = False,
    ceiling: Column | None = None,
    limit_first: bool = False,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Replay the maintenance change log in order and return `change_id`, `txn_id`, `op` and `outcome`.

    If `edits` is false, only inserts are processed. Updates and deletes match only bills already in
    `maintenance`, and any other op is `no_match`. `ceiling` is the highest total, in cents, at which
    a vehicle still accepts an insert or update; it may reference the change's own `amount`. With a
    ceiling, the whole updated bill must be valid; without one, only its cost is validated. With
    `limit_first`, a change that is both invalid and over the ceiling is `refused`. Pass precomputed
    vehicle `totals` to avoid re-aggregating the bills.
    """
    cost, delta = F.col("cost"), F.col("cost_delta")
    inserts = deduplicate_changes(
        filter_by_op(changelog, INSERT),
        "txn_id",
        "op",
        "vehicle_id",
        "maintenance_date",
        "cost",
    )
    steps = _to_replay_steps(
        inserts,
        is_well_formed(),
        amount=cost,
        bill=F.lit(None),
        gone=F.lit(False),
        cost=F.lit(0),
    )
    if edits:
        candidate_bills = prefilter_if_large(
            maintenance.drop("description"), changelog, "maintenance_id"
        )
        non_inserts = deduplicate_changes(
            changelog.filter(F.col("op") != INSERT),
            "txn_id",
            "op",
            "maintenance_id",
            "cost_delta",
        )
        non_inserts = non_inserts.join(
            candidate_bills.withColumn("stored", F.lit(True)), "maintenance_id", "left"
        )
        is_valid = (cost + delta).isNotNull() & (
            F.lit(ceiling is None) | F.col("maintenance_date").isNotNull()
        )
        is_unmatched = F.isnull("stored") | ~F.col("op").isin(UPDATE, DELETE)
        steps = steps.union(
            _to_replay_steps(
                non_inserts,
                is_valid,
                amount=delta,
                bill=F.col("maintenance_id"),
                gone=is_unmatched,
                cost=cost,
            )
        )

    if ceiling is None:
        vehicle_keys = prefilter_if_large(
            vehicles.select("vehicle_id"), changelog, "vehicle_id"
        ).toDF("owner")
        steps = flag_matches(steps, vehicle_keys, "owner", "known")
        has_vehicle = F.col("known") | (F.col("op") == UPDATE)
        steps = steps.withColumn("valid", F.col("valid") & has_vehicle).drop(
            "known", "owner"
        )
    else:
        totals = (
            with_maintenance_totals(vehicles, maintenance) if totals is None else totals
        )
        totals = totals.select("vehicle_id", to_cents(F.col(VEHICLE_TOTAL.name)))
        has_vehicle = F.col("total").isNotNull()
        steps = steps.join(
            prepare_for_skew_join(totals.toDF("owner", "total")), "owner", "left"
        ).withColumns(
            {
                "valid": F.col("valid") & has_vehicle,
                "total": coalesce_zero("total"),
                "ceiling": F.when(has_vehicle, ceiling),
            }
        )
    if transactional:
        steps = with_transaction_order(
            steps, changelog if edits else filter_by_op(changelog, INSERT)
        )
    return ReplayOptions(edits, ceiling is not None, transactional, limit_first).settle(
        steps
    )


def _to_replay_steps(
    changes: DataFrame,
    is_valid: Column,
    amount: Column,
    bill: Column,
    gone: Column,
    cost: Column,
) -> DataFrame:
    return changes.select(
        "change_id",
        "txn_id",
        "op",
        is_true(is_valid).alias("valid"),
        coalesce_zero(to_cents(amount)).alias("amount"),
        F.lit(0).alias("least"),
        to_cents(F.lit(MAX_MONEY)).alias("most"),
        bill.cast("long").alias("item"),
        gone.alias("gone"),
        coalesce_zero(to_cents(cost)).alias("value"),
        F.col("vehicle_id").alias("owner"),
    )


def with_outcomes(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deduplicate the changes and add each one's `outcome`, keeping all existing columns."""
    return changes.distinct().join(outcomes.select("change_id", "outcome"), "change_id")


def get_skipped_changes(evaluated: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the `evaluated` changes that were not applied, with a `reason` column."""
    outcome = F.col("outcome")
    validation_error = F.when(F.col("op") == INSERT, F.col("verdict")).otherwise(
        "bill_left_invalid"
    )
    reason = (
        F.when(outcome == INVALID, validation_error)
        .when(outcome == REFUSED, "over_limit")
        .otherwise(outcome)
    )
    return (
        validate_new_bills(evaluated.filter(outcome != APPLIED), vehicles)
        .withColumn("reason", reason)
        .drop("verdict")
    )


def build_bill_inserts(table: AutoIncrementTable, evaluated: DataFrame) -> BillChange:
    """Build new bills from the applied inserts, assigning ids after the table's last id in arrival order."""
    new_bills = assign_ids(
        filter_by_op(applied(evaluated), INSERT),
        "maintenance_id",
        "change_id",
        after=table.last_id(),
    )
    return BillChange.adding(conform_to_schema(new_bills, MAINTENANCE.fields))


def aggregate_net_edits(evaluated: DataFrame) -> DataFrame:
    """Aggregate the applied updates and deletes per bill.

    Returns the net cost `delta`, the latest non-null description (`wording`) and an `is_deleted` flag.
    """
    is_update = F.col("op") == UPDATE
    description_change_id = F.when(
        is_update & F.col("description").isNotNull(), F.col("change_id")
    )
    return (
        filter_by_op(applied(evaluated), UPDATE, DELETE)
        .groupBy("maintenance_id")
        .agg(
            F.sum(F.when(is_update, F.col("cost_delta"))).alias("delta"),
            F.max_by("description", description_change_id).alias("wording"),
            F.bool_or(~is_update).alias("is_deleted"),
        )
    )


def build_bill_edits(maintenance: DataFrame, evaluated: DataFrame) -> BillChange:
    """Build a `BillChange` from the applied updates and deletes in `evaluated`."""
    bills = prefilter_if_large(maintenance, applied(evaluated), "maintenance_id").join(
        aggregate_net_edits(evaluated), "maintenance_id"
    )
    assignments = {
        "cost": F.col("cost") + F.col("delta"),
        "description": F.coalesce("wording", "description"),
    }
    return BillChange.of(bills, assignments, F.col("is_deleted"))


def build_bill_changes(
    table: AutoIncrementTable, maintenance: DataFrame, evaluated: DataFrame
) -> BillChange:
    """Build a `BillChange` from all applied changes. `maintenance` is the snapshot they were evaluated against."""
    spark = evaluated.sparkSession
    edits, inserts = run_concurrently(
        spark,
        lambda: build_bill_edits(maintenance, evaluated),
        lambda: build_bill_inserts(table, evaluated),
    )
    return edits.joined_with(inserts)
