"""Jobs that enforce the spending limit on the maintenance change log, one per enforcement policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import cast_to_total
from waybill.operators.changelog import deduplicate_changes, filter_by_op
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.ordered import sum_before
from waybill.operators.replay import APPLIED, FAILURE_OUTCOMES, REFUSED
from waybill.plans.measures import with_maintenance_totals
from waybill.plans.workshop.bills import (
    build_bill_inserts,
    group_by_vehicle_in_arrival_order,
    enforce_limit_on_inserts,
    evaluate_maintenance_changes,
    filter_well_formed_inserts,
    with_outcomes,
)
from waybill.plans.workshop.books import Books
from waybill.plans.workshop.changes import JOURNAL, merge_maintenance_log
from waybill.plans.workshop.limits import (
    active_threshold,
    read_spending_rules,
    threshold_to_cents,
)
from waybill.schema import (
    BUSINESS_LIMITS,
    MAINTENANCE,
    MAINTENANCE_CHANGES,
    MONEY,
    OPS,
    VEHICLE_TOTAL,
    VEHICLES,
)
from waybill.session import materialize
from waybill.sources.inputs import Source, read_tables, read_unprocessed_changes
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

_INPUT_TABLES = (MAINTENANCE_CHANGES, MAINTENANCE, VEHICLES, BUSINESS_LIMITS)


def limit_guard_inserts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each valid new bill as accepted unless its vehicle is already over the limit."""
    changelog, maintenance, vehicles, limits = read_tables(
        spark, source, *_INPUT_TABLES
    )
    bills = filter_well_formed_inserts(changelog)
    return enforce_limit_on_inserts(
        deduplicate_changes(bills, "vehicle_id", "cost"),
        with_maintenance_totals(vehicles, maintenance),
        active_threshold(limits),
        group_by_vehicle_in_arrival_order(bills),
    )


def budget_cap_guard(spark: SparkSession, source: Source) -> DataFrame:
    """Enforce the limit as a hard cap, refusing any valid new bill that would take its vehicle's total above it.

    A refused bill uses no budget, so a smaller one can still be accepted after it.
    """
    changelog, maintenance, vehicles, limits = read_tables(
        spark, source, *_INPUT_TABLES
    )
    bills = filter_well_formed_inserts(changelog)
    max_total_before = threshold_to_cents(active_threshold(limits)) - F.col("amount")
    outcomes = evaluate_maintenance_changes(
        bills, maintenance, vehicles, edits=False, ceiling=max_total_before
    )

    evaluated = with_outcomes(bills.select("change_id", "vehicle_id", "cost"), outcomes)
    is_accepted = F.col("outcome") == APPLIED
    running_totals = group_by_vehicle_in_arrival_order(bills).running(
        evaluated.join(
            prepare_for_skew_join(with_maintenance_totals(vehicles, maintenance)),
            "vehicle_id",
        ),
        {"let_in": sum_before(F.when(is_accepted, F.col("cost")))},
    )
    return running_totals.select(
        "change_id",
        "vehicle_id",
        F.col("cost").cast(MONEY),
        cast_to_total(F.col(VEHICLE_TOTAL.name) + F.col("let_in")).alias(
            "total_before"
        ),
        is_accepted.alias("accepted"),
    )


def limit_guard_mixed_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each change's outcome with the limit enforced: `applied`, `refused`, `invalid` or `no_match`.

    Inserts and updates are refused while a vehicle is over the limit, including updates that lower
    a cost. Deletes are exempt from the limit and can bring the vehicle back under it.
    """
    changelog, maintenance, vehicles, limits = read_tables(
        spark, source, *_INPUT_TABLES
    )
    limit_cents = threshold_to_cents(active_threshold(limits))
    return evaluate_maintenance_changes(
        filter_by_op(changelog, *OPS), maintenance, vehicles, ceiling=limit_cents
    ).drop("txn_id")


def limit_guard_transactions(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Append valid new bills in atomic transactions, rolling back any transaction with a refused bill.

    Returns each transaction's bill count, commit status, and first refused change.
    """
    stores = stores or Stores.trial(spark, data_dir)
    books = Books(stores)

    def append_committed(transaction: Transaction) -> None:
        inserts = filter_well_formed_inserts(
            read_unprocessed_changes(
                stores.support, JOURNAL, data_dir, MAINTENANCE_CHANGES
            )
        )
        vehicles = books.totals(inserts)
        bills = materialize(
            inserts.join(vehicles, "vehicle_id", "left_semi").select(*inserts.columns)
        )
        limit_cents = threshold_to_cents(
            active_threshold(read_spending_rules(stores, data_dir))
        )
        options = {
            "edits": False,
            "transactional": True,
            "ceiling": limit_cents,
            "totals": vehicles,
        }
        outcomes = evaluate_maintenance_changes(
            bills, stores.read(MAINTENANCE), vehicles, **options
        )
        evaluated = transaction.append(JOURNAL, with_outcomes(bills, outcomes))
        books.write(transaction, build_bill_inserts(books.bills, evaluated))

    evaluated = stores.support.commit("guard-transactions", append_committed).written(
        JOURNAL
    )
    books.follow("guard-transactions-in-totals")
    return evaluated.groupBy("txn_id").agg(
        F.count("*").alias("bills"),
        F.every(F.col("outcome") == APPLIED).alias("committed"),
        F.min(F.when(F.col("outcome") == REFUSED, F.col("change_id"))).alias(
            "refused_change_id"
        ),
    )


def limit_guard_mixed_transactions(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Apply each transaction of inserts, updates and deletes atomically, with the limit enforced.

    An insert or update fails if its vehicle is already over the limit or it produces an invalid bill.
    Returns each transaction's commit status, its first failing change, and whether that change's
    vehicle was `over_limit`.
    """
    stores = stores or Stores.trial(spark, data_dir)
    limit_cents = threshold_to_cents(
        active_threshold(read_spending_rules(stores, data_dir))
    )
    options = {"transactional": True, "ceiling": limit_cents, "limit_first": True}
    evaluated = merge_maintenance_log(
        Books(stores), "guard-mixed-transactions", data_dir, **options
    ).written(JOURNAL)

    outcome = F.col("outcome")
    has_failed = outcome.isin(*FAILURE_OUTCOMES)
    return evaluated.groupBy("txn_id").agg(
        F.every(~has_failed).alias("committed"),
        F.min(F.when(has_failed, F.col("change_id"))).alias("failed_change_id"),
        F.max(F.when(has_failed, outcome == REFUSED)).alias("over_limit"),
    )
