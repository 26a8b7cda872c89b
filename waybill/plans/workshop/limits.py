"""Spending rules that limit each vehicle's total maintenance cost."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import cast_to_total, to_cents
from waybill.functions.nulls import all_not_null, is_true
from waybill.operators.constraints import (
    reason,
    raise_if_invalid,
    build_row_constraints,
)
from waybill.operators.mutations import conform_to_schema
from waybill.operators.ordered import OrderedGroups, sum_before, sum_of_group
from waybill.plans.measures import with_maintenance_totals
from waybill.schema import (
    BUSINESS_LIMITS,
    MAINTENANCE,
    VEHICLE_TOTAL,
    VEHICLES,
    WIDE_TOTAL,
)
from waybill.session import materialize
from waybill.sources.inputs import Source, read_table, read_tables
from waybill.sources.stores import Stores

ALERT_VIEW = "spending_alerts"
ALERT_FUNCTION = "should_alert"

# Larger than any total, but still fits in a 64-bit integer when converted to cents.
_MAX_THRESHOLD = 9 * 10**16


def read_spending_rules(stores: Stores, data_dir: str) -> DataFrame:
    """Read the spending rules from the support store, falling back to the input directory."""
    return read_table(stores.spark, stores.over(data_dir), BUSINESS_LIMITS)


def _filter_active_rules(limits: DataFrame) -> DataFrame:
    return limits.filter(F.col("active") == "Y")


def active_threshold(limits: DataFrame) -> Column:
    """Return a scalar subquery for the threshold of the active rule with the lowest key, or null if none is active."""
    return _filter_active_rules(limits).agg(F.min_by("threshold", "rule_key")).scalar()


def threshold_to_cents(threshold: Column) -> Column:
    """Convert a threshold to cents for comparison with totals, clamping extreme values to avoid overflow."""
    clamped = F.when(threshold > _MAX_THRESHOLD, _MAX_THRESHOLD).when(
        threshold < -_MAX_THRESHOLD, -_MAX_THRESHOLD
    )
    return to_cents(clamped.otherwise(threshold))


def exceeds_threshold(total: Column, threshold: Column) -> Column:
    """Return whether `total` is strictly greater than `threshold`, or false if either is null."""
    return is_true(total > threshold)


def spending_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vehicle's total maintenance cost, with `alert_flag` set to 1 if it exceeds the limit.

    Also registers the `spending_alerts` view and a SQL function, called as `SELECT should_alert(<vehicle id>)`.
    """
    vehicles, maintenance, limits = read_tables(
        spark, source, VEHICLES, MAINTENANCE, BUSINESS_LIMITS
    )
    alerts = (
        with_maintenance_totals(vehicles, maintenance)
        .select("vehicle_id", F.col(VEHICLE_TOTAL.name).alias("total_cost"))
        .withColumn("threshold", active_threshold(limits))
        .withColumn(
            "alert_flag",
            exceeds_threshold(F.col("total_cost"), F.col("threshold")).cast("int"),
        )
    )
    alerts.createOrReplaceTempView(ALERT_VIEW)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {ALERT_FUNCTION}(wanted BIGINT) RETURNS INT "
        f"RETURN coalesce((SELECT max(alert_flag) FROM {ALERT_VIEW} WHERE vehicle_id = wanted), 0)"
    )
    return alerts


def first_limit_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first stored bill, if any, that took each vehicle's running total over the limit.

    Bills are ordered by `maintenance_id`. `bills_after` counts the later bills, which might
    have been rejected if the limit had been enforced.
    """
    vehicles, maintenance, limits = read_tables(
        spark, source, VEHICLES, MAINTENANCE, BUSINESS_LIMITS
    )
    bills = maintenance.filter(all_not_null("vehicle_id"))
    running_totals = OrderedGroups.of(
        bills, ["vehicle_id"], ["maintenance_id"]
    ).running(
        bills,
        {
            "spent": sum_before("cost"),
            "earlier": sum_before(F.lit(1)),
            "bills": sum_of_group(F.lit(1)),
        },
    )
    total_after = F.col("spent") + F.col("cost")
    bills_after = (F.col("bills") - F.col("earlier") - 1).alias("bills_after")
    breach = F.struct(
        "maintenance_id",
        "maintenance_date",
        cast_to_total(total_after).alias("total_after"),
        bills_after,
    )
    return (
        running_totals.filter(exceeds_threshold(total_after, active_threshold(limits)))
        .groupBy("vehicle_id")
        .agg(F.min(breach).alias("breach"))
        .join(vehicles, "vehicle_id", "left_semi")
        .select("vehicle_id", "breach.*")
    )


def limit_rule_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of vehicles each spending rule would block if enforced, and their total excess.

    Thresholds and totals are unioned and ordered by descending amount, so a running count and sum
    give each rule's result without joining rules to vehicles.
    """
    limits, vehicles, maintenance = read_tables(
        spark, source, BUSINESS_LIMITS, VEHICLES, MAINTENANCE
    )
    total_cost = F.col(VEHICLE_TOTAL.name)
    totals = with_maintenance_totals(vehicles, maintenance).groupBy(total_cost).count()
    # Rules sort first on ties, because a total equal to the threshold does not exceed it.
    rules_and_totals = materialize(
        limits.withColumns(
            {"place": -threshold_to_cents(F.col("threshold")), "tie": F.lit(0)}
        ).unionByName(
            totals.withColumns({"place": -to_cents(total_cost), "tie": F.lit(1)}),
            allowMissingColumns=True,
        )
    )
    running_totals = OrderedGroups.of(rules_and_totals, [], ["place", "tie"]).running(
        rules_and_totals,
        {
            "vehicles_over": sum_before("count"),
            "their_total": sum_before(total_cost * F.col("count")),
        },
    )
    excess = F.col("their_total") - F.col("vehicles_over") * F.col("threshold")
    return running_totals.filter(F.col("rule_key").isNotNull()).select(
        "rule_key",
        "threshold",
        F.col("rule_key")
        .eqNullSafe(_filter_active_rules(limits).agg(F.min("rule_key")).scalar())
        .alias("in_force"),
        "vehicles_over",
        cast_to_total(excess, WIDE_TOTAL).alias("total_excess"),
    )


def append_limit_rule(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    rule_key: str = "LIMIT_001",
    threshold: Decimal = Decimal("100000.00"),
    active: str = "Y",
) -> DataFrame:
    """Append a spending rule unless its key already exists, and return all rules.

    Raises `ConstraintViolationError` for a null value or an `active` flag other than Y or N.
    """
    stores = stores or Stores.trial(spark, data_dir)
    values = zip(BUSINESS_LIMITS.columns, (rule_key, threshold, active))
    rule = conform_to_schema(
        spark.range(1).select(*(F.lit(value).alias(name) for name, value in values)),
        BUSINESS_LIMITS.fields,
    )
    raise_if_invalid(
        rule.withColumn(
            "reason", reason(build_row_constraints(BUSINESS_LIMITS.fields))
        ),
        BUSINESS_LIMITS.name,
    )
    existing_rules = read_spending_rules(stores, data_dir)
    rules_to_append = (
        rule
        if existing_rules.filter(F.col("rule_key") == rule_key).isEmpty()
        else rule.limit(0)
    )
    if not stores.support.has(BUSINESS_LIMITS.name):
        rules_to_append = existing_rules.union(rules_to_append)
    stores.support.refresh(
        lambda transaction: transaction.append(BUSINESS_LIMITS.name, rules_to_append)
    )
    return stores.read(BUSINESS_LIMITS)
