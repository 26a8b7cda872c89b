"""Fleet revenue and cost reports. Payments are counted regardless of shipment status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.dates import DEFAULT_AS_OF, as_of_or_now, month_start
from waybill.functions.money import cast_to_total, total
from waybill.functions.nulls import all_not_null, coalesce_zero
from waybill.plans.measures import (
    delivered,
    aggregate_income_by,
    payments_with_vehicle_type,
    with_balance,
    with_payments,
)
from waybill.schema import MAINTENANCE, PAYMENTS, SHIPMENTS, VEHICLES, WIDE_TOTAL
from waybill.sources.inputs import Source, read_tables

FINANCIAL_VIEW = "vehicle_financial_summary"


def aggregate_revenue_by_type(vehicles: DataFrame, incomes: DataFrame) -> DataFrame:
    """Sum the `income` of vehicles that have a payment into `total_revenue` per `vehicle_type`."""
    by_type = incomes.join(vehicles, "vehicle_id").groupBy(
        F.col("type").alias("vehicle_type")
    )
    return by_type.agg(total("income").alias("total_revenue"))


def revenue_by_vehicle_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue per vehicle type, sorted by type in descending order."""
    vehicles, shipments, payments = read_tables(
        spark, source, VEHICLES, SHIPMENTS, PAYMENTS
    )
    revenue = aggregate_revenue_by_type(
        vehicles, aggregate_income_by("vehicle_id", shipments, payments)
    )
    return revenue.orderBy(F.desc_nulls_first("vehicle_type"))


def aggregate_vehicle_earnings(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each vehicle's `income`, number of `payments`, and `lines` (payments plus unpaid shipments)."""
    return (
        with_payments(shipments, payments)
        .groupBy("vehicle_id")
        .agg(
            total("paid").alias("income"),
            coalesce_zero(F.sum("payments")).alias("payments"),
            F.sum(F.coalesce("payments", F.lit(1))).alias("lines"),
        )
    )


def build_legacy_financial_summary(
    vehicles: DataFrame, earnings: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Reproduce the legacy view of cost, income and balance per vehicle.

    That view joins every bill of a vehicle to every one of its shipments. The fan-out multiplies each
    sum by the other side's row count, and the balance subtracts only distinct bill amounts. The same
    values are computed here from sums and counts, without the many-to-many join.
    """
    spending = maintenance.groupBy("vehicle_id").agg(
        F.count("*").alias("bills"),
        F.sum("cost").alias("cost"),
        F.sum_distinct("cost").alias("distinct_cost"),
    )
    cost = cast_to_total(F.col("cost") * F.coalesce("lines", F.lit(1)), WIDE_TOTAL)
    income = cast_to_total(F.col("income") * F.coalesce("bills", F.lit(1)), WIDE_TOTAL)
    return (
        vehicles.join(spending, "vehicle_id", "left")
        .join(earnings, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "model",
            "type",
            cost.alias("total_maintenance_cost"),
            income.alias("total_income"),
            cast_to_total(income - coalesce_zero("distinct_cost"), WIDE_TOTAL).alias(
                "net_balance"
            ),
        )
    )


def vehicle_financial_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy view of cost, income and balance, preserving its overcounting.

    It is registered as the temp view `vehicle_financial_summary`. For correct totals use `vehicle_balance`.
    """
    vehicles, shipments, payments, bills = read_tables(
        spark, source, VEHICLES, SHIPMENTS, PAYMENTS, MAINTENANCE
    )
    summary = build_legacy_financial_summary(
        vehicles, aggregate_vehicle_earnings(shipments, payments), bills
    )
    summary.createOrReplaceTempView(FINANCIAL_VIEW)
    return spark.table(FINANCIAL_VIEW)


def vehicle_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cost, income and balance of every vehicle, counting each bill and payment once."""
    vehicles, *fact_tables = read_tables(
        spark, source, VEHICLES, SHIPMENTS, PAYMENTS, MAINTENANCE
    )
    return with_balance(vehicles.select("vehicle_id", "model", "type"), *fact_tables)


def monthly_vehicle_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vehicle's income, cost and running balance, for every month in which it has an entry."""
    vehicles, shipments, payments, bills = read_tables(
        spark, source, VEHICLES, SHIPMENTS, PAYMENTS, MAINTENANCE
    )
    receipts = payments.join(shipments, "shipment_id").select(
        "vehicle_id", F.col("payment_date").alias("at"), "amount"
    )
    charges = bills.select("vehicle_id", F.col("maintenance_date").alias("at"), "cost")
    monthly_totals = (
        receipts.filter(all_not_null("at", "amount"))
        .unionByName(
            charges.filter(all_not_null("at", "cost")), allowMissingColumns=True
        )
        .groupBy("vehicle_id", month_start("at").alias("month_start"))
        .agg(total("amount").alias("income"), total("cost").alias("maintenance_cost"))
        .join(vehicles, "vehicle_id", "left_semi")
    )
    # After aggregation each vehicle has at most one row per month, so a plain window is safe from skew.
    running_window = Window.partitionBy("vehicle_id").orderBy("month_start")
    balance = F.sum(F.col("income") - F.col("maintenance_cost")).over(running_window)
    return monthly_totals.withColumn("running_balance", cast_to_total(balance))


def revenue_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue by month, vehicle type and payment method, with subtotals and a grand total.

    `detail` is the number of grouping dimensions, which distinguishes a subtotal from a null in the data.
    """
    payments, shipments, vehicles = read_tables(
        spark, source, PAYMENTS, SHIPMENTS, VEHICLES
    )
    dimensions = ["month_start", "vehicle_type", "method"]
    # A rollup copies its input once per level, so pre-aggregate the payments to the finest grain.
    pre_aggregated = (
        payments_with_vehicle_type(
            payments.filter(F.col("amount").isNotNull()), shipments, vehicles
        )
        .withColumn("month_start", month_start("payment_date"))
        .groupBy(*dimensions)
        .agg(F.count("*").alias("payments"), total("amount").alias("revenue"))
    )
    return (
        pre_aggregated.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail"),
            F.sum("payments").alias("payment_count"),
            total("revenue").alias("total_revenue"),
        )
        .select("detail", *dimensions, "payment_count", "total_revenue")
    )


def unpaid_delivery_aging(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return delivered shipments that have no payment, with their days outstanding and aging bucket."""
    shipments, payments = read_tables(spark, source, SHIPMENTS, PAYMENTS)
    days = F.datediff(F.to_date(as_of_or_now(as_of)), F.to_date("end_date"))
    bucket = (
        F.when(days.isNull(), "undated")
        .when(days <= 30, "current")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("over 90")
    )
    return (
        delivered(shipments)
        .join(payments.select("shipment_id").distinct(), "shipment_id", "left_anti")
        .select(
            "shipment_id",
            "vehicle_id",
            "route_id",
            days.alias("days_outstanding"),
            bucket.alias("age_band"),
        )
    )
