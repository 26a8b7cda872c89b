"""Accounting queries on bills and payments."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import DEFAULT_AS_OF, as_of_or_now, month_start
from waybill.functions.money import cast_to_total, increase_by_rate, total
from waybill.operators.membership import prefilter_if_large
from waybill.plans.measures import payments_with_vehicle_type, with_payments
from waybill.schema import MAINTENANCE, PAYMENTS, SHIPMENTS, TOTAL, VEHICLES
from waybill.sources.inputs import Source, read_table, read_tables
from waybill.sources.stores import Stores


def bills_with_plates(spark: SparkSession, source: Source) -> DataFrame:
    """Return bills with their vehicle's plate number, excluding bills with no matching vehicle."""
    maintenance, vehicles = read_tables(spark, source, MAINTENANCE, VEHICLES)
    return maintenance.join(vehicles, "vehicle_id").select(
        "maintenance_id", "plate_no", "maintenance_date", "cost"
    )


def payments_by_vehicle(spark: SparkSession, source: Source) -> DataFrame:
    """Join each payment to its vehicle through its shipment."""
    enriched_payments = payments_with_vehicle_type(
        *read_tables(spark, source, PAYMENTS, SHIPMENTS, VEHICLES)
    )
    return enriched_payments.select(
        "payment_id", "shipment_id", "vehicle_id", "vehicle_type", "amount"
    )


def payments_with_shipment_status(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Join payments from the support store to their shipment's status from the operations store."""
    stores = stores or Stores.trial(spark, data_dir)
    payments = stores.read(PAYMENTS)
    joined = payments.join(
        prefilter_if_large(stores.read(SHIPMENTS), payments, "shipment_id"),
        "shipment_id",
    )
    return joined.select("payment_id", "shipment_id", "amount", "status")


def amounts_received(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total amount received for each shipment, or 0 if it has no payments."""
    shipment_totals = with_payments(*read_tables(spark, source, SHIPMENTS, PAYMENTS))
    return shipment_totals.select(
        "shipment_id", cast_to_total("paid").alias("received")
    )


def vehicle_spending(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vehicle's total maintenance cost, or null (as distinct from 0) if it has no bill with a cost."""
    vehicles, maintenance = read_tables(spark, source, VEHICLES, MAINTENANCE)
    vehicle_bills = maintenance.alias("bill").filter(
        F.col("bill.vehicle_id") == F.col("vehicle.vehicle_id").outer()
    )
    return vehicles.alias("vehicle").select(
        "vehicle_id", vehicle_bills.select(F.sum("cost")).scalar().alias("spent")
    )


def monthly_spending(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fleet's total maintenance cost per month."""
    by_month = read_table(spark, source, MAINTENANCE).groupBy(
        month_start("maintenance_date").alias("month_start")
    )
    return by_month.agg(total("cost").alias("spent"))


def bills_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count bills per calendar day."""
    by_day = read_table(spark, source, MAINTENANCE).groupBy(
        F.to_date("maintenance_date").alias("service_day")
    )
    return by_day.agg(F.count("*").alias("bills"))


def distinct_bill_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sum and distinct sum of positive costs per vehicle. A difference suggests duplicate bills."""
    positive_cost = F.when(F.col("cost") > 0, F.col("cost"))
    by_vehicle = read_table(spark, source, MAINTENANCE).groupBy("vehicle_id")
    return by_vehicle.agg(
        total(positive_cost).alias("charged"),
        cast_to_total(F.sum_distinct(positive_cost)).alias("charged_once"),
    )


def bill_ages(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the age of each bill in days, along with the `as_of` timestamp."""
    now = as_of_or_now(as_of)
    age = F.datediff(F.to_date(now), F.to_date("maintenance_date"))
    return read_table(spark, source, MAINTENANCE).select(
        "maintenance_id", age.alias("age_days"), now.alias("as_of")
    )


def cost_rise_quote(
    spark: SparkSession, source: Source, rate: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return each bill's cost after an increase of `rate`, and the difference, rounded to the cent."""
    cost = F.col("cost")
    new_cost = increase_by_rate(cost, rate)
    return read_table(spark, source, MAINTENANCE).select(
        "maintenance_id",
        cost,
        new_cost.cast(TOTAL).alias("raised_cost"),
        (new_cost - cost).cast(TOTAL).alias("extra"),
    )


def payments_per_method(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments per method, both in total and with a non-null amount."""
    by_method = read_table(spark, source, PAYMENTS).groupBy("method")
    return by_method.agg(
        F.count("*").alias("payment_count"), F.count("amount").alias("with_amount")
    )


def monthly_cash_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's total revenue and the amount paid in cash."""
    cash_amount = F.when(F.col("method") == "Cash", F.col("amount"))
    by_month = read_table(spark, source, PAYMENTS).groupBy(
        month_start("payment_date").alias("month_start")
    )
    return by_month.agg(
        total("amount").alias("takings"), total(cash_amount).alias("cash")
    )


def largest_payments(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return the `top` largest payments, breaking ties by lowest payment ID."""
    return (
        read_table(spark, source, PAYMENTS)
        .orderBy(F.desc_nulls_last("amount"), "payment_id")
        .limit(top)
    )


def cash_book(spark: SparkSession, source: Source) -> DataFrame:
    """Union payments (inflows) and negated bill costs (outflows) into one ledger, keeping duplicates."""
    payments, maintenance = read_tables(spark, source, PAYMENTS, MAINTENANCE)
    inflows = payments.select(
        F.lit("payment").alias("kind"),
        F.col("payment_date").alias("entered_at"),
        "amount",
    )
    return inflows.union(
        maintenance.select(F.lit("bill"), "maintenance_date", -F.col("cost"))
    )
