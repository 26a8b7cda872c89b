"""The reporting job, which publishes the four standard reports together."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.plans.measures import aggregate_vehicle_downtime
from waybill.plans.reports.crews import COMPLETED_COLUMN, get_top_drivers
from waybill.plans.reports.finance import (
    aggregate_vehicle_earnings,
    build_legacy_financial_summary,
    aggregate_revenue_by_type,
)
from waybill.schema import (
    DRIVERS,
    MAINTENANCE,
    PAYMENTS,
    SHIPMENTS,
    VEHICLES,
    WIDE_TOTAL,
)
from waybill.session import materialize, new_scratch_path, map_concurrently
from waybill.sources.parquet_store import ParquetStore
from waybill.sources.stores import Stores

# The key column and main metric of each report, for the run summary.
_HEADLINE_COLUMNS = {
    "revenue": ("vehicle_type", "total_revenue"),
    "downtime": ("vehicle_id", "downtime_count"),
    "top_driver": ("driver_id", COMPLETED_COLUMN),
    "net_balance": ("vehicle_id", "net_balance"),
}


def fleet_report_run(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Publish revenue, downtime, the top driver and the financial view from one snapshot of the tables.

    Each report is written as a table of the store at `report_dir`, and all four replace their previous
    versions atomically. Returns a summary of the published rows: `report`, `row_key` and `value`.
    """
    stores = stores or Stores.trial(spark, data_dir)
    vehicles, drivers, shipments, maintenance, payments = map(
        stores.read, (VEHICLES, DRIVERS, SHIPMENTS, MAINTENANCE, PAYMENTS)
    )
    # Two of the reports reuse the join of shipments and payments, which is by far the most expensive step.
    earnings = materialize(aggregate_vehicle_earnings(shipments, payments))
    reports = {
        "revenue": aggregate_revenue_by_type(
            vehicles, earnings.filter(F.col("payments") > 0)
        ),
        "downtime": aggregate_vehicle_downtime(maintenance),
        "top_driver": get_top_drivers(drivers, shipments),
        "net_balance": build_legacy_financial_summary(vehicles, earnings, maintenance),
    }
    commit = ParquetStore(
        spark, report_dir or new_scratch_path(spark, "reports")
    ).refresh(
        lambda transaction: map_concurrently(
            spark, lambda name: transaction.replace(name, reports[name]), reports
        )
    )
    summaries = [
        commit.written(name).select(
            F.lit(name).alias("report"),
            F.col(key).cast("string").alias("row_key"),
            F.col(metric).cast(WIDE_TOTAL).alias("value"),
        )
        for name, (key, metric) in _HEADLINE_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
