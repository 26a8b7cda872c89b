"""Register the Spark SQL views and functions in one call."""

from pyspark.sql import SparkSession

from waybill.plans.reports.finance import vehicle_financial_summary
from waybill.plans.workshop.limits import spending_alerts
from waybill.schema import INPUT_TABLES
from waybill.sources.inputs import Source, read_table


def register_views(spark: SparkSession, source: Source) -> None:
    """Register each input table as a temporary view with the same name.

    Also registers the `vehicle_financial_summary` and `spending_alerts` views and the SQL function
    `should_alert(vehicle_id)`.
    """
    for table in INPUT_TABLES:
        read_table(spark, source, table).createOrReplaceTempView(table.name)
    vehicle_financial_summary(spark, source)
    spending_alerts(spark, source)
