"""Streaming upserts from the vehicle changelog."""

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.register.changes import upsert_vehicles
from waybill.schema import VEHICLE_CHANGES, VEHICLES
from waybill.sources.inputs import read_stream
from waybill.sources.stores import Stores
from waybill.streaming.sinks import run_idempotent_stream


def stream_vehicle_upsert(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the vehicle changelog to a copy of the vehicles table, without validation, and return the table.

    The latest change per vehicle wins regardless of arrival order, and older changes never restore a
    deleted vehicle. Each batch is published immediately and rewrites only the affected vehicles' files.
    """
    stores = stores or Stores.trial(spark, data_dir)
    changelog = read_stream(spark, data_dir, VEHICLE_CHANGES, files_per_batch)
    run_idempotent_stream(
        changelog,
        stores.operations,
        "upsert-vehicles",
        lambda batch: upsert_vehicles(batch.transaction, batch.rows),
    )
    return stores.read(VEHICLES).select(*VEHICLES.columns)
