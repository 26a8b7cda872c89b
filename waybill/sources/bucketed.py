"""Bucketed reporting copies of the two largest tables, which can be joined without a shuffle."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from waybill.schema import PAYMENTS, SHIPMENTS, Table
from waybill.sources.inputs import Source, read_table

_BUCKETED_TABLES = (SHIPMENTS, PAYMENTS)


def create_bucketed_source(
    spark: SparkSession, source: Source, prefix: str, output_dir: str, num_buckets: int
) -> Source:
    """Write copies of shipments and payments bucketed by `shipment_id`, and return a source that reads them.

    Most revenue reports join these tables, so a series of reports incurs the shuffle only once. The
    copies are the catalog tables `<prefix>_shipments` and `<prefix>_payments`, stored under `output_dir`.
    Existing tables are reused, so choose a new prefix whenever the data changes. Each bucket is read
    by a single task, so this is unsuitable when payments are heavily skewed by shipment.
    """
    for table in _BUCKETED_TABLES:
        bucketed_name = f"{prefix}_{table.name}"
        df = read_table(spark, source, table).repartition(num_buckets, SHIPMENTS.id)
        writer = df.write.bucketBy(num_buckets, SHIPMENTS.id).sortBy(SHIPMENTS.id)
        writer.saveAsTable(
            bucketed_name,
            format="parquet",
            mode="ignore",
            path=f"{output_dir}/{bucketed_name}-{uuid.uuid4().hex}",
        )

    def read(table: Table) -> DataFrame:
        return (
            spark.table(f"{prefix}_{table.name}")
            if table in _BUCKETED_TABLES
            else read_table(spark, source, table)
        )

    return read
