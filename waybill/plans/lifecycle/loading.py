"""Load input rows into the six core tables, enforcing all declared constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.checksums import key_checksum
from waybill.operators.constraints import validate
from waybill.operators.mutations import add_column
from waybill.plans.distribution.fragments import sync_fragments
from waybill.schema import (
    DRIVERS,
    MAINTENANCE,
    PAYMENTS,
    ROUTES,
    SHIPMENTS,
    VEHICLE_TOTAL,
    VEHICLES,
    Table,
)
from waybill.session import estimate_size_bytes, map_concurrently
from waybill.sources.inputs import read_table
from waybill.sources.layout import get_target_file_count, range_partition_and_sort
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

# Tables in each stage reference only tables from earlier stages.
_LOAD_STAGES = ((VEHICLES, DRIVERS, ROUTES), (SHIPMENTS, MAINTENANCE), (PAYMENTS,))


def rejected_table_name(table: Table) -> str:
    """Return the name of the quarantine table for `table`, which holds each rejected row with its `reason`."""
    return f"{table.name}_rejected"


def load_table(stores: Stores, table: Table, df: DataFrame) -> DataFrame:
    """Append valid rows to a table, range-partitioned by ID, quarantine the rest, and return the row counts."""

    def validate_and_append(transaction: Transaction) -> None:
        existing = stores.read(table)
        validated = validate(
            df, table, stores.read, None if existing.isEmpty() else existing
        )
        if VEHICLE_TOTAL.name in existing.columns:
            validated = add_column(validated, VEHICLE_TOTAL)
        if (
            get_target_file_count(stores.spark, size_bytes := estimate_size_bytes(df))
            > 1
        ):
            validated = range_partition_and_sort(
                validated, [F.isnull("reason").cast("string"), table.id], size_bytes
            )
        transaction.append_or_set_aside(
            table.name, rejected_table_name(table), validated
        )

    commit = stores.home(table).commit(f"load-{table.name}", validate_and_append)
    if table is SHIPMENTS:
        sync_fragments(stores, f"load-{table.name}", commit.written(table.name))
    loaded = commit.written(table.name).select(table.id, F.lit(True).alias("loaded"))
    rejected = commit.written(rejected_table_name(table)).select(table.id, F.lit(False))
    return loaded.union(rejected).agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("rows_read"),
        F.count_if("loaded").alias("rows_loaded"),
        F.count_if(~F.col("loaded")).alias("rows_rejected"),
        key_checksum(F.when(F.col("loaded"), F.col(table.id))).alias("key_checksum"),
    )


def fleet_store_load(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Create the six core tables and load the input rows, parent tables first, enforcing all constraints.

    Values are never repaired. A row that violates a constraint, or whose parent was rejected, goes to
    `<table>_rejected` with the reason. Returns each table's row counts and the checksum of its new keys.
    """
    stores = stores or Stores.empty(spark)
    stores.create_core_tables()

    def load(table: Table) -> DataFrame:
        return load_table(stores, table, read_table(spark, data_dir, table))

    return reduce(
        DataFrame.unionByName,
        [
            counts
            for stage in _LOAD_STAGES
            for counts in map_concurrently(spark, load, stage)
        ],
    )
