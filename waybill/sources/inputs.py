"""Readers for an input directory containing one `<table>.parquet` file or directory per table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waybill.schema import Table
from waybill.sources.store import Store

# Table source for read-only jobs: an input directory, or a function that reads a table.
Source = str | Callable[[Table], DataFrame]


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table in an input directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table. Directory sources use the declared schema to avoid opening files for schema inference."""
    return (
        source(table)
        if callable(source)
        else spark.read.schema(table.schema).parquet(table_path(source, table))
    )


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, source, table) for table in tables]


def read_unprocessed_changes(
    store: Store, journal: str, data_dir: str, change_log: Table
) -> DataFrame:
    """Read a change log, excluding changes that earlier runs recorded in the store's journal."""
    return store.not_in(journal, read_table(store.spark, data_dir, change_log))


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest files first."""
    # The default maxFileAge would skip late-arriving files with a timestamp more than a week old.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob can also match a single file.
    parent_dir, _, basename = table_path(data_dir, table).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{basename}}}")
