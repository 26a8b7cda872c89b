"""Helpers for building small inputs and for comparing results with DuckDB."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.catalog import load_sql_definition
from waybill.schema import INPUT_TABLES, Table
from waybill.session import BLOCK_ROWS, FILE_BYTES, MIN_SLICE_ROWS, SMALL_TABLE_BYTES
from waybill.sources.stores import Stores

# Query plans of each session's writes, recorded only while the session is registered here. See `note_written_plans`.
WRITTEN_PLANS: dict[SparkSession, list[str]] = {}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def _coerce_value(value, arrow_type):
    """Coerce a value to match its Arrow type, so tests can pass decimals as numbers and timestamps as strings."""
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(arrow_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if pa.types.is_struct(arrow_type):
        return {
            field.name: _coerce_value(item, field.type)
            for field, item in zip(arrow_type, value, strict=True)
        }
    return value


def write_rows(path: Path, table: Table, rows) -> None:
    """Write rows to one Parquet file with the table's schema. Rows are tuples, or dicts that may omit columns."""
    schema = to_arrow_schema(table.schema)
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    coerced = [
        {
            field.name: _coerce_value(record.get(field.name), field.type)
            for field in schema
        }
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(coerced, schema), path)


def write_input_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to `data_dir`, leaving unspecified tables empty."""
    for table in INPUT_TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet" / "part-0.parquet",
            table,
            tables.pop(table.name, []),
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def configure_small_slices(spark) -> None:
    """Lower the row thresholds so that even small inputs are split across tasks."""
    for config_key in (MIN_SLICE_ROWS, BLOCK_ROWS):
        spark.conf.set(config_key, "8")


def configure_small_files(spark, file_bytes: int = 20_000) -> None:
    """Configure the session to split a few thousand rows across files and pre-filter every table before a join."""
    spark.conf.set(FILE_BYTES, str(file_bytes))
    spark.conf.set(SMALL_TABLE_BYTES, "0")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def inject_crash_at_commit(
    stores: Stores, step: str, published: bool = False
) -> Stores:
    """Patch the stores to crash just before the commit for `step` is published, or just after if `published`."""
    for store in (stores.operations, stores.support):

        def publish(label, writes, based_on, original_publish=store.publish):
            if published or not label.endswith(f".{step}"):
                original_publish(label, writes, based_on)
            if label.endswith(f".{step}"):
                raise SimulatedCrash(label)

        store.publish = publish
    return stores


def create_duckdb_session(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_formatted_plan(df) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _normalize_floats(rows) -> list[tuple]:
    return [
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def assert_dataframe_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's. Check row order if the SQL has a top-level ORDER BY."""
    relation = create_duckdb_session(data_dir).sql(sql)
    type_names = [str(data_type).lower() for data_type in relation.types]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(t, t))
        for name, t in zip(relation.columns, type_names)
    ]
    actual = _normalize_floats(df.collect())
    expected = _normalize_floats(relation.fetchall())
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (
        not extra and not missing
    ), f"unexpected: {list(extra)[:5]}, missing: {list(missing)[:5]}"
    if "\nORDER BY" in sql:
        assert actual == expected


@contextmanager
def plans_written(spark) -> Iterator[list[str]]:
    """Capture the query plan of every intermediate or stored table the session writes inside the `with` block."""
    try:
        yield WRITTEN_PLANS.setdefault(spark, [])
    finally:
        del WRITTEN_PLANS[spark]


def assert_plans_scalable(plans: list[str]) -> None:
    """Assert that no plan contains a Cartesian product, a nested loop join or a Python UDF."""
    for plan in plans:
        assert not re.search(
            r"CartesianProduct|NestedLoopJoin|EvalPython|\) \w+In(Arrow|Pandas)", plan
        ), plan


def assert_job_matches_sql(spark, job, data_dir: str) -> None:
    """Assert that the job matches its reference SQL and that its result and all its writes have scalable plans."""
    with plans_written(spark) as plans:
        result_df = job(spark, data_dir)
    assert_plans_scalable([*plans, get_formatted_plan(result_df)])
    assert_dataframe_matches_sql(result_df, load_sql_definition(job), data_dir)
