"""A store backed by a relational database, accessed over JDBC.

Spark's JDBC writer cannot update or delete, and its tasks commit independently. Spark therefore writes
a staging table in parallel, and a single database transaction applies the rows to the target table and
records the step in `waybill_commits`. The staging table is retained as a record of the step's output.
"""

import json
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from waybill.schema import BUSINESS_LIMITS, CORE_TABLES
from waybill.session import CHECKPOINT_DIR, materialize
from waybill.sources.database import Database, quote_identifier
from waybill.sources.store import ConcurrentWriteError, StagedWrite, Store

COMMITS_TABLE = "waybill_commits"

_CREATE_COMMITS_SQL = f"""
    CREATE TABLE {quote_identifier(COMMITS_TABLE)} (
        entry_number BIGINT GENERATED ALWAYS AS IDENTITY,
        step_label VARCHAR(500), table_name VARCHAR(200), staging_name VARCHAR(200), spark_schema VARCHAR(30000),
        PRIMARY KEY (step_label, table_name)
    )"""
_COMMIT_COLUMNS = "table_name, staging_name, spark_schema"
_INSERT_COMMIT_SQL = f"INSERT INTO {quote_identifier(COMMITS_TABLE)} (step_label, {_COMMIT_COLUMNS}) VALUES (?, ?, ?, ?)"

_DECLARED_SCHEMAS = {
    table.name: table.schema for table in (*CORE_TABLES, BUSINESS_LIMITS)
}


class JdbcStore(Store):
    """A store for the database at `url`, which must support standard identifier quoting and `MERGE`.

    `properties` are passed to each connection, and at most `connections` tasks read or write a table
    concurrently. `column_types` maps Spark type names to database types, overriding Spark's default
    type mapping.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        run_id: str | None = None,
        properties: dict[str, str] | None = None,
        connections: int = 8,
        column_types: dict[str, str] | None = None,
    ):
        super().__init__(spark, url, run_id)
        self.database = Database(spark, url, properties or {})
        self.connections = connections
        self.column_types = column_types or {}
        self._publishing = threading.Lock()

    def query(self, sql: str, schema: StructType) -> DataFrame:
        """Push a query down to the database, then rename and cast the result columns to match `schema`."""
        return (
            self._reader()
            .option("query", sql)
            .load()
            .toDF(*schema.names)
            .select(*map(_decode_column, schema))
        )

    def has(self, name: str) -> bool:
        return bool(self.database.columns(name))

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise LookupError(f"The database has no table {name}")
        latest_writes = self._recorded("table_name", name)
        return self._scan(
            self._reader(),
            name,
            (
                latest_writes[name].schema
                if latest_writes
                else _DECLARED_SCHEMAS.get(name)
            ),
        )

    def stage(self, name: str, df: DataFrame) -> list[str]:
        staging_table = f"staged_{uuid.uuid4().hex}"
        encoded_df = materialize(df.select(*map(_encode_column, df.schema)))
        writer = encoded_df.write.option("numPartitions", self.connections)
        decimal_fields = [
            field
            for field in encoded_df.schema
            if isinstance(field.dataType, DecimalType) and self._type_of(field)
        ]
        if decimal_fields:
            writer.option(
                "createTableColumnTypes",
                ", ".join(
                    f"`{field.name}` {self._type_of(field)}" for field in decimal_fields
                ),
            )
        writer.jdbc(
            self.database.url,
            quote_identifier(staging_table),
            properties=self.database.properties,
        )

        # A task that fails just after committing is retried, which writes duplicate rows.
        ((staged_count,),) = self.database.select(
            f"SELECT COUNT(*) FROM {quote_identifier(staging_table)}"
        )
        if int(staged_count) != encoded_df.count():
            raise OSError(
                f"Rows for {name} were staged more than once. Nothing was published; run the job again"
            )
        return [staging_table]

    def load(self, staged: StagedWrite) -> DataFrame:
        if not staged.locations:
            return self.spark.createDataFrame([], staged.schema)
        return self._scan(
            self._reader().option("pushDownPredicate", False),
            staged.locations[0],
            staged.schema,
        )

    def version(self) -> int:
        sql = f"SELECT COALESCE(MAX(entry_number), 0) FROM {quote_identifier(COMMITS_TABLE)}"
        with self._publishing:
            return (
                int(self.database.select(sql)[0][0]) if self.has(COMMITS_TABLE) else 0
            )

    def publish(
        self, label: str, writes: dict[str, StagedWrite], based_on: int
    ) -> None:
        changed_tables_sql = f"SELECT table_name FROM {quote_identifier(COMMITS_TABLE)} WHERE entry_number > {based_on:d}"
        with self._publishing:
            statements = [] if self.has(COMMITS_TABLE) else [(_CREATE_COMMITS_SQL, ())]
            if not statements and (
                conflicts := {
                    name for (name,) in self.database.select(changed_tables_sql)
                }
                & set(writes)
            ):
                raise ConcurrentWriteError(
                    f"Another writer changed {sorted(conflicts)} during {label}"
                )
            # A marker entry with an empty table name records the commit even if the step wrote nothing.
            statements.append((_INSERT_COMMIT_SQL, (label, "", "", "")))
            for name, staged in writes.items():
                (staging_table,) = staged.locations or self.stage(
                    name, self.load(staged)
                )
                statements += [
                    (sql, ()) for sql in self._moves(name, staging_table, staged)
                ]
                statements.append(
                    (
                        _INSERT_COMMIT_SQL,
                        (label, name, staging_table, staged.schema.json()),
                    )
                )
            self.database.transact(statements)

    def published(self, label: str) -> dict[str, StagedWrite] | None:
        return self._recorded("step_label", label)

    def stream_checkpoint(self, name: str) -> str:
        database_id = uuid.uuid5(uuid.NAMESPACE_URL, self.database.url).hex
        # The checkpoint must persist across runs, so a temporary directory is unsuitable even in local mode.
        return f"{self.spark.conf.get(CHECKPOINT_DIR)}/waybill-streams/{database_id}/{name}"

    def _moves(
        self, name: str, staging_table: str, staged: StagedWrite
    ) -> Iterator[str]:
        """Yield the SQL that applies a staged write, creating the target table or adding columns as needed."""
        target = quote_identifier(name)
        source = quote_identifier(staging_table)
        existing_columns = self.database.columns(name)
        column_exprs = {}
        for field in staged.schema:
            column, sql_type = quote_identifier(field.name), self._type_of(field)
            column_exprs[column] = (
                f"CAST(s.{column} AS {sql_type})" if sql_type else f"s.{column}"
            )
            if existing_columns and field.name not in existing_columns:
                yield f"ALTER TABLE {target} ADD COLUMN {column} {sql_type or self.database.columns(staging_table)[field.name]}"
        column_list = ", ".join(column_exprs)
        select_list = ", ".join(column_exprs.values())
        if not existing_columns:
            yield f"CREATE TABLE {target} ({column_list}) AS SELECT {select_list} FROM {source} s WITH NO DATA"

        if staged.replaces and name in _DECLARED_SCHEMAS:
            # Upsert retained rows in place so they don't trigger foreign key checks or cascades on delete.
            key, *non_key_columns = column_exprs
            yield f"CREATE INDEX {quote_identifier(staging_table + '_key')} ON {source} ({key})"
            yield f"DELETE FROM {target} WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE s.{key} = {target}.{key})"
            yield (
                f"MERGE INTO {target} t USING {source} s ON t.{key} = s.{key} "
                f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{column} = {column_exprs[column]}' for column in non_key_columns)} "
                f"WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({select_list})"
            )
        else:
            if staged.replaces:
                yield f"DELETE FROM {target}"
            yield f"INSERT INTO {target} ({column_list}) SELECT {select_list} FROM {source} s"

    def _type_of(self, field: StructField) -> str | None:
        return self.column_types.get(field.dataType.simpleString())

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.database.url,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        return self.spark.read.format("jdbc").options(
            **options | self.database.properties
        )

    def _scan(
        self, reader: DataFrameReader, name: str, schema: StructType | None
    ) -> DataFrame:
        """Read a table, range-partitioning the read on its first column if that is a `LongType` ID."""
        reader.option("dbtable", quote_identifier(name))
        schema = schema or reader.load().schema
        if isinstance(schema[0].dataType, LongType):
            key = quote_identifier(schema[0].name)
            ((lower_bound, upper_bound),) = self.database.select(
                f"SELECT MIN({key}), MAX({key}) FROM {quote_identifier(name)}"
            )
            if lower_bound is not None:
                reader.options(
                    partitionColumn=key,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load().select(*map(_decode_column, schema))

    def _recorded(self, column: str, value: str) -> dict[str, StagedWrite] | None:
        """Return the latest write per table among commit entries where `column` equals `value`, or None if none match."""
        sql = f"SELECT {_COMMIT_COLUMNS} FROM {quote_identifier(COMMITS_TABLE)} WHERE {column} = ? ORDER BY entry_number"
        if not (
            entries := self.has(COMMITS_TABLE) and self.database.select(sql, value)
        ):
            return None
        return {
            name: StagedWrite(
                [staging_table], StructType.fromJson(json.loads(schema_json))
            )
            for name, staging_table, schema_json in entries
            if name
        }


def _encode_column(field: StructField) -> Column:
    """Encode a column for database storage, serializing structs as JSON."""
    return (F.to_json if isinstance(field.dataType, StructType) else F.col)(
        field.name
    ).alias(field.name)


def _decode_column(field: StructField) -> Column:
    column = F.col(field.name)
    is_json = isinstance(field.dataType, StructType)
    return (
        F.from_json(column, field.dataType) if is_json else column.cast(field.dataType)
    ).alias(field.name)
