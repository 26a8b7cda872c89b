"""The operations and support stores that hold the business tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waybill.schema import BUSINESS_LIMITS, OPERATIONS_TABLES, SUPPORT_TABLES, Table
from waybill.session import new_scratch_path
from waybill.sources.inputs import Source, read_table
from waybill.sources.jdbc_store import JdbcStore
from waybill.sources.parquet_store import ParquetStore
from waybill.sources.store import Store

OPERATIONS, SUPPORT = "operations", "support"

_SUPPORT_STORE_TABLES = (*SUPPORT_TABLES, BUSINESS_LIMITS)


@dataclass(frozen=True)
class Stores:
    """The operations store (fleet and trips) and the support store (bills, payments and spending rules)."""

    operations: Store
    support: Store

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        operations_location: str,
        support_location: str,
        run_id: str | None = None,
        options: dict[str, dict] | None = None,
    ) -> "Stores":
        """Open both stores for `run_id`. Each location is a directory or a JDBC URL.

        `options` maps a store name (`operations` or `support`) to its database connection options.
        """
        options = options or {}
        if unknown_stores := options.keys() - {OPERATIONS, SUPPORT}:
            raise ValueError(f"There is no store named {sorted(unknown_stores)}")
        return cls(
            open_store(
                spark, operations_location, run_id, **options.get(OPERATIONS, {})
            ),
            open_store(spark, support_location, run_id, **options.get(SUPPORT, {})),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> "Stores":
        """Create two empty stores in the shared scratch directory."""
        return cls(
            _create_scratch_store(spark, OPERATIONS),
            _create_scratch_store(spark, SUPPORT),
        )

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str) -> "Stores":
        """Create scratch stores seeded with the tables in `data_dir`, without copying the data."""
        return cls(
            _create_scratch_store(spark, OPERATIONS).adopt(data_dir, OPERATIONS_TABLES),
            _create_scratch_store(spark, SUPPORT).adopt(
                data_dir, _SUPPORT_STORE_TABLES
            ),
        )

    @property
    def spark(self) -> SparkSession:
        return self.operations.spark

    def home(self, table: Table) -> Store:
        """Return the store that owns a table."""
        return self.support if table in _SUPPORT_STORE_TABLES else self.operations

    def create_core_tables(self) -> None:
        """Create the six core tables in their respective stores, skipping any that already exist."""
        self.operations.create(
            {table.name: table.schema for table in OPERATIONS_TABLES}
        )
        self.support.create({table.name: table.schema for table in SUPPORT_TABLES})

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of a table from the store that owns it."""
        return self.home(table).read(table.name)

    def over(self, data_dir: str) -> Source:
        """Return a source for reports and audits that reads from the stores, falling back to `data_dir`."""

        def read_with_fallback(table: Table) -> DataFrame:
            store = self.home(table)
            return (
                store.read(table.name)
                if store.has(table.name)
                else read_table(store.spark, data_dir, table)
            )

        return read_with_fallback


def open_store(
    spark: SparkSession, location: str, run_id: str | None = None, **options
) -> Store:
    """Open the store at a directory or JDBC URL. `options` are only valid for JDBC and are passed to `JdbcStore`."""
    return (JdbcStore if str(location).startswith("jdbc:") else ParquetStore)(
        spark, str(location), run_id, **options
    )


def _create_scratch_store(spark: SparkSession, name: str) -> ParquetStore:
    return ParquetStore(spark, new_scratch_path(spark, name), "trial")
