"""Load the core tables into the operations and support stores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.checksums import (
    ReconciliationError,
    ChecksumObserver,
    compute_checksums,
)
from waybill.plans.distribution.fragments import sync_fragments
from waybill.schema import (
    CORE_TABLES,
    OPERATIONS_TABLES,
    SHIPMENTS,
    SUPPORT_TABLES,
    Table,
)
from waybill.session import materialize, map_concurrently
from waybill.sources.inputs import read_table
from waybill.sources.stores import OPERATIONS, SUPPORT, Stores

_TABLES_BY_STORE = {OPERATIONS: OPERATIONS_TABLES, SUPPORT: SUPPORT_TABLES}


def two_store_placement(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Copy the six core tables to their stores without row validation, and reconcile each copy with its input.

    The four operations tables are exposed to the support side as `operations_<table>` views. Returns
    the row count and key checksum of each stored copy, and raises `ReconciliationError` if they
    differ from the input's. Each input is scanned once, with its metrics collected during the write.
    """
    stores = stores or Stores.empty(spark)
    observers = {
        table.name: ChecksumObserver(read_table(spark, data_dir, table), table.id)
        for table in CORE_TABLES
    }

    def load_table(table: Table) -> None:
        step = f"place-{table.name}"
        observer = observers[table.name]
        stores.home(table).commit(
            step,
            lambda transaction: transaction.replace(table.name, observer.watched()),
        )

    stores.create_core_tables()
    map_concurrently(spark, load_table, CORE_TABLES)
    sync_fragments(stores, f"place-{SHIPMENTS.name}", changed=None)
    stores.operations.link(
        [table.name for table in OPERATIONS_TABLES], prefix=f"{OPERATIONS}_"
    )

    metric_dfs = [
        compute_checksums(
            stores.read(table), table.id, store=store_name, table_name=table.name
        )
        for store_name, tables in _TABLES_BY_STORE.items()
        for table in tables
    ]
    metrics = materialize(reduce(DataFrame.unionByName, metric_dfs))
    for actual in metrics.collect():
        if (actual.row_count, actual.checksum) != (
            expected := observers[actual.table_name].figures()
        ):
            raise ReconciliationError(
                f"A stored table differs from its input: {actual} against {expected}"
            )
    return metrics.withColumnRenamed("checksum", "key_checksum")
