"""Small administrative jobs on the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import DEFAULT_AS_OF
from waybill.operators.mutations import add_column
from waybill.plans.distribution.fragments import (
    FRAGMENT_TABLES,
    sync_fragments,
    get_fragment_table,
)
from waybill.plans.workshop.books import BillChange, Books
from waybill.plans.workshop.totals import open_audit_rows, read_vehicles_with_totals
from waybill.schema import (
    CANCELLED_STATUSES,
    SHIPMENTS,
    VEHICLE_AUDIT,
    VEHICLE_TOTAL,
    VEHICLES,
)
from waybill.session import estimate_size_bytes
from waybill.sources.layout import RangePartitionedTable
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

NORMALIZED_SHIPMENTS = "respelt_shipments"


def stored_table(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    name: str = SHIPMENTS.name,
) -> DataFrame:
    """Read a full table, journal or quarantine table from whichever store contains it."""
    stores = stores or Stores.trial(spark, data_dir)
    return (stores.operations if stores.operations.has(name) else stores.support).read(
        name
    )


def compact_table(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    name: str = SHIPMENTS.name,
) -> DataFrame:
    """Compact a table or journal into evenly sized files, range-partitioned by its first column, and return it.

    Run this on a table that was imported as is, or that has had many small appends. A lookup or
    update of a few IDs then reads and rewrites only a few files.
    """
    stores = stores or Stores.trial(spark, data_dir)
    store = stores.operations if stores.operations.has(name) else stores.support
    fragments = {
        table: get_fragment_table(stores, fragment)
        for fragment, table in FRAGMENT_TABLES.items()
    }
    table = fragments.get(name) or RangePartitionedTable(
        store, name, store.schema(name).names[0]
    )
    store.refresh(
        lambda transaction: table.replace(
            transaction, table.read(), estimate_size_bytes(table.read())
        )
    )
    return table.read()


def add_total_column(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Give the stored vehicles their `total_maintenance_cost` column, at 0, unless they have it."""
    stores = stores or Stores.trial(spark, data_dir)

    def add_column_if_missing(transaction: Transaction) -> None:
        if VEHICLE_TOTAL.name not in (vehicles := stores.read(VEHICLES)).columns:
            transaction.replace(VEHICLES.name, add_column(vehicles, VEHICLE_TOTAL))

    stores.operations.commit("add-total-column", add_column_if_missing)
    return stores.read(VEHICLES)


def snapshot_vehicle_totals(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Snapshot every vehicle's total to the audit table before a change, and return the new rows."""
    stores = stores or Stores.trial(spark, data_dir)
    audit_rows = open_audit_rows(read_vehicles_with_totals(stores), as_of)
    commit = stores.operations.commit(
        "note-totals",
        lambda transaction: transaction.append(VEHICLE_AUDIT.name, audit_rows),
    )
    return commit.written(VEHICLE_AUDIT.name)


def respell_cancellations(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Normalize cancelled statuses to the only allowed spelling, and return all shipments."""
    stores = stores or Stores.trial(spark, data_dir)
    shipments = RangePartitionedTable.of(stores.operations, SHIPMENTS)
    is_noncanonical = F.col("status").isin(*CANCELLED_STATUSES[1:])

    def normalize_statuses(transaction: Transaction) -> None:
        transaction.append(
            NORMALIZED_SHIPMENTS,
            shipments.read().filter(is_noncanonical).select("shipment_id"),
        )
        shipments.update_where(
            transaction, is_noncanonical, {"status": F.lit(CANCELLED_STATUSES[0])}
        )

    updated_ids = stores.operations.commit(
        "respell-cancellations", normalize_statuses
    ).written(NORMALIZED_SHIPMENTS)
    sync_fragments(stores, "respell-cancellations", updated_ids)
    return stores.read(SHIPMENTS)


def purge_negative_bills(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Delete bills with a negative cost and return the remaining bills. Bills with a null cost are retained."""
    stores = stores or Stores.trial(spark, data_dir)
    books = Books(stores)

    def purge(transaction: Transaction) -> None:
        books.write(
            transaction,
            BillChange.of(
                books.bills.read().filter(F.col("cost") < 0), {}, is_deleted=True
            ),
        )

    stores.support.commit("purge-negative-bills", purge)
    books.follow("purge-negative-bills-in-totals")
    return books.bills.read()
