"""Shard the database by vehicle, and rebalance it when the shard count changes.

A row's shard is its vehicle id modulo the shard count, or shard 0 if it has no vehicle. Payments are co-located
with their shipments. Drivers and routes are replicated to every shard, so each can operate independently.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain, product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.nulls import coalesce_zero
from waybill.functions.ranges import array_literal
from waybill.operators.checksums import (
    ReconciliationError,
    ChecksumObserver,
    compute_checksums,
)
from waybill.operators.constraints import TableReader
from waybill.operators.joins import prepare_for_skew_join
from waybill.schema import CORE_TABLES, DRIVERS, PAYMENTS, ROUTES, SHIPMENTS, Table
from waybill.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
    map_concurrently,
)
from waybill.sources.inputs import Source, read_table
from waybill.sources.store import PARTITION_COLUMN, Store, Transaction
from waybill.sources.stores import open_store

SHARDED_PREFIX = "sharded_"
SHARD_MOVES = "shard_moves"

_REPLICATED_TABLES = (DRIVERS, ROUTES)
_SHARDED_TABLES = [table for table in CORE_TABLES if table not in _REPLICATED_TABLES]
_MOVE_SCHEMA = (
    "table_name string, from_shard int, to_shard int, row_count long, key_checksum long"
)


def _open_shards(spark: SparkSession, shards: Sequence[str | Store]) -> list[Store]:
    stores = [
        shard if isinstance(shard, Store) else open_store(spark, shard)
        for shard in shards
    ]
    if len({store.root for store in stores}) < len(stores):
        raise ValueError("Each shard needs a store of its own")
    return stores


def _read_with_shard(read: TableReader, table: Table, num_shards: int) -> DataFrame:
    """Read a sharded table and add a `shard` column assigning each row to one of `num_shards` shards."""
    df = source_df = read(table)
    if table is PAYMENTS:
        shipment_vehicles = (
            read(SHIPMENTS)
            .groupBy("shipment_id")
            .agg(F.min("vehicle_id").alias("vehicle_id"))
        )
        df = df.join(prepare_for_skew_join(shipment_vehicles), "shipment_id", "left")
    return df.select(
        *source_df.columns,
        F.pmod(coalesce_zero("vehicle_id"), F.lit(num_shards))
        .cast("int")
        .alias("shard"),
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from literals, so the executors need no Python workers."""
    return spark.sql("SELECT 1").select(
        F.inline(array_literal(rows, f"struct<{schema}>"))
    )


def _publish_views_and_checksums(
    stores: list[Store], tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Register the `sharded_<table>` views, and return the `row_count` and `key_checksum` of `tables` on each shard."""
    for table in _SHARDED_TABLES:
        shard_dfs = [store.read(table.name) for store in stores]
        reduce(DataFrame.unionByName, shard_dfs).createOrReplaceTempView(
            SHARDED_PREFIX + table.name
        )

    def read_keys(shard_id: int, table: Table) -> DataFrame:
        labels = F.lit(shard_id).alias("shard"), F.lit(table.name).alias("table_name")
        return (
            stores[shard_id]
            .read(table.name)
            .select(*labels, F.col(table.id).alias("key"))
        )

    shard_tables = list(product(range(len(stores)), tables))
    checksums = compute_checksums(
        reduce(DataFrame.unionByName, starmap(read_keys, shard_tables)),
        "key",
        "shard",
        "table_name",
    )
    metrics = {(shard_id, table.name): (0, 0) for shard_id, table in shard_tables}
    metrics |= {
        (shard_id, name): (count, checksum)
        for shard_id, name, count, checksum in checksums.collect()
    }
    rows = [
        {
            "shard": shard_id,
            "table_name": name,
            "row_count": count,
            "key_checksum": checksum,
        }
        for (shard_id, name), (count, checksum) in metrics.items()
    ]
    return _create_literal_df(
        stores[0].spark,
        rows,
        "shard int, table_name string, row_count long, key_checksum long",
    )


def fleet_sharding(
    spark: SparkSession, source: Source, shards: Sequence[str | Store] | None = None
) -> DataFrame:
    """Shard the core tables, one store per shard, co-locating each vehicle with its shipments, payments and bills.

    `shards` are stores, directories or JDBC URLs; a trial run uses two scratch stores. The
    `sharded_<table>` views union each sharded table across shards. Returns the row count and key checksum
    of each stored table, and raises `ReconciliationError` if the totals do not match the input metrics,
    which are collected while the input is staged.
    """
    stores = _open_shards(
        spark, shards or [new_scratch_path(spark, "shard") for _ in range(2)]
    )
    inputs = {table: read_table(spark, source, table) for table in CORE_TABLES}
    inputs |= {
        table: _read_with_shard(inputs.get, table, len(stores))
        for table in _SHARDED_TABLES
    }
    observers = {
        table.name: ChecksumObserver(df, table.id) for table, df in inputs.items()
    }

    def stage_table(table: Table) -> DataFrame:
        """Materialize a table in one pass, partitioning sharded tables so each shard reads only its own rows."""
        return materialize(
            observers[table.name].watched(),
            partition_by="shard" if table in _SHARDED_TABLES else None,
        )

    def load_shard(shard_id: int) -> None:
        shard_dfs = staged | {
            table: staged[table].filter(F.col("shard") == shard_id).drop("shard")
            for table in _SHARDED_TABLES
        }

        def write_tables(transaction: Transaction) -> None:
            map_concurrently(
                spark,
                lambda table: transaction.replace(table.name, shard_dfs[table]),
                CORE_TABLES,
            )

        stores[shard_id].refresh(write_tables)

    with scratch_scope(spark):
        staged = dict(
            zip(CORE_TABLES, map_concurrently(spark, stage_table, CORE_TABLES))
        )
        map_concurrently(spark, load_shard, range(len(stores)))

    metrics = _publish_views_and_checksums(stores)
    replica_id = F.when(
        F.col("table_name").isin([table.name for table in _REPLICATED_TABLES]),
        F.col("shard"),
    )
    for name, _, *actual in (
        metrics.groupBy("table_name", replica_id)
        .sum("row_count", "key_checksum")
        .collect()
    ):
        if tuple(actual) != (expected := observers[name].figures()):
            raise ReconciliationError(
                f"The shards of {name} come to {actual}, and the input to {expected}"
            )
    return metrics


def _outbox_table_name(table: Table, shard_id: int) -> str:
    return f"{table.name}_for_shard_{shard_id}"


def _move_to_outboxes(
    transaction: Transaction, from_shard: int, new_stores: list[Store]
) -> None:
    """Move an old shard's reassigned rows into outbox tables, in one pass per table."""
    store = transaction.store

    def split_table(table: Table) -> list[dict]:
        target_tables = [
            (
                table.name
                if target.root == store.root
                else _outbox_table_name(table, to_shard)
            )
            for to_shard, target in enumerate(new_stores)
        ]
        df = _read_with_shard(
            lambda source_table: store.read(source_table.name), table, len(new_stores)
        )
        observer = ChecksumObserver(
            df,
            table.id,
            [F.col("shard") == to_shard for to_shard in range(len(new_stores))],
        )
        partitions_by_table = {table.name: []} | {
            name: [str(to_shard)] for to_shard, name in enumerate(target_tables)
        }
        partitioned_df = (
            observer.watched()
            .withColumn(PARTITION_COLUMN, F.col("shard").cast("string"))
            .drop("shard")
        )
        transaction.replace_in_parts(partitions_by_table, partitioned_df)
        labels = {"table_name": table.name, "from_shard": from_shard}
        return [
            labels
            | {"to_shard": to_shard, "row_count": count, "key_checksum": checksum}
            for to_shard, (count, checksum) in enumerate(
                map(observer.figures, range(len(new_stores)))
            )
            if count
        ]

    moves = list(
        chain.from_iterable(map_concurrently(store.spark, split_table, _SHARDED_TABLES))
    )
    transaction.append(
        SHARD_MOVES, _create_literal_df(store.spark, moves, _MOVE_SCHEMA)
    )


def _ingest_outboxes(
    transaction: Transaction, to_shard: int, outbox_commits: list[Transaction]
) -> None:
    """Load a target shard's rows from the old shards' outboxes. A store that was not already a shard is fully reloaded."""
    store = transaction.store
    seed_store = outbox_commits[0].store
    peer_commits = [
        commit for commit in outbox_commits if commit.store.root != store.root
    ]
    is_existing_shard = len(peer_commits) < len(outbox_commits)

    def ingest_table(table: Table) -> None:
        if table in _SHARDED_TABLES and peer_commits:
            incoming_rows = reduce(
                DataFrame.unionByName,
                (
                    commit.written(_outbox_table_name(table, to_shard))
                    for commit in peer_commits
                ),
            )
            (transaction.append if is_existing_shard else transaction.replace)(
                table.name, incoming_rows
            )
        elif not is_existing_shard:
            transaction.replace(table.name, seed_store.read(table.name))

    map_concurrently(store.spark, ingest_table, CORE_TABLES)


def shard_rebalance(
    spark: SparkSession,
    source: Source,
    old_shards: Sequence[str | Store] | None = None,
    new_shards: Sequence[str | Store] | None = None,
    move_id: str | None = None,
) -> DataFrame:
    """Change the shard count, moving only the reassigned vehicles and their shipments, payments and bills.

    Reads the current contents of `old_shards`. `new_shards` may add or remove shards, and a store in both
    lists keeps the rows still assigned to it. A trial run shards the input across two scratch stores
    and adds a third.

    Each old shard first commits its reassigned rows to outboxes, which the new shards then ingest,
    so no row is ever in two shards. To resume an interrupted rebalance, rerun it with the same
    `move_id`. Returns the `row_count` and `key_checksum` of each table per `from_shard` and `to_shard`,
    and raises `ReconciliationError` if the new shards do not match those totals.
    """
    if not (old_shards or new_shards):
        new_shards = [new_scratch_path(spark, "shard") for _ in range(3)]
        old_shards, move_id = new_shards[:2], "trial"
        fleet_sharding(spark, source, old_shards)
    if not (old_shards and new_shards):
        raise ValueError("A move needs both the old shards and the new ones")
    old_stores = _open_shards(spark, old_shards)
    new_stores = _open_shards(spark, new_shards)

    def commit_outgoing_rows(shard_id: int) -> Transaction:
        return old_stores[shard_id].commit(
            "send-off",
            lambda transaction: _move_to_outboxes(transaction, shard_id, new_stores),
            move_id,
        )

    def commit_incoming_rows(shard_id: int) -> None:
        new_stores[shard_id].commit(
            "receive",
            lambda transaction: _ingest_outboxes(transaction, shard_id, outbox_commits),
            move_id,
        )

    def clear_outboxes(commit: Transaction) -> None:
        outboxes = commit.writes.keys() - {
            SHARD_MOVES,
            *(table.name for table in _SHARDED_TABLES),
        }
        commit.store.commit(
            "delivered",
            lambda transaction: [*map(transaction.clear, outboxes)],
            move_id,
        )

    outbox_commits = map_concurrently(
        spark, commit_outgoing_rows, range(len(old_stores))
    )
    map_concurrently(spark, commit_incoming_rows, range(len(new_stores)))

    moves = reduce(
        DataFrame.unionByName,
        (commit.written(SHARD_MOVES) for commit in outbox_commits),
    )
    expected = moves.groupBy("to_shard", "table_name").sum("row_count", "key_checksum")
    actual = _publish_views_and_checksums(new_stores, _SHARDED_TABLES).filter(
        F.col("row_count") > 0
    )
    expected, actual = map(
        set, run_concurrently(spark, expected.collect, actual.collect)
    )
    if expected != actual:
        raise ReconciliationError(
            f"The new shards should hold {sorted(expected - actual)}, and hold {sorted(actual - expected)}"
        )
    map_concurrently(spark, clear_outboxes, outbox_commits)
    return moves
