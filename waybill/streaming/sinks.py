"""Exactly-once streaming sinks whose write cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.nulls import coalesce_zero
from waybill.operators.membership import id_ranges, in_ranges
from waybill.operators.mutations import upsert
from waybill.session import (
    COMPACTION_INTERVAL,
    get_int_setting,
    materialize,
    scratch_scope,
    map_concurrently,
)
from waybill.sources.layout import RangePartitionedTable
from waybill.sources.store import Store, Transaction


class MicroBatch(NamedTuple):
    """A micro-batch and the transaction that commits all of its writes."""

    number: int
    rows: DataFrame
    transaction: Transaction

    def touches(self, key: str) -> Column:
        """Build a range predicate covering the batch's values of an integer key. It may also match other IDs, mostly nearby.

        The predicate is pushed down to the scan, enabling file skipping on tables range-partitioned by this key.
        """
        return in_ranges(key, id_ranges(self.rows, key))

    def new_changes(self, *table_names: str) -> DataFrame:
        """Deduplicate the batch's changes and exclude those that earlier batches wrote to any of `table_names`."""
        if self.number == 0:
            return self.rows.distinct()
        ids_per_table = [
            self.transaction.store.read(table_name).select("change_id")
            for table_name in table_names
        ]
        processed_ids = reduce(DataFrame.unionByName, ids_per_table)
        return self.rows.distinct().join(
            processed_ids.filter(self.touches("change_id")), "change_id", "left_anti"
        )

    def append(self, table_name: str, df: DataFrame, key: str = "change_id") -> None:
        """Append a file-backed DataFrame to a table range-partitioned by `key`, compacting its newest small files."""
        RangePartitionedTable(self.transaction.store, table_name, key).append(
            self.transaction, df
        )

    def append_apart(
        self, df: DataFrame, condition: Column, true_table: str, false_table: str
    ) -> None:
        """Split changes on `condition` and append them to `true_table` or `false_table`."""
        dfs_by_table = {
            true_table: df.filter(condition),
            false_table: df.filter(~condition),
        }
        map_concurrently(
            df.sparkSession,
            lambda table_name: self.append(table_name, dfs_by_table[table_name]),
            dfs_by_table,
        )


def run_foreach_batch(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    batch_handler: Callable[[int, DataFrame], object],
    mode: str = "append",
) -> None:
    """Process all available data in a stream, calling `batch_handler` with each batch's ID and DataFrame.

    The checkpoint is kept with the store, and each batch's scratch data is released after processing.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be materialized, or its state would not be saved. Reading it back in
        # the store's session restores adaptive query execution, which a stateful stream disables.
        with scratch_scope(store.spark):
            batch_handler(batch_id, materialize(batch_df, store.spark))

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", store.stream_checkpoint(stream_name))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_batch(
    store: Store,
    stream_name: str,
    batch_id: int,
    batch_df: DataFrame,
    write_batch: Callable[[MicroBatch], object],
) -> None:
    """Commit a batch's writes in one transaction keyed by batch ID. Replaying it after a restart is a no-op."""
    store.commit(
        f"batch-{batch_id}",
        lambda transaction: write_batch(MicroBatch(batch_id, batch_df, transaction)),
        run_id=stream_name,
    )


def run_idempotent_stream(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    write_batch: Callable[[MicroBatch], object],
    mode: str = "append",
) -> None:
    """Process all available data in a stream, calling `write_batch` for each batch not yet committed to the store."""
    run_foreach_batch(
        stream,
        store,
        stream_name,
        lambda batch_id, batch_df: commit_batch(
            store, stream_name, batch_id, batch_df, write_batch
        ),
        mode,
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table maintained by a stream, with one row per key.

    Most batches rewrite only `<name>_recent`, which holds the rows changed since the last compaction,
    so write cost scales with the changes rather than the table size. If `laid_out_by` is set, the
    base table is range-partitioned by that column, so filters on it can skip files.
    """

    store: Store
    name: str
    keys: Sequence[str]
    laid_out_by: str | None = None

    @property
    def _recent(self) -> str:
        return f"{self.name}_recent"

    def create(self, schema: StructType) -> "KeyedTable":
        """Create the table if it does not exist."""
        self.store.create({self.name: schema, self._recent: schema})
        return self

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        # Read recent rows first: a compaction between the two reads can then make a row stale but cannot lose it.
        recent_df = self.store.read(self._recent)
        return upsert(self.store.read(self.name), recent_df, self.keys)

    def upsert(self, batch: MicroBatch, updates: DataFrame) -> None:
        """Upsert `updates`, replacing existing rows with the same keys."""
        if batch.number == 0:
            self._write_whole(batch, updates)
            return
        updates = updates if updates is batch.rows else materialize(updates)
        if batch.number % get_int_setting(self.store.spark, COMPACTION_INTERVAL):
            batch.transaction.replace(
                self._recent, upsert(self.store.read(self._recent), updates, self.keys)
            )
        else:
            self._write_whole(batch, upsert(self.read(), updates, self.keys))
            batch.transaction.clear(self._recent)

    def _write_whole(self, batch: MicroBatch, df: DataFrame) -> None:
        if self.laid_out_by:
            df = df.repartitionByRange(self.laid_out_by).sortWithinPartitions(
                self.laid_out_by
            )
        batch.transaction.replace(self.name, df)

    def add(self, batch: MicroBatch, increments: DataFrame) -> None:
        """Add the non-key columns of `increments` to the stored values. `increments` must have one row per key."""
        join_condition = [
            F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")) for key in self.keys
        ]
        sum_columns = (
            (F.col(f"new.{field.name}") + coalesce_zero(f"old.{field.name}"))
            .cast(field.dataType)
            .alias(field.name)
            for field in increments.schema
            if field.name not in self.keys
        )
        joined_df = increments.alias("new").join(
            self.read().alias("old"), join_condition, "left"
        )
        self.upsert(
            batch, joined_df.select(*(f"new.{key}" for key in self.keys), *sum_columns)
        )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, store: Store, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into a table after each batch, and return the table."""
    table = KeyedTable(store, table_name, keys).create(aggregate_df.schema)
    run_idempotent_stream(
        aggregate_df,
        store,
        table_name,
        lambda batch: table.upsert(batch, batch.rows),
        mode="update",
    )
    return table.read()
