"""File layouts that make the cost of a write scale with the affected data rather than the table size.

Only built-in Spark features are used: `repartitionByRange` and `partitionBy` assign rows to files,
the `_metadata` column identifies each row's file, and a store commit replaces the affected files.
Databases manage their own layout, so database tables are simply read and overwritten in full.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators import mutations
from waybill.operators.membership import semi_join_batch
from waybill.operators.sequences import highest_id
from waybill.schema import Table
from waybill.session import (
    FILE_BYTES,
    STATE_PARTITIONS,
    run_concurrently,
    estimate_size_bytes,
    get_file_system,
    hadoop_path,
    get_int_setting,
)
from waybill.sources.store import PARTITION_COLUMN, StagedWrite, Store, Transaction

Transform = Callable[[DataFrame], DataFrame]

FILE_COLUMN = "_file"

_DEFAULT_PARTITION = "other"


def get_target_file_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of output files for roughly `size_bytes` of data."""
    return max(math.ceil(size_bytes / get_int_setting(spark, FILE_BYTES)), 1)


def range_partition_and_sort(
    df: DataFrame, sort_columns: Sequence[Column | str], size_bytes: int
) -> DataFrame:
    """Range-partition roughly `size_bytes` of data into one sorted partition per output file."""
    return df.repartitionByRange(
        get_target_file_count(df.sparkSession, size_bytes), *sort_columns
    ).sortWithinPartitions(*sort_columns)


def _scan(store: Store, name: str, locations: Sequence[str]) -> DataFrame:
    return store.load(StagedWrite(list(locations), store.schema(name)))


def _group_by_partition(locations: Sequence[str]) -> dict[str | None, list[str]]:
    """Group locations by partition value, with unpartitioned locations under None."""
    locations_by_partition = defaultdict(list)
    for location in locations:
        match = re.search(rf"/{PARTITION_COLUMN}=([^/]*)(/[^/]*\.parquet)?$", location)
        locations_by_partition[match and match[1]].append(location)
    return locations_by_partition


def _qualify_path(store: Store, location: str) -> str:
    path = hadoop_path(store.spark, location)
    return get_file_system(store.spark, path).makeQualified(path).toString()


def _get_input_files(store: Store, df: DataFrame) -> set[str]:
    return {_qualify_path(store, unquote(file)) for file in df.inputFiles()}


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def _get_referenced_files(store: Store, df: DataFrame) -> dict[str, str]:
    """Map the fully qualified path of each referenced file to its original `FILE_COLUMN` value."""
    return {
        _qualify_path(store, unquote(file)): file
        for (file,) in df.select(FILE_COLUMN).distinct().collect()
    }


def _split_locations(
    store: Store, name: str, files: Collection[str]
) -> tuple[list[str], list[str]]:
    """Split a table's locations into those that contain any of `files` and those that do not.

    Only directories containing one of these files are listed. A directory with subdirectories is not split.
    """
    ancestor_dirs = {
        file[: slash.start()] for file in files for slash in re.finditer("/", file)
    }
    affected, unaffected = [], []
    for location in store.locations(name):
        location = (
            location
            if location.startswith(store.root)
            else _qualify_path(store, location)
        )
        data_files = (
            sorted(_get_input_files(store, _scan(store, name, [location])))
            if location in ancestor_dirs
            else []
        )
        is_flat = data_files and all(
            file.rpartition("/")[0] == location for file in data_files
        )
        for path in data_files if is_flat else [location]:
            (affected if path in files or path in ancestor_dirs else unaffected).append(
                path
            )
    return affected, unaffected


def aggregate_by_file(
    store: Store, name: str, aggregate: Transform, previous_df: DataFrame | None
) -> DataFrame:
    """Compute per-file aggregates of a table using `aggregate`, which must group by `FILE_COLUMN`.

    Files are immutable, so those already aggregated in `previous_df` are not read again.
    """
    table_df = store.read(name)
    if not store.locations(name):
        return aggregate(table_df.withColumn(FILE_COLUMN, F.lit(None).cast("string")))
    if previous_df is None:
        return aggregate(_with_file_path(table_df))
    current_files = _get_input_files(store, table_df)
    previous_files = _get_referenced_files(store, previous_df)
    removed_files_df = store.spark.createDataFrame(
        [(previous_files[file],) for file in previous_files.keys() - current_files],
        f"{FILE_COLUMN} string",
    )
    retained_df = previous_df.join(removed_files_df, FILE_COLUMN, "left_anti")
    new_files = sorted(current_files - previous_files.keys())
    return (
        retained_df.unionByName(
            aggregate(_with_file_path(_scan(store, name, new_files)))
        )
        if new_files
        else retained_df
    )


def _select_locations_to_compact(
    store: Store, locations: Sequence[str], new_bytes: int, max_bytes: float
) -> list[str]:
    """Select locations, newest first, while each is very small or at most twice the size of all newer data.

    The caller compacts these into its write. This size-tiered compaction leaves few small files,
    and rewrites a row only a few times before it reaches a file of at least `max_bytes`.
    """
    small_file_bytes = get_int_setting(store.spark, FILE_BYTES) // 64
    selected = []
    for location in reversed(locations):
        path = hadoop_path(store.spark, location)
        size_bytes = (
            get_file_system(store.spark, path).getContentSummary(path).getLength()
        )
        if size_bytes >= max_bytes or size_bytes > max(small_file_bytes, 2 * new_bytes):
            break
        selected.append(location)
        new_bytes += size_bytes
    return selected


@dataclass(frozen=True)
class RangePartitionedTable:
    """A copy-on-write table, range-partitioned into files by `key`, that rewrites only the affected files.

    If `parted_by` is set, each value of that column listed in `parts` gets its own partition directory.
    Mutations accept a table in any layout, write the rewritten data in this layout, and are no-ops
    if no rows are affected.
    """

    store: Store
    name: str
    key: str
    parted_by: str | None = None
    parts: Sequence[str] = ()

    @classmethod
    def of(cls, store: Store, table: Table):
        """Create an instance for a core table in `store`, keyed by its ID column."""
        return cls(store, table.name, table.id)

    def read(self) -> DataFrame:
        """Read all rows. Each partition's `parted_by` value is a literal, so filters on it prune entire scans."""
        if not (self.parted_by and (locations := self.store.locations(self.name))):
            return self.store.read(self.name)
        scans = (
            (partition, _scan(self.store, self.name, paths))
            for partition, paths in _group_by_partition(locations).items()
        )
        partition_dfs = (
            (
                df.withColumn(self.parted_by, F.lit(partition))
                if partition in self.parts
                else df
            )
            for partition, df in scans
        )
        return reduce(DataFrame.unionByName, partition_dfs)

    def look_up(self, batch_df: DataFrame, join_key: str | None = None) -> DataFrame:
        """Return the rows that match `batch_df` on `join_key`, which defaults to the table key."""
        return semi_join_batch(
            batch_df, self.store.read(self.name), join_key or self.key
        )

    def replace(
        self,
        transaction: Transaction,
        df: DataFrame,
        size_bytes: int,
        retained_locations: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`, of roughly `size_bytes`, preserving `retained_locations`."""
        if self.store.locations(self.name) is None:
            transaction.replace(self.name, df)
        elif self.parted_by:
            partition_expr = F.when(
                F.col(self.parted_by).isin(*self.parts), F.col(self.parted_by)
            ).otherwise(_DEFAULT_PARTITION)
            partitioned_df = range_partition_and_sort(
                df.withColumn(PARTITION_COLUMN, partition_expr),
                [PARTITION_COLUMN, self.key],
                size_bytes,
            )
            transaction.replace_in_parts(
                {self.name: [*self.parts, _DEFAULT_PARTITION]},
                partitioned_df,
                retained_locations,
            )
        else:
            transaction.replace(
                self.name,
                range_partition_and_sort(df, [self.key], size_bytes),
                retained_locations,
            )

    def rewrite(
        self,
        transaction: Transaction,
        row_filter: Transform | None,
        transform: Transform,
        inserts_df: DataFrame | None = None,
    ) -> None:
        """Apply `transform` to the files containing rows that match `row_filter`, and append `inserts_df`.

        `transform` must leave unmatched rows unchanged. `inserts_df` is sized from its plan, so it should be file-backed.
        """
        table_df = self.store.read(self.name)
        locations = self.store.locations(self.name)
        if locations is None:
            affected_df, retained_locations, has_matches = (
                table_df,
                [],
                row_filter and not row_filter(table_df).isEmpty(),
            )
        else:
            matched_files = (
                _get_referenced_files(self.store, row_filter(_with_file_path(table_df)))
                if row_filter and locations
                else {}
            )
            (to_rewrite, retained_locations), has_matches = _split_locations(
                self.store, self.name, matched_files
            ), bool(matched_files)
            if inserts_df is not None:
                max_bytes = get_int_setting(self.store.spark, FILE_BYTES) / 2
                to_compact = _select_locations_to_compact(
                    self.store,
                    retained_locations,
                    estimate_size_bytes(inserts_df),
                    max_bytes,
                )
                to_rewrite, retained_locations = (
                    to_rewrite + to_compact,
                    retained_locations[: len(retained_locations) - len(to_compact)],
                )
            affected_df = _scan(self.store, self.name, to_rewrite)
        if not has_matches and (inserts_df is None or inserts_df.isEmpty()):
            return

        output_df, size_bytes = transform(affected_df), estimate_size_bytes(affected_df)
        if inserts_df is not None:
            output_df, size_bytes = output_df.unionByName(
                inserts_df.to(table_df.schema)
            ), size_bytes + estimate_size_bytes(inserts_df)
        run_concurrently(
            self.store.spark,
            lambda: self.replace(
                transaction,
                output_df.to(table_df.schema),
                size_bytes,
                retained_locations,
            ),
            lambda: has_matches and self._before_rows_go(transaction),
        )

    def append(self, transaction: Transaction, df: DataFrame) -> None:
        """Append rows, compacting them with the table's newest small files so that small files don't accumulate."""
        if self.store.locations(self.name) is None:
            transaction.append(self.name, df)
        else:
            self.rewrite(transaction, None, lambda affected_df: affected_df, df)

    def merge(
        self,
        transaction: Transaction,
        keys_df: DataFrame,
        inserts_df: DataFrame | None,
        join_key: str | None = None,
    ) -> None:
        """Delete rows matching `keys_df` on `join_key` (the table key by default), then insert `inserts_df`, if given."""
        join_key = join_key or self.key
        self.rewrite(
            transaction,
            lambda table_df: semi_join_batch(keys_df, table_df, join_key),
            lambda affected_df: mutations.delete_keys(affected_df, keys_df, join_key),
            inserts_df,
        )

    def delete_keys(
        self, transaction: Transaction, keys_df: DataFrame, join_key: str | None = None
    ) -> None:
        """Delete rows matching `keys_df` on `join_key`, which defaults to the table key."""
        self.merge(transaction, keys_df, None, join_key)

    def update_from(
        self,
        transaction: Transaction,
        source_df: DataFrame,
        assignments: dict[str, Column],
    ) -> None:
        """Update the rows whose key is in `source_df`. See `mutations.update_from`."""
        self.rewrite(
            transaction,
            lambda table_df: semi_join_batch(source_df, table_df, self.key),
            lambda affected_df: mutations.update_from(
                affected_df, source_df, self.key, assignments
            ),
        )

    def update_where(
        self,
        transaction: Transaction,
        condition: Column,
        assignments: dict[str, Column],
    ) -> None:
        """Update the rows where `condition` is true."""
        self.rewrite(
            transaction,
            lambda table_df: table_df.filter(condition),
            lambda affected_df: mutations.update_where(
                affected_df, condition, assignments
            ),
        )

    def _before_rows_go(self, transaction: Transaction) -> None:
        """Hook for persisting any state that must survive a rewrite that may delete rows."""


class AutoIncrementTable(RangePartitionedTable):
    """A table whose new IDs continue from the highest ID ever assigned.

    Any write that may delete rows saves that ID to `<name>_sequence` in the same commit, so IDs are never reused.
    """

    @property
    def _sequence(self) -> str:
        return f"{self.name}_sequence"

    def last_id(self) -> int:
        """Return the highest ID ever assigned, or 0 if none. Skips files with no ID above the saved sequence value."""
        ids_df = self.store.read(self.name).select(self.key)
        if self.store.has(self._sequence):
            sequence_df = self.store.read(self._sequence)
            ids_df = sequence_df.union(
                ids_df.filter(F.col(self.key) > sequence_df.first()[0])
            )
        return highest_id(ids_df, self.key)

    def note_last_id(self, transaction: Transaction, last_id: int) -> None:
        """Mark IDs up to `last_id` as used within `transaction`, whether or not their rows are stored."""
        single_row_df = self.store.spark.range(1, numPartitions=1)
        transaction.replace(
            self._sequence,
            single_row_df.select(F.lit(last_id).cast("long").alias(self.key)),
        )

    def _before_rows_go(self, transaction: Transaction) -> None:
        if self._sequence not in transaction.writes:
            self.note_last_id(transaction, self.last_id())


@dataclass(frozen=True)
class HashPartitionedTable:
    """A streaming state table, hash-partitioned by `key` into a fixed number of directories.

    A batch reads and writes only the partitions for its own keys. `fold` merges rows with the same
    key, such as partial sums. It is applied on read and during compaction.
    """

    store: Store
    name: str
    key: str
    fold: Transform = lambda df: df

    def read(self) -> DataFrame:
        """Return the state for all keys."""
        return self.fold(self.store.read(self.name))

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return the state for the keys in `batch_df`."""
        if locations_by_partition := _group_by_partition(
            self.store.locations(self.name) or []
        ):
            partitions_to_read = [
                None,
                *self._parts_of(batch_df, self._partitions(locations_by_partition)),
            ]
            state_df = _scan(
                self.store,
                self.name,
                [
                    location
                    for partition in partitions_to_read
                    for location in locations_by_partition[partition]
                ],
            )
        else:
            state_df = self.store.read(self.name)
        return self.fold(semi_join_batch(batch_df, state_df, self.key))

    def replace(self, transaction: Transaction, df: DataFrame) -> None:
        """Overwrite the entire state with `df`."""
        self._write(
            transaction, df, get_int_setting(self.store.spark, STATE_PARTITIONS), []
        )

    def add(self, transaction: Transaction, df: DataFrame) -> None:
        """Append `df`, which should be file-backed, compacting the newest small files in each affected partition."""
        if (locations := self.store.locations(self.name)) is None:
            transaction.append(self.name, df)
            return
        locations_by_partition = _group_by_partition(locations)
        num_partitions = self._partitions(locations_by_partition)
        if affected_partitions := self._parts_of(df, num_partitions):
            bytes_per_partition = estimate_size_bytes(df) // len(affected_partitions)
            to_compact = {
                location
                for partition in affected_partitions
                for location in _select_locations_to_compact(
                    self.store,
                    locations_by_partition[partition],
                    bytes_per_partition,
                    math.inf,
                )
            }
            merged_df = self.fold(
                _scan(self.store, self.name, sorted(to_compact)).unionByName(df)
            )
            self._write(
                transaction,
                merged_df,
                num_partitions,
                [location for location in locations if location not in to_compact],
            )

    def _write(
        self,
        transaction: Transaction,
        df: DataFrame,
        num_partitions: int,
        retained_locations: Sequence[str],
    ) -> None:
        partitioned_df = (
            df.withColumn(PARTITION_COLUMN, self._part(num_partitions))
            .repartition(PARTITION_COLUMN)
            .sortWithinPartitions(PARTITION_COLUMN, self.key)
        )
        partition_values = [
            f"{index}of{num_partitions}" for index in range(num_partitions)
        ]
        transaction.replace_in_parts(
            {self.name: partition_values}, partitioned_df, retained_locations
        )

    def _partitions(self, locations_by_partition: dict[str | None, list[str]]) -> int:
        """Parse the partition count from the directory names, falling back to the setting if there are none."""
        counts = (
            int(value.partition("of")[2]) for value in locations_by_partition if value
        )
        return next(counts, get_int_setting(self.store.spark, STATE_PARTITIONS))

    def _part(self, num_partitions: int) -> Column:
        return F.concat(
            F.pmod(F.xxhash64(self.key), F.lit(num_partitions)).cast("string"),
            F.lit(f"of{num_partitions}"),
        )

    def _parts_of(self, df: DataFrame, num_partitions: int) -> list[str]:
        return [
            partition
            for (partition,) in df.select(self._part(num_partitions))
            .distinct()
            .collect()
        ]
