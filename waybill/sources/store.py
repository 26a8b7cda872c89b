"""The table storage interface for jobs: atomic, idempotent commits that are skipped on rerun."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.operators.membership import prefilter_if_large
from waybill.session import materialize, scratch_scope

# String column used to partition output into directories. It is not part of the table schema.
PARTITION_COLUMN = "part"


class ConcurrentWriteError(RuntimeError):
    """Another writer modified a table during a step. Nothing was published, so the step is safe to retry."""


@dataclass(frozen=True)
class StagedWrite:
    """Data staged for a table. It is either appended or overwrites all locations except those in `keeps`."""

    locations: list[str]
    schema: StructType
    replaces: bool = False
    keeps: Sequence[str] = ()

    def applied_to(self, locations: list[str]) -> list[str]:
        """Return a table's locations after applying this write."""
        return [*(self.keeps if self.replaces else locations), *self.locations]


class Store(ABC):
    """A collection of tables at `root`, each supporting one writer at a time.

    `run_id` identifies the batch being processed. A job restarted with the same ID skips the steps
    it has already committed and runs the rest. Reads do not require a run ID.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None):
        if run_id is not None and not re.fullmatch(r"[\w-]+", run_id):
            raise ValueError(
                f"A run id may hold only letters, digits, '_' and '-': {run_id!r}"
            )
        self.spark = spark
        self.root = root
        self.run_id = run_id

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the committed rows of a table."""

    @abstractmethod
    def stage(self, name: str, df: DataFrame) -> list[str]:
        """Write `df` to new staging locations that are not yet visible to readers of the table."""

    @abstractmethod
    def load(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows back."""

    @abstractmethod
    def version(self) -> int:
        """Return the store version, which increases with every commit."""

    @abstractmethod
    def publish(
        self, label: str, writes: dict[str, StagedWrite], based_on: int
    ) -> None:
        """Atomically apply staged writes to their tables and record the commit under `label`.

        Raises `ConcurrentWriteError` if any of these tables has been modified since version `based_on`.
        """

    @abstractmethod
    def published(self, label: str) -> dict[str, StagedWrite] | None:
        """Return the writes published under `label`, or None if there is no such commit."""

    @abstractmethod
    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint directory for the named stream that writes to this store."""

    def schema(self, name: str) -> StructType:
        """Return the schema of a table."""
        return self.read(name).schema

    def locations(self, name: str) -> list[str] | None:
        """Return a table's directories and files, oldest first, or None if the store is not file-based."""
        return None

    def edition(self, name: str, pending_write: StagedWrite | None = None) -> str:
        """Return a fingerprint that changes whenever the table does, optionally as of after `pending_write`.

        External changes to a database cannot be detected, so database stores return a new value on every call.
        """
        if (locations := self.locations(name)) is None:
            return uuid.uuid4().hex
        return uuid.uuid5(
            uuid.NAMESPACE_URL,
            "\n".join(
                pending_write.applied_to(locations) if pending_write else locations
            ),
        ).hex

    def stage_shares(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        value_groups: Sequence[Sequence[str]],
    ) -> list[list[str]]:
        """Stage rows separately for each group of values of a string column, computing `df` only once."""
        df = materialize(df)
        return [
            self.stage(
                name,
                df.filter(F.col(partition_column).isin(*values)).drop(partition_column),
            )
            for values in value_groups
        ]

    def stage_apart(self, name: str, df: DataFrame) -> list[list[str]]:
        """Stage valid rows (null `reason`) and invalid rows separately."""
        flagged_df = df.withColumn("passed", F.isnull("reason").cast("string"))
        return self.stage_shares(name, flagged_df, "passed", [["true"], ["false"]])

    def commit(
        self,
        step: str,
        write_fn: Callable[["Transaction"], object],
        run_id: str | None = None,
    ) -> "Transaction":
        """Call `write_fn` and publish its writes, unless this run has already committed `step`.

        If `write_fn` raises, no table is modified. The returned transaction exposes the rows written by
        the step, in either this attempt or the previous one. Intermediate tables are cleaned up.
        """
        if not (run_id or self.run_id):
            raise ValueError(f"The step {step} changes tables, and so needs a run id")
        label = f"{run_id or self.run_id}.{step}"
        base_version = self.version()
        previous_writes = self.published(label)
        transaction = Transaction(self, previous_writes or {})
        if previous_writes is None:
            with scratch_scope(self.spark):
                write_fn(transaction)
            self.publish(label, transaction.writes, base_version)
        return transaction

    def refresh(self, write_fn: Callable[["Transaction"], object]) -> "Transaction":
        """Like `commit`, but never skipped. Use for idempotent writes that rebuild tables."""
        return self.commit("refresh", write_fn, run_id=uuid.uuid4().hex)

    def create(self, schemas: dict[str, StructType]) -> None:
        """Create empty tables with the given schemas, skipping any that already exist."""
        base_version = self.version()
        if missing_tables := {
            name: StagedWrite([], schema)
            for name, schema in schemas.items()
            if not self.has(name)
        }:
            self.publish(f"{uuid.uuid4().hex}.create", missing_tables, base_version)

    def not_in(self, journal_table: str, changes_df: DataFrame) -> DataFrame:
        """Return the changes whose `change_id` has not been recorded in `journal_table` by a previous run."""
        if not self.has(journal_table):
            return changes_df
        return changes_df.join(
            prefilter_if_large(self.read(journal_table), changes_df, "change_id"),
            "change_id",
            "left_anti",
        )

    def link(self, names: list[str], prefix: str = "") -> None:
        """Register only the named tables as temporary views called `<prefix><name>`."""
        for name in names:
            self.read(name).createOrReplaceTempView(prefix + name)


class Transaction:
    """The writes of a single step to a single store, at most one per table.

    Each write is staged eagerly and its rows are read back, so downstream DataFrames see exactly
    what will be published, without recomputation.
    """

    def __init__(self, store: Store, writes: dict[str, StagedWrite]):
        self.store = store
        self.writes = writes

    def written(self, name: str) -> DataFrame:
        """Return the rows that this step wrote to a table."""
        return self.store.load(self.writes[name])

    def edition(self, name: str) -> str:
        """Return the fingerprint a table will have once the writes staged so far are published."""
        return self.store.edition(name, self.writes.get(name))

    def replace(
        self, name: str, df: DataFrame, retained_locations: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df`, preserving `retained_locations`."""
        return self._record(
            name,
            StagedWrite(
                self.store.stage(name, df), df.schema, True, retained_locations
            ),
        )

    def replace_in_parts(
        self,
        partitions_by_table: dict[str, Sequence[str]],
        df: DataFrame,
        retained_locations: Sequence[str] = (),
    ) -> None:
        """Like `replace`, but write one directory per `part` value and route it according to `partitions_by_table`."""
        location_groups = self.store.stage_shares(
            next(iter(partitions_by_table)),
            df,
            PARTITION_COLUMN,
            list(partitions_by_table.values()),
        )
        for name, locations in zip(partitions_by_table, location_groups):
            self._record(
                name,
                StagedWrite(
                    locations,
                    df.drop(PARTITION_COLUMN).schema,
                    True,
                    retained_locations,
                ),
            )

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self._record(name, StagedWrite([], self.store.schema(name), replaces=True))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table. If the table exists, its columns are selected from `df` by name."""
        schema = self._schema_for(name, df)
        return self._record(
            name, StagedWrite(self.store.stage(name, df.select(*schema.names)), schema)
        )

    def append_new_changes(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Append the changes whose `change_id` is not already in the table."""
        return self.append(name, self.store.not_in(name, changes_df))

    def append_or_set_aside(
        self, name: str, quarantine_table: str, df: DataFrame
    ) -> None:
        """Append valid rows (null `reason`) to a table and invalid rows to `quarantine_table`, in a single pass."""
        schema = self._schema_for(name, df.drop("reason"))
        quarantine_schema = self._schema_for(quarantine_table, df)
        valid_locations, invalid_locations = self.store.stage_apart(name, df)
        self._record(name, StagedWrite(valid_locations, schema))
        self._record(
            quarantine_table, StagedWrite(invalid_locations, quarantine_schema)
        )

    def _record(self, name: str, staged: StagedWrite) -> DataFrame:
        if name in self.writes:
            raise ValueError(f"Table {name} is written twice in one step")
        self.writes[name] = staged
        return self.store.load(staged)

    def _schema_for(self, name: str, df: DataFrame) -> StructType:
        if not self.store.has(name):
            return df.schema
        table_schema = self.store.schema(name)
        if missing_columns := {
            (field.name, field.dataType.simpleString()) for field in table_schema
        } - set(df.dtypes):
            raise ValueError(
                f"Rows for table {name} lack the columns {sorted(missing_columns)}"
            )
        return table_schema
