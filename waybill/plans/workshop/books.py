"""Write bill changes and incrementally update the stored vehicle totals.

A change holds the before and after images of the affected bills. Their cost difference gives one
signed delta per vehicle, which is committed with the bills and then added to the stored totals.

This is correct only if the totals were already in sync. Each sync therefore publishes a marker in the
operations store, keyed by the editions (table versions) of both tables. Any other write to either
table, or a failure between the two commits, leaves the current editions without a marker, and the
next job falls back to a full recompute.
"""

import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.money import total
from waybill.operators.membership import prefilter_if_large, semi_join_batch
from waybill.operators.mutations import update_from
from waybill.plans.measures import with_maintenance_totals
from waybill.schema import MAINTENANCE, UNDER_MAINTENANCE, VEHICLE_TOTAL, VEHICLES
from waybill.session import run_concurrently, estimate_size_bytes, materialize
from waybill.sources.layout import AutoIncrementTable, RangePartitionedTable
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

DELTAS = "vehicle_total_deltas"

_TOTAL_COLUMN = VEHICLE_TOTAL.name


class BillChange(NamedTuple):
    """The `before` and `after` images of the bills affected by a change. Both DataFrames are file-backed."""

    before: DataFrame
    after: DataFrame

    @classmethod
    def of(
        cls,
        bills: DataFrame,
        assignments: dict[str, Column],
        is_deleted: Column | bool = False,
    ) -> "BillChange":
        """Build a change that updates or deletes bills. The expressions may reference extra columns of `bills`."""
        columns = (
            assignments.get(field.name, F.col(field.name)).cast(field.type)
            for field in MAINTENANCE.fields
        )
        after = F.when(~F.lit(is_deleted), F.struct(*columns).cast(MAINTENANCE.schema))
        row_images = materialize(
            bills.select(
                F.struct(*MAINTENANCE.columns).alias("before"), after.alias("after")
            )
        )
        return cls(
            row_images.select("before.*"),
            row_images.filter(F.isnotnull("after")).select("after.*"),
        )

    @classmethod
    def adding(cls, bills: DataFrame) -> "BillChange":
        """Build a change that inserts new bills."""
        return cls(bills.limit(0), bills)

    def joined_with(self, other: "BillChange") -> "BillChange":
        """Union this change with one that affects a disjoint set of bills."""
        return BillChange(*map(DataFrame.unionByName, self, other))

    def deltas(self) -> DataFrame:
        """Return each affected `vehicle_id` with the net `delta` to its total."""
        reversals = self.before.select("vehicle_id", F.negative("cost").alias("cost"))
        signed_costs = reversals.union(self.after.select("vehicle_id", "cost"))
        return (
            signed_costs.filter(F.isnotnull("vehicle_id"))
            .groupBy("vehicle_id")
            .agg(total("cost").alias("delta"))
        )


def mark_serviced(vehicles: DataFrame, bills: DataFrame) -> DataFrame:
    """Mark every vehicle referenced in `bills` as under maintenance, including retired vehicles."""
    serviced_ids = bills.select("vehicle_id").distinct()
    return update_from(
        vehicles, serviced_ids, "vehicle_id", {"status": F.lit(UNDER_MAINTENANCE)}
    )


class Books:
    """Keeps the operations store's vehicle totals in sync with the support store's bills across one change."""

    def __init__(self, stores: Stores):
        self.stores = stores
        self.bills = AutoIncrementTable.of(stores.support, MAINTENANCE)
        self.vehicles = RangePartitionedTable.of(stores.operations, VEHICLES)
        # Table editions at which the stored totals are correct except for pending `_deltas`, or None if unknown.
        self._editions = self._current_editions()
        if stores.operations.published(self._note(self._editions)) is None:
            self._editions = None
        self._deltas: DataFrame | None = None

    @property
    def in_step(self) -> bool:
        """Whether the stored totals are known to be in sync with the stored bills."""
        return self._deltas is None and self._editions == self._current_editions()

    def totals(self, batch: DataFrame | None = None) -> DataFrame:
        """Return vehicles with their current totals, recomputed unless the stored totals are in sync.

        If `batch` is given, the result may be prefiltered but still includes the vehicles it references.
        """
        vehicles = self.vehicles.read()
        bills = self.bills.read()
        vehicles = (
            vehicles
            if batch is None
            else prefilter_if_large(vehicles, batch, "vehicle_id")
        )
        if self.in_step:
            return vehicles
        return with_maintenance_totals(
            vehicles,
            bills if batch is None else prefilter_if_large(bills, batch, "vehicle_id"),
        )

    def write(self, transaction: Transaction, change: BillChange) -> DataFrame:
        """Rewrite the affected bill files in a support store transaction and return the per-vehicle deltas."""
        was_in_sync = self.in_step
        _, self._deltas = run_concurrently(
            self.stores.spark,
            lambda: self._store(transaction, change),
            lambda: transaction.replace(DELTAS, change.deltas()),
        )
        self._editions = (
            (transaction.edition(MAINTENANCE.name), self._editions[1])
            if was_in_sync
            else None
        )
        return self._deltas

    def follow(self, step: str) -> None:
        """Propagate the committed change to the vehicles table if it has a total column."""
        if _TOTAL_COLUMN in self.stores.operations.schema(VEHICLES.name).names:
            self.store_totals(step)

    def store_totals(
        self,
        step: str,
        also: Callable[[Transaction], object] = lambda transaction: None,
        serviced: DataFrame | None = None,
        run_id: str | None = None,
    ) -> Transaction:
        """Sync all stored totals in one operations store transaction, along with any writes made by `also`.

        Vehicles referenced by the `serviced` bills are marked as under maintenance in the same write.
        """
        operations = self.stores.operations
        new_editions = []

        def update_totals(transaction: Transaction) -> None:
            editions = self._current_editions()
            write_totals = (
                self._add_deltas if editions == self._editions else self._sum_all_bills
            )
            run_concurrently(
                self.stores.spark,
                lambda: write_totals(transaction, serviced),
                lambda: also(transaction),
            )
            new_editions.append((editions[0], transaction.edition(VEHICLES.name)))

        committed_txn = operations.commit(step, update_totals, run_id)
        self._deltas, self._editions = None, next(iter(new_editions), None)
        if self.in_step and operations.published(self._note(self._editions)) is None:
            operations.publish(self._note(self._editions), {}, operations.version())
        return committed_txn

    def recompute(self) -> None:
        """Force a full recompute of the stored totals, even if they are marked as in sync."""
        self._editions = None
        self.store_totals("recompute-totals", run_id=uuid.uuid4().hex)

    def _store(self, transaction: Transaction, change: BillChange) -> None:
        if change.before.isEmpty():
            self.bills.append(transaction, change.after)
        else:
            self.bills.merge(transaction, *change)

    def _add_deltas(self, transaction: Transaction, serviced: DataFrame | None) -> None:
        def apply_updates(vehicles: DataFrame) -> DataFrame:
            if self._deltas is not None:
                new_total = {
                    _TOTAL_COLUMN: F.col(_TOTAL_COLUMN) + F.col("source.delta")
                }
                vehicles = update_from(vehicles, self._deltas, "vehicle_id", new_total)
            return vehicles if serviced is None else mark_serviced(vehicles, serviced)

        if key_dfs := [
            df.select("vehicle_id") for df in (self._deltas, serviced) if df is not None
        ]:
            affected_keys = reduce(DataFrame.unionByName, key_dfs)
            self.vehicles.rewrite(
                transaction,
                lambda stored: semi_join_batch(affected_keys, stored, "vehicle_id"),
                apply_updates,
            )

    def _sum_all_bills(
        self, transaction: Transaction, serviced: DataFrame | None
    ) -> None:
        vehicles = self.vehicles.read()
        updated_vehicles = (
            vehicles if serviced is None else mark_serviced(vehicles, serviced)
        )
        self.vehicles.replace(
            transaction,
            with_maintenance_totals(updated_vehicles, self.bills.read()),
            estimate_size_bytes(vehicles),
        )

    def _current_editions(self) -> tuple[str, str]:
        return self.stores.support.edition(
            MAINTENANCE.name
        ), self.stores.operations.edition(VEHICLES.name)

    @staticmethod
    def _note(editions: tuple[str, str]) -> str:
        return "totals-in-step." + "-".join(editions)
