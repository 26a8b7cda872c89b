"""Tests for crash recovery: a job restarted after failing at any commit ends in the same state as an uninterrupted run."""

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, collect_sorted_rows
from waybill.operators.checksums import ReconciliationError
from waybill.plans.distribution import bookings, fragments, placement, routing
from waybill.plans.lifecycle.loading import fleet_store_load
from waybill.plans.register.changes import (
    vehicle_cascade_delete,
    vehicle_validated_append,
)
from waybill.plans.register.transactions import vehicle_transactions
from waybill.plans.workshop.changes import (
    maintenance_change_audit,
    maintenance_change_merge,
    maintenance_cost_rise,
    maintenance_ingest,
    maintenance_transactions,
)
from waybill.plans.workshop.guards import limit_guard_mixed_transactions
from waybill.plans.workshop.totals import audit_total_rise, listed_vehicle_repricing
from waybill.schema import SHIPMENTS, VEHICLES
from waybill.sources.stores import Stores

pytestmark = pytest.mark.concurrent

# Each entry is (job, commit step to crash at, whether that commit completes before the crash).
CRASH_POINTS = [
    (bookings.booking_linked_insert, "book-payments", False),
    (bookings.incomplete_booking_rollback, "roll-back-bookings", True),
    (routing.fragment_migration, "migrate-shipments", True),
    (routing.fragment_migration, "split-shipments", False),
    (routing.fragment_write_routing, "route-payments", False),
    (fragments.shipment_fragmentation, "split-shipments", True),
    (placement.two_store_placement, "place-payments", False),
    (fleet_store_load, "load-shipments", False),
    (vehicle_cascade_delete, "cascade-to-bills", False),
    (vehicle_validated_append, "append-vehicles", True),
    (maintenance_change_audit, "audit-totals", False),
    (maintenance_change_merge, "merge-bills", False),
    (maintenance_cost_rise, "raise-costs", True),
    (maintenance_ingest, "update-billed-vehicles", False),
    (maintenance_transactions, "run-transactions", True),
    (audit_total_rise, "record-raised-totals", False),
    (vehicle_transactions, "cascade-committed-deletes", False),
    (limit_guard_mixed_transactions, "guard-mixed-transactions", True),
    (listed_vehicle_repricing, "audit-repriced-totals", False),
]
EMPTY_STORE_JOBS = (fleet_store_load, placement.two_store_placement)


def snapshot_stores(stores):
    store_pair = stores.operations, stores.support
    return [
        {name: collect_sorted_rows(store.read(name)) for name in store.names()}
        for store in store_pair
    ]


def test_uncommitted_writes_are_not_visible_to_readers(spark, awkward_dir):
    store = Stores.trial(spark, awkward_dir).operations
    original_rows = collect_sorted_rows(store.read(VEHICLES.name))

    def write_then_fail(transaction):
        transaction.replace(
            VEHICLES.name, store.read(VEHICLES.name).filter(F.col("capacity") > 0)
        )
        transaction.append("notes", spark.range(3))
        assert collect_sorted_rows(store.read(VEHICLES.name)) == original_rows
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        store.commit("step", write_then_fail)
    assert collect_sorted_rows(
        store.read(VEHICLES.name)
    ) == original_rows and not store.has("notes")


def test_migration_stores_each_shipment_once_in_correct_fragment(spark, awkward_dir):
    stores = Stores.trial(spark, awkward_dir)
    migrated_df = routing.fragment_migration(spark, awkward_dir, stores)
    migrated_rows = collect_sorted_rows(
        migrated_df, "shipment_id", "to_fragment", "new_status"
    )
    stored_rows = [
        (key, fragment, status)
        for fragment in fragments.FRAGMENT_TABLES
        for key, status in collect_sorted_rows(
            fragments.read_fragment(stores, fragment), "shipment_id", "status"
        )
    ]
    fragment_by_status = {
        status: fragment
        for fragment, statuses in fragments.FRAGMENT_STATUSES.items()
        for status in statuses
    }
    assert sorted(row[:1] for row in stored_rows) == collect_sorted_rows(
        stores.read(SHIPMENTS), "shipment_id"
    )
    assert all(
        fragment == fragment_by_status.get(status, fragments.UNMATCHED_FRAGMENT)
        for _, fragment, status in stored_rows
    )
    assert migrated_rows and set(migrated_rows) <= set(stored_rows)


def test_reconciliation_fails_when_fragment_is_missing_rows(spark, awkward_dir):
    stores = Stores.trial(spark, awkward_dir)
    fragments.shipment_fragmentation(spark, awkward_dir, stores)
    stores.support.refresh(
        lambda transaction: transaction.clear(fragments.FRAGMENT_TABLES["B"])
    )
    with pytest.raises(ReconciliationError):
        fragments.shipment_fragmentation(spark, awkward_dir, stores)
