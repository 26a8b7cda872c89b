"""Tests for shipment fragmentation, write routing, remote reads, replica comparison and sharding."""

import random

import pytest

from tests.support import get_formatted_plan, collect_sorted_rows, write_input_tables
from waybill.plans.distribution.bookings import booking_linked_insert
from waybill.plans.distribution.fragments import (
    FRAGMENT_TABLES,
    read_fragment,
    union_fragments,
    remote_fragment_preview,
    remote_shipments_by_status,
    shipment_fragmentation,
    write_fragment,
)
from waybill.plans.distribution.replicas import compare_replicas
from waybill.plans.distribution.routing import (
    fragment_migration,
    fragment_write_routing,
)
from waybill.plans.distribution.shards import fleet_sharding
from waybill.plans.quality.checks import check_foreign_key
from waybill.schema import PAYMENTS, SHIPMENTS
from waybill.sources.inputs import read_table
from waybill.sources.stores import Stores, open_store

pytestmark = pytest.mark.concurrent

DAY = "2025-09-01"
BASE_TABLES = {
    "vehicles": [{"vehicle_id": 1}],
    "drivers": [{"driver_id": 1}],
    "routes": [{"route_id": 1}],
    "shipments": [
        (key, 1, 1, 1, DAY, DAY, "Lost" if key == 5 else "Pending")
        for key in range(1, 7)
    ],
    "payments": [(1, 4, 10, "Cash", DAY)],
}


def change(change_id, op, shipment_id=None, status=None):
    return change_id, "operations", op, DAY, shipment_id, 1, 1, 1, status, (10, "Cash")


def make_shipments_df(spark, input_dir, *ids_and_statuses):
    rows = [{"shipment_id": key, "status": status} for key, status in ids_and_statuses]
    return read_table(spark, write_input_tables(input_dir, shipments=rows), SHIPMENTS)


def test_routing_inserts_payments_and_records_rejection_reasons(spark, tmp_path):
    changes = [
        change(1, "insert", status="Canceled"),
        change(2, "insert", status="Lost"),
        change(3, "update", 1, "Lost"),
    ]
    changes += [change(4, "update", 7, "Pending"), change(5, "delete", 4)]
    input_dir = write_input_tables(tmp_path, **BASE_TABLES, shipment_changes=changes)
    stores = Stores.trial(spark, input_dir)
    fragment_write_routing(spark, input_dir, stores)
    assert collect_sorted_rows(stores.read(PAYMENTS), "payment_id", "shipment_id") == [
        (1, 4),
        (2, 7),
    ]
    assert collect_sorted_rows(
        stores.operations.read("booking_quarantine"), "change_id", "reason"
    ) == [(2, "domain:status")]
    rejected_updates = collect_sorted_rows(
        stores.operations.read("status_update_quarantine"), "change_id", "reason"
    )
    assert rejected_updates == [(3, "domain:status"), (4, "not_found")]
    assert collect_sorted_rows(
        stores.operations.read("shipment_delete_journal"), "shipment_id", "outcome"
    ) == [(4, "restricted")]


@pytest.mark.parametrize("job", [remote_fragment_preview, remote_shipments_by_status])
def test_remote_reports_read_support_store_and_fail_if_fragment_is_missing(
    spark, awkward_dir, job
):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_formatted_plan(job(spark, awkward_dir))
    scans = [
        line for line in plan.splitlines() if "Location" in line and "shipment" in line
    ]
    assert scans and all(
        "/support-" in line and "/shipment_b/" in line for line in scans
    )
    with pytest.raises(LookupError, match="shipment_b"):
        job(spark, awkward_dir, Stores.trial(spark, awkward_dir))


@pytest.mark.parametrize("status", ["Pending", None])
def test_write_fragment_rejects_rows_of_other_fragments(spark, tmp_path, status):
    store = Stores.empty(spark).support
    shipments_df = make_shipments_df(spark, tmp_path, (1, "Delivered"), (2, status))
    with pytest.raises(Exception, match="Shipment 2 does not belong in fragment B"):
        store.commit(
            "step", lambda transaction: write_fragment(transaction, "B", shipments_df)
        )
    assert not store.has(FRAGMENT_TABLES["B"])


def test_union_fragments_preserves_duplicate_ids_and_original_values(spark, tmp_path):
    stores = Stores.empty(spark)
    local_df = make_shipments_df(
        spark, tmp_path / "a", (1, "Pending"), (2, "written by hand")
    )
    remote_df = make_shipments_df(spark, tmp_path / "b", (1, "Delivered"))
    stores.operations.refresh(
        lambda transaction: transaction.replace(FRAGMENT_TABLES["A"], local_df)
    )
    stores.support.refresh(
        lambda transaction: transaction.replace(FRAGMENT_TABLES["B"], remote_df)
    )
    union_rows = collect_sorted_rows(
        union_fragments(stores), "fragment", "shipment_id", "status"
    )
    assert union_rows == [
        ("A", 1, "Pending"),
        ("A", 2, "written by hand"),
        ("B", 1, "Delivered"),
    ]


def test_compare_replicas_finds_differences_despite_matching_checksums(spark, tmp_path):
    stores = Stores.empty(spark)
    operations_df = make_shipments_df(
        spark, tmp_path / "ours", (1, "Pending"), (2, None), (3, None), (4, "Pending")
    )
    support_df = make_shipments_df(
        spark,
        tmp_path / "theirs",
        (98, "Pending"),
        (2, None),
        (3, "Delivered"),
        (4, "Pending"),
    )
    stores.operations.refresh(
        lambda transaction: transaction.replace(SHIPMENTS.name, operations_df)
    )
    stores.support.refresh(
        lambda transaction: transaction.replace(SHIPMENTS.name, support_df)
    )
    assert collect_sorted_rows(compare_replicas(stores.operations, stores.support)) == [
        (1, "only_operations", "Pending", None),
        (3, "status", None, "Delivered"),
        (98, "only_support", None, "Pending"),
    ]


def test_sharding_stores_each_row_once_and_preserves_referential_integrity(
    spark, awkward_dir, tmp_path
):
    shards = [str(tmp_path / name) for name in "xyz"]
    for _ in range(2):
        assert fleet_sharding(spark, awkward_dir, shards).count() == 18
    assert collect_sorted_rows(spark.table("sharded_payments")) == collect_sorted_rows(
        read_table(spark, awkward_dir, PAYMENTS)
    )

    def find_orphans(store):
        return collect_sorted_rows(
            check_foreign_key(spark, lambda table: store.read(table.name))
        )

    shard_orphans = [
        row for shard in shards for row in find_orphans(open_store(spark, shard))
    ]
    assert sorted(shard_orphans) == collect_sorted_rows(
        check_foreign_key(spark, awkward_dir)
    )
