"""Tests that replaying all three change logs satisfies every constraint and applies every side effect."""

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.row_by_row import (
    VehicleBillSimulator,
    MaintenanceSimulator,
    group_by_transaction,
)
from tests.support import (
    SimulatedCrash,
    sort_rows,
    read_rows,
    collect_sorted_rows,
    inject_crash_at_commit,
    write_input_tables,
)
from waybill.operators.constraints import validate
from waybill.plans.lifecycle.catching_up import full_change_replay
from waybill.plans.lifecycle.loading import fleet_store_load
from waybill.plans.register.transactions import JOURNAL
from waybill.schema import (
    CORE_TABLES,
    MAINTENANCE,
    SHIPMENT_STATUSES,
    SHIPMENTS,
    VEHICLE_AUDIT,
    VEHICLES,
)
from waybill.sources.stores import Stores


@pytest.fixture(scope="module", params=["awkward", "sample"])
def data_dir(request, folders, tmp_path_factory):
    if request.param == "sample":
        return folders["sample"]
    return write_input_tables(
        tmp_path_factory.mktemp("input"), **generate_edge_case_tables(seed=4, size=4)
    )


@pytest.fixture(scope="module")
def replayed(spark, data_dir, tmp_path_factory):
    """Return the initial tables, final stores and summary of a replay that crashed and resumed at each commit."""
    root = tmp_path_factory.mktemp("stores")

    def open_stores():
        return Stores.at(spark, root / "operations", root / "support", "catch-up")

    fleet_store_load(spark, data_dir, open_stores())
    initial_tables = {
        table.name: [row.asDict() for row in open_stores().read(table).collect()]
        for table in CORE_TABLES
    }
    for step in ("replay-bills", "replay-operations", "replay-payments"):
        with pytest.raises(SimulatedCrash):
            full_change_replay(
                spark, data_dir, inject_crash_at_commit(open_stores(), step)
            )
    return (
        initial_tables,
        open_stores(),
        full_change_replay(spark, data_dir, open_stores()).collect(),
    )


def test_replayed_tables_satisfy_all_constraints(replayed):
    _, stores, summary = replayed
    for table in CORE_TABLES:
        df = stores.read(table)
        assert (
            validate(df, table, stores.read)
            .filter(F.col("reason").isNotNull())
            .collect()
            == []
        )
        assert (table.name, df.select(table.id).distinct().count()) in [
            row[:2] for row in summary
        ]


def test_vehicles_and_bills_match_row_by_row_simulation(replayed, data_dir, tmp_path):
    initial_tables, stores, _ = replayed
    vehicle_sim = VehicleBillSimulator(
        initial_tables["vehicles"],
        initial_tables["shipments"],
        initial_tables["maintenance"],
    )
    vehicle_sim.run(group_by_transaction(read_rows(data_dir, "vehicle_changes")))
    vehicles = vehicle_sim.vehicles
    bills = vehicle_sim.bills
    assert collect_sorted_rows(
        stores.operations.read(JOURNAL), "change_id", "outcome"
    ) == sort_rows(vehicle_sim.outcomes.items())

    inputs = {
        name: read_rows(data_dir, name)
        for name in ("maintenance_changes", "business_limits")
    }
    maintenance_sim = MaintenanceSimulator(
        write_input_tables(
            tmp_path, vehicles=vehicles.values(), maintenance=bills, **inputs
        ),
        limited=True,
    )
    maintenance_sim.highest_id = max(
        bill["maintenance_id"] for bill in initial_tables["maintenance"]
    )
    totals_before = {key: maintenance_sim.total(key) for key in vehicles}
    maintenance_sim.run(group_by_transaction(maintenance_sim.log))
    for bill in maintenance_sim.added:
        vehicles[bill["vehicle_id"]] = vehicles[bill["vehicle_id"]] | {
            "status": "Under Maintenance"
        }
    totals_after = {key: maintenance_sim.total(key) for key in vehicles}

    assert collect_sorted_rows(stores.read(MAINTENANCE)) == sort_rows(
        maintenance_sim.table()
    )
    expected_vehicles = [
        (*map(row.get, VEHICLES.columns), totals_after[key])
        for key, row in vehicles.items()
    ]
    assert collect_sorted_rows(stores.read(VEHICLES)) == sort_rows(expected_vehicles)
    audit_rows = collect_sorted_rows(
        stores.read(VEHICLE_AUDIT),
        F.col("key_col").cast("long"),
        "bef_total",
        "aft_total",
    )
    assert audit_rows == sorted(
        (key, totals_before[key], totals_after[key])
        for key in vehicles
        if totals_before[key] != totals_after[key]
    )


def test_replay_updates_existing_shipments_and_deletes_only_unpaid_ones(
    replayed, data_dir
):
    initial_tables, stores, _ = replayed
    statuses = {
        row["shipment_id"]: row["status"] for row in initial_tables["shipments"]
    }
    paid_ids = {row["shipment_id"] for row in initial_tables["payments"]}
    max_initial_id = max(statuses)
    for change in sorted(
        read_rows(data_dir, "shipment_changes"), key=lambda row: row["change_id"]
    ):
        key = change["shipment_id"]
        if (
            key in statuses
            and change["op"] == "update"
            and change["status"] in SHIPMENT_STATUSES
        ):
            statuses[key] = change["status"]
        elif (
            key in statuses
            and change["op"] in ("insert", "delete")
            and key not in paid_ids
        ):
            del statuses[key]

    stored_rows = collect_sorted_rows(stores.read(SHIPMENTS), "shipment_id", "status")
    assert [row for row in stored_rows if row[0] <= max_initial_id] == sorted(
        statuses.items()
    )
    assert (
        sum(key > max_initial_id for key, _ in stored_rows)
        == stores.operations.read("bookings").count()
        > 0
    )


def test_each_changed_table_is_rewritten_once(replayed):
    _, stores, _ = replayed
    rewritten_tables = [
        folder.removeprefix(store.root).split("/")[1]
        for store in (stores.operations, stores.support)
        for folder in store.superseded_folders()
    ]
    assert sorted(rewritten_tables) == ["maintenance", "shipments", "vehicles"]
