"""Test that parallel evaluation of vehicle transactions matches a row-by-row reference implementation."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.row_by_row import VehicleBillSimulator, group_by_transaction
from tests.support import (
    assert_plans_scalable,
    sort_rows,
    plans_written,
    read_rows,
    collect_sorted_rows,
    configure_small_slices,
    write_input_tables,
)
from waybill.operators.folds import block_folder
from waybill.plans.register.transactions import (
    JOURNAL,
    QUARANTINE,
    evaluate_vehicle_changes,
    vehicle_transactions,
)
from waybill.schema import MAINTENANCE, OPS, SHIPMENTS, VEHICLE_CHANGES, VEHICLES
from waybill.session import BLOCK_ROWS
from waybill.sources.inputs import read_tables
from waybill.sources.stores import Stores

pytestmark = pytest.mark.concurrent


def change(txn_id, op, vehicle_id, plate=None, capacity=1):
    return txn_id, op, "2025-09-01", vehicle_id, "Van", plate, "Van", "Active", capacity


def assert_matches_row_by_row(spark, data_dir):
    simulator = VehicleBillSimulator(
        *(
            read_rows(data_dir, name)
            for name in ("vehicles", "shipments", "maintenance")
        )
    )
    expected = simulator.run(
        group_by_transaction(read_rows(data_dir, "vehicle_changes"))
    )
    expected_vehicles = [
        map(row.get, VEHICLES.columns) for row in simulator.vehicles.values()
    ]
    stores = Stores.trial(spark, data_dir)

    assert collect_sorted_rows(
        vehicle_transactions(spark, data_dir, stores)
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        stores.operations.read(JOURNAL), "change_id", "outcome"
    ) == sort_rows(simulator.outcomes.items())
    assert collect_sorted_rows(stores.read(VEHICLES)) == sort_rows(expected_vehicles)
    assert collect_sorted_rows(stores.read(MAINTENANCE)) == sort_rows(
        bill.values() for bill in simulator.bills
    )
    rolled_back_df = (
        stores.operations.read(QUARANTINE)
        .filter(F.isnotnull("reason"))
        .select("txn_id")
        .distinct()
    )
    assert collect_sorted_rows(rolled_back_df) == sorted(
        (txn_id,) for txn_id, committed, *_ in expected if not committed
    )


@pytest.mark.parametrize("folder", ["awkward", "sample"])
def test_outcomes_match_row_by_row_reference(spark, folders, folder):
    assert_matches_row_by_row(spark, folders[folder])


@pytest.mark.parametrize("seed", range(2))
def test_plate_conflicts_with_skewed_vehicle_plate_and_transaction_keys(
    spark, tmp_path, seed
):
    configure_small_slices(spark)
    rng = random.Random(seed)

    def sample_skewed_key(num_keys):
        return 0 if rng.random() < 0.33 else rng.randrange(num_keys)

    change_log = [
        (
            key,
            *change(
                sample_skewed_key(60) if seed else key // 2,
                rng.choice(OPS),
                sample_skewed_key(12),
                f"P{sample_skewed_key(16)}",
            ),
        )
        for key in range(100)
    ]
    existing_vehicles = [
        (key, "Van", f"P{key // 2 + 1}", "Van", "Active", 1) for key in range(6)
    ]
    shipments = [
        {"shipment_id": 1, "vehicle_id": 3},
        {"shipment_id": 2, "vehicle_id": 9},
    ]
    assert_matches_row_by_row(
        spark,
        write_input_tables(
            tmp_path,
            vehicles=existing_vehicles,
            shipments=shipments,
            vehicle_changes=change_log,
        ),
    )


@pytest.mark.parametrize("stretches", [1, 8])
def test_cascading_failures_converge_in_few_iterations(spark, tmp_path, stretches):
    spark.conf.set(BLOCK_ROWS, str(4_000 // stretches + 1))
    # Each vehicle claims the previous vehicle's plate, but the first never releases its own.
    # Unrelated transactions with plate conflicts are interleaved with this chain.
    rng, change_log = random.Random(0), []
    for key in range(1, 1_000):
        change_log += [
            change(2 * key, "update", key, f"P{key - 1}"),
            change(2 * key, "update", -1),
        ]
        change_log += [
            change(2 * key + 1, rng.choice(OPS), -rng.randint(2, 6), rng.choice("QRST"))
            for _ in range(2)
        ]
    existing_vehicles = [
        (key, "Van", f"P{key}", "Van", "Active", 1) for key in range(1_000)
    ]
    data_dir = write_input_tables(
        tmp_path,
        vehicles=existing_vehicles,
        vehicle_changes=[(key, *row) for key, row in enumerate(change_log)],
    )
    with plans_written(spark) as plans:
        assert_matches_row_by_row(spark, data_dir)
    assert len(plans) < 60
    assert_plans_scalable(plans)


def test_only_block_with_long_dependency_chain_is_folded_sequentially(spark, tmp_path):
    spark.conf.set(BLOCK_ROWS, "100")
    # The first vehicle never releases its plate, so each update fails in turn. The inserts have no dependencies.
    change_log = [change(key, "update", key, f"P{key - 1}") for key in range(1, 40)]
    change_log += [change(key, "insert", key, f"P{key}") for key in range(40, 1_000)]
    existing_vehicles = [
        (key, "Van", f"P{key}", "Van", "Active", 1) for key in range(40)
    ]
    data_dir = write_input_tables(
        tmp_path,
        vehicles=existing_vehicles,
        vehicle_changes=[(key, *row) for key, row in enumerate(change_log)],
    )
    folded_row_counts = []

    def block_folder_spy(*args, **kwargs):
        def fold(changes_df):
            if changes_df.sparkSession is spark:
                folded_row_counts.append(changes_df.count())
            return block_folder(*args, **kwargs)(changes_df)

        return fold

    with mock.patch(
        "waybill.plans.register.transactions.block_folder", block_folder_spy
    ):
        assert_matches_row_by_row(spark, data_dir)
    assert sum(folded_row_counts) == 100


def test_constraint_violations_and_plate_reuse(spark, tmp_path):
    cases = [
        (change(1, "insert", 3, "C"), "applied", None),
        (change(1, "update", 3, "D"), "applied", None),
        (change(2, "insert", 3, "E"), "invalid", "primary_key:vehicle_id"),
        (change(3, "insert", 4, "A"), "invalid", "unique:plate_no"),
        (change(4, "delete", 1), "invalid", "restricted"),
        (change(5, "delete", 2), "rolled_back", "range:capacity"),
        (change(5, "insert", 6, "Y"), "rolled_back", "range:capacity"),
        (change(5, "update", 3, "F", capacity=0), "invalid", "range:capacity"),
        (change(6, "insert", 7, "B"), "invalid", "unique:plate_no"),
        (change(7, "delete", 2), "applied", None),
        (change(8, "update", 2, "X"), "no_match", None),
        # These plates are available after an unmatched update, a rolled-back insert, a delete and a plate change.
        (change(9, "insert", 10, "X"), "applied", None),
        (change(10, "insert", 11, "Y"), "applied", None),
        (change(11, "insert", 12, "B"), "applied", None),
        (change(12, "insert", 2, "C"), "applied", None),
    ]
    data_dir = write_input_tables(
        tmp_path,
        vehicles=[
            (1, "Van", "A", "Van", "Active", 1),
            (2, "Van", "B", "Van", "Active", 1),
        ],
        shipments=[{"shipment_id": 1, "vehicle_id": 1}],
        vehicle_changes=[(key, *row) for key, (row, _, _) in enumerate(cases)],
    )
    evaluated_df = evaluate_vehicle_changes(
        *read_tables(spark, data_dir, VEHICLE_CHANGES, VEHICLES, SHIPMENTS)
    )
    assert collect_sorted_rows(evaluated_df, "change_id", "outcome", "reason") == [
        (key, *case[1:]) for key, case in enumerate(cases)
    ]
