"""Tests that order-dependent change log jobs match the sequential reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.row_by_row import MaintenanceSimulator, group_by_transaction
from tests.support import (
    assert_job_matches_sql,
    assert_plans_scalable,
    sort_rows,
    plans_written,
    collect_sorted_rows,
    configure_small_slices,
    write_input_tables,
)
from waybill.functions.dates import DEFAULT_AS_OF
from waybill.operators.replay import ITERATIONS_PER_PHASE, ReplayOptions
from waybill.plans.workshop.bills import evaluate_maintenance_changes
from waybill.plans.workshop.changes import (
    JOURNAL,
    maintenance_change_audit,
    maintenance_change_merge,
    maintenance_transactions,
)
from waybill.plans.workshop.guards import (
    budget_cap_guard,
    limit_guard_mixed_changes,
    limit_guard_mixed_transactions,
    limit_guard_transactions,
)
from waybill.plans.workshop.limits import active_threshold, threshold_to_cents
from waybill.schema import (
    BUSINESS_LIMITS,
    MAINTENANCE,
    MAINTENANCE_CHANGES,
    OPS,
    VEHICLES,
)
from waybill.sources.inputs import read_tables
from waybill.sources.stores import Stores

pytestmark = pytest.mark.concurrent

DAY = "2025-09-01"

parametrize_datasets = pytest.mark.parametrize("folder", ["awkward", "sample"])


def write_contended_dataset(data_dir, seed: int, changes: int = 90) -> str:
    """Write a dataset with vehicle totals near the limit and bill costs near 0, so most outcomes are order-dependent.

    The change log is skewed toward one vehicle, one bill and one transaction.
    """
    rng = random.Random(seed)

    def sample_skewed_key(num_keys):
        return 0 if rng.random() < 0.33 else rng.randrange(num_keys)

    change_log = [
        (
            key,
            sample_skewed_key(changes // 2) if seed % 2 else key // 2,
            rng.choices(OPS, [5, 8, 1])[0],
            DAY,
        )
        + (
            sample_skewed_key(20),
            sample_skewed_key(5),
            DAY,
            rng.randint(0, 12),
            rng.randint(-12, 10),
            None,
        )
        for key in range(changes)
    ]
    return write_input_tables(
        data_dir,
        vehicles=[{"vehicle_id": key} for key in range(5)],
        maintenance=[
            (key, key % 5, DAY, rng.randint(5, 25), None) for key in range(20)
        ],
        business_limits=[("cap", 75, "Y")],
        maintenance_changes=change_log,
    )


def find_first_change_with_outcome(outcomes, changes, *target_outcomes):
    return next(
        (
            change["change_id"]
            for change in changes
            if outcomes[change["change_id"]] in target_outcomes
        ),
        None,
    )


@parametrize_datasets
def test_merge(spark, folders, folder):
    data_dir = folders[folder]
    simulator = MaintenanceSimulator(data_dir)
    stores = Stores.trial(spark, data_dir)
    outcomes = simulator.run(group_by_transaction(simulator.log, transactional=False))

    assert collect_sorted_rows(
        maintenance_change_merge(spark, data_dir, stores)
    ) == sort_rows(simulator.table())
    assert collect_sorted_rows(
        stores.support.read(JOURNAL), "change_id", "outcome"
    ) == sort_rows(outcomes.items())


@parametrize_datasets
def test_audit(spark, folders, folder):
    data_dir = folders[folder]
    simulator = MaintenanceSimulator(data_dir)
    stores = Stores.trial(spark, data_dir)
    before = {
        vehicle_id: simulator.total(vehicle_id) for vehicle_id in simulator.vehicles
    }
    simulator.run(group_by_transaction(simulator.log, transactional=False))
    after = {
        vehicle_id: simulator.total(vehicle_id) for vehicle_id in simulator.vehicles
    }

    expected = [
        (str(key), before[key], after[key], DEFAULT_AS_OF)
        for key in before
        if before[key] != after[key]
    ]
    assert collect_sorted_rows(
        maintenance_change_audit(spark, data_dir, stores)
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        stores.read(VEHICLES), "vehicle_id", "total_maintenance_cost"
    ) == sort_rows(after.items())


@parametrize_datasets
def test_transactions(spark, folders, folder):
    data_dir = folders[folder]
    simulator = MaintenanceSimulator(data_dir)
    stores = Stores.trial(spark, data_dir)
    transactions = group_by_transaction(simulator.log)
    outcomes = simulator.run(transactions)
    expected = []
    for changes in transactions:
        failed_id = find_first_change_with_outcome(outcomes, changes, "invalid")
        applied_counts = Counter(
            change["op"]
            for change in changes
            if outcomes[change["change_id"]] == "applied"
        )
        expected.append(
            (
                changes[0]["txn_id"],
                failed_id is None,
                failed_id,
                *(applied_counts[op] for op in OPS),
            )
        )

    assert collect_sorted_rows(
        maintenance_transactions(spark, data_dir, stores)
    ) == sort_rows(expected)
    assert collect_sorted_rows(stores.read(MAINTENANCE)) == sort_rows(simulator.table())


@parametrize_datasets
def test_limit_with_transactions(spark, folders, folder):
    data_dir = folders[folder]
    simulator = MaintenanceSimulator(data_dir, limited=True)
    stores = Stores.trial(spark, data_dir)
    transactions = group_by_transaction(
        [
            row
            for row in simulator.log
            if row["op"] == "insert" and simulator.is_valid(row)
        ]
    )
    outcomes = simulator.run(transactions)
    expected = []
    for changes in transactions:
        refused_id = find_first_change_with_outcome(outcomes, changes, "refused")
        expected.append(
            (changes[0]["txn_id"], len(changes), refused_id is None, refused_id)
        )

    assert collect_sorted_rows(
        limit_guard_transactions(spark, data_dir, stores)
    ) == sort_rows(expected)
    assert collect_sorted_rows(stores.read(MAINTENANCE)) == sort_rows(simulator.table())


@parametrize_datasets
def test_limit_with_mixed_changes(spark, folders, folder):
    data_dir = folders[folder]
    simulator = MaintenanceSimulator(data_dir, limited=True)
    outcomes = simulator.run(
        group_by_transaction(
            [row for row in simulator.log if row["op"] in OPS], transactional=False
        )
    )

    assert set(outcomes.values()) == {"applied", "invalid", "no_match", "refused"}
    assert collect_sorted_rows(
        limit_guard_mixed_changes(spark, data_dir), "change_id", "outcome"
    ) == sort_rows(outcomes.items())


@pytest.mark.parametrize("folder", ["awkward", "sample", "contested"])
def test_limit_with_mixed_transactions(spark, folders, tmp_path, folder):
    data_dir = folders.get(folder) or write_contended_dataset(
        tmp_path, seed=4, changes=200
    )
    simulator = MaintenanceSimulator(data_dir, limited=True)
    stores = Stores.trial(spark, data_dir)
    transactions = group_by_transaction(simulator.log)
    outcomes = simulator.run(transactions)
    expected = []
    for changes in transactions:
        failed_id = find_first_change_with_outcome(
            outcomes, changes, "invalid", "refused"
        )
        expected.append(
            (
                changes[0]["txn_id"],
                failed_id is None,
                failed_id,
                simulator.found_over_limit.get(failed_id),
            )
        )

    assert collect_sorted_rows(
        limit_guard_mixed_transactions(spark, data_dir, stores)
    ) == sort_rows(expected)
    assert collect_sorted_rows(stores.read(MAINTENANCE)) == sort_rows(simulator.table())


@pytest.mark.parametrize("transactional", [False, True])
def test_replays_only_contended_changes_with_one_group_per_independent_bill(
    spark, transactional
):
    replayed_dfs = []

    class ReplayOptionsSpy(ReplayOptions):
        def _look_outside(self, df, *args):
            replayed_dfs.append(df)
            return super()._look_outside(df, *args)

    # Each of the 3,000 bills gets ten decrements. The first 2,000 can accept only three; the rest accept all ten.
    id_col = F.col("id")
    changes = spark.range(30_000).select(
        id_col.alias("change_id"),
        id_col.alias("txn_id"),
        (id_col % 3_000).alias("item"),
    )
    constants = {
        "op": "update",
        "valid": True,
        "amount": -1,
        "least": 0,
        "most": 99,
        "gone": False,
    }
    changes = changes.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    changes = changes.withColumn("turn", F.col("txn_id"))
    outcomes_df = ReplayOptionsSpy(True, False, transactional).settle(
        changes.withColumn("value", F.when(F.col("item") < 2_000, 3).otherwise(50))
    )

    assert collect_sorted_rows(outcomes_df.groupBy("outcome").count()) == [
        ("applied", 16_000),
        ("invalid", 14_000),
    ]
    (replayed_df,) = replayed_dfs
    assert (
        collect_sorted_rows(replayed_df.groupBy("lane").count(), "count")
        == [(7,)] * 2_000
    )


@pytest.mark.parametrize(
    ("limited", "transactional", "seed"),
    [(False, False, 0), (True, False, 0), (False, True, 1), (True, True, 2)],
)
def test_replay_groups_too_large_for_one_task(
    spark, tmp_path, limited, transactional, seed
):
    configure_small_slices(spark)
    data_dir = write_contended_dataset(tmp_path, seed)
    simulator = MaintenanceSimulator(data_dir, limited)
    expected = simulator.run(group_by_transaction(simulator.log, transactional))

    limits_df, *tables = read_tables(
        spark, data_dir, BUSINESS_LIMITS, MAINTENANCE_CHANGES, MAINTENANCE, VEHICLES
    )
    limit_cents = threshold_to_cents(active_threshold(limits_df)) if limited else None
    outcomes_df = evaluate_maintenance_changes(
        *tables, transactional=transactional, ceiling=limit_cents
    )
    assert collect_sorted_rows(outcomes_df, "change_id", "outcome") == sort_rows(
        expected.items()
    )


def test_budget_cap_with_skewed_vehicle_split_across_tasks(spark, tmp_path):
    configure_small_slices(spark)
    assert_job_matches_sql(
        spark, budget_cap_guard, write_contended_dataset(tmp_path, seed=3, changes=300)
    )


def test_long_chain_of_dependent_transactions(spark, tmp_path):
    # Transaction n pushes vehicle n + 1 over the limit, and is refused if vehicle n already exceeds it.
    num_txns = 300
    change_log = [
        (2 * n + i, n, "insert", DAY, None, n + i, DAY, 11, None, None)
        for n in range(num_txns)
        for i in (0, 1)
    ]
    data_dir = write_input_tables(
        tmp_path,
        vehicles=[{"vehicle_id": key} for key in range(num_txns + 1)],
        business_limits=[("cap", 10, "Y")],
        maintenance_changes=change_log,
    )
    with plans_written(spark) as plans:
        committed = collect_sorted_rows(
            limit_guard_transactions(spark, data_dir), "txn_id", "committed"
        )
    assert committed == [(n, n % 2 == 0) for n in range(num_txns)]
    assert sum("collect_list" in plan for plan in plans) == ITERATIONS_PER_PHASE + 1
    assert_plans_scalable(plans)
