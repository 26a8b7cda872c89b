"""Test that rebalancing matches a fresh sharding and that placement scans each table only once."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    plans_written,
    collect_sorted_rows,
    inject_crash_at_commit,
    write_input_tables,
)
from waybill.operators.checksums import ReconciliationError, ChecksumObserver
from waybill.plans.distribution.placement import two_store_placement
from waybill.plans.distribution.shards import fleet_sharding, shard_rebalance
from waybill.schema import CORE_TABLES, PAYMENTS, SHIPMENTS
from waybill.session import materialize, scratch_scope
from waybill.sources.inputs import read_table
from waybill.sources.stores import Stores, open_store

pytestmark = pytest.mark.concurrent


def open_test_shards(spark, tmp_path, names):
    return [open_store(spark, str(tmp_path / name)) for name in names]


def snapshot_shards(shards):
    return [
        [collect_sorted_rows(shard.read(table.name)) for table in CORE_TABLES]
        for shard in shards
    ]


@pytest.mark.parametrize(
    ("old", "new", "stop"),
    [
        ("ab", "abc", "send-off"),
        ("abc", "ba", "receive"),
        ("a", "bc", None),
        ("ab", "ab", "delivered"),
    ],
)
def test_resumed_rebalance_matches_fresh_sharding(
    spark, awkward_dir, tmp_path, old, new, stop
):
    def run_rebalance(inject_crash: bool):
        shards = dict(zip(old + new, open_test_shards(spark, tmp_path, old + new)))
        if inject_crash:
            inject_crash_at_commit(Stores(shards["b"], shards["b"]), stop)
        return shard_rebalance(
            spark,
            "",
            *([shards[name] for name in names] for names in (old, new)),
            "move",
        )

    fleet_sharding(spark, awkward_dir, open_test_shards(spark, tmp_path, old))
    if stop:
        with pytest.raises(SimulatedCrash):
            run_rebalance(inject_crash=True)
        stored_rows = [
            row
            for shard in open_test_shards(spark, tmp_path, old)
            for row in collect_sorted_rows(shard.read(SHIPMENTS.name))
        ]
        assert len(stored_rows) == len(set(stored_rows))
    run_rebalance(inject_crash=False)

    assert collect_sorted_rows(spark.table("sharded_payments")) == collect_sorted_rows(
        read_table(spark, awkward_dir, PAYMENTS)
    )
    assert all(
        shard.read(SHIPMENTS.name).isEmpty()
        for shard in open_test_shards(spark, tmp_path, set(old) - set(new))
    )
    fresh_shards = open_test_shards(spark, tmp_path / "fresh", new)
    fleet_sharding(spark, awkward_dir, fresh_shards)
    assert snapshot_shards(open_test_shards(spark, tmp_path, new)) == snapshot_shards(
        fresh_shards
    )


def test_rebalance_fails_reconciliation_when_shard_loses_rows(
    spark, awkward_dir, tmp_path
):
    shards = open_test_shards(spark, tmp_path, "ab")
    fleet_sharding(spark, awkward_dir, shards[:1])
    shard_rebalance(spark, "", shards[:1], shards, "move")
    shards[1].refresh(lambda transaction: transaction.clear(SHIPMENTS.name))
    with pytest.raises(ReconciliationError, match="shipments"):
        shard_rebalance(spark, "", shards[:1], shards, "move")


def test_rebalance_handles_null_keys_duplicate_ids_and_empty_tables(spark, tmp_path):
    shipments = [
        (shipment_id, vehicle_id, *[None] * 5)
        for shipment_id, vehicle_id in [
            (100, 2),
            (100, 2),
            (None, 2),
            (-5, None),
            (None, 4),
        ]
    ]
    summary_df = shard_rebalance(
        spark, write_input_tables(tmp_path / "input", shipments=shipments)
    )
    assert collect_sorted_rows(summary_df) == [
        ("shipments", 0, 0, 1, -5),
        ("shipments", 0, 1, 1, 0),
        ("shipments", 0, 2, 3, 6),
    ]


def test_placement_scans_each_input_once_and_reconciles_stored_data(spark, awkward_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    stores = Stores.empty(spark)
    with plans_written(spark) as plans:
        two_store_placement(spark, awkward_dir, stores)
    for table in CORE_TABLES:
        (plan,) = (
            plan for plan in plans if f"{awkward_dir}/{table.name}.parquet" in plan
        )
        assert "CollectMetrics" in plan
    stores.support.refresh(lambda transaction: transaction.clear(PAYMENTS.name))
    with pytest.raises(ReconciliationError, match="payments"):
        two_store_placement(spark, awkward_dir, stores)


def test_checksum_observer_does_not_rescan_written_rows(spark):
    with scratch_scope(spark):
        observer = ChecksumObserver(materialize(spark.range(-3, 100)), "id")
        materialize(observer.watched())
    assert observer.figures() == (103, sum(range(97)) + 3 - 6)


@pytest.mark.parametrize("is_written", [True, False])
def test_checksum_observer_reports_metrics_per_predicate(spark, is_written):
    observer = ChecksumObserver(
        spark.range(-3, 5), "id", [F.col("id") < 0, F.col("id") >= 0, F.col("id") > 9]
    )
    if is_written:
        materialize(observer.watched())
    assert [observer.figures(index) for index in range(3)] == [(3, -6), (5, 10), (0, 0)]
