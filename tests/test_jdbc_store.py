"""Tests for the JDBC store, using Spark's bundled Derby engine running in memory in the test JVM."""

import json
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import get_formatted_plan, read_rows, collect_sorted_rows
from waybill.cli import main
from waybill.plans.distribution.bookings import booking_linked_insert
from waybill.plans.distribution.placement import two_store_placement
from waybill.plans.distribution.routing import fragment_write_routing
from waybill.plans.distribution.updates import (
    remote_overdue_shipments,
    remote_status_update,
)
from waybill.plans.register.changes import vehicle_cascade_delete
from waybill.plans.reports.servicing import maintenance_count_by_plate
from waybill.plans.workshop.totals import audit_total_rise
from waybill.sources.jdbc_store import JdbcStore
from waybill.sources.store import ConcurrentWriteError
from waybill.sources.stores import Stores

# Derby cannot compare the CLOBs that Spark creates for strings by default, and limits decimal precision to 31.
DERBY_TYPES = {"string": "VARCHAR(2000)", "decimal(38,2)": "DECIMAL(31,2)"}


def create_derby_store(spark) -> JdbcStore:
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcStore(spark, url, "first", connections=2, column_types=DERBY_TYPES)


@pytest.fixture(scope="module")
def both(spark, awkward_dir):
    """Return a pair of JDBC stores and a pair of Parquet stores loaded with the same tables."""
    store_pairs = Stores(
        create_derby_store(spark), create_derby_store(spark)
    ), Stores.empty(spark)
    for stores in store_pairs:
        two_store_placement(spark, awkward_dir, stores)
    return store_pairs


@pytest.mark.parametrize(
    "job",
    [
        maintenance_count_by_plate,
        remote_overdue_shipments,
        remote_status_update,
        booking_linked_insert,
        fragment_write_routing,
        vehicle_cascade_delete,
        audit_total_rise,
    ],
)
def test_job_results_match_between_jdbc_and_parquet(spark, awkward_dir, both, job):
    jdbc_stores, parquet_stores = both
    assert collect_sorted_rows(
        job(spark, awkward_dir, jdbc_stores)
    ) == collect_sorted_rows(job(spark, awkward_dir, parquet_stores))
    for jdbc_store, parquet_store in (
        (jdbc_stores.operations, parquet_stores.operations),
        (jdbc_stores.support, parquet_stores.support),
    ):
        for name in parquet_store.names():
            assert collect_sorted_rows(jdbc_store.read(name)) == collect_sorted_rows(
                parquet_store.read(name)
            ), name


def test_scans_are_partitioned_and_filters_are_pushed_down(spark, awkward_dir, both):
    plan = get_formatted_plan(remote_overdue_shipments(spark, awkward_dir, both[0]))
    assert "numPartitions=2" in plan and "*IsNull(end_date)" in plan


def test_query_runs_in_database_and_returns_requested_schema(spark, both):
    jdbc_stores, parquet_stores = both
    schema = StructType().add("type", "string").add("routes", "long")
    sql = 'SELECT MAX("type") AS a, COUNT(*) AS b FROM "routes" WHERE "distance_km" > 0'
    result_df = jdbc_stores.operations.query(sql, schema)
    assert result_df.dtypes == [("type", "string"), ("routes", "bigint")]
    assert (
        result_df.first().routes
        == parquet_stores.operations.read("routes")
        .filter(F.col("distance_km") > 0)
        .count()
    )


def test_rejected_commit_leaves_table_unchanged(spark):
    jdbc_store = create_derby_store(spark)
    commit = jdbc_store.commit(
        "step", lambda transaction: transaction.append("numbers", spark.range(3))
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        jdbc_store.publish("first.step", commit.writes, jdbc_store.version())
    with pytest.raises(ConcurrentWriteError):
        jdbc_store.publish("second.step", commit.writes, based_on=0)
    assert collect_sorted_rows(jdbc_store.read("numbers")) == [(0,), (1,), (2,)]


def test_cli_passes_connection_options(spark, awkward_dir, tmp_path):
    options_path = tmp_path / "options.json"
    jdbc_store = create_derby_store(spark)
    options_path.write_text(
        json.dumps({"support": {"connections": 1, "column_types": DERBY_TYPES}})
    )
    store_args = [
        "--operations",
        str(tmp_path / "local"),
        "--support",
        jdbc_store.database.url,
    ]
    store_args += ["--store-options", str(options_path), "--run-id", "first"]
    vehicle_id = str(read_rows(awkward_dir, "vehicles")[0]["vehicle_id"])
    for job, *job_args in (
        ["two_store_placement"],
        ["audit_total_rise", "--vehicle-ids", "999999", vehicle_id],
    ):
        output_args = ["--output", str(tmp_path / f"{job}.parquet")]
        main([job, "--input", awkward_dir, *store_args, *output_args, *job_args])
    assert jdbc_store.database.columns("payments")["method"] == "VARCHAR(2000)"
    assert [row["key_col"] for row in read_rows(tmp_path, "audit_total_rise")] == [
        vehicle_id
    ]
