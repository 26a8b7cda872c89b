"""Tests that the approximate reports stay within their documented error bounds of the exact results."""

import bisect
import random

import pytest

from tests.support import create_duckdb_session, collect_sorted_rows, write_input_tables
from waybill.plans.reports.estimates import (
    approx_active_fleet,
    approx_busiest_resources,
    approx_costly_bills,
    approx_transit_percentiles,
)

pytestmark = pytest.mark.concurrent
parametrize_datasets = pytest.mark.parametrize(
    "folder", ["awkward", "sample", "crowded"]
)


def write_high_cardinality_dataset(data_dir) -> str:
    """Write a dataset with more distinct values than any of the sketches can represent exactly."""
    rng = random.Random(0)

    def sample_resource_id():
        return rng.choice(
            [
                1,
                rng.randrange(2, 50),
                rng.randrange(100, 10**9),
                rng.randrange(100, 10**9),
            ]
        )

    def sample_end_date():
        return f"2025-01-{rng.randint(2, 28):02}T{rng.randrange(24):02}:{rng.randrange(60):02}"

    return write_input_tables(
        data_dir,
        routes=[{"route_id": 1}],
        vehicles=[{"vehicle_id": 1}],
        shipments=[
            (
                key,
                sample_resource_id(),
                sample_resource_id(),
                1,
                "2025-01-01",
                sample_end_date(),
                "Delivered",
            )
            for key in range(80_000)
        ],
        maintenance=[
            (key, 1, None, rng.randrange(10**10) / 100, None) for key in range(80_000)
        ],
    )


def is_near_quantile(value, sorted_values, quantile, tolerance) -> bool:
    """Return whether `value` occurs in `sorted_values` within the allowed rank error of `quantile`."""
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    max_error = tolerance * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank <= target_rank + max_error
        and max_rank >= target_rank - max_error
    )


@parametrize_datasets
def test_active_fleet(spark, folders, folder, tmp_path):
    data_dir = folders.get(folder) or write_high_cardinality_dataset(tmp_path)
    exact = create_duckdb_session(data_dir).sql("""
        SELECT date_trunc('month', start_date)::DATE, type, count(*),
               count(DISTINCT vehicle_id), count(DISTINCT driver_id)
        FROM shipments JOIN routes USING (route_id)
        WHERE status IN ('In Transit', 'Delivered') AND start_date IS NOT NULL
        GROUP BY ALL ORDER BY 1, 2 NULLS FIRST""")
    for estimate, expected in zip(
        collect_sorted_rows(approx_active_fleet(spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@parametrize_datasets
def test_transit_percentiles(spark, folders, folder, tmp_path):
    data_dir = folders.get(folder) or write_high_cardinality_dataset(tmp_path)
    exact = create_duckdb_session(data_dir).sql("""
        SELECT route_id, list_sort(list((epoch_us(end_date) - epoch_us(start_date)) // 1000000))
        FROM shipments WHERE status = 'Delivered' AND end_date > start_date AND route_id IS NOT NULL
        GROUP BY ALL ORDER BY 1""")
    estimates = collect_sorted_rows(approx_transit_percentiles(spark, data_dir))
    for (route_id, count, *percentiles), (expected_id, durations) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert (route_id, count, percentiles) == (
            expected_id,
            len(durations),
            sorted(percentiles),
        )
        assert all(
            is_near_quantile(value, durations, quantile, 0.01)
            for value, quantile in zip(percentiles, (0.5, 0.9, 0.99))
        )


@parametrize_datasets
def test_busiest_resources(spark, folders, folder, tmp_path):
    data_dir = folders.get(folder) or write_high_cardinality_dataset(tmp_path)
    connection = create_duckdb_session(data_dir)
    ((total,),) = connection.sql("SELECT count(*) FROM shipments").fetchall()
    exact = {
        (kind, key): count
        for kind in ("vehicle", "driver", "route")
        for key, count in connection.sql(
            f"SELECT {kind}_id, count({kind}_id) FROM shipments GROUP BY 1"
        ).fetchall()
    }
    estimates = {
        (kind, key): count
        for kind, key, count in approx_busiest_resources(spark, data_dir).collect()
    }

    assert {key for key, count in exact.items() if count >= 0.005 * total} <= set(
        estimates
    )
    assert all(
        exact[key] >= 0.0025 * total >= abs(count - exact[key])
        for key, count in estimates.items()
    )


@parametrize_datasets
def test_costly_bills(spark, folders, folder, tmp_path):
    data_dir = folders.get(folder) or write_high_cardinality_dataset(tmp_path)
    exact = create_duckdb_session(data_dir).sql("""
        SELECT maintenance_id, vehicle_id, type, cost
        FROM maintenance JOIN vehicles USING (vehicle_id) WHERE cost >= 0""")
    bills = exact.fetchall()
    flagged = collect_sorted_rows(approx_costly_bills(spark, data_dir))
    cutoffs = {vehicle_type: cutoff for _, _, vehicle_type, _, cutoff in flagged}

    assert flagged == sorted(
        (*bill, cutoffs[bill[2]]) for bill in bills if bill[3] >= cutoffs[bill[2]]
    )
    for vehicle_type, cutoff in cutoffs.items():
        assert is_near_quantile(
            cutoff,
            sorted(bill[3] for bill in bills if bill[2] == vehicle_type),
            0.99,
            0.002,
        )
