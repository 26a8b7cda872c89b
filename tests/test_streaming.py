"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
import random

import pytest
from tests.support import (
    get_formatted_plan,
    collect_sorted_rows,
)
from waybill.schema import (
    MAINTENANCE,
    MAINTENANCE_CHANGES,
    PAYMENTS,
    SHIPMENT_CHANGES,
    VEHICLE_CHANGES,
)
from waybill.session import materialize
from waybill.streaming import bills, ledger, shipments, vehicles
from waybill.streaming.sinks import MicroBatch

pytestmark = pytest.mark.concurrent

STREAMING_JOB_INPUTS = {
    bills.stream_validate: [MAINTENANCE_CHANGES],
    bills.stream_vehicle_status: [MAINTENANCE_CHANGES],
    bills.stream_vehicle_totals: [MAINTENANCE],
    bills.stream_limit_guard: [MAINTENANCE_CHANGES],
    shipments.stream_shipment_status: [SHIPMENT_CHANGES],
    shipments.stream_daily_revenue: [PAYMENTS],
    shipments.stream_payment_match: [SHIPMENT_CHANGES, PAYMENTS],
    ledger.stream_bill_ledger: [MAINTENANCE_CHANGES],
    vehicles.stream_vehicle_upsert: [VEHICLE_CHANGES],
}
ORDER_DEPENDENT_JOBS = (bills.stream_limit_guard, ledger.stream_bill_ledger)
# Streaming jobs that use the `COMPACTION_INTERVAL` setting.
AGGREGATING_JOBS = (
    bills.stream_vehicle_totals,
    shipments.stream_shipment_status,
    shipments.stream_daily_revenue,
    shipments.stream_payment_match,
)
NUM_FILES = 3


def split_into_files(rows: list, in_key_order: bool) -> list[list]:
    """Split rows into files. With `in_key_order`, all duplicates arrive in the last file."""
    late_duplicates = []
    if in_key_order:
        unique_rows = sorted({row[0]: row for row in rows}.values())
        rows, late_duplicates = unique_rows, unique_rows[::5]
    else:
        rows = random.Random(0).sample(rows, len(rows))
    files = [
        rows[len(rows) * n // NUM_FILES : len(rows) * (n + 1) // NUM_FILES]
        for n in range(NUM_FILES)
    ]
    return [*files[:-1], files[-1] + late_duplicates]


@pytest.mark.parametrize(
    "ids", [[], [None], [5, 900_000, 900_003, None, -(2**63)], range(0, 1_000_000, 999)]
)
def test_micro_batch_reads_only_affected_id_ranges(spark, ids):
    batch = MicroBatch(
        1, spark.createDataFrame([(key,) for key in ids], "id long"), None
    )
    pruned_df = materialize(spark.range(1_000_000)).filter(batch.touches("id"))
    stored_ids = [(key,) for key in ids if key is not None and key >= 0]
    assert collect_sorted_rows(pruned_df.join(batch.rows, "id")) == stored_ids
    if len(stored_ids) == 3:
        assert (
            pruned_df.count() == 5
            and "GreaterThanOrEqual(id,900000)" in get_formatted_plan(pruned_df)
        )
