"""Tests for file layout: changes rewrite only the affected files, and small files do not accumulate."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, configure_small_files
from waybill.plans.distribution.bookings import booking_linked_insert
from waybill.plans.distribution.fragments import FRAGMENT_TABLES, shipment_fragmentation
from waybill.plans.distribution.routing import (
    fragment_migration,
    fragment_write_routing,
)
from waybill.plans.lifecycle.loading import fleet_store_load
from waybill.schema import SHIPMENTS
from waybill.sources.stores import Stores

pytestmark = pytest.mark.concurrent

DAY = "2025-09-01"
BASE_TABLES = {
    "vehicles": [{"vehicle_id": key} for key in range(4)],
    "drivers": [{"driver_id": 1}],
    "routes": [{"route_id": 1}],
    "shipments": [
        (7 * key, 1, key, 1, DAY, DAY, ("Pending", "Delivered")[key % 2])
        for key in range(8_000)
    ],
    "maintenance": [
        (key, 2 if key == 4_000 else 1, DAY, key, None) for key in range(8_000)
    ],
}


def change(change_id, op, shipment_id=None, status=None):
    return change_id, "operations", op, DAY, shipment_id, 1, 1, 1, status, (10, "Cash")


def get_key_ranges_per_file(df, key_col: str) -> list[tuple]:
    return collect_sorted_rows(
        df.groupBy("_metadata.file_path")
        .agg(F.min(key_col), F.max(key_col))
        .drop("file_path")
    )


def test_load_writes_files_with_non_overlapping_key_ranges(spark, sample_dir):
    configure_small_files(spark, 100_000)
    stores = Stores.empty(spark)
    fleet_store_load(spark, sample_dir, stores)
    bounds = [
        bound
        for key_range in get_key_ranges_per_file(stores.read(SHIPMENTS), "shipment_id")
        for bound in key_range
    ]
    assert len(bounds) > 4 and bounds == sorted(bounds)
