"""Tests that content digests detect every mismatched row without shuffling the ID ranges that match."""

import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    sort_rows,
    get_formatted_plan,
    plans_written,
    collect_sorted_rows,
)
from waybill.operators.digests import (
    LEAF_BITS,
    find_mismatched_leaves,
    find_mismatched_rows,
    compute_leaf_digests,
    filter_by_leaves,
)
from waybill.plans.distribution.fragments import FRAGMENT_TABLES, read_fragment
from waybill.plans.distribution.replicas import compare_replicas, refresh_digests
from waybill.schema import SHIPMENTS
from waybill.session import materialize
from waybill.sources.layout import FILE_COLUMN
from waybill.sources.stores import Stores

pytestmark = pytest.mark.concurrent

DAY = datetime(2025, 9, 1)
SHIPMENT_ROWS = [
    (7 * key, 1, key, 1, DAY, None, ("Pending", "Delivered", "Lost")[key % 3])
    for key in range(6_000)
]


def diff_tables(left_df, right_df):
    leaves = find_mismatched_leaves(
        *(
            materialize(compute_leaf_digests(df, "id", df.columns))
            for df in (left_df, right_df)
        )
    )
    return leaves, find_mismatched_rows(left_df, right_df, "id", leaves)


def create_replica_stores(spark, *replicas):
    """Create two stores and write one replica's shipments to each, split across several files."""
    stores = Stores.empty(spark)
    for store, shipments in zip((stores.operations, stores.support), replicas):
        shipments_df = spark.createDataFrame(
            shipments, SHIPMENTS.schema.toNullable()
        ).repartition(4)
        store.refresh(
            lambda transaction: transaction.replace(SHIPMENTS.name, shipments_df)
        )
    return stores.operations, stores.support


def expected_status_differences(left_rows, right_rows):
    """Compute the expected `compare_replicas` output from each replica's greatest unmatched row per ID."""
    unmatched = Counter(left_rows) - Counter(right_rows), Counter(right_rows) - Counter(
        left_rows
    )
    left, right = (
        {row[0]: row[-1] for row in sort_rows(rows) if row[0] is not None}
        for rows in unmatched
    )
    diff_types = {
        key: "status" for key in left.keys() & right.keys() if left[key] != right[key]
    }
    diff_types |= dict.fromkeys(left.keys() - right.keys(), "only_operations")
    diff_types |= dict.fromkeys(right.keys() - left.keys(), "only_support")
    return sort_rows(
        (key, diff_type, left.get(key), right.get(key))
        for key, diff_type in diff_types.items()
    )


def test_compares_only_mismatched_ranges(spark):
    left_df = materialize(
        spark.range(-100_000, 100_000).withColumn("load", F.col("id") % 9)
    )
    right_df = left_df.filter(F.col("id") != -5).withColumn(
        "load", F.when(F.col("id") != 70_000, F.col("load"))
    )
    leaves, diff_df = diff_tables(left_df, right_df)
    assert collect_sorted_rows(diff_df) == [
        (-5, (-5, -5), None),
        (70_000, (70_000, 7), (70_000, None)),
    ]
    assert filter_by_leaves(left_df, "id", leaves).count() == 2 * 2**LEAF_BITS
    assert diff_tables(left_df, left_df.repartition(3))[0].isEmpty()


def test_detects_swapped_values_moved_nulls_and_duplicates_across_id_range(spark):
    rng = random.Random(0)
    common_rows = [
        (rng.getrandbits(rng.randint(8, 62)) + 100, 1, 1) for _ in range(500)
    ]
    left_rows = [
        (1, 5, 0),
        (2, 6, 0),
        (2**63 - 1, 3, None),
        (-(2**63), 0, 0),
        (9, 0, 0),
    ]
    right_rows = [(1, 6, 0), (2, 5, 0), (2**63 - 1, None, 3), *[(9, 0, 0)] * 3]
    _, diff_df = diff_tables(
        *(
            spark.createDataFrame(common_rows + rows, "id long, a int, b int")
            for rows in (left_rows, right_rows)
        )
    )
    assert collect_sorted_rows(diff_df, "id") == [
        (-(2**63),),
        (1,),
        (2,),
        (9,),
        (2**63 - 1,),
    ]


def test_comparison_does_not_group_digests_by_file(spark):
    operations, support = create_replica_stores(spark, SHIPMENT_ROWS, SHIPMENT_ROWS[1:])
    with plans_written(spark) as plans:
        assert collect_sorted_rows(compare_replicas(operations, support)) == [
            (0, "only_operations", "Pending", None)
        ]
    grouping_keys = re.findall(r"Keys .*leaf#.*", "".join(plans))
    assert grouping_keys and not any(FILE_COLUMN in keys for keys in grouping_keys)
    refresh_digests(support)
    assert collect_sorted_rows(compare_replicas(operations, support)) == [
        (0, "only_operations", "Pending", None)
    ]


def test_status_comparison_prunes_unused_columns_before_shuffle(spark):
    support_rows = [
        (0, 1, 0, 1, DAY, None, None),
        (7, 2, 2, 2, DAY, DAY, "Delivered"),
        *SHIPMENT_ROWS[2:],
    ]
    replicas = create_replica_stores(spark, SHIPMENT_ROWS, support_rows)
    with plans_written(spark) as plans:
        diff_df = compare_replicas(*replicas)
    assert collect_sorted_rows(diff_df) == [(0, "status", "Pending", None)]
    shuffle_inputs = "".join(
        re.findall(
            r"\) Exchange\nInput .*", "".join([*plans, get_formatted_plan(diff_df)])
        )
    )
    assert "status#" in shuffle_inputs and "driver_id#" not in shuffle_inputs


@pytest.mark.parametrize("sizes", [(2_500, 2_500), (0, 50), (0, 0)])
def test_comparison_handles_null_ids_duplicate_ids_and_empty_replicas(spark, sizes):
    rng = random.Random(0)

    def generate_shipment():
        key = rng.choice(
            [None, -1, rng.randrange(-300, 300), rng.randrange(900) << LEAF_BITS]
        )
        return (
            key,
            rng.choice([None, 1]),
            rng.randrange(2),
            1,
            DAY,
            None,
            rng.choice([None, "", "Pending"]),
        )

    replicas = [[generate_shipment() for _ in range(size)] for size in sizes]
    assert collect_sorted_rows(
        compare_replicas(*create_replica_stores(spark, *replicas))
    ) == expected_status_differences(*replicas)
