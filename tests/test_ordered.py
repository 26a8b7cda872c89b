"""Running aggregates are exact wherever large groups are cut, and no task gets such a group whole."""

import random

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_job_matches_sql,
    sort_rows,
    get_formatted_plan,
    collect_sorted_rows,
    configure_small_slices,
    write_input_tables,
)
from waybill.operators.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    min_of_group,
    sum_before,
    sum_of_group,
)
from waybill.operators.sequences import assign_ids, highest_id
from waybill.plans.register.history import vehicle_status_history
from waybill.plans.reports.routes import route_yield
from waybill.plans.reports.utilisation import double_booked_shipments, vehicle_busy_time
from waybill.plans.workshop.guards import limit_guard_inserts

pytestmark = pytest.mark.concurrent


def test_every_aggregate_matches_a_loop(spark):
    configure_small_slices(spark)
    rng = random.Random(0)
    keys = [rng.choice([7, -(2**63), None, rng.randrange(50)]) for _ in range(600)]
    rows = [
        (key, rng.randint(-3, 3), 2**60 + n, rng.choice([None, n % 17 - 8]))
        for n, key in enumerate(keys)
    ]
    frame = spark.createDataFrame(rows, "key long, major long, minor long, value long")
    groups = OrderedGroups.of(frame, ["key"], ["major", "minor"])
    aggregates = (sum_before, max_before, min_after, sum_of_group, min_of_group)
    result = groups.running(
        frame,
        {each.__name__: each("value") for each in aggregates},
        {"second_stage": sum_before("max_before")},
    )

    def values(row, relation):
        return [
            other[3]
            for other in rows
            if other[0] == row[0] and other[3] is not None and relation(other[1:3])
        ]

    expected = []
    for row in rows:
        before = values(row, row[1:3].__gt__)
        after = values(row, row[1:3].__lt__)
        whole = values(row, bool)
        lowest = min(whole, default=None)
        expected.append(
            (
                *row,
                sum(before),
                max(before, default=None),
                min(after, default=None),
                sum(whole),
                lowest,
            )
        )
    expected = [
        (*r, sum(o[5] or 0 for o in expected if o[0] == r[0] and o[1:3] < r[1:3]))
        for r in expected
    ]

    assert set(groups.cuts) == {(7,), (-(2**63),), (None,)}
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_a_key_with_a_third_of_the_rows_is_spread_over_tasks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    frame = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )

    groups = OrderedGroups.of(frame, ["key"], ["id"], min_slice_rows=100)
    counted = groups.running(frame, {"earlier": sum_before(F.lit(1))}).withColumn(
        "task", F.spark_partition_id()
    )

    per_task = counted.groupBy("task").agg(
        F.count("*").alias("rows"), F.max("earlier").alias("earlier")
    )
    busiest, last = per_task.agg(F.max("rows"), F.max("earlier")).first()
    assert busiest < 90_000 / 15
    assert last == 29_999


def test_more_cuts_than_fit_one_generated_method(spark):
    frame = spark.range(12_000).withColumns(
        {"kind": F.col("id") % 2, "key": F.col("id") % 25, "tie": -F.col("id")}
    )
    places = [(place, 0) for place in range(3, 12_000, 480)]
    cuts = {(kind, key): places for kind in (0, 1) for key in range(3, 23)}
    counted = OrderedGroups(["kind", "key"], ["id", "tie"], cuts).running(
        frame, {"earlier": sum_before(F.lit(1))}
    )
    assert (
        counted.filter(F.col("earlier") == F.floor(F.col("id") / 50)).count() == 12_000
    )


def test_ids_are_consecutive_in_order(spark):
    frame = (
        spark.range(5_000)
        .select((F.col("id") ** 3 - 10**9).cast("long").alias("arrival"))
        .repartition(5)
    )
    assert [
        key
        for _, key in collect_sorted_rows(assign_ids(frame, "key", "arrival", after=40))
    ] == list(range(41, 5_041))


def test_ids_follow_any_sort_order(spark):
    names = spark.createDataFrame([("b",), (None,), ("é",), ("B",)], "name string")
    numbered = assign_ids(names, "key", F.col("name").asc_nulls_last())
    assert collect_sorted_rows(numbered, "key", "name") == [
        (1, "B"),
        (2, "b"),
        (3, "é"),
        (4, None),
    ]


def test_the_plan_for_ids_does_not_grow_with_the_cluster(spark):
    def branches_in_plan(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        return get_formatted_plan(assign_ids(spark.range(20_000), "key", "id")).count(
            "("
        )

    assert branches_in_plan(500) == branches_in_plan(4)


def test_highest_id_of_an_empty_table_is_zero_and_can_be_negative(spark):
    assert highest_id(spark.range(0), "id") == 0
    assert highest_id(spark.range(-9, -4), "id") == -5


@pytest.mark.parametrize(
    "job",
    [
        route_yield,
        vehicle_busy_time,
        double_booked_shipments,
        limit_guard_inserts,
        vehicle_status_history,
    ],
)
def test_jobs_give_the_same_answer_when_their_busiest_groups_are_cut(
    spark, tmp_path, job
):
    configure_small_slices(spark)
    assert_job_matches_sql(
        spark,
        job,
        write_input_tables(tmp_path, **generate_edge_case_tables(seed=2, size=6)),
    )
