"""Tests that the cost of a fold step stays low as the accumulated state grows."""

import pytest
from pyspark.sql import functions as F

from waybill.operators.folds import (
    let,
    empty_state_map,
    get_state_value,
    put_state_value,
)
from waybill.session import materialize

pytestmark = pytest.mark.concurrent


def test_state_map_retains_all_entries_and_keeps_pages_small(spark):
    def accumulate(state, x):
        key = x % 6_000 * 2**33
        return let(
            get_state_value(state, key, F.lit(0)),
            lambda total: put_state_value(state, key, total + x),
        )

    values = F.sequence(F.lit(0).cast("long"), F.lit(9_999))
    folded_df = spark.range(1).select(
        F.aggregate(values, empty_state_map("long"), accumulate).alias("notes")
    )
    state = F.col("notes")
    sums, max_page_size = (
        materialize(folded_df)
        .select(
            F.transform(
                F.sequence(F.lit(0), F.lit(6_000)),
                lambda key: get_state_value(state, key * 2**33, F.lit(-1)),
            ),
            F.array_max(F.transform(state, lambda page: F.size(page["keys"]))),
        )
        .first()
    )
    assert sums == [sum(range(key, 10_000, 6_000)) for key in range(6_000)] + [-1]
    assert max_page_size < 200
