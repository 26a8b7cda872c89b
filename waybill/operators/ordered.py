"""Skew-tolerant running aggregates over ordered groups.

A window processes each group in a single task, and one vehicle can account for a third of a table.
Groups too large for one task are therefore range-partitioned into slices by their sort key. The
window runs on each slice independently, and a table with one row per slice supplies the partial
aggregates of the other slices. Results are exact for any choice of slice boundaries, and the plan
falls back to a plain window when no group is skewed.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.functions.nulls import coalesce_zero
from waybill.functions.ranges import array_literal, get_range_index
from waybill.session import MIN_SLICE_ROWS, get_int_setting, get_shuffle_partitions

# These three limit the size of both the sample used to choose boundaries and the broadcast slice table.
SLICES_PER_TASK = 4
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 10

_NUMBERS_PER_GROUP = 1_000_000


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the rows `before` or `after` the current row, or its `whole` group."""

    combine: Callable[[Column | str], Column]
    value: Column | str
    span: str


def sum_before(value: Column | str) -> RunningAggregate:
    """Build a sum over the preceding rows in the group, defaulting to 0."""
    return RunningAggregate(F.sum, value, "before")


def max_before(value: Column | str) -> RunningAggregate:
    """Build a maximum over the preceding rows in the group."""
    return RunningAggregate(F.max, value, "before")


def min_after(value: Column | str) -> RunningAggregate:
    """Build a minimum over the following rows in the group."""
    return RunningAggregate(F.min, value, "after")


def sum_of_group(value: Column | str) -> RunningAggregate:
    """Build a sum over the whole group, repeated on each row."""
    return RunningAggregate(F.sum, value, "whole")


def min_of_group(value: Column | str) -> RunningAggregate:
    """Build a minimum over the whole group, repeated on each row."""
    return RunningAggregate(F.min, value, "whole")


def group_max(value: Column | str) -> RunningAggregate:
    """Build a maximum over the whole group, repeated on each row."""
    return RunningAggregate(F.max, value, "whole")


@dataclass(frozen=True)
class OrderedGroups:
    """Grouping keys and sort columns for a window. All must be integers, and sort columns must be non-null.

    `cuts` maps each skewed group's key to its slice boundaries: the sort values at which a new slice starts.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: dict[tuple, list[tuple]] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        min_slice_rows: int | None = None,
    ) -> "OrderedGroups":
        """Choose slice boundaries by sampling `df`, which can be a cheaper table with the same skew.

        With no keys, all rows form one group, which is sliced regardless of its size.
        """
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        min_slice_rows = min_slice_rows or (
            get_int_setting(spark, MIN_SLICE_ROWS) if keys else 1
        )
        num_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
        rows_per_slice = max(row_count // num_slices + 1, min_slice_rows)
        if row_count <= rows_per_slice:
            return cls(keys, order_by)

        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        samples_by_key = defaultdict(list)
        for row in (
            df.select(*keys, *order_by).sample(step / rows_per_slice, seed=0).collect()
        ):
            samples_by_key[row[: len(keys)]].append(row[len(keys) :])
        boundaries = {
            key: sorted(samples)[step::step]
            for key, samples in samples_by_key.items()
            if len(samples) >= 2 * step
        }
        return cls(keys, order_by, boundaries)

    def running(self, df: DataFrame, *stages: dict[str, RunningAggregate]) -> DataFrame:
        """Add the named aggregates to `df` in one shuffle. A stage may reference columns from earlier stages."""
        partition_cols = list(self.keys)
        unshuffled_df = None
        if self.cuts:
            partition_cols.append("_slice")
            unshuffled_df = df.withColumn("_slice", self._slice())
            # Repartition explicitly, or Spark would reuse an existing partitioning on the keys alone.
            df = unshuffled_df.repartition(*partition_cols)
        for stage in stages:
            columns = {
                name: agg.combine(agg.value).over(
                    _build_window(partition_cols, self.order, agg.span)
                )
                for name, agg in stage.items()
            }
            if self.cuts:
                other_slices_df = self._other_slices(
                    unshuffled_df if stage is stages[0] else df, stage
                )
                df = df.join(F.broadcast(other_slices_df), "_slice", "left")
                columns = {
                    name: _merge_aggregates(stage[name], value, F.col("_others")[name])
                    for name, value in columns.items()
                }
            sums = {
                name: coalesce_zero(columns[name])
                for name, agg in stage.items()
                if agg.combine is F.sum
            }
            df = df.withColumns(columns | sums).drop("_others")
        return df.drop("_slice")

    def _may_be_large(self) -> Column:
        """Build a cheap prefilter that keeps all rows of skewed groups and supports predicate pushdown."""
        predicate = F.lit(True)
        for name, values in zip(self.keys, zip(*self.cuts)):
            is_skewed_value = F.col(name).isin(sorted(set(values) - {None}))
            predicate &= (
                is_skewed_value | F.isnull(name) if None in values else is_skewed_value
            )
        return predicate

    def _slice(self) -> Column:
        """Return each row's slice ID, or null if its group is not skewed. Each skewed group has its own ID range."""
        names = [*self.keys, *self.order]
        boundaries, slice_ids = [], [None]
        for group_index, key in enumerate(
            sorted(
                self.cuts, key=lambda key: [(value is not None, value) for value in key]
            )
        ):
            # `_edge` adds sentinel boundaries that sort before and after all rows of the group.
            key_fields = {
                name: None if value is None else int(value)
                for name, value in zip(self.keys, key)
            }
            inner_bounds = [
                key_fields | {"_edge": 0} | dict(zip(self.order, map(int, bound)))
                for bound in self.cuts[key]
            ]
            boundaries += [
                key_fields | {"_edge": -1},
                *inner_bounds,
                key_fields | {"_edge": 1},
            ]
            slice_ids += [
                *(
                    group_index * _NUMBERS_PER_GROUP + i
                    for i in range(len(inner_bounds) + 1)
                ),
                None,
            ]
        names.insert(len(self.keys), "_edge")
        sort_key = F.struct(
            *(
                (F.lit(0) if name == "_edge" else F.col(name)).cast("long").alias(name)
                for name in names
            )
        )
        sort_key_type = f"struct<{', '.join(f'`{name}`: long' for name in names)}>"
        slice_id = F.get(
            array_literal(slice_ids, "long"),
            get_range_index(sort_key, boundaries, sort_key_type),
        )
        return F.when(self._may_be_large(), slice_id)

    def _other_slices(
        self, df: DataFrame, stage: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice of a skewed group, with the aggregates of the group's other slices."""
        per_slice_df = (
            df.filter(self._may_be_large())
            .groupBy("_slice")
            .agg(*(agg.combine(agg.value).alias(name) for name, agg in stage.items()))
            .withColumn("_group", F.floor(F.col("_slice") / _NUMBERS_PER_GROUP))
        )
        other_slice_aggs = []
        for name, agg in stage.items():
            value = agg.combine(name).over(
                _build_window(["_group"], ["_slice"], agg.span)
            )
            is_group_sum = agg.span == "whole" and agg.combine is F.sum
            other_slice_aggs.append(
                (value - coalesce_zero(name) if is_group_sum else value).alias(name)
            )
        return per_slice_df.select(
            "_slice", F.struct(*other_slice_aggs).alias("_others")
        )


def _build_window(
    partition_cols: Sequence[str], order_by: Sequence[str], span: str
) -> WindowSpec:
    # Reverse the sort order to aggregate following rows, because Spark recomputes a shrinking frame for every row.
    direction = F.desc if span == "after" else F.asc
    frame_end = Window.unboundedFollowing if span == "whole" else -1
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _merge_aggregates(
    agg: RunningAggregate, current_slice: Column, other_slices: Column
) -> Column:
    if agg.combine is F.sum:
        return coalesce_zero(current_slice) + coalesce_zero(other_slices)
    return (
        F.greatest(current_slice, other_slices)
        if agg.combine is F.max
        else F.least(current_slice, other_slices)
    )
