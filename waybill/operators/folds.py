"""Evaluate a bounded block of changes sequentially, using a single `aggregate` over a sorted array.

Window functions can sum over earlier rows, but a row's outcome cannot depend on earlier outcomes. A fold
allows this. The state is immutable, so a failed transaction is rolled back by resuming from the previous state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.nulls import is_true

# Verdict for a change that matches no row. It does not fail the transaction.
NO_MATCH = "no_match"

_SEPARATOR = ";"
# Number of hash buckets in a state map. Each lookup or update touches one bucket. Bucket size is unbounded.
_NUM_BUCKETS = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    # Unlike `transform`, `aggregate` does not deep-copy its result, which may be the entire state.
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def empty_state_map(value_type: str) -> Column:
    """Create an empty hash map with long keys and `value_type` values."""
    bucket = F.struct(F.array(), F.array()).cast(
        f"struct<keys: array<long>, values: array<{value_type}>>"
    )
    return F.array_repeat(bucket, _NUM_BUCKETS)


def _bucket_index(key: Column) -> Column:
    return F.pmod(F.hash(key.cast("long")), F.lit(_NUM_BUCKETS))


def get_state_value(state_map: Column, key: Column, default: Column) -> Column:
    """Return the latest value for `key`, or `default` if there is none."""
    bucket = F.get(state_map, _bucket_index(key))
    return F.coalesce(
        F.get(
            bucket["values"], (F.array_position(bucket["keys"], key) - 1).cast("int")
        ),
        default,
    )


def put_state_value(state_map: Column, key: Column, value: Column) -> Column:
    """Return the map with the entry prepended to its bucket. Consecutive writes to the same key reuse one slot."""

    def prepend_entry(bucket: Column) -> Column:
        tail_start = F.get(bucket["keys"], 0).eqNullSafe(key).cast("int") + 1
        return F.struct(
            *(
                F.concat(
                    F.array(head),
                    F.slice(bucket[name], tail_start, F.size(bucket[name])),
                ).alias(name)
                for name, head in (("keys", key), ("values", value))
            )
        )

    index = _bucket_index(key)
    bucket = let(F.get(state_map, index), prepend_entry)
    return F.concat(
        F.slice(state_map, 1, index),
        F.array(bucket),
        F.slice(state_map, index + 2, _NUM_BUCKETS),
    )


def build_step_result(
    rejection_reason: Column, success_verdict: Column, state: Column, next_state: Column
) -> Column:
    """Build the result of one fold step. A non-null `rejection_reason` skips the change and becomes its verdict."""
    return F.struct(
        F.coalesce(rejection_reason, success_verdict).alias("verdict"),
        is_true(rejection_reason != NO_MATCH).alias("fails"),
        F.when(rejection_reason.isNull(), next_state).otherwise(state).alias("state"),
    )


def block_folder(
    block_keys: Sequence[str],
    start: Column,
    evaluate_change: Callable[[Column, Column], Column],
    is_doomed: Callable[[Column], Column],
    is_due: str,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that sets each change's string `verdict` by folding each block in `turn`, `change_id` order.

    `evaluate_change(state, change)` returns a `build_step_result` struct. A transaction (one `turn`) is
    rolled back if any of its changes fails or `is_doomed` is true for its first change. A block keeps
    its existing verdicts if none of its changes has the `is_due` column set to true.
    """

    def build_accumulator(
        verdicts: Column,
        txn_order: Column,
        has_failed: Column,
        savepoint: Column,
        state: Column,
    ) -> Column:
        fields = {
            "verdicts": verdicts,
            "turn": txn_order,
            "has_failed": has_failed,
            "saved": savepoint,
            "state": state,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def step(acc: Column, change: Column) -> Column:
        is_same_txn = acc["turn"].eqNullSafe(change["turn"])
        state = F.when(~is_same_txn & acc["has_failed"], acc["saved"]).otherwise(
            acc["state"]
        )
        return let(
            evaluate_change(state, change),
            lambda result: build_accumulator(
                # Appending to a string copies its bytes once, whereas an array would be rebuilt element by element.
                F.concat_ws(_SEPARATOR, acc["verdicts"], result["verdict"]),
                change["turn"],
                F.when(is_same_txn, acc["has_failed"]).otherwise(is_doomed(change))
                | result["fails"],
                F.when(is_same_txn, acc["saved"]).otherwise(state),
                result["state"],
            ),
        )

    initial_acc = build_accumulator(
        F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(False), start, start
    )
    recomputed = F.split(
        F.aggregate("changes", initial_acc, step)["verdicts"], _SEPARATOR
    )
    verdicts = F.when(
        F.array_contains(f"changes.{is_due}", True), recomputed
    ).otherwise(F.col("changes.verdict"))

    def fold(changes: DataFrame) -> DataFrame:
        change = F.struct(*dict.fromkeys(["turn", "change_id", *changes.columns]))
        return (
            changes.repartition(*block_keys)
            .groupBy(*block_keys)
            .agg(F.sort_array(F.collect_list(change)).alias("changes"))
            .select(
                F.inline(F.arrays_zip("changes", verdicts)).alias("change", "verdict")
            )
            .select(
                *(
                    name if name == "verdict" else f"change.{name}"
                    for name in changes.columns
                )
            )
        )

    return fold
