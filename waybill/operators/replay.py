"""Replay a change log in parallel, with the same outcomes as serial execution.

A change inserts an item, adjusts its value or deletes it, and each item has an owner (for example,
a bill has a cost and belongs to a vehicle). Whether a change succeeds depends on earlier changes:
values must stay in range, deleted items accept no further changes, owners whose total exceeds the
ceiling accept only deletes, and failed transactions are rolled back.

1. A screening pass evaluates all changes at once. Running sums give lower and upper bounds on the
   value and total each change can see, regardless of earlier outcomes. Most changes have the same
   outcome at both bounds, so they are resolved here and carried into the starting state of the rest.
2. The unresolved changes are evaluated iteratively. They are partitioned into lanes by item, or by
   owner if there is a ceiling, and long lanes are split into blocks. Each block is folded in order
   using the previous iteration's cross-block state: which of its transactions fail in other blocks,
   and the net effect of earlier blocks. Only blocks whose cross-block state changed are recomputed.

An outcome depends only on earlier changes, so each iteration fixes at least the earliest wrong one.
Once no block needs recomputing, the outcomes match a serial replay of the log.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.nulls import is_true, coalesce_zero
from waybill.operators.folds import (
    NO_MATCH,
    block_folder,
    build_step_result,
    let,
    empty_state_map,
    get_state_value,
    put_state_value,
)
from waybill.operators.ordered import OrderedGroups, group_max, min_of_group, sum_before
from waybill.schema import DELETE, INSERT, UPDATE
from waybill.session import BLOCK_ROWS, get_int_setting, materialize, map_concurrently

APPLIED = "applied"
INVALID = "invalid"
REFUSED = "refused"
ROLLED_BACK = "rolled_back"
FAILURE_OUTCOMES = (INVALID, REFUSED)

# A chain of transaction dependencies across lanes advances one hop per iteration. After this many iterations,
# the whole log is treated as one lane, whose blocks resolve such chains in parallel. The two layouts then alternate.
ITERATIONS_PER_PHASE = 12

_ORDER_COLUMNS = ["turn", "change_id"]
_BLOCK_COLUMNS = ["lane", "part"]
_MIN_MAX_COLUMNS = ["corrected_low", "corrected_high", "deleted_low", "deleted_high"]


def applied(outcomes_df: DataFrame) -> DataFrame:
    """Return the changes whose outcome is `applied`."""
    return outcomes_df.filter(F.col("outcome") == APPLIED)


@dataclass(frozen=True)
class ReplayOptions:
    """Flags for the kinds of state a replay must track. Work for any other kind is skipped.

    `edits`: the log contains updates or deletes. `limited`: each owner's total has a ceiling.
    `transactional`: changes that share a `txn_id` are atomic and run at the position of the first.
    `limit_first`: a change that is both invalid and over the ceiling is reported as `refused`.
    """

    edits: bool
    limited: bool
    transactional: bool
    limit_first: bool = False

    def settle(self, changes_df: DataFrame) -> DataFrame:
        """Return `change_id`, `txn_id`, `op` and `outcome` for every change.

        `changes_df` must have the first three of those, plus the following. All numbers are integers.

        * `turn` (if transactional): the transaction's first change ID, from `with_transaction_order`
        * `valid`: whether the change passes the checks that are independent of other changes
        * `amount`: the value of a new item, or the adjustment to an existing one
        * `least` and `most`: the allowed range for the item's value after the change
        * `item`, `gone` and `value`: the referenced item, whether it is missing, and its value
        * `owner` and `total` (if limited): the item's owner and the initial sum of that owner's values
        * `ceiling` (if limited): the maximum total at which the change is accepted, or null for no limit

        A transaction's first failure is `invalid` or `refused`, and its other changes are `rolled_back`.
        """
        # A change with no item ignores the per-item sums, so any evenly distributed key works.
        keys = {
            "item": F.coalesce("item", "change_id"),
            "turn": F.col("turn" if self.transactional else "change_id"),
        }
        pending_df = materialize(changes_df.withColumns(keys))
        groups = self._groupings(pending_df)
        is_unresolved = F.col("outcome").isNull()
        screened_df = materialize(
            self._close_transactions(self._screen(pending_df, groups), groups)
        )
        resolved_df = screened_df.filter(~is_unresolved).select(
            "change_id", "txn_id", "op", "outcome"
        )
        if screened_df.filter(is_unresolved).isEmpty():
            return resolved_df
        unresolved_df = self._carry_forward(screened_df, groups).select(
            *pending_df.columns, "lane", "place"
        )
        replayed_df = self._close_transactions(
            self._sweep(unresolved_df, groups), groups
        )
        return resolved_df.unionByName(replayed_df.select(*resolved_df.columns))

    def _groupings(self, pending_df: DataFrame) -> dict[str, OrderedGroups]:
        """Build each required grouping, indexed by its keys. The slice boundaries also work for any subset of changes."""
        sort_orders = dict.fromkeys(
            ["item"] * self.edits + ["owner"] * self.limited, _ORDER_COLUMNS
        )
        if self.transactional:
            sort_orders |= dict.fromkeys(
                ["turn", *(f"{key} turn" for key in sort_orders)], ["change_id"]
            )
        row_count = pending_df.count()
        groupings = map_concurrently(
            pending_df.sparkSession,
            lambda keys: OrderedGroups.of(
                pending_df, keys.split(), sort_orders[keys], row_count
            ),
            sort_orders,
        )
        return dict(zip(sort_orders, groupings))

    def _screen(
        self, pending_df: DataFrame, groups: dict[str, OrderedGroups]
    ) -> DataFrame:
        """Add each change's `outcome` where the bounds determine it, and its `effect` on value and total if applied."""
        op, is_valid = F.col("op"), F.col("valid")
        amount = F.when(is_valid, F.col("amount")).otherwise(0)
        item_exists = (op != INSERT) & ~F.col("gone")

        if self.edits:
            update_delta = F.when(item_exists & (op == UPDATE), amount).otherwise(0)
            delete_flag = (item_exists & (op == DELETE)).cast("long")
            delta_bounds = {
                "corrected": (update_delta, update_delta),
                "deleted": (delete_flag, delete_flag),
            }
            df = self._with_extremes(pending_df, "item", delta_bounds, groups)
        else:
            df = pending_df.withColumns(dict.fromkeys(_MIN_MAX_COLUMNS, F.lit(0)))
        value_low = F.when(
            item_exists, F.col("value") + F.col("corrected_low")
        ).otherwise(0)
        value_high = F.when(
            item_exists, F.col("value") + F.col("corrected_high")
        ).otherwise(0)
        is_missing = (op != INSERT) & (F.col("gone") | (F.col("deleted_low") > 0))
        may_be_missing = (op != INSERT) & (F.col("deleted_high") > 0)
        effect_low = (
            F.when(is_missing, 0).when(op == DELETE, -value_high).otherwise(amount)
        )
        effect_high = (
            F.when(is_missing, 0).when(op == DELETE, -value_low).otherwise(amount)
        )

        exceeds_limit = may_exceed_limit = F.lit(False)
        if self.limited:
            no_effect = F.when(may_be_missing, 0)
            delta_bounds = {
                "spent": (
                    F.least(effect_low, no_effect),
                    F.greatest(effect_high, no_effect),
                )
            }
            df = self._with_extremes(
                _materialize_if_sliced(groups["owner"], df),
                "owner",
                delta_bounds,
                groups,
            )
            exceeds_limit = F.col("total") + F.col("spent_low") > F.col("ceiling")
            may_exceed_limit = F.col("total") + F.col("spent_high") > F.col("ceiling")

        min_allowed = F.col("least") - amount
        max_allowed = F.col("most") - amount
        outcome = (
            F.when(is_missing, NO_MATCH)
            .when(may_be_missing, None)
            .when(op == DELETE, F.when(value_low == value_high, APPLIED))
            .when(
                may_exceed_limit & F.lit(self.limit_first),
                F.when(exceeds_limit, REFUSED),
            )
            .when(
                ~is_valid | (value_high < min_allowed) | (value_low > max_allowed),
                INVALID,
            )
            .when((value_low < min_allowed) | (value_high > max_allowed), None)
            .when(exceeds_limit, REFUSED)
            .when(may_exceed_limit, None)
            .otherwise(APPLIED)
        )
        return df.select(
            *pending_df.columns, outcome.alias("outcome"), effect_low.alias("effect")
        )

    def _with_extremes(
        self,
        df: DataFrame,
        key: str,
        delta_bounds: dict[str, tuple[Column, Column]],
        groups: dict[str, OrderedGroups],
    ) -> DataFrame:
        """Add `<name>_low` and `<name>_high`: bounds on the sum of the preceding deltas for each key.

        An applied delta lies within its two bounds. Deltas from other transactions may not be applied.
        Those from the same transaction always are, since the current change would not run otherwise.
        """
        zero = F.lit(0)
        worst_case_deltas, same_txn_deltas = {}, {}
        for name, (low, high) in delta_bounds.items():
            worst_case_deltas |= {
                f"{name}_low": F.least(low, zero),
                f"{name}_high": F.greatest(high, zero),
            }
            same_txn_deltas |= {
                f"own_{name}_low": F.greatest(low, zero),
                f"own_{name}_high": F.least(high, zero),
            }

        df = groups[key].running(
            df, {name: sum_before(value) for name, value in worst_case_deltas.items()}
        )
        if not self.transactional:
            return df
        df = groups[f"{key} turn"].running(
            df, {name: sum_before(value) for name, value in same_txn_deltas.items()}
        )
        return df.withColumns(
            {name: F.col(name) + F.col(f"own_{name}") for name in worst_case_deltas}
        )

    def _close_transactions(
        self, outcomes_df: DataFrame, groups: dict[str, OrderedGroups]
    ) -> DataFrame:
        """Finalize transactions that are resolved up to their end or first failure, and reset other outcomes to null."""
        if not self.transactional:
            return outcomes_df
        change_id = F.col("change_id")
        outcome = F.col("outcome")
        txn_status_df = groups["turn"].running(
            _materialize_if_sliced(groups["turn"], outcomes_df),
            {
                "first_failed": min_of_group(
                    F.when(outcome.isin(*FAILURE_OUTCOMES), change_id)
                ),
                "first_open": min_of_group(F.when(outcome.isNull(), change_id)),
            },
        )
        is_aborted = F.col("first_failed") == F.least("first_failed", "first_open")
        final_outcome = F.when(
            is_aborted,
            F.when(change_id == F.col("first_failed"), outcome).otherwise(ROLLED_BACK),
        )
        final_outcome = final_outcome.when(F.col("first_open").isNull(), outcome)
        return txn_status_df.withColumn("outcome", final_outcome).select(
            *outcomes_df.columns
        )

    def _carry_forward(
        self, outcomes_df: DataFrame, groups: dict[str, OrderedGroups]
    ) -> DataFrame:
        """Return the unresolved changes, with earlier applied changes included in their starting state.

        Also adds each change's `lane` and `place`, its position among that lane's unresolved changes.
        """
        is_unresolved = F.col("outcome").isNull()
        is_applied = F.col("outcome") == APPLIED
        df = outcomes_df.filter(is_unresolved | is_applied)
        position_agg = {"place": sum_before(is_unresolved.cast("long"))}
        if self.edits:
            sums = {
                "corrected": sum_before(
                    F.when(is_applied & (F.col("op") == UPDATE), F.col("effect"))
                ),
                "deleted": sum_before(F.when(is_applied & (F.col("op") == DELETE), 1)),
            }
            item_state = {
                "value": F.col("value") + F.col("corrected"),
                "gone": F.col("gone") | (F.col("deleted") > 0),
            }
            df = (
                groups["item"]
                .running(df, sums | position_agg)
                .withColumns(item_state | {"lane": F.col("item")})
            )
        if self.limited:
            df = groups["owner"].running(
                df,
                {"spent": sum_before(F.when(is_applied, F.col("effect")))}
                | position_agg,
            )
            df = df.withColumns(
                {"total": F.col("total") + F.col("spent"), "lane": F.col("owner")}
            )
        return df.filter(is_unresolved)

    def _sweep(
        self, unresolved_df: DataFrame, groups: dict[str, OrderedGroups]
    ) -> DataFrame:
        """Iteratively compute each change's `outcome`, assuming no earlier change in its transaction failed."""
        block_rows = get_int_setting(unresolved_df.sparkSession, BLOCK_ROWS)
        lane_block = F.struct(
            "lane", F.floor(F.col("place") / block_rows).alias("part")
        )
        initial_cols = {
            "own_block": lane_block,
            "verdict": F.lit(None).cast("string"),
            "outside": _cross_block_state(),
        }
        df = _assign_blocks(unresolved_df.withColumns(initial_cols), F.col("own_block"))

        items = empty_state_map("struct<moved: long, gone: boolean>")
        owners = empty_state_map("long")
        initial_state = F.struct(items.alias("items"), owners.alias("owners"))
        fold_blocks = block_folder(
            _BLOCK_COLUMNS,
            initial_state,
            self._judge,
            lambda change: change["outside"]["fails"],
            is_due="is_due",
        )
        has_split_lanes = False
        for iteration in count(1):
            df = materialize(
                self._look_outside(fold_blocks(df), groups, has_split_lanes)
            )
            if iteration == 1 and (
                has_split_lanes := not df.filter(F.col("part") > 0).isEmpty()
            ):
                df = self._look_outside(df, groups, has_split_lanes).withColumn(
                    "is_due", F.lit(True)
                )
            elif df.filter(F.col("is_due")).isEmpty():
                return df.withColumn(
                    "outcome",
                    F.when(_verdict_delta().isNull(), F.col("verdict")).otherwise(
                        APPLIED
                    ),
                )
            elif self.transactional and iteration % ITERATIONS_PER_PHASE == 0:
                block, has_split_lanes = F.col("own_block"), True
                if iteration // ITERATIONS_PER_PHASE % 2:
                    numbered_df = OrderedGroups.of(df, [], _ORDER_COLUMNS).running(
                        df, {"place": sum_before(F.lit(1))}
                    )
                    df = numbered_df.withColumn("lane", F.lit(0))
                    block = lane_block
                df = self._look_outside(
                    _assign_blocks(df, block), groups, has_split_lanes
                ).withColumn("is_due", F.lit(True))

    def _judge(self, state: Column, change: Column) -> Column:
        """Evaluate one change in a block's fold. `state` accumulates the block's effects on its items and owners.

        The `verdict` is the effect as a numeric string if the change is applied, and its outcome otherwise.
        """
        op, cross_block = change["op"], change["outside"]
        owner_delta, exceeds_limit = F.lit(0), F.lit(False)
        if self.limited:
            owner_delta = get_state_value(state["owners"], change["owner"], F.lit(0))
            exceeds_limit = (
                change["total"] + cross_block["spent"] + owner_delta > change["ceiling"]
            )

        def evaluate_change(item_state: Column) -> Column:
            value = F.when(op == INSERT, 0).otherwise(
                change["value"] + cross_block["corrected"] + item_state["moved"]
            )
            effect = F.when(op == DELETE, -value).otherwise(change["amount"])
            rejection_reason = (
                F.when(
                    (op != INSERT)
                    & (
                        change["gone"]
                        | (cross_block["deleted"] > 0)
                        | item_state["gone"]
                    ),
                    NO_MATCH,
                )
                .when(op == DELETE, None)
                .when(exceeds_limit & F.lit(self.limit_first), REFUSED)
                .when(
                    ~change["valid"]
                    | ~(value + change["amount"]).between(
                        change["least"], change["most"]
                    ),
                    INVALID,
                )
                .when(exceeds_limit, REFUSED)
            )
            next_item_state = F.struct(
                (item_state["moved"] + effect).alias("moved"),
                (op == DELETE).alias("gone"),
            )
            items = F.when(op == INSERT, state["items"]).otherwise(
                put_state_value(state["items"], change["item"], next_item_state)
            )
            owners = (
                put_state_value(state["owners"], change["owner"], owner_delta + effect)
                if self.limited
                else state["owners"]
            )
            next_state = F.struct(items.alias("items"), owners.alias("owners"))
            return let(
                rejection_reason,
                lambda reason: build_step_result(
                    reason, effect.cast("string"), state, next_state
                ),
            )

        default_item_state = F.struct(
            F.lit(0).cast("long").alias("moved"), F.lit(False).alias("gone")
        )
        return let(
            get_state_value(state["items"], change["item"], default_item_state),
            evaluate_change,
        )

    def _look_outside(
        self, df: DataFrame, groups: dict[str, OrderedGroups], has_split_lanes: bool
    ) -> DataFrame:
        """Recompute each change's cross-block state (`outside`) and set `is_due` where that state changed."""
        columns, state_fields = df.columns, {}
        is_committed = F.lit(True)
        if self.transactional:
            block = F.struct(*_BLOCK_COLUMNS)
            failing_block = F.when(F.col("verdict").isin(*FAILURE_OUTCOMES), block)
            failure_aggs = {
                "first_failing": min_of_group(failing_block),
                "last_failing": group_max(failing_block),
            }
            df = groups["turn"].running(
                _materialize_if_sliced(groups["turn"], df), failure_aggs
            )
            is_committed = F.isnull("first_failing")
            state_fields["fails"] = is_true(
                (F.col("first_failing") != block) | (F.col("last_failing") != block)
            )
        if has_split_lanes:
            df = verdicts_df = materialize(df)
            delete_flag = F.when(
                (F.col("op") == DELETE) & _verdict_delta().isNotNull(), 1
            )
            update_delta = F.when(F.col("op") == UPDATE, _verdict_delta())
            deltas = {
                "item": {"corrected": update_delta, "deleted": delete_flag},
                "owner": {"spent": _verdict_delta()},
            }
            for key in deltas.keys() & groups.keys():
                df = df.join(
                    _sum_preceding_parts(verdicts_df, key, deltas[key], is_committed),
                    [key, "turn", "part"],
                    "left",
                )
                state_fields |= {name: coalesce_zero(name) for name in deltas[key]}
        cross_block = _cross_block_state(**state_fields)
        return df.withColumns(
            {"is_due": cross_block != F.col("outside"), "outside": cross_block}
        ).select(*columns)


def _materialize_if_sliced(groups: OrderedGroups, df: DataFrame) -> DataFrame:
    """Materialize `df` if any group is sliced, because slicing reads its input twice."""
    return materialize(df) if groups.cuts else df


def _verdict_delta() -> Column:
    return F.col("verdict").try_cast("long")


def _cross_block_state(**overrides: Column) -> Column:
    """Build a struct with whether the transaction `fails` in another block, and earlier blocks' item and owner deltas."""
    defaults = {"fails": F.lit(False)} | dict.fromkeys(
        ["corrected", "deleted", "spent"], F.lit(0).cast("long")
    )
    return F.struct(
        *(value.alias(name) for name, value in (defaults | overrides).items())
    )


def _assign_blocks(df: DataFrame, block: Column) -> DataFrame:
    return df.withColumns(
        {name: block[name] for name in _BLOCK_COLUMNS} | {"is_due": F.lit(True)}
    )


def _sum_preceding_parts(
    df: DataFrame, key: str, deltas: dict[str, Column], is_committed: Column
) -> DataFrame:
    """For each `key`, `turn` and `part`, sum the `deltas` over the key's preceding parts.

    A transaction sees committed deltas and its own uncommitted ones. The windows have one row per block.
    """

    def sum_preceding(sums_df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy("part")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return sums_df.select(
            *keys,
            "part",
            *(
                F.sum(prefix + name).over(window).alias(prefix + name)
                for name in deltas
            ),
        )

    committed_df = df.groupBy(key, "part").agg(
        *(
            F.sum(F.when(is_committed, delta)).alias(name)
            for name, delta in deltas.items()
        )
    )
    uncommitted_sums = (
        F.sum(F.when(~is_committed, delta)).alias(f"own_{name}")
        for name, delta in deltas.items()
    )
    uncommitted_df = sum_preceding(
        df.groupBy(key, "turn", "part").agg(*uncommitted_sums),
        key,
        "turn",
        prefix="own_",
    )
    joined_df = uncommitted_df.join(sum_preceding(committed_df, key), [key, "part"])
    return joined_df.select(
        key,
        "turn",
        "part",
        *(
            (coalesce_zero(name) + coalesce_zero(f"own_{name}")).alias(name)
            for name in deltas
        ),
    )
