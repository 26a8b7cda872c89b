"""Replay the vehicle change log as atomic transactions, under primary key, unique plate and restrict constraints.

Whether a change succeeds depends on which earlier ones were applied: they determine if its vehicle
exists and which vehicle holds its plate. This is resolved by fixed-point iteration. The initial state
assumes that no changes conflict, and each iteration evaluates all changes in parallel against the
previous iteration's results. Once the state converges it matches a sequential replay of the log,
because each result depends only on earlier changes and the first depends on none.

Each iteration resolves one more step of every chain of failures that cause or prevent one another. To
handle long chains, later iterations use the previous state only for the starting values of each log
segment, and fold the unconverged segments: sequentially within a segment, in parallel across segments.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.nulls import is_true, coalesce_zero
from waybill.operators.changelog import filter_by_op, with_transaction_order
from waybill.operators.constraints import (
    PRIMARY_KEY,
    RESTRICTED,
    UNIQUE,
    reason,
    build_row_constraints,
)
from waybill.operators.folds import (
    NO_MATCH,
    block_folder,
    build_step_result,
    let,
    empty_state_map,
    get_state_value,
    put_state_value,
)
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.mutations import delete_keys
from waybill.operators.ordered import (
    OrderedGroups,
    max_before,
    min_of_group,
    sum_before,
    sum_of_group,
)
from waybill.operators.replay import APPLIED, INVALID, ROLLED_BACK, applied
from waybill.plans.register.changes import apply_latest_changes, cascade_delete_bills
from waybill.schema import DELETE, INSERT, SHIPMENTS, UPDATE, VEHICLE_CHANGES, VEHICLES
from waybill.session import BLOCK_ROWS, get_int_setting, materialize
from waybill.sources.inputs import read_unprocessed_changes
from waybill.sources.store import Transaction
from waybill.sources.stores import Stores

JOURNAL = "vehicle_journal"
QUARANTINE = "vehicle_transaction_quarantine"

ID_TAKEN = f"{PRIMARY_KEY}:vehicle_id"
PLATE_TAKEN = f"{UNIQUE}:plate_no"

_ORDER_COLUMNS = ["turn", "change_id"]
# Typical logs converge within this many iterations. Folding gives the same results, at a higher cost per iteration.
_ITERATIONS_BEFORE_FOLD = 8


def _build_initial_state(
    changes: DataFrame, vehicles: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Join each change to the stored tables, encode plates as numeric ids, and set the optimistic initial state.

    `fault` is the constraint that the change violates regardless of earlier changes, provided it matches its vehicle.
    """
    plate_no = F.when(F.col("op").isin(INSERT, UPDATE), F.col("plate_no"))
    plates = materialize(
        changes.select(plate_no.alias("plate_no"), "change_id")
        .unionByName(vehicles.select("plate_no"), allowMissingColumns=True)
        .groupBy("plate_no")
        .agg(
            F.min("change_id").alias("plate"),
            F.count_if(F.isnull("change_id")).alias("stored_holders"),
        )
        .dropna()
    )
    stored = vehicles.join(plates, "plate_no", "left").select(
        "vehicle_id", F.struct("plate").alias("stored")
    )
    referenced = shipments.groupBy("vehicle_id").agg(
        F.lit(RESTRICTED).alias("restriction")
    )
    violation = F.when(F.col("op") == DELETE, F.col("restriction")).otherwise(
        reason(build_row_constraints(VEHICLES.fields))
    )
    with_plates = changes.withColumn("plate_no", plate_no).join(
        plates, "plate_no", "left"
    )
    return (
        with_plates.join(
            prepare_for_skew_join(stored.join(referenced, "vehicle_id", "full")),
            "vehicle_id",
            "left",
        )
        .select(
            *_ORDER_COLUMNS,
            "op",
            "vehicle_id",
            "plate",
            "stored",
            "stored_holders",
            violation.alias("fault"),
        )
        .withColumns({"acts": F.isnull("fault"), "commits": F.lit(True)})
    )


def _with_vehicle_state(state: DataFrame, by_vehicle: OrderedGroups) -> DataFrame:
    """Add the vehicle's state before each change: whether it is `present`, and its `old_plate`.

    A change sees the writes of committed transactions and of its own transaction, even if that later rolls back.
    """
    after_image = F.when(
        F.col("acts"),
        F.struct(*_ORDER_COLUMNS, (F.col("op") != DELETE).alias("present"), "plate"),
    )
    rows = by_vehicle.running(
        state,
        {
            "tried": max_before(after_image),
            "committed": max_before(F.when(F.col("commits"), after_image)),
        },
    )
    last_write = F.when(F.col("tried.turn") == F.col("turn"), F.col("tried")).otherwise(
        F.col("committed")
    )
    return rows.select(
        *state.columns,
        F.coalesce(last_write["present"], F.isnotnull("stored")).alias("present"),
        F.when(last_write.isNull(), F.col("stored.plate"))
        .otherwise(last_write["plate"])
        .alias("old_plate"),
    )


def _build_plate_deltas(rows: DataFrame) -> DataFrame:
    """Explode each change into deltas to the number of vehicles holding each plate.

    The first delta of a change carries the full change row. A rolled-back transaction reverses its deltas at its end.
    """
    plate_changed = F.col("acts") & ~F.col("plate").eqNullSafe(F.col("old_plate"))

    def build_delta(
        plate: str, is_rollback: int, amount: Column, change: Column
    ) -> Column:
        return F.struct(
            F.col(plate).alias("plate"),
            F.lit(is_rollback).alias("undoing"),
            amount.alias("amount"),
            change,
        )

    change = F.struct(*rows.columns).alias("change")
    null_change = F.lit(None).cast(rows.schema).alias("change")
    applied_delta = plate_changed.cast("int")
    rollback_delta = (plate_changed & ~F.col("commits")).cast("int")
    deltas = F.array(
        build_delta("plate", 0, applied_delta, change),
        build_delta("old_plate", 0, -applied_delta, null_change),
        build_delta("plate", 1, -rollback_delta, null_change),
        build_delta("old_plate", 1, rollback_delta, null_change),
    )
    return (
        rows.select(
            *_ORDER_COLUMNS, *{"stretch"}.intersection(rows.columns), F.inline(deltas)
        ).filter(
            F.isnotnull("change") | (F.isnotnull("plate") & (F.col("amount") != 0))
        )
        # The id of a change without a plate is never used as a plate id, so it is safe as a separate group key.
        .withColumn("plate", F.coalesce("plate", "change_id"))
    )


def _rejection_reason(
    change: Column, present: Column, old_plate: Column, holder_count: Column
) -> Column:
    """Return why a change is not applied, given its vehicle's state and its plate's `holder_count`, or null if it is."""
    op = change["op"]
    other_holders = holder_count - is_true(old_plate == change["plate"]).cast("int")
    matches = (op == INSERT) | (op.isin(UPDATE, DELETE) & present)
    conflict = F.when((op == INSERT) & present, ID_TAKEN).when(
        other_holders > 0, PLATE_TAKEN
    )
    return F.when(matches, F.coalesce(change["fault"], conflict)).otherwise(NO_MATCH)


def _assign_segments(state: DataFrame, by_txn: OrderedGroups) -> DataFrame:
    """Split the log into segments of whole transactions, adding the segment id as `stretch`.

    A transaction larger than the block size is not `foldable`, and each of its changes gets its own segment.
    """
    block_rows = get_int_setting(state.sparkSession, BLOCK_ROWS)
    indexed = materialize(
        OrderedGroups.of(state, [], _ORDER_COLUMNS).running(
            state, {"place": sum_before(F.lit(1))}
        )
    )
    rows = by_txn.running(
        indexed, {"first_place": min_of_group("place"), "size": sum_of_group(F.lit(1))}
    )
    foldable = F.col("size") <= block_rows
    segment_id = F.when(foldable, F.floor(F.col("first_place") / block_rows)).otherwise(
        -1 - F.col("place")
    )
    return materialize(
        rows.select(
            *state.columns, segment_id.alias("stretch"), foldable.alias("foldable")
        )
    )


def _fold_segments(rows: DataFrame) -> DataFrame:
    """Re-evaluate each segment's changes in order, from the vehicle and plate state at the start of the segment.

    Only segments with a result that differs from the previous state can be unconverged. The others pass through.
    """

    def evaluate_change(acc: Column, change: Column) -> Column:
        def add_delta(plates: Column, plate: Column, delta: int) -> Column:
            return let(
                plates,
                lambda counts: put_state_value(
                    counts, plate, get_state_value(counts, plate, F.lit(0)) + delta
                ),
            )

        def apply_to_vehicle(vehicle: Column) -> Column:
            holder_count = change["opening_holders"] + get_state_value(
                acc["plates"], change["plate"], F.lit(0)
            )
            after_image = F.struct(
                (change["op"] != DELETE).alias("present"),
                change["plate"].alias("old_plate"),
            )
            next_acc = F.struct(
                put_state_value(
                    acc["vehicles"], change["vehicle_id"], after_image
                ).alias("vehicles"),
                add_delta(
                    add_delta(acc["plates"], change["plate"], 1),
                    vehicle["old_plate"],
                    -1,
                ).alias("plates"),
            )
            rejection_expr = _rejection_reason(
                change, vehicle["present"], vehicle["old_plate"], holder_count
            )
            return let(
                rejection_expr,
                lambda rejection: build_step_result(
                    rejection, F.lit(APPLIED), acc, next_acc
                ),
            )

        return let(
            get_state_value(acc["vehicles"], change["vehicle_id"], change["opening"]),
            apply_to_vehicle,
        )

    vehicles = empty_state_map("struct<present: boolean, old_plate: long>")
    plates = empty_state_map("long")
    initial_acc = F.struct(vehicles.alias("vehicles"), plates.alias("plates"))
    segment_window = Window.partitionBy("stretch", "vehicle_id").orderBy(
        *_ORDER_COLUMNS
    )
    initial_vehicle = F.first(F.struct("present", "old_plate")).over(segment_window)
    fold = block_folder(
        ["stretch"],
        initial_acc,
        evaluate_change,
        is_doomed=lambda change: F.lit(False),
        is_due="foldable",
    )

    rows = materialize(rows)
    result_changed = F.col("foldable") & (
        (F.col("verdict") == APPLIED) != F.col("acts")
    )
    unconverged = materialize(rows.filter(result_changed).select("stretch").distinct())
    folded = fold(
        rows.join(unconverged, "stretch", "left_semi").withColumn(
            "opening", initial_vehicle
        )
    )
    return rows.join(unconverged, "stretch", "left_anti").unionByName(
        folded.drop("opening")
    )


def _sweep(
    state: DataFrame,
    by_vehicle: OrderedGroups,
    by_plate: OrderedGroups,
    by_txn: OrderedGroups,
) -> DataFrame:
    """Run one iteration. Return each change's new state, its transaction's `failure`, and whether it was `revised`."""
    rows = _with_vehicle_state(state, by_vehicle)
    has_segments = "stretch" in state.columns
    # Slicing a large group reads its input twice.
    deltas = _build_plate_deltas(materialize(rows) if by_plate.cuts else rows)
    deltas = by_plate.running(deltas, {"moved": sum_before("amount")})
    change = F.col("change")
    holder_count = F.col("change.stored_holders") + F.col("moved")
    result_cols = {
        "verdict": F.coalesce(
            _rejection_reason(
                change, change["present"], change["old_plate"], holder_count
            ),
            F.lit(APPLIED),
        )
    }
    if has_segments:
        segment_window = Window.partitionBy("stretch", "plate").orderBy(*by_plate.order)
        preceding_rows = segment_window.rowsBetween(Window.unboundedPreceding, -1)
        result_cols["opening_holders"] = holder_count - coalesce_zero(
            F.sum("amount").over(preceding_rows)
        )
    rows = (
        deltas.withColumns(result_cols)
        .filter(change.isNotNull())
        .select("change.*", *result_cols)
    )
    rows = _fold_segments(rows) if has_segments else rows
    rows = rows.withColumn(
        "reason", F.when(~F.col("verdict").isin(APPLIED, NO_MATCH), F.col("verdict"))
    )

    first_failure = min_of_group(
        F.when(F.isnotnull("reason"), F.struct("change_id", "reason"))
    )
    rows = by_txn.running(
        materialize(rows) if by_txn.cuts else rows, {"failure": first_failure}
    )
    is_applied = F.col("verdict") == APPLIED
    is_committed = F.isnull("failure")
    state_changed = (is_applied != F.col("acts")) | (is_committed != F.col("commits"))
    evaluated = rows.withColumns(
        {"acts": is_applied, "commits": is_committed, "revised": state_changed}
    )
    return materialize(evaluated.select(*state.columns, "failure", "revised"))


def evaluate_vehicle_changes(
    log: DataFrame, vehicles: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add `turn` (transaction order), `outcome` and `reason` to the log. Transactions are ordered by their first change.

    An insert requires an unused id, an inserted or updated row requires a plate that no other vehicle
    holds at that point, and a deleted vehicle must have no shipments. An update or delete of a missing
    vehicle is a no-op, marked `no_match`. The first failing change of a transaction is `invalid`, its
    other changes are `rolled_back`, and all of them get that failure's `reason`.
    """
    changes = materialize(with_transaction_order(log.distinct(), log))
    state = materialize(_build_initial_state(changes, vehicles, shipments))

    row_count = state.count()
    plate_writes = state.filter(F.isnotnull("plate")).withColumn("undoing", F.lit(0))
    groupings = (
        OrderedGroups.of(state, ["vehicle_id"], _ORDER_COLUMNS, row_count),
        OrderedGroups.of(
            plate_writes, ["plate"], ["turn", "undoing", "change_id"], row_count
        ),
        OrderedGroups.of(state, ["turn"], ["change_id"], row_count),
    )
    for iteration in count(1):
        evaluated = _sweep(state, *groupings)
        if evaluated.filter(F.col("revised")).isEmpty():
            break
        state = evaluated.select(*state.columns)
        if iteration == _ITERATIONS_BEFORE_FOLD:
            state = _assign_segments(state, groupings[-1])

    outcome = (
        F.when(F.col("change_id") == F.col("failure.change_id"), INVALID)
        .when(~F.col("commits"), ROLLED_BACK)
        .when(F.col("acts"), APPLIED)
        .otherwise(NO_MATCH)
    )
    return changes.join(
        evaluated.select("change_id", outcome.alias("outcome"), "failure.reason"),
        "change_id",
    )


def journal_vehicle_log(
    transaction: Transaction, stores: Stores, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Evaluate and journal the unprocessed changes. Return the updated vehicles and the applied deletes."""
    vehicles = stores.read(VEHICLES)
    log = read_unprocessed_changes(
        stores.operations, JOURNAL, data_dir, VEHICLE_CHANGES
    )
    evaluated = transaction.append(
        JOURNAL, evaluate_vehicle_changes(log, vehicles, stores.read(SHIPMENTS))
    )
    transaction.append(QUARANTINE, evaluated.filter(F.isnotnull("reason")))
    # A vehicle that is deleted and reinserted starts without its previous total.
    deletes = filter_by_op(applied(evaluated), DELETE)
    return (
        apply_latest_changes(
            delete_keys(vehicles, deletes, "vehicle_id"),
            applied(evaluated),
            _ORDER_COLUMNS,
        ),
        deletes,
    )


def vehicle_transactions(
    spark: SparkSession, data_dir: str, stores: Stores | None = None
) -> DataFrame:
    """Replay the vehicle log in order as atomic transactions. A released plate can be reused immediately.

    Rows of rolled-back transactions are quarantined, and vehicle deletes cascade to their bills.
    Returns whether each transaction committed, its first failing change and the `broken_rule`
    (`invalid`, `primary_key`, `unique` or `restricted`), and how many of its changes were `applied`.
    """
    stores = stores or Stores.trial(spark, data_dir)

    def apply_log(transaction: Transaction) -> None:
        vehicles, _ = journal_vehicle_log(transaction, stores, data_dir)
        transaction.replace(VEHICLES.name, vehicles)

    evaluated = stores.operations.commit("run-vehicle-transactions", apply_log).written(
        JOURNAL
    )
    cascade_delete_bills(
        stores, filter_by_op(applied(evaluated), DELETE), "cascade-committed-deletes"
    )

    reason_col = F.col("reason")
    outcome = F.col("outcome")
    rule = F.when(
        reason_col.isin(ID_TAKEN, PLATE_TAKEN, RESTRICTED),
        F.substring_index(reason_col, ":", 1),
    ).otherwise(INVALID)
    return evaluated.groupBy("txn_id").agg(
        F.every(reason_col.isNull()).alias("committed"),
        F.min(F.when(outcome == INVALID, F.col("change_id"))).alias("failed_change_id"),
        F.min(F.when(outcome == INVALID, rule)).alias("broken_rule"),
        F.count_if(outcome == APPLIED).alias("applied"),
    )
