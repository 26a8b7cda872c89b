"""Streaming jobs for workshop bills: validation, vehicle status, totals and the spending limit.

Duplicate changes can arrive arbitrarily late, so a watermark cannot safely expire processed IDs.
Instead, each batch deduplicates against the output tables, reading only its own ID ranges. Per-vehicle
state is hash-partitioned, and a batch reads only the partitions for its own vehicles.
Every write also compacts small files, so the cost of a batch does not grow with the number of prior batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import total
from waybill.functions.nulls import coalesce_zero
from waybill.operators.changelog import filter_by_op
from waybill.operators.membership import prefilter_if_large
from waybill.operators.ordered import OrderedGroups
from waybill.plans.measures import aggregate_vehicle_spending, with_maintenance_totals
from waybill.plans.workshop.bills import (
    OK,
    group_by_vehicle_in_arrival_order,
    enforce_limit_on_inserts,
    filter_well_formed_inserts,
    validate_new_bills,
)
from waybill.plans.workshop.limits import active_threshold, read_spending_rules
from waybill.schema import (
    INSERT,
    MAINTENANCE,
    MAINTENANCE_CHANGES,
    UNDER_MAINTENANCE,
    VEHICLE_TOTAL,
    VEHICLES,
)
from waybill.session import run_concurrently, materialize, map_concurrently
from waybill.sources.inputs import read_stream
from waybill.sources.layout import HashPartitionedTable, RangePartitionedTable
from waybill.sources.stores import Stores
from waybill.streaming.sinks import (
    MicroBatch,
    run_idempotent_stream,
    upsert_streaming_aggregate,
)

GOOD_BILLS = "arrived_good_bills"
BAD_BILLS = "arrived_bad_bills"
ACCEPTED_BILLS = "arrived_accepted_bills"
REFUSED_BILLS = "arrived_refused_bills"
OPENING_TOTALS = "opening_vehicle_totals"
ACCEPTED_SPENDING = "arrived_accepted_spending"
STATUS_CHANGES = "vehicle_status_changes"
TOTALS = "running_vehicle_totals"


def stream_validate(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming bills, appending valid and invalid bills to separate tables.

    Returns each bill's verdict: `null_value`, `negative_cost`, `overflow`, `unknown_vehicle` or `ok`.
    """
    stores = stores or Stores.trial(spark, data_dir)
    support_store = stores.support
    vehicles_df = stores.read(VEHICLES)
    bills_df = filter_by_op(
        read_stream(spark, data_dir, MAINTENANCE_CHANGES, files_per_batch), INSERT
    )

    def validate_batch(batch: MicroBatch) -> None:
        candidate_vehicles_df = prefilter_if_large(
            vehicles_df, batch.rows, "vehicle_id"
        )
        validated_df = materialize(
            validate_new_bills(
                batch.new_changes(GOOD_BILLS, BAD_BILLS), candidate_vehicles_df
            )
        )
        batch.append_apart(validated_df, F.col("verdict") == OK, GOOD_BILLS, BAD_BILLS)

    support_store.create(
        dict.fromkeys(
            (GOOD_BILLS, BAD_BILLS), validate_new_bills(bills_df, vehicles_df).schema
        )
    )
    run_idempotent_stream(bills_df, support_store, "validate-bills", validate_batch)
    return (
        support_store.read(GOOD_BILLS)
        .union(support_store.read(BAD_BILLS))
        .select("change_id", "vehicle_id", "verdict")
    )


def stream_vehicle_status(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one status change per vehicle, to `Under Maintenance`, as its first valid bill arrives.

    The output table is the memory of which vehicles have changed. Spark's own deduplication would
    shuffle all of a busy vehicle's bills to one task before dropping them.
    """
    stores = stores or Stores.trial(spark, data_dir)
    operations_store = stores.operations
    bills_df = filter_well_formed_inserts(
        read_stream(spark, data_dir, MAINTENANCE_CHANGES, files_per_batch)
    )
    vehicles_table = RangePartitionedTable.of(operations_store, VEHICLES)
    status_changes_table = HashPartitionedTable(
        operations_store, STATUS_CHANGES, "vehicle_id"
    )
    change_columns = (
        "vehicle_id",
        F.col("status").alias("old_status"),
        F.lit(UNDER_MAINTENANCE).alias("new_status"),
    )

    def append_status_changes(batch: MicroBatch) -> None:
        first_seen_df = vehicles_table.look_up(batch.rows).join(
            status_changes_table.look_up(batch.rows), "vehicle_id", "left_anti"
        )
        status_changes_table.add(
            batch.transaction, materialize(first_seen_df.select(*change_columns))
        )

    operations_store.create(
        {STATUS_CHANGES: vehicles_table.read().select(*change_columns).schema}
    )
    run_idempotent_stream(
        bills_df.select("vehicle_id"),
        operations_store,
        STATUS_CHANGES,
        append_status_changes,
    )
    return status_changes_table.read()


def stream_vehicle_totals(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a running bill count and total cost per vehicle from the maintenance stream."""
    stores = stores or Stores.trial(spark, data_dir)
    totals_df = aggregate_vehicle_spending(
        read_stream(spark, data_dir, MAINTENANCE, files_per_batch)
    )
    return upsert_streaming_aggregate(totals_df, stores.support, TOTALS, ["vehicle_id"])


def stream_limit_guard(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Accept or reject each incoming bill by checking its vehicle's running total against the spending limit.

    Files must arrive in `change_id` order, except for duplicates. Accepted spending is stored in a
    state table committed atomically with the bills, so each batch can use the same parallel check as
    `limit_guard_inserts`, whereas per-vehicle streaming state would need one task per vehicle. Stored
    bills are aggregated at startup, and again on later runs only if they or the vehicles have changed.
    """
    stores = stores or Stores.trial(spark, data_dir)
    support_store = stores.support
    total_column = VEHICLE_TOTAL.name
    bills_df = filter_well_formed_inserts(
        read_stream(spark, data_dir, MAINTENANCE_CHANGES, files_per_batch)
    )
    threshold = active_threshold(read_spending_rules(stores, data_dir))

    def sum_spending_by_vehicle(spending_df: DataFrame) -> DataFrame:
        return spending_df.groupBy("vehicle_id").agg(total("spent").alias("spent"))

    def aggregate_bill_costs(accepted_df: DataFrame) -> DataFrame:
        return sum_spending_by_vehicle(accepted_df.withColumnRenamed("cost", "spent"))

    def enforce_limit(batch: MicroBatch) -> None:
        opening_totals_df, spending_df = map_concurrently(
            spark,
            lambda state_table: state_table.look_up(batch.rows),
            [opening_totals_table, spending_table],
        )
        totals_df = opening_totals_df.join(
            spending_df, "vehicle_id", "left"
        ).withColumn(total_column, F.col(total_column) + coalesce_zero("spent"))
        new_bills_df = batch.new_changes(ACCEPTED_BILLS, REFUSED_BILLS)
        decisions_df = materialize(
            enforce_limit_on_inserts(
                new_bills_df,
                totals_df,
                threshold,
                group_by_vehicle_in_arrival_order(batch.rows),
            )
        )
        run_concurrently(
            spark,
            lambda: batch.append_apart(
                decisions_df, F.col("accepted"), ACCEPTED_BILLS, REFUSED_BILLS
            ),
            lambda: spending_table.add(
                batch.transaction,
                aggregate_bill_costs(decisions_df.filter(F.col("accepted"))),
            ),
        )

    opening_totals_table = HashPartitionedTable(
        support_store, OPENING_TOTALS, "vehicle_id"
    )
    spending_table = HashPartitionedTable(
        support_store, ACCEPTED_SPENDING, "vehicle_id", fold=sum_spending_by_vehicle
    )
    source_fingerprint = f"{support_store.edition(MAINTENANCE.name)}-{stores.operations.edition(VEHICLES.name)}"
    fleet_totals_df = with_maintenance_totals(
        stores.read(VEHICLES).select("vehicle_id"), stores.read(MAINTENANCE)
    )
    support_store.commit(
        f"open-{source_fingerprint}",
        lambda transaction: opening_totals_table.replace(transaction, fleet_totals_df),
        run_id="guard-bills",
    )

    decisions_schema = enforce_limit_on_inserts(
        bills_df,
        fleet_totals_df,
        threshold,
        OrderedGroups(["vehicle_id"], ["change_id"]),
    ).schema
    output_schemas = dict.fromkeys((ACCEPTED_BILLS, REFUSED_BILLS), decisions_schema)
    support_store.create(
        output_schemas | {ACCEPTED_SPENDING: aggregate_bill_costs(bills_df).schema}
    )
    run_idempotent_stream(bills_df, support_store, "guard-bills", enforce_limit)
    all_decisions_df = support_store.read(ACCEPTED_BILLS).union(
        support_store.read(REFUSED_BILLS)
    )
    return all_decisions_df.select(
        "change_id", "vehicle_id", "total_before", "accepted"
    )
