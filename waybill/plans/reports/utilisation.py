"""Vehicle and driver utilisation and booking conflicts, computed without self-joining trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import MICROS_PER_HOUR, to_micros
from waybill.functions.nulls import all_not_null, coalesce_zero
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.ordered import OrderedGroups, max_before, sum_before
from waybill.plans.measures import trips
from waybill.schema import MAINTENANCE, SHIPMENTS, VEHICLES
from waybill.sources.inputs import Source, read_table, read_tables

# A vehicle's maintenance days are encoded as one bitmask per block of this many days.
_DAYS_PER_BLOCK = 60


def _trips_with_micros(shipments: DataFrame) -> DataFrame:
    return trips(shipments).withColumns(
        {"start": to_micros(F.col("start_date")), "end": to_micros(F.col("end_date"))}
    )


def vehicle_busy_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vehicle's total busy time, with overlapping trips merged, and its longest idle gap.

    Trips are ordered by start time. A trip begins a new busy period if it starts after all earlier
    trips have ended, and contributes only the part of its duration that they do not cover.
    """
    vehicles, shipments = read_tables(spark, source, VEHICLES, SHIPMENTS)
    intervals = _trips_with_micros(shipments).filter(all_not_null("vehicle_id"))
    with_busy_until = OrderedGroups.of(
        intervals, ["vehicle_id"], ["start", "shipment_id"]
    ).running(intervals, {"busy_until": max_before("end")})
    gap = F.col("start") - F.col("busy_until")
    per_vehicle = with_busy_until.groupBy("vehicle_id").agg(
        F.count("*").alias("trips"),
        (F.count_if(gap > 0) + 1).alias("busy_periods"),
        F.sum(
            F.greatest(F.col("end") - F.greatest("start", "busy_until"), F.lit(0))
        ).alias("busy"),
        F.max(F.when(gap > 0, gap)).alias("longest_gap"),
    )
    return vehicles.join(per_vehicle, "vehicle_id", "left").select(
        "vehicle_id",
        coalesce_zero("trips").alias("trips"),
        coalesce_zero("busy_periods").alias("busy_periods"),
        (coalesce_zero("busy") / MICROS_PER_HOUR).alias("busy_hours"),
        (F.col("longest_gap") / MICROS_PER_HOUR).alias("longest_idle_hours"),
    )


def double_booked_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips that overlap other trips of the same vehicle or driver, with the overlap count.

    The count is the number of trips that start before this one ends, minus those that have ended by
    its start, minus the trip itself. Both terms are running sums over the resource's start and end
    events in time order (a sweep line).
    """
    events = (
        _trips_with_micros(read_table(spark, source, SHIPMENTS))
        .withColumn("is_vehicle", F.explode(F.lit([1, 0])))
        .withColumn("is_start", F.explode(F.lit([1, 0])))
        .select(
            "is_vehicle",
            F.when(F.col("is_vehicle") == 1, F.col("vehicle_id"))
            .otherwise(F.col("driver_id"))
            .alias("resource_id"),
            F.when(F.col("is_start") == 1, F.col("start"))
            .otherwise(F.col("end"))
            .alias("at"),
            "is_start",
            "shipment_id",
        )
        .filter(F.col("resource_id").isNotNull())
    )
    # End events sort first on equal timestamps, so back-to-back trips do not count as overlapping.
    running_counts = OrderedGroups.of(
        events, ["is_vehicle", "resource_id"], ["at", "is_start", "shipment_id"]
    ).running(
        events,
        {"started": sum_before("is_start"), "ended": sum_before(1 - F.col("is_start"))},
    )
    overlap_contribution = F.when(
        F.col("is_start") == 1, -F.col("ended") - 1
    ).otherwise(F.col("started"))
    resource_type = F.when(F.col("is_vehicle") == 1, "vehicle").otherwise("driver")
    return (
        running_counts.groupBy("is_vehicle", "resource_id", "shipment_id")
        .agg(F.sum(overlap_contribution).alias("overlapping_trips"))
        .filter(F.col("overlapping_trips") > 0)
        .select(
            "shipment_id",
            resource_type.alias("resource"),
            "resource_id",
            "overlapping_trips",
        )
    )


def _epoch_day(time: str) -> Column:
    return F.unix_date(F.to_date(time))


def _block_index(epoch_day: Column) -> Column:
    return F.floor(epoch_day / _DAYS_PER_BLOCK).cast("int")


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def shipments_during_maintenance(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips made on days when their vehicle was in maintenance and should have been unavailable.

    Each trip joins to at most one bitmask row per calendar block it spans (usually just one),
    so join fan-out does not depend on how many bills its vehicle has.
    """
    shipments, maintenance = read_tables(spark, source, SHIPMENTS, MAINTENANCE)
    maintenance_day, start_day, end_day = map(
        _epoch_day, ("maintenance_date", "start_date", "end_date")
    )
    maintenance_masks = maintenance.groupBy(
        "vehicle_id", _block_index(maintenance_day).alias("block")
    ).agg(
        F.bit_or(_bit_mask(F.pmod(maintenance_day, _DAYS_PER_BLOCK))).alias(
            "in_workshop"
        )
    )
    trip_blocks = trips(shipments).withColumn(
        "block", F.explode(F.sequence(_block_index(start_day), _block_index(end_day)))
    )

    block_start = F.col("block") * _DAYS_PER_BLOCK
    trip_mask = _bit_mask(
        F.least(end_day + 1 - block_start, F.lit(_DAYS_PER_BLOCK))
    ) - _bit_mask(F.greatest(start_day - block_start, F.lit(0)))
    overlap_mask = F.col("clashes")
    lowest_set_bit = F.bit_count(overlap_mask.bitwiseAND(-overlap_mask) - 1)
    return (
        trip_blocks.join(
            prepare_for_skew_join(maintenance_masks), ["vehicle_id", "block"]
        )
        .withColumn("clashes", trip_mask.bitwiseAND(F.col("in_workshop")))
        .filter(overlap_mask != 0)
        .groupBy("shipment_id", "vehicle_id")
        .agg(
            F.sum(F.bit_count(overlap_mask)).alias("workshop_days"),
            F.date_from_unix_date(F.min(block_start + lowest_set_bit)).alias(
                "first_workshop_day"
            ),
        )
    )
