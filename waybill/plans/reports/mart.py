"""A denormalized table of all shipments, for tracking and for analysis without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import to_micros
from waybill.functions.money import cast_to_total
from waybill.functions.nulls import all_not_null, coalesce_zero
from waybill.operators.changelog import filter_by_op
from waybill.operators.ordered import OrderedGroups, max_before
from waybill.plans.measures import with_payments
from waybill.schema import (
    DELETE,
    DRIVERS,
    OPS,
    PAYMENTS,
    ROUTES,
    SHIPMENTS,
    VEHICLE_CHANGES,
    VEHICLES,
)
from waybill.session import new_scratch_path
from waybill.sources.inputs import read_table
from waybill.sources.stores import Stores, open_store

MART = "shipment_mart"

_MIN_TIMESTAMP_MICROS = -(2**63)


def with_vehicle_at_departure(
    shipments: DataFrame, vehicles: DataFrame, log: DataFrame
) -> DataFrame:
    """Add the vehicle's `plate_no`, `vehicle_type` and `vehicle_status` as of each shipment's start date.

    The values come from the latest change at or before that time, and are null if it is a delete. With
    no such change or no start date, they fall back to `vehicles`. The as-of join unions changes and
    shipments into one timeline per vehicle instead of pairing them, and large timelines are sliced.
    """
    attributes = F.struct(
        "plate_no",
        F.col("type").alias("vehicle_type"),
        F.col("status").alias("vehicle_status"),
    )
    changes = filter_by_op(log, *OPS).filter(all_not_null("vehicle_id", "changed_at"))
    changes = changes.select(
        "vehicle_id",
        to_micros(F.col("changed_at")).alias("moment"),
        F.lit(0).alias("is_shipment"),
        F.col("change_id").alias("id"),
        F.struct(
            "changed_at",
            "change_id",
            F.when(F.col("op") != DELETE, attributes).alias("vehicle"),
        ).alias("change"),
    )
    departure = F.coalesce(to_micros(F.col("start_date")), F.lit(_MIN_TIMESTAMP_MICROS))
    trips = shipments.withColumns(
        {"moment": departure, "is_shipment": F.lit(1), "id": F.col("shipment_id")}
    )
    events = trips.unionByName(changes, allowMissingColumns=True)

    by_vehicle = OrderedGroups.of(
        events, ["vehicle_id"], ["moment", "is_shipment", "id"]
    )
    with_last_change = by_vehicle.running(
        events, {"last": max_before("change")}
    ).filter(F.col("is_shipment") == 1)
    vehicle = F.when(F.isnull("last"), F.col("stored")).otherwise(F.col("last.vehicle"))
    return (
        with_last_change.join(
            vehicles.select("vehicle_id", attributes.alias("stored")),
            "vehicle_id",
            "left",
        )
        .withColumn("vehicle", vehicle)
        .select(*shipments.columns, "vehicle.*")
    )


def shipment_mart_build(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Publish every shipment with its driver, its route, its payments and its vehicle as of departure.

    The vehicle log is read from the input directory. An unmatched foreign key produces nulls and never
    drops the shipment. The result atomically replaces the `shipment_mart` table of the store at
    `mart_dir`, and is registered as a SQL view of the same name.
    """
    stores = stores or Stores.trial(spark, data_dir)
    shipments, vehicles, drivers, routes, payments = map(
        stores.read, (SHIPMENTS, VEHICLES, DRIVERS, ROUTES, PAYMENTS)
    )
    trips = with_vehicle_at_departure(
        shipments, vehicles, read_table(spark, data_dir, VEHICLE_CHANGES)
    )
    mart = (
        with_payments(trips, payments)
        .join(drivers, "driver_id", "left")
        .join(routes, "route_id", "left")
        .select(
            *trips.columns,
            F.col("full_name").alias("driver_name"),
            F.col("type").alias("route_type"),
            "distance_km",
            coalesce_zero("payments").alias("payment_count"),
            cast_to_total("paid").alias("paid_amount"),
        )
    )
    output = open_store(spark, mart_dir or new_scratch_path(spark, "mart"))
    output.refresh(lambda transaction: transaction.replace(MART, mart))
    output.link([MART])
    return spark.table(MART)
