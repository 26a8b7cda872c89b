"""Metrics shared across jobs, each aggregated to one row per key before it is joined.

Trips and bills are heavily skewed towards the placeholder vehicle used for all hired trucks.
Partial aggregation reduces that hot key to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import micros_between
from waybill.functions.money import cast_to_total, total
from waybill.functions.nulls import coalesce_zero
from waybill.schema import DELIVERED, DEPARTED_STATUSES, VEHICLE_TOTAL


def delivered(shipments: DataFrame) -> DataFrame:
    """Return the delivered shipments."""
    return shipments.filter(F.col("status") == DELIVERED)


def trips(shipments: DataFrame) -> DataFrame:
    """Return the departed shipments that have a known, positive duration."""
    return shipments.filter(
        F.col("status").isin(*DEPARTED_STATUSES)
        & (F.col("end_date") > F.col("start_date"))
    )


def transit_time_micros() -> Column:
    """Return a trip's transit time in microseconds."""
    return micros_between(F.col("start_date"), F.col("end_date"))


def with_distance(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `distance_km`, null where the route is unknown or its distance is not positive."""
    return shipments.join(
        routes.filter(F.col("distance_km") > 0).select("route_id", "distance_km"),
        "route_id",
        "left",
    )


def with_payments(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the payment count (`payments`) and total amount (`paid`), keeping one row per shipment."""
    payment_totals = payments.groupBy("shipment_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid")
    )
    return shipments.join(payment_totals, "shipment_id", "left")


def payments_with_vehicle_type(
    payments: DataFrame, shipments: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add `vehicle_type` to payments, dropping those with no matching vehicle. `payments` may be streaming."""
    return payments.join(
        shipments.select("shipment_id", "vehicle_id"), "shipment_id"
    ).join(
        vehicles.select("vehicle_id", F.col("type").alias("vehicle_type")), "vehicle_id"
    )


def aggregate_income_by(
    key: str, shipments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Sum shipment payments as `income`, grouped by a vehicle, driver or route `key`.

    Payments are nearly unique per shipment, so pre-aggregating them would save nothing. If one
    shipment has many, adaptive query execution can split the skewed partition of this plain inner join.
    """
    return (
        shipments.join(payments, "shipment_id")
        .groupBy(key)
        .agg(total("amount").alias("income"))
    )


def aggregate_vehicle_spending(maintenance: DataFrame) -> DataFrame:
    """Each vehicle's number of `bills` and `total_maintenance_cost`. The bills may be a stream."""
    return (
        maintenance.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("bills"), total("cost").alias(VEHICLE_TOTAL.name))
    )


def with_maintenance_totals(vehicles: DataFrame, maintenance: DataFrame) -> DataFrame:
    """The vehicles with `total_maintenance_cost` computed afresh from the bills, 0 if there is none."""
    total_column = VEHICLE_TOTAL.name
    vehicles = vehicles.drop(total_column)
    return vehicles.join(
        aggregate_vehicle_spending(maintenance), "vehicle_id", "left"
    ).select(*vehicles.columns, cast_to_total(total_column).alias(total_column))


def with_balance(
    vehicles: DataFrame,
    shipments: DataFrame,
    payments: DataFrame,
    maintenance: DataFrame,
) -> DataFrame:
    """The vehicles with their true `total_maintenance_cost`, `total_income` and `net_balance`."""
    vehicle_costs = with_maintenance_totals(vehicles, maintenance)
    return vehicle_costs.join(
        aggregate_income_by("vehicle_id", shipments, payments), "vehicle_id", "left"
    ).select(
        *vehicle_costs.columns,
        cast_to_total("income").alias("total_income"),
        cast_to_total(coalesce_zero("income") - F.col(VEHICLE_TOTAL.name)).alias(
            "net_balance"
        ),
    )


def aggregate_vehicle_downtime(maintenance: DataFrame) -> DataFrame:
    """Count each serviced vehicle's distinct maintenance days as `downtime_count`."""
    return (
        maintenance.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count_distinct(F.to_date("maintenance_date")).alias("downtime_count"))
    )
