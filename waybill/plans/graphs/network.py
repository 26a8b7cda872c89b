"""Graph queries over the route network and the vehicle-driver network formed by shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.nulls import all_not_null
from waybill.operators.components import connected_components
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.paths import shortest_distances
from waybill.plans.measures import delivered
from waybill.schema import DRIVERS, ROUTES, SHIPMENTS, VEHICLES
from waybill.session import materialize
from waybill.sources.inputs import Source, read_table, read_tables


def route_network_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shortest distance from the hub to every reachable location, treating routes as directed edges.

    The hub is the location with the most outgoing routes. `legs` is the minimum number of routes
    in a path of the shortest distance.
    """
    edges = (
        read_table(spark, source, ROUTES)
        .filter(
            all_not_null("start_location", "end_location") & (F.col("distance_km") > 0)
        )
        .select("start_location", "end_location", "distance_km")
        .toDF("source", "target", "length")
    )
    hub = (
        edges.groupBy(F.col("source").alias("node"))
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(1)
    )
    return shortest_distances(edges, hub).toDF("location", "distance_km", "legs")


def crew_pools(spark: SparkSession, source: Source) -> DataFrame:
    """Group vehicles and drivers into pools that share no deliveries and can be planned independently.

    A pool is identified by its lowest vehicle ID. Each driver is mapped to the lowest-ID vehicle
    they drove, so connected components can run on a vehicle-only graph.
    """
    shipments, vehicles, drivers = read_tables(
        spark, source, SHIPMENTS, VEHICLES, DRIVERS
    )
    crews = materialize(
        delivered(shipments)
        .select("vehicle_id", "driver_id")
        .distinct()
        .join(vehicles, "vehicle_id", "left_semi")
        .join(drivers, "driver_id", "left_semi")
    )
    driver_nodes = crews.groupBy("driver_id").agg(F.min("vehicle_id").alias("node"))
    edges = (
        crews.join(prepare_for_skew_join(driver_nodes), "driver_id", "left")
        .select("vehicle_id", "node")
        .toDF("source", "target")
    )
    vehicle_pools = connected_components(edges).withColumnRenamed("label", "pool_id")

    def select_members(df: DataFrame, member_type: str, id_column: str) -> DataFrame:
        return df.select(
            F.lit(member_type).alias("member_type"),
            F.col(id_column).alias("member_id"),
            "pool_id",
        )

    driver_members = select_members(
        driver_nodes.join(vehicle_pools, "node"), "driver", "driver_id"
    )
    members = materialize(
        select_members(vehicle_pools, "vehicle", "node").union(driver_members)
    )
    pool_sizes = members.groupBy("pool_id").agg(
        *(
            F.count_if(F.col("member_type") == member_type).alias(
                f"pool_{member_type}s"
            )
            for member_type in ("vehicle", "driver")
        )
    )
    return members.join(prepare_for_skew_join(pool_sizes), "pool_id", "left").select(
        *members.columns, "pool_vehicles", "pool_drivers"
    )
