"""Lookup queries over the vehicle fleet and its related facts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.nulls import all_not_null
from waybill.functions.text import parse_number, parse_timestamp
from waybill.operators.changelog import filter_by_op
from waybill.operators.membership import prefilter_by_keys
from waybill.plans.graphs.facts import REGISTERED_ON
from waybill.schema import (
    CORE_TABLES,
    ID,
    INSERT,
    MAINTENANCE,
    MAINTENANCE_CHANGES,
    TIME,
    TRIPLE,
    VEHICLES,
)
from waybill.sources.inputs import Source, read_table, read_tables


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each core table."""
    counts = [
        read_table(spark, source, table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in CORE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def vehicle_preview(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Return the first `top` vehicles by id, as a sanity check after a load."""
    return read_table(spark, source, VEHICLES).orderBy("vehicle_id").limit(top)


def inspection_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return an inspection sheet with every vehicle marked as due and a null `inspected_at`."""
    return read_table(spark, source, VEHICLES).select(
        "vehicle_id",
        F.col("plate_no").alias("plate"),
        F.col("type").alias("vehicle_type"),
        F.lit("due").alias("inspection"),
        F.lit(None).cast(TIME).alias("inspected_at"),
    )


def vehicles_for_load(
    spark: SparkSession, source: Source, load_kg: int = 10_000
) -> DataFrame:
    """Return the active vehicles with a capacity of at least `load_kg`."""
    return read_table(spark, source, VEHICLES).filter(
        (F.col("status") == "Active") & (F.col("capacity") >= load_kg)
    )


def fleet_composition(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vehicle count and total capacity by type and status."""
    return (
        read_table(spark, source, VEHICLES)
        .groupBy("type", "status")
        .agg(
            F.count("*").alias("vehicle_count"),
            F.sum("capacity").alias("total_capacity"),
        )
    )


def never_serviced_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vehicles that have no maintenance bills."""
    vehicles, maintenance = read_tables(spark, source, VEHICLES, MAINTENANCE)
    return vehicles.join(
        maintenance.select("vehicle_id").distinct(), "vehicle_id", "left_anti"
    )


def vehicles_with_new_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vehicles referenced by inserts in the maintenance change log."""
    vehicles, change_log = read_tables(spark, source, VEHICLES, MAINTENANCE_CHANGES)
    referenced_ids = filter_by_op(change_log, INSERT).select("vehicle_id")
    return prefilter_by_keys(vehicles, referenced_ids, "vehicle_id").join(
        referenced_ids.distinct(), "vehicle_id", "left_semi"
    )


def vehicle_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the triples whose subject parses to the id of an existing vehicle."""
    triples, vehicles = read_tables(spark, source, TRIPLE, VEHICLES)
    keyed_triples = triples.withColumn(
        "vehicle_id", parse_number(F.col("s"), ID)
    ).filter(F.col("vehicle_id").isNotNull())
    matched = keyed_triples.join(vehicles, "vehicle_id")
    return matched.select(
        "vehicle_id",
        "plate_no",
        F.col("p").alias("predicate"),
        F.col("o").alias("reading"),
    )


def registration_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return parseable registration triples as typed columns, with `key_col` in the audit table's id format."""
    vehicle_id = parse_number(F.col("s"), ID)
    return (
        read_table(spark, source, TRIPLE)
        .filter(F.col("p") == REGISTERED_ON)
        .select(
            vehicle_id.alias("vehicle_id"),
            vehicle_id.cast("string").alias("key_col"),
            parse_timestamp(F.col("o")).alias("registered_on"),
        )
        .filter(all_not_null("vehicle_id", "registered_on"))
    )
