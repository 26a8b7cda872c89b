"""Queries and transitive inference over facts stored as subject-predicate-object triples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import parse_number, parse_timestamp
from waybill.operators.paths import (
    top_n_simple_paths,
    build_edges,
    reachable,
    reachable_from,
)
from waybill.schema import ID, INTEGER, TRIPLE, VEHICLES
from waybill.sources.inputs import Source, read_table, read_tables

IS_A = "isA"
AXLE_COUNT = "axleCount"
REGISTERED_ON = "registeredOn"

_INFERENCE_COLUMN_MAPPING = {"source": "subject", "target": "inferred_object"}


def _read_predicate_edges(
    spark: SparkSession, source: Source, predicate: str
) -> DataFrame:
    return build_edges(
        read_table(spark, source, TRIPLE).filter(F.col("p") == predicate), "s", "o"
    )


def isa_inference(
    spark: SparkSession, source: Source, predicate: str = IS_A, top: int = 10
) -> DataFrame:
    """Return the first `top` inferred relations by subject, depth and object, with one row per path."""
    return top_n_simple_paths(
        _read_predicate_edges(spark, source, predicate), top
    ).withColumnsRenamed(_INFERENCE_COLUMN_MAPPING)


def isa_closure(
    spark: SparkSession, source: Source, predicate: str = IS_A
) -> DataFrame:
    """Return every class that each term belongs to, with the shortest path length as `depth`."""
    return reachable(
        _read_predicate_edges(spark, source, predicate)
    ).withColumnsRenamed(_INFERENCE_COLUMN_MAPPING)


def vehicle_class_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return every vehicle with each class that its model belongs to, or with a null label if there is none."""
    vehicles = read_table(spark, source, VEHICLES).select(
        "vehicle_id", F.col("model").alias("source")
    )
    classes = reachable_from(_read_predicate_edges(spark, source, IS_A), vehicles)
    return vehicles.join(classes, "source", "left").select(
        "vehicle_id", F.col("target").alias("label"), "depth"
    )


def typed_vehicle_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse axle count and registration date facts into typed columns, and join them to their vehicles.

    IDs and values are stored as strings. Unparseable ones become null, and the fact is still returned.
    """
    triples, vehicles = read_tables(spark, source, TRIPLE, VEHICLES)
    predicate, value = F.col("p"), F.col("o")
    return (
        triples.filter(predicate.isin(AXLE_COUNT, REGISTERED_ON))
        .distinct()
        .join(vehicles, parse_number(F.col("s"), ID) == F.col("vehicle_id"), "left")
        .select(
            *TRIPLE.columns,
            "vehicle_id",
            "plate_no",
            F.when(predicate == AXLE_COUNT, parse_number(value, INTEGER)).alias(
                "axle_count"
            ),
            F.when(predicate == REGISTERED_ON, parse_timestamp(value)).alias(
                "registered_on"
            ),
        )
    )
