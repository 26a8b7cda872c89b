"""Insert, update and delete operations as pure DataFrame transformations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import as_of_or_now
from waybill.functions.nulls import is_true
from waybill.operators.joins import prepare_for_skew_join
from waybill.schema import RUN_TIME_DEFAULT, Field


def _default_value(field: Field, as_of: datetime | None) -> Column:
    return (
        as_of_or_now(as_of)
        if field.default is RUN_TIME_DEFAULT
        else F.lit(field.default)
    ).cast(field.type)


def conform_to_schema(
    df: DataFrame, fields: Sequence[Field], as_of: datetime | None = None
) -> DataFrame:
    """Select, order and cast columns to match a table's schema before an insert.

    Missing columns are filled with their declared defaults. Explicit nulls are preserved.
    """
    input_columns = set(df.columns)
    return df.select(
        *(
            (
                F.col(field.name).cast(field.type)
                if field.name in input_columns
                else _default_value(field, as_of)
            ).alias(field.name)
            for field in fields
        )
    )


def add_column(df: DataFrame, field: Field, as_of: datetime | None = None) -> DataFrame:
    """Add a column if it does not exist, backfilling existing rows with its default."""
    return (
        df
        if field.name in df.columns
        else df.withColumn(field.name, _default_value(field, as_of))
    )


def update_where(
    df: DataFrame, condition: Column, assignments: dict[str, Column]
) -> DataFrame:
    """Update rows where `condition` is true. All assignments are evaluated against the original row."""
    schema = df.schema
    return df.withColumns(
        {
            name: F.when(condition, value.cast(schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame, source_df: DataFrame, key: str, assignments: dict[str, Column]
) -> DataFrame:
    """Update rows that match `source_df` on `key`, which must be unique in `source_df`.

    Assignments can reference target columns by name and source columns as `source.<name>`.
    """
    joined_df = target_df.join(
        source_df.select(key, F.struct(*source_df.columns).alias("source")), key, "left"
    )
    return update_where(joined_df, F.col("source").isNotNull(), assignments).select(
        *target_df.columns
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where `condition` is true. Rows where it evaluates to null are kept."""
    return df.filter(~is_true(condition))


def delete_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Delete rows whose `key` appears in `keys_df`, which may contain duplicates."""
    return df.join(
        prepare_for_skew_join(keys_df.select(key).distinct()), key, "left_anti"
    ).select(*df.columns)


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the source rows, replacing target rows with the same keys. Key comparison is null-safe."""
    source_keys_df = source_df.select(
        *(F.col(key).alias(f"_new_{key}") for key in keys)
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys]
    return target_df.join(source_keys_df, join_condition, "left_anti").unionByName(
        source_df
    )
