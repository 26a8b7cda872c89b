"""One check per constraint type in `waybill.schema`. Each violation identifies its table, column and row."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.constraints import (
    DOMAIN,
    LENGTH,
    NOT_NULL,
    OVERFLOW,
    RANGE,
    Constraint,
    build_row_constraints,
)
from waybill.operators.joins import prepare_for_skew_join
from waybill.schema import (
    CHANGE_LOGS,
    CORE_TABLES,
    HIER,
    MAINTENANCE,
    MAINTENANCE_CHANGES,
    PAYMENTS,
    SHIPMENT_CHANGES,
    TOTAL,
    TRIPLE,
    Table,
)
from waybill.sources.inputs import Source, read_table

DetailColumnsBuilder = Callable[[Constraint], Iterable[Column]]


def _find_violations(
    df: DataFrame,
    table: Table,
    rules: list[Constraint],
    build_details: DetailColumnsBuilder,
) -> DataFrame:
    """Return one record per row and violated rule, using a single scan that allows predicate pushdown."""
    rule_results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.col(table.id).alias("row_id"),
            *build_details(rule),
            rule.broken.alias("broken"),
        )
        for rule in rules
    ]
    has_violation = F.lit(False)
    for rule in rules:
        has_violation |= rule.broken
    exploded = df.filter(has_violation).select(
        F.lit(table.name).alias("table_name"), F.inline(F.array(*rule_results))
    )
    return exploded.filter(F.col("broken")).drop("broken")


def _audit_core_tables(
    spark: SparkSession, source: Source, kind: str, build_details: DetailColumnsBuilder
) -> DataFrame:
    violations = [
        _find_violations(read_table(spark, source, table), table, rules, build_details)
        for table in CORE_TABLES
        if (rules := build_row_constraints(table.fields, [kind]))
    ]
    return reduce(DataFrame.unionByName, violations)


def _location_columns(table: Table, column: str) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(table.id).alias("row_id"),
    ]


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Report nulls in the required columns of the six core tables."""
    return _audit_core_tables(spark, source, NOT_NULL, lambda rule: [])


def check_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Report statuses, route types and payment methods that do not exactly match an allowed value."""
    return _audit_core_tables(
        spark, source, DOMAIN, lambda rule: [F.col(rule.column).alias("bad_value")]
    )


def check_range(spark: SparkSession, source: Source) -> DataFrame:
    """Report capacities, distances, years of experience, costs and amounts below their allowed range."""
    return _audit_core_tables(
        spark,
        source,
        RANGE,
        lambda rule: [F.col(rule.column).cast(TOTAL).alias("bad_value")],
    )


def check_type_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Report strings that exceed their column length, and change log amounts that overflow their target type."""
    length_violations = _audit_core_tables(
        spark, source, LENGTH, lambda rule: [F.lit("too_long").alias("rule")]
    )

    bills = read_table(spark, source, MAINTENANCE_CHANGES)
    payments = read_table(spark, source, SHIPMENT_CHANGES).select(
        "change_id", "payment.amount"
    )
    payment_rules = [
        rule._replace(column=f"payment.{rule.column}")
        for rule in build_row_constraints(PAYMENTS.fields, [OVERFLOW])
    ]
    overflow_violations = [
        _find_violations(
            df, log_table, rules, lambda rule: [F.lit(rule.kind).alias("rule")]
        )
        for df, log_table, rules in (
            (
                bills,
                MAINTENANCE_CHANGES,
                build_row_constraints(MAINTENANCE.fields, [OVERFLOW]),
            ),
            (payments, SHIPMENT_CHANGES, payment_rules),
        )
    ]
    return length_violations.unionByName(
        reduce(DataFrame.unionByName, overflow_violations).distinct()
    )


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and duplicate primary keys, single or composite, in tables without auto-increment keys."""
    tables = (HIER, TRIPLE, *CHANGE_LOGS)
    max_key_size = max(table.key_size for table in tables)

    def find_invalid_keys(table: Table) -> DataFrame:
        has_null = F.array_contains(
            F.array(*(F.col(name).isNull() for name in table.key)), True
        )
        key_parts = [F.col(name) for name in table.key] + [F.lit(None)] * (
            max_key_size - table.key_size
        )
        return (
            read_table(spark, source, table)
            .groupBy(*table.key)
            .agg(F.count("*").alias("row_count"))
            .filter(has_null | (F.col("row_count") > 1))
            .select(
                F.lit(table.name).alias("table_name"),
                *(
                    part.cast("string").alias(f"key_{position}")
                    for position, part in enumerate(key_parts, 1)
                ),
                F.when(has_null, "null_key").otherwise("duplicate_key").alias("rule"),
                "row_count",
            )
        )

    return reduce(DataFrame.unionByName, map(find_invalid_keys, tables))


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Report every row with a duplicate value in a unique column: plate, licence or a payment's shipment id."""

    def find_duplicates(table: Table, column: str) -> DataFrame:
        df = read_table(spark, source, table)
        duplicate_values = (
            df.groupBy(column)
            .agg(F.count("*").alias("holders"))
            .filter(F.col("holders") > 1)
        )
        return df.join(prepare_for_skew_join(duplicate_values), column).select(
            *_location_columns(table, column),
            F.col(column).cast("string").alias("shared_value"),
            "holders",
        )

    violations = [
        find_duplicates(table, field.name)
        for table in CORE_TABLES
        for field in table.fields
        if field.unique
    ]
    return reduce(DataFrame.unionByName, violations)


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report shipments, bills and payments that reference a missing parent row.

    Each foreign key is checked with a separate anti join, which needs only two columns.
    """
    orphans = [
        read_table(spark, source, table)
        .filter(F.col(field.name).isNotNull())
        .join(read_table(spark, source, field.parent), field.name, "left_anti")
        .select(
            *_location_columns(table, field.name), F.col(field.name).alias("missing_id")
        )
        for table in CORE_TABLES
        for field in table.foreign_keys
    ]
    return reduce(DataFrame.unionByName, orphans)
