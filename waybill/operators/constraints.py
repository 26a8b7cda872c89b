"""Enforce the constraints declared in `waybill.schema` using filters and joins over whole tables.

Parquet does not enforce constraints, so jobs validate rows here before writing them. As in SQL, a
null violates only NOT NULL and passes all other constraints.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from waybill.functions.nulls import all_not_null, coalesce_zero
from waybill.operators.joins import flag_matches, prepare_for_skew_join
from waybill.operators.membership import prefilter_if_large
from waybill.schema import CORE_TABLES, Field, Table

NOT_NULL, DOMAIN, RANGE, LENGTH, OVERFLOW = ROW_RULES = (
    "not_null",
    "domain",
    "range",
    "length",
    "overflow",
)
FOREIGN_KEY = "foreign_key"
PRIMARY_KEY = "primary_key"
UNIQUE = "unique"

NOT_FOUND = "not_found"
RESTRICTED = "restricted"
DELETED = "deleted"

TableReader = Callable[[Table], DataFrame]


class ConstraintViolationError(ValueError):
    """Raised when an entire write is rejected because a row violates a constraint."""


class Constraint(NamedTuple):
    """A constraint on one column. `broken` is true for rows that violate it, and false or null otherwise."""

    kind: str
    column: str
    broken: Column


def _build_field_constraints(field: Field) -> Iterable[Constraint]:
    value = F.col(field.name)
    if field.required:
        yield Constraint(NOT_NULL, field.name, value.isNull())
    if field.allowed:
        yield Constraint(DOMAIN, field.name, ~value.isin(*field.allowed))
    if field.above is not None:
        yield Constraint(RANGE, field.name, value <= field.above)
    if field.at_least is not None:
        yield Constraint(RANGE, field.name, value < field.at_least)
    if field.max_length is not None:
        yield Constraint(
            LENGTH, field.name, F.length(F.rtrim(value)) > field.max_length
        )
    if isinstance(field.type, DecimalType):
        yield Constraint(
            OVERFLOW,
            field.name,
            value.isNotNull() & value.try_cast(field.type).isNull(),
        )


def build_row_constraints(
    fields: Iterable[Field], kinds: Sequence[str] = ROW_RULES
) -> list[Constraint]:
    """Build the row-level constraints for `fields`, in the order of `kinds`."""
    rules = [
        rule
        for field in fields
        for rule in _build_field_constraints(field)
        if rule.kind in kinds
    ]
    return sorted(rules, key=lambda rule: kinds.index(rule.kind))


def reason(rules: Iterable[Constraint]) -> Column:
    """Return a row's violations as comma-separated `kind:column` entries, or null if there are none."""
    violations = F.concat_ws(
        ",", *(F.when(rule.broken, f"{rule.kind}:{rule.column}") for rule in rules)
    )
    return F.nullif(violations, F.lit(""))


def join_parent_tables(
    df: DataFrame, fields: Iterable[Field], read_table: TableReader
) -> tuple[DataFrame, list[Constraint]]:
    """Join `df` to its parent tables and return the result with the foreign key constraints to evaluate on it."""
    rules = []
    for field in fields:
        flag_col = f"_found_{field.name}"
        parent_keys = read_table(field.parent).select(
            F.col(field.parent.id).alias(field.name)
        )
        df = flag_matches(df, parent_keys, field.name, flag_col)
        rules.append(
            Constraint(
                FOREIGN_KEY,
                field.name,
                F.col(field.name).isNotNull() & ~F.col(flag_col),
            )
        )
    return df, rules


def validate(
    df: DataFrame,
    table: Table,
    read_table: TableReader,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Validate incoming rows against `table`, adding a rejection `reason` that is null for valid rows.

    Ids must be unique within `df`. A unique value already in `existing` stays with its current row;
    a new one goes to the row with the lowest id among those that pass all other constraints.
    """
    df, foreign_key_rules = join_parent_tables(
        df, [field for field in table.foreign_keys if not field.unique], read_table
    )
    rules = build_row_constraints(table.fields) + foreign_key_rules
    if existing is not None:
        df = flag_matches(df, existing, table.id, "_id_in_use")
        rules.append(Constraint(PRIMARY_KEY, table.id, F.col("_id_in_use")))
    for field in table.fields:
        if field.unique:
            conflicts = _find_conflicting_values(
                df,
                F.when(reason(rules).isNull(), F.col(table.id)),
                field,
                read_table,
                existing,
            )
            df = df.join(prepare_for_skew_join(conflicts), field.name, "left")
            conflict = F.col(f"_dispute_{field.name}")
            is_duplicate = (
                reason(rules).isNull()
                & ~conflict["orphaned"]
                & ~conflict["winner"].eqNullSafe(F.col(table.id))
            )
            rules += [
                Constraint(FOREIGN_KEY, field.name, conflict["orphaned"]),
                Constraint(UNIQUE, field.name, is_duplicate),
            ]
    return df.select(*table.columns, reason(rules).alias("reason"))


def _find_conflicting_values(
    df: DataFrame,
    candidate_id: Column,
    field: Field,
    read_table: TableReader,
    existing: DataFrame | None,
) -> DataFrame:
    """Return the values of a unique column that are duplicated, already in use or orphaned, with the `winner` id if any.

    Uniqueness and foreign key checks run once per value, so only the few conflicts are joined back to the rows.
    """
    name = field.name
    is_in_use = F.lit(False)
    is_orphaned = F.lit(False)
    values = df.groupBy(name).agg(
        F.count(candidate_id).alias("claims"), F.min(candidate_id).alias("first")
    )
    if existing is not None:
        values = flag_matches(values, existing.select(name).distinct(), name, "taken")
        is_in_use = F.col("taken")
    if field.parent:
        values, (rule,) = join_parent_tables(values, [field], read_table)
        is_orphaned = rule.broken
    conflict = F.struct(
        is_orphaned.alias("orphaned"),
        F.when(~is_in_use, F.col("first")).alias("winner"),
    )
    return values.filter((F.col("claims") > 1) | is_in_use | is_orphaned).select(
        name, conflict.alias(f"_dispute_{name}")
    )


def raise_if_invalid(validated: DataFrame, name: str) -> None:
    """Raise `ConstraintViolationError` if any row has a non-null `reason`."""
    invalid_row = validated.filter(F.col("reason").isNotNull()).first()
    if invalid_row:
        raise ConstraintViolationError(
            f"A row for {name} breaks {invalid_row['reason']}: {invalid_row}"
        )


def evaluate_deletes(
    requests: DataFrame, table: Table, read_table: TableReader
) -> DataFrame:
    """Determine whether the row for each distinct key in `requests` can be deleted from a core table.

    `outcome` is `not_found`, `restricted` or `deleted`. `blocking` counts the child rows that prevent
    a restricted delete, and `cascading` counts those that a successful delete cascades to.
    """
    key = table.id

    def select_keys_with_role(df: DataFrame, column: str, role: str) -> DataFrame:
        return df.select(F.col(column).alias(key), F.lit(role).alias("role"))

    child_references = [
        select_keys_with_role(
            read_table(child),
            field.name,
            "cascading" if field.deleted_with_parent else "blocking",
        )
        for child in CORE_TABLES
        for field in child.foreign_keys
        if field.parent == table
    ]
    # When `requests` is small, the optimizer pushes the semi join below the shuffle.
    requested_keys = requests.filter(all_not_null(key)).select(key).distinct()
    counts = (
        prefilter_if_large(
            reduce(
                DataFrame.unionByName,
                [
                    select_keys_with_role(read_table(table), key, "stored"),
                    *child_references,
                ],
            ),
            requests,
            key,
        )
        .groupBy(key)
        .agg(
            *(
                F.count_if(F.col("role") == role).alias(role)
                for role in ("stored", "blocking", "cascading")
            )
        )
        .join(requested_keys, key, "left_semi")
    )
    outcome = (
        F.when(coalesce_zero("stored") == 0, NOT_FOUND)
        .when(F.col("blocking") > 0, RESTRICTED)
        .otherwise(DELETED)
    )
    return requested_keys.join(counts, key, "left").select(
        key,
        outcome.alias("outcome"),
        F.when(outcome == RESTRICTED, F.col("blocking")).otherwise(0).alias("blocking"),
        F.when(outcome == DELETED, F.col("cascading")).otherwise(0).alias("cascading"),
    )


def deleted(outcomes: DataFrame) -> DataFrame:
    """Filter the output of `evaluate_deletes` to the deletes that succeed."""
    return outcomes.filter(F.col("outcome") == DELETED)
