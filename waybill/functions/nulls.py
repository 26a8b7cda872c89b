"""Column expressions for null handling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false, so it can be safely negated or stored."""
    return condition.eqNullSafe(True)
