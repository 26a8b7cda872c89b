"""Exact decimal arithmetic for money and distances, with no floating-point conversions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from waybill.functions.nulls import coalesce_zero
from waybill.schema import TOTAL


def cast_to_total(value: Column | str, data_type: DataType = TOTAL) -> Column:
    """Cast the value to `data_type` (`TOTAL` by default), replacing null with 0."""
    return coalesce_zero(value).cast(data_type)


def total(value: Column | str) -> Column:
    """Aggregate function: return the exact sum of the non-null values, or 0 if there are none."""
    return cast_to_total(F.sum(value))


def increase_by_rate(amount: Column, rate: Decimal) -> Column:
    """Increase the amount by `rate` (0.1 for 10%) and round to cents using HALF_UP (ties away from zero)."""
    return F.round(amount * F.lit(1 + rate), 2)


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (amount * 100).cast("long")
