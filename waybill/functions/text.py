"""Strict parsers for string columns. Malformed input returns null instead of failing the job."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from waybill.schema import TIME

_DIGITS_PATTERN = r"\A[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Trim and parse a digits-only string as `data_type`. Return null if it is malformed or overflows."""
    return _cast_if_matches(text, _DIGITS_PATTERN, data_type)


def parse_timestamp(text: Column) -> Column:
    """Trim and parse a `YYYY-MM-DD` or `YYYY-MM-DD HH:MM:SS` string. Return null if it is invalid."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, TIME)


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters for comparison. Null becomes an empty string."""
    return F.translate(
        F.trim(F.coalesce(text, F.lit(""))), ascii_uppercase, ascii_lowercase
    )
