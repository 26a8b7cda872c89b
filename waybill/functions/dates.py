"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.schema import TIME

# Accounting cutoff date, which jobs use as the current time unless overridden.
DEFAULT_AS_OF = datetime(2025, 11, 1)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def as_of_or_now(as_of: datetime | None) -> Column:
    """Return `as_of` as a timestamp literal, or the session's current local timestamp if it is None."""
    return F.localtimestamp() if as_of is None else F.lit(as_of.isoformat()).cast(TIME)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its day."""
    return F.to_date(timestamp).cast(TIME)


def add_days(timestamp: Column, days: int) -> Column:
    """Add whole 24-hour days to a date or timestamp. The result is always a timestamp."""
    return timestamp.cast(TIME) + F.make_dt_interval(F.lit(days))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`.

    Uses subtraction because `timestampdiff` would interpret both timestamps in the session time zone
    and shift those that fall in a daylight saving gap.
    """
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, preserving sort order."""
    return micros_between(as_of_or_now(datetime(1970, 1, 1)), timestamp)
