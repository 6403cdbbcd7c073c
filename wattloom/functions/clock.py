"""Date and time arithmetic on TIMESTAMP_NTZ columns.

Unlike `date_trunc` and `unix_timestamp`, these functions never convert to a timezone-aware
timestamp, so results are independent of the session time zone and daylight saving time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.sql import quote_identifier


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.expr(f"timestamp_ntz '{value.isoformat()}'")


def to_calendar_date(ts: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.expr(f"date({quote_identifier(ts)})")


def epoch_hour(ts: str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.expr(
        f"unix_date(date({quote_identifier(ts)})) * 24L + hour({quote_identifier(ts)})"
    )


def ceil_epoch_hour(ts: str) -> Column:
    """Return the `epoch_hour` of the first hour boundary at or after the timestamp."""
    # One subtraction is cheaper than extracting calendar fields. Before 1970, `div` already rounds up.
    elapsed = f"({quote_identifier(ts)} - timestamp_ntz '1970-01-01 00:00:00')"
    ceil_offset = f"if({elapsed} > interval 0 seconds, interval 3599.999999 seconds, interval 0 seconds)"
    return F.expr(f"({elapsed} + {ceil_offset}) div interval 1 hour")


def is_on_the_hour(ts: str) -> Column:
    """Return whether the minutes, seconds and fractional seconds are all zero."""
    return F.expr(
        f"minute({quote_identifier(ts)}) = 0 and extract(second from {quote_identifier(ts)}) = 0"
    )


def hours_between(start: str, end: str) -> Column:
    """Return the signed duration from `start` to `end` in fractional hours."""
    return F.expr(
        f"double(cast({quote_identifier(end)} - {quote_identifier(start)} as decimal(18, 6))) / 3600"
    )
