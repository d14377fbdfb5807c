"""Column expressions for dates and timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def to_utc_timestamp_ntz(column: str) -> Column:
    """Convert a timezone-aware timestamp column to ``timestamp_ntz`` in UTC."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({column} AS DATE), 'month')")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def epoch_seconds(column: str) -> Column:
    """Return the whole seconds since the Unix epoch."""
    return seconds_between(timestamp(datetime(1970, 1, 1)), F.col(column))
