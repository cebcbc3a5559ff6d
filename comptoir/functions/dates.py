"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    month,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for efficient grouping and month arithmetic."""
    return year(date_col) * 12 + month(date_col) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` index as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
