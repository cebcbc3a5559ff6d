"""Exact arithmetic and display formatting for euro amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    expr,
    format_number,
    lit,
    try_divide,
)

AMOUNT_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    return (_to_column(amount) * 100).cast("bigint")


def total(amount: Column | str, times: Column | None = None) -> Column:
    """Aggregate amounts into an exact sum, optionally weighted by the integer column ``times``.

    Sums integer cents because Spark stores a decimal sum of over 18 digits as a byte array
    and rewrites it for every row, which nearly doubles the cost of a scan.
    """
    cents = to_cents(amount) if times is None else to_cents(amount) * times
    return (F.sum(cents) * expr("0.01")).cast(AMOUNT_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    return coalesce(_to_column(amount), lit(0)).cast(AMOUNT_TYPE)


def mean_amount(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` rounded half away from zero to cents, or null if ``count`` is 0.

    ``round(avg(...), 2)`` would round twice, since ``avg`` already rounds to six decimal places.
    """
    return F.round(
        try_divide(_to_column(amount).cast(AMOUNT_TYPE), _to_column(count)), 2
    ).cast(AMOUNT_TYPE)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimals, or null if ``whole`` is 0."""
    ratio = try_divide(
        _to_column(part).cast(AMOUNT_TYPE), _to_column(whole).cast(AMOUNT_TYPE)
    )
    return (F.round(ratio, 4) * 100).cast(AMOUNT_TYPE)


def format_euros(amount: Column | str, decimals: int) -> Column:
    """Format an amount like ``1,234.50 €``, rounding half to even."""
    return concat(
        format_number(bround(_to_column(amount), decimals), decimals), lit(" €")
    )
