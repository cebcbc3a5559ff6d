"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    collect_set,
    explode,
    flatten,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return f"`{name.replace('`', '``')}`"


def latest_per_key(df: DataFrame, key_cols: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the highest ``version``.

    Uses an aggregate instead of a window so that older rows are dropped before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), version).alias("latest")
    )
    return latest.select(*key_cols, "latest.*").select(*df.columns)


def fill_periods(
    df: DataFrame,
    series_cols: Sequence[str],
    period_col: str,
    last: int | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Gap-fill each time series with null-valued rows for missing day or month numbers.

    Periods range from the table's minimum to ``last``, which defaults to the table's maximum. Gaps
    of more than ``max_gap`` periods with no data in any series are left unfilled, so an outlier
    such as a mistyped date is kept without generating centuries of empty rows.
    """
    end = F.max(period_col) if last is None else lit(last)
    periods = sequence(F.min(period_col), end)
    if max_gap is not None:
        observed_periods = sort_array(array_union(collect_set(period_col), array(end)))
        periods = array_intersect(_fill_gaps(observed_periods, max_gap), periods)
    spine = (
        df.select(*series_cols)
        .distinct()
        .withColumn("periods", df.agg(periods).scalar())
    )
    return spine.select(*series_cols, explode("periods").alias(period_col)).join(
        df, [*series_cols, period_col], "left"
    )


def _fill_gaps(periods: Column, max_gap: int) -> Column:
    """Fill gaps of at most ``max_gap`` missing values in the ascending ``periods`` array."""

    def expand_period(period: Column, next_period: Column) -> Column:
        within_max_gap = next_period - period - 1 <= max_gap
        return sequence(period, when(within_max_gap, next_period - 1).otherwise(period))

    return flatten(zip_with(periods, F.slice(periods, 2, size(periods)), expand_period))
