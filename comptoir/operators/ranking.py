"""Exact row numbers and order statistics without a single-partition sort.

Rows are range-partitioned into buckets of similar size, using split points sampled from the sort
key. Bucket sizes give each bucket's offset, so rows are only sorted within a bucket. The sample
affects bucket balance but never the result, and is embedded in the plan as a literal to keep task
retries deterministic. Sort keys must be unique: add an id as the final tiebreaker, which also
spreads a skewed value across several buckets.

Each function scans its input several times; stage inputs that are expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from comptoir.operators.joins import join_lookup
from comptoir.session import get_shuffle_partitions

# Target rows per bucket. The bucket count is clamped between 16 and the larger of 1,024 and four
# per shuffle partition, which bounds the sample, the split points and the table of bucket sizes.
BUCKET_ROWS = 2_000
MIN_BUCKETS = 16
MAX_BUCKETS = 1_024
BUCKETS_PER_PARTITION = 4
SAMPLES_PER_BUCKET = 20
_BUCKET = "_bucket"


def quantile_bin(position: Column, count: Column, bins: int) -> Column:
    """Return the 1-based, right-closed quantile bin of a position among ``count`` sorted rows.

    Unlike ``ntile``, the edges are interpolated quantiles: with five bins, seven rows get
    1, 1, 2, 3, 4, 5, 5.
    """
    n_intervals = greatest(count - 1, lit(1))
    bin_number = call_function(
        "div", bins * (position - 1) + n_intervals - 1, n_intervals
    )
    return greatest(bin_number, lit(1)).cast("int")


def last_position_of_bin(bin_number: int, count: Column, bins: int) -> Column:
    """Return the highest position whose :func:`quantile_bin` is at most ``bin_number``."""
    return 1 + call_function("div", bin_number * (count - 1), lit(bins))


def collect_as_literal(single_row_df: DataFrame) -> Column:
    """Eagerly collect a single-row aggregate and return its columns as a struct literal."""
    row_json = single_row_df.select(to_json(struct("*"))).collect()[0][0]
    return from_json(lit(row_json), single_row_df.schema)


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in ``totals``."""
    bucketed = _with_bucket(rows, order_by)
    sums = bucketed.groupBy(_BUCKET).agg(
        *(F.sum(v).alias(name) for name, v in totals.items())
    )
    # Safe to collect: one row per bucket, regardless of table size.
    sums_by_bucket = {row[_BUCKET]: row.asDict() for row in sums.collect()}
    ordered_sums = [
        sums_by_bucket.get(i, {}) for i in range(max(sums_by_bucket, default=0))
    ]
    window = Window.partitionBy(_BUCKET).orderBy(*order_by)

    def build_running_total(name: str) -> Column:
        offsets = accumulate(
            (bucket.get(name) or 0 for bucket in ordered_sums), initial=0
        )
        offsets_json = lit(f"[{', '.join(map(str, offsets))}]")
        offset = from_json(offsets_json, ArrayType(sums.schema[name].dataType))[
            col(_BUCKET)
        ]
        local_sum = F.sum(totals[name]).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (offset + local_sum).alias(name)

    return bucketed.select(*rows.columns, *map(build_running_total, totals))


def with_position(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in ascending ``order_by`` order."""
    return with_running_totals(rows, order_by, {output_col: lit(1)})


def keys_at_positions(
    rows: DataFrame,
    order_by: Sequence[str],
    positions: Callable[[Column], Sequence[Column]],
    by: Sequence[str] = (),
    fixed_groups: bool = False,
) -> DataFrame:
    """Return the sort keys at the requested positions in each group, for groups of any size.

    ``positions`` maps a group's size to a list of 1-based target positions. The result has the
    ``by`` columns, which must not be null, the ``order_by`` columns, ``group_size`` and
    ``slot``, the index of the position in that list. Only buckets containing a target
    position are shuffled and sorted. Set ``fixed_groups`` only if the number of groups does not
    grow with the data: the list of target buckets is then broadcast without a size check.
    """
    bucketed = _with_bucket(rows.select(*by, *order_by), [*by, *order_by])
    # This window processes one row per bucket, even if the whole table is a single group.
    group_window = Window.partitionBy(*by)
    bucket_sizes = bucketed.groupBy(*by, _BUCKET).count()
    offsets = bucket_sizes.withColumns(
        {
            "before": F.sum("count").over(group_window.orderBy(_BUCKET)) - col("count"),
            "group_size": F.sum("count").over(group_window),
        }
    )
    target_buckets = offsets.withColumn(
        "positions", array(*positions(col("group_size")))
    ).filter("exists(positions, position -> position - before BETWEEN 1 AND count)")
    local_position = row_number().over(
        Window.partitionBy(_BUCKET, *by).orderBy(*order_by)
    )
    if fixed_groups:
        candidates = bucketed.join(broadcast(target_buckets), [*by, _BUCKET])
    else:
        candidates = join_lookup(bucketed, target_buckets, [*by, _BUCKET])
    return (
        candidates.withColumn("position", col("before") + local_position)
        .filter("array_contains(positions, position)")
        .selectExpr("*", "posexplode(positions) AS (slot, wanted)")
        .filter("position = wanted")
        .select(*by, "slot", "group_size", *order_by)
    )


def _with_bucket(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a bucket number that is non-decreasing in sort key order.

    The split points form a binary search tree: level 0 is the sample's median, level 1 its first
    and third quartiles, and so on. Each level is one projection, so the search stays in codegen.
    """
    count = max(rows.count(), 1)
    bucket_limit = max(
        MAX_BUCKETS, BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    n_buckets = min(max(count // BUCKET_ROWS, MIN_BUCKETS), bucket_limit)
    levels = range((n_buckets - 1).bit_length())

    sample = rows.select(*order_by).sample(
        min(1.0, SAMPLES_PER_BUCKET * n_buckets / count), seed=0
    )
    sorted_keys = sample.selectExpr("sort_array(collect_list(struct(*))) AS keys")
    splits = sorted_keys.selectExpr(
        *(_cuts(level, name) for level in levels for name in order_by)
    )
    rows = rows.withColumns({"_cuts": collect_as_literal(splits), _BUCKET: lit(0)})
    for level in levels:
        bucket_expr = (
            f"2 * {_BUCKET} + if({_exceeds_split_point(level, order_by)}, 1, 0)"
        )
        rows = rows.withColumn(_BUCKET, expr(bucket_expr))
    # Spark traces a join key's lineage by inlining projections, at a cost exponential in the
    # number of levels. The explode acts as an optimizer barrier: tracing stops at a generator.
    return rows.drop("_cuts").withColumn(_BUCKET, explode(array(_BUCKET)))


def _cuts(level: int, column: str) -> str:
    """Build the SQL expression for one sort column's split points at a tree level.

    Each column gets a plain array, which is several times faster to compare than structs.
    """
    n_ranges = 2 ** (level + 1)
    split_point = f"get(keys, int(i / {n_ranges} * size(keys))).{column}"
    return (
        f"transform(sequence(1, {n_ranges}, 2), i -> {split_point}) AS {column}_{level}"
    )


def _exceeds_split_point(level: int, order_by: Sequence[str]) -> str:
    column, *remaining_cols = order_by
    split_point = f"get(_cuts.{column}_{level}, {_BUCKET})"
    tiebreaker = (
        _exceeds_split_point(level, remaining_cols) if remaining_cols else "false"
    )
    return f"if({column} = {split_point}, {tiebreaker}, {column} > {split_point})"
