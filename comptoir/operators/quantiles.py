"""Exact interpolated quantiles, and binning that assigns equal values to the same bin."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least, lit

from comptoir.operators.ranking import keys_at_positions, last_position_of_bin


def quantile_edges(df: DataFrame, column: str, id_col: str, bins: int) -> list[Decimal]:
    """Return the ``bins + 1`` equal-frequency bin edges of an integer or decimal column.

    Edge k is at position ``1 + k (n - 1) / bins``, linearly interpolated between adjacent values.
    ``id_col`` must uniquely identify a row. Returns an empty list for empty input.
    """

    def get_bounding_positions(count: Column) -> list[Column]:
        lower_positions = [
            last_position_of_bin(k, count, bins) for k in range(bins + 1)
        ]
        return [
            *lower_positions,
            *(least(position + 1, count) for position in lower_positions),
        ]

    edge_rows = keys_at_positions(
        df, [column, id_col], get_bounding_positions
    ).collect()
    if not edge_rows:
        return []
    values = [
        Decimal(row[column]) for row in sorted(edge_rows, key=lambda row: row.slot)
    ]
    n_intervals = edge_rows[0].group_size - 1
    return [
        low + (high - low) * (k * n_intervals % bins) / bins
        for k, (low, high) in enumerate(
            zip(values[: bins + 1], values[bins + 1 :], strict=True)
        )
    ]


def value_bin(value: Column, inner_edges: list[Column]) -> Column:
    """Return the 1-based bin number of ``value``. Upper edges are inclusive."""
    return sum(((value > edge).cast("int") for edge in inner_edges), lit(1))
