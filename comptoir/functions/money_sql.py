"""Exact rounding for the DuckDB reference queries used to validate results."""


def mean_sql(amount: str, count: str) -> str:
    """Build SQL for ``amount / count``, rounded half away from zero to cents.

    Uses integer arithmetic because DuckDB would otherwise use floating-point division.
    """
    cents = f"(({amount}) * 100)::HUGEINT"
    rounded = f"(2 * abs({cents}) + abs({count})) // (2 * nullif(abs({count}), 0))"
    return (
        f"((sign({cents}) * sign({count}) * ({rounded}))::BIGINT * 0.01)::DECIMAL(20,2)"
    )
