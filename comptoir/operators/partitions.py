"""Scale the shuffle partition count with the row count to keep partition sizes bounded.

By default, Spark uses a fixed number of partitions and coalesces them by compressed size,
which is a poor estimate of the memory needed to sort or aggregate their rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comptoir.session import get_shuffle_partitions

ROWS_PER_PARTITION = 1_000_000


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for ``n_rows``, or None if one partition per core is enough."""
    required = math.ceil(n_rows / ROWS_PER_PARTITION)
    configured = get_shuffle_partitions(spark)
    if required <= min(configured, spark.sparkContext.defaultParallelism):
        return None
    return max(required, configured)


def partition_by(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, sized for a step that processes about ``n_rows`` in total."""
    n_partitions = estimate_partition_count(rows.sparkSession, n_rows)
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions
        else rows.repartition(*keys)
    )
