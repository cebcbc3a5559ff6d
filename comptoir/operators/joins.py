"""Skew-aware joins between a large table and a lookup table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from comptoir.operators.partitions import partition_by, estimate_partition_count
from comptoir.operators.tables import quoted, unique_column_name
from comptoir.session import get_shuffle_partitions
from comptoir.sources.scratch import stage

# Spark's broadcast threshold counts compressed bytes. Decoded rows may exceed it by this factor.
DECODED_SIZE_FACTOR = 4
FILE_FOOTER_BYTES = 16 * 2**10
KEY_SAMPLE_FRACTION = 0.01
# A key is salted once it exceeds 1 / SHARES_PER_PARTITION of an average shuffle partition.
SHARES_PER_PARTITION = 2
# How many of the most frequent keys to collect before the partition count is known.
MAX_COLLECTED_KEYS = 2_048
# Maximum decoded size of a task's hash table, which cannot spill to disk.
HASHED_BYTES = 32 * 2**20
_SCAN_OPERATORS = {"Project", "LogicalRelation", "LocalRelation"}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the decoded size of ``rows`` is small enough to broadcast.

    Large repeated values can compress into a small file, so the rows are scanned and measured
    unless the file size alone rules out a broadcast.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if threshold < 0:
        return False
    if _estimate_plan_bytes(rows) <= threshold:
        rows = rows.coalesce(1)
    elif _get_plan_operators(rows) <= _SCAN_OPERATORS:
        if _estimate_plan_bytes(rows) > threshold + FILE_FOOTER_BYTES * len(
            rows._jdf.inputFiles()
        ):
            return False
    return (
        rows.agg(_total_bytes(rows)).collect()[0][0] or 0
    ) <= DECODED_SIZE_FACTOR * threshold


def _fits_hash_tables(
    lookup: DataFrame, join_keys: Sequence[str], n_partitions: int
) -> bool:
    """Return whether every shuffle partition of ``lookup`` is small enough for a hash join."""
    by_partition = lookup.groupBy(pmod(F.hash(*join_keys), lit(n_partitions)))
    max_bytes = by_partition.agg(_total_bytes(lookup).alias("bytes")).agg(
        F.max("bytes")
    )
    return (max_bytes.collect()[0][0] or 0) <= HASHED_BYTES


def _total_bytes(rows: DataFrame) -> Column:
    return F.sum(sum(map(_decoded_bytes, rows.schema), lit(8)))


def _decoded_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return 8 + coalesce(
            octet_length(col(quoted(field.name)).cast("string")), lit(0)
        )
    return lit(8)


def _estimate_plan_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_plan_operators(rows: DataFrame) -> set[str]:
    """Return the operator names in the optimized plan, down to its first leaf, join or union."""
    node = rows._jdf.queryExecution().optimizedPlan()
    names = {node.nodeName()}
    while node.children().size() == 1:
        node = node.children().head()
        names.add(node.nodeName())
    return names


def _is_scan(rows: DataFrame) -> bool:
    return _get_plan_operators(rows) <= _SCAN_OPERATORS | {"Filter"}


def _materialize_if_needed(lookup: DataFrame) -> DataFrame:
    """Stage a large derived lookup so that measuring its size does not compute it twice."""
    if _estimate_plan_bytes(lookup) <= get_broadcast_threshold(
        lookup.sparkSession
    ) or _is_scan(lookup):
        return lookup
    return stage(lookup)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    n_unique: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has few rows per join key.

    The lookup is broadcast if its measured size allows, which avoids shuffling ``rows``; otherwise
    a salted join is used. ``how`` is inner, left, left_semi or left_anti. ``keys_from`` is an
    optional DataFrame with the same keys as ``rows`` that is cheaper to sample. If the keys of
    ``rows`` are unique, pass its approximate row count as ``n_unique`` to skip sampling.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if get_broadcast_threshold(lookup.sparkSession) >= 0:
        lookup = _materialize_if_needed(lookup)
        if fits_broadcast(lookup):
            return rows.join(broadcast(lookup), keys, how)
    n_rows, skewed_keys = n_unique, {}
    if n_unique is None:
        n_rows, skewed_keys = _sample_keys(
            rows if keys_from is None else keys_from, keys
        )
    n_partitions = estimate_partition_count(rows.sparkSession, n_rows)
    if n_partitions:
        lookup = _materialize_if_needed(lookup)
    return salted_join(rows, lookup, keys, skewed_keys, how, n_partitions)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    skewed_keys: Mapping[int, int],
    how: str = "inner",
    n_partitions: int | None = None,
) -> DataFrame:
    """Shuffle-join ``rows`` to ``lookup``, salting the keys reported by :func:`find_skewed_keys`.

    Only lookup rows with those keys are replicated. ``skewed_keys`` affects partition balance,
    never the result. A row's salt is a hash of its content, so a retried task sends it to the
    same partition; keep a unique column in ``rows`` to distribute otherwise identical rows.
    Spark chooses the partition count unless ``n_partitions`` is set. If it is set and every lookup
    partition is measured to be small, a shuffled hash join is used and ``rows`` is never sorted.
    """
    salt_col = unique_column_name(rows, "_salt")
    n_salts = _salt_count(keys, skewed_keys)
    salted = rows.withColumn(salt_col, _row_salt(rows.dtypes, n_salts).otherwise(0))
    # Equal keys only hash to the same value if they have the same type on both sides.
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(dict(rows.dtypes)[key]) for key in keys}
    )
    replicated = cast_lookup.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    join_keys = [*keys, salt_col] if skewed_keys else list(keys)
    if not skewed_keys:
        salted, replicated = rows, cast_lookup
    return _shuffle_join(salted, replicated, join_keys, how, n_partitions).drop(
        salt_col
    )


def _shuffle_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    n_partitions: int | None,
) -> DataFrame:
    # The join hints stop Spark from auto-broadcasting a lookup that is small on disk.
    if not n_partitions:
        return rows.join(lookup.hint("merge"), join_keys, how)
    strategy = (
        "shuffle_hash"
        if _fits_hash_tables(lookup, join_keys, n_partitions)
        else "merge"
    )
    lookup = lookup.repartition(n_partitions, *join_keys)
    if how not in ("left_semi", "left_anti"):
        return rows.repartition(n_partitions, *join_keys).join(
            lookup.hint(strategy), join_keys, how
        )
    if _is_scan(rows):
        # A scan has no partitioning to preserve, so Spark partitions it to match the lookup.
        return rows.join(lookup.hint(strategy), join_keys, how)
    # Spark would push a semi or anti join below the repartition, bypassing the partition count.
    rows, match_col = rows.repartition(n_partitions, *join_keys), unique_column_name(
        rows, "_found"
    )
    lookup_keys = lookup.select(*join_keys).distinct().withColumn(match_col, lit(True))
    predicate = (
        col(match_col).isNotNull() if how == "left_semi" else col(match_col).isNull()
    )
    return (
        rows.join(lookup_keys.hint(strategy), join_keys, "left")
        .filter(predicate)
        .drop(match_col)
    )


def salted_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    split_by: Sequence[str],
    keys_from: DataFrame | None = None,
    fanout: float = 1,
) -> DataFrame:
    """Shuffle ``rows`` into partitions of bounded size, ready to group by ``keys`` and ``salt``.

    ``salt`` is null for keys whose rows stay in one partition. A skewed key is salted by hashing
    the ``split_by`` columns, and its partial results must be combined afterwards.
    ``fanout`` is the number of rows each input row expands into after the shuffle.
    """
    n_rows, skewed_keys = _sample_keys(
        rows if keys_from is None else keys_from, keys, fanout
    )
    salt = _row_salt(rows.select(*split_by).dtypes, _salt_count(keys, skewed_keys))
    # The explode stops Spark from constant-folding the salt and adding a second shuffle.
    return partition_by(
        rows.withColumn("salt", explode(array(salt))), [*keys, "salt"], n_rows
    )


def _salt_count(keys: Sequence[str], skewed_keys: Mapping[int, int]) -> Column:
    n_salts = lit(1)
    for count in set(skewed_keys.values()):
        key_hashes = [key for key in skewed_keys if skewed_keys[key] == count]
        n_salts = when(xxhash64(*keys).isin(key_hashes), count).otherwise(n_salts)
    return n_salts


def _row_salt(columns: Sequence[tuple[str, str]], n_salts: Column) -> Column:
    hashable_cols = [quoted(name) for name, dtype in columns if "map<" not in dtype]
    return when(n_salts > 1, pmod(xxhash64(*hashable_cols), n_salts).cast("int"))


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each skewed key to its number of salt buckets.

    Key frequencies are estimated from a sample. They sum to one, bounding the number of skewed keys.
    """
    return _sample_keys(rows, keys)[1]


def _sample_keys(
    rows: DataFrame, keys: Sequence[str], fanout: float = 1
) -> tuple[int, dict[int, int]]:
    """Estimate the row count and skewed keys (see :func:`find_skewed_keys`) from one sample."""
    spark = rows.sparkSession
    sampled = rows.select(xxhash64(*keys).alias("key")).sample(
        KEY_SAMPLE_FRACTION, seed=0
    )
    counts_df = sampled.rollup("key").count().orderBy(desc("count"), "key")
    collect_limit = max(
        SHARES_PER_PARTITION * get_shuffle_partitions(spark), MAX_COLLECTED_KEYS
    )
    counts = dict(counts_df.take(collect_limit + 1))
    n_rows = round(fanout * counts.get(None, 0) / KEY_SAMPLE_FRACTION)
    n_buckets = SHARES_PER_PARTITION * (
        estimate_partition_count(spark, n_rows) or get_shuffle_partitions(spark)
    )
    if n_buckets > collect_limit:
        counts = dict(counts_df.take(n_buckets + 1))
    skew_threshold = max(counts.pop(None, 0) / n_buckets, 2)
    skew_ratios = {
        key: n / skew_threshold for key, n in counts.items() if n > skew_threshold
    }
    return n_rows, {
        key: 2 ** math.ceil(math.log2(2 * ratio)) for key, ratio in skew_ratios.items()
    }


def with_exists_flag(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    flag_col: str,
    keys_from: DataFrame | None = None,
    n_unique: int | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if a row's ``key`` exists in ``lookup``, where it must be unique.

    A large lookup is first semi-joined to the keys of ``rows``, so a small batch never shuffles it.
    ``keys_from`` is an optional DataFrame with all the keys of ``rows`` that is cheaper to scan.
    Pass the approximate row count of ``lookup`` as ``n_unique`` to skip sampling it.
    """
    key_source = rows if keys_from is None else keys_from
    lookup_keys = lookup.select(key)
    batch_keys = key_source.select(key).distinct()
    if _estimate_plan_bytes(lookup_keys) > min(
        get_broadcast_threshold(rows.sparkSession), _estimate_plan_bytes(batch_keys)
    ):
        lookup_keys = join_lookup(
            lookup_keys, batch_keys, key, "left_semi", n_unique=n_unique
        )
    flagged = join_lookup(
        rows, lookup_keys.withColumn(flag_col, lit(True)), key, "left", key_source
    )
    return flagged.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))
