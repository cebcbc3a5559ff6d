"""Match each non-Champion buyer to their approximate nearest Champion by category profile.

Comparing every buyer with every Champion would be quadratic, so this uses locality-sensitive
hashing (LSH). Random hyperplanes through the Champion centroid split the full profiles into
buckets, in several independent hash tables. The bucket count grows with the number of Champions,
and within a bucket every buyer is compared with every Champion by exact cosine similarity.
Identical profiles are deduplicated, and skewed buckets are split into tiles for separate tasks.

A profile is shuffled once per hash table, so it is serialised as a compact string of groups and
counts (the ``mix`` column) and only converted to a vector inside a task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, sort_array, struct
from xxhash import xxh64_intdigest

from comptoir.operators.joins import join_lookup
from comptoir.operators.partitions import partition_by
from comptoir.plans.rfm import buyer_segments
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The average bucket holds between half this many Champions and this many.
CHAMPIONS_PER_BUCKET = 128
TABLES_PER_HYPERPLANE = 2
TILE_SIZE = 2_048
# Each hyperplane coefficient is a 64-bit hash of the plane and group, scaled into (-1, 1).
HASH_SEED, HASH_SCALE = 42, 1e19


def build_category_profiles(purchases: DataFrame, links: DataFrame) -> DataFrame:
    """Build each buyer's ``counts`` array, with the purchase ``count`` per ``id_group``."""
    lines = purchases.select("id_transaction", "id_client", "id_article")
    group_counts = (
        join_lookup(lines, links, "id_article").groupBy("id_client", "id_group").count()
    )
    return (
        partition_by(group_counts, ["id_client"], purchases.count())
        .groupBy("id_client")
        .agg(sort_array(collect_list(struct("id_group", "count"))).alias("counts"))
    )


def find_champion_lookalikes(
    purchases: DataFrame,
    links: DataFrame,
    segments: DataFrame,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Match each non-Champion with a purchase in any product group to a similar Champion."""
    champion_flags = segments.selectExpr(
        "id_client", "segment = 'Champion' AS is_champion"
    )
    serialized = "array_join(flatten(transform(counts, c -> array(c.id_group, c.count))), ' ', '')"
    buyers = stage(
        build_category_profiles(purchases, links).join(champion_flags, "id_client")
    )
    buyers = buyers.withColumn("mix", expr(serialized))
    unit_vectors = stage(_normalize_profiles(buyers.filter("is_champion")))
    n_vectors = unit_vectors.count()
    if not n_vectors:
        return buyers.selectExpr(
            "id_client", "id_client id_champion", "0D similarite"
        ).limit(0)

    n_planes = (n_vectors // CHAMPIONS_PER_BUCKET).bit_length()
    n_tables = max(TABLES_PER_HYPERPLANE * n_planes, 1)
    offsets = _hyperplane_offsets(unit_vectors, n_vectors, n_tables * n_planes).reshape(
        n_tables, n_planes
    )
    profiles = buyers.groupBy("mix", "is_champion").agg(F.min("id_client").alias("id"))
    # Sorting gives adjacent rows common prefixes, which improves compression.
    profiles = stage(_with_buckets(profiles.sortWithinPartitions("mix"), offsets))
    fallback = profiles.filter("is_champion").selectExpr("min((id, mix))").first()[0]

    entries = profiles.selectExpr(
        "id", "mix", "is_champion", "explode(buckets) AS bucket"
    )
    scored = _find_best_matches(
        _with_tile_pairs(entries, tile_size), fallback, n_tables * profiles.count()
    )
    best = scored.groupBy("id").agg(
        F.min(expr("(-similarite AS away, id_champion)")).alias("m")
    )
    matches = best.join(profiles, "id").selectExpr(
        "mix", "m.id_champion", "-m.away AS similarite"
    )
    non_champions = buyers.filter("NOT is_champion").select("id_client", "mix")
    return join_lookup(non_champions, matches, "mix").select(
        "id_client", "id_champion", "similarite"
    )


def _normalize_profiles(buyers: DataFrame) -> DataFrame:
    """Return the distinct L2-normalised profiles, with a ``weight`` per ``id_group``."""
    norm = "sqrt(aggregate(counts, 0D, (sum, c) -> sum + pow(c.count, 2))) AS norm"
    weights = "transform(counts, c -> struct(c.id_group, c.count / norm AS weight)) AS weights"
    return buyers.selectExpr("counts", norm).selectExpr(weights).distinct()


def _hyperplane_offsets(
    unit_vectors: DataFrame, n_vectors: int, n_planes: int
) -> np.ndarray:
    """Project the centroid of ``unit_vectors`` onto each hyperplane's normal."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projections = batch["weight"].to_numpy() @ _hyperplane_normals(
                batch["id_group"], n_planes
            )
            yield pa.record_batch(
                [np.arange(n_planes), projections], ["plane", "height"]
            )

    by_group = unit_vectors.select(inline("weights")).groupBy("id_group")
    centroid = by_group.agg((F.sum("weight") / n_vectors).alias("weight"))
    by_plane = centroid.mapInArrow(project, "plane long, height double").groupBy(
        "plane"
    )
    return np.array(
        [row[1] for row in sorted(by_plane.agg(F.round(F.sum("height"), 6)).collect())]
    )


def _hyperplane_normals(groups: pa.Array, n_planes: int) -> np.ndarray:
    """Build a groups-by-hyperplanes coefficient matrix that is deterministic across tasks."""

    def hash_group(group: int | None, seed: int) -> int:
        if group is None:
            return seed
        return xxh64_intdigest(group.to_bytes(8, "little", signed=True), seed)

    seeds = [
        xxh64_intdigest(plane.to_bytes(4, "little"), HASH_SEED)
        for plane in range(n_planes)
    ]
    hashes = [hash_group(group, seed) for group in groups.to_pylist() for seed in seeds]
    return (
        np.array(hashes, np.uint64).view(np.int64).reshape(len(groups), n_planes)
        / HASH_SCALE
    )


def _to_unit_vectors(profiles: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Parse serialised profiles into a matrix of unit row vectors and each column's group ID."""
    token_lists = pc.split_pattern(profiles, " ")
    tokens = token_lists.flatten()
    numbers = pc.if_else(pc.equal(tokens, ""), None, tokens).cast(pa.int64())
    groups = numbers[::2].dictionary_encode(null_encoding="encode")
    vectors = np.zeros((len(profiles), len(groups.dictionary)))
    row_indices = token_lists.value_parent_indices().to_numpy()[::2]
    vectors[row_indices, groups.indices.to_numpy()] = numbers[1::2].to_numpy()
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), groups.dictionary


def _with_buckets(profiles: DataFrame, offsets: np.ndarray) -> DataFrame:
    """Add ``buckets``, one ID per hash table: the table index, then one bit per hyperplane."""
    n_tables, n_planes = offsets.shape

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, groups = _to_unit_vectors(batch["mix"])
            projections = vectors @ _hyperplane_normals(groups, offsets.size)
            hash_bits = projections.reshape(len(batch), n_tables, n_planes) > offsets
            buckets = (np.arange(n_tables) << n_planes) + hash_bits @ (
                1 << np.arange(n_planes)
            )
            starts = np.arange(len(batch) + 1, dtype=np.int32) * n_tables
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(starts, buckets.ravel())
            )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in profiles.dtypes)
    return profiles.mapInArrow(assign_buckets, f"{input_schema}, buckets array<long>")


def _with_tile_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each entry to every Champion/non-Champion tile pair (``meeting``) of its tile.

    The lookup holds only the few skewed buckets, so the join does not shuffle ``entries``.
    """
    tiles = entries.groupBy("bucket").agg(
        expr(f"count_if(is_champion) div {tile_size} + 1 AS of_champions"),
        expr(f"count_if(NOT is_champion) div {tile_size} + 1 AS of_others"),
    )
    tile_pair_id = (
        "if(is_champion, own * of_others + met, met * of_others + own) AS meeting"
    )
    return (
        join_lookup(
            entries,
            stage(tiles.filter("of_champions + of_others > 2")),
            "bucket",
            "left",
        )
        .fillna(1, ["of_champions", "of_others"])
        .selectExpr(
            "*",
            "pmod(xxhash64(id), if(is_champion, of_champions, of_others)) AS own",
            "explode(sequence(0, if(is_champion, of_others, of_champions) - 1)) AS met",
        )
        .selectExpr("bucket", tile_pair_id, "id", "mix", "is_champion")
    )


def _find_best_matches(entries: DataFrame, fallback: Row, n_entries: int) -> DataFrame:
    """Find the most similar Champion for each non-Champion in each tile pair.

    The ``fallback`` Champion is added to every tile pair to guarantee a match.
    """
    fallback_row = fallback.asDict() | {"is_champion": True}

    def match_tile_pair(table: pa.Table) -> pa.Table:
        table = table.select(list(fallback_row))
        table = pa.concat_tables(
            [table, pa.Table.from_pylist([fallback_row], table.schema)]
        )
        ids, profiles, is_champion = (
            c.combine_chunks() for c in table.sort_by("id").columns
        )
        vectors, _ = _to_unit_vectors(profiles)

        ids = ids.to_numpy()
        champion_mask = is_champion.to_numpy(zero_copy_only=False)
        similarities = (vectors[~champion_mask] @ vectors[champion_mask].T).round(12)
        best_ids = ids[champion_mask][similarities.argmax(1)]
        columns = [ids[~champion_mask], best_ids, similarities.max(1)]
        return pa.table(columns, ["id", "id_champion", "similarite"])

    keys = ["bucket", "meeting"]
    tile_pairs = partition_by(entries, keys, n_entries).groupBy(*keys)
    return tile_pairs.applyInArrow(
        match_tile_pair, "id long, id_champion long, similarite double"
    )


def run_champion_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify high-potential customers by matching each to a Champion with similar purchases."""
    tables = open_tables(spark, data_dir)
    purchases = tables["purchases"]
    links = tables["article_product_groups"]
    return find_champion_lookalikes(purchases, links, buyer_segments(purchases))
