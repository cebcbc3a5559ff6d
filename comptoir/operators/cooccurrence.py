"""Exact item co-occurrence counts for baskets of any size.

A small basket is stored as one short array, and its pairs are counted within its partition. A
large basket is never collected or paired in full. It is split into tiles, and two exact filters
prune the items that cannot reach the minimum support through it before pairing tile by tile.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from comptoir.operators.joins import join_lookup
from comptoir.session import get_shuffle_partitions
from comptoir.sources.scratch import stage

TILE_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """Baskets stored as ``tiles`` of distinct ``items``; a large basket spans ``n_tiles`` rows."""

    tiles: DataFrame
    n_large: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_cols: Sequence[str],
        item_col: str,
        tile_size: int = TILE_SIZE,
    ) -> "Baskets":
        """Build baskets by grouping ``item_col`` by ``basket_cols``, deduplicating the items."""
        keys = list(basket_cols)
        large_candidates = stage(
            df.groupBy(*keys).count().filter(col("count") > tile_size)
        )
        n_large = 0
        with_tile_counts = df.withColumn("n_tiles", lit(1).cast("bigint"))
        if not large_candidates.isEmpty():
            large_baskets = stage(
                join_lookup(df, large_candidates, keys, "left_semi")
                .groupBy(*keys)
                .agg(ceil(count_distinct(item_col) / tile_size).alias("n_tiles"))
                .filter("n_tiles > 1")
            )
            n_large = large_baskets.count()
            with_tile_counts = join_lookup(df, large_baskets, keys, "left").fillna(
                1, ["n_tiles"]
            )
        tiles = (
            with_tile_counts.groupBy(
                *keys, "n_tiles", pmod(xxhash64(item_col), "n_tiles").alias("tile")
            )
            .agg(sort_array(collect_set(item_col)).alias("items"))
            .select(struct(*keys).alias("basket"), "n_tiles", "tile", "items")
        )
        return cls(stage(tiles), n_large)

    def count(self) -> int:
        return self.tiles.filter("n_tiles = 1").count() + self.n_large

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        items = self.tiles.select(explode("items").alias("item"))
        return items.groupBy("item").agg(F.count("*").alias("baskets"))

    def pair_counts(self, min_support: int) -> DataFrame:
        """Return pairs ``a`` < ``b`` whose basket count, ``together``, is at least ``min_support``."""
        pairs = _pairs_within_tiles(self.tiles.filter("n_tiles = 1"))
        counts = (
            self._add_large_baskets(pairs, min_support)
            if self.n_large
            else _count_pairs(pairs)
        )
        return counts.filter(col("together") >= min_support)

    def _add_large_baskets(self, small_pairs: DataFrame, min_support: int) -> DataFrame:
        """Count pairs including large baskets, using prefix filtering as in set-similarity joins.

        Each item's ``min_support - 1`` largest baskets are excluded from candidate generation. If
        two items share ``min_support`` baskets, the smallest is excluded for neither, so no
        qualifying pair is missed. The excluded baskets are then probed only for candidate pairs.
        """
        frequent_items = self.item_counts().filter(col("baskets") >= min_support)
        basket_items = self.tiles.filter("n_tiles > 1").withColumn(
            "item", explode("items")
        )
        basket_items = stage(
            join_lookup(basket_items.drop("items"), frequent_items, "item", "left_semi")
        )
        size_window = Window.partitionBy("item").orderBy(desc("n_tiles"), "basket")
        excluded = stage(
            basket_items.withColumn("rank", row_number().over(size_window))
            .filter(col("rank") < min_support)
            .groupBy("item")
            .agg(collect_list("basket").alias("held"))
        )
        tiles = stage(
            join_lookup(basket_items, excluded, "item", "left")
            .filter("held IS NULL OR NOT array_contains(held, basket)")
            .groupBy("basket", "tile")
            .agg(sort_array(collect_list("item")).alias("items"))
        )
        large_pairs = _pairs_within_tiles(tiles).union(_pairs_across_tiles(tiles))
        candidates = stage(_count_pairs(small_pairs.union(large_pairs)))

        probes = join_lookup(candidates, excluded.toDF("a", "held_a"), "a")
        probes = join_lookup(
            probes, excluded.toDF("b", "held_b"), "b", keys_from=candidates
        )
        probes = probes.selectExpr(
            "a", "b", "explode(array_union(held_a, held_b)) AS basket"
        )
        for side in ("a", "b"):
            memberships = basket_items.select("basket", col("item").alias(side))
            probes = join_lookup(probes, memberships, ["basket", side], "left_semi")
        partial_counts = candidates.unionByName(
            probes.select("a", "b", lit(1).alias("together"))
        )
        return partial_counts.groupBy("a", "b").agg(F.sum("together").alias("together"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.selectExpr("items", "posexplode(items) AS (index, a)")
    return exploded.selectExpr(
        "a", "explode(slice(items, index + 2, size(items))) AS b"
    )


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Pair items from different tiles of a basket, distributing tile pairs over all partitions.

    The partition count is explicit because Spark would otherwise coalesce these small inputs
    into a few tasks, without accounting for how many rows they explode into.
    """
    tile_pairs = (
        tiles.filter("tile > 0")
        .withColumn("other", explode(sequence(lit(0), col("tile") - 1)))
        .join(tiles.toDF("basket", "other", "other_items"), ["basket", "other"])
        .repartition(
            get_shuffle_partitions(tiles.sparkSession), "basket", "tile", "other"
        )
    )
    return (
        tile_pairs.selectExpr("explode(items) AS x", "other_items")
        .selectExpr("x", "explode(other_items) AS y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )
