"""Check the generic operators against brute-force results on inputs with one skewed key."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import ceil, col, lit, spark_partition_id

from comptoir.operators import ranking
from comptoir.operators.cooccurrence import Baskets
from comptoir.operators.graph import connected_components, page_rank
from comptoir.operators.joins import find_skewed_keys, join_lookup, with_exists_flag
from comptoir.operators.quantiles import quantile_edges
from comptoir.operators.ranking import (
    keys_at_positions,
    with_position,
    with_running_totals,
)
from comptoir.operators.tables import fill_periods
from comptoir.sources.scratch import stage
from tests.compare import assert_same_rows, plan_of, collect_tuples


def create_staged_df(spark, rows, *columns):
    return stage(spark.createDataFrame(pd.DataFrame(rows, columns=columns)))


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def unmerged(without_broadcast):
    """Return a session with eight shuffle partitions and AQE off so coalescing cannot hide skew."""
    without_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    without_broadcast.conf.set("spark.sql.shuffle.partitions", "8")
    return without_broadcast


def test_small_lookup_is_broadcast_without_shuffle(spark):
    joined = join_lookup(spark.range(10**9), spark.range(10), "id")
    assert "BroadcastHashJoin" in plan_of(joined) and "hashpartitioning" not in plan_of(
        joined
    )


def test_overestimated_lookup_is_measured_and_broadcast(without_broadcast):
    without_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")
    df = without_broadcast.range(40_000, numPartitions=40)
    assert "BroadcastHashJoin" in plan_of(
        join_lookup(df, df.where("id % 1000 = 0"), "id")
    )
    assert "Broadcast" not in plan_of(join_lookup(df, df.where("id % 2 = 0"), "id"))


def test_highly_compressed_lookup_is_not_broadcast_or_staged(spark, tmp_path):
    names = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "repeat('name', 2000) AS name"
    )
    names.write.parquet(str(tmp_path / "names"))
    lookup = spark.read.parquet(str(tmp_path / "names"))
    joined = join_lookup(spark.range(10**7), lookup, "id")
    assert (
        "Broadcast" not in plan_of(joined)
        and joined.inputFiles() == lookup.inputFiles()
    )


def test_large_file_scan_is_not_staged_to_measure_size(without_broadcast, tmp_path):
    without_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")
    without_broadcast.range(100_000).write.parquet(str(tmp_path / "ids"))
    lookup = without_broadcast.read.parquet(str(tmp_path / "ids"))
    joined = join_lookup(without_broadcast.range(10_000), lookup, "id")
    assert sorted(joined.inputFiles()) == sorted(lookup.inputFiles())


def test_salt_counts_scale_with_key_frequency_across_many_skewed_keys(
    without_broadcast,
):
    without_broadcast.conf.set("spark.sql.shuffle.partitions", "1000")
    key_expr = (
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 3 % 300 ELSE id + 300 END AS key"
    )
    salt_counts = sorted(
        find_skewed_keys(
            without_broadcast.range(10**7).selectExpr(key_expr), ["key"]
        ).values()
    )
    assert len(salt_counts) == 301 and salt_counts[-2] <= 8 and salt_counts[-1] >= 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(without_broadcast, how):
    df = without_broadcast.range(5_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 > 0 THEN id % 50 END AS key"
    )
    lookup = without_broadcast.range(60).selectExpr(
        "int(id % 40) AS key", "id AS value"
    )
    joined = join_lookup(df, lookup, "key", how)
    assert "Broadcast" not in plan_of(joined)
    assert_same_rows(
        collect_tuples(joined), collect_tuples(df.join(lookup, "key", how))
    )


def test_salted_join_distributes_skewed_key_across_partitions(unmerged):
    df = unmerged.range(40_000).selectExpr("id", "if(id % 4 > 0, 7, id) AS key")
    joined = join_lookup(df, unmerged.range(40_000).toDF("key"), "key")
    assert largest_partition_share(joined) < 1 / 3


def test_exists_flag_with_lookup_too_large_to_broadcast(without_broadcast):
    df = without_broadcast.range(4).selectExpr(
        "id AS n", "array(1L, 1L, 500L, NULL)[id] AS id"
    )
    flagged = with_exists_flag(df, without_broadcast.range(100), "id", "found")
    assert sorted(collect_tuples(flagged)) == [
        (0, 1, True),
        (1, 1, True),
        (2, 500, False),
        (3, None, False),
    ]


def test_running_totals_match_sorted_cumulative_sum(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, rng.randint(-99, 99)]), n * 2**33) for n in range(-50, 3_000)
    ]
    rng.shuffle(rows)
    totals = {"position": lit(1), "so_far": col("value")}
    result = with_running_totals(
        create_staged_df(spark, rows, "value", "id"), ["value", "id"], totals
    )
    rows.sort()
    sums = accumulate(value for value, _ in rows)
    assert sorted(collect_tuples(result)) == [
        (*row, n + 1, next(sums)) for n, row in enumerate(rows)
    ]


def test_ranking_distributes_skewed_value_across_partitions(unmerged):
    df = unmerged.range(150_000).selectExpr("if(id % 10 > 0, 5, id) AS value", "id")
    assert (
        largest_partition_share(with_position(df, ["value", "id"], "position")) < 1 / 4
    )


def test_keys_at_positions_with_skewed_group_sizes(spark):
    rng = random.Random(2)
    names = [f"g{max(0, rng.randint(-900, 300))}" for _ in range(2_000)]
    rows = [(name, rng.randint(0, 5), row_id) for row_id, name in enumerate(names)]
    result = keys_at_positions(
        create_staged_df(spark, rows, "name", "value", "id"),
        ["value", "id"],
        lambda size: [lit(1), ceil(size / 2), size],
        by=["name"],
    )
    expected = []
    for name in set(names):
        keys = sorted(row[1:] for row in rows if row[0] == name)
        selected_keys = (keys[0], keys[(len(keys) - 1) // 2], keys[-1])
        expected += [
            (name, slot, len(keys), *key) for slot, key in enumerate(selected_keys)
        ]
    assert_same_rows(collect_tuples(result), expected)


def test_keys_at_positions_can_be_planned_with_large_bucket_count(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BUCKET_ROWS", 1)
    monkeypatch.setattr(ranking, "MAX_BUCKETS", 32_000)
    df = spark.range(40_000).selectExpr("id % 2 AS half", "-id AS value", "id")
    result = keys_at_positions(
        df, ["value", "id"], lambda size: [size - 1], by=["half"]
    )
    assert sorted(collect_tuples(result.select("half", "id"))) == [(0, 2), (1, 3)]


@pytest.mark.parametrize("values", [[4], [1, 8], [3, 3, 3, 1, 20, 7, 7]])
def test_quantile_edges_are_interpolated(spark, values):
    edges = quantile_edges(
        create_staged_df(spark, list(enumerate(values)), "id", "value"),
        "value",
        "id",
        5,
    )
    assert list(map(float, edges)) == pytest.approx(
        np.quantile(values, np.linspace(0, 1, 6))
    )


@pytest.mark.parametrize("minimum", [1, 2, 3])
def test_pair_counts_are_exact_across_small_and_tiled_baskets(spark, minimum):
    rng = random.Random(minimum)
    sizes = [1, 2, 3, 4] * 15 + [5, 9, 9, 20, 20, 20, 45]
    item_lists = [sorted(rng.sample(range(60), size)) for size in sizes]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(item_lists)
        for item in items
    ]
    baskets = Baskets.of(
        create_staged_df(spark, rows + rows[:1] * 30, "n", "item"), ["n"], "item", 4
    )

    pair_counts = Counter(
        pair for items in item_lists for pair in combinations(items, 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= minimum
    ]
    assert_same_rows(collect_tuples(baskets.pair_counts(minimum)), expected)
    assert baskets.count() == len(item_lists)


def test_pair_counts_avoid_pair_explosion_for_two_huge_baskets(spark):
    """Generating all pairs for either basket would produce five billion rows."""
    huge_baskets = spark.range(200_000).selectExpr("id % 2 AS n", "id div 2 AS item")
    df = huge_baskets.union(
        create_staged_df(
            spark, [(2, 5), (2, 6), (3, 6), (3, 7), (4, 5), (4, 6)], "n", "item"
        )
    )
    assert sorted(collect_tuples(Baskets.of(df, ["n"], "item").pair_counts(3))) == [
        (5, 6, 4),
        (6, 7, 3),
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(500, n) for n in range(200, 400)]
    edges = create_staged_df(spark, [*chain, *star, (-1, -2)], "a", "b")
    components = {}
    for node, label in connected_components(edges).collect():
        components.setdefault(label, []).append(node)
    expected = [[-2, -1], list(range(151)), [*range(200, 400), 500]]
    assert sorted(map(sorted, components.values())) == expected


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, n, n) for n in range(1, 8)] + [(1, 2, 9), (8, 9, 1)]
    weights = np.zeros((10, 10))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(10, 0.1)
    for _ in range(7):
        scores = 0.02 + 0.8 * weights @ (scores / weights.sum(axis=1))
    ranked = sorted(
        page_rank(create_staged_df(spark, edges, "a", "b", "weight"), 7, 0.8).collect()
    )
    assert [row.score for row in ranked] == pytest.approx(scores)


def test_fill_periods_fills_only_short_gaps_and_retains_outlier_period(spark):
    observed = {("a", -700_000): 1, ("a", 1): 2, ("b", 4): 3, ("a", 8): 4}
    df = create_staged_df(
        spark,
        [(*key, value) for key, value in observed.items()],
        "name",
        "day",
        "value",
    )
    expected = [
        (n, d, observed.get((n, d))) for n in "ab" for d in (-700_000, 1, 2, 3, 4, 8)
    ]
    assert_same_rows(
        collect_tuples(fill_periods(df, ["name"], "day", max_gap=2)), expected
    )
    assert fill_periods(df.where("value = 0"), ["name"], "day", max_gap=2).isEmpty()
