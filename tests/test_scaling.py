"""Check shuffles, storage and per-task data volume as tables grow. All test data is synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import collect_set

from comptoir.jobs.merge import run_purchases_merge
from comptoir.jobs.update import run_database_update
from comptoir.learning import recommendations
from comptoir.learning.lookalikes import find_champion_lookalikes
from comptoir.operators.naive_bayes import predict_out_of_fold
from comptoir.sources.feed import with_rejection_reason
from tests import shops
from tests.compare import plan_of, collect_tuples


def test_lookalikes_write_bounded_bytes_per_buyer(spark, monkeypatch):
    file_sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_sizes(writer, path):
        original_write(writer, path)
        files = Path(path.removeprefix("file:")).glob("*.parquet")
        file_sizes.extend(file.stat().st_size for file in files)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    lookalikes = find_champion_lookalikes(
        spark.range(48_000).selectExpr(
            "id AS id_transaction",
            "id div 8 AS id_client",
            "pmod(xxhash64(id), 30) AS id_article",
        ),
        spark.range(30).selectExpr("id AS id_article", "id AS id_group"),
        spark.range(6_000).selectExpr(
            "id AS id_client", "if(id < 5000, 'Champion', '') segment"
        ),
    )
    assert len(collect_tuples(lookalikes)) == 1_000
    assert 0 < sum(file_sizes) < 200 * 6_000


def test_naive_bayes_does_not_shuffle_item_label_pairs(spark):
    items = spark.range(600).selectExpr(
        "id",
        "array(string(id % 20)) AS labels",
        "array(struct(concat('word', id % 20) AS feature, 1D AS weight)) AS features",
    )
    predictions = predict_out_of_fold(items)
    shuffles = [
        line for line in plan_of(predictions).splitlines() if "hashpartitioning" in line
    ]
    assert shuffles and not any("label" in line for line in shuffles)
    assert sorted(collect_tuples(predictions)) == [(n, str(n % 20)) for n in range(600)]


@pytest.fixture
def mostly_new_sales(without_broadcast, tmp_path):
    """Return a session and a data directory whose feed is mostly inserts.

    The new sales exceed the broadcast threshold; the two changes to existing rows do not.
    """
    without_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    purchases = [shops.make_purchase(n, 1, 1, "2023-01-01", 5) for n in range(3_000)]
    feed = [shops.message(n, "sale", purchases[n]) for n in range(100, 3_000)]
    feed += [
        shops.message(1, "correction", shops.make_purchase(1, 1, 1, "2023-01-01", 6))
    ]
    tables = {
        "purchases": purchases[:100],
        "purchase_feed": [*feed, shops.make_cancellation(2, 2)],
    }
    return without_broadcast, shops.write_shop(
        tmp_path, shops.make_small_shop() | tables
    )


def test_listing_changes_does_not_shuffle_stored_purchases(mostly_new_sales):
    changes = run_database_update(*mostly_new_sales).filter("entity = 'purchases'")
    assert "SortMergeJoin" not in plan_of(changes)
    outcomes = Counter(row.outcome for row in changes.collect())
    assert outcomes == {"inserted": 2_900, "updated": 1, "deleted": 1}


def test_full_popularity_ranking_is_searched_only_for_heavy_buyers(
    shop_with, monkeypatch
):
    searched_clients = set()
    original_search = recommendations.popular_candidates

    def spy_popular_candidates(owned, *args):
        searched_clients.update(owned.select(collect_set("id_client")).first()[0])
        return original_search(owned, *args)

    monkeypatch.setattr(recommendations, "popular_candidates", spy_popular_candidates)
    pairs = [(1, n) for n in range(2_000)] + [(2, 0), (3, 5_000), (4, 1), (4, 6_000)]
    pairs += [(5, 1), (5, 6_000)]
    rows = [
        shops.make_purchase(n, *pair, "2022-01-01", 5) for n, pair in enumerate(pairs)
    ]
    result = recommendations.recommend(shop_with(purchases=rows), limit=2).filter(
        "id_client < 3"
    )
    assert sorted(collect_tuples(result.drop("score"))) == [
        (1, 1, 6_000),
        (1, 2, 5_000),
        (2, 1, 1),
        (2, 2, 6_000),
    ]
    assert searched_clients == {1}


def test_origin_tagging_of_new_sales_does_not_shuffle_merged_table(mostly_new_sales):
    merged = run_purchases_merge(*mostly_new_sales)
    assert "hashpartitioning" not in plan_of(merged)
    origins = Counter(row.origin for row in merged.collect())
    assert origins == {"inserted": 2_900, "updated": 1, "kept": 98}


def test_orphan_check_does_not_shuffle_messages_when_orphans_are_few(mostly_new_sales):
    spark, _ = mostly_new_sales
    sales = [
        shops.message(n, "sale", shops.make_purchase(n, n, n, "2023-01-01", 5))
        for n in range(999)
    ]
    feed = spark.createDataFrame(shops.make_arrow_table("purchase_feed", sales))
    dimensions = {
        "customers": spark.range(1, 999).toDF("id_client"),
        "articles": spark.range(998).toDF("id_article"),
    }
    validated = with_rejection_reason(feed, dimensions).select("id_message", "reason")
    assert "_salt" not in plan_of(
        validated
    ) and "SortMergeJoin LeftOuter" not in plan_of(validated)
    assert sorted(collect_tuples(validated.dropna())) == [
        (0, "orphan"),
        (998, "orphan"),
    ]
