"""Test ML models for accuracy on held-out data, data leakage and degenerate inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, upper

from comptoir.learning import (
    articles,
    buyers,
    clusters,
    lookalikes,
    recommendations,
    seasonality,
)
from comptoir.learning.models import FORECAST_START, load_model
from comptoir.operators.cooccurrence import Baskets
from comptoir.plans import rfm_sql
from comptoir.plans.baskets import BASKET_KEY
from comptoir.plans.rfm import buyer_segments
from comptoir.sources.tables import open_tables
from comptoir.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, fetch_sql_rows, collect_tuples
from tests.shops import day, make_purchase, make_small_shop, write_shop


@pytest.fixture(scope="module")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def without_future(spark, sample_dir, tmp_path):
    """Return the sample tables with only the purchases made before the forecast start date."""
    tables = dict(open_tables(spark, sample_dir))
    tables["purchases"] = tables["purchases"].where(col("date_achat") < FORECAST_START)
    return Warehouse(spark, str(tmp_path / "past"), tables)


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_churn_matches_recency_baseline_auc_and_is_calibrated(
    spark, sample_dir, without_future
):
    result = buyers.run_churn_prediction(spark, sample_dir)
    expected_sql = """SELECT id_client, NOT bool_or(year(date_achat) = 2023),
                      min(DATE '2023-01-01' - date_achat) FILTER (year(date_achat) < 2023) AS days
               FROM purchases GROUP BY 1 HAVING days IS NOT NULL ORDER BY 1"""
    expected = fetch_sql_rows(sample_dir, expected_sql)
    actual = (
        result.orderBy("id_client").toPandas().assign(days=[row[2] for row in expected])
    )
    assert list(zip(actual.id_client, actual.perdu, strict=True)) == [
        row[:2] for row in expected
    ]
    recency_auc = area_under_roc(actual.days, actual.perdu)
    assert area_under_roc(actual.probabilite, actual.perdu) > recency_auc - 0.01
    assert ((actual.probabilite - actual.perdu) ** 2).mean() < 0.7 * actual.perdu.var(
        ddof=0
    )

    history_only = buyers.publish_churn_predictions(without_future)
    assert_same_rows(
        collect_tuples(history_only.drop("perdu")), collect_tuples(result.drop("perdu"))
    )
    _, current = buyers.build_buyer_snapshots(
        without_future["purchases"], FORECAST_START
    )
    reloaded = buyers.predict_churn(load_model(without_future, "churn_model"), current)
    assert_same_rows(collect_tuples(reloaded), collect_tuples(history_only))


def test_spend_forecast_beats_prior_year_baseline(spark, sample_dir, without_future):
    result = buyers.run_customer_spend_forecast(spark, sample_dir)
    expected_sql = """SELECT id_client, sum(if(year(date_achat) = 2022, prix_total, 0)),
                      sum(if(year(date_achat) = 2023, prix_total, 0))
               FROM purchases GROUP BY 1 HAVING year(min(date_achat)) < 2023"""
    assert_same_rows(
        collect_tuples(result.drop("prevision")),
        fetch_sql_rows(sample_dir, expected_sql),
    )
    _, last_year, actual, forecast = np.array(collect_tuples(result), dtype=float).T
    assert np.abs(forecast - actual).mean() < 0.9 * np.abs(last_year - actual).mean()

    history_only = buyers.forecast_spend(without_future).select(
        "id_client", "prevision"
    )
    assert_same_rows(
        collect_tuples(history_only),
        collect_tuples(result.select("id_client", "prevision")),
    )


def test_demand_forecast_beats_flat_baseline(spark, sample_dir, without_future):
    result = seasonality.run_category_demand_forecast(spark, sample_dir)
    units_sql = """SELECT nom_group, strftime(date_achat, '%Y-%m'), sum(quantite) FROM purchases
              NATURAL JOIN article_product_groups NATURAL JOIN product_groups GROUP BY ALL"""
    units = Counter(
        {
            (name, month): count
            for name, month, count in fetch_sql_rows(sample_dir, units_sql)
        }
    )
    error = baseline_error = 0
    for name, month, actual, forecast in collect_tuples(result):
        assert actual == units[name, month] and forecast >= 0
        error += abs(forecast - actual)
        baseline_error += abs(
            sum(units[name, f"2022-{m:02}"] for m in range(1, 13)) / 12 - actual
        )
    assert error < 0.8 * baseline_error
    assert result.count() == 12 * len({name for name, month in units if month < "2023"})

    columns = ("categorie", "mois", "prevision")
    history_only = seasonality.forecast_demand(without_future)
    assert_same_rows(
        collect_tuples(history_only.select(*columns)),
        collect_tuples(result.select(*columns)),
    )


def test_flags_injected_anomalies_but_not_seasonal_peaks(shop_with):
    rng = random.Random(3)
    anomaly_factors = {day("2022-03-08"): 2.2, day("2023-12-09"): 0}
    rows = []
    for offset in range(3 * 365):
        sale_date = day("2021-01-01") + timedelta(days=offset)
        baseline = (
            30
            * (3 if sale_date.weekday() == 5 else 1)
            * (2 if sale_date.month == 12 else 1)
        )
        n_sales = round(
            baseline * anomaly_factors.get(sale_date, rng.uniform(0.9, 1.1)) ** 2
        )
        rows += [
            make_purchase(1000 * offset + i, 1, 1, str(sale_date), 20)
            for i in range(n_sales)
        ]
    shop = shop_with(purchases=rows)
    flagged = seasonality.detect_revenue_anomalies(
        shop["purchases"], shop["customers"]
    ).where("anomalie")
    assert sorted(
        collect_tuples(flagged.select("valeur", "jour", col("score") > 0))
    ) == [
        (series, sale_date, factor > 1)
        for series in ("France", "online")
        for sale_date, factor in anomaly_factors.items()
    ]


def test_clusters_have_lower_inertia_than_segments_and_model_reloads(
    spark, sample_dir, tmp_path
):
    result = clusters.run_rfm_clusters(spark, sample_dir, str(tmp_path))
    _, recency, frequency, spend, cluster_ids = np.array(
        sorted(collect_tuples(result)), dtype=float
    ).T
    points = np.c_[recency, np.log(frequency), np.log1p(spend.clip(0))]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array(
        [name for _, name in sorted(fetch_sql_rows(sample_dir, rfm_sql.BUYER_SEGMENTS))]
    )

    def compute_inertia(labels) -> float:
        return sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    centroids = np.array([points[cluster_ids == k].mean(axis=0) for k in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert set(cluster_ids) == set(range(5)) and (nearest == cluster_ids).mean() > 0.98
    assert compute_inertia(cluster_ids) < compute_inertia(segments)

    model = load_model(Warehouse(spark, str(tmp_path)), clusters.CLUSTER_MODEL)
    assert_same_rows(
        collect_tuples(clusters.assign_clusters(model, result.drop("groupe"))),
        collect_tuples(result),
    )


@pytest.mark.parametrize("shop", ["sample_dir", "odd_dir"])
def test_lookalikes_approximate_nearest_champions(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    groups_sql = (
        "SELECT id_client, id_group FROM purchases NATURAL JOIN article_product_groups"
    )
    counts = defaultdict(lambda: np.zeros(100))
    for client, group in fetch_sql_rows(data_dir, groups_sql):
        counts[client][group] += 1
    vectors = {
        client: vector / np.linalg.norm(vector) for client, vector in counts.items()
    }
    segments = dict(fetch_sql_rows(data_dir, rfm_sql.BUYER_SEGMENTS))
    champions = {client for client in vectors if segments[client] == "Champion"}
    champion_vectors = np.array([vectors[client] for client in champions])

    rows = collect_tuples(lookalikes.run_champion_lookalikes(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(vectors.keys() - champions)
    similarity_gaps = []
    for client, champion, similarity in rows:
        assert champion in champions
        assert similarity == pytest.approx(vectors[client] @ vectors[champion])
        similarity_gaps.append((champion_vectors @ vectors[client]).max() - similarity)
    assert np.quantile(similarity_gaps, 0.98) < 0.1


@pytest.mark.parametrize("categories", [6, 10, 14, 25])
def test_lookalikes_approximate_brute_force_on_random_category_vectors(
    spark, categories
):
    rng = np.random.default_rng(categories)
    purchase_mask = rng.random((20_000, 30)).argsort(1) < categories
    counts = purchase_mask * rng.integers(1, 3, purchase_mask.shape)
    clients, groups = (
        np.repeat(index, counts[purchase_mask]) for index in np.nonzero(purchase_mask)
    )
    purchases = {
        "id_transaction": np.arange(len(groups)),
        "id_client": clients,
        "id_article": groups,
    }
    result = lookalikes.find_champion_lookalikes(
        spark.createDataFrame(pa.table(purchases)),
        spark.range(30).selectExpr("id AS id_article", "id AS id_group"),
        spark.range(20_000).selectExpr(
            "id AS id_client", "if(id < 3000, 'Champion', '') segment"
        ),
    )
    client, champion, similarity = (
        c.to_numpy() for c in result.toArrow().sort_by("id_client")
    )
    vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    assert (client == np.arange(3000, 20_000)).all() and champion.max() < 3000
    np.testing.assert_allclose(
        similarity, (vectors[client] * vectors[champion]).sum(1), atol=1e-9
    )
    assert (
        np.quantile((vectors[client] @ vectors[:3000].T).max(1) - similarity, 0.97)
        < 0.1
    )


def test_splitting_large_buckets_preserves_lookalikes(spark, sample_dir):
    tables = open_tables(spark, sample_dir)
    purchases = tables["purchases"]
    inputs = purchases, tables["article_product_groups"], buyer_segments(purchases)
    unsplit, split = (
        lookalikes.find_champion_lookalikes(*inputs, size) for size in (10_000, 50)
    )
    assert_same_rows(collect_tuples(split), collect_tuples(unsplit))


def check_recommendations(rows, data_dir) -> tuple[int, int]:
    """Validate the recommendations and return the model and popularity baseline hit counts."""
    pairs_sql = "SELECT DISTINCT id_client, id_article FROM purchases WHERE year(date_achat) {} 2023"
    history, holdout = (
        set(fetch_sql_rows(data_dir, pairs_sql.format(op))) for op in ("<", ">=")
    )
    buyer_counts = Counter(article for _, article in history)
    popularity_ranking = sorted(
        buyer_counts, key=lambda article: (-buyer_counts[article], article)
    )
    entries_by_client = {client: [] for client, _ in history}
    for client, *entry in sorted(rows):
        entries_by_client[client].append(entry)

    hits = baseline_hits = 0
    for client, entries in entries_by_client.items():
        candidates = [
            article
            for article in popularity_ranking
            if (client, article) not in history
        ]
        recommended = {article for _, article, _ in entries}
        assert [entry[0] for entry in entries] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len(recommended) == len(entries) and recommended <= set(candidates)
        assert entries == sorted(entries, key=lambda entry: -entry[2])
        hits += sum((client, article) in holdout for article in recommended)
        baseline_hits += sum(
            (client, article) in holdout for article in candidates[:10]
        )
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline_and_report_hits(
    spark, sample_dir, tmp_path
):
    rows = collect_tuples(
        recommendations.run_article_recommendations(spark, sample_dir, str(tmp_path))
    )
    hits, baseline_hits = check_recommendations(rows, sample_dir)
    assert hits > 1.5 * baseline_hits
    reported = Warehouse(spark, str(tmp_path)).notes["recommendation_quality"]
    assert reported == {"hits": hits, "hits_of_popularity": baseline_hits}


def test_future_purchases_do_not_leak_into_recommendations(
    spark, sample_dir, without_future
):
    result = recommendations.run_article_recommendations(spark, sample_dir)
    assert_same_rows(
        collect_tuples(recommendations.recommend(without_future)),
        collect_tuples(result),
    )


def test_splitting_large_baskets_preserves_related_articles(spark, odd_dir):
    purchases = open_tables(spark, odd_dir)["purchases"]
    unsplit, split = (
        Baskets.of(purchases, BASKET_KEY, "id_article", size) for size in (10_000, 5)
    )
    links = collect_tuples(recommendations.find_related_articles(unsplit))
    assert links and split.n_large and not unsplit.n_large
    assert_same_rows(
        collect_tuples(recommendations.find_related_articles(split)), links
    )


def test_recommends_all_remaining_articles_when_few_are_unpurchased(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "PLACES_PER_TASK", 20)
    rows = collect_tuples(recommendations.run_article_recommendations(spark, odd_dir))
    check_recommendations(rows, odd_dir)
    assert 0 < sum(row[0] == 1 for row in rows) < 10


def test_predicts_article_seasons_from_sale_dates(spark, sample_dir):
    rows = articles.run_article_season_prediction(spark, sample_dir).collect()
    labelled = [row for row in rows if row.saison in articles.SEASONS]
    assert {row.saison_prevue for row in rows} == set(articles.SEASONS)
    assert len(rows) == len(
        fetch_sql_rows(sample_dir, "SELECT DISTINCT id_article FROM purchases")
    )
    assert np.mean([row.saison == row.saison_prevue for row in labelled]) > 0.8


def test_suggests_groups_from_names_case_insensitively(spark, sample_dir):
    tables = dict(open_tables(spark, sample_dir))
    links_sql = "SELECT id_article, nom_group FROM article_product_groups NATURAL JOIN product_groups"
    expected = set(fetch_sql_rows(sample_dir, links_sql))
    rows = collect_tuples(articles.suggest_groups(tables))
    assert {row[0]: row[1] for row in rows if row[1]} == Counter(
        article for article, _ in expected
    )
    hits = [(article, name) in expected for article, count, name in rows if count]
    max_group_size = max(Counter(name for _, name in expected).values())
    assert np.mean(hits) > max_group_size / len(hits) + 0.4

    tables["articles"] = tables["articles"].withColumn("nom", upper("nom"))
    assert_same_rows(collect_tuples(articles.suggest_groups(tables)), rows)


def test_group_suggestions_are_out_of_fold(shop_with):
    """Article 1 gets no prediction, because holding it out leaves no labelled training data."""
    shop = shop_with(article_product_groups=[(1, 3)])
    suggested = dict(articles.suggest_groups(shop).drop("nb_groupes").collect())
    assert suggested == {1: None, 2: "Kids", 3: "Kids", 4: "Kids", 5: "Kids"}


@pytest.mark.parametrize(
    ("query", "key", "condition"),
    [
        (buyers.run_churn_prediction, 1, "probabilite BETWEEN 0 AND 1"),
        (buyers.run_customer_spend_forecast, 1, "prevision BETWEEN 0 AND 1e9"),
        (clusters.run_rfm_clusters, 1, "groupe BETWEEN 0 AND 4"),
        (seasonality.run_category_demand_forecast, 2, "prevision BETWEEN 0 AND 1e9"),
        (seasonality.run_revenue_anomalies, 3, "ca_attendu >= 0 AND abs(score) < 1e9"),
        (
            articles.run_article_season_prediction,
            1,
            f"saison_prevue IN {articles.SEASONS}",
        ),
        (articles.run_article_group_suggestion, 1, "categorie_prevue != 'Vide'"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_return_one_valid_row_per_key_on_edge_cases(
    spark, odd_dir, query, key, condition
):
    rows = query(spark, odd_dir).withColumn("usable", expr(condition)).collect()
    assert rows and all(row.usable for row in rows)
    assert len({row[:key] for row in rows}) == len(rows)


@pytest.mark.parametrize(
    ("query", "rows_for_one_purchase"),
    [
        (buyers.run_churn_prediction, 1),
        (buyers.run_customer_spend_forecast, 1),
        (clusters.run_rfm_clusters, 1),
        (lookalikes.run_champion_lookalikes, 0),
        (recommendations.run_article_recommendations, 0),
        (seasonality.run_category_demand_forecast, 12),
        (seasonality.run_revenue_anomalies, 2),
        (articles.run_article_season_prediction, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_models_handle_single_refund_and_empty_input(
    spark, empty_dir, tmp_path, query, rows_for_one_purchase
):
    assert query(spark, empty_dir).collect() == []
    shop = make_small_shop() | {
        "purchases": [make_purchase(1, 1, 1, "2022-06-01", -10)]
    }
    rows = collect_tuples(query(spark, write_shop(tmp_path, shop)))
    assert len(rows) == rows_for_one_purchase
    assert not pd.DataFrame(rows).isna().any(axis=None)
