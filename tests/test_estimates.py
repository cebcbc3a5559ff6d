"""Compare approximate results with exact results computed from the same files."""

import bisect
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from comptoir.plans import estimates, rfm, rfm_sql
from comptoir.sources.warehouse import Warehouse
from tests.compare import fetch_sql_rows, collect_tuples


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, samples, odd_dir, empty_dir) -> str:
    return {"sample": str(samples / "sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def group_sorted_values(rows) -> dict[tuple, list]:
    """Group the last column's values by the preceding columns and sort each group."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def get_rank_range(value, sorted_values) -> tuple[int, int]:
    return bisect.bisect_left(sorted_values, value) + 1, bisect.bisect_right(
        sorted_values, value
    )


def test_active_buyers_are_within_five_percent(spark, data_dir):
    periods_expr = (
        "unnest([strftime(date_achat, '%Y-%m'), strftime(date_achat, '%Y'), 'all'])"
    )
    sales_sql = (
        f"SELECT pays, {periods_expr}, id_client FROM purchases NATURAL JOIN customers"
    )
    buyers = group_sorted_values(fetch_sql_rows(data_dir, sales_sql))
    rows = collect_tuples(estimates.run_approx_active_buyers(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(buyers)
    for country, period, purchase_count, estimate in rows:
        assert purchase_count == len(buyers[country, period])
        assert estimate == pytest.approx(len(set(buyers[country, period])), rel=0.05)


def test_category_overlap_is_within_five_percent_of_the_union(spark, data_dir):
    sales_sql = """SELECT nom_group, id_client
               FROM purchases NATURAL JOIN article_product_groups NATURAL JOIN product_groups"""
    buyers = {
        name: set(ids)
        for (name,), ids in group_sorted_values(
            fetch_sql_rows(data_dir, sales_sql)
        ).items()
    }
    rows = sorted(
        collect_tuples(estimates.run_approx_category_overlap(spark, data_dir))
    )
    assert [row[:2] for row in rows] == list(combinations(sorted(buyers), 2))
    for a, b, approx_intersection, approx_union in rows:
        exact_union = len(buyers[a] | buyers[b])
        assert (
            0
            <= approx_intersection
            <= approx_union
            == pytest.approx(exact_union, rel=0.05)
        )
        assert (
            abs(approx_intersection - len(buyers[a] & buyers[b])) <= 0.05 * exact_union
        )


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_sql = "SELECT canal, year(date_achat), prix_total FROM purchases"
    amounts = group_sorted_values(fetch_sql_rows(data_dir, amounts_sql))
    rows = collect_tuples(estimates.run_approx_amount_percentiles(spark, data_dir))
    assert group_sorted_values(row[:3] for row in rows) == dict.fromkeys(
        amounts, [25, 50, 75, 90, 99]
    )
    for channel, year, percentile, count, value in rows:
        min_rank, max_rank = get_rank_range(value, amounts[channel, year])
        tolerance = 1 + 0.002 * count
        assert count == len(amounts[channel, year]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_best_sellers_when_catalog_exceeds_sketch_size(spark):
    article_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 498 = 1 THEN -2
                      WHEN id % 1002 = 2 THEN -3 ELSE id END AS id_article"""
    purchases = spark.range(600_000).selectExpr(
        article_expr, "date'2023' AS date_achat"
    )
    actual = dict(
        estimates.best_sellers(purchases).select("id_article", "nb_ventes").collect()
    )
    assert actual == pytest.approx({-1: 200_000, -2: 1_205}, abs=600)


def test_best_sellers_per_year(spark, data_dir):
    sales = fetch_sql_rows(
        data_dir, "SELECT year(date_achat), id_article FROM purchases"
    )
    counts = Counter(sales)
    totals = Counter(year for year, _ in sales)
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.run_approx_best_sellers(spark, data_dir))
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if 500 * count >= totals[key[0]]
    }
    for key, (estimate, total) in actual.items():
        assert total == totals[key[0]] <= 1000 * counts[key]
        assert 1000 * abs(estimate - counts[key]) <= total


def test_approx_rfm_scores_are_near_exact_quintiles_and_preserve_ties(spark, data_dir):
    rows = estimates.run_approx_rfm_scores(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        fetch_sql_rows(data_dir, rfm_sql.RFM_METRICS)
    )
    tolerance = 1 + 0.002 * len(rows)
    rank_span = max(len(rows) - 1, 1)
    for scored in (
        [(row.recence, 6 - row.score_r) for row in rows],
        [(row.frequence, row.score_f) for row in rows],
        [(row.montant, row.score_m) for row in rows],
    ):
        values = sorted(value for value, _ in scored)
        assert len(set(scored)) == len(set(values))
        for value, quintile in set(scored):
            min_rank, max_rank = get_rank_range(value, values)
            assert (
                5 * (min_rank - tolerance - 1) / rank_span
                <= quintile
                < 5 * (max_rank + tolerance - 1) / rank_span + 1
            )


def test_stored_cut_points_score_new_buyers(spark, small_dir, tmp_path):
    estimates.run_approx_rfm_scores(spark, small_dir, str(tmp_path))
    new_buyer = spark.sql(
        "SELECT 9 AS id_client, 0 AS recence, 9 AS frequence, 900 AS montant"
    )
    cut_points = Warehouse(spark, str(tmp_path))["rfm_cut_points"]
    scored = estimates.score_with_cut_points(new_buyer, cut_points).first()
    assert (scored.score_rfm, scored.segment) == (15, rfm.get_segment(15))


def test_sample_has_exact_stratum_sizes_and_unchanged_rows(spark, data_dir):
    purchases = fetch_sql_rows(data_dir, "FROM purchases")
    sample = collect_tuples(estimates.run_stratified_sales_sample(spark, data_dir))
    stratum_sizes = Counter((row[6], row[3].year) for row in purchases)
    sample_sizes = Counter((row[6], row[3].year) for row in set(sample))
    assert sample_sizes == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert {row[:7] for row in sample} <= set(purchases)
    assert sum(row[7] for row in sample) == pytest.approx(len(purchases))


def test_sample_is_representative_and_deterministic_per_seed(spark, samples):
    data_dir = str(samples / "sf0.01")
    sample, same_seed_sample, other_seed_sample = (
        sorted(
            collect_tuples(
                estimates.run_stratified_sales_sample(spark, data_dir, seed=seed)
            )
        )
        for seed in (0, 0, 1)
    )
    assert sample == same_seed_sample != other_seed_sample
    for index, column in ((3, "date_achat"), (5, "prix_total")):
        ((median,),) = fetch_sql_rows(
            data_dir, f"SELECT quantile_disc({column}, 0.5) FROM purchases"
        )
        weight_up_to_median = sum(row[7] for row in sample if row[index] <= median)
        assert weight_up_to_median / sum(row[7] for row in sample) == pytest.approx(
            0.5, abs=0.06
        )
