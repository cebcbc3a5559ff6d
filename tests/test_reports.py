"""Check the standard reports on the small dataset against hand-computed values and row order."""

from decimal import Decimal

from comptoir.jobs.export import publish_reports
from comptoir.plans import reports
from tests.compare import collect_column, plan_of, collect_tuples
from tests.shops import day, make_purchase


def test_priciest_articles_require_exact_season_match(small):
    assert collect_column(
        reports.priciest_articles(small["articles"]), "id_article"
    ) == [2, 1]
    assert collect_column(
        reports.priciest_articles(small["articles"], "Hiver", 1), "id_article"
    ) == [3]
    assert reports.priciest_articles(small["articles"], "E\u0301te\u0301").isEmpty()


def test_big_spenders_threshold_is_exclusive(small):
    assert collect_tuples(reports.big_spenders(small["purchases"])) == [(1, 3, 570)]
    with_lower_threshold = reports.big_spenders(small["purchases"], Decimal("119.99"))
    assert collect_column(with_lower_threshold, "id_client") == [1, 2, 3, 6]


def test_latest_sales_repeat_purchases_per_group_and_exclude_ungrouped(small):
    expected_ids = [1, 11, 5, 5, 2, 2, 4, 7, 3, 8, 8]
    assert collect_column(reports.latest_sales(small), "id_transaction") == expected_ids
    assert collect_column(reports.latest_sales(small, limit=3), "id_transaction") == [
        1,
        11,
        5,
    ]
    assert collect_column(reports.latest_sales(small, limit=1), "id_transaction") == [1]


def test_country_revenue_counts_buyers_only(small):
    assert collect_tuples(
        reports.country_revenue(small["purchases"], small["customers"])
    ) == [
        ("France", 5, 1120, 3, Decimal("373.33")),
        ("Suède", 4, 240, 2, 120),
        ("Italie", 2, 40, 2, 20),
    ]


def test_above_season_average_excludes_price_equal_to_average(small):
    result = reports.above_season_average(small["articles"])
    assert collect_tuples(result) == [(2, "Kimono Rouge", "Été", 50, 30)]


def test_channel_sales(small):
    assert collect_tuples(reports.channel_sales(small["purchases"])) == [
        ("online", 6, 760, Decimal("126.67")),
        ("application", 2, 560, 280),
        ("magasin", 3, 80, Decimal("26.67")),
    ]


def test_means_are_rounded_once_half_away_from_zero(shop_with):
    amounts = {
        "half": ["0.01", 0],
        "refund": ["-0.01", 0],
        "just under": [100] + [0] * 20_000,
    }
    lines = [
        (channel, amount) for channel, values in amounts.items() for amount in values
    ]
    rows = [
        make_purchase(n, 1, 1, "2023-01-01", amount, 1, c)
        for n, (c, amount) in enumerate(lines)
    ]
    means = reports.channel_sales(shop_with(purchases=rows)["purchases"])
    assert {row.canal: str(row.panier_moyen) for row in means.collect()} == {
        "half": "0.01",
        "refund": "-0.01",
        "just under": "0.00",
    }


def test_top_group_per_season_breaks_ties_by_name(small):
    top_groups = reports.top_group_per_season(small)
    assert collect_tuples(top_groups) == [
        ("Hiver", "Robes", 500, 1),
        ("Été", "Tops", 260, 6),
    ]


def test_season_view_includes_null_season(spark, small_dir):
    assert collect_tuples(reports.run_season_sales_view(spark, small_dir)) == [
        ("Hiver", 2, 1000, 500),
        ("Été", 6, 260, Decimal("43.33")),
        (None, 3, 140, Decimal("46.67")),
    ]


def test_article_view_attributes_full_revenue_to_each_group(spark, small_dir):
    view = reports.run_article_sales_view(spark, small_dir)
    assert collect_tuples(view.select("id_article", "nom_group", "ca_total")) == [
        (3, "Tops", 500),
        (4, "Robes", 500),
        (2, "Robes", 200),
        (2, "Tops", 200),
        (5, None, 140),
        (1, "Tops", 60),
    ]


def test_top_customers_applies_country_filter_and_limit(small):
    def collect_top(*args):
        return collect_tuples(
            reports.top_customers(small["purchases"], small["customers"], *args)
        )

    assert collect_top("France", 2) == [
        (1, "France", "Active", 570, 3),
        (2, "France", "Active", 500, 1),
    ]
    assert len(collect_top("France", -1)) == 3
    assert (
        collect_top("France", 0)
        == collect_top("france")
        == collect_top("x' OR '1'='1")
        == []
    )


def test_quote_in_country_is_treated_as_literal(shop_with):
    warehouse = shop_with(customers=[(1, 30, "Active", "L'Île", day("2020-01-01"))])
    result = reports.top_customers(
        warehouse["purchases"], warehouse["customers"], "L'Île"
    )
    assert collect_column(result, "id_client") == [1]


def test_reports_use_predicate_pushdown_and_column_pruning(small):
    assert "EqualTo(saison,Été)" in plan_of(
        reports.priciest_articles(small["articles"])
    )
    read_schema = "ReadSchema: struct<prix_total:decimal(10,2),canal:string>"
    assert read_schema in plan_of(reports.channel_sales(small["purchases"]))


def test_republishing_reports_overwrites_previous_output(spark, shop_with):
    warehouse = shop_with()
    initial_counts = dict(publish_reports(warehouse).collect())
    assert dict(publish_reports(warehouse).collect()) == initial_counts
    (report_dir,) = warehouse.folders("latest_sales")
    assert (
        spark.read.parquet(report_dir).count() == initial_counts["latest_sales"] == 11
    )
    assert spark.table(reports.ARTICLE_VIEW).count() == 6
