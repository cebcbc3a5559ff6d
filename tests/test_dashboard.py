"""Tests for the dashboard's metrics and four filters, using the small shop dataset."""

from decimal import Decimal

import pytest

from comptoir.plans import dashboard, snapshot
from comptoir.plans.dashboard import Selection
from comptoir.plans.snapshot import dashboard_snapshot
from comptoir.sources.warehouse import MissingTableError
from tests.compare import collect_column, plan_of, collect_tuples
from tests.shops import make_purchase


def test_kpis_aggregate_at_category_and_transaction_grain(small):
    by_category, by_transaction = collect_tuples(dashboard.kpis(small))
    assert by_category[:7] == (
        "category",
        1600,
        14,
        11,
        7,
        Decimal("114.29"),
        Decimal("45.71"),
    )
    assert by_category[7:] == ("1,600 €", "114.29 €", "45.71 €", "7")
    assert by_transaction[1:7] == (1400, 11, 11, 7, Decimal("127.27"), Decimal("44.55"))


def test_kpis_are_zero_when_no_sales_match_filters(small):
    for row in collect_tuples(dashboard.kpis(small, Selection(country="Espagne"))):
        assert row[1:] == (0, 0, 0, 0, 0, 0, "0 €", "0.00 €", "0.00 €", "0")


@pytest.mark.parametrize(
    ("amount", "text"),
    [("1234566.50", "1,234,566 €"), ("-1001.50", "-1,002 €"), ("-0.40", "0 €")],
)
def test_formatted_revenue_rounds_half_to_even(shop_with, amount, text):
    kpis_df = dashboard.kpis(
        shop_with(purchases=[make_purchase(1, 1, 1, "2023-01-01", amount)])
    )
    assert set(collect_column(kpis_df, "ca_texte")) == {text}


def test_category_charts_drop_null_labels_and_sort_by_revenue_descending(small):
    assert collect_tuples(dashboard.season_category_revenue(small)) == [
        ("Hiver", "Robes", 500),
        ("Hiver", "Tops", 500),
        ("Été", "Tops", 260),
        ("Été", "Robes", 200),
    ]
    assert collect_tuples(dashboard.top_categories(small)) == [
        ("Tops", 760),
        ("Robes", 700),
    ]


def test_rounded_channel_shares_are_not_adjusted_to_sum_to_100(small):
    shares_df = dashboard.channel_share(small).filter("grain = 'category'")
    assert sorted(map(str, collect_column(shares_df, "part_pct"))) == [
        "35.00",
        "56.88",
        "8.13",
    ]


def test_channel_share_is_null_when_total_is_zero(shop_with):
    rows = [
        make_purchase(1, 1, 1, "2023-01-01", 5),
        make_purchase(2, 1, 1, "2023-01-02", -5, 1, "appli"),
    ]
    assert set(
        collect_column(dashboard.channel_share(shop_with(purchases=rows)), "part_pct")
    ) == {None}


def test_monthly_revenue_is_sorted_by_month_without_gap_filling(small):
    monthly_df = dashboard.monthly_revenue(small, Selection(country="Suède"))
    assert collect_tuples(monthly_df.filter("grain = 'category'").drop("grain")) == [
        ("2021-03", 60),
        ("2022-01", 20),
        ("2023-06", 60),
        ("2023-10", 200),
    ]


@pytest.mark.parametrize(
    ("selection", "purchases"),
    [
        (
            Selection(None, None, None, None),
            [1, 2, 2, 3, 4, 5, 5, 6, 7, 8, 8, 9, 10, 11],
        ),
        (Selection(segments=["Champion", "Champion"]), [1, 2, 2, 3]),
        (Selection("Été", ["online", None], "France"), [3, 8, 8]),
        (Selection(channels=[None]), []),
        (Selection(season=""), []),
    ],
)
def test_sales_wide_applies_filter_selection(small, selection, purchases):
    assert (
        sorted(collect_column(dashboard.sales_wide(small, selection), "id_transaction"))
        == purchases
    )


def test_segment_filter_uses_stored_scores_and_is_skipped_when_they_are_empty(
    shop_with,
):
    champion_filter = Selection(segments=["Champion"])
    scored_shop = shop_with(rfm_scores=[(7, 1, 1, Decimal(1), 15, "Champion")])
    assert collect_column(
        dashboard.sales_wide(scored_shop, champion_filter), "id_transaction"
    ) == [11]
    assert dashboard.sales_wide(shop_with(rfm_scores=[]), champion_filter).count() == 14


def test_segment_counts_filters_and_assigns_colours_to_arbitrary_labels(shop_with):
    labels = ["Fidèle", "Fidèle", "Perdu", "Inactif"]
    shop = shop_with(
        rfm_scores=[(n, 1, 1, Decimal(1), 3, label) for n, label in enumerate(labels)]
    )
    counts_df = dashboard.segment_counts(shop["rfm_scores"], ["Fidèle", "Perdu"])
    assert collect_tuples(counts_df) == [
        ("Perdu", 1, "#9999cc"),
        ("Fidèle", 2, "#60a5fa"),
    ]


def test_snapshot_matches_individual_dashboard_queries(shop_with):
    channels = ["online", "magasin"]
    segments = ["Champion", "À risque"]
    shop = shop_with(dashboard_filters=[(1, "Été", channels, segments, "France")])
    selection = Selection("Été", channels, "France", segments)
    rows = dashboard_snapshot(shop, shop["dashboard_filters"]).collect()
    snapshot_values = {(row.figure, row.label_1): row.valeur for row in rows}

    kpis = dashboard.kpis(shop, selection).first()
    for name in (
        "ca_total",
        "nb_lignes",
        "nb_clients",
        "panier_moyen",
        "prix_unitaire_moyen",
    ):
        assert snapshot_values[name, None] == kpis[name] > 0
    for category, revenue in dashboard.top_categories(shop, selection).collect():
        assert snapshot_values["top_categories", category] == revenue
    for row in (
        dashboard.channel_share(shop, selection).filter("grain = 'category'").collect()
    ):
        assert snapshot_values["canal", row.canal] == row.prix_total


def test_snapshot_shuffles_sales_without_customer_string_columns(
    without_broadcast, small_dir, monkeypatch
):
    staged_dfs, original_stage = [], snapshot.stage
    monkeypatch.setattr(
        snapshot, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    snapshot_df = snapshot.run_dashboard_snapshot(without_broadcast, small_dir)
    (sales_plan,) = [plan for plan in map(plan_of, staged_dfs) if "date_achat" in plan]
    assert "hashpartitioning(id_article" in sales_plan
    assert "pays#" not in sales_plan and "segment#" not in sales_plan
    customer_plan_lines = [
        line for line in plan_of(snapshot_df).splitlines() if "id_client#" in line
    ]
    assert customer_plan_lines and not any(
        "sum(" in line for line in customer_plan_lines
    )


def test_snapshot_keeps_undated_sales_null_labels_and_duplicate_customers(
    spark, shop_with
):
    shop = shop_with(
        dashboard_filters=[(1, None, None, None, None), (2, None, None, None, "Inde")]
    )
    customers = [(1, None), (2, "Inde"), (2, "Pérou")]
    purchases = [
        make_purchase(1, 1, 1, "2023-01-01", 5),
        (2, 1, 1, None, 1, Decimal(7), "online"),
    ]
    purchases += [
        make_purchase(3, 2, 1, "2023-02-01", 10, 1, None),
        make_purchase(4, None, 1, "2023-01-01", 99),
    ]
    tables = dict(shop) | {
        "customers": spark.createDataFrame(customers, "id_client bigint, pays string"),
        "purchases": spark.createDataFrame(
            purchases, shop["purchases"].schema.simpleString()
        ),
        "article_product_groups": shop["article_product_groups"].limit(0),
    }
    snapshot_df = dashboard_snapshot(tables, shop["dashboard_filters"]).filter(
        "figure NOT IN ('segments', 'panier_moyen', 'prix_unitaire_moyen')"
    )
    assert set(collect_tuples(snapshot_df.drop("label_2"))) == {
        (1, "ca_total", None, 32),
        (1, "nb_lignes", None, 4),
        (1, "nb_clients", None, 2),
        (1, "canal", "online", 5),
        (1, "canal", None, 20),
        (1, "mois", "2023-01", 5),
        (1, "mois", "2023-02", 20),
        (2, "ca_total", None, 10),
        (2, "nb_lignes", None, 1),
        (2, "nb_clients", None, 1),
        (2, "canal", None, 10),
        (2, "mois", "2023-02", 10),
    }


def test_snapshot_raises_error_naming_missing_table(small):
    tables = {name: df for name, df in small.items() if name != "articles"}
    with pytest.raises(MissingTableError, match="'articles' is missing"):
        dashboard_snapshot(tables, small["dashboard_filters"])
