"""Compare every exact query with an independently written SQL reference query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from comptoir.jobs import (
    append,
    database,
    database_sql,
    deletion,
    export,
    export_sql,
    feeds_sql,
    incremental,
    labels,
    load,
    load_sql,
    maintenance_sql,
    merge,
    prices,
    refresh,
    takeover,
    update,
)
from comptoir.plans import (
    baskets,
    baskets_sql,
    catalog,
    catalog_sql,
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    purchases,
    purchases_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    rfm,
    rfm_sql,
    snapshot,
    snapshot_sql,
    trends,
    trends_sql,
    weather,
    weather_sql,
)
from comptoir.streaming import closing, ingest, results_sql, revenue, shoppers
from tests.compare import assert_equals_sql, plan_of

REFERENCE_QUERIES = {
    refresh.run_delivery_refresh: load_sql.DELIVERY_SCORES,
    load.run_csv_load_all_or_nothing: load_sql.ALL_OR_NOTHING_AUDIT,
    load.run_csv_load_quarantine: load_sql.RECORD_OUTCOMES,
    database.run_load_counts: database_sql.LOAD_COUNTS,
    database.run_audit_tables: database_sql.TABLE_AUDIT,
    export.run_csv_export: export_sql.EXPORT_METRICS,
    export.run_report_pack: export_sql.REPORT_ROW_COUNTS,
    quality.run_csv_purchases_ingest: quality_sql.TYPED_PURCHASES,
    quality.run_check_not_null: quality_sql.NULL_COUNTS,
    quality.run_check_range: quality_sql.RANGE_VIOLATIONS,
    quality.run_check_unique: quality_sql.DUPLICATE_KEYS,
    quality.run_check_foreign_keys: quality_sql.ORPHAN_KEYS,
    quality.run_apply_defaults: quality_sql.DEFAULT_ORIGINS,
    append.run_purchases_append: feeds_sql.APPEND_OUTCOMES,
    append.run_assign_keys: feeds_sql.ASSIGNED_KEYS,
    merge.run_purchases_merge: feeds_sql.MERGED_PURCHASES,
    merge.run_catalog_upsert: feeds_sql.UPSERTED_ARTICLES,
    merge.run_distinct_links: feeds_sql.DISTINCT_LINKS,
    deletion.run_cascade_delete: feeds_sql.DELETE_OUTCOMES,
    incremental.run_season_sales_incremental: feeds_sql.UPDATED_SEASON_SALES,
    incremental.run_rfm_incremental_refresh: feeds_sql.UPDATED_SCORES,
    update.run_database_update: maintenance_sql.DATABASE_CHANGES,
    takeover.run_delivery_takeover: maintenance_sql.IMPORTED_IDS,
    labels.run_unify_labels: maintenance_sql.LABEL_MAPPING,
    prices.run_article_price_history: maintenance_sql.PRICE_HISTORY,
    reports.run_priciest_articles: reports_sql.PRICIEST_ARTICLES,
    reports.run_big_spenders: reports_sql.BIG_SPENDERS,
    reports.run_latest_sales: reports_sql.LATEST_SALES,
    reports.run_country_revenue: reports_sql.COUNTRY_REVENUE,
    reports.run_above_season_average: reports_sql.ABOVE_SEASON_AVERAGE,
    reports.run_channel_sales: reports_sql.CHANNEL_SALES,
    reports.run_season_group_sales: reports_sql.SEASON_GROUP_SALES,
    reports.run_top_group_per_season: reports_sql.TOP_GROUP_PER_SEASON,
    reports.run_top_customers: reports_sql.TOP_CUSTOMERS,
    reports.run_season_sales_view: reports_sql.SEASON_SALES,
    reports.run_article_sales_view: reports_sql.ARTICLE_SALES,
    dashboard.run_sales_wide: dashboard_sql.SALES_WIDE,
    dashboard.run_sales_slice: dashboard_sql.SALES_SLICE,
    dashboard.run_facet_values: dashboard_sql.FACET_VALUES,
    dashboard.run_dashboard_kpis: dashboard_sql.DASHBOARD_KPIS,
    dashboard.run_season_category_revenue: dashboard_sql.SEASON_CATEGORY_REVENUE,
    dashboard.run_channel_share: dashboard_sql.CHANNEL_SHARE,
    dashboard.run_monthly_revenue: dashboard_sql.MONTHLY_REVENUE,
    dashboard.run_segment_counts: dashboard_sql.SEGMENT_COUNTS,
    dashboard.run_top_categories: dashboard_sql.TOP_CATEGORIES,
    dashboard.run_revenue_reconciliation: dashboard_sql.REVENUE_RECONCILIATION,
    snapshot.run_dashboard_snapshot: snapshot_sql.DASHBOARD_SNAPSHOT,
    snapshot.run_sales_cube: snapshot_sql.SALES_CUBE,
    rfm.run_rfm_metrics: rfm_sql.RFM_METRICS,
    rfm.run_rfm_segmentation: rfm_sql.RFM_SEGMENTATION,
    rfm.run_rfm_by_country: rfm_sql.RFM_BY_COUNTRY,
    rfm.run_segment_migration: rfm_sql.SEGMENT_MIGRATION,
    customers.run_segment_profile: customers_sql.SEGMENT_PROFILE,
    customers.run_segment_category_affinity: customers_sql.SEGMENT_CATEGORY_AFFINITY,
    customers.run_customer_profiles: customers_sql.CUSTOMER_PROFILES,
    customers.run_repurchase_intervals: customers_sql.REPURCHASE_INTERVALS,
    customers.run_profile_top_categories: customers_sql.PROFILE_TOP_CATEGORIES,
    customers.run_signup_cohorts: customers_sql.SIGNUP_COHORTS,
    catalog.run_article_price_quintiles: catalog_sql.ARTICLE_PRICE_QUINTILES,
    catalog.run_article_abc: catalog_sql.ARTICLE_ABC,
    catalog.run_price_lines: catalog_sql.PRICE_LINES,
    purchases.run_purchase_amount_rank: purchases_sql.PURCHASE_AMOUNT_RANK,
    purchases.run_double_scans: purchases_sql.DOUBLE_SCANS,
    trends.run_monthly_growth: trends_sql.MONTHLY_GROWTH,
    trends.run_rolling_active_buyers: trends_sql.ROLLING_ACTIVE_BUYERS,
    baskets.run_basket_pairs: baskets_sql.BASKET_PAIRS,
    baskets.run_article_families: baskets_sql.ARTICLE_FAMILIES,
    baskets.run_article_centrality: baskets_sql.ARTICLE_CENTRALITY,
    baskets.run_frequent_category_sets: baskets_sql.FREQUENT_CATEGORY_SETS,
    weather.run_weather_json_ingest: weather_sql.DAILY_TEMPERATURES,
    weather.run_weather_monthly: weather_sql.MONTHLY_TEMPERATURES,
    weather.run_weather_enrich: weather_sql.PURCHASES_WITH_TEMPERATURE,
    weather.run_temperature_band_sales: weather_sql.TEMPERATURE_BAND_SALES,
    weather.run_category_temperature_slope: weather_sql.CATEGORY_TEMPERATURE_SLOPE,
    ingest.run_stream_purchase_ingest: results_sql.ACCEPTED_SALES,
    revenue.run_stream_monthly_revenue: results_sql.MONTHLY_CHANNEL_REVENUE,
    revenue.run_stream_category_revenue: results_sql.CATEGORY_REVENUE,
    revenue.run_stream_sliding_kpis: results_sql.SLIDING_KPIS,
    shoppers.run_stream_rfm_metrics: results_sql.RFM_METRICS,
    shoppers.run_stream_basket_sessions: results_sql.BASKET_SESSIONS,
    closing.run_stream_daily_close: results_sql.DAILY_CLOSE,
}

# The "odd" dataset also exercises the joins used for tables too large to broadcast, with
# non-default session settings that must not affect the results.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"sample": str(samples / "sf0.001"), "odd": odd_dir, "empty": empty_dir}

    def run_comparison(query, shop):
        session = spark.newSession()
        if shop == "odd":
            for key, value in NON_DEFAULT_SPARK_CONF.items():
                session.conf.set(key, value)
        result = query(session, data_dirs[shop])
        assert_equals_sql(result, REFERENCE_QUERIES[query], data_dirs[shop])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(result)
        )

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["shop"]): pool.submit(run_comparison, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("shop", ["sample", "odd", "empty"])
def test_result_matches_reference_sql(comparisons, query, shop):
    comparisons[query, shop].result()
