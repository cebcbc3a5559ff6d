"""Check that partition count, not size, grows with the input and that results are unchanged.

All test data is synthetic.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from comptoir.operators import partitions
from comptoir.operators.joins import join_lookup
from comptoir.plans import (
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    purchases,
    purchases_sql,
)
from tests.compare import assert_equals_sql, assert_same_rows, plan_of, collect_tuples
from tests.shops import make_purchase, make_small_shop, write_shop


@pytest.fixture
def crowded(without_broadcast, monkeypatch):
    """Return a session with two shuffle partitions, too few for 12,000 rows."""
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 1_000)
    without_broadcast.conf.set("spark.sql.shuffle.partitions", "2")
    return without_broadcast


@pytest.fixture
def sized_shuffles(crowded, tmp_path, monkeypatch):
    """Return a function that checks a query against its reference SQL.

    The function returns the first key of each shuffle whose partition count was scaled up.
    """
    rows = [
        make_purchase(
            n, max(n % 13 - 3, 1), n % 7, f"2023-0{n % 3 + 1}-01", n % 2 and n % 101 - 5
        )
        for n in range(12_000)
    ]
    data_dir = write_shop(tmp_path, make_small_shop() | {"purchases": rows})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    def run_query(query, sql) -> set[str]:
        result = query(crowded, data_dir)
        plans.append(plan_of(result))
        assert_equals_sql(result, sql, data_dir)
        shuffles = re.findall(
            r"hashpartitioning\((\w+)#.*, (\d+)\), [A-Z]", "\n".join(plans)
        )
        return {key for key, num_partitions in shuffles if int(num_partitions) >= 8}

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_query


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 8, nullif(id, 1))"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_join_uses_more_partitions(crowded, key, how):
    df = crowded.range(12_000).selectExpr("id", f"{key} AS key")
    lookup = crowded.range(6_010).selectExpr("2 * (id % 6000) AS key", "id AS value")
    joined = join_lookup(df, lookup, "key", how)
    assert_same_rows(
        collect_tuples(joined), collect_tuples(df.join(lookup, "key", how))
    )
    sizes = joined.select(spark_partition_id().alias("task")).groupBy("task").count()
    assert max(size for _, size in collect_tuples(sizes)) < joined.count() / 3


def test_profile_top_categories_counts_buyer_once_across_partitions(sized_shuffles):
    query = customers.run_profile_top_categories
    sql = customers_sql.PROFILE_TOP_CATEGORIES
    assert sized_shuffles(query, sql) == {"id_client", "id_article"}


def test_segment_category_affinity_repartitions_purchases(sized_shuffles):
    query = customers.run_segment_category_affinity
    assert sized_shuffles(query, customers_sql.SEGMENT_CATEGORY_AFFINITY) == {
        "id_client"
    }


def test_double_scans_repartitions_lines_and_merges_partial_aggregates(sized_shuffles):
    assert sized_shuffles(purchases.run_double_scans, purchases_sql.DOUBLE_SCANS) == {
        "id_client"
    }


def test_facet_values_repartitions_both_joins(sized_shuffles):
    query = dashboard.run_facet_values
    sql = dashboard_sql.FACET_VALUES
    assert sized_shuffles(query, sql) == {"id_client", "id_article"}


def test_top_categories_repartitions_customer_filter(sized_shuffles):
    query = dashboard.run_top_categories
    sql = dashboard_sql.TOP_CATEGORIES
    assert sized_shuffles(query, sql) == {"id_client"}


def test_season_category_revenue_repartitions_customer_filter(sized_shuffles):
    query = dashboard.run_season_category_revenue
    sql = dashboard_sql.SEASON_CATEGORY_REVENUE
    assert sized_shuffles(query, sql) == {"id_client"}


def test_channel_share_repartitions_both_joins(sized_shuffles):
    query = dashboard.run_channel_share
    sql = dashboard_sql.CHANNEL_SHARE
    assert sized_shuffles(query, sql) == {"id_client", "id_article"}


def test_monthly_revenue_repartitions_both_joins(sized_shuffles):
    query = dashboard.run_monthly_revenue
    sql = dashboard_sql.MONTHLY_REVENUE
    assert sized_shuffles(query, sql) == {"id_client", "id_article"}


def test_revenue_reconciliation_repartitions_both_joins(sized_shuffles):
    query = dashboard.run_revenue_reconciliation
    sql = dashboard_sql.REVENUE_RECONCILIATION
    assert sized_shuffles(query, sql) == {"id_client", "id_article"}
