"""Large joins hold one lookup partition in memory, not the purchases. All data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from comptoir.operators import joins, partitions
from comptoir.plans import dashboard, dashboard_sql
from tests.compare import assert_equals_sql, assert_same_rows, plan_of, collect_tuples
from tests.shops import make_purchase, make_small_shop, write_shop

NUM_ROWS = 6_000


@pytest.fixture
def crowded(without_broadcast, monkeypatch):
    """Return a session with two shuffle partitions, too few for the test tables."""
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 1_000)
    without_broadcast.conf.set("spark.sql.shuffle.partitions", "2")
    return without_broadcast


@pytest.fixture(scope="module")
def wide_range_dir(tmp_path_factory) -> str:
    """Write the small shop dataset with thousands of articles, each in 0-2 product groups."""
    shop = make_small_shop()
    article_ids = range(100, 100 + NUM_ROWS)
    templates = shop["articles"]
    tables = {
        "articles": [(n, *templates[n % len(templates)][1:]) for n in article_ids],
        "article_product_groups": [
            (n, group + 1) for n in article_ids for group in range(n % 3)
        ],
        "purchases": [
            make_purchase(
                n,
                n % 13,
                101 if n % 4 == 0 else n,
                f"2023-0{n % 5 + 1}-01",
                n % 101 - 5,
            )
            for n in range(NUM_ROWS)
        ],
    }
    return write_shop(tmp_path_factory.mktemp("wide_range"), shop | tables)


@pytest.fixture
def plans_of(crowded, wide_range_dir, monkeypatch):
    """Provide a function that checks a query against its reference SQL.

    The function returns the plans of the staged writes, followed by the final query plan.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    def run_query(query, reference_sql) -> list[str]:
        result_df = query(crowded, wide_range_dir)
        plans.append(plan_of(result_df))
        assert_equals_sql(result_df, reference_sql, wide_range_dir)
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_query


def test_facet_values_uses_shuffled_hash_join(plans_of):
    plan = plans_of(dashboard.run_facet_values, dashboard_sql.FACET_VALUES)[-1]
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    ("longest", "method"), [(1, "ShuffledHash"), (20_000, "SortMerge")]
)
def test_lookup_uses_hash_join_only_if_all_partitions_are_small(
    crowded, monkeypatch, longest, method
):
    monkeypatch.setattr(joins, "HASHED_BYTES", 20_000)
    df = crowded.range(NUM_ROWS).selectExpr("id % 1500 AS key", "id")
    name_expr = f"repeat('x', if(id = 7, {longest}, 1)) AS `odd.name`"
    lookup_df = crowded.range(1_000).selectExpr("id AS key", name_expr)
    joined_df = joins.join_lookup(df, lookup_df, "key", "left")
    assert f"{method}Join" in plan_of(joined_df)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(df.join(lookup_df, "key", "left"))
    )


def test_top_categories_filters_customers_with_semi_join(plans_of):
    plan = plans_of(dashboard.run_top_categories, dashboard_sql.TOP_CATEGORIES)[-1]
    assert "ShuffledHashJoin LeftSemi" in plan


@pytest.mark.parametrize("key", ["nullif(id, 1)", "if(id % 3 = 0, 8, nullif(id, 1))"])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_semi_and_anti_joins_avoid_skew_with_duplicate_keys(
    crowded, tmp_path, key, how
):
    crowded.range(2 * NUM_ROWS).selectExpr("id", f"{key} AS key").write.parquet(
        str(tmp_path / "rows")
    )
    df = crowded.read.parquet(str(tmp_path / "rows"))
    lookup_df = crowded.range(NUM_ROWS + 10).selectExpr(
        f"nullif(2 * (id % {NUM_ROWS}), 4) AS key"
    )
    joined_df = joins.join_lookup(df, lookup_df, "key", how)
    assert "Aggregate" not in plan_of(joined_df)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(df.join(lookup_df, "key", how))
    )
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert (
        max(size for _, size in collect_tuples(partition_sizes_df))
        < joined_df.count() / 3
    )


def test_season_category_revenue_avoids_sort_merge_join(plans_of):
    query = dashboard.run_season_category_revenue
    reference_sql = dashboard_sql.SEASON_CATEGORY_REVENUE
    assert not any("SortMergeJoin" in plan for plan in plans_of(query, reference_sql))


def test_monthly_revenue_repartitions_both_sides_of_catalogue_join(plans_of):
    plans = "\n".join(
        plans_of(dashboard.run_monthly_revenue, dashboard_sql.MONTHLY_REVENUE)
    )
    partition_counts = re.findall(
        r"hashpartitioning\(id_article#.*, (\d+)\), [A-Z]", plans
    )
    assert min(map(int, partition_counts)) > 2 and "SortMergeJoin" not in plans


def test_revenue_reconciliation_avoids_sort_merge_join_and_prunes_list_price(plans_of):
    query = dashboard.run_revenue_reconciliation
    reference_sql = dashboard_sql.REVENUE_RECONCILIATION
    assert not re.search(
        r"SortMergeJoin|\bprix#", "\n".join(plans_of(query, reference_sql))
    )
