"""Test jobs that modify stored tables: output, idempotency and independence from batching."""

from decimal import Decimal

from pyspark.sql.functions import col

from comptoir.jobs import append, feeds_sql, incremental, merge
from comptoir.jobs.database import reset_database
from comptoir.jobs.deletion import cascade_delete
from comptoir.model import SOURCE_TABLES
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse
from tests.compare import assert_equals_sql, collect_column, collect_tuples
from tests.shops import (
    BASE_TIMESTAMP,
    make_cancellation,
    message,
    make_purchase,
    make_small_shop,
)


def sale(id_message, id_transaction, amount=10, client=1, quantity=1, kind="sale"):
    row = make_purchase(id_transaction, client, 1, "2024-01-10", amount, quantity)
    return message(id_message, kind, row)


def test_append_preserves_existing_rows_and_is_idempotent(shop_with):
    feed = [
        sale(4, 20, 2),
        sale(3, 20, 1),
        sale(3, 20, 1),
        sale(2, 20, client=99),
        sale(5, 11),
    ]
    warehouse = shop_with(purchase_feed=[*feed, sale(6, None), sale(7, 21, quantity=0)])
    append.append_sales(warehouse, warehouse["purchase_feed"])
    assert dict(
        warehouse[append.REJECTED_SALES].select("id_message", "outcome").collect()
    ) == {
        2: "orphan",
        4: "repeat",
        5: "already_stored",
        6: "missing",
        7: "out_of_range",
    }
    replayed = append.append_sales(warehouse, warehouse["purchase_feed"])
    assert append.APPENDED not in collect_column(replayed, "outcome")
    expected = [
        *make_small_shop()["purchases"],
        make_purchase(20, 1, 1, "2024-01-10", 1),
    ]
    assert sorted(collect_tuples(warehouse["purchases"])) == expected


def test_assigned_ids_are_stable_and_never_reused(shop_with):
    feed = [
        sale(5, None),
        sale(3, None),
        sale(3, None),
        make_cancellation(4, 40),
        sale(1, None),
    ]
    warehouse = shop_with(purchase_feed=feed)
    messages = warehouse["purchase_feed"]
    first_run = append.assign_keys(warehouse, messages.filter("id_message > 1"))
    assert sorted(collect_tuples(first_run)) == [(3, 41), (5, 42)]
    second_run = append.assign_keys(warehouse, messages.filter("event_kind = 'sale'"))
    assert sorted(collect_tuples(second_run)) == [(1, 43), (3, 41), (5, 42)]
    assert (
        Warehouse(warehouse.spark, warehouse.root).notes[append.HIGH_WATER_MARK] == 43
    )


def test_late_messages_do_not_overwrite_newer_changes(shop_with):
    newer = [
        make_cancellation(10, 1),
        sale(11, 2, 7, kind="correction"),
        make_cancellation(12, 30),
    ]
    older = [
        sale(1, 1),
        sale(2, 2, 99),
        sale(3, 30),
        sale(4, 31, 5),
        sale(5, 32, kind="refund"),
    ]
    warehouse = shop_with(purchase_feed=newer + older)
    feed = warehouse["purchase_feed"]
    merge.merge_purchases(warehouse, feed.filter("id_message >= 10"))
    merged = merge.merge_purchases(warehouse, feed).filter(
        "id_transaction NOT BETWEEN 3 AND 11"
    )
    changed = merged.select("id_transaction", "prix_total", "origin")
    assert sorted(collect_tuples(changed)) == [(2, 7, "kept"), (31, 5, "inserted")]
    rejected = warehouse["purchases_rejected_changes"].select("id_message", "reason")
    assert collect_tuples(rejected) == [(5, "unknown_kind")]


def test_feed_is_reapplied_after_database_reset(shop_with):
    warehouse = shop_with(purchase_feed=[sale(1, 20)])
    feed = warehouse["purchase_feed"]
    delivery = {table.name: warehouse[table.name] for table in SOURCE_TABLES}
    for row_count in (11, 4):
        reset_database(
            warehouse, delivery | {"purchases": delivery["purchases"].limit(row_count)}
        )
        summary = incremental.update_season_sales(warehouse, feed)
        assert sum(collect_column(summary, "nb_ventes")) == row_count + 1
        assert merge.merge_purchases(warehouse, feed).count() == row_count + 1


def test_catalog_upsert_replaces_full_rows_and_is_idempotent(shop_with):
    warehouse = shop_with(
        catalog_feed=[
            (1, BASE_TIMESTAMP, 1, "Polo ", None, Decimal(12), None, None, None),
            (2, BASE_TIMESTAMP, 1, "Polo", "Vert", Decimal(0), None, None, None),
            (3, BASE_TIMESTAMP, 9, None, "Vert", Decimal(5), None, None, None),
        ]
    )
    merge.upsert_catalog(warehouse, warehouse["catalog_feed"])
    first_run = sorted(collect_tuples(warehouse["articles"]))
    merge.upsert_catalog(warehouse, warehouse["catalog_feed"])
    assert sorted(collect_tuples(warehouse["articles"])) == first_run
    assert first_run == [
        (1, "Polo ", None, 12, None, None),
        *make_small_shop()["articles"][1:],
    ]
    reasons = warehouse["articles_rejected_changes"].select("id_change", "reason")
    assert dict(reasons.collect()) == {2: "out_of_range", 3: "missing"}


def test_link_files_are_sorted_and_have_a_header(spark, odd_dir, tmp_path):
    pairs = sorted(
        collect_tuples(
            merge.run_distinct_links(spark, odd_dir, str(tmp_path / "links"))
        )
    )
    files = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "links").glob("*.csv"))
    ]
    assert {lines[0] for lines in files} == {"id_article,id_group"}
    assert [line for lines in files for line in lines[1:]] == [
        f"{a},{b}" for a, b in pairs
    ]


def test_cascade_delete_leaves_no_orphaned_links(shop_with):
    purchases = [row for row in make_small_shop()["purchases"] if row[2] != 3]
    warehouse = shop_with(
        purchases=purchases, delete_requests=[(1, 8, 3, 2), (2, 1, 1, None)]
    )
    cascade_delete(warehouse, warehouse["delete_requests"])
    published = Warehouse(warehouse.spark, warehouse.root)
    assert published.release == 1
    assert sorted(collect_column(published["customers"], "id_client")) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert sorted(collect_column(published["articles"], "id_article")) == [1, 2, 4, 5]
    assert sorted(collect_column(published["product_groups"], "id_group")) == [1, 3]
    assert sorted(collect_tuples(published["article_product_groups"])) == [
        (1, 1),
        (2, 1),
    ]


def split_into_overlapping_batches(feed):
    """Split the feed into two overlapping batches, returning the newer batch first."""
    return feed.filter(col("id_message") >= 250), feed.filter(col("id_message") < 350)


def test_season_summary_is_independent_of_batching_and_merge_order(
    spark, odd_dir, tmp_path
):
    database = open_warehouse(spark, odd_dir, None)
    summaries = Warehouse(spark, str(tmp_path), base=database)
    first_batch, second_batch = split_into_overlapping_batches(
        database["purchase_feed"]
    )
    incremental.update_season_sales(summaries, first_batch)
    merge.merge_purchases(database, database["purchase_feed"])
    summary = incremental.update_season_sales(summaries, second_batch)
    assert_equals_sql(summary, feeds_sql.UPDATED_SEASON_SALES, odd_dir)


def test_incremental_scores_deduplicate_sales_without_purchases_table(spark, odd_dir):
    warehouse = open_warehouse(spark, odd_dir, None)
    first_batch, second_batch = split_into_overlapping_batches(
        warehouse["purchase_feed"]
    )
    incremental.update_scores(warehouse, first_batch, incremental.MID_YEAR_SCORING_DATE)
    state_only = Warehouse(spark, warehouse.root)
    scores = incremental.update_scores(
        state_only, second_batch, incremental.MID_YEAR_SCORING_DATE
    )
    assert "purchases" not in state_only
    assert_equals_sql(scores, feeds_sql.UPDATED_SCORES, odd_dir)
