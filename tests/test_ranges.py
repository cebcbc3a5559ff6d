"""Check that range-partitioned tables limit I/O for small changes and compact their directories."""

import pytest

from comptoir.jobs import incremental, merge
from comptoir.sources import ranges
from comptoir.sources.ranges import AffectedRanges
from comptoir.sources.warehouse import Warehouse
from tests.compare import collect_column
from tests.shops import make_cancellation, message, make_purchase


@pytest.fixture
def shop(shop_with, monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 20)
    correction = message(2, "correction", make_purchase(1500, 1, 1, "2023-01-01", 11))
    return shop_with(
        purchases=[make_purchase(n, 1, 1, "2023-01-01", 1) for n in range(3000)],
        purchase_feed=[make_cancellation(1, 7), correction],
    )


def test_incremental_merge_reads_and_rewrites_only_affected_range(shop, touched_rows):
    merge.merge_purchases(shop, shop["purchase_feed"].filter("id_message = 1"))
    parts_before = set(shop.parts("purchases"))
    merged = merge.merge_purchases(shop, shop["purchase_feed"])
    assert (
        len(parts_before) > 8 and len(parts_before - set(shop.parts("purchases"))) == 1
    )
    assert 0 < touched_rows["purchases"].count() < 600
    assert sorted(collect_column(merged, "prix_total")) == [1] * 2998 + [11]


def test_incremental_summary_update_reads_one_range_without_scanning_purchases(
    shop, touched_rows
):
    incremental.update_season_sales(
        shop, shop["purchase_feed"].filter("id_message = 1")
    )
    dimensions = {name: shop[name] for name in ("customers", "articles")}
    without_purchases = Warehouse(shop.spark, shop.root, base=dimensions)
    summary = incremental.update_season_sales(
        without_purchases, shop["purchase_feed"].filter("id_message = 2")
    )
    assert 0 < touched_rows[incremental.SEASON_SUMMARY.ledger].count() < 600
    assert summary.first()[1:3] == (2999, 3009)


def test_batches_are_compacted_and_appended_rows_are_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 200)
    monkeypatch.setattr(ranges, "FOLDERS_PER_RANGE", 3)
    warehouse = Warehouse(spark, str(tmp_path))
    for batch_id in range(20):
        batch = spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=1)
        warehouse.publish(
            {"log": AffectedRanges(warehouse, "log", "id", batch).extended_by(batch)}
        )
    assert 2 < len(warehouse.parts("log")) < 8

    warehouse.publish(append={"log": spark.range(-5, 0)})
    affected = AffectedRanges(warehouse, "log", "id", spark.range(1999, 2000))
    warehouse.publish({"log": affected.replaced_by(affected.rows.filter("id != 1999"))})
    assert sorted(collect_column(warehouse["log"], "id")) == list(range(-5, 1999))
    assert -3 in collect_column(
        AffectedRanges(warehouse, "log", "id", spark.range(1)).rows, "id"
    )
