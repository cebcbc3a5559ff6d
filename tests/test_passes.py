"""Check how often jobs scan purchases and that shared scans lose no data, using synthetic rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comptoir.jobs.incremental import MID_YEAR_SCORING_DATE
from comptoir.jobs.merge import merge_purchases
from comptoir.jobs.refresh import refresh_from_csv
from comptoir.jobs.update import run_database_update
from comptoir.plans import rfm
from comptoir.sources.tables import open_warehouse
from tests import shops
from tests.compare import collect_tuples
from tests.shops import make_cancellation, message, make_purchase

STORED_PURCHASES = [
    make_purchase(1, 1, 1, "2022-01-01", 5),
    make_purchase(2, 1, 1, "2023-06-01", 7),
    make_purchase(3, 2, 1, "2023-02-01", 9),
    make_purchase(3, 2, 1, "2023-03-01", 9),
    make_purchase(4, 3, 1, "2023-04-01", 2),
    make_purchase(5, None, 1, "2023-05-01", 3),
    (None, 4, 1, None, 1, None, "online"),
]
FEED = [
    make_cancellation(1, 2),
    make_cancellation(2, 3),
    message(3, "correction", STORED_PURCHASES[4]),
    message(4, "sale", make_purchase(6, 5, 1, "2024-01-05", 8)),
]


@pytest.fixture
def untidy_dir(tmp_path) -> str:
    """Write a dataset whose purchases have a duplicate ID and null keys, dates and amounts."""
    feeds = {"purchase_feed": FEED, "catalog_feed": [], "delete_requests": []}
    data_dir = shops.write_shop(tmp_path, shops.make_small_shop() | feeds)
    purchases = shops.make_arrow_table("purchases", STORED_PURCHASES)
    nullable_schema = pa.schema(
        [field.with_nullable(True) for field in purchases.schema]
    )
    pq.write_table(purchases.cast(nullable_schema), f"{data_dir}/purchases.parquet")
    return data_dir


def test_update_scans_stored_purchases_for_ids_then_joins_once(
    without_broadcast, untidy_dir, passes_over
):
    changes = collect_tuples(run_database_update(without_broadcast, untidy_dir))
    # One scan each for the max ID, an ID sample, the feed ID existence check and the join.
    assert passes_over("/purchases.parquet") == 4
    assert {(row[1], row[3]) for row in changes if row[0] == "purchases"} == {
        (2, "deleted"),
        (3, "deleted"),
        (6, "inserted"),
    }
    assert {(row[1], *row[3:5]) for row in changes if row[0] == "rfm_scores"} >= {
        (1, "updated", 5),
        (2, "deleted", None),
        (3, "updated", 2),
        (5, "inserted", 8),
    }


@pytest.mark.parametrize("session", ["spark", "without_broadcast"])
def test_metrics_from_reused_totals_match_recompute_before_and_after_merge(
    request, session, untidy_dir
):
    warehouse = open_warehouse(request.getfixturevalue(session), untidy_dir, None)
    stored = warehouse["purchases"]
    merged = merge_purchases(warehouse, warehouse["purchase_feed"], with_removed=True)
    unchanged_totals = rfm.buyer_totals(merged.filter("origin = 'kept'"))
    for origins, snapshot, as_of in (
        (["displaced"], stored, rfm.SCORING_DATE),
        (["updated", "inserted"], warehouse["purchases"], MID_YEAR_SCORING_DATE),
    ):
        actual = rfm.rfm_metrics(
            merged.filter(merged.origin.isin(origins)), as_of, others=unchanged_totals
        )
        expected = rfm.rfm_metrics(snapshot, as_of)
        assert actual.dtypes == expected.dtypes
        assert sorted(collect_tuples(actual), key=str) == sorted(
            collect_tuples(expected), key=str
        )


def test_refresh_aggregates_loaded_purchases_once(
    spark, small, csv_dir, tmp_path, passes_over
):
    output_dir = str(tmp_path / "warehouse")
    report = refresh_from_csv(
        spark, str(csv_dir), small["weather_responses"], output_dir
    )
    # One scan each for per-buyer totals, duplicate IDs, unknown articles and the preview.
    assert passes_over("/warehouse/purchases/") == 4
    assert report.rows_loaded["purchases"] == 11
    stored = report.warehouse["rfm_scores"]
    expected = rfm.rfm_segmentation(small["purchases"]).select(*stored.columns)
    assert sorted(collect_tuples(stored)) == sorted(collect_tuples(expected))


@pytest.mark.parametrize(
    ("lines", "n_faulty"),
    [
        (["12,,1,2023-01-01,1,5,online", "13,1,1,never,1,5,online", "14,1,1,,0,,"], 3),
        (["1,1,1,2023-01-01,1,5,online", "12,99,1,2023-01-01,0,5,online"], 3),
    ],
)
def test_refresh_counts_each_invalid_purchase_once_and_loads_nothing(
    spark, small, csv_dir, tmp_path, caplog, lines, n_faulty
):
    with open(csv_dir / "transactions.csv", "a", newline="", encoding="utf-8") as file:
        file.writelines(f"{line}\r\n" for line in lines)
    output_dir = str(tmp_path / "warehouse")
    report = refresh_from_csv(
        spark, str(csv_dir), small["weather_responses"], output_dir
    )
    assert not report.published and report.warehouse["purchases"].isEmpty()
    assert f"Faulty records: {{'purchases': {n_faulty}}}" in caplog.text
