"""Test database maintenance jobs for atomic releases, table consistency and idempotency."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from comptoir.jobs import labels, prices, takeover, update
from comptoir.jobs.database import audit_tables
from comptoir.jobs.deletion import cascade_delete
from comptoir.jobs.merge import merge_purchases
from comptoir.model import DATABASE_TABLES, RFM_SCORES
from comptoir.plans import rfm
from comptoir.sources.warehouse import Warehouse
from tests.compare import collect_column, collect_tuples
from tests.shops import (
    BASE_TIMESTAMP,
    make_cancellation,
    csv_lines,
    message,
    make_purchase,
    make_small_shop,
)

FEEDS = ("catalog_feed", "purchase_feed", "delete_requests")


def collect_published_tables(warehouse: Warehouse) -> dict[str, list]:
    published = Warehouse(warehouse.spark, warehouse.root)
    return {
        table.name: sorted(collect_tuples(published[table.name]))
        for table in DATABASE_TABLES
    }


def test_database_update_is_atomic_and_idempotent(shop_with, monkeypatch):
    sale_without_id = message(1, "sale", make_purchase(None, 8, 9, "2024-02-01", 30))
    shop = shop_with(
        catalog_feed=[
            (1, BASE_TIMESTAMP, 9, "Gilet", None, Decimal(30), None, None, [2, 2, 77])
        ],
        purchase_feed=[sale_without_id, sale_without_id, make_cancellation(2, 11)],
        delete_requests=[(1, 7, 9, None)],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(update, "cascade_delete", lambda *_: 1 / 0)
        update.update_database(shop, *map(shop.get, FEEDS))
    assert Warehouse(shop.spark, shop.root).release == 0

    update.update_database(shop, *map(shop.get, FEEDS))
    first_run = collect_published_tables(shop)
    assert shop.release == 1 and first_run["purchases"][-1] == make_purchase(
        12, 8, 9, "2024-02-01", 30
    )
    assert [link for link in first_run["article_product_groups"] if link[0] == 9] == [
        (9, 2)
    ]
    assert [score[0] for score in first_run["rfm_scores"]] == [1, 2, 3, 4, 5, 6, 8]
    assert collect_tuples(shop[update.REFUSED_DELETIONS]) == [
        ("articles", 9, "has_purchases")
    ]
    assert shop[update.BROKEN_REFERENCES].isEmpty()
    assert (
        update.update_database(shop, *map(shop.get, FEEDS)).isEmpty()
        and collect_published_tables(shop) == first_run
    )


def test_scores_are_audited_cascade_deleted_and_ignored_when_stale(shop_with):
    shop = shop_with(
        purchase_feed=[make_cancellation(1, 11)], delete_requests=[(1, 7, None, None)]
    )
    rfm.store_scores(
        shop, rfm.rfm_segmentation(shop["purchases"]), of=shop["purchases"]
    )
    assert rfm.current_segments(shop).inputFiles() == shop[RFM_SCORES.name].inputFiles()

    merge_purchases(shop, shop["purchase_feed"])
    recomputed = dict(rfm.buyer_segments(shop["purchases"]).collect())
    assert (
        dict(rfm.current_segments(shop).collect()) == recomputed and 7 not in recomputed
    )

    orphaned = dict(shop) | {"customers": shop["customers"].filter("id_client != 7")}
    assert collect_tuples(audit_tables(orphaned).filter("n_faulty > 0")) == [
        ("rfm_scores", 7, 1)
    ]
    cascade_delete(shop, shop["delete_requests"])
    assert sorted(collect_column(shop[RFM_SCORES.name], "id_client")) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_delivery_import_is_idempotent_and_never_reuses_ids(shop_with):
    shop = shop_with(
        csv_lines=csv_lines(
            (
                "customers",
                "id_client,age,pays,date_inscription\n1,30,Suisse,2020-01-01\n2,x,,",
            ),
            ("product_groups", "id_group,nom_group\n1,Kids\n2,kids"),
            ("articles", "id_article,nom,prix\n1,Cape,9.00"),
            ("article_product_groups", "id_article,id_group\n1,1\n1,2"),
            (
                "purchases",
                "id_transaction,id_client,id_article,date_achat,quantite,prix_total\n"
                "1,1,1,2023-05-01,1,9.00",
            ),
        )
    )
    shop.publish(notes={"highest_id_client": 20})
    takeover.import_delivery(shop, shop["csv_lines"])
    first_run = collect_published_tables(shop)
    assert first_run["purchases"] == [
        *make_small_shop()["purchases"],
        make_purchase(12, 21, 6, "2023-05-01", 9),
    ]
    assert first_run["article_product_groups"][-2:] == [(6, 3), (6, 4)]
    assert first_run["rfm_scores"][-1][0] == 21
    assert collect_tuples(
        shop[takeover.IMPORT_REJECTS].select("line_no", "outcome")
    ) == [(3, "bad_type")]
    assert takeover.import_delivery(shop, shop["csv_lines"].repartition(3)).count() == 7
    assert shop.release == 2


def test_label_normalization_preserves_rows_and_is_idempotent(shop_with):
    channels = ["Télé", "télé ", "télé ", "Télé", "Tele", "B", "b"]
    purchases = [
        make_purchase(n, 1, 1, "2023-01-01", n, 1, channel)
        for n, channel in enumerate(channels)
    ]
    shop = shop_with(purchases=purchases)
    labels.normalize_labels(shop)
    expected = ["télé "] * 4 + ["Tele", "B", "B"]
    assert collect_column(shop["purchases"].orderBy("prix_total"), "canal") == expected
    assert labels.normalize_labels(shop).filter("valeur != valeur_retenue").isEmpty()


def test_sale_at_price_change_timestamp_uses_new_price(shop_with):
    def make_price_change(id_change, minutes, price):
        sent_at = BASE_TIMESTAMP + timedelta(minutes=minutes)
        return id_change, sent_at, 9, "Gilet", None, Decimal(price), None, None, None

    purchase = make_purchase(1, 1, 9, "2024-01-10", 1)
    sales = [
        message(minute, "sale", purchase, minute) for minute in (-1, 0, 9, 10, 9999)
    ]
    changes = [
        make_price_change(1, 0, 5),
        make_price_change(2, 5, 5),
        make_price_change(3, 10, 6),
        make_price_change(4, 10, 7),
    ]
    shop = shop_with(articles=[], catalog_feed=changes, purchase_feed=sales)
    periods = prices.build_price_periods(shop["articles"], shop["catalog_feed"])
    first_start = datetime(2024, 1, 10, 12)
    second_start = datetime(2024, 1, 10, 12, 10)
    assert sorted(
        collect_tuples(prices.with_period_sales(periods, shop["purchase_feed"]))
    ) == [
        (9, 1, 5, first_start, second_start, 2, 2, 2),
        (9, 2, 7, second_start, None, 2, 2, 2),
    ]
