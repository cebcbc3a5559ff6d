"""Check RFM scores against hand-computed values and pandas quantile bins, including edge cases."""

import random
from datetime import timedelta

import pandas as pd
import pytest

from comptoir.plans import rfm
from tests.compare import collect_column, collect_tuples
from tests.shops import day, make_purchase


def test_scores_use_quantile_bins_rather_than_ntile(small):
    assert sorted(
        collect_tuples(rfm.rfm_segmentation(small["purchases"], strict=True))
    ) == [
        (1, 1, 3, 570, 5, 5, 5, 15, "Champion"),
        (2, 365, 1, 500, 2, 1, 5, 8, "Potentiel"),
        (3, 92, 2, 120, 4, 4, 3, 11, "Fidèle"),
        (4, 686, 1, 10, 1, 1, 1, 3, "Inactif"),
        (5, 1402, 1, 50, 1, 2, 2, 5, "À risque"),
        (6, 200, 2, 120, 3, 5, 4, 12, "Fidèle"),
        (7, 31, 1, 30, 5, 3, 1, 9, "Potentiel"),
    ]


@pytest.mark.parametrize("buyers", [2, 33, 1_204])
def test_scores_match_pandas_qcut(shop_with, buyers):
    rng = random.Random(buyers)
    client_ids = [
        client_id
        for client_id in range(buyers)
        for _ in range(rng.choice([1, 1, 2, 5]))
    ]
    dates = [day("2023-01-01") + timedelta(days=rng.randrange(200)) for _ in client_ids]
    rows = [
        make_purchase(purchase_id, client_id, 1, str(date), rng.choice([10, 20, -10]))
        for purchase_id, (client_id, date) in enumerate(
            zip(client_ids, dates, strict=True)
        )
    ]
    purchases = shop_with(purchases=rows)["purchases"].repartition(7)
    scores = rfm.rfm_segmentation(purchases).orderBy("id_client").toPandas()

    assert list(5 - scores.score_r) == list(pd.qcut(scores.recence, 5, labels=False))
    for score_col, metric_col in (("score_f", "frequence"), ("score_m", "montant")):
        ranks = scores[metric_col].astype(float).argsort(kind="stable").argsort()
        assert list(scores[score_col] - 1) == list(pd.qcut(ranks, 5, labels=False))


def test_single_buyer_with_purchase_after_scoring_date(shop_with):
    purchases = shop_with(purchases=[make_purchase(1, 1, 1, "2024-01-05", 10)])[
        "purchases"
    ]
    assert collect_tuples(rfm.rfm_segmentation(purchases)) == [
        (1, -4, 1, 10, 5, 1, 1, 7, "Potentiel")
    ]
    assert collect_column(rfm.rfm_metrics(purchases, day("2024-02-05")), "recence") == [
        31
    ]


def test_tied_recency_gets_same_score_or_raises_in_strict_mode(shop_with):
    rows = [make_purchase(n, n, 1, "2023-05-05", 10) for n in range(9)]
    purchases = shop_with(purchases=rows)["purchases"]
    assert set(collect_column(rfm.rfm_segmentation(purchases), "score_r")) == {5}
    with pytest.raises(rfm.TiedQuintilesError):
        rfm.rfm_segmentation(purchases, strict=True)


def test_store_scores_overwrites_previous_run(shop_with):
    warehouse = shop_with()
    before = rfm.store_scores(warehouse, rfm.rfm_segmentation(warehouse["purchases"]))
    subset_scores = rfm.rfm_segmentation(warehouse["purchases"].where("id_client <= 2"))
    after = rfm.store_scores(warehouse, subset_scores)

    assert after.columns == [
        "id_client",
        "recence",
        "frequence",
        "montant",
        "score_rfm",
        "segment",
    ]
    assert sorted(collect_column(after, "id_client")) == [1, 2]
    assert sorted(collect_tuples(rfm.store_scores(warehouse, subset_scores))) == sorted(
        collect_tuples(after)
    )
    sizes = {"Fidèle": 2, "Potentiel": 2, "Champion": 1, "Inactif": 1, "À risque": 1}
    assert rfm.report_segment_sizes(before) == sizes
