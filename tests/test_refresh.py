"""End-to-end tests of the refresh job, from synthetic CSV files to stored scores."""

import csv
from decimal import Decimal

import pytest

from comptoir.jobs import refresh
from comptoir.jobs.database import QUARANTINE, get_load_counts
from comptoir.jobs.load import load_with_quarantine, run_csv_load_all_or_nothing
from comptoir.model import SOURCE_TABLES
from comptoir.plans import rfm
from comptoir.sources.warehouse import Warehouse
from comptoir.sources.weather import read_responses
from tests import shops
from tests.compare import collect_column, collect_tuples

EXPECTED_ROW_COUNTS = {
    "customers": 8,
    "product_groups": 3,
    "articles": 5,
    "article_product_groups": 5,
    "purchases": 11,
}


@pytest.fixture
def run(spark, small, csv_dir, tmp_path):
    def run_refresh(weather=small["weather_responses"], **options):
        output_dir = str(tmp_path / "warehouse")
        return refresh.refresh_from_csv(
            spark, str(csv_dir), weather, output_dir, **options
        )

    return run_refresh


def append_csv_record(path, *fields):
    with open(path, "a", newline="", encoding="utf-8") as file:
        csv.writer(file).writerow(fields)


def get_stored_row_counts(report) -> dict[str, int]:
    reopened = Warehouse(report.warehouse.spark, report.warehouse.root)
    return dict(get_load_counts(reopened).drop("amount").collect())


def test_refresh_runs_end_to_end_and_is_idempotent(spark, run):
    report = run()
    assert report.rows_loaded == EXPECTED_ROW_COUNTS
    assert report.used_fallback_weather is False
    assert [row.temp_mois for row in report.preview] == [
        None,
        None,
        Decimal("2.2"),
        None,
        None,
    ]
    assert sum(report.segment_sizes.values()) == 7
    ranks = (
        report.ranked_scores().filter("rang_france IS NOT NULL").orderBy("rang_france")
    )
    assert collect_column(ranks, "id_client") == [1, 2, 5]
    temperatures = (
        spark.table(refresh.WEATHER_VIEW).select("id_transaction", "temp_mois").dropna()
    )
    assert dict(temperatures.collect()) == {3: Decimal("2.2"), 6: Decimal("2.2"), 7: -1}
    assert (
        spark.sql("FROM vue_ventes_par_saison SELECT sum(nb_ventes)").first()[0] == 11
    )

    rerun = run()
    assert get_stored_row_counts(rerun) == EXPECTED_ROW_COUNTS | {"rfm_scores": 7}
    assert sorted(collect_tuples(rerun.ranked_scores())) == sorted(
        collect_tuples(report.ranked_scores())
    )


def test_refresh_resumes_after_scoring_failure_without_reloading(
    spark, run, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(rfm, "rfm_segmentation", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    after_failure = Warehouse(spark, str(tmp_path / "warehouse"))
    assert (
        after_failure["purchases"].count(),
        after_failure["rfm_scores"].count(),
    ) == (11, 0)

    report = run(weather=read_responses(spark, str(tmp_path / "no weather")))
    assert report.warehouse.folders("purchases") == after_failure.folders("purchases")
    assert get_stored_row_counts(report) == EXPECTED_ROW_COUNTS | {"rfm_scores": 7}
    assert report.used_fallback_weather
    assert [row.temp_mois for row in report.preview] == [4, 21, 3, 3, 13]


def test_resume_revalidates_changed_files_and_rejects_entire_load(run, csv_dir):
    assert get_stored_row_counts(run(stop_after_load=True)) == EXPECTED_ROW_COUNTS | {
        "rfm_scores": 0
    }
    append_csv_record(
        csv_dir / "transactions.csv", 12, 99, 1, "2023-01-01", 1, 10, "online"
    )
    report = run()
    assert not report.published
    assert set(get_stored_row_counts(report).values()) == {0}


def test_valid_load_is_published_unless_file_is_missing(spark, csv_dir, tmp_path):
    file_stems = {"purchases": "transactions"}
    files = [
        (
            table.name,
            (csv_dir / f"{file_stems.get(table.name, table.name)}.csv").read_text(
                "utf-8"
            ),
        )
        for table in SOURCE_TABLES
    ]
    for subdir, input_files, published in (
        ("all", files, True),
        ("four", files[:-1], False),
    ):
        data_dir = shops.write_shop(
            tmp_path / subdir, {"csv_lines": shops.csv_lines(*input_files)}
        )
        audit = run_csv_load_all_or_nothing(
            spark, data_dir, str(tmp_path / "warehouse")
        ).collect()
        assert {(row.n_faulty, row.published) for row in audit} == {(0, published)}
        expected = (
            EXPECTED_ROW_COUNTS if published else dict.fromkeys(EXPECTED_ROW_COUNTS, 0)
        )
        assert {row.entity: row.n_stored for row in audit} == expected


def test_multiline_record_is_fully_quarantined(shop_with):
    text = 'id_group,nom_group,description\n1,Tops,"first\nsecond"\n2,"Sa"cs,\n3,Talons,5" high'
    warehouse = shop_with(csv_lines=shops.csv_lines(("product_groups", text)))
    load_with_quarantine(warehouse, warehouse["csv_lines"])
    assert collect_tuples(warehouse["product_groups"]) == [(3, "Talons", '5" high')]
    outcomes = dict(warehouse[QUARANTINE].select("line_no", "outcome").collect())
    assert outcomes == {2: "bad_quoting", 3: "bad_type", 4: "bad_quoting"}


def test_quarantine_stores_raw_text_and_location_of_rejected_records(shop_with):
    warehouse = shop_with(csv_lines=shops.csv_lines(*shops.EDGE_CASE_DELIVERY))
    for _ in range(2):
        load_with_quarantine(warehouse, warehouse["csv_lines"])
    rejected_groups = (
        warehouse[QUARANTINE].filter("entity = 'product_groups'").drop("entity")
    )
    assert sorted(collect_tuples(rejected_groups)) == [
        (3, 3, '1,Tops,""', "repeat"),
        (3, 5, "3,Sacs,a", "conflict"),
        (3, 6, "4,Sacs,a", "conflict"),
        (3, 7, "5,Pulls,a", "conflict"),
        (3, 8, "5,Gilets,a", "conflict"),
        (3, 9, "6,,a", "missing"),
        (3, 10, ",Tops,a", "missing"),
    ]
    assert sorted(collect_tuples(warehouse["product_groups"])) == [
        (1, "Tops", None),
        (2, "tops", "a\\"),
    ]
    assert sorted(collect_tuples(warehouse["article_product_groups"])) == [
        (1, 1),
        (1, 2),
    ]
    assert sorted(collect_column(warehouse["purchases"], "id_transaction")) == [
        -7,
        1,
        3,
        8,
    ]
