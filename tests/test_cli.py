"""End-to-end CLI tests, from input files to a saved report. All files are synthetic."""

import pyarrow.parquet as pq

from comptoir.cli import find_queries, main
from comptoir.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.shops import make_arrow_table, message, make_purchase, make_weather_body


def command(spark, *args) -> int:
    return main([str(arg) for arg in args], spark)


def test_every_query_has_a_docstring():
    queries = find_queries()
    assert "rfm_segmentation" in queries and all(
        query.__doc__ for query in queries.values()
    )


def test_refresh_quarantines_invalid_rows_and_builds_queryable_warehouse(
    spark, csv_dir, tmp_path, capsys
):
    with open(csv_dir / "transactions.csv", "a") as file:
        file.write("12,1,1,yesterday,1,10,online\n")
    weather_path = tmp_path / "weather.json"
    warehouse_dir = tmp_path / "warehouse"
    weather_path.write_text(make_weather_body([("2022-01-01", 6.5)]))
    input_args = ("--csv", csv_dir, "--weather", weather_path, "--as-of", "2024-02-01")
    assert (
        command(
            spark, "refresh", *input_args, "--output", warehouse_dir, "--quarantine"
        )
        == 0
    )

    query_args = ("top_categories", "--segments", "Champion", "--limit", 1)
    assert (
        command(
            spark,
            "run",
            *query_args,
            "--data",
            warehouse_dir,
            "--save",
            tmp_path / "chart"
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "chart"))) == [
        ("Tops", 570)
    ]

    statement = """SELECT concat_ws('/', count(*), min(recence), (SELECT line_no FROM quarantine),
                                    (SELECT temp_mois FROM monthly_temperatures))
                   FROM transactions JOIN rfm_scores USING (id_client)"""
    assert command(spark.newSession(), "sql", statement, "--data", warehouse_dir) == 0
    assert "11/32/13/6.5" in capsys.readouterr().out


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    assert command(spark, "run", "channel_sales", "--data", tmp_path) == 1
    assert "'purchases' is missing" in capsys.readouterr().err


def test_stream_stops_after_processing_available_data(spark, small_dir, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "warehouse"
    inbox_dir.mkdir()
    sale = message(1, "sale", make_purchase(20, 1, 1, "2024-01-10", 10))
    pq.write_table(
        make_arrow_table("purchase_feed", [sale]), inbox_dir / "till.parquet"
    )
    path_args = ("--data", small_dir, "--inbox", inbox_dir, "--output", output_dir)
    assert command(spark, "stream", "purchase_ingest", *path_args) == 0
    assert Warehouse(spark, str(output_dir))["accepted_sales"].count() == 1
