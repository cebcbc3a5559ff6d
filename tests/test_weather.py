"""Tests for valid and invalid weather responses. All response bodies are synthetic."""

import os
from datetime import timedelta
from decimal import Decimal

from comptoir.plans import weather
from comptoir.sources.weather import parse_responses, read_responses
from tests.compare import collect_column, collect_tuples
from tests.shops import BASE_TIMESTAMP, day, make_purchase, make_weather_body

VALID_RESPONSE_BODY = make_weather_body([("2022-01-01", -0.5), ("2022-01-01", None)])


def make_station_responses(*responses, station="home") -> list[tuple]:
    """Build response rows for one station from (status, body) pairs, one hour apart."""
    return [
        (
            index,
            station,
            "France",
            BASE_TIMESTAMP + timedelta(hours=index),
            status,
            body,
        )
        for index, (status, body) in enumerate(responses)
    ]


def test_invalid_responses_are_rejected_with_reason(shop_with):
    invalid_responses = {
        "no_answer": (None, VALID_RESPONSE_BODY),
        "http_error": (503, VALID_RESPONSE_BODY),
        "not_a_json_object": (200, VALID_RESPONSE_BODY[:-1]),
        "no_daily_series": (200, '{"error": true}'),
        "unequal_arrays": (200, VALID_RESPONSE_BODY.replace(", null", "")),
        "bad_date": (200, VALID_RESPONSE_BODY.replace("01-01", "02-30", 1)),
    }
    warehouse = shop_with(
        weather_responses=make_station_responses(
            (200, VALID_RESPONSE_BODY), *invalid_responses.values()
        )
    )
    daily_df = weather.ingest_responses(warehouse, warehouse["weather_responses"])
    assert collect_tuples(daily_df.orderBy("rang")) == [
        (0, 1, "home", day("2022-01-01"), Decimal("-0.5")),
        (0, 2, "home", day("2022-01-01"), None),
    ]
    assert collect_column(
        warehouse[weather.REJECTED].orderBy("id_response"), "reason"
    ) == list(invalid_responses)


def test_body_must_be_exactly_one_json_object(shop_with):
    suffixes = [',"x":1', ",{}", "}", "]}", ',{"_seal":1}]}', " x", VALID_RESPONSE_BODY]
    bodies = [
        f" {VALID_RESPONSE_BODY}\n",
        f"[{VALID_RESPONSE_BODY}]",
        "",
        *(VALID_RESPONSE_BODY + suffix for suffix in suffixes),
    ]
    shop = shop_with(
        weather_responses=make_station_responses(*((200, body) for body in bodies))
    )
    valid_df = parse_responses(shop["weather_responses"]).filter("reason IS NULL")
    assert collect_column(valid_df, "id_response") == [0]


def test_monthly_means_round_half_to_even_and_preserve_all_null_months(shop_with):
    temps_by_month = {1: (2.0, 2.5), 2: (2.2, 2.5), 3: (-0.1, 0), 4: (None, None)}
    readings = [
        (f"2022-0{month}-01", temp)
        for month, temps in temps_by_month.items()
        for temp in temps
    ]
    shop = shop_with(
        weather_responses=make_station_responses((200, make_weather_body(readings)))
    )
    means_df = weather.monthly_temperatures(shop["weather_responses"]).orderBy("mois")
    assert collect_column(means_df, "temp_mois") == [
        Decimal("2.2"),
        Decimal("2.4"),
        0,
        None,
    ]


def test_failed_latest_request_uses_fallback_for_covered_years_only(shop_with):
    shop = shop_with(
        weather_responses=make_station_responses(
            (200, VALID_RESPONSE_BODY), (429, None)
        ),
        purchases=[
            make_purchase(1, 1, 1, "2022-01-09", 5),
            make_purchase(2, 1, 1, "2024-01-01", 5),
        ],
    )
    temperatures_df, used_fallback = weather.home_temperatures(
        shop["weather_responses"]
    )
    assert used_fallback and temperatures_df.count() == 48
    assert [
        row.temp_mois
        for row in weather.report_preview(shop["purchases"], temperatures_df)
    ] == [3, None]


def test_reads_responses_from_parquet_or_latest_json_file(spark, small_dir, tmp_path):
    responses_df = read_responses(spark, f"{small_dir}/weather_responses.parquet")
    assert collect_column(responses_df, "pays") == ["France"]

    (tmp_path / "new.json").write_text(VALID_RESPONSE_BODY)
    (tmp_path / "old.json").write_text("{}")
    os.utime(tmp_path / "old.json", (1, 1))
    temperatures_df, used_fallback = weather.home_temperatures(
        read_responses(spark, str(tmp_path))
    )
    assert not used_fallback and collect_column(temperatures_df, "temp_mois") == [
        Decimal("-0.5")
    ]
