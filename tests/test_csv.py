"""Tests for reading and writing CSV. The malformed fields are synthetic."""

import csv
import io
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, spark_partition_id
from pyspark.sql.types import DateType, DecimalType, IntegerType

from comptoir.functions.fields import split_fields, strict_cast
from comptoir.model import CUSTOMERS, ARTICLE_PRODUCT_GROUPS, PRODUCT_GROUPS, PURCHASES
from comptoir.sources.csv_files import ingest_csv_lines, read_csv, write_csv
from comptoir.sources.csv_lines import read_records
from tests.compare import collect_tuples
from tests.shops import day

FIELDS = st.lists(st.text('a ,"\\é😀\t#', max_size=6), min_size=1, max_size=5)
QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(FIELDS, min_size=1, max_size=20), QUOTING)
def test_split_fields_parses_standard_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = spark.range(1).select(
        explode(lit(buffer.getvalue().splitlines())).alias("line")
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records


def test_split_fields_preserves_very_long_quoted_field(spark):
    line = '1,"' + 'a"",' * 50_000 + '",2'
    fields = spark.range(1).select(split_fields(lit(line))).first()[0]
    assert fields == ["1", 'a",' * 50_000, "2"]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            IntegerType(),
            {"007": 7, "-0": 0, "-2147483648": -(2**31)},
            ["+1", " 1", "1\n", "1.0", "1e3", "٣", "-", "2147483648"],
        ),
        (
            DecimalType(4, 2),
            {"27.9": Decimal("27.9"), "-0099.99": Decimal("-99.99"), "5": 5},
            ["12,50", "1.234", "5.", ".5", "100", "8.90 €", "NaN"],
        ),
        (
            DateType(),
            {"2024-02-29": day("2024-02-29"), "0001-01-01": day("0001-01-01")},
            ["2023-02-29", "2023-1-01", "2023", "2023-01-01T00:00", "0000-01-01"],
        ),
    ],
)
def test_strict_cast_parses_valid_values_and_nulls_invalid_ones(
    spark, data_type, accepted, refused
):
    raw_df = spark.range(1).select(explode(lit([*accepted, *refused])).alias("text"))
    parsed_values = dict(
        raw_df.select("text", strict_cast(col("text"), data_type)).collect()
    )
    assert parsed_values == accepted | dict.fromkeys(refused)


UNUSUAL_CHARACTERS = ["\x00", "\ufeffa", "\u2028", "😀", " "]
SINGLE_LINE_VALUES = [
    " a ",
    '"',
    '""',
    "\\",
    'a\\"',
    "#x",
    ",",
    "NULL",
    *UNUSUAL_CHARACTERS,
]
MULTILINE_VALUES = ["a\nb", "a\r\nb", "\r", '"\n"', "\n\n"]


@pytest.mark.parametrize(
    "texts",
    [SINGLE_LINE_VALUES, SINGLE_LINE_VALUES + MULTILINE_VALUES, ["only\ra return"], []],
)
def test_round_trip_preserves_values_except_empty_strings(
    spark, shop_with, tmp_path, texts
):
    rows = [(group_id, text, text) for group_id, text in enumerate(texts)]
    groups_df = shop_with(product_groups=[(-1, "x", ""), *rows])["product_groups"]
    write_csv(groups_df.repartition(3), str(tmp_path / "out"))
    result_df = read_csv(spark, str(tmp_path / "out"), PRODUCT_GROUPS).drop(
        "bad_columns"
    )
    assert sorted(collect_tuples(result_df)) == [(-1, "x", None), *rows]


def test_columns_are_mapped_by_exact_header_name(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_bytes(
        b'pays,a.b,id_client,AGE,date_inscription\r\n"A,\r\nB",x,1,30,soon\r\n'
    )
    (row,) = collect_tuples(read_csv(spark, str(path), CUSTOMERS))
    assert row[:3] == (1, None, "Active") and row[4:] == (None, "date_inscription")
    assert row[3] == "A,\r\nB"


def test_mismatched_headers_raise_instead_of_swapping_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id_article,id_group\n1,2\n")
    (tmp_path / "b.csv").write_text("id_group,id_article\n3,4\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), ARTICLE_PRODUCT_GROUPS).collect()


def test_multiline_records_are_reassembled_across_input_splits(
    without_broadcast, tmp_path
):
    rng = random.Random(0)
    path = tmp_path / "groups.csv"
    fragments = [
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        ",",
        ',"',
        '",',
        "1,a",
        "é",
        "\nplain line" * 60,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(100)]
    rows = [(index, text, texts[index - 1]) for index, text in enumerate(texts)]
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([PRODUCT_GROUPS.columns, *rows])
    without_broadcast.conf.set("spark.sql.files.maxPartitionBytes", "500")
    result_df = read_csv(without_broadcast, str(path), PRODUCT_GROUPS).drop(
        "bad_columns"
    )
    assert sorted(collect_tuples(result_df)) == rows


@pytest.mark.parametrize("odd_field", ["plain", '5" high', '"two\nlines"'])
def test_large_file_is_read_in_parallel(spark, tmp_path, odd_field):
    path = tmp_path / "groups.csv"
    records = [f'{n},"a ""{n}"""\n' for n in range(90_000)]
    path.write_text(f"id_group,nom_group\n-1,{odd_field}\n" + "".join(records))
    groups_df = read_csv(spark, str(path), PRODUCT_GROUPS)
    assert groups_df.filter("id_group = -1").first().nom_group == odd_field.strip('"')
    assert groups_df.select(spark_partition_id()).distinct().count() > 1
    assert (
        groups_df.filter("""nom_group = concat('a "', id_group, '"')""").count()
        == 90_000
    )


def test_ingested_lines_are_numbered_across_splits_and_use_per_file_headers(
    spark, tmp_path
):
    (tmp_path / "purchases").mkdir()
    numbered_lines = "".join(f"{line_no},appli\n" for line_no in range(2, 90_002))
    (tmp_path / "purchases" / "large.csv").write_text(
        "id_transaction,canal\n" + numbered_lines
    )
    (tmp_path / "purchases" / "other.csv").write_bytes(
        b"quantite,id_transaction\r\n\r\n1,3\r\n"
    )
    records_df = read_records(ingest_csv_lines(spark, str(tmp_path)), PURCHASES)
    counts_df = records_df.groupBy(
        "canal", col("line_no") == col("id_transaction")
    ).count()
    assert sorted(collect_tuples(counts_df)) == [
        ("appli", True, 90_000),
        ("online", True, 1),
    ]
