"""Tests for writing and reading WARC files. All pages and malformed records are synthetic."""

import gzip
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comptoir.llm.warc import (
    ArchiveLayout,
    read_archives,
    with_originals,
    write_archives,
)
from comptoir.llm.warc_format import (
    encode_chunked_response,
    extract_http_payload,
    parse_records,
)
from tests.llm.corpora import LONG_TEXT, collect_row_counts, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"


def make_warc_record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segment(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    first_fields = ["WARC-Type: resource", f"WARC-Record-ID: {origin_id}"]
    continuation_fields = [
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {origin_id}",
    ]
    length_fields = (
        [] if total_length is None else [f"WARC-Segment-Total-Length: {total_length}"]
    )
    fields = [
        f"WARC-Target-URI: {origin_id}",
        f"WARC-Segment-Number: {segment_number}",
        *length_fields,
    ]
    return make_warc_record(
        block, *(first_fields if segment_number == 1 else continuation_fields), *fields
    )


@settings(database=None, derandomize=True, deadline=None)
@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(encode_chunked_response(payload, chunk_bytes)) == payload
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"A;note=x\r\n0123\r\n0\r\n9\r\n0\r\nTrailer: y\r\n\r\n",
            b"0123\r\n0\r\n9",
        ),
        (b"HTTP/1.0 200 OK\r\n\r\n3\r\nraw", b"3\r\nraw"),
        (CHUNKED_RESPONSE_HEADERS + b"5\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"-3\r\nabc\r\n0\r\n\r\n", None),
    ],
)
def test_third_party_http_framing_is_decoded_or_rejected(message, payload):
    assert extract_http_payload(message) == payload


def test_parses_records_across_buffer_boundaries():
    nested_record = make_warc_record(b"inner", "WARC-Type: resource")
    data = (
        b"junk\n"
        + make_warc_record(nested_record, "Note: one", "\ttwo")
        + make_warc_record(b"cut short")[:-8]
    )
    first, second = parse_records(
        data[start : start + 3] for start in range(0, len(data), 3)
    )
    assert (first.fields["note"], first.block, second.fault) == (
        "one two",
        nested_record,
        "truncated",
    )


def test_edge_case_pages_round_trip_through_segmented_records(spark, tmp_path):
    nested_record = make_warc_record(
        b"a page about archives", "WARC-Type: response"
    ).decode()
    pages = [
        (1, "http://a.example/", "é😀" * 500),
        (1, "http://a.example/", "é😀" * 500),
        (2, "http://b.example/é\r\nWARC-Type: forged", nested_record * 3),
        (3, None, None),
        (None, "", ""),
        (4, "http://c.example/", LONG_TEXT),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        ArchiveLayout(segment_bytes=301, chunk_bytes=37),
    )
    records_df = read_archives(spark, str(tmp_path / "out"))
    assert collect_row_counts(
        records_df.selectExpr("bigint(fields['warc-page-id'])", "string(payload)")
    ) == Counter((page_id, html or "") for page_id, _, html in pages)
    assert collect_row_counts(
        records_df.selectExpr("record_type", "fault", "segments > 1")
    ) == {
        ("response", None, True): 4,
        ("response", None, False): 2,
    }


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "x" * 100), (2, "v", "")], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"), ArchiveLayout(segment_bytes=120))
    (remaining,), members = [
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    ], []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof and members[-1].startswith(b"WARC/1.1\r\n")
        remaining = decompressor.unused_data
    record_types = [
        record.fields["warc-type"] for (record,) in map(parse_records, zip(members))
    ]
    assert record_types == ["response", "continuation", "response"]


def test_duplicate_payloads_meeting_size_threshold_become_revisits_of_max_id(
    without_broadcast, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(n, "u", large_html) for n in (None, *range(300))] + [
        (400, "u", small_html),
        (401, "u", small_html),
    ]
    write_archives(
        without_broadcast.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path / "out")
    )
    records_df = read_archives(without_broadcast, str(tmp_path / "out"))
    records_df = with_originals(
        records_df.withColumn("id", records_df.fields["warc-page-id"]),
        ["id", "payload"],
    )
    assert collect_row_counts(
        records_df.selectExpr("record_type", "original.id", "string(original.payload)")
    ) == {
        ("response", None, None): 3,
        ("revisit", "299", large_html): 300,
    }


def test_reassembles_segments_across_files_and_flags_malformed_records(spark, tmp_path):
    records = [
        *(
            segment("whole", n, b"%d," % n, 27 if n == 12 else None)
            for n in range(1, 13)
        ),
        *[segment("whole", 5, b"5,")] * 50,
        *(segment("gap", 1, b"a"), segment("gap", 3, b"c", 3)),
        segment("headless", 2, b"b", 2),
        segment("endless", 1, b"a"),
        *(segment("short", 1, b"a"), segment("short", 2, b"b", 3)),
        *(
            segment("forked", 1, b"a"),
            segment("forked", 2, b"b", 2),
            segment("forked", 2, b"c", 2),
        ),
        make_warc_record(
            CHUNKED_RESPONSE_HEADERS + b"9\r\nabc",
            "WARC-Target-URI: chunks",
            "Content-Type: application/http",
        ),
        make_warc_record(
            b"abc", "WARC-Target-URI: altered", "WARC-Payload-Digest: sha1:" + "A" * 32
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    records_df = read_archives(spark, str(tmp_path)).selectExpr(
        "url", "string(payload)", "fault"
    )
    assert sorted(collect_row_counts(records_df).elements()) == [
        ("altered", None, "wrong payload digest"),
        ("chunks", None, "bad chunked framing"),
        ("endless", None, "missing segments"),
        ("forked", None, "conflicting segments"),
        ("gap", None, "missing segments"),
        ("headless", None, "missing segments"),
        ("short", None, "wrong total length"),
        ("whole", "1,2,3,4,5,6,7,8,9,10,11,12,", None),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).isEmpty()
