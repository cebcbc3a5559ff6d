"""Write web pages as WARC archives, and read archives that may contain segmented records.

The segments of a record can be spread across files in any order. They are grouped by origin ID,
sorted by segment number, validated against the total length and concatenated; unsegmented records
are never shuffled. I/O uses Spark's own readers and committers, so any storage backend works.
"""

import gzip
import hashlib
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    min_by,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from comptoir.llm.batches import SLICE_BYTES, split_batches
from comptoir.llm.warc_format import (
    VERSION_PREFIX,
    encode_chunked_response,
    encode_segments,
    extract_http_payload,
    format_sha1_digest,
    parse_records,
)
from comptoir.operators.joins import join_lookup
from comptoir.session import run_concurrently
from comptoir.sources import storage

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A gzip member ends with its uncompressed size, so the last byte is zero below 16 MiB. Spark's
# text writer appends that byte as its line separator, which produces valid archives.
MEMBER_BYTES, MEMBER_END = 2**24 - 1, "\0"
_RECORD_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)
_DECODED_TYPE = pa.struct(
    {"payload": pa.binary(), "payload_digest": pa.string(), "fault": pa.string()}
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Segment size, HTTP chunk size, minimum payload size for deduplication, and gzip level."""

    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    revisit_bytes: int = 1000
    compression_level: int = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``output_dir``.

    Identical payloads of at least ``layout.revisit_bytes`` are deduplicated: the page with the
    highest ID becomes a response record and the others become revisit records that refer to it.
    Each record is a separate gzip member, as archive tools expect.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null ID sorts
    lowest. Duplicate rows each produce a record. Other columns are ignored, and empty input
    produces a directory with no records.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    originals = (
        hashed_pages.filter(length("payload") >= layout.revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id")) & isnotnull(
        "original"
    )
    records = join_lookup(hashed_pages, originals, "content", "left").select(
        *("page_id", "url", "payload"),
        _record_id(struct("page_id", "url")).alias("record_id"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members = records.mapInArrow(partial(_encode, layout, date), "members binary")
    members.selectExpr("string(members)").write.text(
        output_dir, "none", lineSep=MEMBER_END
    )

    def rename_part_file(name: str) -> None:
        storage.move(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )

    run_concurrently(
        spark,
        rename_part_file,
        [n for n in storage.list_folder(spark, output_dir) if n.endswith(".txt")],
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read and reassemble the records in the ``.warc.gz`` and ``.warc`` files under ``path``.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to``, all header ``fields`` keyed by
    lowercase name, the number of ``segments``, the ``payload`` without HTTP headers or chunked
    framing, its SHA-1 ``payload_digest``, and ``fault``. A corrupt record has its error in
    ``fault`` and a null payload. Revisits also have a null payload; see :func:`with_originals`.
    """
    decode_udf = arrow_udf(
        _decode, "payload binary, payload_digest string, fault string"
    )
    fields = col("fields")
    block = when(~fields["warc-type"].eqNullSafe("revisit"), col("block"))
    is_http = lower(fields["content-type"]).startswith("application/http")
    decoded = decode_udf(block, is_http, fields["warc-payload-digest"])
    return (
        reassemble_segments(read_records(spark, path))
        .withColumn("decoded", decoded)
        .select(
            fields["warc-record-id"].alias("record_id"),
            fields["warc-type"].alias("record_type"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-refers-to"].alias("refers_to"),
            *("fields", "segments", "decoded.payload", "decoded.payload_digest"),
            coalesce("fault", "decoded.fault").alias("fault"),
        )
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw record's ``fields``, ``block`` and ``fault`` without reassembling segments.

    Compressed files are streamed, split before each version line; uncompressed files are read whole.
    """
    compressed = spark.read.text(
        path, lineSep=VERSION_PREFIX, pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    columns = ("_metadata.file_path AS file", "binary(value) AS piece")
    chunks = compressed.selectExpr(*columns).unionByName(
        uncompressed.selectExpr(*columns)
    )
    return chunks.mapInArrow(
        _parse, "fields map<string, string>, block binary, fault string"
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble segmented records from :func:`read_records` and add a ``segments`` count.

    Segments are deduplicated before the shuffle, so a group is no larger than its record.
    A record is emitted once per occurrence of its first segment, or once if that is missing.
    """
    origin_expr = "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id'])"
    annotated = records.selectExpr(
        "*",
        f"if(map_contains_key(fields, 'warc-segment-number'), {origin_expr}, NULL) AS origin",
        "try_cast(fields['warc-segment-number'] AS int) AS number",
        "try_cast(fields['warc-segment-total-length'] AS long) AS total",
    )
    error_expr = """CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting segments'
        WHEN parts.number != sequence(1, size(parts)) OR total IS NULL THEN 'missing segments'
        WHEN total != aggregate(parts, 0L, (sum, part) -> sum + octet_length(part.block))
            THEN 'wrong total length'
    END"""
    # Casting blocks to strings preserves their bytes and lets array_join concatenate them at once.
    segment = struct("number", "total", col("block").cast("string").alias("block"))
    reassembled = (
        annotated.filter("origin IS NOT NULL")
        .groupBy("origin")
        .agg(
            min_by("fields", struct("number")).alias("fields"),
            sort_array(collect_set(segment)).alias("parts"),
            count_if(col("number") == 1).cast("int").alias("copies"),
            F.min("fault").alias("fault"),
        )
        .withColumn("total", expr("element_at(parts, -1).total"))
        .withColumn("fault", expr(error_expr))
        .selectExpr(
            "fields",
            "if(fault IS NULL, binary(array_join(parts.block, '')), NULL) AS block",
            "fault",
            "explode(array_repeat(size(parts), greatest(copies, 1))) AS segments",
        )
    )
    unsegmented = annotated.filter("origin IS NULL").selectExpr(
        "fields", "block", "fault", "1 AS segments"
    )
    return unsegmented.unionByName(reassembled)


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the response a revisit refers to, if found.

    ``records`` is scanned several times, so stage the required columns first.
    """
    responses = records.filter("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = responses.agg(F.min(struct(*columns)).alias("original"))
    referenced = originals.join(
        records.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    return join_lookup(records.drop("original"), referenced, "refers_to", "left")


def _record_id(page: Column) -> Column:
    """Derive a deterministic UUID from a page and its ``content``, so retries and revisits match."""
    digest = md5(concat(to_json(page), "content"))
    uuid_template = r"<urn:uuid:$1-$2-8$3-8$4-$5>"
    return regexp_replace(digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", uuid_template)


def _encode(
    layout: ArchiveLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_page(page: dict) -> bytes:
        is_revisit = page["refers_to"] is not None
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": date,
            "WARC-Target-URI": quote(
                page["url"] or "about:blank", safe=string.punctuation
            ),
            "WARC-Payload-Digest": format_sha1_digest(
                hashlib.sha1(page["payload"]).digest()
            ),
            "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": page["refers_to"],
            PAGE_ID_FIELD: page["page_id"],
            "Content-Type": "application/http;msgtype=response",
        }
        block = encode_chunked_response(
            None if is_revisit else page["payload"], layout.chunk_bytes
        )
        return b"".join(
            gzip.compress(
                record[start : start + MEMBER_BYTES], layout.compression_level, mtime=0
            )
            for record in encode_segments(fields, block, layout.segment_bytes)
            for start in range(0, len(record), MEMBER_BYTES)
        ).removesuffix(MEMBER_END.encode())

    for batch in split_batches(batches, "payload"):
        yield pa.record_batch(
            {"members": [encode_page(page) for page in batch.to_pylist()]}
        )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in split_batches(batches, "piece") for row in batch.to_pylist()
    )
    records, buffered_bytes = [], 0
    for _, file_rows in groupby(rows, lambda row: row["file"]):
        delimiter = VERSION_PREFIX.encode()
        chunks = (
            delimiter * bool(index) + row["piece"]
            for index, row in enumerate(file_rows)
        )
        for record in parse_records(chunks):
            records.append(record._asdict())
            buffered_bytes += len(record.block or b"") + sum(
                map(len, record.fields.values())
            )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _decode(
    blocks: pa.Array, is_http: pa.Array, declared_digests: pa.Array
) -> pa.Array:
    def decode_block(
        block: bytes | None, is_http_block: bool | None, declared: str | None
    ) -> dict:
        if block is None:
            return {}
        if (payload := extract_http_payload(block) if is_http_block else block) is None:
            return {"fault": "bad chunked framing"}
        digest = hashlib.sha1(payload).digest()
        declared = (declared or "").lower()
        valid_digests = (format_sha1_digest(digest).lower(), f"sha1:{digest.hex()}")
        if declared.startswith("sha1:") and declared not in valid_digests:
            return {"fault": "wrong payload digest"}
        return {"payload": payload, "payload_digest": digest.hex()}

    columns = (column.to_pylist() for column in (blocks, is_http, declared_digests))
    return pa.array(list(map(decode_block, *columns)), _DECODED_TYPE)
