"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

VERSION_PREFIX = "WARC/1."
# The largest value that a Spark row can hold.
MAX_BLOCK_BYTES = 2**31 - 2**20
_CRLF = b"\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")


class Record(NamedTuple):
    """A parsed record. ``fields`` has lowercase keys, and ``block`` is None if ``fault`` is set."""

    fields: dict[str, str]
    block: bytes | None
    fault: str | None = None


def encode_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        [f"{VERSION_PREFIX}1", *lines, f"Content-Length: {len(block)}"]
    )
    return header.encode() + 2 * _CRLF + block + 2 * _CRLF


def encode_segments(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> list[bytes]:
    """Serialize a record, using continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        return [encode_record(fields, block)]
    origin_id = fields["WARC-Record-ID"]
    records = [
        encode_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    ]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        records.append(
            encode_record(continuation, block[start : start + segment_bytes])
        )
    return records


def parse_records(pieces: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a file streamed as byte chunks, skipping any bytes between records."""
    stream = io.BufferedReader(_ChunkReader(pieces))
    for line in stream:
        if line.startswith(VERSION_PREFIX.encode()):
            fields = _read_header_fields(stream)
            length = fields.get("content-length", "")
            if not re.fullmatch("[0-9]{1,18}", length) or int(length) > MAX_BLOCK_BYTES:
                yield Record(fields, None, "bad content length")
            elif len(block := stream.read(int(length))) < int(length):
                yield Record(fields, None, "truncated")
            else:
                yield Record(fields, block)


def encode_chunked_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, or only its status line and headers if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    header += b"Transfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(block: bytes) -> bytes | None:
    """Return the HTTP message body without chunked framing, or None if the framing is malformed."""
    stream = io.BytesIO(block)
    stream.readline()
    if (
        not _read_header_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(stream.readline()):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (_CRLF, b"\n"):
            break
    return None


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to an empty line. Leading whitespace continues the previous field."""
    fields: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.strip().lower()] = value.strip()
    return fields


class _ChunkReader(io.RawIOBase):
    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._pieces = filter(None, pieces)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not (bytes_read := self._current.readinto(buffer)):
            self._current = io.BytesIO(next(self._pieces, b""))
            bytes_read = self._current.readinto(buffer)
        return bytes_read
