"""Reader and writer for WARC 1.1 files (ISO 28500)."""

from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.archives.files import (
    digest,
    read_block,
    read_line,
    read_records,
    split_http,
    write_records,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_PRINTABLE = bytes(range(0x21, 0x7F))

_HEADERS_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_RECORD_FIELDS = dict.fromkeys(
    [*_HEADERS_BY_COLUMN, "content_type", "payload_digest"], pa.string()
) | {
    "http_header": pa.binary(),
    "payload": pa.binary(),
    "intact": pa.bool_(),
}


def write_warc(records_df: DataFrame, output_dir: str) -> None:
    """Write each partition as a ``.warc.gz`` file in a new ``output_dir``. Expects the ``read_warc`` schema.

    Headers are omitted for null or missing fields, and a null payload is written as empty. Spaces, control characters
    and non-ASCII characters in header values are percent-encoded so they cannot corrupt the record.
    """
    write_records(records_df, output_dir, "warc", lambda rows: map(format_record, rows))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read WARC files, returning one row per record and one ``error`` row per corrupt file.

    ``intact`` indicates whether the record's declared SHA-1 digests match its content. A revisit record has no payload;
    its ``payload_digest`` is that of the record identified by ``refers_to``.
    """
    return read_records(spark, input_dir, parse_warc, _RECORD_FIELDS)


def format_record(record: dict) -> bytes:
    block = (record["http_header"] or b"") + (record["payload"] or b"")
    headers = {
        name: quote(record[field], _PRINTABLE)
        for field, name in _HEADERS_BY_COLUMN.items()
        if record.get(field)
    }
    if record["record_type"] == "revisit":
        headers |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Truncated": "length"}
    content_type = quote(
        record.get("content_type") or "application/octet-stream", _PRINTABLE + b" "
    )
    headers |= {
        "WARC-Payload-Digest": f"sha1:{record.get('payload_digest') or digest(record['payload'] or b'')}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": _HTTP_RESPONSE if record["http_header"] else content_type,
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    while version := read_line(stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        headers = _read_headers(stream)
        block = read_block(stream, headers.get("content-length", ""))
        is_http = headers.get("content-type", "").startswith("application/http")
        http_header, payload = split_http(block) if is_http else (b"", block)

        is_revisit = headers.get("warc-type") == "revisit"
        block_sha1, payload_sha1 = (
            _get_declared_sha1(headers, f"warc-{part}-digest")
            for part in ("block", "payload")
        )
        payload_digest = payload_sha1 if is_revisit else digest(payload)
        yield {
            field: headers.get(name.lower())
            for field, name in _HEADERS_BY_COLUMN.items()
        } | {
            "content_type": headers.get("content-type"),
            "payload_digest": payload_digest,
            "http_header": http_header,
            "payload": None if is_revisit else payload,
            "intact": block_sha1 in (None, digest(block))
            and payload_sha1 in (None, payload_digest),
        }


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the blank line, keyed by lowercase name. Leading whitespace marks a continuation line."""
    headers, name = {"": ""}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _get_declared_sha1(headers: dict[str, str], name: str) -> str | None:
    algorithm, _, value = headers.get(name, "").partition(":")
    return value.upper() if algorithm.lower() == "sha1" else None
