"""Reader for the legacy ARC format (Burner and Kahle, 1996).

A file starts with a ``filedesc://`` record that declares its version. Each record is a header line followed by a
content block. The header fields depend on the version, and the last one is the block length in bytes.
"""

from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.archives.files import (
    digest,
    read_block,
    read_line,
    read_records,
    split_http,
)

# Header line fields by ARC version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}

_CAPTURE_FIELDS = {
    "arc_version": pa.int32(),
    "url": pa.string(),
    "ip_address": pa.string(),
    "date": pa.string(),
    "content_type": pa.string(),
    "http_header": pa.binary(),
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}


def read_arc(spark: SparkSession, input_dir: str, payloads: bool = True) -> DataFrame:
    """Read plain or gzipped ARC files, returning one row per capture and one ``error`` row per corrupt file."""
    fields = {
        name: dtype
        for name, dtype in _CAPTURE_FIELDS.items()
        if payloads or name != "payload"
    }
    return read_records(spark, input_dir, parse_arc, fields)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the captures from one or more concatenated ARC files, converting dates to ISO 8601."""
    version = None
    while line := _decode_line(read_line(stream)):
        block = read_block(stream, line.rpartition(" ")[2])
        if line.startswith("filedesc://"):
            version = int(block.partition(b" ")[0][:10])
            continue
        if version not in HEADER_FIELDS:
            raise ValueError(f"not an ARC file of a known version: {version}")
        if stream.read(1) not in b"\r\n":
            raise ValueError("a record goes on beyond its declared length")

        # Split from the right, because old crawlers left unescaped spaces in URLs.
        field_names = HEADER_FIELDS[version]
        if len(values := line.rsplit(" ", len(field_names) - 1)) < len(field_names):
            raise ValueError(
                f"a header line of version {version} has only {len(values)} fields"
            )
        header = dict(zip(field_names, values))
        http_header, payload = split_http(block)
        yield header | {
            "arc_version": version,
            "date": _to_iso_date(header["date"]),
            "http_header": http_header,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
        }


def _decode_line(line: bytes) -> str:
    """Decode as UTF-8, falling back to Latin-1. ARC specifies no encoding, but nearly all files use one of these."""
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _to_iso_date(arc_date: str) -> str:
    """Convert UTC ``YYYYMMDDhhmmss`` to ISO 8601. Some crawlers omitted the time or seconds, or added fractions."""
    if not arc_date.isdecimal() or len(arc_date) < 8:
        raise ValueError(f"not a date: {arc_date[:40]!r}")
    return (
        f"{datetime.fromisoformat(f'{arc_date[:8]}T{arc_date[8:14]:0<6}').isoformat()}Z"
    )
