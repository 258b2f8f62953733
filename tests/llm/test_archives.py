"""Tests that convert hand-built ARC files to WARC and read them back.

All captures are synthetic, and some are deliberately corrupted.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib

import pytest

from tests.support import rows_of
from tillhouse.llm.archives.arc import parse_arc
from tillhouse.llm.archives.conversion import convert_arc_to_warc
from tillhouse.llm.archives.warc import format_record, parse_warc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\nhttp://example.org/ 192.0.2.1 20010203040506 text/html 5\r\n\r\nWARC/1.1\r\n\x00\xff"


def make_arc_record(
    version: int, url: str, block: bytes, date: str = "20010203040506"
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/plain{v2_fields} {len(block)}\n".encode("latin-1")
        + block
        + b"\n"
    )


def make_arc_records(version: int, *captures: tuple) -> list[bytes]:
    file_header = ("filedesc://old.arc", b"%d 0 Test\nURL ...\n" % version)
    return [make_arc_record(version, *capture) for capture in (file_header, *captures)]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(files: dict[str, bytes], **options):
        (tmp_path / "arc").mkdir()
        for name, content in files.items():
            (tmp_path / "arc" / name).write_bytes(content)
        errors_df = convert_arc_to_warc(
            spark, str(tmp_path / "arc"), str(tmp_path / "warc"), **options
        )
        return read_warc(spark, str(tmp_path / "warc")), errors_df

    return run_conversion


@pytest.mark.parametrize("broadcast_values", [10**6, -1])
def test_arc_v1_and_v2_convert_to_equivalent_warc_records(
    convert, tmp_path, monkeypatch, broadcast_values
):
    monkeypatch.setattr("tillhouse.llm.corpus.BROADCAST_VALUES", broadcast_values)
    v1_records = make_arc_records(
        1,
        ("http://example.org/a café", HTTP_HEADER + HEADER_LIKE_PAYLOAD),
        ("dns:example.org", b"192.0.2.1"),
    )
    v2_records = make_arc_records(
        2,
        ("http://example.org/b c", HTTP_HEADER + HEADER_LIKE_PAYLOAD, "199901020304"),
        ("http://example.org/", HTTP_HEADER),
    )
    records_df, errors_df = convert(
        {
            "1.arc": b"".join(v1_records),
            "2.arc.gz": b"".join(map(gzip.compress, v2_records)),
        }
    )
    assert errors_df.isEmpty()
    assert rows_of(
        records_df, "url", "record_type", "date", "payload", "payload_digest"
    ) == [
        (
            "dns:example.org",
            "resource",
            "2001-02-03T04:05:06Z",
            b"192.0.2.1",
            sha1(b"192.0.2.1"),
        ),
        ("http://example.org/", "response", "2001-02-03T04:05:06Z", b"", sha1(b"")),
        (
            "http://example.org/a%20caf%C3%A9",
            "revisit",
            "2001-02-03T04:05:06Z",
            None,
            sha1(HEADER_LIKE_PAYLOAD),
        ),
        (
            "http://example.org/b%20c",
            "response",
            "1999-01-02T03:04:00Z",
            HEADER_LIKE_PAYLOAD,
            sha1(HEADER_LIKE_PAYLOAD),
        ),
    ]
    resource, _, revisit, original = rows = records_df.orderBy("url").collect()
    assert (revisit.refers_to, revisit.refers_to_url, revisit.http_header) == (
        original.record_id,
        original.url,
        HTTP_HEADER,
    )
    assert (
        resource.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'file:{tmp_path}/arc/1.arc#1').urn}>"
    )
    assert all(row.intact and row.ip_address == "192.0.2.1" for row in rows)


def test_each_record_is_one_gzip_member_regardless_of_size(convert, tmp_path):
    payloads = [b"short", b"long " * 4_000_000, b"after"]
    captures = [("http://example.org/", HTTP_HEADER + payload) for payload in payloads]
    records_df, _ = convert({"a.arc": b"".join(make_arc_records(1, *captures))})
    assert rows_of(records_df, "payload_digest") == sorted(zip(map(sha1, payloads)))
    (warc_file,) = (tmp_path / "warc").glob("*.warc.gz")
    remaining, members = warc_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    for member, payload in zip(filter(None, members), payloads, strict=True):
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            HTTP_HEADER + payload + b"\r\n\r\n"
        )


def test_payloads_below_revisit_threshold_are_not_deduplicated(convert):
    captures = [
        ("http://example.org/", HTTP_HEADER + payload)
        for payload in (b"tiny", b"larger") * 3
    ]
    records_df, _ = convert(
        {"a.arc": b"".join(make_arc_records(2, *captures))}, revisit_from_bytes=5
    )
    assert rows_of(records_df.groupBy("record_type").count()) == [
        ("response", 4),
        ("revisit", 2),
    ]
    assert records_df.select("record_id").distinct().count() == 6


def test_reports_corrupt_records_and_converts_valid_records(convert):
    def make_valid_arc(name):
        return b"".join(
            make_arc_records(
                1, (f"http://example.org/{name}", HTTP_HEADER + name.encode())
            )
        )

    last_record = make_arc_record(1, "http://example.org/lost", b"12345")
    files = {
        "cut": make_valid_arc("cut") + last_record[:-3],
        "cut.gz": gzip.compress(make_valid_arc("cut.gz"))
        + gzip.compress(last_record)[:20],
        "date": make_valid_arc("date") + last_record.replace(b"200102", b"200113"),
        "fields": make_valid_arc("fields") + b"http://example.org/ 0\n\n",
        "length": make_valid_arc("length") + last_record.replace(b" 5\n", b" 3\n"),
    }
    records_df, errors_df = convert(
        files
        | {
            "other": b"no archive at all",
            "version": b"".join(make_arc_records(3, ("dns:x", b""))),
        }
    )
    assert rows_of(records_df, "payload") == [(name.encode(),) for name in files]
    assert rows_of(errors_df, "record_no") == [(0,)] * 2 + [(1,)] * 5


def test_empty_input_produces_no_records(convert):
    assert [df.count() for df in convert({})] == [0, 0]


def test_parses_concatenated_files_with_mixed_arc_versions():
    stream = io.BytesIO(
        b"".join(
            make_arc_records(1, ("dns:a", b"1")) + make_arc_records(2, ("dns:b", b"2"))
        )
    )
    assert [(record["arc_version"], record["url"]) for record in parse_arc(stream)] == [
        (1, "dns:a"),
        (2, "dns:b"),
    ]


def test_detects_payload_corruption_and_prevents_header_injection():
    url = "a\r\nWARC-Type: x"
    serialized = format_record(
        {"record_type": "resource", "url": url, "http_header": None, "payload": b"abc"}
    )
    valid, corrupted = parse_warc(
        io.BytesIO(serialized + serialized.replace(b"abc", b"abd"))
    )
    assert (valid["record_type"], valid["intact"], corrupted["intact"]) == (
        "resource",
        True,
        False,
    )
