"""Shared I/O for ARC and WARC files, which hold length-prefixed records compressed as separate gzip members.

Spark reads and writes the files, so any storage it supports works and failed or retried tasks leave no partial files.
Each file is one unit of parallelism, as the formats intend. It is held in memory compressed and decompressed as a
stream.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.session import overridden
from tillhouse.sources.storage import glob_paths, rename

_BATCH_BYTES = 4 << 20
_MAX_LINE_BYTES = 1 << 20
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")


def read_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line without its line ending, or empty bytes at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)) and not line.strip():
        pass
    return line.rstrip(b"\r\n")


def read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly ``declared_length`` bytes. Only length delimits a record, since a payload may look like a header."""
    if not declared_length.isdecimal() or int(declared_length) >= 1 << 31:
        raise ValueError(f"not a record length: {declared_length[:40]!r}")
    block = stream.read(int(declared_length))
    if len(block) < int(declared_length):
        raise ValueError(f"a record of {declared_length} bytes ends after {len(block)}")
    return block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP header (with its trailing blank line) and payload. The header is empty if not found."""
    match = _END_OF_HTTP_HEADER.search(block) if block.startswith(b"HTTP/") else None
    return (block[: match.end()], block[match.end() :]) if match else (b"", block)


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_records(
    spark: SparkSession,
    input_dir: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Parse each file under ``input_dir`` into rows with the given ``fields``, plus ``file`` and ``record_no``.

    The next record cannot be located after an invalid length, so a corrupt file yields the valid records up to that
    point and then one row with ``error`` set. Other files are unaffected.
    """
    schema = pa.schema(
        {"file": pa.string(), "record_no": pa.int64(), **fields, "error": pa.string()}
    )

    def parse_file(path: str, content: pa.Buffer) -> Iterator[dict]:
        stream, record_no = pa.BufferReader(content), 0
        is_compressed = content[:2].to_pybytes() == b"\x1f\x8b"
        try:
            for record in parse(
                gzip.GzipFile(fileobj=stream)
                if is_compressed
                else io.BufferedReader(stream)
            ):
                yield record | {"file": path, "record_no": record_no}
                record_no += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": path, "record_no": record_no, "error": str(error)}

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for record in parse_file(path.as_py(), content.as_buffer()):
                buffer.append(record)
                buffer_bytes += 1000 + len(record.get("payload") or b"")
                if buffer_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files_df.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def write_records(
    df: DataFrame,
    output_dir: str,
    extension: str,
    serialise: Callable[[Iterator[dict]], Iterator[bytes]],
) -> None:
    """Serialise each partition to one gzipped file in ``output_dir``, which must not already exist."""

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 64]
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        buffer, buffer_bytes = [], 0
        for record in serialise(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(_gzip_without_trailing_zero(record))
            buffer_bytes += len(buffer[-1])
            if buffer_bytes > _BATCH_BYTES:
                yield pa.record_batch({"member": buffer})
                buffer, buffer_bytes = [], 0
        yield pa.record_batch({"member": pa.array(buffer, pa.binary())})

    members_df = df.mapInArrow(compress_partition, "member binary").select(
        F.col("member").cast("string")
    )
    with overridden(df.sparkSession, {"spark.sql.files.maxRecordsPerFile": "0"}):
        members_df.write.text(output_dir, compression="none", lineSep="\0")
    for path in glob_paths(df.sparkSession, f"{output_dir}/part-*.txt"):
        rename(df.sparkSession, path, f"{path.removesuffix('.txt')}.{extension}.gz")


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    The writer copies bytes unchanged but always appends a separator. A gzip member ends with the high byte of its
    uncompressed size, which is zero below 16 MiB. Larger records get an empty member appended so they also end in zero.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[
        :-1
    ]
