"""ARC to WARC conversion with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.archives.arc import read_arc
from tillhouse.llm.archives.warc import write_warc
from tillhouse.llm.corpus import broadcast_if_small
from tillhouse.sources.storage import materialize

_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def convert_arc_to_warc(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    revisit_from_bytes: int = 0,
    order_by: Column | str = "date",
) -> DataFrame:
    """Write one WARC record per ARC capture to ``warc_dir``, which must not already exist.

    Returns ``file``, ``record_no`` and ``error`` for each corrupt ARC file. Records before the corruption are still
    converted.

    Captures with an HTTP header become ``response`` records and the rest become ``resource`` records. Payloads of at
    least ``revisit_from_bytes`` bytes are deduplicated: the first capture by ``order_by`` (over the ``read_arc``
    columns, with ties broken by file and record number) keeps the payload, and the others become ``revisit`` records
    that refer to it. Duplicate captures remain separate records. Empty payloads get no special treatment, and empty
    input produces archives with no records.

    The files are read twice. The first pass compares only digests, to find duplicates without shuffling payloads.
    """
    captures_df = read_arc(spark, arc_dir, payloads=False).withColumn(
        "precedence", F.struct(order_by)
    )
    index_df = materialize(
        captures_df.withColumn("record_id", _record_id()).drop("http_header")
    )
    eligible_df = index_df.filter(F.col("payload_bytes") >= revisit_from_bytes)
    first = F.min(
        F.struct("precedence", "file", "record_no", "record_id", "url", "date")
    ).alias("first")
    originals_df = materialize(
        eligible_df.groupBy("payload_digest")
        .agg(first, F.count("*").alias("n"))
        .filter("n > 1")
    )
    reference_exprs = (
        "first.record_id AS refers_to",
        "first.url AS refers_to_url",
        "first.date AS refers_to_date",
    )
    duplicates_df = eligible_df.join(originals_df, "payload_digest").filter(
        "record_id <> first.record_id"
    )
    revisits_df = materialize(duplicates_df.selectExpr("record_id", *reference_exprs))
    revisit_bytes = (
        revisits_df.agg(F.sum(F.octet_length(F.concat(*revisits_df.columns)))).first()[
            0
        ]
        or 0
    )

    is_revisit = F.col("refers_to").isNotNull()
    capture_type = F.when(F.length("http_header") > 0, "response").otherwise("resource")
    records_df = (
        read_arc(spark, arc_dir)
        .filter("error IS NULL")
        .withColumn("record_id", _record_id())
        .join(broadcast_if_small(revisits_df, revisit_bytes // 8), "record_id", "left")
        .withColumn(
            "record_type", F.when(is_revisit, "revisit").otherwise(capture_type)
        )
        .withColumn("payload", F.when(~is_revisit, F.col("payload")))
        .replace(
            {"0.0.0.0": None, "-": None, "no-type": None},
            subset=["ip_address", "content_type"],
        )
    )
    write_warc(
        records_df.drop("file", "record_no", "arc_version", "payload_bytes", "error"),
        warc_dir,
    )
    return index_df.filter("error IS NOT NULL").select("file", "record_no", "error")


def _record_id() -> Column:
    """Build a UUIDv5 from ``<file>#<record_no>``, so IDs are deterministic across retries and reruns."""
    name = F.concat_ws("#", "file", "record_no").cast("binary")
    sha1_hex = F.sha1(F.concat(F.lit(_URL_NAMESPACE), name))
    variant = F.translate(F.substring(sha1_hex, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_hex = F.overlay(F.overlay(sha1_hex, F.lit("5"), 13), variant, 17)
    return F.regexp_replace(
        uuid_hex, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
