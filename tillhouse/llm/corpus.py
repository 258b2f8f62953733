"""Corpus table readers and helpers shared by all corpus operators.

Joins on potentially skewed keys use two materialized tables. Adaptive query execution (AQE) then sees the actual size
of both sides and can split a skewed partition across tasks, which it cannot do directly after an aggregation.
"""

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Maximum number of IDs or other 8-byte values to broadcast: 16 MB, excluding Spark's overhead.
BROADCAST_VALUES = 2_000_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_single_file(df: DataFrame, partition_key: str = "doc_id") -> DataFrame:
    """Repartition a single-file table, which often has one row group and would otherwise be processed by one task."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_partitions, partition_key)
        if len(df.inputFiles()) == 1
        else df
    )


def limit_arrow_batch_size(docs_df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch limit to 4 MB unless it is already configured, and return ``docs_df`` unchanged.

    Spark defaults to 64 MB batches, and each task holds two copies off-heap. The setting is only read at execution
    time, so it is left set on the session.
    """
    if docs_df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        docs_df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return docs_df


def estimate_num_partitions(
    df: DataFrame, total_size: int = 0, size_per_task: int = 1
) -> int:
    """Return the session's shuffle partition count, increased if needed to keep each task within ``size_per_task``."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / size_per_task),
    )


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by ID, keeping the row whose ``text`` sorts last.

    The duplicate check reads only the IDs, so the text is not shuffled when they are already unique.
    """
    non_null_df = docs_df.filter(F.col("doc_id").isNotNull())
    if non_null_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return non_null_df
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    return non_null_df.groupBy("doc_id").agg(max_text_row).select("row.*")


def broadcast_if_small(df: DataFrame, num_values: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if ``num_values`` (default: row count) is within the threshold.

    Broadcasting avoids shuffling the text on the other side of a join. Above ``BROADCAST_VALUES``, the join shuffles.
    """
    return (
        F.broadcast(df)
        if (df.count() if num_values is None else num_values) <= BROADCAST_VALUES
        else df
    )


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether ``doc_id`` hashes to this fold, using the CRC-32 of its string form. Null IDs are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold_index, F.lit(False)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
