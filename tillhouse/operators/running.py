"""Row numbers and running aggregates over windows too large for a single task.

A standard window function sends a whole window partition to one task. Here the sort order is first split into
contiguous *range buckets*. Each bucket is scanned independently, and only one summary row per bucket is shuffled to
compute the starting offsets of later buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.storage import HIGH_COMPRESSION_CODEC, materialize

RANGE_BUCKET_COL = "_stretch"
RANGE_BUCKET_WIDTH = 1 << 16


def bucket_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into buckets of similar size, materialized so that assignments are stable across reads."""
    return materialize(
        df.repartitionByRange(*order).withColumn(
            RANGE_BUCKET_COL, F.spark_partition_id()
        )
    )


def bucket_by_value(
    df: DataFrame, integer_key: Column, width: int = RANGE_BUCKET_WIDTH
) -> DataFrame:
    """Assign distinct integer keys to range buckets of at most ``width`` rows, without triggering a Spark job."""
    return df.withColumn(RANGE_BUCKET_COL, F.floor(integer_key.cast("double") / width))


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, like ``ROW_NUMBER``. The rows are shuffled once and materialized."""
    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(RANGE_BUCKET_COL, F.spark_partition_id())
    )
    return add_presorted_row_numbers(sorted_df, [RANGE_BUCKET_COL], output_col).drop(
        RANGE_BUCKET_COL
    )


def add_presorted_row_numbers(
    df: DataFrame, bucket_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers without shuffling the rows. Each bucket must be contiguous and sorted in one partition.

    Each task numbers its own rows, and only the bucket sizes are aggregated. The rows are materialized with those
    local IDs, which keeps the result stable when a task is retried.
    """
    indexed_df = materialize(
        df.withColumn("_id", F.monotonically_increasing_id()),
        compression=HIGH_COMPRESSION_CODEC,
    )
    bucket_stats = indexed_df.groupBy(*bucket_cols).agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_rows").over(Window.orderBy(*bucket_cols))
    # Broadcast explicitly: there is only one offset per bucket, but Spark would shuffle all rows before detecting that.
    offsets = F.broadcast(
        materialize(
            bucket_stats.select(
                *bucket_cols, (last_row_number - F.col("_last_id")).alias("_offset")
            )
        )
    )
    return indexed_df.join(offsets, list(bucket_cols), "left").select(
        *df.columns, F.expr("_id + _offset").alias(output_col)
    )


def add_preceding_aggregates(
    bucketed_df: DataFrame,
    order: Sequence[Column | str],
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    within: Sequence[str] = (),
    totals: dict[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding rows of the same ``within`` group, excluding the current row.

    Sums start at 0 and maxima at null. Each ``{name: sum_name}`` in ``totals`` also adds that sum over the whole group.
    ``bucketed_df`` must be range-bucketed by ``within`` and ``order``, and the ``within`` columns must be non-null.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    exprs = sums | maxima
    bucket_keys = [*within, RANGE_BUCKET_COL]
    bucket_window = Window.partitionBy(*within).orderBy(RANGE_BUCKET_COL)
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucket_stats = bucketed_df.groupBy(*bucket_keys).agg(
        *(agg_funcs[name](exprs[name]).alias(name) for name in exprs)
    )
    offsets = bucket_stats.select(
        *bucket_keys,
        *(
            agg_funcs[name](name).over(preceding_buckets).alias(f"_carried_{name}")
            for name in exprs
        ),
        *(
            F.sum(sum_name).over(all_buckets).alias(name)
            for name, sum_name in totals.items()
        ),
    )
    local_agg_df = bucketed_df.withColumns(
        {name: agg_funcs[name](exprs[name]).over(preceding_rows) for name in exprs}
    )
    return local_agg_df.join(offsets, bucket_keys, "left").select(
        *bucketed_df.columns,
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ),
        *(F.greatest(name, f"_carried_{name}").alias(name) for name in maxima),
        *totals,
    )
