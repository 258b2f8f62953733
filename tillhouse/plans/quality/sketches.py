"""Approximate single-pass profiling in bounded memory. Only fixed-size sketches are shuffled.

Sketches are merged in two stages so that no single task receives one from every input partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.sketches import estimate_distinct_count, distinct_sketch
from tillhouse.plans.quality.profile import get_columns_by_type

_MERGE_GROUPS = 1024
# A frequent-items sketch that tracks n values overcounts by at most 3.5 / n of the rows, and never undercounts.
_TRACKED_PER_REPORTED_VALUE = 20


def _build_partial_sketches(
    df: DataFrame, sketch_fn: Callable[[str], Column]
) -> DataFrame:
    """Aggregate each column into a struct of ``count`` and ``sketch`` per merge group, keeping the column name."""
    summaries = (
        F.struct(F.count(name).alias("count"), sketch_fn(name).alias("sketch")).alias(
            name
        )
        for name in df.columns
    )
    return (
        df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(*summaries)
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    count_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero(F.col(name)["count"]).alias("non_null_count"),
            estimate_distinct_count(F.col(name)["sketch"]).alias(
                "approx_unique_values"
            ),
        )
        for name in df.columns
    )
    return (
        _build_partial_sketches(df, distinct_sketch)
        .agg(F.array(*count_structs).alias("entries"))
        .select(F.inline("entries"))
    )


def estimate_frequent_values(df: DataFrame, one_in: int = 100) -> DataFrame:
    """Return each string column's values with a frequency of at least ``1 / one_in``, and their approximate counts.

    Counts are overestimated by less than a fifth of that threshold, so a few slightly rarer values may be included.
    """
    strings_df = df.select(*get_columns_by_type(df, StringType))
    max_items_tracked = one_in * _TRACKED_PER_REPORTED_VALUE
    sketches_df = _build_partial_sketches(
        strings_df,
        lambda name: F.expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})"),
    )
    top_values = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary.sketch, {max_items_tracked}), {2 * one_in})"
    )
    return (
        sketches_df.unpivot([], strings_df.columns, "column_name", "summary")
        .groupBy("column_name")
        .agg(
            F.sum("summary.count").alias("column_total"), top_values.alias("commonest")
        )
        .select(
            "column_name",
            "column_total",
            F.inline("commonest").alias("value", "approx_occurrences"),
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("approx_occurrences") * one_in >= F.col("column_total"))
        )
        .select("column_name", "value", "column_total", "approx_occurrences")
    )
