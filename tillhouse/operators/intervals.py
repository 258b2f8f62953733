"""Merge overlapping or nearby intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import bucket_by_range, add_preceding_aggregates


def merge_intervals(
    intervals: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Transitively merge each key's intervals that start at most ``max_gap`` after an earlier one ends.

    Returns ``key_cols``, ``start_col``, ``end_col``, the total of each column in ``sum_cols``, and ``previous_end``,
    the end of the key's preceding merged interval. Merging incrementally is equivalent to merging everything at once.
    """
    agg_exprs = [
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    bucketed = bucket_by_range(
        intervals.groupBy(*key_cols, start_col).agg(*agg_exprs), [*key_cols, start_col]
    )
    with_max_end = add_preceding_aggregates(
        bucketed, [start_col], maxima={"_reach": F.col(end_col)}, within=key_cols
    )

    is_group_start = F.col("_reach").isNull() | (
        F.col(start_col) - max_gap > F.col("_reach")
    )
    group_start = F.when(is_group_start, F.col(start_col))
    with_group_start = add_preceding_aggregates(
        with_max_end,
        [start_col],
        maxima={"_last_opening": group_start},
        within=key_cols,
    )
    return with_group_start.groupBy(
        *key_cols, F.coalesce(group_start, "_last_opening").alias(start_col)
    ).agg(
        *agg_exprs, F.max(F.when(is_group_start, F.col("_reach"))).alias("previous_end")
    )
