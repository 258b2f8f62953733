"""Deduplicate rows within a batch and against existing data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.spans import get_position_range


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each task deduplicates locally before the shuffle, limiting skew from hot keys."""
    row_num = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def filter_new_rows(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. This check makes appends idempotent."""
    existing_keys = (
        existing.select(*key_cols).distinct().withColumn("_stored", F.lit(True))
    )
    # Spark would push an anti-join below ``first_per_key``, sending all duplicates of a hot key to one task.
    return (
        df.join(existing_keys, list(key_cols), "left")
        .filter("_stored IS NULL")
        .select(*df.columns)
    )


def filter_new_lines(
    lines: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply ``filter_new_rows`` to lines that all have a position as part of their key.

    Lines outside the existing position range are always new, so only those inside it are shuffled.
    """
    position_range = get_position_range(existing) if existing.inputFiles() else None
    if position_range is None:
        return filter_new_rows(lines, existing, key_cols)
    return filter_new_rows(
        lines.filter(position_range.holds_row()), existing, key_cols
    ).unionByName(lines.filter(~position_range.holds_row()))
