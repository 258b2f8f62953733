"""Shared helpers for preparing training data."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_PARTITION = 250_000


def log_transform(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, clamping negative inputs to 0. This keeps outlier customers from dominating a model."""
    return F.log1p(F.greatest(value, F.lit(0)))


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by all columns so the layout depends only on row values.

    MLlib's random sampling and floating-point sums depend on partitioning and row order, so this makes a model
    independent of input file splits and task retries.
    """
    num_partitions = max(1, ceil(row_count / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
