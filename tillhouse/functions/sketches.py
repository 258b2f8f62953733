"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
REGISTER_BITS = 14


def distinct_sketch(name: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them to support any type and empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(name).isNotNull(), F.xxhash64(name)), REGISTER_BITS
    )


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge a group's sketches and return the approximate distinct count."""
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketches, allowDifferentLgConfigK=True)
    )
