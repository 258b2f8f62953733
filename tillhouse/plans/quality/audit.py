"""Audit a lake to verify that the fact table and dimensions match staging exactly and have unique keys.

Parquet does not enforce key constraints, and an incrementally maintained table can drift after a restore or a manual
repair. The audit recomputes every table from staging and compares row hashes by key to avoid shuffling full rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.combine import union_all
from tillhouse.plans.loading.dimensions import (
    CUSTOMERS,
    DIMENSIONS,
    build_dimension,
    add_segment_and_recency,
)
from tillhouse.plans.loading.fact import derive_transactions
from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.model import (
    MODEL_KEYS,
    read_model_lines,
    read_model_tables,
)
from tillhouse.schemas import TRANSACTION_FIELDS, Columns, conform_to_schema


def audit_model(lake: Lake) -> DataFrame:
    """Run ``audit_tables`` on a lake. The audit is read-only and should run between loads."""
    return audit_tables(read_model_tables(lake), read_model_lines(lake), lake.as_of)


def audit_tables(
    stored_tables: dict[str, DataFrame], lines: DataFrame, as_of: date
) -> DataFrame:
    """Rebuild the fact table and dimensions from staged ``lines`` and run ``compare_tables`` per ``table_name``."""
    expected_tables = {
        "transactions": derive_transactions(lines).select(*TRANSACTION_FIELDS)
    }
    expected_tables |= {
        dimension.name: build_dimension(dimension, lines) for dimension in DIMENSIONS
    }
    expected_tables[CUSTOMERS.name] = add_segment_and_recency(
        expected_tables[CUSTOMERS.name], as_of
    )
    results = {
        name: compare_tables(
            stored_tables[name], expected, [MODEL_KEYS[name]], dict(expected.dtypes)
        )
        for name, expected in expected_tables.items()
    }
    return union_all(
        result.select(F.lit(name).alias("table_name"), "*")
        for name, result in results.items()
    )


def compare_tables(
    stored: DataFrame, expected: DataFrame, key_columns: Sequence[str], columns: Columns
) -> DataFrame:
    """Return one row: ``stored_rows``, duplicate, missing, unexpected and changed key counts, and ``is_consistent``."""
    # xxhash64 skips nulls, so include a null indicator for each column in the hash.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    sides = {"stored": stored, "expected": expected}
    max_hashes = (F.max(side).alias(side) for side in sides)
    hashes_by_key = (
        union_all(
            conform_to_schema(df, columns).select(*key_columns, row_hash.alias(side))
            for side, df in sides.items()
        )
        .groupBy(*key_columns)
        .agg(
            F.count("stored").alias("copies"),
            F.min("stored").alias("other"),
            *max_hashes
        )
    )
    violation_conditions = {
        "repeated_keys": "copies > 1",
        "missing_keys": "stored IS NULL",
        "unexpected_keys": "expected IS NULL",
        "changed_keys": "stored <> expected OR other <> expected",
    }
    violation_counts = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in violation_conditions.items()
    )
    summary = hashes_by_key.agg(
        sum_or_zero("copies").alias("stored_rows"), *violation_counts
    )
    return summary.withColumn("is_consistent", F.greatest(*violation_conditions) == 0)
