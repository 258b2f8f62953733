"""Exact column profiling for any table.

Value-level aggregations run separately per column: together the scans still read the table only once, each shuffle
contains a single narrow column, and rows are not exploded per column.
"""

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.money import percentage, safe_divide, sum_or_zero
from tillhouse.functions.times import format_iso_timestamp
from tillhouse.operators.combine import union_all
from tillhouse.operators.ranking import top_k
from tillhouse.plans.quality.checks import RANGE_CHECKS, count_failures
from tillhouse.schemas import SOURCE, SOURCE_TEXT, conform_to_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import materialize

_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
_FIXED_WIDTH_BYTES = 8


def get_columns_by_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns that match any of ``data_types``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def compute_column_counts(df: DataFrame) -> DataFrame:
    """Return the data type, null counts, exact distinct count and uncompressed size of each column."""

    def profile_column(name: str, data_type: str) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        byte_width = (
            F.octet_length(value)
            if data_type == "string"
            else F.when(value.isNotNull(), _FIXED_WIDTH_BYTES)
        )
        return (
            df.groupBy(F.col(name).alias("value"))
            .count()
            .agg(
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                sum_or_zero(F.when(value.isNotNull(), frequency)).alias(
                    "non_null_count"
                ),
                sum_or_zero(F.when(value.isNull(), frequency)).alias("null_count"),
                F.count(value).alias("unique_values"),
                sum_or_zero(byte_width * frequency).alias("size_bytes"),
            )
        )

    null_count = F.col("null_count")
    null_pct = (
        percentage(null_count, null_count + F.col("non_null_count"))
        .cast("decimal(5,2)")
        .alias("null_percentage")
    )
    return union_all(
        profile_column(name, data_type) for name, data_type in df.dtypes
    ).select(
        "column_name",
        "data_type",
        "non_null_count",
        "null_count",
        null_pct,
        "unique_values",
        "size_bytes",
    )


def compute_summary_stats(df: DataFrame) -> DataFrame:
    """Compute min, max, mean and sample standard deviation of numeric columns, and timestamp ranges, in one pass."""
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    field_names = (
        "column_name",
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
        "min_time",
        "max_time",
    )

    def build_stats_struct(*values: Column) -> Column:
        return F.struct(
            *(value.alias(name) for name, value in zip(field_names, values))
        )

    def summarize_numeric(name: str) -> Column:
        # Add a decimal zero to promote integers to decimal; their sum could otherwise overflow.
        mean = safe_divide(
            F.sum(F.col(name) + F.lit(0).cast("decimal(1,0)")), F.count(name)
        )
        min_value = F.min(name).cast("double")
        max_value = F.max(name).cast("double")
        return build_stats_struct(
            F.lit(name),
            min_value,
            max_value,
            mean,
            F.stddev_samp(name),
            null_string,
            null_string,
        )

    def summarize_timestamp(name: str) -> Column:
        return build_stats_struct(
            F.lit(name),
            *[null_double] * 4,
            format_iso_timestamp(F.min(name)),
            format_iso_timestamp(F.max(name)),
        )

    stats_structs = [
        *map(summarize_numeric, get_columns_by_type(df, NumericType)),
        *map(summarize_timestamp, get_columns_by_type(df, *_TIMESTAMP_TYPES)),
    ]
    return df.agg(F.array(*stats_structs).alias("entries")).select(F.inline("entries"))


def top_values(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent non-null values of each string column."""

    def get_column_top_values(name: str) -> DataFrame:
        counts_df = (
            df.dropna(subset=name)
            .groupBy(F.col(name).alias("value"))
            .agg(F.count("*").alias("occurrences"))
        )
        return top_k(counts_df, [F.desc("occurrences"), "value"], limit).select(
            F.lit(name).alias("column_name"), "*"
        )

    return union_all(map(get_column_top_values, get_columns_by_type(df, StringType)))


def get_first_rows(lines_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows in file order, with the source columns cast to strings."""
    return conform_to_schema(
        lines_df.orderBy("row_number_in_file").limit(limit),
        {"row_number_in_file": "bigint"} | SOURCE_TEXT,
    )


def compute_quality_counts(lines_df: DataFrame) -> DataFrame:
    """Return one row with counts of source rows, columns, duplicates, rows with nulls, and negative and zero values."""
    null_predicates = [f"{name} IS NULL" for name in SOURCE]
    conditions = {
        "completely_null_rows": " AND ".join(null_predicates),
        "rows_with_any_null": " OR ".join(null_predicates),
    }
    conditions |= {check.name: check.fails_when for check in RANGE_CHECKS}
    return count_failures(lines_df.select(*SOURCE), conditions).select(
        "total_rows",
        F.lit(len(SOURCE)).alias("total_columns"),
        "total_duplicates",
        *conditions,
    )


def write_profile(
    lines_df: DataFrame, output_dir: str, source_name: str, now: datetime
) -> DataFrame:
    """Write the source profile as a single JSON document to a new directory and return the quality counts.

    Only summaries are collected to the driver: a few rows per column, regardless of source size.
    """
    spark = lines_df.sparkSession
    counts_df, column_profiles, sample_rows = run_concurrently(
        spark,
        lambda: materialize(compute_quality_counts(lines_df)),
        lambda: _describe_columns(lines_df.select(*SOURCE)),
        get_first_rows(lines_df).select(*SOURCE).collect,
    )
    quality_counts = counts_df.first().asDict()
    shape = {name: quality_counts.pop(name) for name in ("total_rows", "total_columns")}
    document = {
        "file_info": {
            "source_file": source_name,
            "processed_at": now.isoformat(),
            **shape,
        },
        "columns": column_profiles,
        "data_quality": quality_counts,
        "sample_data": [row.asDict() for row in sample_rows],
    }
    spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(document, default=float))
    ).write.text(output_dir)
    return counts_df


def _describe_columns(df: DataFrame) -> dict[str, dict]:
    """Collect each column's counts, plus summary statistics (numeric, timestamp) or most frequent values (string)."""
    profile_dfs = (compute_column_counts(df), compute_summary_stats(df), top_values(df))
    count_rows, stats_rows, top_value_rows = run_concurrently(
        df.sparkSession, *(profile_df.collect for profile_df in profile_dfs)
    )

    profiles: dict[str, dict] = {name: {} for name in df.columns}
    for row in count_rows:
        profiles[row.column_name] |= {
            name: value for name, value in row.asDict().items() if name != "column_name"
        }
    for row in stats_rows:
        numeric_stats = {
            "min": row.min_value,
            "max": row.max_value,
            "mean": row.mean_value,
            "std": row.std_value,
        }
        is_timestamp = row.column_name in get_columns_by_type(df, *_TIMESTAMP_TYPES)
        profiles[row.column_name] |= (
            {"min": row.min_time, "max": row.max_time}
            if is_timestamp
            else numeric_stats
        )
    for name in get_columns_by_type(df, StringType):
        ranked_rows = sorted(
            (row for row in top_value_rows if row.column_name == name),
            key=lambda row: row.position,
        )
        profiles[name]["top_values"] = {
            row.value: row.occurrences for row in ranked_rows
        }
    return profiles
