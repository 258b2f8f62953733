"""Catalogue usage statistics and the user access audit, both derived from the activity log."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.text import ascii_upper
from tillhouse.functions.times import timestamp_literal, truncate_to_month

USAGE_WINDOW_DAYS = 30


def full_name() -> Column:
    """Build a catalogued object's fully qualified ``database.schema.object`` name."""
    return F.concat_ws(".", "database_name", "schema_name", "object_name")


def _has_activity_type(activity_type: str) -> Column:
    return F.col("activity_type") == activity_type


def compute_usage_by_object(activity_df: DataFrame, as_of: date) -> DataFrame:
    """Return the ``latest_access`` before ``as_of`` and the 30-day ``queries`` count per upper-cased ``object_key``.

    ``reads`` counts all activity except uploads in the same 30-day window, including failed attempts.
    """
    activity_time = F.col("activity_timestamp")
    is_recent = activity_time >= timestamp_literal(
        as_of - timedelta(days=USAGE_WINDOW_DAYS)
    )
    return (
        activity_df.filter(activity_time < timestamp_literal(as_of))
        .groupBy(ascii_upper("object_accessed").alias("object_key"))
        .agg(
            F.count_if(_has_activity_type("QUERY") & is_recent).alias("queries"),
            F.count_if(~F.col("activity_type").eqNullSafe("UPLOAD") & is_recent).alias(
                "reads"
            ),
            F.max(activity_time).alias("latest_access"),
        )
    )


def add_usage(catalog_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Add each object's recent query count and last access time from ``compute_usage_by_object`` to the catalogue."""
    keyed_catalog_df = catalog_df.withColumn("object_key", ascii_upper(full_name()))
    return (
        keyed_catalog_df.join(usage_df, "object_key", "left")
        .withColumns(
            {
                "query_count_last_30_days": F.zeroifnull("queries"),
                "last_accessed": F.col("latest_access"),
            }
        )
        .drop(*usage_df.columns)
    )


def compute_monthly_access(activity_df: DataFrame) -> DataFrame:
    """Aggregate sessions, objects accessed, failures, rows downloaded and query time by user and month."""
    return (
        activity_df.dropna(subset="activity_timestamp")
        .groupBy("user_name", truncate_to_month("activity_timestamp").alias("month"))
        .agg(
            F.count("*").alias("activities"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct(ascii_upper("object_accessed")).alias("objects_accessed"),
            F.count_if(~F.col("success")).alias("failures"),
            sum_or_zero(
                F.when(_has_activity_type("DOWNLOAD"), F.col("rows_returned"))
            ).alias("rows_downloaded"),
            sum_or_zero(
                F.when(_has_activity_type("QUERY"), F.col("query_duration_ms"))
            ).alias("query_ms"),
        )
    )
