"""Entry points for the lake's operational jobs. Each job reads its input datasets from ``data_dir``.

Jobs write their tables under ``lake_root``. If it is omitted, they use a temporary lake scoped to the session.
"""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.analytics.publish import publish_views
from tillhouse.plans.loading.lake import METADATA, open_lake
from tillhouse.plans.loading.loader import Loader
from tillhouse.plans.loading.model import read_exported_model
from tillhouse.plans.metadata import catalogue, lineage, runs, usage
from tillhouse.plans.metadata.deployment import Deployment
from tillhouse.schemas import RUN_METRICS
from tillhouse.settings import REPORTING_DATE, REPORTING_TIME
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.storage import materialize
from tillhouse.sources.table import Table

LAKE_NAME = "retail"
_CATALOGUE_INPUTS = ("catalog_objects", "lineage_edges", "user_activity")


def lake_deploy(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    name: str = LAKE_NAME,
) -> DataFrame:
    """Create, load and verify the layers, tables and views, and return the catalogue with row and column counts.

    If ``lake_root`` is omitted, a random suffix is appended to ``name`` to avoid colliding with a real deployment.
    """
    lake = open_lake(spark, lake_root)
    deployment = Deployment(lake, name if lake_root else f"{name}_{uuid4().hex[:8]}")
    deployment.create()
    Loader(lake, read_dataset(spark, data_dir, "invoice_lines")).load_all()
    publish_views(lake)
    deployment.refresh()
    deployment.verify()
    return deployment.record_sizes().select(
        "schema_name", "object_name", "object_type", "column_count", "row_count"
    )


def run_history(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most recent runs with their durations, latest first."""
    return runs.recent_runs(read_dataset(spark, data_dir, "run_log"), limit)


def latest_run_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run, attempt counts and ``ever_completed`` flag for each job and execution type."""
    return runs.get_current_job_states(read_dataset(spark, data_dir, "run_log"))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily success and failure counts, rows inserted, cost and run durations for each job."""
    return runs.compute_daily_job_health(read_dataset(spark, data_dir, "run_log"))


def loaded_row_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row ranges each job has loaded and the gaps left to backfill."""
    return runs.compute_loaded_ranges(read_dataset(spark, data_dir, "run_log"))


def run_log_close(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Apply run end events to the run log, then write and return the updated log."""
    columns = RUN_METRICS | {"closed_by": "bigint", "duration_seconds": "bigint"}
    table = Table(
        spark, f"{open_lake(spark, lake_root).root}/{METADATA}/closed_run_log", columns
    )
    log_df, end_events_df = (
        read_dataset(spark, data_dir, name) for name in ("run_log", "run_endings")
    )
    return table.replace(runs.apply_run_end_events(log_df, end_events_df)).drop(
        "rows_processed", "credits_consumed", "execution_context"
    )


def catalog_usage_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the catalogue with each object's 30-day query count and last access time, and return those statistics."""
    catalog_df, activity_df = (
        read_dataset(spark, data_dir, name)
        for name in ("catalog_objects", "user_activity")
    )
    refreshed_df = usage.add_usage(
        catalog_df, usage.compute_usage_by_object(activity_df, as_of)
    )
    table = Table(
        spark,
        f"{open_lake(spark, lake_root).root}/{METADATA}/catalog_objects",
        dict(refreshed_df.dtypes),
    )
    return table.replace(refreshed_df).select(
        "catalog_id",
        usage.full_name().alias("full_name"),
        "query_count_last_30_days",
        "last_accessed",
    )


def catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    name: str = "lake",
    now: datetime = REPORTING_TIME,
) -> DataFrame:
    """Refresh the catalogue with each object's dependents and usage, and quality metrics for the exported model."""
    checks_df = catalogue.check_keys_and_values(
        read_exported_model(spark, data_dir), name
    )
    input_dfs = (
        read_dataset(spark, data_dir, dataset) for dataset in _CATALOGUE_INPUTS
    )
    refreshed_df = catalogue.refresh_catalogue(
        open_lake(spark, lake_root), name, checks_df, *input_dfs, now
    )
    quality_columns = (
        "row_count",
        "failed_rows",
        "quality_score",
        "last_quality_check",
    )
    return refreshed_df.select(
        "full_name",
        *quality_columns,
        "dependent_objects",
        "query_count_last_30_days",
        "last_accessed",
    )


def user_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly access metrics per user: sessions, objects accessed, failures, downloads and query time."""
    return usage.compute_monthly_access(read_dataset(spark, data_dir, "user_activity"))


def lineage_closure(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return the transitive closure of the lineage graph, with dependency levels, for impact analysis."""
    lake = open_lake(spark, lake_root)
    dependencies_df = lineage.store_dependencies(
        lake.lineage, read_dataset(spark, data_dir, "lineage_edges"), lake.clock()
    )
    return dependencies_df.select(
        "source_object", "target_object", "dependency_level", "dependency_type"
    )


def catalog_change_impact(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Count the objects and recent queries affected by a change to each catalogued object, and flag unused objects.

    Dependencies are read from the lake's lineage table, which is refreshed if the edges have changed. Without a
    ``lake_root`` that table could never be reused, so they are computed without being written.
    """
    catalog_df, edges_df, activity_df = (
        read_dataset(spark, data_dir, name) for name in _CATALOGUE_INPUTS
    )
    if lake_root:
        lake = open_lake(spark, lake_root)
        dependencies_df = lineage.store_dependencies(
            lake.lineage, edges_df, lake.clock()
        )
    else:
        dependencies_df = lineage.compute_dependencies(edges_df)
    return lineage.compute_change_impact(
        catalog_df,
        dependencies_df,
        materialize(usage.compute_usage_by_object(activity_df, as_of)),
    )


def lineage_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's level (``wave``) in the topological refresh order, and flag objects blocked by a cycle."""
    return lineage.compute_refresh_levels(
        read_dataset(spark, data_dir, "lineage_edges")
    )
