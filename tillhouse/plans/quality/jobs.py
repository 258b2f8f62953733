"""Entry points for profiling and data quality jobs. Each reads its input datasets from ``data_dir``."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import utc_now
from tillhouse.operators.combine import combine_summaries
from tillhouse.plans.loading.cleaning import read_valid_lines, filter_valid_lines
from tillhouse.plans.loading.lake import open_lake
from tillhouse.plans.loading.model import read_exported_model
from tillhouse.plans.loading.staging import add_batch_origin
from tillhouse.plans.quality import audit, checks, profile, reconciliation, sketches
from tillhouse.schemas import SOURCE
from tillhouse.session import run_concurrently
from tillhouse.settings import BATCH_SIZE, REPORTING_DATE
from tillhouse.sources.csv_files import count_exported_rows, write_csv
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.storage import make_scratch_folder


def _read_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "invoice_lines").select(*SOURCE)


def source_export_and_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source as CSV and its profile as JSON; return the quality counts and the row count read back."""
    lines_df = read_dataset(spark, data_dir, "invoice_lines")
    export_dir = output_dir or make_scratch_folder(spark, "export")
    summary_df, _ = run_concurrently(
        spark,
        lambda: profile.write_profile(
            lines_df, f"{export_dir}/profile", "invoice_lines", utc_now()
        ),
        lambda: write_csv(lines_df, f"{export_dir}/csv"),
    )
    return combine_summaries(
        summary_df, count_exported_rows(spark, f"{export_dir}/csv")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and exact distinct counts for each source column."""
    return profile.compute_column_counts(_read_source_columns(spark, data_dir))


def profile_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, mean and standard deviation of numeric source columns, and the invoice date range."""
    return profile.compute_summary_stats(_read_source_columns(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most frequent values of each string column in the source."""
    return profile.top_values(_read_source_columns(spark, data_dir), limit)


def profile_first_rows(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the profile's sample data: the first source rows, cast to strings."""
    return profile.get_first_rows(read_dataset(spark, data_dir, "invoice_lines"), limit)


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each source column, for sources too large to profile exactly."""
    return sketches.estimate_distinct_counts(_read_source_columns(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Estimate the frequent values of each string column in bounded memory, to detect skew before loading."""
    return sketches.estimate_frequent_values(
        _read_source_columns(spark, data_dir), one_in
    )


def quality_metrics(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    error_below: Decimal | int = 95,
    warn_below: Decimal | int = 99,
) -> DataFrame:
    """Run the null, duplicate and range checks over the source and append the results to the quality table."""
    lake = open_lake(spark, lake_root)
    results_df = checks.run_checks(
        _read_source_columns(spark, data_dir),
        error_below=error_below,
        warn_below=warn_below,
    )
    return checks.record_checks(
        lake.quality_metrics, results_df, "invoice_lines", lake.clock()
    ).select(
        "check_name",
        "check_type",
        "column_name",
        "total_records",
        "failed_records",
        "pass_rate",
        "status",
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate source lines. The load is keyed on row number, so it does not deduplicate them."""
    return checks.find_duplicate_lines(read_dataset(spark, data_dir, "invoice_lines"))


def schema_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that exceed the model's declared column sizes."""
    return checks.find_oversized_values(read_dataset(spark, data_dir, "invoice_lines"))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median price."""
    return checks.find_price_outliers(read_valid_lines(spark, data_dir), factor)


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction keys in staging, distinguishing exact duplicates from conflicting versions."""
    return reconciliation.repeated_keys(read_dataset(spark, data_dir, "staged_lines"))


def staging_reconciliation(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count matched, changed, missing and unexpected staging keys per batch, with source and staged amounts."""
    staged_df = read_dataset(spark, data_dir, "staged_lines")
    return reconciliation.reconcile(
        read_valid_lines(spark, data_dir), staged_df, batch_size
    )


def source_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staged rows by country and eligibility for the dimension and fact tables."""
    return reconciliation.summarize_eligibility_by_tag(
        read_dataset(spark, data_dir, "staged_lines")
    )


def model_audit(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Audit the fact and dimension tables against staging, using ``lake_root`` if given, else the exported model."""
    if lake_root:
        return audit.audit_model(open_lake(spark, lake_root))
    lines_df = add_batch_origin(
        filter_valid_lines(read_dataset(spark, data_dir, "model_staging"))
    )
    return audit.audit_tables(
        read_exported_model(spark, data_dir), lines_df, REPORTING_DATE
    )
