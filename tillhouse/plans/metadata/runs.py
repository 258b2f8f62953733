"""Job monitoring over a run log with one row per run, such as ``Lake.run_log.read()``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.text import get_json_integer, parse_json_strict
from tillhouse.functions.times import truncate_to_day, seconds_between
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.intervals import merge_intervals
from tillhouse.operators.joins import as_of_join, salted_join
from tillhouse.operators.ranking import compute_exact_percentiles, top_k
from tillhouse.plans.loading.run_log import COMPLETED, FAILED, RUNNING

_JOB_KEY = ["job_name", "execution_type"]


def _duration_seconds() -> Column:
    return seconds_between("start_time", "end_time")


def _has_status(status: str) -> Column:
    return F.col("status") == status


def recent_runs(log_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently started runs with their durations. An empty log returns no rows."""
    output_columns = (
        "execution_type",
        "status",
        "start_time",
        "end_time",
        "rows_processed",
        "rows_inserted",
        "error_message",
    )
    latest_df = top_k(
        log_df.select("execution_id", *output_columns),
        [F.desc("start_time"), F.desc("execution_id")],
        limit,
    )
    return latest_df.withColumn("duration_seconds", _duration_seconds())


def get_current_job_states(log_df: DataFrame) -> DataFrame:
    """Return the latest run, attempt counts and ``ever_completed`` flag for each job and execution type."""
    latest_run = F.max(
        F.struct("start_time", "execution_id", "status", "end_time", "error_message")
    )
    run_columns = ("execution_id", "status", "start_time", "end_time", "error_message")
    return (
        log_df.groupBy(*_JOB_KEY)
        .agg(
            latest_run.alias("latest"),
            F.count("*").alias("attempts"),
            F.count_if(_has_status(FAILED)).alias("failed_attempts"),
            (F.count_if(_has_status(COMPLETED)) > 0).alias("ever_completed"),
        )
        .select(
            *_JOB_KEY,
            *(f"latest.{name}" for name in run_columns),
            "attempts",
            "failed_attempts",
            "ever_completed",
        )
    )


def compute_daily_job_health(log_df: DataFrame) -> DataFrame:
    """Return run counts by status, rows inserted, cost, and exact median and p95 durations per job and day."""
    group_keys = ["job_name", "run_date"]
    runs_df = log_df.dropna(subset="start_time").withColumns(
        {"run_date": truncate_to_day("start_time"), "seconds": _duration_seconds()}
    )
    daily_totals_df = runs_df.groupBy(*group_keys).agg(
        F.count("*").alias("runs"),
        F.count_if(_has_status(COMPLETED)).alias("completed_runs"),
        F.count_if(_has_status(FAILED)).alias("failed_runs"),
        F.count_if(_has_status(RUNNING)).alias("open_runs"),
        sum_or_zero("rows_inserted").alias("rows_inserted"),
        sum_or_zero("credits_consumed").cast("decimal(38,4)").alias("credits_consumed"),
    )
    completed_df = runs_df.filter(_has_status(COMPLETED) & (F.col("seconds") >= 0))
    percentiles_df = compute_exact_percentiles(
        completed_df, group_keys, "seconds", {"median_seconds": 50, "p95_seconds": 95}
    )
    return daily_totals_df.join(percentiles_df.drop("value_count"), group_keys, "left")


def compute_loaded_ranges(log_df: DataFrame) -> DataFrame:
    """Merge each job's loaded source rows into contiguous ranges, and report the gap before each range.

    Only completed runs whose JSON context has integers ``1 <= start_row <= end_row`` are included.
    """
    context = F.col("context")
    ranges_df = (
        log_df.filter(_has_status(COMPLETED))
        .select(
            "job_name", parse_json_strict(F.col("execution_context")).alias("context")
        )
        .groupBy(
            "job_name",
            get_json_integer(context, "start_row").alias("first_row"),
            get_json_integer(context, "end_row").alias("last_row"),
        )
        # Filter on an aggregate to prevent predicate pushdown, which would duplicate the JSON parsing.
        .agg(
            F.when(F.expr("first_row BETWEEN 1 AND last_row"), F.count("*")).alias(
                "runs"
            )
        )
        .dropna(subset="runs")
    )
    merged_df = merge_intervals(
        ranges_df, ["job_name"], "first_row", "last_row", F.lit(1), ["runs"]
    )
    gap = F.col("first_row") - F.zeroifnull("previous_end") - 1
    return merged_df.select(
        "job_name", "first_row", "last_row", "runs", gap.alias("rows_missing_before")
    )


def apply_run_end_events(log_df: DataFrame, end_events_df: DataFrame) -> DataFrame:
    """Apply end events to the run log, adding ``closed_by`` and ``duration_seconds``.

    Events carry no run ID. Each matches the runs of its job and execution type with the latest start time at or before
    ``ended_at``. The earliest matching event closes those that are still RUNNING. This operation is idempotent.
    """
    join_keys = [*_JOB_KEY, "start_time"]
    joined_df = as_of_join(
        end_events_df,
        log_df.select(*join_keys).distinct(),
        _JOB_KEY,
        "ended_at",
        ["start_time"],
    )
    matched_events_df = joined_df.withColumn(
        "start_time", F.col("match.start_time")
    ).dropna(subset="start_time")
    earliest_events_df = first_per_key(
        matched_events_df, join_keys, ["ended_at", "ending_id"]
    ).select(
        *join_keys,
        F.struct(
            "ending_id", "ended_at", "status", "rows_inserted", "error_message"
        ).alias("ending"),
    )
    if "closed_by" not in log_df.columns:
        log_df = log_df.withColumn("closed_by", F.lit(None).cast("bigint"))

    should_close = _has_status(RUNNING) & F.col("ending").isNotNull()
    updates = {
        "status": F.col("ending.status"),
        "end_time": F.col("ending.ended_at"),
        "rows_inserted": F.col("ending.rows_inserted"),
        "error_message": F.expr(
            "coalesce(nullif(ending.error_message, ''), error_message)"
        ),
        "closed_by": F.col("ending.ending_id"),
    }
    return (
        salted_join(
            log_df, earliest_events_df, join_keys, spread_by="execution_id", how="left"
        )
        .withColumns(
            {
                name: F.when(should_close, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .select(*log_df.columns)
        .withColumn("duration_seconds", _duration_seconds())
    )
