"""Alerts for bursts of failed runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.combine import union_all
from tillhouse.operators.intervals import merge_intervals
from tillhouse.plans.loading.run_log import FAILED
from tillhouse.schemas import TIMESTAMP, Columns
from tillhouse.sources.compaction import compact_table
from tillhouse.sources.partitions import BucketedTable
from tillhouse.streaming.increments import for_each_increment

_BURST_SCHEMA: Columns = {
    "job_name": "string",
    "first_failure": TIMESTAMP,
    "last_failure": TIMESTAMP,
    "failures": "bigint",
    "rows_affected": "bigint",
}

# Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so a burst's gap-padded day range is stored as integers.
_DAY_RANGE_SCHEMA: Columns = {"first_day": "int", "last_day": "int"}


def _bucket_by_first_day(buckets: int) -> Column:
    return F.pmod(F.unix_date(truncate_to_day("first_failure")), F.lit(buckets))


def get_alerts_table(spark: SparkSession, folder: str) -> BucketedTable:
    """Return the table of failure bursts that meet the alert threshold."""
    return BucketedTable(
        spark, f"{folder}/failure_alerts", _BURST_SCHEMA, _bucket_by_first_day
    )


def start_failure_alerts(
    runs: DataFrame,
    folder: str,
    every: str | None = None,
    max_gap: timedelta = timedelta(minutes=10),
    min_failures: int = 3,
) -> StreamingQuery:
    """Report each burst of at least ``min_failures`` failed runs of a job that start at most ``max_gap`` apart.

    All bursts are stored, including those below the threshold, but individual failures are not. Each new failure is
    merged in as a zero-length interval, so a late row can extend a burst or join two. Only bursts whose gap-padded
    day range covers a new failure are merged, and only the buckets for their start days are rewritten.
    """
    alerts = get_alerts_table(runs.sparkSession, folder)
    bursts = BucketedTable(
        runs.sparkSession,
        f"{folder}/failure_bursts",
        _BURST_SCHEMA,
        _bucket_by_first_day,
        _DAY_RANGE_SCHEMA,
    )
    gap = F.expr(f"INTERVAL {max_gap // timedelta(microseconds=1)} MICROSECONDS")
    padded_bounds = F.col("first_failure") - gap, F.col("last_failure") + gap
    day_range_columns = {
        name: F.unix_date(bound.cast("date"))
        for name, bound in zip(_DAY_RANGE_SCHEMA, padded_bounds)
    }

    def merge_failures(failures: DataFrame, batch_id: int) -> None:
        failure_days = failures.agg(
            F.collect_set(F.unix_date(truncate_to_day("first_failure")))
        ).first()[0] or [0]
        is_candidate = (F.col("last_day") >= min(failure_days)) & (
            F.col("first_day") <= max(failure_days)
        )
        is_candidate &= F.exists(
            F.lit(failure_days),
            lambda day: day.between(F.col("first_day"), F.col("last_day")),
        )
        intervals = (
            bursts.read()
            .filter(is_candidate)
            .select(*_BURST_SCHEMA)
            .unionByName(failures)
        )
        buckets = bursts.touched_by(intervals)
        sum_columns = ["failures", "rows_affected"]
        merged = merge_intervals(
            intervals, ["job_name"], "first_failure", "last_failure", gap, sum_columns
        ).withColumns(day_range_columns)
        updated_bursts = union_all(
            [bursts.read(partitions=buckets).filter(~is_candidate), merged]
        )
        bursts.overwrite(buckets, bursts.gathered(updated_bursts), str(batch_id))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > bursts.last_increment():
            merge_failures(batch_df, batch_id)
        if batch_id > alerts.last_increment():
            buckets = [
                name.partition("=")[2]
                for _, name in bursts.live_partitions(bursts.history()[-1:])
            ]
            reportable_bursts = bursts.read(partitions=buckets).filter(
                F.col("failures") >= min_failures
            )
            alerts.overwrite(buckets, reportable_bursts, str(batch_id))

    def compact() -> None:
        for table in (bursts, alerts):
            compact_table(table, table.gathered)

    failed_runs = runs.filter(
        (F.col("status") == FAILED) & F.col("start_time").isNotNull()
    )
    failure_intervals = failed_runs.select(
        "job_name", "start_time", "start_time", F.lit(1), F.zeroifnull("rows_processed")
    )
    checkpoint = f"{folder}/checkpoints/failure_alerts"
    return for_each_increment(
        failure_intervals.toDF(*_BURST_SCHEMA),
        checkpoint,
        process_batch,
        every,
        upkeep=compact,
        numbered=bursts,
    )
