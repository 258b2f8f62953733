"""Load pipeline: validate, stage, append to the fact table, upsert the dimensions, and log the run.

Every step is idempotent, so any failed load can be recovered by rerunning it.
"""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import batch_number, is_valid
from tillhouse.functions.money import safe_divide
from tillhouse.operators.combine import combine_summaries
from tillhouse.plans.loading.cleaning import (
    add_raw_fields,
    parse_fields,
    add_error_columns,
    flag_malformed_rows,
    add_raw_data_json,
)
from tillhouse.plans.loading.lake import MAIN_BUCKET, MAIN_FEED, Lake
from tillhouse.plans.loading.model import update_model
from tillhouse.plans.loading.progress import batch_counts
from tillhouse.plans.loading.run_log import COMPLETED, Run
from tillhouse.plans.loading.staging import Delivery, ingest_delivery, add_batch_origin
from tillhouse.schemas import INPUTS, MALFORMED_RECORD, SOURCE_TEXT, conform_to_schema
from tillhouse.settings import BATCH_SIZE
from tillhouse.sources.spans import PositionRange
from tillhouse.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    temporary_scratch,
)
from tillhouse.sources.table import as_only_writer

SOURCE_JOB = "INCREMENTAL_ETL"
FEED_JOB = "OUTLET_FEED_LOAD"
NO_NEW_DATA_MESSAGE = "No new data to load"

_BIGINT_RANGE = range(-(1 << 63), 1 << 63)


class BatchRange(NamedTuple):
    """An inclusive range of batches. Batch 1 covers row positions 1 to ``size``."""

    first: int
    last: int
    size: int = BATCH_SIZE

    @property
    def span(self) -> PositionRange:
        """The range of row positions covered by these batches."""
        return PositionRange(
            max((self.first - 1) * self.size + 1, _BIGINT_RANGE[0]),
            min(self.last * self.size, _BIGINT_RANGE[-1]),
        )

    def window(self, source: DataFrame) -> DataFrame:
        """Filter the source to these batches. The predicate is pushed down so the scan skips other rows."""
        return source.filter(self.span.holds_row())


def plan_runs(
    source: DataFrame, runs: int, batch_size: int = BATCH_SIZE
) -> list[BatchRange]:
    """Split the source into ``runs`` ranges of whole batches, or fewer if there are not enough batches."""
    if runs < 1 or batch_size < 1:
        raise ValueError("runs and batch_size must be at least 1")
    first_batch, last_batch = source.agg(
        F.min(batch_number(batch_size)), F.max(batch_number(batch_size))
    ).first()
    if first_batch is None:
        return []
    boundaries = sorted(
        {
            first_batch + (last_batch - first_batch + 1) * i // runs
            for i in range(runs + 1)
        }
    )
    return [
        BatchRange(start, next_start - 1, batch_size)
        for start, next_start in pairwise(boundaries)
    ]


def stage_rows(
    lake: Lake, run: Run, validated_df: DataFrame, delivery: Delivery | None = None
) -> None:
    """Stage or quarantine validated rows using ``ingest_delivery``, and record the counts on ``run``."""
    result = ingest_delivery(lake, validated_df, delivery)
    run.rows_processed = result.rows_read
    run.rows_rejected = result.rows_rejected
    run.rows_inserted = result.rows_staged
    run.execution_context["last_row_read"] = result.last_row
    if not result.rows_staged:
        run.error_message = NO_NEW_DATA_MESSAGE


def load_rows(
    lake: Lake, run: Run, validated_df: DataFrame, delivery: Delivery | None = None
) -> None:
    """Stage validated rows, update the fact and dimension tables, and record the counts on ``run``."""
    stage_rows(lake, run, validated_df, delivery)
    run.rows_updated = update_model(lake)


def _has_text_schema(lines_df: DataFrame) -> bool:
    return SOURCE_TEXT.items() <= dict(lines_df.dtypes).items()


def validate_lines(lines_df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add error and lineage columns to numbered main-source lines, typed or all-string. Strings are parsed once."""
    if not _has_text_schema(lines_df):
        typed_df = add_raw_data_json(
            add_raw_fields(conform_to_schema(lines_df, INPUTS["invoice_lines"]))
        )
        return add_batch_origin(add_error_columns(typed_df), batch_size)
    malformed_record = (
        F.col(MALFORMED_RECORD)
        if MALFORMED_RECORD in lines_df.columns
        else F.lit(None).cast("string")
    )
    raw_data = F.nvl2(
        malformed_record,
        F.to_json(F.struct(malformed_record.alias("line"))),
        F.col("raw_data_json"),
    )
    typed_df = add_raw_data_json(parse_fields(lines_df, whole_seconds=False))
    flagged_df = typed_df.withColumns(
        {"raw_data_json": raw_data, "is_malformed": malformed_record.isNotNull()}
    )
    materialized_df = materialize(flagged_df, compression=HIGH_COMPRESSION_CODEC)
    return add_batch_origin(
        flag_malformed_rows(add_error_columns(materialized_df)), batch_size
    )


def validate_feed(
    raw_df: DataFrame, feed: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Parse a feed's raw rows and add error and lineage columns. ``receipt_id`` defines the arrival order."""
    typed_df = materialize(add_raw_data_json(parse_fields(raw_df)))
    return add_batch_origin(
        add_error_columns(typed_df), batch_size, feed, F.col("receipt_id")
    )


def load_feed(
    lake: Lake, raw_df: DataFrame, feed: str, batch_size: int = BATCH_SIZE
) -> Run:
    """Load raw rows from a named feed. A row position may be redelivered, either unchanged or corrected."""
    if feed == MAIN_FEED:
        raise ValueError(
            "a feed needs a name, which keeps its positions apart from those of the main source"
        )
    with lake.writing(FEED_JOB, "TRIGGERED", {"feed": feed}) as run:
        load_rows(lake, run, validate_feed(raw_df, feed, batch_size))
    return run


class Loader:
    """Loads a source of numbered lines into a lake, in batches of ``batch_size`` row positions.

    The source may be typed or all-string, and its row positions must be unique. Loads are idempotent, and batches
    can be loaded in any order and grouping.
    """

    def __init__(self, lake: Lake, source: DataFrame, batch_size: int = BATCH_SIZE):
        if batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        self.lake = lake
        self.source = source.select(
            *INPUTS["invoice_lines"], *{MALFORMED_RECORD} & set(source.columns)
        )
        self.batch_size = batch_size

    def load_batch(self, batch: int) -> Run:
        """Load one batch."""
        return self.load_range(batch, batch)

    def load_next(self) -> Run | None:
        """Load the batch returned by ``next_batch``, if any."""
        batch = self.next_batch()
        return None if batch is None else self.load_batch(batch)

    def load_range(self, first_batch: int, last_batch: int) -> Run:
        """Load consecutive batches as one run."""
        return self._load(first_batch, last_batch, log_each_batch=False)

    def load_all(self, runs: int = 1) -> list[Run]:
        """Load the whole source in the given number of runs. This also fills gaps left by earlier loads."""
        return [
            self.load_range(batch_range.first, batch_range.last)
            for batch_range in plan_runs(self.source, runs, self.batch_size)
        ]

    def backfill(self, first_batch: int, last_batch: int) -> Run:
        """Load consecutive batches as one run, and write a separate log entry for each batch."""
        return self._load(first_batch, last_batch, log_each_batch=True)

    def last_row_read(self) -> int:
        """Return the high-water mark: the highest row position read by a completed run, or 0 if there is none.

        It comes from the run log rather than staging, so a batch that ends in rejected rows is not retried forever.
        """
        runs_df = self.lake.run_log.table.read().filter(
            (F.col("job_name") == SOURCE_JOB) & (F.col("status") == COMPLETED)
        )
        position = F.get_json_object("execution_context", "$.last_row_read").cast(
            "bigint"
        )
        return runs_df.agg(F.max(position)).first()[0] or 0

    def next_batch(self) -> int | None:
        """Return the batch number of the first source row after ``last_row_read``, or None if there is none.

        The rest of the source is scanned only if the next ``batch_size`` positions contain no rows.
        """
        position = F.col("row_number_in_file")
        high_water_mark = self.last_row_read()
        pending_df = self.source.filter(position > high_water_mark)
        lookahead_df = pending_df.filter(
            position <= min(high_water_mark + self.batch_size, _BIGINT_RANGE[-1])
        )
        return (
            (pending_df if lookahead_df.isEmpty() else lookahead_df)
            .agg(F.min(batch_number(self.batch_size)))
            .first()[0]
        )

    def status(self) -> DataFrame:
        """Return one row with table row counts, the last row read, the next batch and its range, and percent staged.

        ``skipped_batches`` counts the batches up to the last row read that have valid lines missing from staging, and
        ``first_skipped_batch`` is the first of them. ``load_next`` does not revisit those batches; ``load_all`` does.
        """
        source_stats_df = self.source.agg(
            F.count("*").alias("source_rows"),
            F.max("row_number_in_file").alias("_last_row"),
        )
        next_batch = F.lit(self.next_batch()).cast("bigint")
        batch_end_row = next_batch * self.batch_size
        progress_cols = {
            "last_processed_row": F.lit(self.last_row_read()).cast("bigint"),
            "next_batch": next_batch,
            "next_start_row": batch_end_row - self.batch_size + 1,
            "next_end_row": F.when(
                next_batch.isNotNull(), F.least(batch_end_row, "_last_row")
            ),
            "progress_pct": safe_divide(
                F.col("staging_records") * 100, F.col("source_rows")
            ),
        }
        return (
            combine_summaries(self.lake.summary(), source_stats_df, self._gaps())
            .withColumns(progress_cols)
            .drop("_last_row")
        )

    def _gaps(self) -> DataFrame:
        batch_col = batch_number(self.batch_size).alias("batch")
        expected_df = self.source.filter(
            F.col("row_number_in_file") <= self.last_row_read()
        )
        typed_df = (
            parse_fields(expected_df, whole_seconds=False)
            if _has_text_schema(expected_df)
            else expected_df
        )
        valid_df = typed_df.filter(is_valid()).select(
            batch_col, F.lit(1).alias("lacking")
        )
        staged_df = self.lake.staging.read(partitions=[MAIN_BUCKET]).select(
            batch_col, F.lit(-1)
        )
        skipped_df = (
            valid_df.union(staged_df)
            .groupBy("batch")
            .agg(F.sum("lacking").alias("lacking"))
            .filter("lacking > 0")
        )
        return skipped_df.agg(
            F.count("*").alias("skipped_batches"),
            F.min("batch").alias("first_skipped_batch"),
        )

    def _load(self, first_batch: int, last_batch: int, log_each_batch: bool) -> Run:
        if last_batch < first_batch:
            raise ValueError(
                f"the range of batches {first_batch} to {last_batch} is empty"
            )
        batch_range = BatchRange(first_batch, last_batch, self.batch_size)
        context = {
            "batch_number": first_batch,
            "start_row": batch_range.span.low,
            "end_row": batch_range.span.high,
        }
        execution_type = (
            f"BATCH_{first_batch}"
            if first_batch == last_batch
            else f"BATCH_{first_batch}_TO_{last_batch}"
        )
        with as_only_writer(), temporary_scratch(self.lake.spark):
            with self.lake.run_log.run(SOURCE_JOB, execution_type, context) as run:
                validated_df = validate_lines(
                    batch_range.window(self.source), self.batch_size
                )
                load_rows(
                    self.lake,
                    run,
                    validated_df,
                    Delivery(batch_range.span, [MAIN_BUCKET], has_repeats=False),
                )
            if log_each_batch:
                self.lake.run_log.log_batches(
                    run, self._batch_entries(validated_df), first_batch, last_batch
                )
        return run

    def _batch_entries(self, validated_df: DataFrame) -> DataFrame:
        """Return per-batch counts of the validated rows just loaded, including how many were inserted into staging."""
        inserted_df = self.lake.staging.read(self.lake.staging.history()[-1:])
        insert_counts_df = inserted_df.groupBy(
            batch_number(self.batch_size).alias("batch_number")
        ).count()
        entries_df = batch_counts(validated_df, self.batch_size).join(
            insert_counts_df, "batch_number", "left"
        )
        return entries_df.withColumn("rows_inserted", F.zeroifnull("count"))
