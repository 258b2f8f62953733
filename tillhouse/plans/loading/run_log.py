"""Append-only log of load runs. Each run adds one row when it starts and one when it ends."""

import json
import logging
import traceback
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import __version__
from tillhouse.functions.times import timestamp_literal, seconds_between
from tillhouse.operators.combine import create_literal_df
from tillhouse.operators.dedup import first_per_key
from tillhouse.schemas import RUN_LOG
from tillhouse.sources.table import Table

RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

logger = logging.getLogger(__name__)


@dataclass
class Run:
    """Log entry for one run. The job fills in the row counts as they become available.

    ``rows_inserted`` counts the lines that the run staged, ``rows_updated`` the existing dimension rows it changed.
    """

    execution_id: int
    job_name: str
    execution_type: str
    start_time: datetime
    execution_context: dict = field(default_factory=dict)
    status: str = RUNNING
    end_time: datetime | None = None
    rows_processed: int | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None
    rows_rejected: int | None = None
    error_message: str | None = None
    error_details: str | None = None


class RunLog:
    """Reads and writes the run log. Each write is labelled with the highest execution id it contains."""

    def __init__(self, table: Table, clock: Callable[[], datetime]):
        self.table = table
        self._clock = clock

    def read(self) -> DataFrame:
        """Return the latest entry for each run. A run whose process died stays RUNNING."""
        return first_per_key(
            self.table.read(), ["execution_id"], [F.desc_nulls_last("end_time")]
        )

    @contextmanager
    def run(
        self, job_name: str, execution_type: str, context: dict | None = None
    ) -> Iterator[Run]:
        """Log the block as RUNNING on entry and COMPLETED on success. On error, log it as FAILED and re-raise."""
        run = Run(
            self._next_id(),
            job_name,
            execution_type,
            self._clock(),
            dict(context or {}),
        )
        self._write(run)
        try:
            yield run
            run.status = COMPLETED
        except BaseException as error:
            run.status, run.error_message = FAILED, str(error)
            run.error_details = json.dumps(
                {"type": type(error).__name__, "traceback": traceback.format_exc()}
            )
            raise
        finally:
            run.end_time = self._clock()
            self._write(run)

    def log_batches(
        self, run: Run, batches: DataFrame, first_batch: int, last_batch: int
    ) -> None:
        """Append a COMPLETED entry for each batch that a finished run loaded, with its row range and counts."""
        first_id = self._next_id()
        entries = batches.select(
            (F.col("batch_number") - first_batch + first_id).alias("execution_id"),
            F.lit(run.job_name).alias("job_name"),
            F.concat(F.lit("BATCH_"), "batch_number").alias("execution_type"),
            timestamp_literal(run.start_time).alias("start_time"),
            timestamp_literal(run.end_time).alias("end_time"),
            F.lit(COMPLETED).alias("status"),
            F.col("rows_read").alias("rows_processed"),
            "rows_inserted",
            "rows_rejected",
            F.to_json(F.struct("batch_number", "start_row", "end_row")).alias(
                "execution_context"
            ),
        )
        self._append(entries, first_id + last_batch - first_batch)

    def _next_id(self) -> int:
        return max(self.table.last_increment(), 0) + 1

    def _write(self, run: Run) -> None:
        entry = asdict(run) | {"execution_context": json.dumps(run.execution_context)}
        self._append(
            create_literal_df(self.table.spark, [entry], RUN_LOG), run.execution_id
        )
        logger.info(
            "run %s, %s %s: %s",
            run.execution_id,
            run.job_name,
            run.execution_type,
            run.status,
        )

    def _append(self, entries: DataFrame, max_execution_id: int) -> None:
        spark_context = self.table.spark.sparkContext
        metadata_columns = {
            "duration_seconds": seconds_between("start_time", "end_time"),
            "job_version": F.lit(__version__),
            "application_id": F.lit(spark_context.applicationId),
            "executed_by": F.lit(spark_context.sparkUser()),
        }
        self.table.append(entries.withColumns(metadata_columns), str(max_execution_id))
