"""Data lake layout: four layers of tables under a single root directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.times import utc_now
from tillhouse.operators.combine import combine_summaries
from tillhouse.plans.loading.dimensions import DIMENSIONS
from tillhouse.plans.loading.fact import get_fact_table
from tillhouse.plans.loading.run_log import Run, RunLog
from tillhouse.plans.loading.stored_dimension import StoredDimension
from tillhouse.settings import REPORTING_DATE
from tillhouse.sources.partitions import BucketedTable, bucket_by_hash
from tillhouse.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    make_scratch_folder,
    temporary_scratch,
)
from tillhouse.sources.table import Table, as_only_writer

RAW, PROCESSED, ANALYTICS, METADATA = LAYERS = (
    "raw_data",
    "processed_data",
    "analytics",
    "metadata",
)

# Lineage columns: the feed that a row's position is relative to, and the delivery it was ingested from.
_ORIGIN_COLUMNS = {
    "feed": "string",
    "delivered_at": schemas.TIMESTAMP,
    "delivery_id": "bigint",
}
_FILE_PATH_COLUMNS = {"file_path": "string"}

MAIN_FEED, MAIN_BUCKET = "", 0


def _bucket_by_feed(buckets: int) -> Column:
    """Bucket rows by feed, reserving a bucket for the main feed so uploads are never checked against it."""
    return F.when(F.col("feed") == MAIN_FEED, MAIN_BUCKET).otherwise(
        bucket_by_hash("feed")(buckets) + 1
    )


class Lake:
    """Handles to all tables in the lake. Construction performs no I/O; a table is empty until its first write.

    ``as_of`` is the reference date for customer recency and defaults to the current date from ``clock``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: date | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock
        self._as_of = as_of
        raw_path, processed_path, analytics_path, metadata_path = (
            f"{self.root}/{layer}" for layer in LAYERS
        )

        self.staging = BucketedTable(
            spark,
            f"{raw_path}/staging",
            schemas.STAGING,
            _bucket_by_feed,
            _ORIGIN_COLUMNS,
        )
        self.load_errors = BucketedTable(
            spark,
            f"{raw_path}/load_errors",
            schemas.LOAD_ERRORS,
            _bucket_by_feed,
            _ORIGIN_COLUMNS,
        )
        self.file_log = BucketedTable(
            spark,
            f"{raw_path}/file_processing_log",
            schemas.FILE_PROCESSING_LOG,
            bucket_by_hash("file_name"),
            _FILE_PATH_COLUMNS,
        )

        self.transactions = get_fact_table(spark, f"{processed_path}/transactions")
        self.dimensions = tuple(
            StoredDimension(spark, processed_path, dim, lambda: self.as_of)
            for dim in DIMENSIONS
        )
        self.products, self.customers, self.countries = self.dimensions
        for table in (self.staging, self.transactions, *self.ledgers()):
            table.compression = HIGH_COMPRESSION_CODEC

        self.views = {
            name: Table(spark, f"{analytics_path}/{name}", schema)
            for name, schema in schemas.VIEWS.items()
        }
        self.views["returns_analysis"].stored_columns |= schemas.UNITS_SOLD
        self.releases = Table(
            spark, f"{metadata_path}/view_releases", schemas.VIEW_RELEASES
        )

        self.run_log = RunLog(
            Table(spark, f"{metadata_path}/run_log", schemas.RUN_LOG), clock
        )
        self.catalog = Table(
            spark, f"{metadata_path}/data_catalog", schemas.DATA_CATALOG
        )
        self.lineage = Table(
            spark, f"{metadata_path}/data_lineage", schemas.DATA_LINEAGE
        )
        self.quality_metrics = Table(
            spark, f"{metadata_path}/quality_metrics", schemas.QUALITY_METRICS
        )
        self.user_activity = Table(
            spark, f"{metadata_path}/user_activity", schemas.USER_ACTIVITY
        )

    @property
    def as_of(self) -> date:
        """The reference date for recency calculations."""
        return self._as_of or self.clock().date()

    @contextmanager
    def writing(
        self, job_name: str, kind: str, context: dict | None = None
    ) -> Iterator[Run]:
        """Start a logged run with exclusive write access to the lake, and clean up its scratch space on exit."""
        with as_only_writer(), temporary_scratch(self.spark), self.run_log.run(
            job_name, kind, context
        ) as run:
            yield run

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return the published tables, keyed by (layer, name)."""
        tables = [self.staging, self.load_errors, self.file_log, self.transactions]
        tables += [stored_dim.table for stored_dim in self.dimensions]
        tables += [
            self.run_log.table,
            self.catalog,
            self.lineage,
            self.quality_metrics,
            self.user_activity,
        ]
        return {tuple(table.path.split("/")[-2:]): table for table in tables}

    def ledgers(self) -> list[Table]:
        """Return the ledger tables used to maintain distinct counts for all dimensions."""
        return [
            ledger
            for stored_dim in self.dimensions
            for ledger in stored_dim.ledgers.values()
        ]

    def summary(self) -> DataFrame:
        """Return a single row with the row counts of the staging, fact and three dimension tables."""
        tables = {"staging_records": self.staging, "transactions": self.transactions}
        tables |= {
            stored_dim.dimension.name: stored_dim for stored_dim in self.dimensions
        }
        return combine_summaries(
            *(
                table.read().agg(F.count("*").alias(name))
                for name, table in tables.items()
            )
        )


def open_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """Open the lake at ``root`` as of the reporting date, or create a session-scoped lake if no root is given."""
    return Lake(spark, root or make_scratch_folder(spark, "lake"), REPORTING_DATE)
