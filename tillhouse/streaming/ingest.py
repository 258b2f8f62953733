"""Streaming ingestion. Micro-batches run the same steps as batch loads, so both produce the same lake contents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.loader import validate_lines, load_rows
from tillhouse.plans.loading.upkeep import compact, compact_intake
from tillhouse.plans.loading.uploads import load_uploads, stage_uploads
from tillhouse.session import overridden
from tillhouse.settings import BATCH_SIZE
from tillhouse.sources.landing import lookup_settings, passed_over, stream_upload_folder
from tillhouse.sources.storage import materialize, temporary_scratch
from tillhouse.sources.table import as_only_writer
from tillhouse.streaming.increments import for_each_increment

STREAM_JOB = "STREAMING_ETL"

# Spark's default file open cost is 4 MB, which would limit each task to a few dozen uploads of a few kB each.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "256k"}
# Each micro-batch is small enough to be broadcast, which would eventually send every key through the driver.
_NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def start_line_load(
    lake: Lake, lines: DataFrame, every: str | None = None, batch_size: int = BATCH_SIZE
) -> StreamingQuery:
    """Validate and stage numbered invoice lines, update the fact and dimension tables, and log each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with lake.run_log.run(
            STREAM_JOB, f"INCREMENT_{batch_id}", {"increment": batch_id}
        ) as run:
            load_rows(
                lake, run, validate_lines(materialize(batch_df, lake.spark), batch_size)
            )

    return for_each_increment(
        lines,
        f"{lake.root}/checkpoints/line_load",
        process_batch,
        every,
        upkeep=partial(compact, lake),
    )


def start_upload_ingest(
    lake: Lake, folder: str, every: str | None = None, update_model: bool = False
) -> StreamingQuery:
    """Ingest new CSV files into staging, quarantine and the file log, and optionally update the dimensional model.

    Files skipped by Spark's file source are picked up at startup and, for a continuously running stream, after each
    micro-batch.
    """
    ingest_fn, compact_fn = (
        (load_uploads, compact) if update_model else (stage_uploads, compact_intake)
    )
    spark_conf = (
        lookup_settings(lake.spark, lake.root) | _SMALL_FILES_CONF | _NO_BROADCAST_CONF
    )

    def ingest_skipped_files() -> None:
        uploads = materialize(passed_over(lake.spark, folder, lake.file_log.read()))
        if not uploads.isEmpty():
            ingest_fn(lake, uploads)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with overridden(lake.spark, spark_conf):
            ingest_fn(lake, batch_df)
            if every:
                ingest_skipped_files()

    with overridden(lake.spark, spark_conf):
        with as_only_writer(), temporary_scratch(lake.spark):
            ingest_skipped_files()
        upload_stream = stream_upload_folder(lake.spark, folder)
        checkpoint = f"{lake.root}/checkpoints/uploads"
        return for_each_increment(
            upload_stream,
            checkpoint,
            process_batch,
            every,
            upkeep=partial(compact_fn, lake),
        )


def reconcile_product_totals(lake: Lake) -> DataFrame:
    """Join each product's fact row count to its dimension metrics to monitor consistency between the tables."""
    fact_counts = (
        lake.transactions.read()
        .groupBy("stock_code")
        .agg(F.count("*").alias("fact_rows"))
    )
    metric_columns = (
        "total_quantity_sold",
        "total_revenue",
        "unique_customers",
        "last_sale_date",
    )
    return (
        lake.products.read()
        .join(fact_counts, "stock_code")
        .select("stock_code", "description", "fact_rows", *metric_columns)
    )
