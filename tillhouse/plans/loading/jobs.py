"""Entry points for load jobs. Each reads its datasets from ``data_dir``.

Jobs that write tables do so under ``lake_root``; without one they use a temporary, session-scoped lake.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.lines import batch_number
from tillhouse.functions.money import sum_or_zero, total
from tillhouse.operators.combine import combine_summaries, union_all
from tillhouse.plans.loading import cleaning, fact, progress, staging, uploads
from tillhouse.plans.loading.dimensions import union_dimensions
from tillhouse.plans.loading.lake import MAIN_FEED, RAW, Lake, open_lake
from tillhouse.plans.loading.loader import (
    BatchRange,
    Loader,
    validate_feed,
    plan_runs,
    stage_rows,
)
from tillhouse.plans.loading.model import update_model
from tillhouse.plans.loading.stored_dimension import StoredDimension
from tillhouse.plans.loading.withdrawal import roll_back_batches
from tillhouse.schemas import (
    AUDIT,
    CUSTOMER_STATUS,
    SOURCE,
    STAGING,
    TRANSACTION_FIELDS,
)
from tillhouse.session import run_concurrently
from tillhouse.settings import BATCH_SIZE, REPORT_END, REPORT_START
from tillhouse.sources.bulk import bulk_load
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.table import APPEND, REPLACE
from tillhouse.sources.uploads import header_layouts, scan_records, with_headers

OUTLET_FEED = "outlet"


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    runs: int = 2,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Load the invoice lines in several logged runs of whole batches, and return the fact table."""
    lake = open_lake(spark, lake_root)
    Loader(lake, read_dataset(spark, data_dir, "invoice_lines"), batch_size).load_all(
        runs
    )
    return lake.transactions.read().select(
        *TRANSACTION_FIELDS, batch_number(batch_size).alias("batch_number")
    )


def load_run_growth(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, runs: int = 2
) -> DataFrame:
    """Load the invoice lines in several runs; return each run's log entry with table row counts before and after."""
    lake = open_lake(spark, lake_root)
    source_df = read_dataset(spark, data_dir, "invoice_lines")
    loader = Loader(lake, source_df)

    def get_row_counts(suffix: str) -> DataFrame:
        summary_df = lake.summary()
        return summary_df.toDF(*(f"{name}_{suffix}" for name in summary_df.columns))

    def load_and_summarize(batch_range: BatchRange) -> DataFrame:
        before_df = get_row_counts("before")
        run = loader.load_range(batch_range.first, batch_range.last)
        log_entry_df = lake.run_log.read().filter(
            F.col("execution_id") == run.execution_id
        )
        log_cols = (
            "execution_id",
            "execution_type",
            "status",
            "rows_processed",
            "rows_inserted",
            "rows_rejected",
        )
        return combine_summaries(
            log_entry_df.select(*log_cols), before_df, get_row_counts("after")
        )

    return union_all(
        [
            load_and_summarize(batch_range)
            for batch_range in plan_runs(source_df, runs) or [BatchRange(1, 1)]
        ]
    )


def backfill_batch_summary(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Load all invoice lines in one run, and report the rows added and cumulative table row counts per batch."""
    lake = open_lake(spark, lake_root)
    source_df = read_dataset(spark, data_dir, "invoice_lines")
    for batch_range in plan_runs(source_df, 1, batch_size):
        Loader(lake, source_df, batch_size).backfill(
            batch_range.first, batch_range.last
        )
    staged_df = lake.staging.read().filter(F.col("feed") == MAIN_FEED)
    return progress.growth_by_batch(source_df, staged_df, batch_size)


def resume_stopped_load(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Resume an interrupted load from its staging table, and report existing and added row counts per batch."""
    lake = open_lake(spark, lake_root)
    staging.import_staging(lake, read_dataset(spark, data_dir, "staged_lines"))
    if not Loader(lake, read_dataset(spark, data_dir, "invoice_lines")).load_all():
        update_model(lake)

    imported_version, *new_versions = (
        version for version in lake.staging.history() if version.mode == APPEND
    )
    existing_keys_df = (
        lake.staging.read([imported_version])
        .select(*progress.TRANSACTION_KEY)
        .dropna()
        .distinct()
    )
    return progress.rows_per_batch(
        {
            "keys_before": existing_keys_df,
            "rows_added": lake.staging.read(new_versions),
            "fact_rows": lake.transactions.read(),
        }
    )


def dimension_labels_load(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, runs: int = 2
) -> DataFrame:
    """Load the invoice lines in several runs, applying categories, country codes and regions after the first.

    Returns the stored labels and revenue of each product and country after the last run.
    """
    lake = open_lake(spark, lake_root)
    source_df = read_dataset(spark, data_dir, "invoice_lines")
    loader = Loader(lake, source_df)
    batch_ranges = plan_runs(source_df, runs)
    for batch_range in batch_ranges[:1]:
        loader.load_range(batch_range.first, batch_range.last)
    run_concurrently(
        spark,
        lambda: lake.products.label(read_dataset(spark, data_dir, "prior_products")),
        lambda: lake.countries.label(read_dataset(spark, data_dir, "prior_countries")),
    )
    for batch_range in batch_ranges[1:]:
        loader.load_range(batch_range.first, batch_range.last)
    dimensions_df = union_dimensions(
        {
            stored.dimension.name.upper(): stored.read()
            for stored in (lake.products, lake.countries)
        }
    )
    return dimensions_df.select(
        "dimension",
        "dimension_key",
        "product_category",
        "country_code",
        "region",
        "total_revenue",
    )


def batch_rollback(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the invoice lines, then roll back every batch that contains a valid line with a negative price.

    Returns the three stored dimensions after the rollback, with the fact row count for each key.
    """
    lake = open_lake(spark, lake_root)
    source_df = read_dataset(spark, data_dir, "invoice_lines")
    Loader(lake, source_df).load_all()
    negative_price_df = cleaning.filter_valid_lines(source_df).filter("unit_price < 0")
    roll_back_batches(
        lake, negative_price_df.select(batch_number().alias("batch_number"))
    )

    def add_fact_row_counts(stored: StoredDimension) -> DataFrame:
        join_key = stored.dimension.key
        counts_df = (
            lake.transactions.read()
            .groupBy(join_key)
            .agg(F.count("*").alias("fact_rows"))
        )
        return counts_df.join(
            stored.read().drop(*AUDIT, *stored.dimension.given_labels),
            join_key,
            "right",
        )

    dimensions_df = union_dimensions(
        {
            stored.dimension.name.upper(): add_fact_row_counts(stored)
            for stored in lake.dimensions
        }
    )
    return dimensions_df.drop("stock_code", "customer_id")


def load_status(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Derive table row counts, the last processed row, progress and the next batch from the staged lines."""
    staged_df, source_df = (
        read_dataset(spark, data_dir, name)
        for name in ("staged_lines", "invoice_lines")
    )
    return progress.staging_status(staged_df, source_df, batch_size)


def dedup_against_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid invoice lines that are not yet staged."""
    source_df, staged_df = (
        read_dataset(spark, data_dir, name)
        for name in ("invoice_lines", "staged_lines")
    )
    return progress.unstaged_lines(source_df, staged_df)


def fact_append_idempotent(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Append the staged lines to the fact table, verify that a second append is a no-op, and return the table."""
    lake = open_lake(spark, lake_root)
    staged_df = read_dataset(spark, data_dir, "staged_lines")
    fact.append_transactions(lake.transactions, staged_df, lake.clock())
    if not fact.append_transactions(
        lake.transactions, staged_df, lake.clock()
    ).isEmpty():
        raise RuntimeError("the staged lines changed while they were being appended")
    return lake.transactions.read().select(*TRANSACTION_FIELDS, "source_file")


def clustered_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORT_START,
    last: date = REPORT_END,
) -> DataFrame:
    """Write all valid lines clustered by date and country, then read back a date range and compute daily totals."""
    lake = open_lake(spark)
    lines_df = staging.add_batch_origin(cleaning.read_valid_lines(spark, data_dir))
    fact.append_new_transactions(lake.transactions, lines_df, lake.clock())
    return fact.compute_daily_net_totals(
        fact.read_date_range(lake.transactions, first, last)
    )


def upsert_products(
    spark: SparkSession, data_dir: str, increments: int = 2
) -> DataFrame:
    """Build the product dimension table with incremental upserts and return it."""
    lake = open_lake(spark)
    return _merge_in_increments(lake, lake.products, data_dir, increments).select(
        *lake.products.dimension.figures
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, increments: int = 2
) -> DataFrame:
    """Build the customer dimension table with incremental upserts and return it, including segment and recency."""
    lake = open_lake(spark)
    customers_df = _merge_in_increments(lake, lake.customers, data_dir, increments)
    return customers_df.select(*lake.customers.dimension.figures, *CUSTOMER_STATUS)


def upsert_countries(
    spark: SparkSession, data_dir: str, increments: int = 2
) -> DataFrame:
    """Build the country dimension table with incremental upserts and return it."""
    lake = open_lake(spark)
    return _merge_in_increments(lake, lake.countries, data_dir, increments).select(
        *lake.countries.dimension.figures
    )


def _merge_in_increments(
    lake: Lake, stored: StoredDimension, data_dir: str, increments: int
) -> DataFrame:
    source_df = read_dataset(lake.spark, data_dir, "invoice_lines")
    for increment, batch_range in enumerate(plan_runs(source_df, increments), start=1):
        stored.merge(
            increment,
            cleaning.filter_valid_lines(batch_range.window(source_df)),
            lake.clock(),
        )
    return stored.read()


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the outlet's raw rows into the model's types and count the unparseable fields in each row."""
    parsed_df = cleaning.parse_fields(read_dataset(spark, data_dir, "csv_rows"))
    return parsed_df.withColumn(
        "unreadable_fields", cleaning.count_unparseable_fields()
    ).drop(cleaning.RAW_FIELDS_COL)


def staging_rows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate, deduplicate and stage the outlet's raw rows, quarantine rejects, and return the staging table."""
    lake = open_lake(spark, lake_root)
    with lake.run_log.run(
        "OUTLET_FEED_STAGING", "TRIGGERED", {"feed": OUTLET_FEED}
    ) as run:
        stage_rows(
            lake,
            run,
            validate_feed(read_dataset(spark, data_dir, "csv_rows"), OUTLET_FEED),
        )
    return lake.staging.read().select(*STAGING)


def quarantine_rows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the outlet's rejected rows to the load errors table; return them with error and resolution status."""
    lake = open_lake(spark, lake_root)
    validated_df = validate_feed(read_dataset(spark, data_dir, "csv_rows"), OUTLET_FEED)
    if delivery := staging.profile_delivery(lake, validated_df):
        staging.quarantine(lake, validated_df, delivery)
    return staging.read_quarantined_rows(lake).selectExpr(
        "delivery_id AS receipt_id",
        "row_number_in_file",
        "error_type",
        "error_column",
        "resolved",
        "raw_data_json",
    )


def batch_reject_counts(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count the outlet's loaded, duplicate and rejected rows per batch."""
    return progress.delivery_counts(
        cleaning.parse_fields(read_dataset(spark, data_dir, "csv_rows")), batch_size
    )


def csv_scan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable uploads as eight string columns, with row positions and a malformed flag."""
    readable_df = with_headers(read_dataset(spark, data_dir, "upload_files")).filter(
        "is_readable"
    )
    return scan_records(readable_df).select(
        "file_id", "row_number_in_file", "is_malformed", *SOURCE
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized header layouts of the uploads, for detecting schema drift."""
    return header_layouts(read_dataset(spark, data_dir, "upload_files"))


def file_audit(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Populate the file processing log for all uploads and return it."""
    lake = open_lake(spark, lake_root)
    uploads.log_files(
        lake,
        uploads.typed_records(read_dataset(spark, data_dir, "upload_files")),
        lake.clock(),
    )
    return lake.file_log.read().select(
        *(name for name in lake.file_log.columns if not name.startswith("processing_"))
    )


def csv_upload_load(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load all uploads into staging, the fact table and the dimensions, and return the staged lines."""
    lake = open_lake(spark, lake_root)
    uploads.load_uploads(lake, read_dataset(spark, data_dir, "upload_files"))
    staged_df = lake.staging.read().filter(F.col("data_source") == uploads.UPLOAD_TAG)
    return staged_df.selectExpr(
        "file_name",
        "row_number_in_file",
        "delivery_id AS file_id",
        *SOURCE,
        "total_amount",
    )


def bulk_append_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged lines to a new table, overwrite it with the source, then append again; summarize each state."""
    raw_dir = f"{open_lake(spark).root}/{RAW}"
    loads = [
        (APPEND, "staged_lines"),
        (REPLACE, "invoice_lines"),
        (APPEND, "staged_lines"),
    ]
    summary_dfs = []
    for load_number, (mode, dataset) in enumerate(loads, start=1):
        table = bulk_load(
            read_dataset(spark, data_dir, dataset).select(*SOURCE),
            raw_dir,
            "bulk_lines",
            mode,
        )
        summary_df = table.read().agg(
            F.lit(load_number).alias("load_number"),
            F.lit(mode).alias("load_mode"),
            F.count("*").alias("row_count"),
            sum_or_zero("quantity").alias("total_quantity"),
            total("unit_price").alias("total_unit_price"),
            F.count_if(F.isnull("description")).alias("null_descriptions"),
        )
        summary_dfs.append(summary_df)
    return union_all(summary_dfs)
