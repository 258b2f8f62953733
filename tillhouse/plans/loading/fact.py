"""The transaction fact table: one row per staged line, clustered by invoice date and country."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.lines import (
    is_fact_eligible,
    is_guest,
    is_sale,
    line_amount,
    transaction_id,
)
from tillhouse.functions.money import total
from tillhouse.functions.times import (
    truncate_to_day,
    timestamp_literal,
    truncate_to_month,
    day_of_week,
)
from tillhouse.operators.dedup import first_per_key, filter_new_rows
from tillhouse.sources.partitions import PartitionedTable
from tillhouse.sources.spans import read_position_range, get_position_range
from tillhouse.sources.table import Table

# Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so the day and month are also stored as dates.
_HELPER_COLUMNS = {
    "row_number_in_file": "bigint",
    "invoice_day": "date",
    "invoice_period": "date",
}
# Row position is the last clustering column, so a skewed (timestamp, country) pair can still span several files.
_CLUSTER_ORDER = ["invoice_date", "country", "row_number_in_file"]


def get_fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the fact table at ``path``, partitioned by month."""
    return PartitionedTable(
        spark,
        path,
        schemas.TRANSACTIONS,
        _HELPER_COLUMNS,
        partition_by=["invoice_period"],
    )


def has_key_and_nonzero_quantity() -> Column:
    """Check that a staged row has a position (required for its key) and a non-zero quantity."""
    return F.col("row_number_in_file").isNotNull() & (F.col("quantity") != 0)


def get_dedup_order() -> list[Column]:
    """Return the deduplication sort order: earliest load first, with the other columns ascending as tiebreakers."""
    col_names = dict.fromkeys(
        ["load_timestamp", *schemas.SOURCE, *schemas.LOAD_METADATA]
    )
    return [F.asc_nulls_last(name) for name in col_names]


def append_transactions(table: Table, staged_df: DataFrame, now: datetime) -> DataFrame:
    """Deduplicate eligible rows, then append and return those not yet in the table. Idempotent for any input."""
    eligible_df = _filter_fact_eligible(staged_df)
    position_range = get_position_range(eligible_df)
    if position_range is None:
        return table.read([])
    deduped_df = first_per_key(
        _add_transaction_id(eligible_df), ["transaction_id"], get_dedup_order()
    )
    return append_new_transactions(
        table,
        filter_new_rows(
            deduped_df, read_position_range(table, position_range), ["transaction_id"]
        ),
        now,
        position_range.label,
    )


def append_new_transactions(
    table: Table, staged_df: DataFrame, now: datetime, label: str = ""
) -> DataFrame:
    """Append staged rows whose keys are known to be unique and new, skipping the deduplication shuffle."""
    return table.append(prepare_transactions_for_write(staged_df, now), label)


def prepare_transactions_for_write(staged_df: DataFrame, now: datetime) -> DataFrame:
    """Cluster staged rows, apply ``derive_transactions``, and add the date helper and audit columns.

    Deriving the columns after the shuffle and sort halves the data those steps process.
    """
    repartitioned_df = staged_df.repartitionByRange(*_CLUSTER_ORDER)
    transactions = derive_transactions(
        sorted_for_files(
            repartitioned_df.withColumn(
                "invoice_period", truncate_to_month("invoice_date")
            )
        )
    )
    return transactions.withColumns(
        {"invoice_day": truncate_to_day("invoice_date")}
        | dict.fromkeys(schemas.AUDIT, timestamp_literal(now))
    )


def derive_transactions(staged_df: DataFrame) -> DataFrame:
    """Filter staged rows to those eligible for the fact table and add its derived columns."""
    return _add_transaction_id(_filter_fact_eligible(staged_df)).withColumns(
        {
            "total_amount": line_amount(),
            "invoice_year": F.year(truncate_to_day("invoice_date")),
            "invoice_month": F.month(truncate_to_day("invoice_date")),
            "invoice_day_of_week": day_of_week("invoice_date"),
            "transaction_type": F.when(is_sale(), "SALE").otherwise("RETURN"),
            "is_guest_purchase": is_guest(),
            "source_file": F.col("file_name"),
        }
    )


def clustered(transactions: DataFrame) -> DataFrame:
    """Repartition and sort stored transactions by the clustering columns for compaction."""
    return sorted_for_files(transactions.repartitionByRange(*_CLUSTER_ORDER))


def sorted_for_files(transactions: DataFrame) -> DataFrame:
    """Sort each partition in clustering order. This is sufficient for rows read from already clustered files."""
    return transactions.sortWithinPartitions("invoice_period", *_CLUSTER_ORDER)


def _filter_fact_eligible(staged_df: DataFrame) -> DataFrame:
    return staged_df.filter(is_fact_eligible() & has_key_and_nonzero_quantity())


def _add_transaction_id(staged_df: DataFrame) -> DataFrame:
    """Add ``transaction_id``, including any ``feed`` name because feeds are numbered independently of the main source.

    A feed can also deliver several lines for one position, so underscores in its ID parts are escaped to avoid
    collisions.
    """
    if "feed" not in staged_df.columns:
        return staged_df.withColumn("transaction_id", transaction_id())
    id_parts = ("invoice_no", "stock_code", "string(row_number_in_file)", "feed")
    feed_transaction_id = F.concat_ws(
        "_",
        *(
            F.expr(f"replace(replace({part}, '%', '%25'), '_', '%5F')")
            for part in id_parts
        ),
    )
    return staged_df.withColumn(
        "transaction_id",
        F.when(F.col("feed") != "", feed_transaction_id).otherwise(transaction_id()),
    )


def read_date_range(table: Table, start_date: date, end_date: date) -> DataFrame:
    """Read transactions in an inclusive date range, using partition pruning by month and data skipping by day."""
    partition_filter = F.col("invoice_period").between(
        start_date.replace(day=1).isoformat(), end_date.isoformat()
    )
    return table.read().filter(
        partition_filter
        & F.col("invoice_day").between(start_date.isoformat(), end_date.isoformat())
    )


def compute_daily_net_totals(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count, net quantity and net amount per day and country."""
    return transactions.groupBy("invoice_day", "country").agg(
        F.count("*").alias("transactions"),
        F.sum("quantity").alias("net_quantity"),
        total("total_amount").alias("net_amount"),
    )
