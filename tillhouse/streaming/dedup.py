"""Streaming deduplication that emits each transaction key exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.dedup import first_per_key, filter_new_rows
from tillhouse.plans.loading.fact import get_dedup_order
from tillhouse.plans.loading.progress import TRANSACTION_KEY
from tillhouse.schemas import INPUTS
from tillhouse.sources.compaction import compact_table
from tillhouse.sources.spans import read_position_range, get_position_range
from tillhouse.sources.table import Table
from tillhouse.streaming.increments import for_each_increment


def get_distinct_lines_table(spark: SparkSession, folder: str) -> Table:
    """Return the output table. It is also the deduplication state, so arbitrarily late duplicates are dropped."""
    return Table(spark, f"{folder}/distinct_lines", INPUTS["staged_lines"])


def start_dedup(
    staged_lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the first row per key to the output table. Rows with a null row number have no key and are dropped."""
    output_table = get_distinct_lines_table(staged_lines.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if position_range := get_position_range(batch_df):
            deduplicated = first_per_key(batch_df, TRANSACTION_KEY, get_dedup_order())
            output_table.append(
                filter_new_rows(
                    deduplicated,
                    read_position_range(output_table, position_range, batch_df),
                    TRANSACTION_KEY,
                ),
                position_range.label,
            )

    def compact() -> None:
        compact_table(
            output_table,
            lambda df: df.orderBy("row_number_in_file", "invoice_no", "stock_code"),
        )

    keyed_lines = staged_lines.dropna(subset="row_number_in_file")
    return for_each_increment(
        keyed_lines,
        f"{folder}/checkpoints/distinct_lines",
        process_batch,
        every,
        upkeep=compact,
    )
