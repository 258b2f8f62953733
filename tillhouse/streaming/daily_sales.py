"""Streaming aggregation of sales and returns by day and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.lines import is_return, is_sale
from tillhouse.functions.money import sum_or_zero, total
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.merge import prefer_new, upsert
from tillhouse.plans.loading.cleaning import filter_valid_lines
from tillhouse.schemas import MONEY, Columns
from tillhouse.session import overridden
from tillhouse.sources.table import Table
from tillhouse.streaming.increments import for_each_increment

_KEY_SCHEMA: Columns = {"sale_date": "date", "country": "string"}
_METRICS_SCHEMA: Columns = {
    "sale_lines": "bigint",
    "items_sold": "bigint",
    "revenue": MONEY,
    "return_lines": "bigint",
    "return_value": MONEY,
}


def get_daily_sales_table(spark: SparkSession, folder: str) -> Table:
    """Return the daily sales table used by dashboards."""
    return Table(spark, f"{folder}/daily_sales", _KEY_SCHEMA | _METRICS_SCHEMA)


def aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate valid sales and returns by day and country. Accepts streaming or batch input."""
    return (
        filter_valid_lines(lines)
        .groupBy(truncate_to_day("invoice_date").alias("sale_date"), "country")
        .agg(
            F.count_if(is_sale()).alias("sale_lines"),
            sum_or_zero(F.when(is_sale(), F.col("quantity"))).alias("items_sold"),
            total(F.when(is_sale(), F.col("total_amount"))).alias("revenue"),
            F.count_if(is_return()).alias("return_lines"),
            total(F.when(is_return(), F.abs("total_amount"))).alias("return_value"),
        )
    )


def start_daily_sales(
    lines: DataFrame, folder: str, every: str | None = None, state_partitions: int = 4
) -> StreamingQuery:
    """Upsert totals into the daily sales table. Late lines update the totals for their invoice date.

    The state store holds one row per day and country. Each micro-batch emits the full updated totals for the affected
    days, so the upsert is idempotent. State size does not depend on the number of lines, so the query uses a few
    partitions rather than one state store per shuffle partition of a large cluster.
    """
    table = get_daily_sales_table(lines.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(
            upsert(
                table.read(),
                batch_df,
                list(_KEY_SCHEMA),
                dict.fromkeys(_METRICS_SCHEMA, prefer_new),
            ),
            str(batch_id),
        )

    with overridden(
        lines.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        checkpoint = f"{folder}/checkpoints/daily_sales"
        return for_each_increment(
            aggregate_daily_totals(lines),
            checkpoint,
            process_batch,
            every,
            "update",
            numbered=table,
        )
