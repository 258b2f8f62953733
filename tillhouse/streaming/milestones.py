"""Track the sale with which each customer first reached each higher value segment.

A late sale can move or retract a milestone, so all sales are retained. They are rarely scanned: daily totals identify
the few days on which a threshold may have been crossed, and only the sales on those days are sorted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.lines import SEGMENT_THRESHOLDS, is_customer_sale
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.running import bucket_by_range, add_preceding_aggregates
from tillhouse.plans.loading.cleaning import filter_valid_lines
from tillhouse.schemas import LINE_AMOUNT, TIMESTAMP, MONEY, Columns
from tillhouse.session import run_concurrently
from tillhouse.sources.compaction import compact_table
from tillhouse.sources.partitions import BucketedTable, bucket_by_hash
from tillhouse.sources.storage import materialize
from tillhouse.streaming.increments import for_each_increment

_CUSTOMER_DAY_SCHEMA: Columns = {"customer_id": "bigint", "day": "date"}
_SALES_SCHEMA: Columns = _CUSTOMER_DAY_SCHEMA | {
    "invoice_date": TIMESTAMP,
    "row_number_in_file": "bigint",
    "total_amount": LINE_AMOUNT,
}
_DAILY_SPEND_SCHEMA: Columns = _CUSTOMER_DAY_SCHEMA | {"net": MONEY, "gains": MONEY}
_MILESTONES_SCHEMA: Columns = {
    "customer_id": "bigint",
    "customer_segment": "string",
    "reached_at": TIMESTAMP,
    "reached_row": "bigint",
    "spend_when_reached": MONEY,
}
_SALE_SORT_COLUMNS = ["invoice_date", "row_number_in_file"]


def get_milestones_table(spark: SparkSession, folder: str) -> BucketedTable:
    """Return the milestones table, with one row per customer and segment reached."""
    return BucketedTable(
        spark, f"{folder}/milestones", _MILESTONES_SCHEMA, bucket_by_hash("customer_id")
    )


def start_milestones(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Update the milestones table from invoice lines, which may arrive out of order.

    All tables are bucketed by customer, so each micro-batch reads only the buckets containing its customers.
    """
    spark = lines.sparkSession
    milestones = get_milestones_table(spark, folder)
    sales = BucketedTable(
        spark, f"{folder}/customer_sales", _SALES_SCHEMA, bucket_by_hash("customer_id")
    )
    daily_spend = BucketedTable(
        spark,
        f"{folder}/customer_daily_spend",
        _DAILY_SPEND_SCHEMA,
        bucket_by_hash("customer_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= milestones.last_increment():
            return
        _, new_daily_spend = run_concurrently(
            spark,
            lambda: sales.append_once(sales.gathered(batch_df), str(batch_id)),
            lambda: daily_spend.append_once(
                daily_spend.gathered(_aggregate_daily_spend(batch_df)), str(batch_id)
            ),
        )
        buckets = milestones.touched_by(new_daily_spend)
        snapshots = (
            table.read(partitions=buckets) for table in (milestones, sales, daily_spend)
        )
        milestones.overwrite(
            buckets,
            milestones.gathered(_recompute_milestones(new_daily_spend, *snapshots)),
            str(batch_id),
        )

    def compact() -> None:
        compact_table(sales, lambda df: df.orderBy(sales.bucket, *_SALE_SORT_COLUMNS))
        for table in (daily_spend, milestones):
            compact_table(table, table.gathered)

    sales_stream = (
        filter_valid_lines(lines)
        .filter(is_customer_sale())
        .withColumn("day", truncate_to_day("invoice_date"))
        .select(*_SALES_SCHEMA)
    )
    checkpoint = f"{folder}/checkpoints/milestones"
    return for_each_increment(
        sales_stream, checkpoint, process_batch, every, upkeep=compact, numbered=sales
    )


def _aggregate_daily_spend(sales: DataFrame) -> DataFrame:
    positive_amount = F.greatest("total_amount", F.lit(0))
    return sales.groupBy(*_CUSTOMER_DAY_SCHEMA).agg(
        F.sum("total_amount").alias("net"), F.sum(positive_amount).alias("gains")
    )


def _recompute_milestones(
    new_daily_spend: DataFrame,
    milestones: DataFrame,
    sales: DataFrame,
    daily_spend: DataFrame,
) -> DataFrame:
    """Recompute milestones from each customer's earliest day in ``new_daily_spend``. Earlier ones are unaffected."""
    affected_customers = new_daily_spend.groupBy("customer_id").agg(
        F.min("day").alias("changed_from")
    )
    spend_history = daily_spend.join(affected_customers, "customer_id")
    candidate_days = materialize(
        _find_candidate_crossing_days(spend_history).filter("day >= changed_from")
    )
    first_day, last_day = candidate_days.agg(
        F.min("day").cast("string"), F.max("day").cast("string")
    ).first()
    sales_in_range = sales.filter(F.col("day").between(first_day, last_day))
    crossings = _find_threshold_crossings(
        sales_in_range.join(candidate_days, list(_CUSTOMER_DAY_SCHEMA))
    )

    unchanged_milestones = milestones.join(
        affected_customers, "customer_id", "left"
    ).filter(
        F.col("changed_from").isNull()
        | (truncate_to_day("reached_at") < F.col("changed_from"))
    )
    candidates = unchanged_milestones.select(*_MILESTONES_SCHEMA).unionByName(crossings)
    return first_per_key(
        candidates, ["customer_id", "customer_segment"], ["reached_at", "reached_row"]
    )


def _find_candidate_crossing_days(daily_spend: DataFrame) -> DataFrame:
    """Return the days on which a threshold may first have been reached, with their opening cumulative spend.

    A day qualifies if its opening spend plus positive amounts reaches a threshold that no earlier end-of-day total met.
    """
    preceding_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = preceding_window.rowsBetween(Window.unboundedPreceding, 0)
    daily_totals = (
        daily_spend.groupBy(*_CUSTOMER_DAY_SCHEMA, "changed_from")
        .agg(F.sum("net").alias("net"), F.sum("gains").alias("gains"))
        .withColumn("opening", F.zeroifnull(F.sum("net").over(preceding_window)))
        .withColumn("highest_close", F.max("opening").over(cumulative_window))
    )
    crossing_conditions = (
        f"(highest_close < {threshold} AND opening + gains >= {threshold})"
        for threshold in SEGMENT_THRESHOLDS.values()
    )
    return daily_totals.filter(" OR ".join(crossing_conditions)).select(
        *_CUSTOMER_DAY_SCHEMA, "changed_from", "opening"
    )


def _find_threshold_crossings(sales: DataFrame) -> DataFrame:
    """Return each sale that raises a customer's cumulative spend from below a threshold to at or above it."""
    bucketed_sales = bucket_by_range(
        sales, [*_CUSTOMER_DAY_SCHEMA, *_SALE_SORT_COLUMNS]
    )
    running_totals = add_preceding_aggregates(
        bucketed_sales,
        _SALE_SORT_COLUMNS,
        sums={"earlier_today": F.col("total_amount")},
        within=list(_CUSTOMER_DAY_SCHEMA),
    )
    spend_before = F.col("opening") + F.col("earlier_today")
    spend_after = spend_before + F.col("total_amount")
    return (
        running_totals.select("*", _explode_thresholds())
        .filter(
            (spend_before < F.col("threshold")) & (spend_after >= F.col("threshold"))
        )
        .select("customer_id", "customer_segment", *_SALE_SORT_COLUMNS, spend_after)
        .toDF(*_MILESTONES_SCHEMA)
    )


def _explode_thresholds() -> Column:
    threshold_map = F.map_from_arrays(
        F.lit(list(SEGMENT_THRESHOLDS)), F.lit(list(SEGMENT_THRESHOLDS.values()))
    )
    return F.explode(threshold_map).alias("customer_segment", "threshold")
