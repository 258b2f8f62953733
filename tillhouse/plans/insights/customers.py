"""Reports on customer behavior over time.

Lines are pre-aggregated per customer and day or month, so each customer's window partition is bounded by the number of
periods, regardless of purchase volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_customer_sale, value_segment
from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.times import truncate_to_day, truncate_to_month
from tillhouse.schemas import MONEY

RFM_MEASURES = {
    "recency": "days_since_last_purchase",
    "frequency": "total_orders",
    "monetary": "total_amount_spent",
}
QUINTILES = (20, 40, 60, 80)


def _aggregate_spend_by_period(transactions: DataFrame, period: Column) -> DataFrame:
    sales = transactions.filter(is_customer_sale())
    return sales.groupBy("customer_id", period).agg(
        F.sum("total_amount").alias("spend")
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue by first-purchase month and months elapsed since then."""
    monthly_spend = _aggregate_spend_by_period(
        transactions, truncate_to_month("invoice_date").alias("month")
    )
    activity = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("spend").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention_rate = safe_divide(F.col("active_customers"), F.col("cohort_size")).alias(
        "retention_rate"
    )
    return activity.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention_rate,
        "revenue",
    )


def compute_segment_migration(transactions: DataFrame) -> DataFrame:
    """Compute transitions between value segments for each month's active customers, based on cumulative spend."""
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_spend = F.col("spent_before")
    return (
        _aggregate_spend_by_period(
            transactions, truncate_to_month("invoice_date").alias("month")
        )
        .withColumn("spent_before", F.sum("spend").over(prior_window))
        .groupBy(
            "month",
            F.when(prior_spend.isNull(), "NONE")
            .otherwise(value_segment(prior_spend))
            .alias("from_segment"),
            value_segment(F.zeroifnull(prior_spend) + F.col("spend")).alias(
                "to_segment"
            ),
        )
        .agg(F.count("*").alias("customers"), total("spend").alias("month_revenue"))
    )


def compute_rolling_activity(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Compute daily and new customers per trading day, plus exact active customers and revenue over the last ``days``.

    A customer enters the active count on a purchase while inactive and exits ``days`` after their last purchase.
    A running total of entries and exits avoids exploding each purchase day into every window that covers it.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    days_since_prev = F.col("days_since_visit")
    days_until_next = F.col("days_until_visit")
    daily_activity = (
        _aggregate_spend_by_period(
            transactions, truncate_to_day("invoice_date").alias("sale_date")
        )
        .withColumn(
            "days_since_visit",
            F.datediff("sale_date", F.lag("sale_date").over(customer_window)),
        )
        .withColumn(
            "days_until_visit",
            F.datediff(F.lead("sale_date").over(customer_window), "sale_date"),
        )
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("daily_customers"),
            F.count_if(days_since_prev.isNull()).alias("new_customers"),
            F.count_if(days_since_prev.isNull() | (days_since_prev >= days)).alias(
                "entries"
            ),
            F.count_if(days_until_next.isNull() | (days_until_next >= days)).alias(
                "last_visits"
            ),
            F.sum("spend").alias("revenue"),
        )
    )
    date_window = Window.orderBy(F.unix_date("sale_date"))
    cumulative_entries = F.sum("entries").over(date_window)
    cumulative_exits = F.zeroifnull(
        F.sum("last_visits").over(
            date_window.rangeBetween(Window.unboundedPreceding, -days)
        )
    )
    return daily_activity.select(
        "sale_date",
        "daily_customers",
        "new_customers",
        (cumulative_entries - cumulative_exits).alias(f"active_customers_{days}d"),
        F.sum("revenue")
        .over(date_window.rangeBetween(1 - days, 0))
        .cast(MONEY)
        .alias(f"revenue_{days}d"),
    )


def estimate_rfm_cutpoints(customers: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate recency, frequency and monetary quintile boundaries from a materialized dimension, without sorting it.

    Each boundary is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    measures = customers.select(
        *(
            F.col(column).cast(MONEY).alias(name)
            for name, column in RFM_MEASURES.items()
        )
    )
    unpivoted = measures.unpivot([], list(RFM_MEASURES), "measure", "value")
    unpivoted = unpivoted.withColumn("estimate", F.col("value").cast("double"))
    estimates = F.percentile_approx(
        "estimate", [percent / 100 for percent in QUINTILES], accuracy
    )
    cutpoints = (
        unpivoted.groupBy("measure")
        .agg(
            F.count("*").alias("customers"),
            F.map_from_arrays(F.lit(list(QUINTILES)), estimates).alias("cuts"),
        )
        .select(
            "measure", "customers", F.explode("cuts").alias("percentile", "estimate")
        )
    )
    # percentile_approx works on doubles, so join its twelve cutpoints back to recover the exact decimal values.
    exact_values = unpivoted.join(F.broadcast(cutpoints), ["measure", "estimate"])
    return exact_values.groupBy("measure", "percentile", "customers").agg(
        F.min("value").alias("cut_value")
    )
