"""Analytics views. ``transactions`` is the fact table, or valid invoice lines with their amounts.

Distinct counts first shuffle on the grouping key *and* the counted value, so a skewed country is spread over all tasks.
Plain window functions run only over countries and calendar days, whose cardinality does not grow with the line count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.lines import is_return, is_sale
from tillhouse.functions.money import (
    growth_pct,
    percentage,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
    total,
)
from tillhouse.functions.times import truncate_to_day, days_between, truncate_to_month
from tillhouse.operators.ranking import add_ranks, add_ntiles
from tillhouse.schemas import conform_to_schema

PRODUCT_RANKS = {
    "revenue_rank": "total_revenue",
    "quantity_rank": "total_quantity_sold",
    "customer_rank": "unique_customers",
}
# All three sort ascending, so the most recent buyers get recency score 1 and the highest spenders monetary score 5.
CUSTOMER_SCORES = {
    "recency_score": "days_since_last_purchase",
    "frequency_score": "total_orders",
    "monetary_score": "total_amount_spent",
}
SCORE_LEVELS = 5
DAYS_PER_MONTH = 30


def _aggregate_sales(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the metrics shared by the sales views. Spark prunes any that a view does not select.

    Spark duplicates every row for each distinct count, so lines are pre-aggregated by invoice and customer.
    """
    return (
        transactions.filter(is_sale())
        .groupBy(*keys, "invoice_no", "customer_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("total_amount").alias("amount"),
            F.sum("quantity").alias("quantity"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
        .groupBy(*transactions.select(*keys).columns)
        .agg(
            F.count_distinct("invoice_no").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            sum_or_zero("lines").alias("total_transactions"),
            total("amount").alias("total_revenue"),
            F.sum("quantity").alias("total_items_sold"),
            F.min("first_date").alias("first_order_date"),
            F.max("last_date").alias("last_order_date"),
        )
        .withColumn(
            "mean_amount",
            safe_divide(F.col("total_revenue"), F.col("total_transactions")),
        )
    )


def sales_by_country(transactions: DataFrame) -> DataFrame:
    """Return sales and share of total revenue per country. Both averages are per line, not per invoice."""
    revenue = F.col("total_revenue")
    country_sales = _aggregate_sales(transactions, "country").withColumns(
        {
            "average_order_value": F.col("mean_amount"),
            "avg_transaction_value": rounded_ratio(
                revenue, F.col("total_transactions")
            ),
            "all_revenue": F.sum(revenue).over(Window.partitionBy()),
        }
    )
    with_share = country_sales.withColumn(
        "revenue_percentage", percentage(revenue, F.col("all_revenue"))
    )
    return conform_to_schema(with_share, schemas.SALES_BY_COUNTRY)


def monthly_revenue_trend(transactions: DataFrame) -> DataFrame:
    """Return sales per month and country, with growth over the country's previous month that had sales."""
    monthly_sales = _aggregate_sales(
        transactions, truncate_to_month("invoice_date").alias("month"), "country"
    ).withColumnsRenamed(
        {
            "total_orders": "orders",
            "unique_customers": "customers",
            "total_revenue": "revenue",
            "mean_amount": "avg_order_value",
            "total_items_sold": "items_sold",
        }
    )
    with_growth = monthly_sales.withColumn(
        "prev_month_revenue",
        F.lag("revenue").over(Window.partitionBy("country").orderBy("month")),
    ).withColumn(
        "revenue_growth_pct", growth_pct(F.col("revenue"), F.col("prev_month_revenue"))
    )
    return conform_to_schema(with_growth, schemas.MONTHLY_REVENUE_TREND)


def daily_sales_summary(transactions: DataFrame) -> DataFrame:
    """Return sales per trading day, with cumulative revenue and growth over the previous trading day."""
    date_window = Window.orderBy("sale_date")
    daily_sales = _aggregate_sales(
        transactions, truncate_to_day("invoice_date").alias("sale_date")
    ).withColumns(
        {
            "day_of_week": F.dayname("sale_date"),
            "avg_transaction_value": F.col("mean_amount"),
            "cumulative_revenue": F.sum("total_revenue").over(date_window),
            "prev_day_revenue": F.lag("total_revenue").over(date_window),
        }
    )
    with_growth = daily_sales.withColumn(
        "daily_growth_pct",
        growth_pct(F.col("total_revenue"), F.col("prev_day_revenue")),
    )
    return conform_to_schema(with_growth, schemas.DAILY_SALES_SUMMARY)


def top_products(products: DataFrame) -> DataFrame:
    """Rank products with positive revenue by revenue, quantity and customer count, and add per-customer metrics.

    Expects a materialized product dimension.
    """
    customer_count = F.col("unique_customers")
    ranked = add_ranks(products.filter("total_revenue > 0"), PRODUCT_RANKS).withColumns(
        {
            "revenue_per_customer": rounded_ratio(
                F.col("total_revenue"), customer_count
            ),
            "items_per_customer": rounded_ratio(
                F.col("total_quantity_sold"), customer_count
            ),
            "days_on_sale": days_between("first_sale_date", "last_sale_date"),
        }
    )
    return conform_to_schema(ranked, schemas.TOP_PRODUCTS)


def customer_analysis(customers: DataFrame) -> DataFrame:
    """Compute lifetime metrics and recency, frequency and monetary (RFM) scores for customers with orders.

    Expects a materialized customer dimension.
    """
    order_count = F.col("total_orders")
    lifetime_days = days_between("first_purchase_date", "last_purchase_date")
    scored = add_ntiles(
        customers.filter(order_count > 0), "customer_id", CUSTOMER_SCORES, SCORE_LEVELS
    ).withColumns(
        {
            "customer_lifetime_days": lifetime_days,
            "calculated_aov": rounded_ratio(F.col("total_amount_spent"), order_count),
            "orders_per_month": rounded_ratio(
                order_count * DAYS_PER_MONTH, lifetime_days
            ),
        }
    )
    return conform_to_schema(scored, schemas.CUSTOMER_ANALYSIS)


def compute_returns_analysis(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate returns per country and product. Descriptions are joined afterwards to avoid skew from hot products."""
    returns = (
        transactions.filter(is_return())
        .groupBy("country", "stock_code")
        .agg(
            F.count("*").alias("return_transactions"),
            (-F.sum("quantity")).alias("total_returned_quantity"),
            total(F.abs("total_amount")).alias("total_return_value"),
            F.count_distinct("customer_id").alias("customers_with_returns"),
            F.min(truncate_to_day("invoice_date")).alias("first_return_date"),
            F.max(truncate_to_day("invoice_date")).alias("last_return_date"),
        )
        .withColumn(
            "avg_return_value",
            safe_divide(F.col("total_return_value"), F.col("return_transactions")),
        )
    )
    return conform_to_schema(
        returns.join(products.select("stock_code", "description"), "stock_code"),
        schemas.RETURNS_ANALYSIS,
    )


def compute_return_rates(transactions: DataFrame) -> DataFrame:
    """Compute the ratio of units returned to units sold in a single pass, for each country and product with returns."""
    return (
        transactions.groupBy("country", "stock_code")
        .agg(
            (-F.sum(F.when(is_return(), F.col("quantity")))).alias(
                "total_returned_quantity"
            ),
            total(F.when(is_return(), F.abs("total_amount"))).alias(
                "total_return_value"
            ),
            sum_or_zero(F.when(is_sale(), F.col("quantity"))).alias("sold_quantity"),
        )
        .filter("total_returned_quantity > 0")
        .withColumn(
            "return_rate",
            safe_divide(F.col("total_returned_quantity"), F.col("sold_quantity")),
        )
    )


def returns_with_sales(transactions: DataFrame) -> DataFrame:
    """Return the ``compute_returns_analysis`` result plus ``sold_quantity``, in one pass without the product dimension.

    A hash aggregation first reduces the rows of hot products, so only its output is sorted to take the max description.
    """

    def when_return(value: Column) -> Column:
        return F.when(is_return(), value)

    measures = {
        "return_transactions": (F.sum, is_return().cast("int")),
        "total_returned_quantity": (
            F.sum,
            when_return(-F.col("quantity").cast("bigint")),
        ),
        "total_return_value": (F.sum, when_return(F.abs("total_amount"))),
        "first_return_date": (F.min, when_return(truncate_to_day("invoice_date"))),
        "last_return_date": (F.max, when_return(truncate_to_day("invoice_date"))),
        "sold_quantity": (F.sum, F.greatest("quantity", F.lit(0))),
    }
    aggregated = (
        transactions.groupBy(
            "country",
            "stock_code",
            "description",
            when_return(F.col("customer_id")).alias("returner"),
        )
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            )
        )
        .groupBy("country", "stock_code")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
            F.count_distinct("returner").alias("customers_with_returns"),
            F.max("description").alias("description"),
        )
        .withColumn(
            "description", F.max("description").over(Window.partitionBy("stock_code"))
        )
        .withColumn(
            "avg_return_value",
            safe_divide(F.col("total_return_value"), F.col("return_transactions")),
        )
    )
    return conform_to_schema(
        aggregated.filter("return_transactions > 0"),
        schemas.RETURNS_ANALYSIS | schemas.UNITS_SOLD,
    )
