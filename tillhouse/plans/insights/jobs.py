"""Entry points for the insight reports. Each report is computed from the invoice lines in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.insights import customers, markets, orders, products
from tillhouse.plans.loading.cleaning import read_valid_lines
from tillhouse.plans.loading.dimensions import build_customer_dimension
from tillhouse.plans.loading.lake import ANALYTICS, open_lake
from tillhouse.settings import REPORTING_DATE
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.storage import materialize
from tillhouse.sources.table import Table


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines by invoice to get order-level values."""
    return orders.compute_invoice_totals(read_valid_lines(spark, data_dir))


def guest_sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders and revenue by weekday and hour, separately for guests and known customers."""
    return orders.compute_sales_by_hour(read_valid_lines(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Find product pairs that are frequently bought together, with confidence and lift."""
    return orders.find_frequent_product_pairs(
        orders.build_baskets(read_valid_lines(spark, data_dir)), min_baskets
    )


def return_to_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of that product."""
    return orders.match_returns(read_valid_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-purchase month."""
    return customers.compute_cohort_retention(read_valid_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between value segments for each month's active customers."""
    return customers.compute_segment_migration(read_valid_lines(spark, data_dir))


def rolling_active_customers(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute each trading day's new customers and exact active customer count over the trailing ``days``."""
    return customers.compute_rolling_activity(read_valid_lines(spark, data_dir), days)


def approx_rfm_cutpoints(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate recency, frequency and monetary quintile boundaries, for scoring customers without ranking them."""
    customer_dim = build_customer_dimension(read_valid_lines(spark, data_dir), as_of)
    return customers.estimate_rfm_cutpoints(
        materialize(customer_dim.select(*customers.RFM_MEASURES.values()))
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each product with positive revenue as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(
        read_valid_lines(spark, data_dir), a_percent, b_percent
    )


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes by shared descriptions, so that re-coded products are reported together."""
    return products.find_stock_code_families(read_valid_lines(spark, data_dir))


def top_products_by_country_month(
    spark: SparkSession, data_dir: str, ranks: int = 5
) -> DataFrame:
    """Return the top products by revenue for each country and month, with their revenue share."""
    return products.get_top_products_by_country_month(
        read_valid_lines(spark, data_dir), ranks
    )


def region_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by country, region and grand total, with exact order and customer counts at each level."""
    return markets.compute_region_rollup(
        read_valid_lines(spark, data_dir),
        read_dataset(spark, data_dir, "prior_countries"),
    )


def approx_customer_reach(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write mergeable sketches per country and month, and estimate distinct customers and orders from them."""
    table = Table(
        spark,
        f"{open_lake(spark, lake_root).root}/{ANALYTICS}/reach_summaries",
        markets.REACH_SKETCH_COLUMNS,
    )
    return markets.estimate_reach(
        table.replace(markets.build_reach_sketches(read_valid_lines(spark, data_dir)))
    )
