"""Entry points for the views and dashboard queries. Each job reads the invoice lines in ``data_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.combine import union_all
from tillhouse.plans.analytics import serving, views
from tillhouse.plans.analytics.publish import publish_views, read_published_views
from tillhouse.plans.loading.cleaning import read_valid_lines
from tillhouse.plans.loading.dimensions import (
    COUNTRIES,
    PRODUCTS,
    build_customer_dimension,
    build_dimension,
)
from tillhouse.plans.loading.lake import open_lake
from tillhouse.plans.loading.loader import Loader
from tillhouse.settings import REPORT_END, REPORT_START, REPORTING_DATE
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.json_records import export_records
from tillhouse.sources.storage import materialize, make_scratch_folder


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and share of total revenue per country."""
    return views.sales_by_country(read_valid_lines(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per country, with growth over the country's previous month with sales."""
    return views.monthly_revenue_trend(read_valid_lines(spark, data_dir))


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, with cumulative revenue and growth over the previous trading day."""
    return views.daily_sales_summary(read_valid_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products with positive revenue by revenue, quantity and unique customers."""
    return views.top_products(
        materialize(build_dimension(PRODUCTS, read_valid_lines(spark, data_dir)))
    )


def customer_analysis(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's lifetime metrics, segment, and RFM (recency, frequency, monetary) scores."""
    return views.customer_analysis(
        materialize(build_customer_dimension(read_valid_lines(spark, data_dir), as_of))
    )


def returns_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by country and product, including the product description."""
    lines = read_valid_lines(spark, data_dir)
    return views.compute_returns_analysis(lines, build_dimension(PRODUCTS, lines))


def returns_with_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate (units returned over units sold) per country and product."""
    return views.compute_return_rates(read_valid_lines(spark, data_dir))


def returns_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns page metrics per country and product, sorted by return rate descending."""
    return serving.sort_returns_by_rate(
        views.returns_with_sales(read_valid_lines(spark, data_dir))
    )


def analytics_publish(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the lake, publish the six views, register them as temp views, and return their control totals."""
    lake = open_lake(spark, lake_root)
    Loader(lake, read_dataset(spark, data_dir, "invoice_lines")).load_all()
    control_totals = publish_views(lake)
    for name, view_df in read_published_views(lake).items():
        view_df.createOrReplaceTempView(name)
    return control_totals.drop("published_at")


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page KPIs: fact and dimension row counts and all-time net sales."""
    return serving.compute_overview(read_valid_lines(spark, data_dir))


def sales_metrics_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = REPORT_START,
    end: date | None = REPORT_END,
) -> DataFrame:
    """Return net sales, order count and customer count for all time and, if both dates are given, for that range."""
    lines = read_valid_lines(spark, data_dir)
    return (
        serving.compute_range_and_all_time_metrics(lines, start, end)
        if start and end
        else serving.sales_metrics(lines)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and spend per value segment."""
    return serving.compute_segment_breakdown(
        build_customer_dimension(read_valid_lines(spark, data_dir))
    )


def products_topk(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    measures: Sequence[str] = serving.PRODUCT_MEASURES,
) -> DataFrame:
    """Return the top products by each of the given measures."""
    products = build_dimension(PRODUCTS, read_valid_lines(spark, data_dir))
    return union_all(
        serving.get_top_products(products, measure, limit).select(
            F.lit(measure).alias("sort_by"), "*"
        )
        for measure in measures
    )


def top_products_k(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top products by revenue, with their ranks among all products with positive revenue."""
    products = build_dimension(PRODUCTS, read_valid_lines(spark, data_dir)).select(
        *serving.PRODUCT_FIELDS
    )
    return serving.get_ranked_top_products(materialize(products), limit)


def customers_by_segment(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    segment: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the top customers by spend, overall and per value segment, or only for ``segment`` if given."""
    customers = build_customer_dimension(read_valid_lines(spark, data_dir), as_of)
    if segment is None:
        return serving.get_top_customers_by_segment(customers, limit)
    return serving.get_top_customers(customers, limit, segment).select(
        F.lit(segment).alias("segment_filter"), "*"
    )


def customer_analysis_topk(
    spark: SparkSession, data_dir: str, limit: int = 20, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top customers by spend, with RFM scores computed over all customers."""
    top_customers = serving.get_top_view_rows(
        customer_analysis(spark, data_dir, as_of), "customer_analysis", limit
    )
    return top_customers.select(
        "position", *serving.CUSTOMER_FIELDS, *views.CUSTOMER_SCORES
    )


def countries_topk(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top countries by revenue, with their customer and order counts."""
    return serving.get_top_countries(
        build_dimension(COUNTRIES, read_valid_lines(spark, data_dir)), limit
    )


def country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geography page KPIs: the number of countries shown, the top country and its revenue."""
    return serving.compute_country_kpis(
        build_dimension(COUNTRIES, read_valid_lines(spark, data_dir))
    )


def daily_last_k(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Return the daily summary for the latest trading days, with cumulative revenue over the full history."""
    return serving.get_top_view_rows(
        daily_sales_summary(spark, data_dir), "daily_sales_summary", limit
    ).drop("position")


def serving_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every product's metrics as JSON records to a new directory, and return them as a client reads them."""
    products = build_dimension(PRODUCTS, read_valid_lines(spark, data_dir)).select(
        *serving.PRODUCT_FIELDS
    )
    return export_records(
        products, output_dir or f"{make_scratch_folder(spark, 'export')}/products"
    )
