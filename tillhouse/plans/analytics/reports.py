"""Run the ``serving`` queries against a lake's stored tables and published views."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.times import timestamp_literal
from tillhouse.plans.analytics import serving
from tillhouse.plans.analytics.publish import read_published_views
from tillhouse.plans.loading.fact import read_date_range
from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.metadata.runs import recent_runs

# The layer and object that each report reads, as named in the activity log.
REPORT_OBJECTS = {
    "summary": "raw_data.staging",
    "products": "processed_data.products",
    "top_products": "analytics.top_products",
    "customers": "processed_data.customers",
    "customer_segments": "processed_data.customers",
    "customer_analysis": "analytics.customer_analysis",
    "countries": "processed_data.countries",
    "country_headlines": "processed_data.countries",
    "sales_metrics": "processed_data.transactions",
    "daily_sales": "analytics.daily_sales_summary",
    "monthly_revenue": "analytics.monthly_revenue_trend",
    "sales_by_country": "analytics.sales_by_country",
    "returns": "analytics.returns_analysis",
    "recent_runs": "metadata.run_log",
    "latest_run": "metadata.run_log",
}


class Reports:
    """Reporting API with one method per dashboard or client query. Only the sales metrics scan invoice lines."""

    def __init__(self, lake: Lake):
        self._lake = lake

    def summary(self) -> DataFrame:
        """Return row counts for the staging, fact and dimension tables."""
        return self._lake.summary().withColumn(
            "last_updated", timestamp_literal(self._lake.clock())
        )

    def products(self, limit: int = 10, sort_by: str = "total_revenue") -> DataFrame:
        """Return the top products by revenue, quantity or unique customers."""
        return serving.get_top_products(self._lake.products.read(), sort_by, limit)

    def top_products(self, limit: int = 5) -> DataFrame:
        """Return the top products by revenue, with their ranks and per-customer metrics."""
        return serving.get_top_view_rows(
            self._view("top_products"), "top_products", limit
        )

    def customers(self, limit: int = 10, segment: str | None = None) -> DataFrame:
        """Return the top customers by spend, overall or within a segment, with recency as of today."""
        return serving.get_top_customers(self._lake.customers.read(), limit, segment)

    def customer_segments(self) -> DataFrame:
        """Return the customer count and spend per value segment."""
        breakdown = serving.compute_segment_breakdown(self._lake.customers.read())
        return breakdown.orderBy(*serving.get_display_order("customer_segments"))

    def customer_analysis(self, limit: int = 20) -> DataFrame:
        """Return the top customers by spend, with their lifetime metrics and RFM scores."""
        return serving.get_top_view_rows(
            self._view("customer_analysis"), "customer_analysis", limit
        )

    def countries(self, limit: int = 10) -> DataFrame:
        """Return the top countries by revenue."""
        return serving.get_top_countries(self._lake.countries.read(), limit)

    def country_headlines(self) -> DataFrame:
        """Return the country KPIs: the number of countries shown, the top country and its revenue."""
        return serving.compute_country_kpis(self._lake.countries.read())

    def sales_metrics(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return net sales, order count and customer count. Given a date range, only those dates are scanned."""
        fact_table = self._lake.transactions
        return serving.sales_metrics(
            (
                read_date_range(fact_table, start, end)
                if start and end
                else fact_table.read()
            ),
            start,
            end,
        )

    def daily_sales(self, limit: int = 30) -> DataFrame:
        """Return the daily sales summary for the latest trading days."""
        return serving.get_top_view_rows(
            self._view("daily_sales_summary"), "daily_sales_summary", limit
        )

    def monthly_revenue(self) -> DataFrame:
        """Return revenue per month and country, latest month first."""
        return self._view("monthly_revenue_trend").orderBy(
            *serving.get_display_order("monthly_revenue_trend")
        )

    def sales_by_country(self) -> DataFrame:
        """Return sales per country, sorted by revenue descending."""
        return self._view("sales_by_country").orderBy(
            *serving.get_display_order("sales_by_country")
        )

    def returns(self) -> DataFrame:
        """List returns per country and product, sorted by return rate descending."""
        return serving.sort_returns_by_rate(
            read_published_views(self._lake, with_helpers=True)["returns_analysis"]
        )

    def recent_runs(self, limit: int = 10) -> DataFrame:
        """Return the most recent load runs."""
        return recent_runs(self._lake.run_log.read(), limit)

    def latest_run(self) -> DataFrame:
        """Return the most recent load run, or an empty DataFrame if there is none."""
        return self.recent_runs(1)

    def _view(self, name: str) -> DataFrame:
        return read_published_views(self._lake)[name]
