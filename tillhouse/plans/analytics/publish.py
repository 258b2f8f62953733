"""Publish the six views atomically from a single snapshot of the model.

Views are materialized so that readers do not each recompute the rankings. Control totals are written last and commit
the release, so readers always see all six views from the same release.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.combine import union_all
from tillhouse.plans.analytics import views
from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.model import read_current_model
from tillhouse.session import run_concurrently
from tillhouse.sources.table import Version

# The column summed to produce each view's control total.
CONTROL_COLUMNS = {
    "sales_by_country": "total_revenue",
    "monthly_revenue_trend": "revenue",
    "top_products": "total_revenue",
    "customer_analysis": "total_amount_spent",
    "daily_sales_summary": "total_revenue",
    "returns_analysis": "total_return_value",
}


def publish_views(lake: Lake) -> DataFrame:
    """Compute all views from the lake's current model and publish them to the lake.

    Returns each view's row count and control total, computed from the written data.
    """
    transactions, products, customers = read_current_model(lake)
    builders = {
        "sales_by_country": partial(views.sales_by_country, transactions),
        "monthly_revenue_trend": partial(views.monthly_revenue_trend, transactions),
        "top_products": partial(views.top_products, products),
        "customer_analysis": partial(views.customer_analysis, customers),
        "daily_sales_summary": partial(views.daily_sales_summary, transactions),
        "returns_analysis": partial(views.returns_with_sales, transactions),
    }
    release_label = f"release_{uuid4().hex[:12]}"

    def write_view(name: str) -> DataFrame:
        written_df = lake.views[name].replace(builders[name](), release_label)
        return written_df.agg(
            F.lit(name.upper()).alias("view_name"),
            F.count("*").alias("row_count"),
            total(CONTROL_COLUMNS[name]).alias("control_total"),
        )

    control_totals = union_all(
        run_concurrently(lake.spark, *(partial(write_view, name) for name in builders))
    )
    return lake.releases.replace(
        control_totals.withColumn("published_at", timestamp_literal(lake.clock())),
        release_label,
    )


def get_published_versions(lake: Lake) -> dict[str, list[Version]]:
    """Return each view's table versions in the latest release. The lists are empty before the first release."""
    release_labels = {version.label for version in lake.releases.current()}
    return {
        name: [
            version for version in table.history() if version.label in release_labels
        ]
        for name, table in lake.views.items()
    }


def read_published_views(
    lake: Lake, with_helpers: bool = False
) -> dict[str, DataFrame]:
    """Read the views of the latest release, keyed by name. The views are empty before the first release."""
    view_dfs = {
        name: lake.views[name].read(versions)
        for name, versions in get_published_versions(lake).items()
    }
    return (
        view_dfs
        if with_helpers
        else {
            name: df.select(*lake.views[name].columns) for name, df in view_dfs.items()
        }
    )
