"""Test that the sales views avoid row explosion when computing distinct counts."""

import pytest

from tests.support import make_df, line, get_physical_plan
from tillhouse.plans.analytics import views
from tillhouse.plans.loading.cleaning import filter_valid_lines


@pytest.mark.parametrize(
    "view",
    [views.sales_by_country, views.monthly_revenue_trend, views.daily_sales_summary],
)
def test_lines_are_aggregated_before_distinct_count_expand(spark, view):
    plan_tree = get_physical_plan(
        view(filter_valid_lines(make_df(spark, "invoice_lines", [line(1), line(2)])))
    ).split("\n\n")[0]
    assert "HashAggregate" in plan_tree[plan_tree.rindex("Expand") :]
