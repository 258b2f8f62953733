"""Tests that approximate aggregations stay within their error bounds."""

from collections import Counter

import pytest

from tests.support import connect_duckdb, get_sample_dir
from tillhouse.plans.insights import jobs as insights
from tillhouse.plans.insights.customers import RFM_MEASURES
from tillhouse.plans.quality import jobs as quality
from tillhouse.plans.sql import MODEL_CTES
from tillhouse.schemas import SOURCE


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    return {
        "sample": get_sample_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def query_non_null_values(data_dir: str, sql: str) -> list:
    return [
        value
        for (value,) in connect_duckdb(data_dir).sql(sql).fetchall()
        if value is not None
    ]


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_counts_per_column(spark, data_dir):
    estimates = {
        name: counts
        for name, *counts in quality.approx_profile_distinct(spark, data_dir).collect()
    }
    assert estimates.keys() == SOURCE.keys()
    for name in SOURCE:
        values = query_non_null_values(data_dir, f"SELECT {name} FROM invoice_lines")
        assert estimates[name] == [len(values), approx_estimate(len(set(values)))]


def test_approx_frequent_values_per_column(spark, data_dir):
    estimates = quality.approx_frequent_values(spark, data_dir).collect()
    for name in ("invoice_no", "stock_code", "description", "country"):
        counts = Counter(
            query_non_null_values(data_dir, f"SELECT {name} FROM invoice_lines")
        )
        total, rows = counts.total(), [
            row for row in estimates if row.column_name == name
        ]
        assert {value for value, count in counts.items() if count * 100 >= total} <= {
            row.value for row in rows
        }
        for row in rows:
            assert row.column_total == total and counts[row.value] * 200 >= total
            assert abs(row.approx_occurrences - counts[row.value]) * 200 <= total


def test_approx_customer_reach_per_country_and_period(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""{MODEL_CTES} SELECT country, period, count(*), count(DISTINCT customer_id), count(DISTINCT invoice_no)
        FROM (SELECT *, unnest(['ALL', strftime(invoice_date, '%Y-%m')]) AS period FROM sales) GROUP BY ALL"""
    )
    estimates = {
        row[:2]: row[2:]
        for row in insights.approx_customer_reach(spark, data_dir).collect()
    }
    assert estimates == {
        row[:2]: (row[2], approx_estimate(row[3]), approx_estimate(row[4]))
        for row in exact.fetchall()
    }


def test_approx_rfm_quintile_boundaries(spark, data_dir):
    cutpoints = insights.approx_rfm_cutpoints(spark, data_dir).collect()
    for measure, column in RFM_MEASURES.items():
        values = query_non_null_values(
            data_dir, f"{MODEL_CTES} SELECT {column} FROM customers"
        )
        measure_rows = sorted(row for row in cutpoints if row.measure == measure)
        assert [row.percentile for row in measure_rows] == (
            [20, 40, 60, 80] if values else []
        )
        assert [row.cut_value for row in measure_rows] == sorted(
            row.cut_value for row in measure_rows
        )
        for _, percentile, customer_count, cutpoint in measure_rows:
            assert customer_count == len(values) and cutpoint in values
            assert (
                sum(value < cutpoint for value in values)
                <= (percentile + 1) * customer_count / 100 + 1
            )
            assert (
                sum(value <= cutpoint for value in values)
                >= (percentile - 1) * customer_count / 100 - 1
            )
