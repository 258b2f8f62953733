"""Tests for dashboard query parameters, view publishing and catalog deployment."""

import os
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    failing_write,
    make_df,
    line,
    get_physical_plan,
    rows_of,
    write_datasets,
)
from tillhouse.plans.analytics import jobs, serving
from tillhouse.plans.analytics.publish import publish_views, read_published_views
from tillhouse.plans.analytics.reports import Reports
from tillhouse.plans.loading.cleaning import filter_valid_lines
from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.loader import Loader
from tillhouse.plans.metadata.deployment import Deployment


@pytest.mark.parametrize(
    "job, most",
    [
        (jobs.products_topk, 100),
        (jobs.top_products_k, 20),
        (jobs.customers_by_segment, 100),
        (jobs.customer_analysis_topk, 100),
        (jobs.countries_topk, 50),
        (jobs.daily_last_k, 365),
    ],
)
def test_rejects_out_of_range_limits(spark, empty_dir, job, most):
    job(spark, empty_dir, limit=most)
    for limit in (0, most + 1):
        with pytest.raises(ValueError, match="limit"):
            job(spark, empty_dir, limit=limit)


def test_rejects_unknown_measures_and_segments(spark, empty_dir):
    with pytest.raises(ValueError, match="sort_by"):
        jobs.products_topk(spark, empty_dir, measures=["description"])
    with pytest.raises(ValueError, match="segment"):
        jobs.customers_by_segment(spark, empty_dir, segment="vip")


def test_single_segment_matches_filtered_full_result(spark, awkward_dir):
    all_segments = jobs.customers_by_segment(spark, awkward_dir, limit=2)
    vip_segment = jobs.customers_by_segment(spark, awkward_dir, limit=2, segment="VIP")
    assert (
        rows_of(vip_segment)
        == rows_of(all_segments.filter("segment_filter = 'VIP'"))
        != []
    )


@pytest.mark.parametrize(
    "options, label, sales",
    [
        (
            {"start": date(2024, 4, 1), "end": date(2024, 4, 2)},
            "2024-04-01 to 2024-04-02",
            2,
        ),
        (
            {"start": date(2024, 4, 1), "end": date(2024, 4, 2), "whole_end_day": True},
            "2024-04-01 to 2024-04-02",
            22,
        ),
        ({"start": date(2024, 4, 1)}, "All time", -178),
        ({"transaction_type": "RETURN"}, "All time", -200),
    ],
)
def test_sales_metrics_options(spark, options, label, sales):
    transactions = [
        ("2024-04-02 00:00:00", 1),
        ("2024-04-02 09:00:00", 10),
        ("2024-03-01 09:00:00", -100),
    ]
    lines = make_df(
        spark,
        "invoice_lines",
        [line(1, invoice_date=ts, quantity=qty) for ts, qty in transactions],
    )
    metrics = serving.sales_metrics(filter_valid_lines(lines), **options)
    assert rows_of(metrics, "date_range", "total_sales") == [(label, sales)]


def test_view_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(jobs.sales_by_country(spark, awkward_dir))
    assert "GreaterThan(quantity,0)" in plan and "description" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.returns_by_rate,
        jobs.countries_topk,
        jobs.overview_kpis,
        jobs.sales_metrics_range,
    ],
)
def test_invoice_lines_are_scanned_once(spark, awkward_dir, job):
    assert get_physical_plan(job(spark, awkward_dir)).count("ReadSchema") == 1


def test_reports_read_published_snapshot(spark, lake, tmp_path):
    lines = [line(1, quantity=4), line(2, quantity=-1), line(3, stock_code="B")]
    jobs.analytics_publish(
        spark, write_datasets(tmp_path / "data", invoice_lines=lines), lake.root
    )
    reports = Reports(lake)
    assert rows_of(reports.summary(), "transactions", "products") == [(3, 2)]
    for product_report in (reports.products(), reports.top_products()):
        assert rows_of(product_report, "stock_code") == [("A",), ("B",)]
    Loader(lake, make_df(spark, "invoice_lines", [line(4, quantity=-3)])).load_all()
    assert rows_of(reports.returns(), "stock_code", "sold_quantity", "return_rate") == [
        ("A", 4, 0.25)
    ]


def test_views_are_published_atomically(spark, lake):
    loader = Loader(
        lake, make_df(spark, "invoice_lines", [line(1), line(2)]), batch_size=1
    )
    loader.load_batch(1)
    publish_views(lake)
    with failing_write("customers"), pytest.raises(OSError):
        loader.load_batch(2)
    with pytest.raises(RuntimeError, match="finish the load"):
        publish_views(lake)
    loader.load_batch(2)
    with failing_write("top_products"), pytest.raises(OSError):
        publish_views(lake)
    assert rows_of(read_published_views(lake)["sales_by_country"], "total_revenue") == [
        (Decimal("2.00"),)
    ]


def test_relative_lake_path_is_not_resolved_against_warehouse_dir(spark, tmp_path):
    Deployment(Lake(spark, os.path.relpath(tmp_path / "a lake")), "nearby").create()
    assert (
        spark.catalog.getDatabase("nearby_metadata").locationUri
        == f"file:{tmp_path}/a%20lake/metadata"
    )
    assert spark.table("nearby_metadata.data_catalog").count() == 5
