"""End-to-end CLI tests, from CSV ingestion to dashboard reports."""

import json

import pytest

from tests.awkward_data import CSV_HEADER, CSV_RECORD
from tests.support import line, rows_of, write_datasets
from tillhouse.cli import REPORTS, main
from tillhouse.plans.analytics.reports import REPORT_OBJECTS
from tillhouse.plans.loading.lake import Lake


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return [json.loads(record) for record in capsys.readouterr().out.splitlines()]

    return run_cli


def test_end_to_end_from_csv_export_to_reports(run, tmp_path):
    records = [
        CSV_RECORD,
        CSV_RECORD.replace(",2,", ",many,"),
        CSV_RECORD.replace(",2,", ",-1,"),
        CSV_RECORD.replace("I1", "I2"),
    ]
    (tmp_path / "export.csv").write_text("\n".join([CSV_HEADER, *records]))
    lake_args = ("--lake", tmp_path / "lake")
    source_args = ("--source", tmp_path / "source", "--batch-size", 2)

    run("number-csv", "--csv", tmp_path / "export.csv", "--output", tmp_path / "source")
    assert run("report", "latest_run", *lake_args) == []
    (first_load,) = run("load", *lake_args, *source_args, "--next")
    assert (
        first_load["runs"][0]["rows_rejected"],
        first_load["before"]["products"],
        first_load["after"]["products"],
    ) == (1, 0, 1)
    assert run("status", *lake_args, *source_args)[0]["next_batch"] == 2
    run("load", *lake_args, *source_args, "--batch", 2)
    assert run("load", *lake_args, *source_args, "--next")[0]["runs"] == []
    run("maintain", *lake_args)
    assert len(run("publish", *lake_args)) == 6

    reports = {name: run("report", name, *lake_args) for name in REPORTS}
    assert all(reports.values())
    assert reports["sales_by_country"][0]["total_revenue"] == 6.0
    assert reports["returns"][0]["return_rate"] == 0.25
    assert [entry["execution_type"] for entry in reports["recent_runs"]] == [
        "BATCH_2",
        "BATCH_1",
    ]
    (metrics,) = run(
        "report",
        "sales_metrics",
        *lake_args,
        "--start",
        "2024-01-10",
        "--end",
        "2024-01-11",
    )
    assert metrics["total_sales"] == 4.5
    assert run("withdraw", *lake_args, "--batch-size", 2, 2)[0][
        "execution_context"
    ] == {"rows_removed": 2}
    assert run("status", *lake_args, *source_args)[0]["first_skipped_batch"] == 2


def test_audit_passes_after_upload_and_fails_on_duplicate_transactions(
    spark, run, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "till.csv").write_text(f"{CSV_HEADER}\n{CSV_RECORD}")
    lake = Lake(spark, str(tmp_path / "lake"))
    assert (
        run("receive", "--lake", lake.root, "--uploads", tmp_path / "in")[0][
            "rows_inserted"
        ]
        == 1
    )
    assert [table["is_consistent"] for table in run("audit", "--lake", lake.root)] == [
        True
    ] * 4
    lake.transactions.append(lake.transactions.read())
    with pytest.raises(SystemExit, match="does not match"):
        run("audit", "--lake", lake.root)


def test_requests_are_logged_and_counted_in_catalog(spark, run, tmp_path):
    assert list(REPORT_OBJECTS) == REPORTS
    run("report", "products", "--lake", tmp_path, "--user", "ana")
    with pytest.raises(SystemExit):
        run("report", "products", "--lake", tmp_path, "--user", "bo", "--limit", 0)
    lake = Lake(spark, str(tmp_path))
    assert rows_of(
        lake.user_activity.read(),
        "user_name",
        "object_accessed",
        "rows_returned",
        "success",
    ) == [
        ("ana", "RETAIL.PROCESSED_DATA.PRODUCTS", 0, True),
        ("bo", "RETAIL.PROCESSED_DATA.PRODUCTS", None, False),
    ]
    run("deploy", "--lake", tmp_path)
    products = lake.catalog.read().filter("object_name = 'PRODUCTS'")
    assert rows_of(
        products, "query_count_last_30_days", "quality_score", "dependent_objects"
    ) == [(2, 1, "RETAIL.ANALYTICS.RETURNS_ANALYSIS,RETAIL.ANALYTICS.TOP_PRODUCTS")]


def test_merge_into_store_requires_period(run, tmp_path):
    data_dir = write_datasets(tmp_path / "data", invoice_lines=[line(1)])
    merge_args = (
        "job",
        "merge_prior_countries",
        "--data",
        data_dir,
        "--store",
        tmp_path / "store",
    )
    with pytest.raises(SystemExit):
        run(*merge_args)
    assert [
        run(*merge_args, "--period", period)[0]["total_revenue"]
        for period in ("may", "may", "june")
    ] == [2, 2, 4]


def test_job_runs_by_name(run, empty_dir):
    assert run("job", "country_kpis", "--data", empty_dir) == [
        {"countries_shown": 0, "top_country": None, "top_country_revenue": None}
    ]


def test_job_writes_tables_to_store_path(spark, run, empty_dir, tmp_path):
    results = run("job", "quality_metrics", "--data", empty_dir, "--store", tmp_path)
    assert (
        Lake(spark, str(tmp_path)).quality_metrics.read().count() == len(results) == 13
    )
    with pytest.raises(SystemExit):
        run("job", "country_kpis", "--data", empty_dir, "--store", tmp_path)


@pytest.mark.parametrize(
    "options", [("products", "--limit", 101), ("summary", "--limit", 1), ("nothing",)]
)
def test_invalid_report_arguments_are_rejected(run, tmp_path, options):
    with pytest.raises(SystemExit):
        run("report", "--lake", tmp_path, *options)
