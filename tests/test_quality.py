"""Test side effects and edge cases of profiling, quality metrics, the model audit, the catalog and run log closing."""

import json

import pytest

from tests.support import make_df, line, rows_of, write_datasets
from tillhouse.plans.loading.lake import Lake, open_lake
from tillhouse.plans.loading.loader import Loader
from tillhouse.plans.metadata import jobs as metadata
from tillhouse.plans.metadata.runs import apply_run_end_events
from tillhouse.plans.quality import jobs
from tillhouse.plans.quality.audit import compare_tables
from tillhouse.sources.datasets import read_dataset


@pytest.fixture
def data_dir(tmp_path):
    lines = [
        line(n, quantity=n, description="MUG" if n % 2 else "CUP")
        for n in range(9, 0, -1)
    ]
    return write_datasets(
        tmp_path / "data", invoice_lines=[*lines, {"row_number_in_file": 10}]
    )


def test_json_profile_describes_every_column(spark, data_dir, tmp_path):
    jobs.source_export_and_profile(spark, data_dir, str(tmp_path / "out"))
    (profile_file,) = (tmp_path / "out" / "profile").glob("part-*")
    profile = json.loads(profile_file.read_text())
    assert (
        profile["file_info"]["total_rows"],
        profile["file_info"]["total_columns"],
    ) == (10, 8)
    assert profile["data_quality"]["completely_null_rows"] == 1
    assert profile["columns"]["description"] == {
        "data_type": "string",
        "non_null_count": 9,
        "null_count": 1,
        "null_percentage": 10.0,
        "unique_values": 2,
        "size_bytes": 27,
        "top_values": {"MUG": 5, "CUP": 4},
    }
    assert [
        profile["columns"]["quantity"][stat] for stat in ("min", "max", "mean")
    ] == [1, 9, 5]
    assert profile["columns"]["invoice_date"]["max"] == "2024-01-10T10:00:00"
    assert [row["quantity"] for row in profile["sample_data"]] == [
        "1",
        "2",
        "3",
        "4",
        "5",
    ]


def test_check_results_are_appended_with_thresholds(spark, data_dir, tmp_path):
    for error_below, warn_below in [(80, 90), (90, 91), (91, 92)]:
        jobs.quality_metrics(spark, data_dir, str(tmp_path), error_below, warn_below)
    metrics_df = (
        Lake(spark, str(tmp_path))
        .quality_metrics.read()
        .filter("check_name = 'null_country'")
    )
    assert rows_of(metrics_df, "error_threshold", "status") == [
        (80, "PASS"),
        (90, "WARNING"),
        (91, "ERROR"),
    ]
    assert metrics_df.select("check_timestamp").distinct().count() == 3
    with pytest.raises(ValueError):
        jobs.quality_metrics(spark, data_dir, error_below=99, warn_below=95)


def test_audit_reports_each_discrepancy_type(spark):
    schema = dict.fromkeys(["key", "low", "high"], "bigint")
    expected_df = make_df(
        spark,
        schema,
        [(1, 1, 1), (2, 2, 2), (3, None, 3), (4, 4, 4), (5, 5, 5), (6, 6, 6)],
    )
    stored_df = make_df(
        spark,
        schema,
        [(1, 1, 1), (2, 2, 2), (2, 2, 2), (3, 3, None), (4, 4, 0), (None, 7, 7)],
    )
    assert compare_tables(stored_df, expected_df, ["key"], schema).first().asDict() == {
        "stored_rows": 6,
        "repeated_keys": 1,
        "missing_keys": 2,
        "unexpected_keys": 1,
        "changed_keys": 2,
        "is_consistent": False,
    }


def test_audit_leaves_existing_lake_unchanged(spark, data_dir, tmp_path):
    Loader(
        open_lake(spark, str(tmp_path / "lake")),
        make_df(spark, "invoice_lines", [line(1)]),
    ).load_all()
    files_before = set(tmp_path.rglob("*"))
    audit_df = jobs.model_audit(spark, data_dir, str(tmp_path / "lake"))
    assert rows_of(audit_df, "stored_rows", "is_consistent") == [(1, True)] * 4
    assert set(tmp_path.rglob("*")) == files_before


@pytest.fixture
def catalogue_dir(tmp_path):
    activity_types = {
        "VIEWED": "VIEW",
        "FETCHED": "DOWNLOAD",
        "FILLED": "UPLOAD",
        "BASE": "UPLOAD",
    }
    objects = [
        (n, "DB", "S", name, "TABLE", "ana") for n, name in enumerate(activity_types)
    ]
    recent_event = {"activity_timestamp": "2024-12-20 10:00:00"}
    events = [
        recent_event
        | {"object_accessed": f"DB.S.{name}", "activity_type": activity_type}
        for name, activity_type in activity_types.items()
    ]
    edges = [{"source_object": "DB.S.BASE", "target_object": "DB.S.VIEWED"}]
    return write_datasets(
        tmp_path / "data",
        catalog_objects=objects,
        user_activity=events,
        lineage_edges=edges,
    )


def test_objects_read_directly_or_indirectly_are_not_flagged_unused(
    spark, lake, catalogue_dir
):
    for _ in range(2):
        impact_df = metadata.catalog_change_impact(spark, catalogue_dir, lake.root)
        assert rows_of(impact_df.filter("is_unused"), "full_name") == [("DB.S.FILLED",)]
    assert len(lake.lineage.history()) == 1


def test_catalog_refresh_is_idempotent(spark, lake, catalogue_dir):
    snapshots = []
    for _ in range(2):
        metadata.catalog_refresh(spark, catalogue_dir, lake.root)
        snapshots.append(rows_of(lake.catalog.read()))
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) == 4 + 11
    base_df = lake.catalog.read().filter("object_name = 'BASE'")
    assert rows_of(base_df, "catalog_id", "data_owner", "dependent_objects") == [
        (3, "ana", "DB.S.VIEWED")
    ]
    assert lake.quality_metrics.read().count() == 2 * 4


def test_apply_run_end_events_is_idempotent(spark, awkward_dir):
    run_log_df, end_events_df = (
        read_dataset(spark, awkward_dir, name) for name in ("run_log", "run_endings")
    )
    closed_df = apply_run_end_events(run_log_df, end_events_df)
    assert not closed_df.dropna(subset="closed_by").isEmpty()
    assert rows_of(apply_run_end_events(closed_df, end_events_df)) == rows_of(closed_df)
