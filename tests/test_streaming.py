"""Test that streams reach the same state regardless of arrival order and recover from a crash during a micro-batch."""

import os
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import invoice_lines
from tests.support import make_arrow_table, failing_write, line, rows_of
from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.staging import read_quarantined_rows
from tillhouse.schemas import INPUTS
from tillhouse.sources.datasets import stream_dataset
from tillhouse.streaming.activity import start_activity_log
from tillhouse.streaming.daily_sales import get_daily_sales_table, start_daily_sales
from tillhouse.streaming.failure_alerts import get_alerts_table, start_failure_alerts
from tillhouse.streaming.ingest import reconcile_product_totals, start_line_load
from tillhouse.streaming.milestones import get_milestones_table, start_milestones


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "live")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for callbacks that land rows and restart the query, optionally failing a table write first."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def make_batch_runner(dataset, start_query):
        def run_batch(rows, fail_on_table=None):
            pq.write_table(
                make_arrow_table(INPUTS[dataset], rows),
                landing_dir / f"{next(file_counter)}.parquet",
            )
            if fail_on_table:
                with failing_write(fail_on_table), pytest.raises(
                    StreamingQueryException
                ):
                    start_query(
                        stream_dataset(spark, str(landing_dir), dataset)
                    ).awaitTermination()
            start_query(
                stream_dataset(spark, str(landing_dir), dataset)
            ).awaitTermination()

        return run_batch

    return make_batch_runner


def test_activity_log_deduplicates_events_and_applies_defaults(spark, feed, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), clock=lambda: datetime(2025, 1, 1))
    run_batch = feed(
        "user_activity", lambda stream_df: start_activity_log(lake, stream_df)
    )
    minimal_event = {"activity_id": 1}
    failed_event = {
        "activity_id": 2,
        "success": False,
        "activity_timestamp": "2024-05-01 00:00:00",
    }
    run_batch([minimal_event, minimal_event])
    run_batch([minimal_event, failed_event], fail_on_table="user_activity")
    assert rows_of(
        lake.user_activity.read(), "activity_id", "activity_timestamp", "success"
    ) == [
        (1, datetime(2025, 1, 1), True),
        (2, datetime(2024, 5, 1), False),
    ]


@pytest.mark.parametrize(
    "dataset, start",
    [
        ("invoice_lines", start_milestones),
        ("invoice_lines", start_daily_sales),
        ("run_log", start_failure_alerts),
    ],
)
def test_new_checkpoint_for_existing_tables_is_rejected(feed, folder, dataset, start):
    run_batch = feed(dataset, lambda stream_df: start(stream_df, folder))
    run_batch([line(1)])
    os.rename(f"{folder}/checkpoints", f"{folder}/mislaid")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_batch([line(2)])


def test_late_line_updates_totals_for_its_invoice_date(spark, feed, folder):
    run_batch = feed(
        "invoice_lines", lambda stream_df: start_daily_sales(stream_df, folder)
    )
    run_batch(
        [line(1), line(2, invoice_date="2024-12-01 10:00:00"), line(3, quantity=0)]
    )
    run_batch([line(4, quantity=3), line(5, quantity=-2)], fail_on_table="daily_sales")
    assert rows_of(get_daily_sales_table(spark, folder).read().drop("country")) == [
        (date(2024, 1, 10), 2, 4, Decimal(8), 1, Decimal(4)),
        (date(2024, 12, 1), 1, 1, Decimal(2), 0, Decimal(0)),
    ]


def test_late_failure_merges_two_bursts(spark, feed, folder):
    def make_failed_runs(*minutes):
        run = {"job_name": "LOAD", "status": "FAILED", "rows_processed": 2}
        return [
            run
            | {"execution_id": minute, "start_time": datetime(2024, 1, 1, 9, minute)}
            for minute in minutes
        ]

    run_batch = feed(
        "run_log", lambda stream_df: start_failure_alerts(stream_df, folder)
    )
    run_batch(
        make_failed_runs(0, 20, 21, 32)
        + [
            make_failed_runs(0)[0] | {"start_time": datetime(2024, 1, day)}
            for day in range(3, 20)
        ]
    )
    assert get_alerts_table(spark, folder).read().isEmpty()
    run_batch(make_failed_runs(10), fail_on_table="failure_alerts")
    assert len(list(Path(folder).glob("failure_bursts/*00000002-*/bucket=*"))) == 1
    assert rows_of(get_alerts_table(spark, folder).read()) == [
        ("LOAD", datetime(2024, 1, 1, 9, 0), datetime(2024, 1, 1, 9, 21), 4, 8)
    ]


def test_burst_extends_across_midnight_in_both_directions(spark, feed, folder):
    run_batch = feed(
        "run_log",
        lambda stream_df: start_failure_alerts(stream_df, folder, min_failures=1),
    )
    for start_time in (
        "2024-01-02 00:04:00",
        "2024-01-01 23:55:00",
        "2024-01-02 00:14:00",
    ):
        run_batch([{"job_name": "LOAD", "status": "FAILED", "start_time": start_time}])
    assert rows_of(get_alerts_table(spark, folder).read()) == [
        ("LOAD", datetime(2024, 1, 1, 23, 55), datetime(2024, 1, 2, 0, 14), 3, 0)
    ]
