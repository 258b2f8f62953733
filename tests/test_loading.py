"""Tests that loading produces the same lake state regardless of batching, reruns or failures."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_data import invoice_lines
from tests.support import (
    failing_write,
    make_df,
    line,
    snapshot_lake,
    opened_folders,
    get_physical_plan,
    rows_of,
)
from tillhouse.plans.loading import jobs
from tillhouse.plans.loading.cleaning import filter_valid_lines
from tillhouse.plans.loading.dimensions import build_customer_dimension, build_dimension
from tillhouse.plans.loading.fact import read_date_range
from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.loader import BatchRange, Loader, load_feed
from tillhouse.plans.loading.staging import import_staging, read_quarantined_rows
from tillhouse.plans.metadata.runs import compute_loaded_ranges
from tillhouse.plans.quality.audit import audit_model
from tillhouse.sources.datasets import read_dataset

SIZE = 100


@pytest.fixture(scope="module")
def source(spark):
    lines = invoice_lines(random.Random(2), 150)
    return make_df(
        spark,
        "invoice_lines",
        [row for row in lines if row["row_number_in_file"] <= 3 * SIZE],
    )


@pytest.fixture(scope="module")
def loaded_at_once(spark, source, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")), date(2025, 1, 1))
    Loader(lake, source, SIZE).load_all()
    for table in lake.dimensions:
        expected_df = build_dimension(table.dimension, filter_valid_lines(source))
        assert rows_of(table.read(), *expected_df.columns) == rows_of(expected_df)
    assert (
        lake.staging.read().count() + read_quarantined_rows(lake).count()
        == source.count()
    )
    return snapshot_lake(lake)


def make_raw_row(receipt_id: int, row_number: int, **overrides) -> dict:
    return (
        line(row_number, quantity="1", customer_id="1", receipt_id=receipt_id)
        | overrides
    )


@pytest.mark.parametrize(
    "table",
    [
        "staging",
        "load_errors",
        "transactions",
        "countries_total_orders_ledger",
        "products",
    ],
)
def test_next_run_recovers_from_write_failure(lake, source, loaded_at_once, table):
    loader = Loader(lake, source, SIZE)
    with failing_write(table), pytest.raises(OSError):
        loader.load_range(1, 2)
    loader.load_all()
    assert snapshot_lake(lake) == loaded_at_once
    failed, completed = lake.run_log.read().orderBy("execution_id").collect()
    assert (failed.status, completed.status) == ("FAILED", "COMPLETED")
    assert json.loads(failed.error_details)["type"] == "OSError"


def test_next_batch_skips_rejects_and_gaps_and_revisits_batch_with_new_rows(
    spark, lake
):
    lines = [line(1), line(2, quantity=0), line(3, country=None), line(9)]
    loader = Loader(lake, make_df(spark, "invoice_lines", lines), batch_size=2)
    runs = list(iter(loader.load_next, None))
    assert [
        (run.execution_type, run.rows_processed, run.rows_inserted, run.rows_rejected)
        for run in runs
    ] == [
        ("BATCH_1", 2, 1, 1),
        ("BATCH_2", 1, 0, 1),
        ("BATCH_5", 1, 1, 0),
    ]
    status = (
        Loader(lake, make_df(spark, "invoice_lines", [*lines, line(10)]), batch_size=2)
        .status()
        .first()
    )
    assert (
        status.transactions,
        status.last_processed_row,
        status.next_batch,
        status.progress_pct,
    ) == (2, 9, 5, 40.0)
    assert (status.next_start_row, status.next_end_row) == (9, 10)
    assert rows_of(lake.run_log.table.read().groupBy("status").count()) == [
        ("COMPLETED", 3),
        ("RUNNING", 3),
    ]
    assert rows_of(
        compute_loaded_ranges(lake.run_log.read()), "first_row", "last_row"
    ) == [(1, 4), (9, 10)]


@pytest.mark.parametrize(
    "dataset, rows",
    [
        ("invoice_lines", [line(1), line(3), line(4, quantity=0), line(7)]),
        (
            "csv_rows",
            [
                make_raw_row(1, 1),
                make_raw_row(2, 3),
                make_raw_row(3, 4, quantity="many"),
                make_raw_row(4, 7),
            ],
        ),
    ],
    ids=["typed", "text"],
)
def test_backfill_logs_row_counts_per_batch(spark, lake, dataset, rows):
    loader = Loader(lake, make_df(spark, dataset, rows), batch_size=2)
    loader.load_batch(1)
    loader.backfill(1, 4)
    entries = lake.run_log.read().filter("execution_id > 2")
    assert rows_of(
        entries, "execution_type", "rows_processed", "rows_inserted", "rows_rejected"
    ) == [
        ("BATCH_1", 1, 0, 0),
        ("BATCH_2", 2, 1, 1),
        ("BATCH_4", 1, 1, 0),
    ]
    assert json.loads(rows_of(entries, "execution_context")[1][0]) == {
        "batch_number": 2,
        "start_row": 3,
        "end_row": 4,
    }


def test_merge_is_idempotent_and_blocked_by_incomplete_increment(spark, lake):
    lines = filter_valid_lines(make_df(spark, "invoice_lines", [line(1)]))
    for increment in (1, 1, 2, 1):
        lake.customers.merge(increment, lines, lake.clock())
    assert rows_of(lake.customers.read(), "total_orders", "total_amount_spent") == [
        (1, Decimal("4.00"))
    ]
    assert lake.customers.read().filter("created_at < updated_at").count() == 1
    with failing_write("customers"), pytest.raises(OSError):
        lake.customers.merge(3, lines, lake.clock())
    with pytest.raises(RuntimeError, match="increment 3"):
        lake.customers.merge(4, lines, lake.clock())


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_incremental_merge_prunes_buckets_and_matches_full_rebuild(
    spark, lake, configure, broadcast_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    next_month_lake = Lake(spark, lake.root, date(2025, 2, 1))
    increments = [
        (lake, [line(n, customer_id=n, unit_price=f"{n}.37") for n in range(1, 5001)]),
        (lake, [line(6001, customer_id=7, invoice_no="I2", unit_price=9000)]),
        (next_month_lake, [line(6002, customer_id=-1)]),
        (next_month_lake, [line(6003, customer_id=-1, country="Southland")]),
    ]
    cumulative_rows, merge_stats = [], []
    for increment, (current_lake, rows) in enumerate(increments, start=1):
        customers = current_lake.customers
        lines = filter_valid_lines(make_df(spark, "invoice_lines", rows))
        with opened_folders() as scanned_dirs:
            updated_count = customers.merge(increment, lines, lake.clock())
        merge_stats.append(
            (
                updated_count,
                len(scanned_dirs["customers"]),
                len(scanned_dirs["customers_total_orders_ledger"]),
            )
        )
        cumulative_rows += rows
        expected_df = build_customer_dimension(
            filter_valid_lines(make_df(spark, "invoice_lines", cumulative_rows)),
            current_lake.as_of,
        )
        assert rows_of(
            current_lake.tables()["processed_data", "customers"].read(),
            *expected_df.columns,
        ) == rows_of(expected_df)
    # The first load on a new as-of date refreshes every customer's recency, so it scans all customer buckets.
    assert merge_stats == [(0, 8, 8), (1, 1, 1), (0, 8, 1), (1, 1, 1)]


def test_status_reports_skipped_batches(spark, lake):
    loader = Loader(
        lake,
        make_df(
            spark, "invoice_lines", [line(1, quantity=0), line(2), line(3), line(4)]
        ),
        batch_size=1,
    )
    loader.load_batch(4)
    assert rows_of(
        loader.status(), "next_batch", "skipped_batches", "first_skipped_batch"
    ) == [(None, 2, 2)]


def test_reloading_corrected_batch_resolves_errors(spark, lake):
    for country in (None, "Northland"):
        Loader(
            lake, make_df(spark, "invoice_lines", [line(1, country=country)])
        ).load_batch(1)
    assert rows_of(read_quarantined_rows(lake), "error_column", "resolved") == [
        ("country", True)
    ]
    assert rows_of(lake.transactions.read(), "country") == [("Northland",)]


def test_imported_staging_counts_each_key_once_in_eligible_tables(spark, lake):
    row_sources = [
        (1, "CSV_BATCH_1"),
        (1, "CSV_BATCH_1"),
        (2, "REBATCHED"),
        (3, "EXCEL_UPLOAD"),
        (None, "CSV_BATCH_1"),
    ]
    staged_df = make_df(
        spark,
        "staged_lines",
        [
            line(row_number, data_source=data_source)
            for row_number, data_source in row_sources
        ],
    )
    for _ in range(2):
        import_staging(lake, staged_df)
        Loader(lake, make_df(spark, "invoice_lines", map(line, range(1, 5)))).load_all()
        assert lake.staging.read().count() == 6
        assert rows_of(lake.transactions.read(), "transaction_id") == [
            ("I1_A_1",),
            ("I1_A_4",),
        ]
        assert rows_of(lake.products.read(), "total_quantity_sold") == [(3,)]
    assert rows_of(audit_model(lake), "is_consistent") == [(True,)] * 4


def test_correction_in_later_run_resolves_error(spark, lake):
    first_batch = [
        make_raw_row(1, 1, quantity="two"),
        make_raw_row(2, 2, country=""),
        make_raw_row(3, 3),
    ]
    second_batch = [make_raw_row(4, 1), make_raw_row(5, 3, quantity="9")]
    for batch in (first_batch, second_batch, first_batch):
        load_feed(lake, make_df(spark, "csv_rows", batch), "outlet")
    assert rows_of(
        read_quarantined_rows(lake), "row_number_in_file", "error_message", "resolved"
    ) == [
        (1, "quantity is unreadable", True),
        (2, "country is missing", False),
    ]
    assert (
        json.loads(
            read_quarantined_rows(lake).filter("resolved").first().raw_data_json
        )["quantity"]
        == "two"
    )
    assert rows_of(lake.transactions.read(), "transaction_id", "quantity") == [
        ("I1_A_1_outlet", 1),
        ("I1_A_3_outlet", 1),
    ]


@pytest.mark.parametrize(
    "job", [jobs.staging_rows, jobs.quarantine_rows, jobs.file_audit]
)
def test_loading_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = rows_of(job(spark, awkward_dir, str(tmp_path)))
    assert (
        first_result and rows_of(job(spark, awkward_dir, str(tmp_path))) == first_result
    )


def test_read_date_range_prunes_month_partitions(spark, lake, tmp_path):
    timestamps = [
        "2024-03-31 23:59:59",
        "2024-04-02 00:00:00",
        "2024-04-20 23:59:59",
        "2024-04-21 00:00:00",
    ]
    Loader(
        lake,
        make_df(
            spark,
            "invoice_lines",
            [line(n, invoice_date=ts) for n, ts in enumerate(timestamps, 1)],
        ),
    ).load_all()
    # Corrupt the March files so that the read fails unless their partition is pruned.
    march_files = list(
        tmp_path.glob(
            "lake/processed_data/transactions/*/invoice_period=2024-03-01/*.parquet"
        )
    )
    for file in march_files:
        file.write_text("damaged")
    april_df = read_date_range(lake.transactions, date(2024, 4, 2), date(2024, 4, 20))
    assert march_files and rows_of(april_df, "row_number_in_file") == [(2,), (3,)]


def test_batch_range_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(
        BatchRange(2, 3).window(read_dataset(spark, awkward_dir, "invoice_lines"))
    )
    assert (
        "GreaterThanOrEqual(row_number_in_file,201), LessThanOrEqual(row_number_in_file,600)"
        in plan
    )
