"""Test table storage, scratch directories, and CSV and JSON I/O."""

import csv
import json
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.awkward_data import CSV_HEADER, CSV_RECORD, TEXTS
from tests.support import make_df, line, rows_of
from tillhouse.plans.loading.loader import Loader
from tillhouse.plans.loading.staging import read_quarantined_rows
from tillhouse.schemas import SOURCE
from tillhouse.session import run_concurrently
from tillhouse.sources.bulk import bulk_load
from tillhouse.sources.csv_files import read_csv_with_positions, write_csv
from tillhouse.sources.json_records import export_records
from tillhouse.sources.spans import PositionRange, read_position_range
from tillhouse.sources.storage import (
    checkpoint_root,
    make_scratch_folder,
    temporary_scratch,
)
from tillhouse.sources.table import Table, as_only_writer


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), {"id": "bigint"})


def ids(df):
    return [value for (value,) in rows_of(df, "id")]


def test_read_returns_latest_replace_and_subsequent_appends(spark, table):
    assert ids(table.read()) == []
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [0, 10, 11])
    assert [version.number for version in table.superseded()] == [1]


def test_failed_write_is_not_committed(spark, table):
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), "7"
        )
    assert (ids(table.read()), table.has("7"), table.last_increment()) == (
        [0, 1],
        False,
        -1,
    )


def test_append_once_is_idempotent_per_label(spark, table):
    assert (
        ids(table.append_once(spark.range(2), "3"))
        == ids(table.append_once(spark.range(5), "3"))
        == [0, 1]
    )
    assert (ids(table.read()), table.last_increment()) == ([0, 1], 3)
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_single_writer_caches_table_listing_until_next_write(spark, table, monkeypatch):
    list_calls = []
    original_list_writes = table._list_writes
    monkeypatch.setattr(
        table, "_list_writes", lambda: list_calls.append(1) or original_list_writes()
    )
    with as_only_writer():
        assert table.history() == table.current() == []
        with as_only_writer():
            table.append(spark.range(1))
        assert (ids(table.read()), len(table.history()), len(list_calls)) == ([0], 1, 2)


def test_rewrite_replaces_only_consecutive_writes(spark, table):
    for start in range(3):
        table.append(spark.range(start, start + 1))
    first, second, third = table.current()
    with pytest.raises(ValueError, match="consecutive"):
        table.rewrite([first, third], table.read([first, third]))
    table.rewrite([second, third], table.read([second, third]))
    assert (ids(table.read()), table.superseded()) == ([0, 1, 2], [second, third])


def test_range_read_prunes_non_overlapping_writes(spark, tmp_path):
    positions_table = Table(
        spark, str(tmp_path / "positions"), {"row_number_in_file": "bigint"}
    )
    for row_range in (PositionRange(-9, 0), PositionRange(1, 10)):
        positions_table.append(
            spark.range(row_range.low, row_range.high + 1).toDF("row_number_in_file"),
            row_range.label,
        )
    result_df = read_position_range(positions_table, PositionRange(9, 20))
    assert rows_of(result_df) == [(9,), (10,)]
    assert all("rows_1_10" in file for file in result_df.inputFiles())


def test_range_read_prunes_writes_between_sparse_positions(spark, tmp_path):
    positions_table = Table(
        spark, str(tmp_path / "positions"), {"row_number_in_file": "bigint"}
    )
    for low in (0, 1000, 2000):
        positions_table.append(
            spark.range(low, low + 1000).toDF("row_number_in_file"),
            PositionRange(low, low + 999).label,
        )
    incoming_df = make_df(spark, positions_table.columns, [(5,), (3000,), (3001,)])
    result_df = read_position_range(
        positions_table, PositionRange(5, 3001), incoming_df
    )
    assert rows_of(result_df) == [(5,)] and all(
        "rows_0_999" in file for file in result_df.inputFiles()
    )


def test_bulk_load_rejects_invalid_schema_mode_or_table_name(spark, tmp_path):
    bulk_load(spark.range(2), str(tmp_path), "ids")
    for df, table_name, mode in [
        (spark.range(1).toDF("other"), "ids", "append"),
        (spark.range(1), "ids", "upsert"),
        (spark.range(1), "../ids", "append"),
    ]:
        with pytest.raises(ValueError):
            bulk_load(df, str(tmp_path), table_name, mode)


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "/shared/"}
    )
    assert checkpoint_root(mock_session) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_temporary_scratch_removes_only_dirs_created_in_context(spark):
    outer_dir = make_scratch_folder(spark, "test")
    with temporary_scratch(spark):
        inner_dirs = [
            make_scratch_folder(spark, "test"),
            *run_concurrently(spark, lambda: make_scratch_folder(spark, "test")),
        ]
    assert [Path(urlparse(uri).path).exists() for uri in (outer_dir, *inner_dirs)] == [
        True,
        False,
        False,
    ]


def test_csv_positions_are_sequential_across_files_and_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "3000")
    configure("spark.sql.files.openCostInBytes", "0")
    for name, positions in {
        "a": range(1, 8),
        "b": range(8, 400),
        "c": range(0),
        "d": range(400, 450),
    }.items():
        records = [CSV_RECORD.replace("I1", str(position)) for position in positions]
        (tmp_path / f"{name}.csv").write_text("\n".join([CSV_HEADER, *records, ""]))
    result_df = read_csv_with_positions(spark, str(tmp_path))
    assert rows_of(result_df, "row_number_in_file", "invoice_no", "stock_code") == [
        (position, str(position), "007") for position in range(1, 450)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_positions_are_exact_with_quoted_newlines_across_splits(
    spark, configure, tmp_path, ending
):
    configure("spark.sql.files.maxPartitionBytes", "900")
    rng = random.Random(4)
    tokens = ["\n", "\n", '"', ",", "MUG", " ", "\r\n", "é" * 20]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in range(300)] + [
        "long\n" * 600
    ]
    with (tmp_path / "export.csv").open("w", newline="") as file:
        writer = csv.writer(file, lineterminator=ending)
        writer.writerows(
            [SOURCE, *([text, "A", text, 1, None, 2, 3, text] for text in texts)]
        )
        file.write(
            f'{ending}I1,A,12" RULER,1,,2,3,Northland{ending}I2,A,MUG,1,,2,3,Northland'
        )
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    result_df = read_csv_with_positions(spark, str(tmp_path))
    expected = [
        *zip(texts, texts, texts),
        ("I1", '12" RULER', "Northland"),
        ("I2", "MUG", "Northland"),
    ]
    assert rows_of(
        result_df, "row_number_in_file", "invoice_no", "description", "country"
    ) == [(position, *fields) for position, fields in enumerate(expected, start=1)]


def test_records_with_wrong_field_count_are_quarantined(spark, lake, tmp_path):
    # Deliberately malformed records: a decimal comma, a truncated record and an unterminated quote.
    malformed_records = [
        "I1,A,MUG,1,2024-01-10 10:00:00,2,50,700001,Northland",
        "I1,A,MUG,1",
        'I1,A,"MUG,1',
    ]
    valid_record = "I2,A,MUG,1,2024-01-10 10:00:00,2.50,7,Northland"
    (tmp_path / "export.csv").write_text(
        "\n".join([CSV_HEADER, *malformed_records, valid_record])
    )
    Loader(
        lake, read_csv_with_positions(spark, str(tmp_path / "export.csv"))
    ).load_all()
    assert rows_of(lake.transactions.read(), "transaction_id") == [("I2_A_4",)]
    errors = rows_of(
        read_quarantined_rows(lake), "row_number_in_file", "error_type", "raw_data_json"
    )
    assert [
        (position, error_type, json.loads(raw_json)["line"])
        for position, error_type, raw_json in errors
    ] == [
        (position, "MALFORMED", record)
        for position, record in enumerate(malformed_records, start=1)
    ]


def test_csv_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_HEADER.replace("UnitPrice", "Cost"))
    with pytest.raises(ValueError, match="unit_price"):
        read_csv_with_positions(spark, str(tmp_path))


def test_csv_export_preserves_row_order_and_text(spark, tmp_path, as_if_large):
    texts = [*TEXTS, "a\r\nb", "#", '"', "\n", "\\"]
    lines = [
        line(n, invoice_no=text, description=text, country=text)
        for n, text in enumerate(texts, start=1)
    ]
    export_dir = tmp_path / "export"
    write_csv(
        make_df(spark, "invoice_lines", [{"row_number_in_file": 99}, *reversed(lines)]),
        str(export_dir),
    )

    records = []
    for part_file in sorted(export_dir.glob("*.csv")):
        with part_file.open(newline="") as file:
            header, *rows = csv.reader(file)
        assert header == list(SOURCE)
        records += rows
    assert [record[2] for record in records] == [*texts, ""]
    round_trip_df = read_csv_with_positions(spark, str(export_dir))
    assert rows_of(round_trip_df, "row_number_in_file", "invoice_no", "country") == [
        (n, text or None, text or None)
        for n, text in enumerate([*texts, None], start=1)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(make_df(spark, "invoice_lines", []), str(export_dir))


def test_json_records_have_lowercase_keys_and_explicit_nulls(spark, tmp_path):
    df = make_df(
        spark,
        {"Code": "string", "RATE": "double", "Price": "decimal(10,2)"},
        [("007", float("nan"), "1.50")],
    )
    assert rows_of(export_records(df, str(tmp_path / "out"))) == [("007", None, 1.5)]
    (record,) = (
        text
        for part_file in (tmp_path / "out").glob("*.json")
        for text in part_file.read_text().splitlines()
    )
    assert json.loads(record) == {"code": "007", "rate": None, "price": 1.5}
