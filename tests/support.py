"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from io import StringIO
from pathlib import Path
from threading import Lock
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.staging import read_quarantined_rows
from tillhouse.schemas import AUDIT, INPUTS, Columns, to_ddl
from tillhouse.sources.table import Table

# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_STDOUT_LOCK = Lock()
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def _to_arrow_type(dtype: str) -> pa.DataType:
    if dtype.startswith("decimal"):
        return pa.decimal128(
            *map(int, dtype.removeprefix("decimal(").removesuffix(")").split(","))
        )
    return _ARROW_TYPES[dtype]


def _coerce_value(value: object, dtype: str) -> object:
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    return (
        datetime.fromisoformat(value)
        if dtype == "timestamp_ntz" and isinstance(value, str)
        else value
    )


def make_arrow_table(columns: Columns, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys become null). Timestamps and decimals may be strings."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(record.get(name), dtype) for record in records],
                _to_arrow_type(dtype),
            )
            for name, dtype in columns.items()
        }
    )


def make_df(
    spark: SparkSession, columns: Columns | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a DataFrame. ``columns`` is either a schema or the name of an input dataset whose schema to use."""
    schema = INPUTS[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_datasets(data_dir: Path, **datasets: Iterable[dict | Sequence]) -> str:
    """Write each input dataset as Parquet and return the directory path. Omitted datasets are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in INPUTS.items():
        pq.write_table(
            make_arrow_table(columns, datasets.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def line(position: int | None, **changes: object) -> dict:
    """Build a valid invoice line, with ``changes`` overriding the defaults."""
    return {
        "row_number_in_file": position,
        "invoice_no": "I1",
        "stock_code": "A",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": "2024-01-10 10:00:00",
        "unit_price": "2.00",
        "customer_id": 1,
        "country": "Northland",
    } | changes


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so rows align despite floating-point error."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, str(type(value)), value) for value in values]


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples. Nulls sort first."""
    return sorted(
        map(tuple, result.select(*(columns or result.columns)).collect()), key=_sort_key
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else left == right
            )
            assert is_equal, f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that the schema and rows match the DuckDB query, excluding ``ignored_columns`` that SQL cannot produce."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = result.drop(*ignored_columns)
    assert [(name, _to_arrow_type(dtype)) for name, dtype in actual.dtypes] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        actual.collect(), zip(*(column.to_pylist() for column in expected.columns))
    )


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan printed by ``explain("formatted")``."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def count_tasks_by_stage(spark: SparkSession, group_id: str) -> list[int]:
    """Return the planned task count for each stage in a job group."""
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id)))
    return [
        stage.numTasks
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    ]


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Assign Spark jobs started inside the block to a new job group and yield its id."""
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def round_to_cents(value: Fraction) -> Decimal:
    """Round an exact value to two decimal places, with ties rounded away from zero."""
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(f"{cents if value >= 0 else -cents}e-2")


@contextmanager
def failing_write(table_name: str) -> Iterator[None]:
    """Simulate a storage outage by failing every write to the named table."""
    original_write = Table._write

    def write_or_fail(table: Table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError(f"cannot write {table_name}")
        return original_write(table, *args)

    with patch.object(Table, "_write", write_or_fail):
        yield


@contextmanager
def opened_folders() -> Iterator[dict[str, set[str]]]:
    """Record the leaf directories read or written inside the block, keyed by table name."""
    dirs_by_table: dict[str, set[str]] = defaultdict(set)
    original_scan = Table._scan

    def scan_and_record(table: Table, paths: Sequence[str]) -> DataFrame:
        df = original_scan(table, paths)
        dirs_by_table[table.path.rpartition("/")[2]] |= {
            file.split("/")[-2] for file in df.inputFiles()
        }
        return df

    with patch.object(Table, "_scan", scan_and_record):
        yield dirs_by_table


def snapshot_lake(lake: Lake) -> list[list[tuple]]:
    """Collect the staging, quarantine, fact and dimension rows, excluding load and audit timestamps."""
    tables = [
        lake.staging.read(),
        read_quarantined_rows(lake),
        lake.transactions.read(),
    ]
    tables += [dimension.read() for dimension in lake.dimensions]
    return [rows_of(df.drop("load_timestamp", *AUDIT)) for df in tables]
