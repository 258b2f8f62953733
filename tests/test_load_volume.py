"""Tests that large loads avoid unnecessary sorts and limit the number of rows per task."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tests.support import make_df, job_group, line, count_tasks_by_stage
from tillhouse import session
from tillhouse.plans.loading.loader import Loader


def test_load_stages_without_sorting_and_clusters_with_bounded_task_size(
    spark, lake, monkeypatch, as_if_large
):
    staging_partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(
        writer: DataFrameWriter, columns: list[str]
    ) -> DataFrameWriter:
        if "has_missing_customer_id" in writer._df.columns:
            staging_partition_columns.append(columns)
        return original_partition_by(writer, columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    lines = [
        line(n, invoice_date=datetime(2024, 1, 1) + timedelta(days=n * 37 % 110))
        for n in range(1, 111)
    ]
    with job_group(spark) as group_id:
        Loader(lake, make_df(spark, "invoice_lines", lines)).backfill(1, 1)
    assert staging_partition_columns == [[]]
    assert 11 in count_tasks_by_stage(spark, group_id)
    assert lake.staging.read().count() == lake.transactions.read().count() == 110
    for file in Path(lake.transactions.path).rglob("*.parquet"):
        timestamps = pq.ParquetFile(file).read()["invoice_date"].to_pylist()
        assert timestamps == sorted(timestamps)
