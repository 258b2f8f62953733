"""Test Parquet compression for tables that grow with invoice line volume."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_df, line
from tillhouse.plans.loading.loader import Loader


def test_tables_use_zstd_compression(spark, lake):
    Loader(lake, make_df(spark, "invoice_lines", [line(1)])).load_all()
    for table in (lake.staging, lake.transactions, *lake.ledgers()):
        (file,) = Path(table.path).rglob("*.parquet")
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
