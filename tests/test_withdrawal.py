"""Test that a batch rollback does not shuffle the retained lines."""

from tests.support import make_df, line, get_physical_plan, rows_of
from tillhouse.plans.loading.loader import Loader
from tillhouse.plans.loading.withdrawal import roll_back_batches
from tillhouse.sources.table import Table


def test_rollback_rewrites_retained_lines_without_shuffle(
    spark, lake, monkeypatch, configure
):
    Loader(
        lake,
        make_df(
            spark, "invoice_lines", [line(n, customer_id=n) for n in (1, 201, 401)]
        ),
    ).load_all()
    plans_by_path, original_write = {}, Table._write

    def capture_plan_and_write(table: Table, df, *args):
        plans_by_path[table.path] = get_physical_plan(df)
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    roll_back_batches(lake, [2])
    for table in (lake.transactions, lake.staging):
        assert "partitioning(" not in plans_by_path[table.path]
        assert rows_of(table.read(), "row_number_in_file") == [(1,), (401,)]
    assert rows_of(lake.products.read(), "unique_customers") == [(2,)]
