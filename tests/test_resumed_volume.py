"""Test that rows of a large imported staging table are compared in tasks of bounded size."""

from tests.support import make_df, job_group, line, count_tasks_by_stage
from tillhouse import session
from tillhouse.plans.loading.loader import validate_lines
from tillhouse.plans.loading.model import read_model_lines
from tillhouse.plans.loading.staging import import_staging, ingest_delivery


def test_imported_row_comparison_task_count_scales_with_input_size(
    spark, lake, monkeypatch, as_if_large
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    import_staging(
        lake,
        make_df(
            spark,
            "staged_lines",
            [line(n, data_source="CSV_BATCH_1") for n in range(1, 111)],
        ),
    )
    with job_group(spark) as group:
        assert read_model_lines(lake).count() == 110
    assert 11 in count_tasks_by_stage(spark, group)
    with job_group(spark) as group:
        ingest_result = ingest_delivery(
            lake,
            validate_lines(make_df(spark, "invoice_lines", map(line, range(1, 371)))),
        )
    assert ingest_result.rows_staged == 260
    assert max(count_tasks_by_stage(spark, group)) >= 37
