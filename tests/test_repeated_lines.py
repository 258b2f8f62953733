"""Test that duplicate line detection runs in tasks of bounded size."""

from tests.support import make_df, job_group, line, rows_of, count_tasks_by_stage
from tillhouse import session
from tillhouse.plans.quality.checks import find_duplicate_lines


def test_duplicate_detection_task_count_scales_with_input_size(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    lines_df = make_df(
        spark,
        "invoice_lines",
        [line(n, quantity=n % 228, customer_id=None) for n in range(230)],
    )
    with job_group(spark) as group:
        assert rows_of(
            find_duplicate_lines(lines_df), "first_row", "last_row", "copies"
        ) == [(0, 228, 2), (1, 229, 2)]
    assert 23 in count_tasks_by_stage(spark, group)
