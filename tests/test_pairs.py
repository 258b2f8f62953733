"""Test that basket pairs are generated in tasks of bounded size, with infrequent pairs pruned inside each task."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import make_df, job_group, line, rows_of, count_tasks_by_stage
from tillhouse import session
from tillhouse.operators import pairs
from tillhouse.plans.insights.orders import build_baskets
from tillhouse.sources import storage


@pytest.mark.parametrize("oversized", [0, 60, 10_000])
def test_only_frequent_pairs_of_large_baskets_are_materialized(
    spark, tmp_path, monkeypatch, oversized
):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(400), rng.randrange(40, 80))) for _ in range(60)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    monkeypatch.setattr(storage, "checkpoint_root", lambda _: str(tmp_path))
    result_df = pairs.find_frequent_pairs(
        make_df(spark, {"basket": "bigint", "item": "bigint"}, rows), 5, oversized
    )
    assert rows_of(result_df, "item_a", "item_b", "support") == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 5
    )
    assert max(
        spark.read.parquet(str(checkpoint)).count()
        for checkpoint in tmp_path.glob("*/rows")
    ) <= len(rows)


def test_build_baskets_task_count_scales_with_input_size(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    lines_df = make_df(
        spark, "invoice_lines", [line(n, stock_code=str(n % 100)) for n in range(230)]
    )
    with job_group(spark) as group:
        assert build_baskets(lines_df).count() == 100
    assert 23 in count_tasks_by_stage(spark, group)
