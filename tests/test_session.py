"""Test that concurrent steps do not interfere with each other or leak session configuration."""

from functools import partial

from tests.support import make_df, rows_of
from tillhouse.session import overridden, run_concurrently


def test_concurrent_steps_can_share_in_memory_df_using_to_json(spark):
    numbers = range(20_000)
    shared_df = make_df(spark, {"n": "bigint"}, list(zip(numbers))).selectExpr(
        "n", "to_json(struct(n)) AS record"
    )
    results = run_concurrently(spark, *[partial(rows_of, shared_df)] * 8)
    assert all(result == [(n, f'{{"n":{n}}}') for n in numbers] for result in results)
    assert spark.conf.get("spark.sql.optimizer.excludedRules") is None


def test_overlapping_config_overrides_can_exit_in_any_order(spark):
    session = spark.newSession()
    key = "spark.sql.shuffle.partitions"
    original_value = session.conf.get(key)
    first = overridden(session, {key: "3"})
    second = overridden(session, {key: "5"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(key) == "5"
    assert session.conf.get(key) == original_value
