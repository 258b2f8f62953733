"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, lowercase_ascii
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows_of,
    get_sample_dir,
)
from tillhouse.llm import exact_dedup, jobs, sql
from tillhouse.llm.exact_dedup import find_exact_duplicates


def generate_skewed_texts() -> list[str | None]:
    rng = random.Random(1)
    shared_prefix_texts = [
        f"{'the same long opening ' * 9}{rng.randrange(150)}" for _ in range(400)
    ]
    texts = [
        *shared_prefix_texts,
        *["Hot", "hOT"] * 150,
        *EDGE_CASE_TEXTS * 3,
        *(f"{'long ' * 400_000}{suffix}" for suffix in "aAb"),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_boundaries(spark, keep, choose):
    texts = generate_skewed_texts()
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[lowercase_ascii(text)].append(doc_id)
    expected = [
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(
        find_exact_duplicates(
            make_documents_df(spark, texts), keep, rows_per_range=25
        ).collect(),
        expected,
    )


def test_splits_hot_key_across_ranges_with_single_shuffle(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "binary(IF(id % 2 = 0, 'hot', string(id))) AS content"
    )
    partitioned_df = exact_dedup._partition_by_range(
        skewed_df, exact_dedup._sample_range_bounds(skewed_df, 200)
    )
    assert (
        max(size for _, size in partitioned_df.groupBy("range").count().collect()) < 400
    )
    plan = get_physical_plan(
        exact_dedup._group_equal_texts(partitioned_df, F.asc("doc_id"))
    ).split("\n\n")[0]
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")]
    assert rows_of(
        find_exact_duplicates(make_documents_df(spark, rows)).drop("text_sha256")
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 3, False),
        (1, 1, 3, False),
        (1, 1, 3, True),
    ]


def test_empty_table_has_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark):
    assert_matches_sql(
        jobs.exact_copies(spark, get_sample_dir("sf0.01")),
        sql.EXACT_DUPLICATES_SQL,
        get_sample_dir("sf0.01"),
    )
