"""Tests for spaced-seed decontamination against a brute-force reference that checks every alignment."""

import random
from itertools import combinations

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import make_df, get_physical_plan, rows_of
from tillhouse.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)


def make_benchmark_df(spark, items):
    rows = [
        item if isinstance(item, tuple) else (item_id, item)
        for item_id, item in enumerate(items)
    ]
    return make_df(spark, {"item_id": "bigint", "text": "string"}, rows).selectExpr(
        "*", "0 AS doc_id", "0 AS seed"
    )


def reference_has_overlap(text: list[str], item: list[str]) -> bool:
    for offset in range(-len(item), len(text)):
        matches = [
            0 <= offset + n < len(text) and text[offset + n] == word
            for n, word in enumerate(item)
        ]
        if len(item) >= 8 and any(
            sum(matches[start : start + 13]) >= min(len(item), 11)
            for start in range(len(item))
        ):
            return True
    return False


@pytest.mark.parametrize("seeds_per_block", [10**6, 150])
def test_overlaps_match_brute_force_reference(spark, seeds_per_block):
    rng = random.Random(1)
    items = [
        rng.choices("abcdef", k=length)
        for length in (7, 8, 10, 11, 12, 13, 14, 20, 30, 45)
    ]
    texts = []
    for _ in range(250):
        item = rng.choice(items)
        excerpt = [
            word if rng.random() < 0.88 else "x"
            for word in item[rng.choice([0, 0, 1, len(item) // 2]) :]
        ]
        prefix, suffix = (rng.choices("abcdef", k=rng.choice([0, 9])) for _ in range(2))
        texts.append(prefix + excerpt + suffix)
    expected = [
        (t, i)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
        if reference_has_overlap(text, item)
    ]
    docs = make_documents_df(spark, map(" ".join, texts))
    benchmark_df = make_benchmark_df(spark, map(" ".join, items))
    assert 40 < len(expected) < 200
    assert (
        rows_of(
            find_benchmark_overlaps(
                docs, benchmark_df, seeds_per_block=seeds_per_block
            ),
            "doc_id",
            "item_id",
        )
        == expected
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    item = random_words(random.Random(2), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ", ".join(
            "other" if n in positions else word.upper() for n, word in enumerate(item)
        )
        for positions in substitutions
    ]
    result_df = detect_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, [" ".join(item)])
    )
    assert rows_of(result_df, "doc_id", "contaminated") == [
        (n, len(positions) == 2) for n, positions in enumerate(substitutions)
    ]
    plan = get_physical_plan(result_df).split("\n\n")[0]
    assert not [
        operator
        for operator in ("Python", "InArrow", "Pandas", "NestedLoop")
        if operator in plan
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item, null_id_item = (
        " ".join(random_words(random.Random(seed), 20)) for seed in (3, 4)
    )
    benchmark_df = make_benchmark_df(
        spark,
        [*EDGE_CASE_TEXTS, (50, item), (50, item), (51, item), (None, null_id_item)],
    )
    long_text = "filler " * 300_000 + item
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (90, long_text),
            (90, long_text),
            (91, null_id_item),
            (None, item),
        ],
    )
    result_df = detect_contamination(docs, benchmark_df)
    assert result_df.count() == len(EDGE_CASE_TEXTS) + 2
    long_word_id = EDGE_CASE_TEXTS.index("x" * 5000)
    assert rows_of(result_df.where("contaminated")) == [
        (long_word_id, True, 1, long_word_id, 0, 0),
        (90, True, 1, 50, 300_000, 300_019),
        (91, True, 1, None, 0, 19),
    ]
    assert rows_of(drop_contaminated(docs, benchmark_df)) == rows_of(
        docs.where(f"doc_id < 90 AND doc_id <> {long_word_id}")
    )


def test_short_items_require_full_match_and_minimum_char_count(spark):
    # The questions are synthetic test data.
    benchmark_df = make_benchmark_df(
        spark,
        ["Which river crosses Lower Varnia?", "Define photolithography", "All of them"],
    )
    texts = [
        "Quiz: which river crosses lower Varnia, and where?",
        "Which river crosses Upper Varnia?",
        "First define photolithography",
        "We saw all of them",
    ]
    assert rows_of(
        find_benchmark_overlaps(make_documents_df(spark, texts), benchmark_df)
    ) == [(0, 0, 1, 5), (2, 1, 1, 2)]


def test_scripts_without_spaces_are_compared_by_character(spark):
    # The questions are synthetic test data.
    chinese = "小明有五个苹果又买了三个，现在有几个？"
    japanese = "この町でいちばん古いタワーはどれですか"
    texts = [
        f"请问{chinese}答案是八",
        chinese.replace("五", "六"),
        f"では{japanese}と聞いた",
        "小明今天去学校上课了，他很高兴",
    ]
    result_df = find_benchmark_overlaps(
        make_documents_df(spark, texts), make_benchmark_df(spark, [chinese, japanese])
    )
    assert rows_of(result_df, "doc_id", "item_id") == [(0, 0), (1, 0), (2, 1)]


def test_empty_tables(spark):
    assert detect_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, ["a b c d e f g h"])
    ).isEmpty()
    assert rows_of(
        detect_contamination(
            make_documents_df(spark, ["a"]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [(False,)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask"):
        OverlapConfig(masks=("11110111", "111101011"))
