"""Tests for line deduplication against a pure-Python reference implementation of the template tree."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import assert_same_rows, rows_of
from tillhouse.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_lines,
)


def reference_votes(lines: list[tuple], config: TemplateTreeConfig) -> list[tuple]:
    doc_ids_by_field, results = defaultdict(set), []
    for doc_id, _, node, tokens in lines:
        for field in enumerate(tokens):
            doc_ids_by_field[node, field].add(doc_id)
    for doc_id, line_no, node, tokens in lines:
        doc_freqs = [
            0 if token == "<masked>" else len(doc_ids_by_field[node, (pos, token)])
            for pos, token in enumerate(tokens)
        ]
        n_masked, support = tokens.count("<masked>"), 0
        for threshold in doc_freqs:
            n_fixed = sum(count >= threshold for count in doc_freqs)
            if (
                100 * n_fixed >= config.fixed_percent * (len(tokens) - n_masked)
                and n_fixed >= n_masked
            ):
                support = max(support, threshold)
        results.append((doc_id, line_no, node, tokens, doc_freqs, support))
    return results


def reference_recurring_lines(
    texts: list[str | None], config: TemplateTreeConfig
) -> list[tuple]:
    lines = []
    branched_lines = []
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            words = line.encode().split()
            tokens = [
                "<masked>" if re.search(rb"[0-9@/]", word) else word for word in words
            ]
            if 2 * tokens.count("<masked>") > len(tokens):
                lines.append((doc_id, line_no, tuple(words), words))
            elif tokens:
                lines.append(
                    (
                        doc_id,
                        line_no,
                        (len(tokens), *tokens[: config.leading_tokens]),
                        tokens,
                    )
                )
    for doc_id, line_no, leaf, tokens, doc_freqs, support in reference_votes(
        lines, config
    ):
        if support >= config.fewest_documents(len(tokens)):
            pos = doc_freqs.index(support)
            branched_lines.append((doc_id, line_no, (leaf, pos, tokens[pos]), tokens))
    for doc_id, line_no, (leaf, *_), tokens, doc_freqs, support in reference_votes(
        branched_lines, config
    ):
        template = tuple(
            "<varied>" if 0 < count < support else token
            for token, count in zip(tokens, doc_freqs)
        )
        occurrences[leaf, template].append((doc_id, line_no))
    return [
        (
            *location,
            [n for n, token in enumerate(template) if isinstance(token, str)],
            count,
            location == min(locations),
        )
        for (_, template), locations in occurrences.items()
        if (count := len({doc_id for doc_id, _ in locations}))
        >= config.fewest_documents(len(template))
        for location in locations
    ]


@pytest.mark.parametrize(
    "leaf_tokens", [0, 150, 10**9], ids=["all large", "mixed", "all small"]
)
def test_templates_match_reference_for_any_leaf_size_threshold(
    spark, configure, leaf_tokens
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = random.Random(1)
    config = TemplateTreeConfig(min_documents=4)

    def generate_line():
        tokens = ["a", "b", "A", "7", "é", *random_words(rng, 1)]
        return " ".join(rng.choices(tokens, [9, 3, 1, 2, 1, 2], k=rng.randrange(8)))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(12))) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 4
    recurring_lines = find_recurring_lines(
        make_documents_df(spark, texts), config, leaf_tokens
    ).drop("template_id")
    expected = reference_recurring_lines(texts, config)
    assert sum(bool(wildcards) for _, _, wildcards, _, _ in expected) > 20
    assert_same_rows(recurring_lines.collect(), expected)


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_templated_lines_and_keeps_prose(spark, keep_first):
    rng = random.Random(2)
    bodies = [
        f"It is {' '.join(random_words(rng, 6))}\r\n\n{n} {n * 7} {n * 9}"
        for n in range(12)
    ]
    texts = [
        f"Posted by {random_words(rng, 1)[0]} on 2024-05-{n} in the forum\n{body}"
        for n, body in enumerate(bodies)
    ]
    expected = [(n, body, 4, 1) for n, body in enumerate(bodies)]
    if keep_first:
        expected[0] = (0, texts[0], 4, 0)
    cleaned = drop_recurring_lines(
        make_documents_df(spark, texts), keep_first=keep_first
    )
    assert rows_of(cleaned, "doc_id", "text", "n_lines", "n_dropped") == expected


@pytest.mark.parametrize(
    "count, leaf_tokens", [(200, 10**9), (1000, 10**9), (10_000, 0)]
)
def test_variable_words_become_wildcards_regardless_of_frequency(
    spark, count, leaf_tokens
):
    rng = random.Random(3)
    names = random_words(rng, 500)
    topics = random_words(rng, 200)
    templates = ["This entry was posted by {} and is filed under {}"] * count
    templates += ["This entry got comments from {} but none mention any {}"] * 12
    texts = [
        template.format(rng.choice(names), rng.choice(topics)) for template in templates
    ]
    recurring_lines = find_recurring_lines(
        make_documents_df(spark, texts), leaf_tokens=leaf_tokens
    )
    assert rows_of(recurring_lines, "doc_id", "wildcards", "is_first") == [
        (n, [5, 10], n in (0, count)) for n in range(len(texts))
    ]


@pytest.mark.parametrize("leaf_tokens", [0, 10**9], ids=["all large", "all small"])
def test_lines_over_fifty_tokens_need_only_two_documents_to_count_as_recurring(
    spark, leaf_tokens
):
    rng = random.Random(4)
    long_line, short_line, repeated_line = (
        " ".join(random_words(rng, n_words)) for n_words in (51, 50, 60)
    )
    suffixes = (
        [long_line] * 2 + [short_line] * 4 + [f"{repeated_line}\n{repeated_line}"]
    )
    texts = [f"{' '.join(random_words(rng, 80))}\n{suffix}" for suffix in suffixes]
    recurring_lines = find_recurring_lines(
        make_documents_df(spark, texts), leaf_tokens=leaf_tokens
    )
    assert rows_of(recurring_lines, "doc_id", "line_no", "is_first") == [
        (0, 1, True),
        (1, 1, False),
    ]


@pytest.mark.parametrize("leaf_tokens", [0, 10**9], ids=["all large", "all small"])
def test_lines_of_links_and_numbers_require_exact_match(spark, leaf_tokens):
    # The addresses and the telephone number are synthetic test data.
    footer = "https://example.com/privacy\nTel. +49 30 1234567\nContact: info@example.com https://example.com/contact"
    texts = [f"{footer}\nTel. +49 30 {n}\n1 2 {n // 4}" for n in range(20)]
    recurring_lines = find_recurring_lines(
        make_documents_df(spark, texts), leaf_tokens=leaf_tokens
    )
    assert rows_of(recurring_lines, "doc_id", "line_no", "wildcards", "is_first") == [
        (n, line_no, [], n == 0) for n in range(20) for line_no in range(3)
    ]


def test_preserves_edge_case_texts_and_other_columns(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_TEXTS, "a refrain\n" * 9])
    cleaned = drop_recurring_lines(docs)
    assert rows_of(cleaned.drop("n_lines", "n_dropped")) == rows_of(
        docs.drop("n_lines")
    )
    assert rows_of(cleaned.filter("doc_id < 2"), "n_lines") == [(0,), (1,)]


def test_counts_duplicate_rows_once_and_fully_cleans_long_text(spark):
    rows = (
        [(n, "Menu") for n in range(4)]
        + [(4, "Menu\n" * 200_000 + "the end")]
        + [(5, "Again"), (None, "Again")] * 6
    )
    cleaned = drop_recurring_lines(make_documents_df(spark, rows))
    assert rows_of(cleaned, "doc_id", "text") == list(
        enumerate(["Menu", "", "", "", "the end", "Again"])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).isEmpty()
