"""Tests for licence rules on realistic statements, and for base phrase matching against a naive search."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, lowercase_ascii
from tests.support import assert_same_rows, rows_of
from tillhouse.llm.licenses.rules import RULES, Rule
from tillhouse.llm.licenses.scan import (
    BASE_PHRASES,
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
    summarise_licenses,
)
from tillhouse.llm.words import SPLIT_ON_PUNCTUATION, split_words

BSD_PREAMBLE = "Redistribution and use in source and binary forms, with or without modification, are permitted if ... "
NO_ENDORSEMENT_CLAUSE = "Neither the name of the holder may be used to endorse or promote products derived from it. "


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the MIT License.", ["mit", "mit"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("GNU Affero General Public License v3.0", ["agpl-3.0"]),
        (
            "GNU General Public License as published by the Free Software Foundation, either version 3 of the\n"
            "License, or (at your option) any later version.",
            ["gpl-3.0-or-later"],
        ),
        (
            "Licensed under the Apache License, Version 2.0, or GPLv2.",
            ["apache-2.0", "gpl-2.0"],
        ),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
            ["cc-by-nc-sa-4.0"],
        ),
        ("https://creativecommons.org/licenses/by-nc-nd/3.0/", ["cc-by-nc-nd"]),
        (BSD_PREAMBLE, ["bsd-2-clause"]),
        (BSD_PREAMBLE + NO_ENDORSEMENT_CLAUSE, ["bsd-3-clause"]),
        (
            f"{BSD_PREAMBLE} All advertising materials mentioning features must say so. {NO_ENDORSEMENT_CLAUSE}",
            ["bsd-4-clause"],
        ),
        (
            "© 2024. Tous droits réservés. Alle Rechte vorbehalten.",
            ["all-rights-reserved"] * 2,
        ),
        (
            "This file is not licensed under the MIT License, and not in the public domain.",
            [],
        ),
        (
            "Submit licenses to the Apache helicopter office; mit freundlichen Grüßen.",
            [],
        ),
    ],
)
def test_selects_most_specific_rule(text, labels):
    (normalised,) = split_words(pa.array([text]), SPLIT_ON_PUNCTUATION).single_spaced()
    assert [
        match.rule.label
        for match in resolve_overlaps(
            LicenseScanner(RULES).matches(normalised.decode())
        )
    ] == labels


def test_prefilter_has_no_false_negatives():
    scanner = LicenseScanner(RULES)
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:

        @given(st.from_regex(rule.pattern, fullmatch=True))
        @settings(deadline=None, database=None, derandomize=True, max_examples=12)
        def assert_rule_matches(statement):
            assert rule in [match.rule for match in scanner.matches(f" {statement} ")]

        assert_rule_matches()


def test_drops_overlapping_lower_priority_and_nested_equal_priority_matches():
    low, high = (
        Rule(name, name, name, priority, 1.0)
        for priority, name in enumerate(["low", "high"])
    )
    expected = [Detection(high, 2, 4), Detection(low, 4, 8), Detection(low, 7, 9)]
    assert (
        resolve_overlaps(
            [
                Detection(low, 0, 3),
                Detection(low, 5, 7),
                *expected,
                Detection(low, 4, 8),
            ]
        )
        == expected
    )


def test_base_phrase_detection_matches_naive_search(spark):
    rng = random.Random(1)
    parts = [
        "MIT",
        "apache",
        "General Public",
        "lesser",
        "License",
        "license",
        "licenses",
        "é",
        "not licensed under",
    ]
    separators = [" ", " ", "\n", "_", "-- ", "", "\xa0", "1"]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(rng.randrange(25))
        )
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, "MIT License. " * 50_000]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        matches = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        position_range = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_range,
                ",".join(sorted(set(matches.values()))),
            )
        )
    rows = summarise_licenses(scan_licenses(make_documents_df(spark, texts))).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_scans_rows_with_null_or_duplicate_ids(spark):
    docs = make_documents_df(spark, [(None, "CC0"), (1, "CC0"), (1, "CC0")])
    assert (
        rows_of(summarise_licenses(scan_licenses(docs)), "labels") == [("cc0-1.0",)] * 3
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
