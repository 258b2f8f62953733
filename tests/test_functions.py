"""Edge-case tests for column expressions."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, round_to_cents
from tillhouse.functions.lines import (
    batch_number,
    is_dimension_eligible,
    is_fact_eligible,
    value_segment,
)
from tillhouse.functions.money import growth_pct, rounded_ratio
from tillhouse.functions.text import (
    ascii_upper,
    get_json_integer,
    try_parse_as,
    parse_json_strict,
)
from tillhouse.functions.times import format_iso_timestamp, seconds_between, day_of_week
from tillhouse.schemas import TIMESTAMP, MONEY, PRICE


def assert_expression_results(
    spark, expression, cases: dict, data_type="string", name="x"
):
    """Assert that a single-column expression maps each input in `cases` to its expected value."""
    rows = (
        make_df(spark, {"case": "int", name: data_type}, enumerate(cases))
        .select("case", expression)
        .collect()
    )
    assert (
        dict(zip(cases, (value for _, value in sorted(rows, key=lambda row: row[0]))))
        == cases
    )


def test_rounded_ratio_rounds_once_half_away_from_zero(spark):
    rng = random.Random(3)
    cases = [
        ("0.01", "2"),
        ("-0.01", "2"),
        ("0.01", "-2"),
        ("49999999.99", "10000000000"),
        ("1e24", "0.03"),
    ]
    cases += [
        (f"{rng.randint(-10**6, 10**6)}e-2", f"{rng.randint(1, 4000)}e-2")
        for _ in range(300)
    ]
    df = make_df(spark, {"a": MONEY, "b": MONEY}, cases).withColumn(
        "q", rounded_ratio(F.col("a"), F.col("b"))
    )
    for a, b, quotient in df.collect():
        assert quotient == round_to_cents(Fraction(a) / Fraction(b))


def test_growth_pct_is_null_for_zero_or_null_baseline(spark):
    cases = {"0": None, None: None, "8": Decimal("25.00"), "-10": Decimal("-200.00")}
    assert_expression_results(spark, growth_pct(F.lit(10), F.col("x")), cases, MONEY)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "int",
            {" 12 ": 12, "+3": 3, "-4.00": -4, "0" * 50 + "7": 7},
            ["1.5", "1e3", "5.", "\t1", "1\n", "2147483648"],
        ),
        (
            "bigint",
            {"15012.0": 15012, "9007199254740993.0": 2**53 + 1},
            ["nan", "٣", "9223372036854775808", "- 1"],
        ),
        (
            PRICE,
            {
                "2.505": Decimal("2.51"),
                "-2.505": Decimal("-2.51"),
                "2.504" + "9" * 60: Decimal("2.50"),
                "7": 7,
            },
            ["99999999.995", "1,5", ".5", "NaN", "1" * 60],
        ),
        (
            TIMESTAMP,
            {" 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30)},
            [
                "2023-02-29 00:00:00",
                "2024-1-5 10:00:00",
                "2024-01-05",
                "2024-01-05 24:00:00",
                "2024-01-05 23:59:60",
            ],
        ),
        ("string", {" a ": " a ", "NULL": "NULL"}, []),
    ],
)
def test_text_is_parsed_strictly(spark, configure, ansi, kind, readable, unreadable):
    configure("spark.sql.ansi.enabled", ansi)
    assert_expression_results(
        spark,
        try_parse_as(F.col("x"), kind),
        readable | dict.fromkeys([*unreadable, "", None]),
    )


def test_only_ascii_letters_are_uppercased(spark):
    assert_expression_results(spark, ascii_upper("x"), {"straße é ı": "STRAßE é ı"})


def test_fractional_seconds_are_parsed_only_when_enabled(spark):
    cases = {
        "2024-01-05 10:00:00.25": datetime(2024, 1, 5, 10, 0, 0, 250_000),
        "2024-01-05 10:00:00.": None,
    }
    assert_expression_results(
        spark, try_parse_as(F.col("x"), TIMESTAMP, whole_seconds=False), cases
    )
    assert_expression_results(
        spark, try_parse_as(F.col("x"), TIMESTAMP), dict.fromkeys(cases)
    )


def test_json_must_be_well_formed_with_unquoted_integers(spark):
    cases = {' {"n": 5} ': 5, '{"n": -5, "m": [1]}': -5}
    cases |= dict.fromkeys(
        ['{"n": 5} x', '{"n": 5}]', '{"n": 5}}', '{"n": 5},1', '{"n": 5']
    )
    cases |= dict.fromkeys(['{"n": "5"}', '{"n": 5.0}'])
    assert_expression_results(
        spark, get_json_integer(parse_json_strict(F.col("x")), "n"), cases
    )


def test_batch_number_uses_ceiling_division(spark):
    cases = {
        1: 1,
        200: 1,
        201: 2,
        0: 0,
        -199: 0,
        -200: -1,
        2**63 - 1: (2**63 - 1) // 200 + 1,
    }
    assert_expression_results(
        spark, batch_number(), cases, "bigint", "row_number_in_file"
    )


def test_value_at_threshold_belongs_to_higher_segment(spark):
    cases = {
        "10000": "VIP",
        "9999.99": "HIGH_VALUE",
        "5000": "HIGH_VALUE",
        "1000": "MEDIUM_VALUE",
    }
    assert_expression_results(
        spark,
        value_segment(F.col("x")),
        cases | {"0.01": "LOW_VALUE", "0": "NEW", "-1": "NEW"},
        MONEY,
    )


def test_data_source_determines_dimension_and_fact_eligibility(spark):
    cases = {
        "CSV_BATCH_7": [True, True],
        "REBATCHED": [True, False],
        "CSVXBATCH_1": [True, False],
    }
    cases |= dict.fromkeys(["LAST_BATCH", "csv_batch_1", None], [False, False])
    assert_expression_results(
        spark,
        F.array(is_dimension_eligible(), is_fact_eligible()),
        cases,
        name="data_source",
    )


def test_time_functions_ignore_session_daylight_saving(spark):
    df = make_df(
        spark,
        {"a": TIMESTAMP, "b": TIMESTAMP},
        [("2024-03-10 01:59:59.900", "2024-03-10 02:30:00.100")],
    )
    result = df.select(
        seconds_between("a", "b"), format_iso_timestamp(F.col("b")), day_of_week("b")
    ).first()
    assert tuple(result) == (1801, "2024-03-10T02:30:00", 0)
