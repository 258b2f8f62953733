"""Tests for merging prior dimensions and for legacy metrics, checked against a batch-by-batch replay."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from operator import add

import pytest

from tests.awkward_data import invoice_lines
from tests.support import (
    assert_same_rows,
    failing_write,
    make_df,
    line,
    rows_of,
    round_to_cents,
)
from tillhouse.plans.loading.cleaning import filter_valid_lines
from tillhouse.plans.migration import jobs
from tillhouse.plans.migration.carry_over import merge_products
from tillhouse.plans.migration.halving import compute_legacy_means
from tillhouse.plans.migration.legacy import build_legacy_dimensions
from tillhouse.schemas import MONEY


def test_period_merge_is_idempotent_after_failure(spark, awkward_dir, tmp_path):
    first_result = rows_of(
        jobs.merge_prior_countries(spark, awkward_dir, str(tmp_path), "first")
    )
    with failing_write("prior_countries"), pytest.raises(OSError):
        jobs.merge_prior_countries(spark, awkward_dir, str(tmp_path), "second")
    assert (
        rows_of(jobs.merge_prior_countries(spark, awkward_dir, str(tmp_path), "first"))
        == first_result
    )
    assert (
        rows_of(jobs.merge_prior_countries(spark, awkward_dir, str(tmp_path), "second"))
        != first_result
    )


def test_new_mean_is_not_rounded_before_averaging(spark):
    prior_df = make_df(
        spark, "prior_products", [{"stock_code": "A", "average_unit_price": "1.00"}]
    )
    lines = filter_valid_lines(
        make_df(
            spark,
            "invoice_lines",
            [line(1, unit_price="1.00"), line(2, unit_price="1.01")],
        )
    )
    assert rows_of(merge_products(prior_df, lines), "average_unit_price") == [
        (Decimal("1.00"),)
    ]


def mean(values):
    return Fraction(sum(values)) / len(values) if values else None


def halfway(old, new):
    return (Fraction(old) + new) / 2


def column(rows, name, sales_only=False):
    return [
        row[name]
        for row in rows
        if row[name] is not None and (row.quantity > 0 or not sales_only)
    ]


def product_figures(rows):
    prices = column(rows, "unit_price", True)
    dates = column(rows, "invoice_date", True)
    return [
        (None, max(column(rows, "description"), key=str.encode, default=None)),
        (add, sum(column(rows, "quantity", True))),
        (add, sum(column(rows, "total_amount", True), Decimal(0))),
        (halfway, mean(prices)),
        *(
            (agg_fn, agg_fn(values, default=None))
            for values in (prices, dates)
            for agg_fn in (min, max)
        ),
        (add, len(set(column(rows, "customer_id", True)))),
    ]


def customer_figures(rows):
    return [
        (None, max(column(rows, "country"), key=str.encode)),
        *((agg_fn, agg_fn(column(rows, "invoice_date"))) for agg_fn in (min, max)),
        (add, len(set(column(rows, "invoice_no")))),
        (add, sum(column(rows, "quantity"))),
        (add, sum(column(rows, "total_amount"))),
        (halfway, mean(column(rows, "total_amount"))),
    ]


def country_figures(rows):
    return [
        *(
            (add, len(set(column(rows, name))))
            for name in ("customer_id", "invoice_no")
        ),
        (add, sum(column(rows, "total_amount", True), Decimal(0))),
        *((agg_fn, agg_fn(column(rows, "invoice_date"))) for agg_fn in (min, max)),
    ]


def replay_batch_merges(rows, batch_ends, key_column, compute_metrics):
    """After each batch, aggregate all rows staged so far and upsert the metrics. Nulls propagate as in SQL."""
    stored = {}
    for end_row in batch_ends:
        staged = defaultdict(list)
        for row in rows:
            if row.row_number_in_file <= end_row:
                staged[row[key_column]].append(row)
        for key, group_rows in staged.items():
            merge_fns, values = zip(*compute_metrics(group_rows))
            if key in stored:
                merge_inputs = zip(merge_fns, stored[key], values)
                values = [
                    (
                        new
                        if not merge_fn
                        else None if None in (old, new) else merge_fn(old, new)
                    )
                    for merge_fn, old, new in merge_inputs
                ]
            stored[key] = [
                round_to_cents(value) if isinstance(value, Fraction) else value
                for value in values
            ]
    return [(key, *values) for key, values in stored.items()]


def test_legacy_dimensions_match_batch_by_batch_replay(spark):
    lines = filter_valid_lines(
        make_df(spark, "invoice_lines", invoice_lines(random.Random(4), 350))
    )
    rows, batch_size = lines.collect(), 4
    batch_ends = sorted(
        {-(-row.row_number_in_file // batch_size) * batch_size for row in rows}
    )
    sales = [row for row in rows if row.quantity > 0 and row.customer_id is not None]

    result = build_legacy_dimensions(lines, date(2025, 1, 1), batch_size, chunk_size=64)
    customers = result["customers"].drop("customer_segment", "days_since_last_purchase")
    assert_same_rows(
        result["products"].collect(),
        replay_batch_merges(rows, batch_ends, "stock_code", product_figures),
    )
    assert_same_rows(
        customers.collect(),
        replay_batch_merges(sales, batch_ends, "customer_id", customer_figures),
    )
    assert_same_rows(
        result["countries"].collect(),
        replay_batch_merges(rows, batch_ends, "country", country_figures),
    )


def test_legacy_means_are_exact_to_the_cent_across_chunks(spark):
    rng, num_merges = random.Random(7), 400
    histories = {
        "from above": ["9.00", "-4.99"] + ["2.00"] * 398,
        "from below": ["-4.99", "9.00"] + ["2.00"] * 398,
        "above zero": ["5.00", "-5.00"] + ["0.00"] * 398,
        "below zero": ["-5.00", "5.00"] + ["0.00"] * 398,
        "erratic": [f"{rng.randint(-9000, 9000)}e-2" for _ in range(num_merges)],
        "sparse": [
            f"{rng.randint(-900, 2000)}e-2" if n % 150 < 2 else None
            for n in range(num_merges)
        ],
    }
    input_rows, expected = [], []
    for key, amounts in histories.items():
        seen_amounts, stored_mean = [], None
        for step, amount in enumerate(amounts):
            if amount is not None:
                seen_amounts.append(Decimal(amount))
                input_rows.append((key, num_merges - step, amount, 1))
            stored_mean = round_to_cents(
                mean(seen_amounts)
                if stored_mean is None
                else halfway(stored_mean, mean(seen_amounts))
            )
        expected.append((key, stored_mean))
    assert expected[0][1] != expected[1][1] and expected[2][1] != expected[3][1]
    schema = {"key": "string", "merges": "bigint", "amount": MONEY, "lines": "bigint"}
    assert_same_rows(
        compute_legacy_means(
            make_df(spark, schema, input_rows), "key", chunk_size=64
        ).collect(),
        expected,
    )


def test_legacy_dimension_replay_has_unique_keys(spark, awkward_dir, empty_dir):
    keys = rows_of(
        jobs.legacy_dimension_replay(spark, awkward_dir), "dimension", "dimension_key"
    )
    assert len(set(keys)) == len(keys) and {name for name, _ in keys} == {
        "products",
        "customers",
        "countries",
    }
    assert jobs.legacy_dimension_replay(spark, empty_dir).isEmpty()
