"""Tests for the ML models: holdout accuracy, absence of data leakage, and determinism."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    line,
    rows_of,
    get_sample_dir,
)
from tillhouse.plans.loading.cleaning import read_valid_lines, filter_valid_lines
from tillhouse.plans.models import jobs
from tillhouse.plans.models.categories import predict_categories
from tillhouse.plans.models.clusters import MEASURES, cluster_customers
from tillhouse.plans.models.forecast import forecast_revenue
from tillhouse.plans.models.recommendations import recommend_products
from tillhouse.plans.models.repurchase import score_repurchase
from tillhouse.plans.sql import MODEL_CTES, sum_money

CUTOFF = date(2024, 10, 1)
YEAR_END = date(2025, 1, 1)
NOVEMBER = date(2024, 11, 1)


@pytest.mark.parametrize(
    "job",
    [
        jobs.product_category_model,
        jobs.customer_rfm_clusters,
        jobs.repurchase_model,
        jobs.daily_revenue_forecast,
        jobs.product_recommendations,
    ],
)
def test_models_handle_edge_cases_and_empty_input(spark, awkward_dir, empty_dir, job):
    result = job(spark, awkward_dir).drop("product_category", "because_of")
    assert result.count() == result.dropna().count() > 0
    assert job(spark, empty_dir).isEmpty()


def test_category_model_meets_holdout_accuracy_threshold(spark, tmp_path):
    rows = jobs.product_category_model(
        spark, get_sample_dir("sf0.01"), str(tmp_path)
    ).collect()
    labelled = [row for row in rows if row.product_category]
    holdout = [row for row in rows if row.is_holdout]
    accuracy = np.mean(
        [row.predicted_category == row.product_category for row in holdout]
    )
    assert len(holdout) == len(labelled) // 5 and accuracy >= 0.6
    assert spark.read.parquet(
        f"{tmp_path}/category_accuracy/*"
    ).first().accuracy == pytest.approx(accuracy)
    categorised = rows_of(
        spark.read.parquet(f"{tmp_path}/categorised_products/*"),
        "stock_code",
        "product_category",
    )
    assert_same_rows(
        categorised,
        [
            (row.stock_code, row.product_category or row.predicted_category)
            for row in rows
        ],
    )


def test_category_prediction_from_description_is_case_insensitive(spark):
    schema = dict.fromkeys(["stock_code", "description", "product_category"], "string")
    labelled = [
        (f"{label}{n}", text, label)
        for text, label in [("BIG RAKE", "G"), ("BIG PAN", "")]
        for n in range(5)
    ]
    unlabelled = [("x", "small rake", None), ("y", "Pan", None)]
    predictions = predict_categories(
        make_df(spark, schema, labelled + unlabelled)
    ).filter("product_category IS NULL")
    assert rows_of(predictions, "stock_code", "predicted_category") == [
        ("x", "G"),
        ("y", ""),
    ]
    assert rows_of(
        predict_categories(make_df(spark, schema, unlabelled)), "predicted_category"
    ) == [(None,), (None,)]


def test_clusters_are_compact_and_independent_of_partitioning(spark):
    clustered_df = jobs.customer_rfm_clusters(spark, get_sample_dir("sf0.01"))
    rows = clustered_df.collect()
    features = np.log1p(
        np.array([[max(float(row[name]), 0) for name in MEASURES] for row in rows])
    )
    features, labels = (features - features.mean(0)) / features.std(0), np.array(
        [row.cluster_id for row in rows]
    )
    assert set(labels) == set(range(5))
    inertia = sum(
        ((features[labels == label] - features[labels == label].mean(0)) ** 2).sum()
        for label in range(5)
    )
    assert inertia <= 0.4 * (features**2).sum()
    assert_same_rows(
        cluster_customers(clustered_df.drop("cluster_id").repartition(5)).collect(),
        rows,
    )


def test_repurchase_model_meets_auc_threshold_without_leakage(spark):
    lines = read_valid_lines(spark, get_sample_dir("sf0.01"))
    scores = score_repurchase(lines, CUTOFF, YEAR_END)
    class_dfs = (scores.filter("bought_again"), scores.filter("NOT bought_again"))
    positives, negatives = (np.array(rows_of(df, "probability")) for df in class_dfs)
    assert np.mean((positives > negatives.T) + 0.5 * (positives == negatives.T)) >= 0.75
    history_only_scores = score_repurchase(
        lines.filter("invoice_date < '2024-10-01'").repartition(3), CUTOFF, YEAR_END
    )
    assert rows_of(history_only_scores, "customer_id", "probability") == rows_of(
        scores, "customer_id", "probability"
    )


def test_repurchase_features_are_computed_as_of_cutoff(spark, awkward_dir):
    expected_sql = f"""{MODEL_CTES}
    SELECT customer_id, (DATE '2024-10-01' - max(invoice_date)::DATE)::INT AS recency_days,
        count(DISTINCT invoice_no) AS total_orders, {sum_money("amount")} AS total_amount_spent, customer_id IN (
            SELECT customer_id FROM customer_sales WHERE invoice_date >= '2024-10-01' AND invoice_date < '2025-01-01'
        ) AS bought_again
    FROM customer_sales WHERE invoice_date < '2024-10-01' GROUP BY customer_id"""
    assert_matches_sql(
        jobs.repurchase_model(spark, awkward_dir),
        expected_sql,
        awkward_dir,
        ["probability"],
    )


def test_forecast_beats_mean_baseline_without_leakage(spark):
    # Exclude the sample's data-entry outliers, which would make the mean baseline trivial to beat.
    sales = read_valid_lines(spark, get_sample_dir("sf0.1")).filter(
        "quantity > 0 AND total_amount < 100000"
    )
    history = sales.filter("invoice_date < '2024-11-01'")
    history_days = (
        NOVEMBER - history.agg(F.min("invoice_date")).first()[0].date()
    ).days
    revenues = history.groupBy("country").sum("total_amount").collect()
    baseline = {country: float(revenue) / history_days for country, revenue in revenues}

    forecast = forecast_revenue(sales, NOVEMBER)
    rows = forecast.collect()
    assert len(rows) == 28 * len(baseline) and all(
        0 <= row.forecast_revenue < np.inf for row in rows
    )
    error = sum(abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows)
    assert error < 0.9 * sum(
        abs(baseline[row.country] - float(row.actual_revenue)) for row in rows
    )
    horizon_sales = sales.filter(
        "invoice_date >= '2024-11-01' AND invoice_date < '2024-11-29'"
    )
    expected_total_df = horizon_sales.join(history, "country", "left_semi").agg(
        F.sum("total_amount")
    )
    assert sum(row.actual_revenue for row in rows) == expected_total_df.first()[0]
    history_only_forecast = forecast_revenue(history, NOVEMBER)
    assert rows_of(history_only_forecast.drop("actual_revenue")) == rows_of(
        forecast.drop("actual_revenue")
    )


def test_forecast_job_beats_mean_baseline_with_outliers_included(spark):
    history = read_valid_lines(spark, get_sample_dir("sf0.1")).filter(
        "quantity > 0 AND invoice_date < '2024-11-01'"
    )
    history_days = (
        NOVEMBER - history.agg(F.min("invoice_date")).first()[0].date()
    ).days
    revenues = dict(history.groupBy("country").sum("total_amount").collect())
    rows = jobs.daily_revenue_forecast(spark, get_sample_dir("sf0.1")).collect()
    error = sum(abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows)
    assert error < sum(
        abs(revenues[row.country] / history_days - row.actual_revenue) for row in rows
    )
    assert all(row.forecast_revenue > 0 for row in rows if revenues[row.country] > 0)


@pytest.mark.parametrize("gap", [0, 60])
def test_forecast_handles_sparse_steady_sales_and_trailing_gap(spark, gap):
    timestamps = [
        f"{NOVEMBER - timedelta(days=gap + offset)} 10:00:00"
        for offset in range(1, 141)
    ]
    lines = [line(0, invoice_date=ts, unit_price=100) for ts in timestamps]
    lines += [
        line(0, invoice_date=ts, unit_price=10, country="Southland")
        for ts in timestamps[::10]
    ]
    forecast = forecast_revenue(
        filter_valid_lines(make_df(spark, "invoice_lines", lines)), NOVEMBER
    )
    means = dict(forecast.groupBy("country").avg("forecast_revenue").collect())
    assert means == pytest.approx({"Northland": 100, "Southland": 1}, rel=0.15)


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(8)
    baskets = [
        (int(rng.integers(25)), {f"P{int(n)}" for n in rng.geometric(0.08, 4)})
        for _ in range(150)
    ]
    baskets.append((99, set.union(*(items for _, items in baskets)) - {"P7"}))
    lines = [
        line(0, invoice_no=str(basket_id), customer_id=customer, stock_code=item)
        for basket_id, (customer, items) in enumerate(baskets)
        for item in items
    ]
    item_counts = Counter(item for _, items in baskets for item in items)
    pair_counts = Counter(
        pair for _, items in baskets for pair in permutations(items, 2)
    )
    purchases_by_customer = defaultdict(set)
    for customer, items in baskets:
        purchases_by_customer[customer] |= items

    def score(purchased: set, item: str) -> float:
        confidences = (
            pair_counts[antecedent, item] / item_counts[antecedent]
            for antecedent in purchased
            if pair_counts[antecedent, item] >= 2
        )
        return max(
            [
                item_counts[item] / len(baskets),
                *(value for value in confidences if value >= 0.2),
            ]
        )

    expected = []
    for customer, purchased in purchases_by_customer.items():
        ranking = sorted(
            item_counts.keys() - purchased,
            key=lambda item: (-score(purchased, item), item),
        )[:6]
        expected += [
            (customer, rank, item, score(purchased, item))
            for rank, item in enumerate(ranking, start=1)
        ]
    result = recommend_products(
        filter_valid_lines(make_df(spark, "invoice_lines", lines)),
        limit=6,
        min_baskets=2,
        min_confidence=0.2,
    )
    assert_same_rows(result.drop("because_of").collect(), expected)


def test_recommendations_beat_popularity_baseline_on_holdout_purchases(spark):
    lines = read_valid_lines(spark, get_sample_dir("sf0.01")).filter("quantity > 0")
    is_holdout = F.expr(
        "customer_id IS NOT NULL AND pmod(xxhash64(customer_id, stock_code), 5) = 0"
    )

    def count_hits(min_confidence: float) -> int:
        recommendations = recommend_products(
            lines.filter(~is_holdout), min_confidence=min_confidence
        )
        return recommendations.join(
            lines.filter(is_holdout), ["customer_id", "stock_code"], "left_semi"
        ).count()

    assert count_hits(0.2) > 1.2 * count_hits(2.0)
