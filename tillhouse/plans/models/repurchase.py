"""Logistic regression model that predicts which customers will repurchase in the next period.

The model is trained on the last period before the cutoff, with features as of the period's start and labels from
purchases during it. Data on or after the cutoff never leaks into a score.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_customer_sale
from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_day, days_until
from tillhouse.plans.models.features import repartition_deterministically, log_transform
from tillhouse.sources.storage import materialize

FEATURES = (
    "recency_days",
    "tenure_days",
    "total_orders",
    "recent_orders",
    "total_amount_spent",
)
# Round coefficients because their last digits depend on task completion order.
_DIGITS = 6


def score_repurchase(transactions: DataFrame, cutoff: date, until: date) -> DataFrame:
    """Return the ``probability`` and outcome of a repurchase before ``until`` for each customer known at ``cutoff``."""
    if until <= cutoff:
        raise ValueError("until must be later than cutoff")
    horizon = until - cutoff
    orders = materialize(
        transactions.filter(is_customer_sale())
        .groupBy(
            "customer_id", "invoice_no", truncate_to_day("invoice_date").alias("day")
        )
        .agg(F.sum("total_amount").alias("amount"))
    )
    probability = _fit_probability_model(
        materialize(_build_features_and_labels(orders, cutoff - horizon, horizon))
    )
    output_columns = (
        "customer_id",
        "recency_days",
        "total_orders",
        "total_amount_spent",
        "bought_again",
    )
    return _build_features_and_labels(orders, cutoff, horizon).select(
        *output_columns, probability.alias("probability")
    )


def _build_features_and_labels(
    orders: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build customer features from orders before ``cutoff``, and labels from orders in the following ``horizon``."""
    age_days = days_until("day", cutoff)
    is_before_cutoff = age_days > 0
    return (
        orders.filter(age_days > -horizon.days)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min(F.when(is_before_cutoff, age_days)).alias("youngest"),
            F.max(age_days).alias("oldest"),
            F.sum(F.when(is_before_cutoff, F.col("amount"))).alias("amount"),
            F.bool_or(~is_before_cutoff).alias("in_period"),
        )
        .groupBy("customer_id")
        .agg(
            F.min("youngest").alias("recency_days"),
            F.max("oldest").alias("tenure_days"),
            F.count("youngest").alias("total_orders"),
            F.count_if(F.col("youngest") <= horizon.days).alias("recent_orders"),
            total("amount").alias("total_amount_spent"),
            F.bool_or("in_period").alias("bought_again"),
        )
        .filter("total_orders > 0")
    )


def _fit_probability_model(examples: DataFrame) -> Column:
    """Fit the model and return a probability expression, or the Laplace-smoothed base rate if a class is missing."""
    example_count, positive_count = examples.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if positive_count in (0, example_count):
        return F.lit((positive_count + 1) / (example_count + 2))

    features = [log_transform(name) for name in FEATURES]
    training = repartition_deterministically(examples, example_count).select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    terms = (
        feature * round(float(coefficient), _DIGITS)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, _DIGITS)))))
