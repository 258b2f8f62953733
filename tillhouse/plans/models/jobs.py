"""Entry points for the machine learning jobs. Each reads the datasets in ``data_dir``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.loading.cleaning import read_valid_lines
from tillhouse.plans.loading.dimensions import build_customer_dimension
from tillhouse.plans.models import (
    categories,
    clusters,
    forecast,
    recommendations,
    repurchase,
)
from tillhouse.settings import REPORTING_DATE
from tillhouse.sources.bulk import bulk_load
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.storage import materialize, make_scratch_folder
from tillhouse.sources.table import REPLACE

LAST_QUARTER_START = date(2024, 10, 1)
FORECAST_START = date(2024, 11, 1)

logger = logging.getLogger(__name__)


def product_category_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a category for every prior product, then write the filled dimension and the holdout accuracy."""
    target_dir = output_dir or make_scratch_folder(spark, "categories")
    predictions = materialize(
        categories.predict_categories(read_dataset(spark, data_dir, "prior_products"))
    )
    bulk_load(
        categories.fill_categories(predictions),
        target_dir,
        "categorised_products",
        REPLACE,
    )
    accuracy_table = bulk_load(
        categories.compute_holdout_accuracy(predictions),
        target_dir,
        "category_accuracy",
        REPLACE,
    )
    logger.info(
        "product categories on held-out products: %s",
        accuracy_table.read().first().asDict(),
    )
    return predictions.select(
        "stock_code", "product_category", "is_holdout", "predicted_category"
    )


def customer_rfm_clusters(
    spark: SparkSession, data_dir: str, groups: int = 5, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, as an alternative to the fixed segments."""
    customers = build_customer_dimension(read_valid_lines(spark, data_dir), as_of)
    customer_rfm = customers.withColumnRenamed(
        "days_since_last_purchase", "recency_days"
    )
    return clusters.cluster_customers(
        materialize(customer_rfm.select("customer_id", *clusters.MEASURES)), groups
    )


def repurchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_QUARTER_START,
    until: date = REPORTING_DATE,
) -> DataFrame:
    """Return each customer's probability of repurchasing after the cutoff, alongside the actual outcome."""
    return repurchase.score_repurchase(read_valid_lines(spark, data_dir), cutoff, until)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Forecast daily revenue per country from the sales before ``start`` and return it alongside actual revenue."""
    return forecast.forecast_revenue(read_valid_lines(spark, data_dir), start, days)


def product_recommendations(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Recommend the highest-scoring products that each customer has not yet purchased."""
    return recommendations.recommend_products(read_valid_lines(spark, data_dir), limit)
