"""K-means clustering of customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.models.features import repartition_deterministically, log_transform

MEASURES = ("recency_days", "total_orders", "total_amount_spent")
_MAX_FIT_ATTEMPTS = 5
# Round means and standard deviations because their last digits depend on task completion order.
_DIGITS = 9


def cluster_customers(
    customers: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` to materialized customers using their log-transformed, standardised RFM measures."""
    customer_count, features = _build_standardised_features(customers)
    if not customer_count:
        return customers.withColumn("cluster_id", F.lit(0))
    # Collapse identical feature vectors into one weighted point so duplicates cannot dominate centroid initialization.
    weighted_points = customers.groupBy(features.alias("point")).agg(
        F.count("*").alias("weight")
    )
    training = repartition_deterministically(
        weighted_points, customer_count
    ).withColumn("features", array_to_vector(F.col("point")))
    model = _fit(training, num_clusters, seed)
    return model.transform(
        customers.withColumn("features", array_to_vector(features))
    ).drop("features")


def _build_standardised_features(customers: DataFrame) -> tuple[int, Column]:
    """Return the customer count and an expression for the standardised feature array."""
    log_features = [log_transform(name) for name in MEASURES]
    moments = (
        F.array(
            F.round(F.avg(feature), _DIGITS), F.round(F.stddev_pop(feature), _DIGITS)
        )
        for feature in log_features
    )
    customer_count, *stats = customers.agg(F.count("*"), *moments).first()
    z_scores = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    )
    return customer_count, F.array(*z_scores)


def _fit(training: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed in the rare case that a cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            weightCol="weight",
            predictionCol="cluster_id",
        ).fit(training)
        cluster_sizes = model.summary.clusterSizes
        if all(cluster_sizes) or sum(cluster_sizes) < num_clusters:
            break
    return model
