"""Naive Bayes classification of product categories from tokenized descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.functions.text import ascii_upper
from tillhouse.operators.ranking import add_ntiles
from tillhouse.sources.storage import materialize

HOLDOUT_DIVISOR = 5
# Feature hashing keeps the model size independent of the catalogue size.
NUM_HASH_FEATURES = 1 << 16
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def add_holdout_flag(products: DataFrame) -> DataFrame:
    """Add ``is_holdout``, flagging exactly a fifth of the labelled products based only on a hash of the stock code."""
    has_label = F.col("product_category").isNotNull()
    hashed = products.filter(has_label).withColumn("lot", F.xxhash64("stock_code"))
    folds = add_ntiles(hashed, "stock_code", {"fold": "lot"}, HOLDOUT_DIVISOR)
    flagged = folds.select(
        *products.columns, (F.col("fold") == HOLDOUT_DIVISOR).alias("is_holdout")
    )
    return flagged.unionByName(
        products.filter(~has_label).withColumn("is_holdout", F.lit(False))
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Add ``is_holdout`` and ``predicted_category``, which is null only when no product has a label."""
    flagged = add_holdout_flag(products)
    text = ascii_upper(F.coalesce("description", F.lit("")))
    tokenized = materialize(
        flagged.withColumn(
            "words",
            F.array_distinct(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)),
        )
    )
    training = tokenized.filter("product_category IS NOT NULL AND NOT is_holdout")
    if training.isEmpty():
        return flagged.withColumn("predicted_category", F.lit(None).cast("string"))

    # MLlib rejects empty label names, so add a prefix before indexing and strip it from the predictions.
    labelled = training.withColumn(
        "marked_label", F.concat(F.lit("#"), "product_category")
    )
    indexer = StringIndexer(inputCol="marked_label", outputCol="label").fit(labelled)
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(labelled))
    predicted_category = F.substr(
        F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int")), F.lit(2)
    )
    return model.transform(tokenized).select(
        *flagged.columns, predicted_category.alias("predicted_category")
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout size, the number of correct predictions and the accuracy."""
    correct_count = F.count_if(F.col("predicted_category") == F.col("product_category"))
    return predictions.filter("is_holdout").agg(
        F.count("*").alias("held_out"),
        correct_count.alias("correct"),
        safe_divide(correct_count, F.count("*")).alias("accuracy"),
    )


def fill_categories(predictions: DataFrame) -> DataFrame:
    """Fill missing product categories with predictions, preserving existing labels."""
    filled = predictions.withColumn(
        "product_category", F.coalesce("product_category", "predicted_category")
    )
    return filled.drop("is_holdout", "predicted_category")
