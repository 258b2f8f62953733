"""Reproduce the legacy loader's dimensions for comparison with the correct ones.

After every batch, the legacy loader aggregated *all* staged rows and merged the result into the dimensions again. A
line is therefore counted once per loaded batch from its own onward (its ``merges`` count), a distinct value is counted
as many times as its first line, and each stored mean is repeatedly averaged with the cumulative mean. All of this can
be computed without replaying the batches sequentially.
"""

from dataclasses import replace
from datetime import date
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import batch_number, is_sale
from tillhouse.functions.money import sum_or_zero, total
from tillhouse.operators.running import add_row_numbers
from tillhouse.plans.loading.dimensions import (
    COUNTRIES,
    CUSTOMERS,
    PRODUCTS,
    Dimension,
    members,
    aggregate_totals,
    add_segment_and_recency,
)
from tillhouse.plans.migration.halving import CHUNK_SIZE, compute_legacy_means
from tillhouse.schemas import conform_to_schema
from tillhouse.session import run_concurrently
from tillhouse.settings import BATCH_SIZE
from tillhouse.sources.storage import materialize

# The legacy merges never overwrote a stored null, so these stay null for a product first seen only as a return.
_STICKY_NULL_COLUMNS = (
    "average_unit_price",
    "min_unit_price",
    "max_unit_price",
    "first_sale_date",
    "last_sale_date",
)


def add_merge_counts(
    lines: DataFrame, batch_size: int = BATCH_SIZE
) -> tuple[DataFrame, int]:
    """Return the valid lines with a ``merges`` column, and the number of loaded batches.

    ``merges`` counts the loaded batches numbered at or above the line's own. For contiguous batches it is a subtraction.
    Otherwise the lines are joined to the ranked batches and materialized so downstream steps do not repeat the shuffle.
    """
    batched_lines = lines.withColumn("batch_number", batch_number(batch_size))
    batch_col = F.col("batch_number")
    batches = batched_lines.select(batch_col).distinct()
    batch_count, first_batch, last_batch = batches.agg(
        F.count("*"), F.min(batch_col), F.max(batch_col)
    ).first()
    if batch_count == 0 or batch_count == last_batch - first_batch + 1:
        return (
            batched_lines.withColumn(
                "merges", F.lit(last_batch).cast("bigint") - batch_col + 1
            ),
            batch_count,
        )
    merge_counts = add_row_numbers(batches, [batch_col.desc()], "merges")
    return (
        materialize(batched_lines.join(merge_counts, "batch_number", "left")),
        batch_count,
    )


def compute_product_overcount(
    lines: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute each product's correct quantity and revenue alongside the legacy loader's inflated values."""
    quantity = F.when(is_sale(), F.col("quantity"))
    amount = F.when(is_sale(), F.col("total_amount"))
    weighted_lines, _ = add_merge_counts(lines, batch_size)
    return weighted_lines.groupBy("stock_code").agg(
        sum_or_zero(quantity).alias("true_quantity"),
        total(amount).alias("true_revenue"),
        sum_or_zero(quantity * F.col("merges")).alias("legacy_quantity"),
        total(amount * F.col("merges")).alias("legacy_revenue"),
    )


def build_legacy_dimensions(
    lines: DataFrame,
    as_of: date,
    batch_size: int = BATCH_SIZE,
    chunk_size: int = CHUNK_SIZE,
) -> dict[str, DataFrame]:
    """Build the three dimensions, keyed by name, as the legacy loader would after loading all valid lines in order."""
    weighted_lines, batch_count = add_merge_counts(lines, batch_size)
    chunk_size = max(chunk_size, isqrt(batch_count))
    replay_tasks = (
        partial(_replay_dimension, dimension, weighted_lines, chunk_size)
        for dimension in (PRODUCTS, CUSTOMERS, COUNTRIES)
    )
    products, customers, countries = run_concurrently(lines.sparkSession, *replay_tasks)
    sold_in_first_batch = F.col("merges_since_first_sale") == F.col(
        "merges_since_first_line"
    )
    products = products.withColumns(
        {
            name: F.when(sold_in_first_batch, F.col(name))
            for name in _STICKY_NULL_COLUMNS
        }
    )
    return {
        PRODUCTS.name: conform_to_schema(products, PRODUCTS.figures),
        CUSTOMERS.name: add_segment_and_recency(
            conform_to_schema(customers, CUSTOMERS.figures), as_of
        ),
        COUNTRIES.name: conform_to_schema(countries, COUNTRIES.figures),
    }


def _replay_dimension(
    dimension: Dimension, weighed: DataFrame, chunk_size: int
) -> DataFrame:
    """Compute one dimension's legacy metrics, running the totals concurrently with the multi-stage means."""
    metrics, *means = run_concurrently(
        weighed.sparkSession,
        lambda: materialize(_compute_inflated_totals(dimension, weighed)),
        *(
            partial(_compute_legacy_mean, dimension, name, weighed, chunk_size)
            for name in dimension.means
        ),
    )
    for mean in means:
        metrics = metrics.join(mean, dimension.key, "left")
    return metrics


def _compute_inflated_totals(dimension: Dimension, weighed: DataFrame) -> DataFrame:
    key = dimension.key
    measures = {
        name: (
            agg_func,
            f"({expression}) * merges" if agg_func is F.sum else expression,
        )
        for name, (agg_func, expression) in dimension.measures.items()
    }
    measures["merges_since_first_line"] = (F.max, "merges")
    measures["merges_since_first_sale"] = (F.max, "IF(quantity > 0, merges, NULL)")
    totals = aggregate_totals(
        replace(dimension, measures=measures, distinct={}), weighed
    )

    for name, (distinct_col, _) in dimension.distinct.items():
        merge_counts = (
            members(dimension, name, weighed, "merges")
            .groupBy(key, distinct_col)
            .agg(F.max("merges").alias("merges"))
        )
        totals = totals.join(
            merge_counts.groupBy(key).agg(F.sum("merges").alias(name)), key, "left"
        ).fillna({name: 0})
    return totals


def _compute_legacy_mean(
    dimension: Dimension, name: str, weighed: DataFrame, chunk_size: int
) -> DataFrame:
    amount, count = (
        F.sum(F.expr(dimension.measures[measure][1]))
        for measure in dimension.means[name]
    )
    by_batch = weighed.filter(dimension.covers).groupBy(dimension.key, "merges")
    batch_totals = by_batch.agg(amount.alias("amount"), count.alias("lines")).filter(
        "lines > 0"
    )
    return compute_legacy_means(
        materialize(batch_totals), dimension.key, chunk_size
    ).withColumnRenamed("mean", name)
