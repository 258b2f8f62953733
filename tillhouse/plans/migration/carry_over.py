"""Merge a period's metrics into dimensions whose source invoice lines are no longer available.

Without the historical lines, distinct counts can only be summed and means only averaged, so these merge rules are less
accurate than those in ``tillhouse.plans.loading.dimensions``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.money import rounded_ratio
from tillhouse.operators.merge import MergeRule, prefer_new, upsert
from tillhouse.plans.loading.dimensions import (
    COUNTRIES,
    CUSTOMERS,
    PRODUCTS,
    Dimension,
    aggregate_totals,
    add_segment_and_recency,
)
from tillhouse.schemas import conform_to_schema
from tillhouse.sources.table import Table

PRIOR_PRODUCT_COLUMNS = schemas.PRODUCT_METRICS | {"product_category": "string"}
PRIOR_CUSTOMER_COLUMNS = schemas.CUSTOMER_METRICS | schemas.CUSTOMER_STATUS
PRIOR_COUNTRY_COLUMNS = schemas.COUNTRY_ATTRIBUTES | schemas.COUNTRY_METRICS


def merge_products(prior: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge metrics from valid invoice lines into the product dimension, preserving categories."""
    return conform_to_schema(
        _merge_dimension(PRODUCTS, prior, lines), PRIOR_PRODUCT_COLUMNS
    )


def merge_customers(prior: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Merge metrics from valid invoice lines into the customer dimension, and recompute all segments and recency."""
    return conform_to_schema(
        add_segment_and_recency(_merge_dimension(CUSTOMERS, prior, lines), as_of),
        PRIOR_CUSTOMER_COLUMNS,
    )


def merge_countries(prior: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge metrics from valid invoice lines into the country dimension, preserving codes and regions."""
    return conform_to_schema(
        _merge_dimension(COUNTRIES, prior, lines), PRIOR_COUNTRY_COLUMNS
    )


def _merge_dimension(
    dimension: Dimension, prior: DataFrame, lines: DataFrame
) -> DataFrame:
    merge_rules: dict[str, MergeRule] = dimension.merge_rules() | dict.fromkeys(
        dimension.labels, prefer_new
    )
    applicable_rules = {
        name: rule for name, rule in merge_rules.items() if name in prior.columns
    }
    updates_df = aggregate_totals(dimension, lines).withColumns(
        {f"{name}_parts": F.struct(*parts) for name, parts in dimension.means.items()}
    )
    merged_df = upsert(prior, updates_df, [dimension.key], applicable_rules)
    for name, parts in dimension.means.items():
        amount, count = (F.col(f"{name}_parts.{part}") for part in parts)
        # Compute (old + amount / count) / 2 over a common denominator so that it is rounded only once.
        mean_of_means = rounded_ratio(F.col(name) * count + amount, count * 2)
        merged_df = merged_df.withColumn(
            name, F.coalesce(mean_of_means, rounded_ratio(amount, count), F.col(name))
        )
    return merged_df


def merge_period_once(
    table: Table,
    prior: DataFrame,
    period: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge_fn`` to the stored dimension unless ``period`` is already merged, and return the table's contents.

    A new table is initialized from ``prior``. The overwrite is atomic, so readers never see a partial merge.
    """
    if not table.history():
        table.replace(prior, "carried_over")
    if not table.has(f"period_{period}"):
        table.replace(merge_fn(table.read()), f"period_{period}")
    return table.read()
