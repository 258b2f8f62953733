"""Definitions of the product, customer and country dimensions, and the aggregations that build them.

Each dimension is defined once. The same definition drives the full rebuild, the incremental upsert in
``stored_dimension``, and migration merges.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.lines import value_segment
from tillhouse.functions.money import rounded_ratio
from tillhouse.functions.times import days_until
from tillhouse.operators.combine import union_all
from tillhouse.operators.merge import MergeRule, add
from tillhouse.schemas import MONEY, Columns, conform_to_schema
from tillhouse.settings import REPORTING_DATE

Aggregate = Callable[[Column | str], Column]
_MERGE_RULES = {F.sum: add, F.min: F.least, F.max: F.greatest}


@dataclass(frozen=True)
class Dimension:
    """A dimension's key, labels and metrics. Values and conditions are SQL expressions over an invoice line."""

    name: str
    key: str
    covers: str
    """Filter condition that selects the lines to aggregate."""
    labels: tuple[str, ...]
    """String columns aggregated with ``max``."""
    measures: dict[str, tuple[Aggregate, str]]
    distinct: dict[str, tuple[str, str]]
    """Maps each distinct count to the counted column and its filter condition."""
    means: dict[str, tuple[str, str]]
    """Maps each mean to its sum and count measures."""
    figures: Columns
    table: Columns
    helpers: Columns = field(default_factory=dict)
    given_labels: tuple[str, ...] = ()
    """Columns that cannot be derived from invoice lines and are supplied externally by key."""

    def merge_rules(self) -> dict[str, MergeRule]:
        """Return per-column rules for merging two partial aggregates, assuming no distinct value is counted in both."""
        return {
            **dict.fromkeys(self.labels, F.greatest),
            **{
                name: _MERGE_RULES[agg_func]
                for name, (agg_func, _) in self.measures.items()
            },
            **dict.fromkeys(self.distinct, add),
        }


PRODUCTS = Dimension(
    name="products",
    key="stock_code",
    covers="true",
    labels=("description",),
    measures={
        "total_quantity_sold": (F.sum, "IF(quantity > 0, quantity, 0)"),
        "total_revenue": (F.sum, "IF(quantity > 0, total_amount, 0)"),
        "price_sum": (F.sum, "IF(quantity > 0, unit_price, 0)"),
        "sale_lines": (F.sum, "IF(quantity > 0, 1, 0)"),
        "min_unit_price": (F.min, "IF(quantity > 0, unit_price, NULL)"),
        "max_unit_price": (F.max, "IF(quantity > 0, unit_price, NULL)"),
        "first_sale_date": (F.min, "IF(quantity > 0, invoice_date, NULL)"),
        "last_sale_date": (F.max, "IF(quantity > 0, invoice_date, NULL)"),
    },
    distinct={"unique_customers": ("customer_id", "quantity > 0")},
    means={"average_unit_price": ("price_sum", "sale_lines")},
    figures=schemas.PRODUCT_METRICS,
    table=schemas.PRODUCTS,
    helpers={"price_sum": MONEY, "sale_lines": "bigint"},
    given_labels=("product_category",),
)
CUSTOMERS = Dimension(
    name="customers",
    key="customer_id",
    covers="quantity > 0 AND customer_id IS NOT NULL",
    labels=("country",),
    measures={
        "first_purchase_date": (F.min, "invoice_date"),
        "last_purchase_date": (F.max, "invoice_date"),
        "total_items_purchased": (F.sum, "quantity"),
        "total_amount_spent": (F.sum, "total_amount"),
        "sale_lines": (F.sum, "1"),
    },
    distinct={"total_orders": ("invoice_no", "true")},
    means={"average_order_value": ("total_amount_spent", "sale_lines")},
    figures=schemas.CUSTOMER_METRICS,
    table=schemas.CUSTOMERS,
    helpers={"sale_lines": "bigint"},
)
COUNTRIES = Dimension(
    name="countries",
    key="country",
    covers="true",
    labels=(),
    measures={
        "total_revenue": (F.sum, "IF(quantity > 0, total_amount, 0)"),
        "first_order_date": (F.min, "invoice_date"),
        "last_order_date": (F.max, "invoice_date"),
    },
    distinct={
        "total_customers": ("customer_id", "true"),
        "total_orders": ("invoice_no", "true"),
    },
    means={},
    figures=schemas.COUNTRY_METRICS,
    table=schemas.COUNTRIES,
    given_labels=("country_code", "region"),
)
DIMENSIONS = (PRODUCTS, CUSTOMERS, COUNTRIES)


def build_dimension(dimension: Dimension, lines_df: DataFrame) -> DataFrame:
    """Compute the dimension's metrics from valid lines."""
    totals_df = (
        aggregate_totals(dimension, lines_df)
        if dimension.labels
        else _aggregate_totals_single_scan(dimension, lines_df)
    )
    return conform_to_schema(add_means(dimension, totals_df), dimension.figures)


def build_customer_dimension(
    lines_df: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute customer metrics from valid lines, including segment and recency."""
    return add_segment_and_recency(build_dimension(CUSTOMERS, lines_df), as_of)


def add_segment_and_recency(customers_df: DataFrame, as_of: date) -> DataFrame:
    """Set each customer's value segment and days since the last purchase."""
    return customers_df.withColumns(
        {
            "customer_segment": value_segment(F.col("total_amount_spent")),
            "days_since_last_purchase": days_until("last_purchase_date", as_of),
        }
    )


def add_means(dimension: Dimension, df: DataFrame) -> DataFrame:
    """Compute the dimension's means from their sums and counts, rounded to cents."""
    return df.withColumns(
        {
            name: rounded_ratio(*map(F.col, operands))
            for name, operands in dimension.means.items()
        }
    )


def members(
    dimension: Dimension,
    count_name: str,
    lines_df: DataFrame,
    *extra_cols: Column | str,
) -> DataFrame:
    """Select the key, counted column and ``extra_cols`` from the lines that contribute to the given distinct count."""
    member_col, condition = dimension.distinct[count_name]
    filtered_df = lines_df.filter(
        f"({dimension.covers}) AND ({condition}) AND {member_col} IS NOT NULL"
    )
    return filtered_df.select(dimension.key, member_col, *extra_cols)


def aggregate_totals(
    dimension: Dimension,
    lines_df: DataFrame,
    member_dfs: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Aggregate labels, measures and distinct counts per key. ``member_dfs`` can restrict which values are counted.

    Grouping by the labels first lets Spark use a hash aggregation over the lines; ``max`` on a string column would
    force a sort. Distinct counts are computed separately so that a hot key's values do not each carry every measure
    through the shuffle.
    """
    if member_dfs is None:
        member_dfs = {
            name: members(dimension, name, lines_df).distinct()
            for name in dimension.distinct
        }
    key = dimension.key
    measures = dimension.measures.items()
    totals_df = (
        lines_df.filter(dimension.covers)
        .groupBy(key, *dimension.labels)
        .agg(
            *(agg_func(F.expr(expr)).alias(name) for name, (agg_func, expr) in measures)
        )
        .groupBy(key)
        .agg(
            *(F.max(name).alias(name) for name in dimension.labels),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures),
        )
    )
    for name, member_df in member_dfs.items():
        totals_df = totals_df.join(
            member_df.groupBy(key).agg(F.count("*").alias(name)), key, "left"
        )
    return totals_df.withColumns({name: F.zeroifnull(name) for name in member_dfs})


def _aggregate_totals_single_scan(
    dimension: Dimension, lines_df: DataFrame
) -> DataFrame:
    """Compute ``aggregate_totals`` for a dimension without labels by pre-aggregating on its key and counted columns."""
    measures = dimension.measures.items()
    distinct_counts = dimension.distinct.items()
    member_exprs = [
        F.expr(f"IF({condition}, {member_col}, NULL) AS {name}")
        for name, (member_col, condition) in distinct_counts
    ]
    return (
        lines_df.filter(dimension.covers)
        .groupBy(dimension.key, *member_exprs)
        .agg(
            *(agg_func(F.expr(expr)).alias(name) for name, (agg_func, expr) in measures)
        )
        .groupBy(dimension.key)
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures),
            *(F.count_distinct(name).alias(name) for name in dimension.distinct),
        )
    )


def union_dimensions(dimension_dfs: dict[str, DataFrame]) -> DataFrame:
    """Union dimensions, keyed by ``dimension`` and ``dimension_key``. Each input's first column must be its key."""
    return union_all(
        df.select(
            F.lit(name).alias("dimension"),
            df[0].cast("string").alias("dimension_key"),
            "*",
        )
        for name, df in dimension_dfs.items()
    )
