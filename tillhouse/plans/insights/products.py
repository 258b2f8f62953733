"""Product reports: ABC classification, families of re-coded products, and top products by country and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_sale
from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.text import ascii_upper
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import salted_join
from tillhouse.operators.running import bucket_by_range, add_preceding_aggregates
from tillhouse.schemas import MONEY
from tillhouse.sources.storage import materialize


def assign_abc_classes(
    transactions: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each product with positive revenue by the cumulative revenue share of the products ranked above it."""
    if not 0 < a_percent <= b_percent <= 100:
        raise ValueError("percentages must satisfy 0 < a_percent <= b_percent <= 100")
    revenue = F.col("total_revenue")
    sort_order = [revenue.desc(), F.col("stock_code")]
    products = (
        transactions.filter(is_sale())
        .groupBy("stock_code")
        .agg(total("total_amount").alias("total_revenue"))
    )
    bucketed = bucket_by_range(products.filter(revenue > 0), sort_order)
    running_sums = {"products_before": F.lit(1), "revenue_before": revenue}
    ranked = add_preceding_aggregates(
        bucketed, sort_order, running_sums, totals={"all_revenue": "revenue_before"}
    )

    prior_total = F.col("revenue_before")
    grand_total = F.col("all_revenue")
    abc_class = F.when(prior_total * 100 < grand_total * a_percent, "A").when(
        prior_total * 100 < grand_total * b_percent, "B"
    )
    return ranked.select(
        "stock_code",
        (F.col("products_before") + 1).alias("position"),
        revenue,
        (prior_total + revenue).cast(MONEY).alias("cumulative_revenue"),
        safe_divide(prior_total + revenue, grand_total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def find_stock_code_families(transactions: DataFrame) -> DataFrame:
    """Group stock codes that share a description, directly or transitively, using only sales with a positive price.

    Each code is linked only to the minimum code for each of its descriptions, so the edge count grows linearly rather
    than quadratically. Descriptions are compared ignoring ASCII case and leading or trailing spaces.
    """
    priced_sales = transactions.filter(is_sale() & (F.col("unit_price") > 0))
    code_descriptions = priced_sales.groupBy("stock_code", "description").agg(
        F.sum("total_amount").alias("revenue")
    )
    code_descriptions = materialize(
        code_descriptions.withColumn("description", ascii_upper(F.trim("description")))
    )

    edge_sources = code_descriptions.filter("description <> ''").selectExpr(
        "description", "stock_code AS source"
    )
    edge_targets = edge_sources.groupBy("description").agg(
        F.min("source").alias("target")
    )
    components = connected_components(
        salted_join(edge_sources, edge_targets, ["description"], spread_by="source")
    )

    codes = materialize(
        code_descriptions.groupBy("stock_code")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components, F.col("stock_code") == F.col("node"), "left")
        .select(
            "stock_code",
            F.coalesce("component", "stock_code").alias("family_code"),
            "revenue",
        )
    )
    families = codes.groupBy("family_code").agg(
        F.count("*").alias("family_size"), total("revenue").alias("family_revenue")
    )
    codes_with_totals = salted_join(
        codes, families, ["family_code"], spread_by="stock_code"
    )
    return codes_with_totals.select("stock_code", *families.columns)


def get_top_products_by_country_month(
    transactions: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each country and month, including ties, with their revenue share.

    Each task keeps only its local top N before the shuffle, so a large country-month is never sorted in a single task.
    """
    group_keys = ["country", "month"]
    products = materialize(
        transactions.filter(is_sale())
        .groupBy(
            "country", truncate_to_month("invoice_date").alias("month"), "stock_code"
        )
        .agg(
            total("total_amount").alias("revenue"),
            F.sum("quantity").alias("items_sold"),
        )
    )
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc("revenue")))
    top_products = (
        products.filter("revenue > 0")
        .withColumn("revenue_rank", rank)
        .filter(F.col("revenue_rank") <= top_n)
    )
    market_totals = products.groupBy(*group_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    share = safe_divide(F.col("revenue"), F.col("market_revenue")).alias(
        "revenue_share"
    )
    return top_products.join(market_totals, group_keys).select(
        *group_keys, "stock_code", "revenue_rank", "revenue", "items_sold", share
    )
