"""Order reports: invoice totals, sales by hour, market basket analysis and return matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_customer_sale, is_guest, is_return, is_sale
from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.times import days_between, day_of_week
from tillhouse.operators.joins import as_of_join, salted_join
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.session import (
    SMALL_SCAN_PARTITIONS_CONF,
    overridden,
    scale_shuffle_partitions,
)
from tillhouse.sources.storage import materialize


def compute_invoice_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate to one row per invoice, giving order-level values rather than the views' per-line averages.

    An invoice's lines are mostly co-located, so pre-aggregating by invoice and country leaves few rows to shuffle and
    sort for the max country. Only the narrow (invoice, product) pairs are shuffled at roughly the input row count.
    """
    partial_totals = transactions.groupBy("invoice_no", "country").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.max("customer_id").alias("customer_id"),
        F.count("*").alias("lines"),
        F.count_if(is_sale()).alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_amount").alias("amount"),
    )
    line_count = F.sum("lines")
    sale_count = F.sum("sales")
    invoices = partial_totals.groupBy("invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.max("customer_id").alias("customer_id"),
        F.max("country").alias("country"),
        F.when(sale_count == line_count, "SALE")
        .when(sale_count == 0, "RETURN")
        .otherwise("MIXED")
        .alias("invoice_type"),
        line_count.alias("line_count"),
        F.sum("quantity").alias("net_quantity"),
        total("amount").alias("net_amount"),
    )
    product_counts = transactions.groupBy("invoice_no").agg(
        F.count_distinct("stock_code").alias("distinct_products")
    )
    header_columns = (
        "invoice_no",
        "invoice_date",
        "customer_id",
        "country",
        "invoice_type",
    )
    metric_columns = ("line_count", "distinct_products", "net_quantity", "net_amount")
    return invoices.join(product_counts, "invoice_no").select(
        *header_columns, *metric_columns
    )


def compute_sales_by_hour(transactions: DataFrame) -> DataFrame:
    """Compute orders and revenue by weekday and hour, separately for guests and known customers."""
    return (
        transactions.filter(is_sale())
        .groupBy(
            day_of_week("invoice_date").alias("invoice_day_of_week"),
            F.hour("invoice_date").alias("invoice_hour"),
            is_guest().alias("is_guest_purchase"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("invoice_no").alias("orders"),
            total("total_amount").alias("revenue"),
        )
        .withColumn("revenue_per_order", safe_divide(F.col("revenue"), F.col("orders")))
    )


def build_baskets(transactions: DataFrame) -> DataFrame:
    """Materialize the distinct products sold on each invoice, as ``basket`` and ``item`` columns."""
    sales = transactions.filter(is_sale()).selectExpr(
        "invoice_no AS basket", "stock_code AS item"
    )
    with scale_shuffle_partitions(sales.sparkSession, sales.count()), overridden(
        sales.sparkSession, SMALL_SCAN_PARTITIONS_CONF
    ):
        return materialize(sales.distinct())


def find_frequent_product_pairs(
    basket_items: DataFrame, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift.

    ``basket_items`` is the output of ``build_baskets``.
    """
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    pair_support = F.col("support")
    support_a = F.col("support_a")
    support_b = F.col("support_b")
    return find_frequent_pairs(basket_items, min_baskets).select(
        F.col("item_a").alias("stock_code_a"),
        F.col("item_b").alias("stock_code_b"),
        pair_support.alias("baskets_both"),
        support_a.alias("baskets_a"),
        support_b.alias("baskets_b"),
        safe_divide(pair_support, support_a).alias("confidence_a_to_b"),
        safe_divide(pair_support, support_b).alias("confidence_b_to_a"),
        safe_divide(
            pair_support.cast("double") * basket_count,
            support_a.cast("double") * support_b,
        ).alias("lift"),
    )


def match_returns(transactions: DataFrame) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of that product, with nulls if there is none."""
    join_keys = ["customer_id", "stock_code"]
    line_columns = [*join_keys, "invoice_date", "row_number_in_file", "quantity"]
    returns = materialize(transactions.filter(is_return()).select(*line_columns))
    # Few purchases are returned, so semi-join first to sort only the sales that could match a return.
    sales = transactions.filter(is_customer_sale()).select(*line_columns, "invoice_no")
    candidates = salted_join(
        sales,
        returns.select(*join_keys).distinct(),
        join_keys,
        "row_number_in_file",
        "left_semi",
    )

    matched = as_of_join(
        returns,
        materialize(candidates),
        join_keys,
        "invoice_date",
        ["invoice_date", "row_number_in_file"],
    )
    return matched.select(
        F.col("row_number_in_file").alias("return_row"),
        *join_keys,
        F.col("match.row_number_in_file").alias("sale_row"),
        F.col("match.invoice_no").alias("sale_invoice_no"),
        days_between("match.invoice_date", "invoice_date").alias("days_to_return"),
        (F.col("quantity") + F.col("match.quantity") < 0).alias("exceeds_sale"),
    )
