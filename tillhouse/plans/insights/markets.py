"""Country and region reports, whose distinct counts are non-additive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_sale
from tillhouse.functions.money import total
from tillhouse.functions.sketches import estimate_distinct_count, distinct_sketch
from tillhouse.functions.times import truncate_to_month
from tillhouse.schemas import Columns

UNASSIGNED = "UNASSIGNED"
REACH_SKETCH_COLUMNS: Columns = {
    "country": "string",
    "month": "date",
    "transactions": "bigint",
    "customers": "binary",
    "orders": "binary",
}


def compute_region_rollup(transactions: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up sales by country, region and grand total, counting distinct orders and customers at each level.

    Lines are pre-aggregated to orders, so that the rollup expands far fewer rows.
    """
    orders = (
        transactions.filter(is_sale())
        .groupBy("country", "invoice_no", "customer_id")
        .agg(F.sum("total_amount").alias("amount"))
    )
    regions = countries.select("country", "region")
    orders_with_region = orders.join(regions, "country", "left").fillna(
        {"region": UNASSIGNED}
    )
    # An all-null row affects no aggregate, but guarantees a grand total row even when there are no sales.
    null_row = orders_with_region.sparkSession.range(1, numPartitions=1).select()
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'COUNTRY' WHEN 1 THEN 'REGION' ELSE 'TOTAL' END"
    )
    return (
        orders_with_region.unionByName(null_row, allowMissingColumns=True)
        .rollup("region", "country")
        .agg(
            level.alias("rollup_level"),
            total("amount").alias("total_revenue"),
            F.count_distinct("invoice_no").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .filter("total_orders > 0 OR rollup_level = 'TOTAL'")
        .select(
            "rollup_level",
            "region",
            "country",
            "total_revenue",
            "total_orders",
            "unique_customers",
        )
    )


def build_reach_sketches(transactions: DataFrame) -> DataFrame:
    """Count sale lines and build fixed-size distinct-count sketches of customers and orders per country and month.

    Sketches from separate batches of lines can be appended to one table; ``estimate_reach`` merges them.
    """
    return (
        transactions.filter(is_sale())
        .groupBy("country", truncate_to_month("invoice_date").alias("month"))
        .agg(
            F.count("*").alias("transactions"),
            distinct_sketch("customer_id").alias("customers"),
            distinct_sketch("invoice_no").alias("orders"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers and orders per country, for each month and overall (``ALL``)."""
    period = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("ALL")))
    return (
        sketches.withColumn("period", period)
        .groupBy("country", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            estimate_distinct_count("customers").alias("approx_customers"),
            estimate_distinct_count("orders").alias("approx_orders"),
        )
    )
