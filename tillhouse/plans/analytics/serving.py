"""The questions that dashboards and clients ask. Parameters are checked, and every order is total."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import SEGMENTS, is_return, is_sale
from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.ranking import top_k, top_k_per_group
from tillhouse.plans.analytics.views import PRODUCT_RANKS

PRODUCT_MEASURES = ("total_revenue", "total_quantity_sold", "unique_customers")
PRODUCT_FIELDS = (
    "stock_code",
    "description",
    "total_quantity_sold",
    "total_revenue",
    "average_unit_price",
    "unique_customers",
)
CUSTOMER_FIELDS = (
    "customer_id",
    "country",
    "total_orders",
    "total_amount_spent",
    "customer_segment",
    "days_since_last_purchase",
)
COUNTRY_FIELDS = ("country", "total_customers", "total_orders", "total_revenue")
ALL_TIME = "All time"
ALL_SEGMENTS = "All"

# The order in which each view is shown: the columns that descend, then the ascending ones that break ties.
DISPLAY_ORDER = {
    "sales_by_country": (["total_revenue"], ["country"]),
    "monthly_revenue_trend": (["month", "revenue"], ["country"]),
    "top_products": (["total_revenue"], ["stock_code"]),
    "customer_analysis": (["total_amount_spent"], ["customer_id"]),
    "daily_sales_summary": (["sale_date"], []),
    "returns_analysis": (["total_return_value"], ["country", "stock_code"]),
    "return_rates": (["return_rate"], ["country", "stock_code"]),
    "customer_segments": (["total_spent"], ["customer_segment"]),
}
# The longest list that a client may ask for.
MAX_LIMITS = {
    "products": 100,
    "top_products": 20,
    "customers": 100,
    "customer_analysis": 100,
    "countries": 50,
    "daily_sales_summary": 365,
}


def get_display_order(view: str) -> list[Column]:
    """The sort keys with which a view is shown. Nulls come last."""
    descending, ascending = DISPLAY_ORDER[view]
    return [*map(F.desc_nulls_last, descending), *map(F.asc, ascending)]


def _validate_limit(limit: int, listing: str) -> int:
    if not 1 <= limit <= MAX_LIMITS[listing]:
        raise ValueError(
            f"limit must be between 1 and {MAX_LIMITS[listing]}, not {limit}"
        )
    return limit


def get_top_view_rows(rows: DataFrame, view: str, limit: int) -> DataFrame:
    """The first rows of a view in its display order, with their ``position``."""
    return top_k(rows, get_display_order(view), _validate_limit(limit, view))


def get_top_products(
    products: DataFrame, sort_by: str = "total_revenue", limit: int = 10
) -> DataFrame:
    """The products with the most revenue, quantity or customers."""
    if sort_by not in PRODUCT_MEASURES:
        raise ValueError(
            f"sort_by must be one of {', '.join(PRODUCT_MEASURES)}, not {sort_by!r}"
        )
    return top_k(
        products.select(*PRODUCT_FIELDS),
        [F.desc(sort_by), "stock_code"],
        _validate_limit(limit, "products"),
    )


def get_ranked_top_products(products: DataFrame, limit: int = 5) -> DataFrame:
    """The best-earning products of a stored dimension, with their ranks among all that earned revenue.

    Only these few need a rank, so one pass counts the products ahead of each instead of sorting them all.
    """
    earning = products.filter("total_revenue > 0")
    leaders = get_top_products(
        earning, "total_revenue", _validate_limit(limit, "top_products")
    )
    figures = leaders.orderBy("position").collect()

    def ranks(measure: str) -> Column:
        return F.array(
            *(F.count_if(F.col(measure) > leader[measure]) + 1 for leader in figures)
        )

    counted = earning.agg(
        F.struct(
            *(ranks(measure).alias(name) for name, measure in PRODUCT_RANKS.items())
        )
    )
    picks = (
        F.get(f"ranks.{name}", F.col("position") - 1).cast("bigint").alias(name)
        for name in PRODUCT_RANKS
    )
    return leaders.withColumn("ranks", counted.scalar()).select(
        *leaders.columns, *picks
    )


def get_top_customers(
    customers: DataFrame, limit: int = 10, segment: str | None = None
) -> DataFrame:
    """The highest-spending customers, overall or within one value segment."""
    if segment is not None:
        if segment not in SEGMENTS:
            raise ValueError(
                f"segment must be one of {', '.join(SEGMENTS)}, not {segment!r}"
            )
        customers = customers.filter(F.col("customer_segment") == segment)
    return top_k(
        customers.select(*CUSTOMER_FIELDS),
        get_display_order("customer_analysis"),
        _validate_limit(limit, "customers"),
    )


def get_top_customers_by_segment(customers: DataFrame, limit: int = 10) -> DataFrame:
    """The list of every segment and the overall list, which is drawn from those, told apart by ``segment_filter``."""
    order = get_display_order("customer_analysis")
    limit = _validate_limit(limit, "customers")
    lists = top_k_per_group(
        customers.select(*CUSTOMER_FIELDS), ["customer_segment"], order, limit
    )
    overall = get_top_customers(lists, limit).select(
        F.lit(ALL_SEGMENTS).alias("segment_filter"), "*"
    )
    return overall.unionByName(
        lists.withColumn("segment_filter", F.col("customer_segment"))
    )


def compute_segment_breakdown(customers: DataFrame) -> DataFrame:
    """Customers and their spend in each value segment."""
    spent = total("total_amount_spent")
    return customers.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count"),
        safe_divide(spent, F.count("*")).alias("avg_spent"),
        spent.alias("total_spent"),
    )


def get_top_countries(countries: DataFrame, limit: int = 10) -> DataFrame:
    """The countries with the most revenue."""
    return top_k(
        countries.select(*COUNTRY_FIELDS),
        get_display_order("sales_by_country"),
        _validate_limit(limit, "countries"),
    )


def compute_country_kpis(countries: DataFrame, shown: int = 20) -> DataFrame:
    """One row for the geography page: how many countries it lists, the top one, and its revenue."""
    return get_top_countries(countries, shown).agg(
        F.count("*").cast("int").alias("countries_shown"),
        F.min_by("country", "position").alias("top_country"),
        F.max("total_revenue").alias("top_country_revenue"),
    )


def sort_returns_by_rate(returns: DataFrame) -> DataFrame:
    """Returns that come with their ``sold_quantity``, with the return rate, highest rate first."""
    rated = returns.withColumn(
        "return_rate",
        safe_divide(F.col("total_returned_quantity"), F.col("sold_quantity")),
    )
    return rated.orderBy(*get_display_order("return_rates"))


def sales_metrics(
    transactions: DataFrame,
    start: date | None = None,
    end: date | None = None,
    transaction_type: str | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """One row of net sales, orders, mean line amount and customers; of all time unless both dates are given.

    The range ends at the midnight that starts ``end``, unless ``whole_end_day`` is set. Returns net out, unless
    ``transaction_type`` picks ``SALE`` or ``RETURN``.
    """
    label, in_range = _build_date_filter(start, end, whole_end_day)
    if transaction_type is not None:
        if transaction_type not in ("SALE", "RETURN"):
            raise ValueError(
                f"transaction_type must be SALE or RETURN, not {transaction_type!r}"
            )
        transactions = transactions.filter(
            is_sale() if transaction_type == "SALE" else is_return()
        )
    return _aggregate_orders(transactions.filter(in_range)).agg(
        *_build_metric_aggregates(label, F.lit(True))
    )


def compute_range_and_all_time_metrics(
    transactions: DataFrame, start: date, end: date
) -> DataFrame:
    """The ``sales_metrics`` of all time and of a range, from one pass."""
    label, in_range = _build_date_filter(start, end)
    periods = (
        F.struct(*_build_metric_aggregates(*period))
        for period in ((ALL_TIME, F.lit(True)), (label, F.col("in_range")))
    )
    both = _aggregate_orders(transactions, in_range.alias("in_range")).agg(
        F.array(*periods).alias("periods")
    )
    return both.select(F.inline("periods"))


def compute_overview(transactions: DataFrame) -> DataFrame:
    """One row for the overview page: the size of the model and the sales metrics of all time."""
    date_range, *metrics = _build_metric_aggregates(ALL_TIME, F.lit(True))
    return transactions.withColumn("lines", F.lit(1)).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct(F.when(is_sale(), F.col("customer_id"))).alias("customers"),
        F.count_distinct("country").alias("countries"),
        *metrics,
        date_range,
    )


def _build_date_filter(
    start: date | None, end: date | None, whole_end_day: bool = False
) -> tuple[str, Column]:
    """A range's label, and whether a line lies in it."""
    if not (start and end):
        return ALL_TIME, F.lit(True)
    time = F.col("invoice_date")
    before_end = (
        time < timestamp_literal(end + timedelta(days=1))
        if whole_end_day
        else time <= timestamp_literal(end)
    )
    return f"{start} to {end}", (time >= timestamp_literal(start)) & before_end


def _aggregate_orders(transactions: DataFrame, *also: Column) -> DataFrame:
    """The lines summed per invoice and customer, so that far fewer rows are copied for the distinct counts."""
    sums = F.sum("total_amount").alias("total_amount"), F.count("*").alias("lines")
    return transactions.groupBy("invoice_no", "customer_id", *also).agg(*sums)


def _build_metric_aggregates(label: str, counts: Column) -> list[Column]:
    """The aggregates of the sales metrics over the rows for which ``counts`` holds."""
    names = "total_amount", "invoice_no", "customer_id", "lines"
    amount, invoice, customer, lines = (F.when(counts, F.col(name)) for name in names)
    return [
        F.lit(label).alias("date_range"),
        total(amount).alias("total_sales"),
        F.count_distinct(invoice).alias("total_orders"),
        F.zeroifnull(safe_divide(total(amount), F.sum(lines))).alias(
            "average_order_value"
        ),
        F.count_distinct(customer).alias("total_customers"),
    ]
