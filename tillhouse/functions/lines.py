"""Shared business rules for invoice lines and customers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import LINE_AMOUNT, REQUIRED_COLUMNS
from tillhouse.settings import BATCH_SIZE

# Prefix of the data_source tag on batch-loaded rows, followed by the batch number.
BATCH_TAG_PREFIX = "CSV_BATCH_"

# Minimum customer spend for each of the upper value segments.
SEGMENT_THRESHOLDS = {"VIP": 10000, "HIGH_VALUE": 5000, "MEDIUM_VALUE": 1000}
SEGMENTS = (*SEGMENT_THRESHOLDS, "LOW_VALUE", "NEW")


def is_valid() -> Column:
    """Return whether all required columns are non-null and the quantity is non-zero. Never returns null."""
    return F.expr(
        " AND ".join(
            [*(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS), "quantity <> 0"]
        )
    )


def is_sale() -> Column:
    """Return whether the line's quantity is positive."""
    return F.col("quantity") > 0


def is_return() -> Column:
    """Return whether the line's quantity is negative."""
    return F.col("quantity") < 0


def is_guest() -> Column:
    """Return whether the line has no customer ID."""
    return F.col("customer_id").isNull()


def is_customer_sale() -> Column:
    """Return whether the line is a sale to a known customer."""
    return is_sale() & F.col("customer_id").isNotNull()


def line_amount() -> Column:
    """Return the quantity multiplied by the unit price."""
    return (F.col("quantity") * F.col("unit_price")).cast(LINE_AMOUNT)


def transaction_id() -> Column:
    """Concatenate the invoice number, stock code and row number with underscores; null if any of them is null."""
    return F.expr("invoice_no || '_' || stock_code || '_' || row_number_in_file")


def batch_number(batch_size: int = BATCH_SIZE) -> Column:
    """Return the line's batch number, ``ceil(row_number_in_file / batch_size)``."""
    size = int(batch_size)
    return F.expr(
        f"row_number_in_file DIV {size} + IF(row_number_in_file % {size} > 0, 1, 0)"
    )


def is_fact_eligible() -> Column:
    """Return whether a staged row qualifies for the fact table: ``data_source`` has the batch load prefix."""
    return F.coalesce(F.col("data_source").startswith(BATCH_TAG_PREFIX), F.lit(False))


def is_dimension_eligible() -> Column:
    """Return whether a staged row qualifies for the dimensions: its tag contains ``BATCH`` followed by any character."""
    return F.coalesce(F.col("data_source").like("%BATCH_%"), F.lit(False))


def value_segment(spend: Column) -> Column:
    """Map a customer's spend to a value segment."""
    upper_segments = (
        F.when(spend >= threshold, segment)
        for segment, threshold in SEGMENT_THRESHOLDS.items()
    )
    return F.coalesce(*upper_segments, F.when(spend > 0, "LOW_VALUE"), F.lit("NEW"))
