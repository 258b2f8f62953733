"""Data quality checks for source and staging data, reported as aggregate metrics or row-level violations."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_sale, line_amount, transaction_id
from tillhouse.functions.money import percentage
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.ranking import compute_exact_percentiles
from tillhouse.schemas import AMOUNT_DIGITS, SOURCE, MAX_TEXT_LENGTHS
from tillhouse.session import (
    SMALL_SCAN_PARTITIONS_CONF,
    overridden,
    scale_shuffle_partitions,
)
from tillhouse.sources.storage import materialize
from tillhouse.sources.table import Table


class Check(NamedTuple):
    """A row-level validation rule. ``fails_when`` is a SQL predicate; rows where it evaluates to null pass."""

    name: str
    kind: str
    column: str | None
    fails_when: str


NULL_CHECKS = tuple(
    Check(f"null_{name}", "NULL_CHECK", name, f"{name} IS NULL") for name in SOURCE
)
RANGE_CHECKS = (
    Check("negative_quantities", "RANGE_CHECK", "quantity", "quantity < 0"),
    Check("zero_quantities", "RANGE_CHECK", "quantity", "quantity = 0"),
    Check("negative_prices", "RANGE_CHECK", "unit_price", "unit_price < 0"),
    Check("zero_prices", "RANGE_CHECK", "unit_price", "unit_price = 0"),
)
_DUPLICATE_CHECK = Check(
    "duplicate_rows", "DUPLICATE_CHECK", None, "the row repeats another"
)

# Maximum length a transaction ID adds to the invoice number and stock code: two underscores and a signed bigint.
_MAX_KEY_SUFFIX_LENGTH = 22


def count_failures(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Return one row with ``total_rows``, ``total_duplicates`` and a match count per condition, in a single scan."""
    count_exprs = {"total_rows": "copies", "total_duplicates": "copies - 1"}
    count_exprs |= {
        name: f"IF({condition}, copies, 0)" for name, condition in conditions.items()
    }
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return distinct_df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS `{name}`" for name, expr in count_exprs.items())
    )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check] = NULL_CHECKS + RANGE_CHECKS,
    error_below: Decimal | int = 95,
    warn_below: Decimal | int = 99,
) -> DataFrame:
    """Run ``checks`` plus the duplicate check and return the failure count, pass rate and status of each."""

    def build_result(check: Check, failure_count_col: str) -> Column:
        return F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.kind).alias("check_type"),
            F.lit(check.column).cast("string").alias("column_name"),
            F.lit(f"fails when {check.fails_when}").alias("check_description"),
            F.col(failure_count_col).alias("failed_records"),
        )

    results = [build_result(check, check.name) for check in checks] + [
        build_result(_DUPLICATE_CHECK, "total_duplicates")
    ]
    counts_df = count_failures(df, {check.name: check.fails_when for check in checks})
    results_df = counts_df.select(
        F.col("total_rows").alias("total_records"), F.inline(F.array(*results))
    )
    return add_check_status(results_df, error_below, warn_below)


def add_check_status(
    results_df: DataFrame,
    error_below: Decimal | int = 95,
    warn_below: Decimal | int = 99,
) -> DataFrame:
    """Add pass rate, status and threshold columns to results that have ``total_records`` and ``failed_records``."""
    if not 0 <= error_below <= warn_below <= 100:
        raise ValueError(
            "thresholds must satisfy 0 <= error_below <= warn_below <= 100"
        )
    total_records = F.col("total_records")
    pass_rate = F.col("pass_rate")
    pass_rate_expr = F.coalesce(
        percentage(total_records - F.col("failed_records"), total_records), F.lit(100)
    )
    status = (
        F.when(pass_rate < error_below, "ERROR")
        .when(pass_rate < warn_below, "WARNING")
        .otherwise("PASS")
    )
    return results_df.withColumn(
        "pass_rate", pass_rate_expr.cast("decimal(5,2)")
    ).withColumns(
        {
            "status": status,
            "error_threshold": F.lit(error_below),
            "warning_threshold": F.lit(warn_below),
        }
    )


def add_metric_ids(results_df: DataFrame, now: datetime) -> DataFrame:
    """Add the quality table's ``check_timestamp`` and ``metric_id`` to results that already have ``table_name``."""
    timestamped_df = results_df.withColumn("check_timestamp", timestamp_literal(now))
    return timestamped_df.withColumn(
        "metric_id", F.xxhash64("table_name", "check_name", "check_timestamp")
    )


def record_checks(
    metrics_table: Table, results_df: DataFrame, table_name: str, now: datetime
) -> DataFrame:
    """Append check results to the quality table and return the stored rows."""
    return metrics_table.append(
        add_metric_ids(results_df.withColumn("table_name", F.lit(table_name)), now)
    )


def find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return duplicate source lines with their occurrence count and first and last row numbers.

    Nearly every line is unique, so task sizes are bounded on both the map and reduce sides of the shuffle.
    """
    duplicates_df = (
        lines_df.groupBy(*SOURCE)
        .agg(
            F.min("row_number_in_file").alias("first_row"),
            F.max("row_number_in_file").alias("last_row"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("first_row", "last_row", "copies", *SOURCE)
    )
    with scale_shuffle_partitions(lines_df.sparkSession, lines_df.count()), overridden(
        lines_df.sparkSession, SMALL_SCAN_PARTITIONS_CONF
    ):
        return materialize(duplicates_df)


def find_key_violations(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return duplicate keys with their row count (``copies``), distinct ``versions`` count and ``extra_aggs``.

    Rows with a null key column are ignored. One version means harmless exact duplicates; more mean conflicting values.
    """
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*value_cols)).alias("versions"),
            *extra_aggs,
        )
        .filter("copies > 1")
    )


def find_oversized_values(lines_df: DataFrame) -> DataFrame:
    """Return one row per source or derived value that exceeds the column size declared in the model."""
    text_cols = {
        name: transaction_id() if name == "transaction_id" else F.col(name)
        for name in MAX_TEXT_LENGTHS
    }
    sizes = {
        name: (F.length(text_cols[name]), limit)
        for name, limit in MAX_TEXT_LENGTHS.items()
    }
    sizes["total_amount"] = (
        F.length(F.abs(line_amount()).cast("bigint").cast("string")),
        AMOUNT_DIGITS,
    )
    size_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            size.alias("actual_size"),
            F.lit(limit).alias("allowed_size"),
        )
        for name, (size, limit) in sizes.items()
    )
    return (
        lines_df.filter(_may_be_oversized())
        .select("row_number_in_file", F.inline(F.array(*size_structs)))
        .filter("actual_size > allowed_size")
    )


def _may_be_oversized() -> Column:
    """Return an upper-bound prefilter that excludes nearly every row without building keys or counting characters."""
    max_bytes = {
        name: F.octet_length(name) for name in MAX_TEXT_LENGTHS if name in SOURCE
    }
    max_bytes["transaction_id"] = (
        max_bytes["invoice_no"] + max_bytes["stock_code"] + _MAX_KEY_SUFFIX_LENGTH
    )
    approx_amount = F.abs(F.col("quantity") * F.col("unit_price").cast("double"))
    max_excess = F.greatest(
        *(max_bytes[name] - limit for name, limit in MAX_TEXT_LENGTHS.items())
    )
    return (max_excess > 0) | (approx_amount > 10**AMOUNT_DIGITS - 1)


def find_price_outliers(transactions_df: DataFrame, factor: int = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median price."""
    if factor < 1:
        raise ValueError("factor must be at least 1")
    price = F.col("unit_price")
    median = F.col("median_price")
    sales_df = transactions_df.filter(is_sale() & (price > 0)).select(
        "row_number_in_file", "stock_code", "unit_price"
    )
    medians_df = compute_exact_percentiles(
        sales_df, ["stock_code"], "unit_price", {"median_price": 50}, steps_per_unit=100
    )
    direction = F.when(price > median * factor, "HIGH").when(
        price * factor < median, "LOW"
    )
    return (
        sales_df.join(materialize(medians_df), "stock_code")
        .select(
            *sales_df.columns,
            median,
            F.col("value_count").alias("priced_lines"),
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )
