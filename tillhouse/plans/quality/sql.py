"""Reference SQL queries for the profiling and data quality jobs."""

from tillhouse.plans.loading.sql import FACT_COLUMNS
from tillhouse.plans.sql import (
    AMOUNT,
    BATCH,
    MODEL_CTES,
    SOURCE_COLUMNS,
    sum_money,
    round_quotient,
    sum_integers,
)
from tillhouse.schemas import (
    COUNTRY_METRICS,
    CUSTOMER_METRICS,
    CUSTOMER_STATUS,
    PRODUCT_METRICS,
    TRANSACTION_FIELDS,
)

_COLUMN_NAMES = SOURCE_COLUMNS.split(", ")
_KEY = "invoice_no, stock_code, row_number_in_file"
_VALUE_COLUMNS = (
    "(description, quantity, invoice_date, unit_price, customer_id, country)"
)
_DUPLICATE_COUNT = f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {SOURCE_COLUMNS} FROM invoice_lines))"
_RANGE_CHECKS = (
    ("negative_quantities", "quantity", "count(*) FILTER (quantity < 0)"),
    ("zero_quantities", "quantity", "count(*) FILTER (quantity = 0)"),
    ("negative_prices", "unit_price", "count(*) FILTER (unit_price < 0)"),
    ("zero_prices", "unit_price", "count(*) FILTER (unit_price = 0)"),
)

PROFILE_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows, 8 AS total_columns, {_DUPLICATE_COUNT} AS total_duplicates,
    count(*) FILTER ({" AND ".join(f"{name} IS NULL" for name in _COLUMN_NAMES)}) AS completely_null_rows,
    count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in _COLUMN_NAMES)}) AS rows_with_any_null,
    {", ".join(f"{count_expr} AS {name}" for name, _, count_expr in _RANGE_CHECKS)}, count(*) AS exported_rows
FROM invoice_lines"""

COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS non_null_count, count(*) - count({name}) AS null_count,
        {round_quotient("100 * null_count", "count(*)", 5)} AS null_percentage, count(DISTINCT {name}) AS unique_values
    FROM invoice_lines"""
    for name in _COLUMN_NAMES
)

_NUMERIC_RANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
        avg({name}) AS mean_value, stddev_samp({name}) AS std_value FROM invoice_lines"""
    for name in ("quantity", "unit_price", "customer_id")
)
VALUE_RANGES_SQL = f"""({_NUMERIC_RANGES_SQL}) UNION ALL BY NAME
SELECT 'invoice_date' AS column_name, strftime(min(invoice_date), '%Y-%m-%dT%H:%M:%S') AS min_time,
    strftime(max(invoice_date), '%Y-%m-%dT%H:%M:%S') AS max_time
FROM invoice_lines"""

TOP_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, {name}))::INT AS position,
        {name} AS value, count(*) AS occurrences
    FROM invoice_lines WHERE {name} IS NOT NULL GROUP BY {name} QUALIFY position <= 5"""
    for name in ("invoice_no", "stock_code", "description", "country")
)

SAMPLE_ROWS_SQL = f"""
SELECT row_number_in_file, {", ".join(f"{name}::VARCHAR AS {name}" for name in _COLUMN_NAMES)}
FROM invoice_lines ORDER BY row_number_in_file LIMIT 5"""

_CHECKS = (
    *(
        (f"null_{name}", "NULL_CHECK", f"'{name}'", f"count(*) - count({name})")
        for name in _COLUMN_NAMES
    ),
    *(
        (name, "RANGE_CHECK", f"'{column}'", count_expr)
        for name, column, count_expr in _RANGE_CHECKS
    ),
    ("duplicate_rows", "DUPLICATE_CHECK", "NULL", _DUPLICATE_COUNT),
)
_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, '{check_type}' AS check_type, {column} AS column_name, count(*) AS total_records,
        {count_expr} AS failed_records FROM invoice_lines"""
    for name, check_type, column, count_expr in _CHECKS
)
CHECK_RESULTS_SQL = f"""
SELECT *,
    coalesce({round_quotient("100 * (total_records - failed_records)", "total_records")}, 100)::DECIMAL(5,2) AS pass_rate,
    CASE WHEN pass_rate < 95 THEN 'ERROR' WHEN pass_rate < 99 THEN 'WARNING' ELSE 'PASS' END AS status
FROM ({_FAILURE_COUNTS_SQL})"""

DUPLICATE_LINES_SQL = f"""
SELECT min(row_number_in_file) AS first_row, max(row_number_in_file) AS last_row, count(*) AS copies, {SOURCE_COLUMNS}
FROM invoice_lines GROUP BY ALL HAVING copies > 1"""

_VALUE_SIZES_SQL = " UNION ALL ".join(
    f"""SELECT row_number_in_file, '{name}' AS column_name, length({text_expr})::INT AS actual_size, {limit} AS allowed_size
    FROM invoice_lines"""
    for name, text_expr, limit in (
        ("invoice_no", "invoice_no", 50),
        ("stock_code", "stock_code", 50),
        ("description", "description", 500),
        ("country", "country", 100),
        (
            "transaction_id",
            "invoice_no || '_' || stock_code || '_' || row_number_in_file",
            100,
        ),
        ("total_amount", f"split_part(abs({AMOUNT})::VARCHAR, '.', 1)", 10),
    )
)
OVERSIZED_VALUES_SQL = f"FROM ({_VALUE_SIZES_SQL}) WHERE actual_size > allowed_size"

PRICE_OUTLIERS_SQL = f"""{MODEL_CTES},
priced AS (FROM sales WHERE unit_price > 0),
usual AS (
    SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
        count(*) AS priced_lines
    FROM priced GROUP BY stock_code
)
SELECT row_number_in_file, stock_code, unit_price, median_price, priced_lines,
    CASE WHEN unit_price > median_price THEN 'HIGH' ELSE 'LOW' END AS direction
FROM priced JOIN usual USING (stock_code) WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price"""

DUPLICATE_KEYS_SQL = f"""
SELECT {_KEY}, count(*) AS copies, count(DISTINCT {_VALUE_COLUMNS}) AS versions, min(load_timestamp) AS first_loaded,
    max(load_timestamp) AS last_loaded
FROM staged_lines WHERE row_number_in_file IS NOT NULL GROUP BY ALL HAVING copies > 1"""

BATCH_RECONCILIATION_SQL = f"""{MODEL_CTES},
expected AS (SELECT {_KEY}, {_VALUE_COLUMNS} AS line, amount FROM valid),
found AS (SELECT {_KEY}, {_VALUE_COLUMNS} AS line, {AMOUNT} AS amount FROM staged_lines WHERE row_number_in_file IS NOT NULL),
keys AS (
    SELECT {_KEY}, max(e.amount) AS in_source, sum(f.amount) AS in_staging,
        bool_and(e.line IS NOT DISTINCT FROM f.line) AS same
    FROM expected e FULL JOIN found f USING ({_KEY}) GROUP BY ALL
)
SELECT {BATCH} AS batch_number, count(*) FILTER (same) AS matched_keys,
    count(in_source + in_staging) FILTER (NOT same) AS changed_keys, count(*) - count(in_staging) AS missing_keys,
    count(*) - count(in_source) AS unexpected_keys, {sum_money("in_source")} AS source_amount,
    {sum_money("in_staging")} AS staged_amount
FROM keys GROUP BY ALL"""

FLOW_BY_TAG_SQL = f"""
SELECT country, coalesce(data_source LIKE '%BATCH_%', false) AS feeds_dimensions,
    coalesce(starts_with(data_source, 'CSV_BATCH_'), false) AS feeds_fact, count(*) AS staged_rows,
    count(DISTINCT data_source) AS distinct_tags, {sum_money(AMOUNT)} AS net_amount
FROM staged_lines GROUP BY ALL"""


def _build_audit_sql(table: str, key: str, stored_from_where: str, columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {sum_integers("copies")} AS stored_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (copies = 0) AS missing_keys, count(*) FILTER (wanted = 0) AS unexpected_keys,
    count(*) FILTER (copies > 0 AND wanted > 0 AND versions > 1) AS changed_keys,
    repeated_keys + missing_keys + unexpected_keys + changed_keys = 0 AS is_consistent
FROM (
    SELECT count(*) FILTER (is_stored) AS copies, count(*) FILTER (NOT is_stored) AS wanted,
        count(DISTINCT ({columns})) AS versions
    FROM (SELECT true AS is_stored, {columns} FROM {stored_from_where} AND {key} IS NOT NULL
          UNION ALL SELECT false, {columns} FROM {table})
    GROUP BY {key}
)"""


_DIMENSION_FILTER_PREFIX = "model_dimensions WHERE dimension ="
MODEL_AUDIT_SQL = f"""{MODEL_CTES.replace("FROM invoice_lines", "FROM model_staging")},
transactions AS (SELECT {FACT_COLUMNS} FROM valid)
{_build_audit_sql("transactions", "transaction_id", "model_transactions WHERE true", ", ".join(TRANSACTION_FIELDS))}
UNION ALL {_build_audit_sql("products", "stock_code", f"{_DIMENSION_FILTER_PREFIX} 'PRODUCTS'", ", ".join(PRODUCT_METRICS))}
UNION ALL {_build_audit_sql("countries", "country", f"{_DIMENSION_FILTER_PREFIX} 'COUNTRIES'", ", ".join(COUNTRY_METRICS))}
UNION ALL
{_build_audit_sql("customers", "customer_id", f"{_DIMENSION_FILTER_PREFIX} 'CUSTOMERS'", ", ".join(CUSTOMER_METRICS | CUSTOMER_STATUS))}"""
