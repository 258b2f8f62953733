"""Plain SQL equivalents of the loading jobs."""

from tillhouse.plans.sql import (
    AMOUNT,
    BATCH,
    IS_VALID,
    MODEL_CTES,
    SOURCE_COLUMNS,
    ascii_upper,
    sum_money,
    sum_integers,
)

_KEY = "invoice_no, stock_code, row_number_in_file"
_FACT_ELIGIBLE = "quantity <> 0 AND row_number_in_file IS NOT NULL AND starts_with(data_source, 'CSV_BATCH_')"
FACT_COLUMNS = f"""invoice_no || '_' || stock_code || '_' || row_number_in_file AS transaction_id, {SOURCE_COLUMNS},
    {AMOUNT} AS total_amount, year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month,
    dayofweek(invoice_date)::INT AS invoice_day_of_week,
    CASE WHEN quantity > 0 THEN 'SALE' ELSE 'RETURN' END AS transaction_type,
    customer_id IS NULL AS is_guest_purchase"""


def _build_typed_query(table: str) -> str:
    """Build a query that casts the string columns of ``table`` to their types, keeping the original values in ``raw``."""

    def cast_integer(column: str, sql_type: str) -> str:
        return rf"""CASE WHEN regexp_full_match(trim(t.{column}, ' '), '[+-]?[0-9]+(\.0+)?')
            THEN try_cast(split_part(trim(t.{column}, ' '), '.', 1) AS {sql_type}) END AS {column}"""

    return rf"""SELECT t.* REPLACE (
        nullif(t.invoice_no, '') AS invoice_no, nullif(t.stock_code, '') AS stock_code,
        nullif(t.description, '') AS description, nullif(t.country, '') AS country,
        {cast_integer("quantity", "INT")}, {cast_integer("customer_id", "BIGINT")},
        CASE WHEN regexp_full_match(trim(t.unit_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(round(try_cast(trim(t.unit_price, ' ') AS DECIMAL(38,20)), 2) AS DECIMAL(10,2))
        END AS unit_price,
        CASE WHEN try_cast(t.invoice_date AS TIMESTAMP)::VARCHAR = trim(t.invoice_date, ' ')
            AND length(trim(t.invoice_date, ' ')) = 19 THEN try_cast(t.invoice_date AS TIMESTAMP) END AS invoice_date
    ), t AS raw FROM {table} t"""


_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_FILES = rf"""
WITH split AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', ''), '\r?\n'), lambda l: l <> ''
    ) AS lines FROM upload_files
),
numbered AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_number_in_file FROM split),
parsed AS (
    SELECT file_id, row_number_in_file, CASE WHEN regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*') THEN list_transform(
        regexp_extract_all(line || ',', '({_FIELD}),', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) END AS fields FROM numbered
),
headers AS (
    SELECT file_id, list_transform(
        list_transform(fields, lambda f: replace({ascii_upper("f")}, ' ', '_')),
        lambda n: CASE n WHEN 'INVOICENO' THEN 'INVOICE_NO' WHEN 'STOCKCODE' THEN 'STOCK_CODE'
            WHEN 'INVOICEDATE' THEN 'INVOICE_DATE' WHEN 'UNITPRICE' THEN 'UNIT_PRICE'
            WHEN 'CUSTOMERID' THEN 'CUSTOMER_ID' ELSE n END
    ) AS names FROM parsed WHERE row_number_in_file = 0
),
files AS (
    SELECT file_id, file_name, uploaded_at, content, names, coalesce(
        list_sort(list_filter(names, lambda n: list_contains(string_split('{SOURCE_COLUMNS.upper()}', ', '), n)))
            = list_sort(string_split('{SOURCE_COLUMNS.upper()}', ', ')), false) AS is_readable
    FROM upload_files LEFT JOIN headers USING (file_id)
)"""
_BY_HEADER_NAME = ", ".join(
    f"CASE WHEN is_readable AND NOT is_malformed THEN nullif(fields[list_position(names, '{name.upper()}')], '') END"
    f" AS {name}"
    for name in SOURCE_COLUMNS.split(", ")
)
UPLOAD_RECORDS = f"""{_FILES},
records AS (
    SELECT file_id, file_name, uploaded_at, is_readable, row_number_in_file,
        NOT coalesce(len(fields) = len(names), false) AS is_malformed, {_BY_HEADER_NAME}
    FROM files JOIN parsed USING (file_id) WHERE row_number_in_file > 0
),
typed AS ({_build_typed_query("records")})"""

FACT_FROM_SOURCE = f"{MODEL_CTES} SELECT {FACT_COLUMNS}, batch_number FROM valid"

FACT_FROM_STAGING = f"""
SELECT {FACT_COLUMNS}, file_name AS source_file FROM staged_lines WHERE {_FACT_ELIGIBLE}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_timestamp, {SOURCE_COLUMNS}, file_name) = 1"""

GROWTH_BY_BATCH = f"""{MODEL_CTES},
batches AS (
    SELECT {BATCH} AS n, count(*) AS rows_read, count(*) FILTER ({IS_VALID}) AS rows_loaded
    FROM invoice_lines GROUP BY ALL
)
SELECT n AS batch_number, 200 * n - 199 AS start_row, 200 * n AS end_row, rows_read, rows_loaded,
    rows_read - rows_loaded AS rows_rejected, (sum(rows_loaded) OVER (ORDER BY n))::BIGINT AS transactions_after,
    (SELECT count(*) FROM (SELECT min(batch_number) AS since FROM valid GROUP BY stock_code) WHERE since <= n)
        AS products_after,
    (SELECT count(*) FROM (SELECT min(batch_number) AS since FROM customer_sales GROUP BY customer_id) WHERE since <= n)
        AS customers_after,
    (SELECT count(*) FROM (SELECT min(batch_number) AS since FROM valid GROUP BY country) WHERE since <= n)
        AS countries_after
FROM batches"""

_SIZES = ", ".join(
    f"(SELECT {count_expr} FROM valid WHERE batch_number {bound}) AS {name}_{suffix}"
    for suffix, bound in (("before", "< low"), ("after", "<= high"))
    for name, count_expr in (
        ("staging_records", "count(*)"),
        ("transactions", "count(*)"),
        ("products", "count(DISTINCT stock_code)"),
        ("customers", "count(DISTINCT customer_id) FILTER (quantity > 0)"),
        ("countries", "count(DISTINCT country)"),
    )
)
GROWTH_BY_RUN = f"""{MODEL_CTES},
extent AS (
    SELECT coalesce(min({BATCH}), 1) AS low, coalesce(max({BATCH}), 1) AS high, low + (high - low + 1) // 2 AS middle
    FROM invoice_lines
),
runs AS (SELECT low, middle - 1 AS high FROM extent WHERE middle > low UNION ALL SELECT middle, high FROM extent)
SELECT row_number() OVER (ORDER BY low) AS execution_id,
    'BATCH_' || low || CASE WHEN high > low THEN '_TO_' || high ELSE '' END AS execution_type, 'COMPLETED' AS status,
    (SELECT count(*) FROM invoice_lines WHERE {BATCH} BETWEEN low AND high) AS rows_processed,
    (SELECT count(*) FROM valid WHERE batch_number BETWEEN low AND high) AS rows_inserted,
    (SELECT count(*) FROM invoice_lines WHERE {BATCH} BETWEEN low AND high AND NOT {IS_VALID}) AS rows_rejected,
    {_SIZES}
FROM runs"""

RESUMED_BATCHES = f"""{MODEL_CTES},
keys AS (
    SELECT {_KEY}, true AS was_staged, coalesce(bool_or({_FACT_ELIGIBLE}), false) AS in_fact
    FROM staged_lines WHERE row_number_in_file IS NOT NULL GROUP BY {_KEY}
    UNION ALL SELECT {_KEY}, false, true FROM valid ANTI JOIN staged_lines USING ({_KEY})
)
SELECT {BATCH} AS batch_number, count(*) FILTER (was_staged) AS keys_before,
    count(*) FILTER (NOT was_staged) AS rows_added, count(*) FILTER (in_fact) AS fact_rows
FROM keys GROUP BY ALL"""

STAGING_STATUS = f"""
SELECT count(*) AS staging_records, count(DISTINCT ({_KEY})) FILTER ({_FACT_ELIGIBLE}) AS transactions,
    count(DISTINCT stock_code) FILTER (data_source LIKE '%BATCH_%') AS products,
    count(DISTINCT customer_id) FILTER (data_source LIKE '%BATCH_%' AND quantity > 0) AS customers,
    count(DISTINCT country) FILTER (data_source LIKE '%BATCH_%') AS countries,
    coalesce(max(row_number_in_file), 0) AS last_processed_row,
    floor(last_processed_row / 200)::BIGINT + 1 AS next_batch, 200 * next_batch - 199 AS next_start_row,
    least(200 * next_batch, (SELECT max(row_number_in_file) FROM invoice_lines)) AS next_end_row,
    (SELECT count(*) FROM invoice_lines) AS source_rows,
    100 * count(*) / (SELECT nullif(count(*), 0) FROM invoice_lines) AS progress_pct
FROM staged_lines"""

UNSTAGED_LINES = f"{MODEL_CTES} SELECT row_number_in_file, {SOURCE_COLUMNS} FROM valid ANTI JOIN staged_lines USING ({_KEY})"

DAILY_NET_TOTALS = f"""{MODEL_CTES}
SELECT invoice_date::DATE AS invoice_day, country, count(*) AS transactions, {sum_integers("quantity")} AS net_quantity,
    {sum_money("amount")} AS net_amount
FROM valid WHERE invoice_day BETWEEN '2024-04-01' AND '2024-06-30' GROUP BY ALL"""

PRODUCT_DIMENSION = f"{MODEL_CTES} FROM products"
CUSTOMER_DIMENSION = f"{MODEL_CTES} FROM customers"
COUNTRY_DIMENSION = f"{MODEL_CTES} FROM countries"

_UNPARSEABLE_FIELD_COUNT = " + ".join(
    f"({name} IS NULL AND coalesce(raw.{name}, '') <> '')::INT"
    for name in ("quantity", "invoice_date", "unit_price", "customer_id")
)
TYPED_ROWS = f"""
SELECT receipt_id, row_number_in_file, {SOURCE_COLUMNS}, {_UNPARSEABLE_FIELD_COUNT} AS unreadable_fields
FROM ({_build_typed_query("csv_rows")})"""

STAGED_ROWS = f"""
SELECT {SOURCE_COLUMNS}, row_number_in_file, 'CSV_BATCH_' || {BATCH} AS data_source,
    customer_id IS NULL AS has_missing_customer_id, quantity < 0 AS is_return, {AMOUNT} AS total_amount
FROM ({_build_typed_query("csv_rows")}) WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY receipt_id) = 1"""

_FIRST_ERROR_CASES = " ".join(
    f"WHEN {name} IS NULL THEN ['{name}', CASE WHEN raw.{name} <> '' THEN 'UNREADABLE' ELSE 'MISSING' END]"
    for name in (
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        "unit_price",
        "country",
    )
)
QUARANTINED_ROWS = f"""
WITH typed AS ({_build_typed_query("csv_rows")}),
rejected AS (
    SELECT receipt_id, row_number_in_file, CASE {_FIRST_ERROR_CASES} ELSE ['quantity', 'ZERO_QUANTITY'] END AS fault
    FROM typed WHERE NOT {IS_VALID}
)
SELECT receipt_id, row_number_in_file, fault[2] AS error_type, fault[1] AS error_column, EXISTS (
    FROM typed t WHERE {IS_VALID} AND t.row_number_in_file = r.row_number_in_file AND t.receipt_id > r.receipt_id
) AS resolved FROM rejected r"""

DELIVERY_COUNTS = f"""
SELECT {BATCH} AS batch_number, count(*) AS rows_received, count(DISTINCT ({_KEY})) FILTER ({IS_VALID}) AS rows_loaded,
    count(*) FILTER ({IS_VALID}) - rows_loaded AS rows_duplicate, count(*) FILTER (NOT {IS_VALID}) AS rows_rejected,
    bool_or(invoice_date IS NULL AND coalesce(raw.invoice_date, '') <> '') AS fails_strict_dates
FROM ({_build_typed_query("csv_rows")}) GROUP BY batch_number"""

SCANNED_RECORDS = f"""{UPLOAD_RECORDS}
SELECT file_id, row_number_in_file, is_malformed, {SOURCE_COLUMNS} FROM records WHERE is_readable"""

HEADER_LAYOUTS = f"""{_FILES}
SELECT coalesce(array_to_string(names, ','), '') AS layout, is_readable, count(*) AS files,
    min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen
FROM files GROUP BY ALL"""

FILE_LOG = f"""{UPLOAD_RECORDS},
counts AS (SELECT file_id, count(*) AS processed, count(*) FILTER ({IS_VALID}) AS loaded FROM typed GROUP BY file_id)
SELECT file_id, file_name, coalesce(strlen(content), 0) AS file_size_bytes,
    CASE WHEN is_readable THEN 'COMPLETED' ELSE 'FAILED' END AS status, coalesce(processed, 0) AS total_rows_processed,
    coalesce(loaded, 0) AS rows_loaded, total_rows_processed - rows_loaded AS rows_rejected
FROM files LEFT JOIN counts USING (file_id)"""

STAGED_UPLOADS = f"""{UPLOAD_RECORDS}
SELECT file_name, row_number_in_file, file_id, {SOURCE_COLUMNS}, {AMOUNT} AS total_amount FROM typed WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY file_name, {_KEY} ORDER BY uploaded_at, file_id) = 1"""

_TABLE_STATE = f"""count(*) AS row_count, {sum_integers("quantity")} AS total_quantity,
    {sum_money("unit_price")} AS total_unit_price, count(*) FILTER (description IS NULL) AS null_descriptions"""
BULK_TABLE_STATES = f"""
SELECT 1 AS load_number, 'append' AS load_mode, {_TABLE_STATE} FROM staged_lines
UNION ALL SELECT 2, 'replace', {_TABLE_STATE} FROM invoice_lines
UNION ALL SELECT 3, 'append', {_TABLE_STATE} FROM (FROM invoice_lines UNION ALL BY NAME FROM staged_lines)"""

LABELLED_DIMENSIONS = f"""{MODEL_CTES}
SELECT 'PRODUCTS' AS dimension, stock_code AS dimension_key, product_category, NULL AS country_code, NULL AS region,
    products.total_revenue
FROM products LEFT JOIN prior_products USING (stock_code)
UNION ALL
SELECT 'COUNTRIES', country, NULL, country_code, region, countries.total_revenue
FROM countries LEFT JOIN prior_countries USING (country)"""

_RETAINED_BATCHES = f"""(FROM invoice_lines
    WHERE {BATCH} NOT IN (SELECT {BATCH} FROM invoice_lines WHERE {IS_VALID} AND unit_price < 0))"""

_DIMENSION_UNION_WITH_FACT_ROWS = " UNION ALL BY NAME ".join(
    f"""SELECT '{name.upper()}' AS dimension, {key}::VARCHAR AS dimension_key, *
    FROM (SELECT {key}, count(*) AS fact_rows FROM valid GROUP BY ALL) JOIN {name} USING ({key})"""
    for name, key in {
        "products": "stock_code",
        "customers": "customer_id",
        "countries": "country",
    }.items()
)

DIMENSIONS_FROM_RETAINED_BATCHES = f"""{MODEL_CTES.replace("FROM invoice_lines", f"FROM {_RETAINED_BATCHES}")}
SELECT * EXCLUDE (stock_code, customer_id) FROM ({_DIMENSION_UNION_WITH_FACT_ROWS})"""
