"""Reference SQL queries for the deployment, monitoring, usage and lineage jobs."""

from tillhouse.plans.sql import MODEL_CTES, ascii_upper, round_quotient, sum_integers

_DURATION = "date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))"

MEASURED_CATALOG = f"""{MODEL_CTES}
FROM (VALUES
    ('RAW_DATA', 'STAGING', 'TABLE', 15, (SELECT count(*) FROM valid)),
    ('PROCESSED_DATA', 'TRANSACTIONS', 'TABLE', 18, (SELECT count(*) FROM valid)),
    ('PROCESSED_DATA', 'PRODUCTS', 'TABLE', 13, (SELECT count(*) FROM products)),
    ('PROCESSED_DATA', 'CUSTOMERS', 'TABLE', 12, (SELECT count(*) FROM customers)),
    ('ANALYTICS', 'SALES_BY_COUNTRY', 'VIEW', 11, (SELECT count(DISTINCT country) FROM sales))
) entries (schema_name, object_name, object_type, column_count, row_count)"""

RECENT_RUNS = f"""
SELECT (row_number() OVER (ORDER BY start_time DESC NULLS LAST, execution_id DESC))::INT AS position, execution_id,
    execution_type, status, start_time, end_time, rows_processed, rows_inserted, error_message,
    {_DURATION} AS duration_seconds
FROM run_log QUALIFY position <= 10"""

CURRENT_STATES = """
SELECT job_name, execution_type, execution_id, status, start_time, end_time, error_message,
    count(*) OVER kind AS attempts, count(*) FILTER (status = 'FAILED') OVER kind AS failed_attempts,
    count(*) FILTER (status = 'COMPLETED') OVER kind > 0 AS ever_completed
FROM run_log WINDOW kind AS (PARTITION BY job_name, execution_type)
QUALIFY row_number() OVER (kind ORDER BY start_time DESC NULLS LAST, execution_id DESC) = 1"""

DAILY_HEALTH = f"""
WITH timed AS (SELECT *, {_DURATION} AS seconds FROM run_log WHERE start_time IS NOT NULL),
run_days AS (
    SELECT job_name, start_time::DATE AS run_date, count(*) AS runs,
        count(*) FILTER (status = 'COMPLETED') AS completed_runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
        count(*) FILTER (status = 'RUNNING') AS open_runs, {sum_integers("rows_inserted")} AS rows_inserted,
        coalesce(sum(credits_consumed), 0)::DECIMAL(38,4) AS credits_consumed,
        list(seconds ORDER BY seconds) FILTER (status = 'COMPLETED' AND seconds >= 0) AS times
    FROM timed GROUP BY job_name, run_date
)
SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS median_seconds,
    times[(95 * len(times) + 99) // 100] AS p95_seconds
FROM run_days"""

LOADED_RANGES = """
WITH contexts AS (
    SELECT job_name, try_cast(execution_context AS JSON) AS context FROM run_log WHERE status = 'COMPLETED'
),
spans AS (
    SELECT job_name, try_cast(context->>'start_row' AS BIGINT) AS low, try_cast(context->>'end_row' AS BIGINT) AS high,
        count(*) AS copies
    FROM contexts
    WHERE json_type(context, '$.start_row') LIKE '%BIGINT' AND json_type(context, '$.end_row') LIKE '%BIGINT'
    GROUP BY ALL HAVING low BETWEEN 1 AND high
),
reached AS (
    SELECT *, max(high) OVER (
        PARTITION BY job_name ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach FROM spans
),
numbered AS (
    SELECT *, count(*) FILTER (low - 1 > reach) OVER (PARTITION BY job_name ORDER BY low, high) AS range_number
    FROM reached
)
SELECT job_name, min(low) AS first_row, max(high) AS last_row, sum(copies)::BIGINT AS runs,
    min(low) - min(coalesce(reach, 0)) - 1 AS rows_missing_before
FROM numbered GROUP BY job_name, range_number"""

CLOSED_RUNS = f"""
WITH addressed AS (
    SELECT *, (
        SELECT max(start_time) FROM run_log r
        WHERE r.job_name = e.job_name AND r.execution_type = e.execution_type AND r.start_time <= e.ended_at
    ) AS started FROM run_endings e
),
closed AS (
    SELECT execution_id, r.job_name, r.execution_type, start_time, coalesce(ended_at, end_time) AS end_time,
        coalesce(e.status, r.status) AS status,
        CASE WHEN ending_id IS NULL THEN r.rows_inserted ELSE e.rows_inserted END AS rows_inserted,
        coalesce(nullif(e.error_message, ''), r.error_message) AS error_message, ending_id AS closed_by
    FROM run_log r LEFT JOIN addressed e ON r.status = 'RUNNING' AND r.job_name = e.job_name
        AND r.execution_type = e.execution_type AND start_time = started
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY ended_at, ending_id) = 1
)
SELECT *, {_DURATION} AS duration_seconds FROM closed"""

CATALOG_USAGE = f"""
SELECT catalog_id, full_name,
    count(*) FILTER (activity_type = 'QUERY' AND activity_timestamp >= '2024-12-02') AS query_count_last_30_days,
    max(activity_timestamp) AS last_accessed
FROM (SELECT *, database_name || '.' || schema_name || '.' || object_name AS full_name FROM catalog_objects)
LEFT JOIN (FROM user_activity WHERE activity_timestamp < '2025-01-01')
    ON {ascii_upper("full_name")} = {ascii_upper("object_accessed")}
GROUP BY ALL"""

REFRESHED_CATALOG = f"""
WITH own_edges AS (
    SELECT 'LAKE.RAW_DATA.STAGING' AS source_object,
        'LAKE.PROCESSED_DATA.' || unnest(['TRANSACTIONS', 'PRODUCTS', 'CUSTOMERS', 'COUNTRIES']) AS target_object
    UNION ALL
    SELECT 'LAKE.PROCESSED_DATA.' || source, 'LAKE.ANALYTICS.' || unnest(targets)
    FROM (VALUES
        ('TRANSACTIONS', ['SALES_BY_COUNTRY', 'MONTHLY_REVENUE_TREND', 'DAILY_SALES_SUMMARY', 'RETURNS_ANALYSIS']),
        ('PRODUCTS', ['TOP_PRODUCTS', 'RETURNS_ANALYSIS']), ('CUSTOMERS', ['CUSTOMER_ANALYSIS'])
    ) built (source, targets)
),
objects AS (
    SELECT database_name || '.' || schema_name || '.' || object_name AS full_name FROM catalog_objects
    UNION SELECT unnest([source_object, target_object]) FROM own_edges
),
stored AS (
    SELECT 'TRANSACTIONS' AS name, transaction_id AS key, list_count([invoice_no, stock_code, quantity::TEXT,
        invoice_date::TEXT, unit_price::TEXT, total_amount::TEXT, country]) < 7 AS lacks_value
    FROM model_transactions
    UNION ALL
    SELECT dimension, CASE dimension WHEN 'PRODUCTS' THEN stock_code WHEN 'CUSTOMERS' THEN customer_id::TEXT
        WHEN 'COUNTRIES' THEN country END, dimension = 'CUSTOMERS' AND country IS NULL
    FROM model_dimensions
),
checked AS (
    SELECT target_object AS full_name, count(key) AS row_count, count(*) FILTER (fails) AS failed_rows,
        TIMESTAMP '2025-01-01' AS last_quality_check
    FROM (FROM own_edges WHERE source_object LIKE '%STAGING')
    LEFT JOIN (SELECT *, lacks_value OR count(*) OVER (PARTITION BY name, key) > 1 AS fails FROM stored)
        ON target_object = 'LAKE.PROCESSED_DATA.' || name AND key IS NOT NULL
    GROUP BY ALL
),
dependents AS (
    SELECT source_object AS full_name, string_agg(target_object, ',' ORDER BY target_object) AS dependent_objects
    FROM (SELECT source_object, target_object FROM lineage_edges UNION FROM own_edges)
    WHERE source_object <> target_object GROUP BY ALL
)
SELECT full_name, row_count, failed_rows,
    if(row_count = 0, 1, {round_quotient("row_count - failed_rows", "row_count")})::DECIMAL(3,2) AS quality_score,
    last_quality_check, dependent_objects,
    count(*) FILTER (activity_type = 'QUERY' AND activity_timestamp >= '2024-12-02') AS query_count_last_30_days,
    max(activity_timestamp) AS last_accessed
FROM objects LEFT JOIN checked USING (full_name) LEFT JOIN dependents USING (full_name)
LEFT JOIN (FROM user_activity WHERE activity_timestamp < '2025-01-01')
    ON {ascii_upper("full_name")} = {ascii_upper("object_accessed")}
GROUP BY ALL"""

MONTHLY_ACCESS = f"""
SELECT user_name, date_trunc('month', activity_timestamp)::DATE AS month, count(*) AS activities,
    count(DISTINCT session_id) AS sessions, count(DISTINCT {ascii_upper("object_accessed")}) AS objects_accessed,
    count(*) FILTER (NOT success) AS failures,
    {sum_integers("rows_returned", "activity_type = 'DOWNLOAD'")} AS rows_downloaded,
    {sum_integers("query_duration_ms", "activity_type = 'QUERY'")} AS query_ms
FROM user_activity WHERE activity_timestamp IS NOT NULL GROUP BY ALL"""

_PATHS = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT source_object AS head, target_object AS tail FROM lineage_edges WHERE head <> tail
),
paths (head, tail, steps) USING KEY (head, tail) AS (
    SELECT head, tail, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.head, e.tail, p.steps + 1 FROM paths p JOIN edges e ON p.tail = e.head
    WHERE NOT EXISTS (FROM recurring.paths k WHERE k.head = p.head AND k.tail = e.tail)
)"""

DEPENDENCIES = f"""{_PATHS}
SELECT head AS source_object, tail AS target_object, steps AS dependency_level,
    CASE WHEN steps = 1 THEN 'DIRECT' ELSE 'INDIRECT' END AS dependency_type
FROM paths WHERE head <> tail"""

CHANGE_IMPACT = f"""{_PATHS},
queried AS (
    SELECT {ascii_upper("object_accessed")} AS object_key, count(*) FILTER (activity_type = 'QUERY') AS queries
    FROM user_activity
    WHERE activity_type IS DISTINCT FROM 'UPLOAD'
        AND activity_timestamp >= '2024-12-02' AND activity_timestamp < '2025-01-01'
    GROUP BY ALL
)
SELECT catalog_id, full_name, coalesce(max(own.queries), 0) AS own_queries,
    count(*) FILTER (steps = 1) AS direct_dependents, count(tail) AS all_dependents,
    coalesce(max(steps), 0) AS deepest_level, {sum_integers("later.queries")} AS dependent_queries,
    count(own.object_key) + count(later.object_key) = 0 AS is_unused
FROM (SELECT *, database_name || '.' || schema_name || '.' || object_name AS full_name FROM catalog_objects)
LEFT JOIN queried own ON own.object_key = {ascii_upper("full_name")}
LEFT JOIN (FROM paths WHERE head <> tail) ON head = full_name
LEFT JOIN queried later ON later.object_key = {ascii_upper("tail")}
GROUP BY catalog_id, full_name"""

REFRESH_LEVELS = f"""{_PATHS},
objects AS (SELECT DISTINCT unnest([source_object, target_object]) AS full_name FROM lineage_edges),
blocked AS (SELECT tail FROM paths WHERE head IN (SELECT head FROM paths WHERE head = tail)),
walks (full_name, steps) AS (
    SELECT full_name, 0 FROM objects WHERE full_name NOT IN (FROM blocked)
    UNION
    SELECT tail, steps + 1 FROM walks JOIN edges ON full_name = head WHERE tail NOT IN (FROM blocked)
)
SELECT full_name, max(steps) AS wave, max(steps) IS NULL AS is_blocked
FROM objects LEFT JOIN walks USING (full_name) WHERE full_name IS NOT NULL GROUP BY full_name"""
