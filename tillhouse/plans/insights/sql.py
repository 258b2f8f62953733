"""Plain SQL equivalents of the insight reports."""

from tillhouse.plans.sql import (
    MODEL_CTES,
    ascii_upper,
    sum_money,
    classify_spend,
    sum_integers,
)

_MONTH = "date_trunc('month', invoice_date)::DATE"

INVOICE_TOTALS = f"""{MODEL_CTES}
SELECT invoice_no, min(invoice_date) AS invoice_date, max(customer_id) AS customer_id, max(country) AS country,
    CASE WHEN bool_and(quantity > 0) THEN 'SALE' WHEN bool_and(quantity < 0) THEN 'RETURN' ELSE 'MIXED' END
        AS invoice_type,
    count(*) AS line_count, count(DISTINCT stock_code) AS distinct_products, {sum_integers("quantity")} AS net_quantity,
    {sum_money("amount")} AS net_amount
FROM valid GROUP BY invoice_no"""

SALES_BY_HOUR = f"""{MODEL_CTES}
SELECT dayofweek(invoice_date)::INT AS invoice_day_of_week, hour(invoice_date)::INT AS invoice_hour,
    customer_id IS NULL AS is_guest_purchase, count(*) AS transactions, count(DISTINCT invoice_no) AS orders,
    {sum_money("amount")} AS revenue, sum(amount)::DOUBLE / count(DISTINCT invoice_no) AS revenue_per_order
FROM sales GROUP BY ALL"""

FREQUENT_PRODUCT_PAIRS = f"""{MODEL_CTES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM (SELECT DISTINCT invoice_no, stock_code FROM sales)
)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS baskets_both, a.baskets AS baskets_a,
    b.baskets AS baskets_b, count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM sales) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets HAVING count(*) >= 5"""

MATCHED_RETURNS = f"""{MODEL_CTES}
SELECT r.row_number_in_file AS return_row, r.customer_id, r.stock_code, s.row_number_in_file AS sale_row,
    s.invoice_no AS sale_invoice_no, (r.invoice_date::DATE - s.invoice_date::DATE)::INT AS days_to_return,
    -r.quantity::BIGINT > s.quantity AS exceeds_sale
FROM valid r LEFT JOIN sales s
    ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND s.invoice_date <= r.invoice_date
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY return_row ORDER BY s.invoice_date DESC, sale_row DESC) = 1"""

COHORT_RETENTION = f"""{MODEL_CTES},
cohorts AS (
    SELECT customer_id, date_trunc('month', first_purchase_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
)
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention_rate,
    {sum_money("amount")} AS revenue
FROM customer_sales JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size"""

SEGMENT_MIGRATION = f"""{MODEL_CTES},
spends AS (SELECT customer_id, {_MONTH} AS month, sum(amount) AS spend FROM customer_sales GROUP BY ALL),
running AS (
    SELECT *, sum(spend) OVER past AS so_far, count(*) OVER past AS nth
    FROM spends WINDOW past AS (PARTITION BY customer_id ORDER BY month)
)
SELECT month, CASE WHEN nth = 1 THEN 'NONE' ELSE {classify_spend("so_far - spend")} END AS from_segment,
    {classify_spend("so_far")} AS to_segment, count(*) AS customers, {sum_money("spend")} AS month_revenue
FROM running GROUP BY ALL"""

ROLLING_ACTIVITY = f"""{MODEL_CTES},
visits AS (SELECT customer_id, invoice_date::DATE AS visit, sum(amount) AS spend FROM customer_sales GROUP BY ALL)
SELECT sale_date, count(*) FILTER (visit = sale_date) AS daily_customers,
    count(*) FILTER (first_purchase_date::DATE = sale_date) AS new_customers,
    count(DISTINCT customer_id) AS active_customers_30d, {sum_money("spend")} AS revenue_30d
FROM visits JOIN customers USING (customer_id)
JOIN (SELECT DISTINCT visit AS sale_date FROM visits) ON visit BETWEEN sale_date - 29 AND sale_date
GROUP BY sale_date"""

ABC_CLASSES = f"""{MODEL_CTES}
SELECT stock_code, row_number() OVER ranking AS position, total_revenue,
    sum(total_revenue) OVER ranking AS cumulative_revenue,
    cumulative_revenue::DOUBLE / sum(total_revenue) OVER () AS cumulative_share,
    CASE WHEN 100 * (cumulative_revenue - total_revenue) < 80 * sum(total_revenue) OVER () THEN 'A'
        WHEN 100 * (cumulative_revenue - total_revenue) < 95 * sum(total_revenue) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM products WHERE total_revenue > 0 WINDOW ranking AS (ORDER BY total_revenue DESC, stock_code)"""

CODE_FAMILIES = f"""{MODEL_CTES},
named AS (
    SELECT stock_code, nullif({ascii_upper("trim(description, ' ')")}, '') AS title, sum(amount) AS revenue
    FROM sales WHERE unit_price > 0 GROUP BY ALL
),
relatives (stock_code, kin) AS (
    SELECT stock_code, stock_code FROM named
    UNION
    SELECT r.stock_code, b.stock_code FROM relatives r JOIN named a ON r.kin = a.stock_code JOIN named b USING (title)
)
SELECT r.stock_code, min(kin) AS family_code, count(DISTINCT kin) AS family_size, {sum_money("revenue")} AS family_revenue
FROM relatives r JOIN named ON kin = named.stock_code GROUP BY r.stock_code"""

TOP_PRODUCTS_BY_COUNTRY_MONTH = f"""{MODEL_CTES},
markets AS (
    SELECT country, {_MONTH} AS month, stock_code, {sum_money("amount")} AS revenue, {sum_integers("quantity")} AS items_sold
    FROM sales GROUP BY ALL
)
SELECT country, month, stock_code, (rank() OVER (market ORDER BY revenue DESC))::INT AS revenue_rank, revenue,
    items_sold, revenue::DOUBLE / nullif(sum(revenue) OVER market, 0) AS revenue_share
FROM markets WINDOW market AS (PARTITION BY country, month) QUALIFY revenue_rank <= 5 AND revenue > 0"""

REGION_ROLLUP = f"""{MODEL_CTES},
placed AS (
    SELECT sales.*, coalesce(prior_countries.region, 'UNASSIGNED') AS region
    FROM sales LEFT JOIN prior_countries USING (country)
)
SELECT CASE grouping(region, country) WHEN 0 THEN 'COUNTRY' WHEN 1 THEN 'REGION' ELSE 'TOTAL' END AS rollup_level,
    region, country, {sum_money("amount")} AS total_revenue, count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers
FROM placed GROUP BY ROLLUP (region, country)"""
