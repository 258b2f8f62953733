"""Plain SQL equivalents of the analytics views and dashboard queries."""

from tillhouse.plans.sql import MODEL_CTES, sum_money, round_quotient, sum_integers

_PRODUCT_FIELDS = "stock_code, description, total_quantity_sold, total_revenue, average_unit_price, unique_customers"
_CUSTOMER_FIELDS = "customer_id, country, total_orders, total_amount_spent, customer_segment, days_since_last_purchase"
_BY_SPEND = "ORDER BY total_amount_spent DESC, customer_id"
_SALES_METRICS = f"""{sum_money("amount")} AS total_sales, count(DISTINCT invoice_no) AS total_orders,
    coalesce(avg(amount), 0) AS average_order_value, count(DISTINCT customer_id) AS total_customers"""

SALES_BY_COUNTRY = f"""{MODEL_CTES}
SELECT country, count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    {sum_money("amount")} AS total_revenue, avg(amount) AS average_order_value, {sum_integers("quantity")} AS total_items_sold,
    min(invoice_date) AS first_order_date, max(invoice_date) AS last_order_date,
    {round_quotient("100 * sum(amount)", "sum(sum(amount)) OVER ()")} AS revenue_percentage,
    {round_quotient("sum(amount)", "count(*)", 20)} AS avg_transaction_value, count(*) AS total_transactions
FROM sales GROUP BY country"""

MONTHLY_REVENUE_TREND = f"""{MODEL_CTES},
months AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month, country, count(DISTINCT invoice_no) AS orders,
        count(DISTINCT customer_id) AS customers, {sum_money("amount")} AS revenue, avg(amount) AS avg_order_value,
        {sum_integers("quantity")} AS items_sold
    FROM sales GROUP BY ALL
)
SELECT *, lag(revenue) OVER (PARTITION BY country ORDER BY month) AS prev_month_revenue,
    {round_quotient("100 * (revenue - prev_month_revenue)", "prev_month_revenue")} AS revenue_growth_pct
FROM months"""

DAILY_SALES_SUMMARY = f"""{MODEL_CTES},
trading_days AS (
    SELECT invoice_date::DATE AS sale_date, strftime(invoice_date, '%a') AS day_of_week,
        count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
        count(*) AS total_transactions, {sum_money("amount")} AS total_revenue, avg(amount) AS avg_transaction_value,
        {sum_integers("quantity")} AS total_items_sold
    FROM sales GROUP BY ALL
)
SELECT *, sum(total_revenue) OVER (ORDER BY sale_date) AS cumulative_revenue,
    lag(total_revenue) OVER (ORDER BY sale_date) AS prev_day_revenue,
    {round_quotient("100 * (total_revenue - prev_day_revenue)", "prev_day_revenue")} AS daily_growth_pct
FROM trading_days"""

RANKED_PRODUCTS = f"""{MODEL_CTES}
SELECT {_PRODUCT_FIELDS}, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
    rank() OVER (ORDER BY total_quantity_sold DESC) AS quantity_rank,
    rank() OVER (ORDER BY unique_customers DESC) AS customer_rank,
    {round_quotient("total_revenue", "unique_customers")} AS revenue_per_customer,
    {round_quotient("total_quantity_sold", "unique_customers")} AS items_per_customer,
    first_sale_date, last_sale_date, (last_sale_date::DATE - first_sale_date::DATE)::INT AS days_on_sale
FROM products WHERE total_revenue > 0"""

SCORED_CUSTOMERS = f"""{MODEL_CTES}
SELECT customer_id, country, customer_segment, total_orders, total_items_purchased, total_amount_spent,
    average_order_value, first_purchase_date, last_purchase_date, days_since_last_purchase,
    (last_purchase_date::DATE - first_purchase_date::DATE)::INT AS customer_lifetime_days,
    {round_quotient("total_amount_spent", "total_orders")} AS calculated_aov,
    {round_quotient("30 * total_orders", "customer_lifetime_days")} AS orders_per_month,
    (ntile(5) OVER (ORDER BY days_since_last_purchase, customer_id))::INT AS recency_score,
    (ntile(5) OVER (ORDER BY total_orders, customer_id))::INT AS frequency_score,
    (ntile(5) OVER (ORDER BY total_amount_spent, customer_id))::INT AS monetary_score
FROM customers"""

RETURNS_BY_PRODUCT = f"""{MODEL_CTES}
SELECT country, stock_code, products.description, count(*) AS return_transactions,
    -{sum_integers("quantity")} AS total_returned_quantity, {sum_money("abs(amount)")} AS total_return_value,
    avg(abs(amount)) AS avg_return_value, count(DISTINCT customer_id) AS customers_with_returns,
    min(invoice_date)::DATE AS first_return_date, max(invoice_date)::DATE AS last_return_date
FROM valid JOIN products USING (stock_code) WHERE quantity < 0 GROUP BY ALL"""

RETURN_RATES = f"""{MODEL_CTES}
SELECT country, stock_code, -{sum_integers("quantity", "quantity < 0")} AS total_returned_quantity,
    {sum_money("abs(amount)", "quantity < 0")} AS total_return_value,
    {sum_integers("quantity", "quantity > 0")} AS sold_quantity,
    total_returned_quantity / nullif(sold_quantity, 0) AS return_rate
FROM valid GROUP BY country, stock_code HAVING min(quantity) < 0"""

RETURNS_BY_RATE = f"""
SELECT r.*, sold_quantity, return_rate FROM ({RETURNS_BY_PRODUCT}) r JOIN ({RETURN_RATES}) USING (country, stock_code)
ORDER BY return_rate DESC NULLS LAST, country, stock_code"""

CONTROL_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count, {sum_money(column)} AS control_total FROM ({view})"
    for name, column, view in (
        ("SALES_BY_COUNTRY", "total_revenue", SALES_BY_COUNTRY),
        ("MONTHLY_REVENUE_TREND", "revenue", MONTHLY_REVENUE_TREND),
        ("TOP_PRODUCTS", "total_revenue", RANKED_PRODUCTS),
        ("CUSTOMER_ANALYSIS", "total_amount_spent", SCORED_CUSTOMERS),
        ("DAILY_SALES_SUMMARY", "total_revenue", DAILY_SALES_SUMMARY),
        ("RETURNS_ANALYSIS", "total_return_value", RETURNS_BY_PRODUCT),
    )
)

OVERVIEW = f"""{MODEL_CTES}
SELECT count(*) AS transactions, count(DISTINCT stock_code) AS products,
    count(DISTINCT customer_id) FILTER (quantity > 0) AS customers, count(DISTINCT country) AS countries,
    {_SALES_METRICS}, 'All time' AS date_range
FROM valid"""

SALES_METRICS = f"""{MODEL_CTES}
SELECT 'All time' AS date_range, {_SALES_METRICS} FROM valid
UNION ALL SELECT '2024-04-01 to 2024-06-30', {_SALES_METRICS}
FROM valid WHERE invoice_date BETWEEN TIMESTAMP '2024-04-01' AND TIMESTAMP '2024-06-30'"""

SEGMENT_BREAKDOWN = f"""{MODEL_CTES}
SELECT customer_segment, count(*) AS customer_count, avg(total_amount_spent) AS avg_spent,
    {sum_money("total_amount_spent")} AS total_spent
FROM customers GROUP BY customer_segment"""

TOP_PRODUCTS = MODEL_CTES + " UNION ALL ".join(
    f"""SELECT '{measure}' AS sort_by, (row_number() OVER (ORDER BY {measure} DESC, stock_code))::INT AS position,
        {_PRODUCT_FIELDS} FROM products QUALIFY position <= 10"""
    for measure in ("total_revenue", "total_quantity_sold", "unique_customers")
)

RANKED_TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY total_revenue DESC, stock_code))::INT AS position, {_PRODUCT_FIELDS},
    revenue_rank, quantity_rank, customer_rank
FROM ({RANKED_PRODUCTS}) QUALIFY position <= 5"""

TOP_CUSTOMERS = f"""{MODEL_CTES}
SELECT segment_filter, (row_number() OVER (PARTITION BY segment_filter {_BY_SPEND}))::INT AS position,
    {_CUSTOMER_FIELDS}
FROM (SELECT *, unnest(['All', customer_segment]) AS segment_filter FROM customers) QUALIFY position <= 10"""

TOP_CUSTOMER_SCORES = f"""
SELECT (row_number() OVER ({_BY_SPEND}))::INT AS position, {_CUSTOMER_FIELDS},
    recency_score, frequency_score, monetary_score
FROM ({SCORED_CUSTOMERS}) QUALIFY position <= 20"""

TOP_COUNTRIES = f"""{MODEL_CTES}
SELECT (row_number() OVER (ORDER BY total_revenue DESC, country))::INT AS position, country, total_customers,
    total_orders, total_revenue
FROM countries QUALIFY position <= 10"""

COUNTRY_KPIS = f"""{MODEL_CTES}
SELECT least(count(*), 20)::INT AS countries_shown, first(country ORDER BY total_revenue DESC, country) AS top_country,
    max(total_revenue) AS top_country_revenue
FROM countries"""

RECENT_DAILY_SALES = f"{DAILY_SALES_SUMMARY} ORDER BY sale_date DESC LIMIT 30"

PRODUCT_RECORDS = f"""{MODEL_CTES}
SELECT stock_code, description, total_quantity_sold, total_revenue::DOUBLE AS total_revenue,
    average_unit_price::DOUBLE AS average_unit_price, unique_customers
FROM products"""
