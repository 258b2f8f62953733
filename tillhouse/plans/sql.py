"""SQL fragments shared by the packages' ``sql`` modules.

Those modules define a DuckDB reference query for each job, written for clarity rather than scale, over views named
after the input datasets. The tests compare the Spark job outputs against these queries.
"""

SOURCE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
BATCH = "ceil(row_number_in_file / 200)::BIGINT"
IS_VALID = """(invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    AND unit_price IS NOT NULL AND country IS NOT NULL AND coalesce(quantity, 0) <> 0)"""
AMOUNT = "(quantity * unit_price::DECIMAL(20,2))::DECIMAL(20,2)"


def round_quotient(numerator: str, denominator: str, precision: int = 38) -> str:
    """Return SQL for a quotient rounded half away from zero to two decimal places, using integer arithmetic."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(34,2) * 100)::HUGEINT"
        for operand in (numerator, denominator)
    )
    hundredths = f"sign({dividend}) * sign({divisor}) * ((200 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0))"
    return f"(({hundredths})::DECIMAL(36,0) * 0.01)::DECIMAL({precision},2)"


def sum_money(amount: str, condition: str = "true") -> str:
    """Return SQL that sums ``amount`` over rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(38,2)"


def sum_integers(expr: str, condition: str = "true") -> str:
    """Return SQL that sums an integer expression over rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)::BIGINT"


def classify_spend(spend: str) -> str:
    """Return a CASE expression that maps ``spend`` to a customer value segment."""
    return f"""CASE WHEN {spend} >= 10000 THEN 'VIP' WHEN {spend} >= 5000 THEN 'HIGH_VALUE'
        WHEN {spend} >= 1000 THEN 'MEDIUM_VALUE' WHEN {spend} > 0 THEN 'LOW_VALUE' ELSE 'NEW' END"""


def ascii_upper(text: str) -> str:
    """Return SQL that uppercases only the ASCII letters in ``text``."""
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


MODEL_CTES = f"""
WITH RECURSIVE
valid AS (SELECT *, {AMOUNT} AS amount, {BATCH} AS batch_number FROM invoice_lines WHERE {IS_VALID}),
sales AS (FROM valid WHERE quantity > 0),
customer_sales AS (FROM sales WHERE customer_id IS NOT NULL),
products AS (
    SELECT stock_code, max(description) AS description,
        {sum_integers("quantity", "quantity > 0")} AS total_quantity_sold,
        {sum_money("amount", "quantity > 0")} AS total_revenue,
        {round_quotient("sum(unit_price) FILTER (quantity > 0)", "count(*) FILTER (quantity > 0)", 10)} AS average_unit_price,
        min(unit_price) FILTER (quantity > 0) AS min_unit_price,
        max(unit_price) FILTER (quantity > 0) AS max_unit_price,
        min(invoice_date) FILTER (quantity > 0) AS first_sale_date,
        max(invoice_date) FILTER (quantity > 0) AS last_sale_date,
        count(DISTINCT customer_id) FILTER (quantity > 0) AS unique_customers
    FROM valid GROUP BY stock_code
),
customers AS (
    SELECT customer_id, max(country) AS country,
        min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
        count(DISTINCT invoice_no) AS total_orders, {sum_integers("quantity")} AS total_items_purchased,
        {sum_money("amount")} AS total_amount_spent, {round_quotient("sum(amount)", "count(*)", 20)} AS average_order_value,
        {classify_spend("sum(amount)")} AS customer_segment,
        (DATE '2025-01-01' - max(invoice_date)::DATE)::INT AS days_since_last_purchase
    FROM customer_sales GROUP BY customer_id
),
countries AS (
    SELECT country, count(DISTINCT customer_id) AS total_customers, count(DISTINCT invoice_no) AS total_orders,
        {sum_money("amount", "quantity > 0")} AS total_revenue,
        min(invoice_date) AS first_order_date, max(invoice_date) AS last_order_date
    FROM valid GROUP BY country
)"""
