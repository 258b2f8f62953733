"""Plain SQL equivalents of the migration jobs."""

from tillhouse.plans.sql import (
    MODEL_CTES,
    sum_money,
    round_quotient,
    classify_spend,
    sum_integers,
)


def _build_sum_sql(column: str) -> str:
    return f"coalesce(o.{column}, 0) + coalesce(n.{column}, 0) AS {column}"


def _build_combine_sql(function: str, column: str) -> str:
    return f"{function}(o.{column}, n.{column}) AS {column}"


def _build_legacy_mean_sql(column: str, digits: int) -> str:
    return f"coalesce({round_quotient(f'o.{column} * m.lines + m.summed', '2 * m.lines', digits)}, n.{column}, o.{column}) AS {column}"


MERGED_PRODUCTS = f"""{MODEL_CTES},
means AS (SELECT stock_code, sum(unit_price) AS summed, count(*) AS lines FROM sales GROUP BY ALL)
SELECT stock_code, coalesce(n.description, o.description) AS description, {_build_sum_sql("total_quantity_sold")},
    {_build_sum_sql("total_revenue")}, {_build_legacy_mean_sql("average_unit_price", 10)}, {_build_combine_sql("least", "min_unit_price")},
    {_build_combine_sql("greatest", "max_unit_price")}, {_build_combine_sql("least", "first_sale_date")},
    {_build_combine_sql("greatest", "last_sale_date")}, {_build_sum_sql("unique_customers")}, product_category
FROM prior_products o FULL JOIN products n USING (stock_code) LEFT JOIN means m USING (stock_code)"""

MERGED_CUSTOMERS = f"""{MODEL_CTES},
means AS (SELECT customer_id, sum(amount) AS summed, count(*) AS lines FROM customer_sales GROUP BY ALL),
merged AS (
    SELECT customer_id, coalesce(n.country, o.country) AS country, {_build_combine_sql("least", "first_purchase_date")},
        {_build_combine_sql("greatest", "last_purchase_date")}, {_build_sum_sql("total_orders")}, {_build_sum_sql("total_items_purchased")},
        {_build_sum_sql("total_amount_spent")}, {_build_legacy_mean_sql("average_order_value", 20)}
    FROM prior_customers o FULL JOIN customers n USING (customer_id) LEFT JOIN means m USING (customer_id)
)
SELECT *, {classify_spend("total_amount_spent")} AS customer_segment,
    (DATE '2025-01-01' - last_purchase_date::DATE)::INT AS days_since_last_purchase
FROM merged"""

MERGED_COUNTRIES = f"""{MODEL_CTES}
SELECT country, country_code, region, {_build_sum_sql("total_customers")}, {_build_sum_sql("total_orders")}, {_build_sum_sql("total_revenue")},
    {_build_combine_sql("least", "first_order_date")}, {_build_combine_sql("greatest", "last_order_date")}
FROM prior_countries o FULL JOIN countries n USING (country)"""

PRODUCT_OVERCOUNT = f"""{MODEL_CTES}
SELECT stock_code, {sum_integers("quantity", "quantity > 0")} AS true_quantity,
    {sum_money("amount", "quantity > 0")} AS true_revenue,
    {sum_integers("quantity * merges", "quantity > 0")} AS legacy_quantity,
    {sum_money("amount * merges", "quantity > 0")} AS legacy_revenue
FROM (SELECT *, dense_rank() OVER (ORDER BY batch_number DESC) AS merges FROM valid) GROUP BY stock_code"""
