"""Explicit schemas for the input datasets and data lake tables. Schemas are never inferred from data."""

from pyspark.sql import DataFrame

Columns = dict[str, str]
"""Mapping of column name to SQL type, in table order."""

PRICE = "decimal(10,2)"
LINE_AMOUNT = "decimal(20,2)"
MONEY = "decimal(38,2)"
TIMESTAMP = "timestamp_ntz"

SOURCE: Columns = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": TIMESTAMP,
    "unit_price": PRICE,
    "customer_id": "bigint",
    "country": "string",
}
SOURCE_TEXT: Columns = dict.fromkeys(SOURCE, "string")
# Corrupt record column for text sources: holds any record that could not be parsed into the source columns.
MALFORMED_RECORD = "malformed_record"

# Rows missing any of these columns are rejected and reported under the first missing one.
REQUIRED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "invoice_date",
    "quantity",
    "unit_price",
    "country",
)

# Limits guaranteed to downstream consumers: maximum string lengths and integer digits in a line total.
MAX_TEXT_LENGTHS = {
    "invoice_no": 50,
    "stock_code": 50,
    "description": 500,
    "country": 100,
    "transaction_id": 100,
}
AMOUNT_DIGITS = 10

AUDIT: Columns = {"created_at": TIMESTAMP, "updated_at": TIMESTAMP}
LOAD_METADATA: Columns = {
    "load_timestamp": TIMESTAMP,
    "file_name": "string",
    "row_number_in_file": "bigint",
    "data_source": "string",
}

# Raw layer

STAGING: Columns = {
    **SOURCE,
    **LOAD_METADATA,
    "has_missing_customer_id": "boolean",
    "is_return": "boolean",
    "total_amount": LINE_AMOUNT,
}
LOAD_ERRORS: Columns = {
    "error_id": "bigint",
    "load_timestamp": TIMESTAMP,
    "file_name": "string",
    "row_number_in_file": "bigint",
    "error_type": "string",
    "error_column": "string",
    "error_message": "string",
    "raw_data_json": "string",
    "resolved": "boolean",
}
FILE_PROCESSING_LOG: Columns = {
    "file_id": "bigint",
    "file_name": "string",
    "file_size_bytes": "bigint",
    "processing_start_time": TIMESTAMP,
    "processing_end_time": TIMESTAMP,
    "status": "string",
    "total_rows_processed": "bigint",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
    "error_message": "string",
    "processing_duration_seconds": "bigint",
}

# Processed layer

TRANSACTION_FIELDS: Columns = {
    "transaction_id": "string",
    **SOURCE,
    "total_amount": LINE_AMOUNT,
    "invoice_year": "int",
    "invoice_month": "int",
    "invoice_day_of_week": "int",
    "transaction_type": "string",
    "is_guest_purchase": "boolean",
}
PRODUCT_METRICS: Columns = {
    "stock_code": "string",
    "description": "string",
    "total_quantity_sold": "bigint",
    "total_revenue": MONEY,
    "average_unit_price": PRICE,
    "min_unit_price": PRICE,
    "max_unit_price": PRICE,
    "first_sale_date": TIMESTAMP,
    "last_sale_date": TIMESTAMP,
    "unique_customers": "bigint",
}
CUSTOMER_METRICS: Columns = {
    "customer_id": "bigint",
    "country": "string",
    "first_purchase_date": TIMESTAMP,
    "last_purchase_date": TIMESTAMP,
    "total_orders": "bigint",
    "total_items_purchased": "bigint",
    "total_amount_spent": MONEY,
    "average_order_value": LINE_AMOUNT,
}
CUSTOMER_STATUS: Columns = {
    "customer_segment": "string",
    "days_since_last_purchase": "int",
}
COUNTRY_ATTRIBUTES: Columns = {
    "country": "string",
    "country_code": "string",
    "region": "string",
}
COUNTRY_METRICS: Columns = {
    "country": "string",
    "total_customers": "bigint",
    "total_orders": "bigint",
    "total_revenue": MONEY,
    "first_order_date": TIMESTAMP,
    "last_order_date": TIMESTAMP,
}

TRANSACTIONS: Columns = TRANSACTION_FIELDS | AUDIT | {"source_file": "string"}
PRODUCTS: Columns = PRODUCT_METRICS | {"product_category": "string"} | AUDIT
CUSTOMERS: Columns = CUSTOMER_METRICS | CUSTOMER_STATUS | AUDIT
COUNTRIES: Columns = COUNTRY_ATTRIBUTES | COUNTRY_METRICS | AUDIT

# Analytics layer

SALES_BY_COUNTRY: Columns = {
    "country": "string",
    "total_orders": "bigint",
    "unique_customers": "bigint",
    "total_revenue": MONEY,
    "average_order_value": "double",
    "total_items_sold": "bigint",
    "first_order_date": TIMESTAMP,
    "last_order_date": TIMESTAMP,
    "revenue_percentage": MONEY,
    "avg_transaction_value": LINE_AMOUNT,
    "total_transactions": "bigint",
}
MONTHLY_REVENUE_TREND: Columns = {
    "month": "date",
    "country": "string",
    "orders": "bigint",
    "customers": "bigint",
    "revenue": MONEY,
    "avg_order_value": "double",
    "items_sold": "bigint",
    "prev_month_revenue": MONEY,
    "revenue_growth_pct": MONEY,
}
TOP_PRODUCTS: Columns = {
    "stock_code": "string",
    "description": "string",
    "total_quantity_sold": "bigint",
    "total_revenue": MONEY,
    "average_unit_price": PRICE,
    "unique_customers": "bigint",
    "revenue_rank": "bigint",
    "quantity_rank": "bigint",
    "customer_rank": "bigint",
    "revenue_per_customer": MONEY,
    "items_per_customer": MONEY,
    "first_sale_date": TIMESTAMP,
    "last_sale_date": TIMESTAMP,
    "days_on_sale": "int",
}
CUSTOMER_ANALYSIS: Columns = {
    "customer_id": "bigint",
    "country": "string",
    "customer_segment": "string",
    "total_orders": "bigint",
    "total_items_purchased": "bigint",
    "total_amount_spent": MONEY,
    "average_order_value": LINE_AMOUNT,
    "first_purchase_date": TIMESTAMP,
    "last_purchase_date": TIMESTAMP,
    "days_since_last_purchase": "int",
    "customer_lifetime_days": "int",
    "calculated_aov": MONEY,
    "orders_per_month": MONEY,
    "recency_score": "int",
    "frequency_score": "int",
    "monetary_score": "int",
}
DAILY_SALES_SUMMARY: Columns = {
    "sale_date": "date",
    "day_of_week": "string",
    "total_orders": "bigint",
    "unique_customers": "bigint",
    "total_transactions": "bigint",
    "total_revenue": MONEY,
    "avg_transaction_value": "double",
    "total_items_sold": "bigint",
    "cumulative_revenue": MONEY,
    "prev_day_revenue": MONEY,
    "daily_growth_pct": MONEY,
}
RETURNS_ANALYSIS: Columns = {
    "country": "string",
    "stock_code": "string",
    "description": "string",
    "return_transactions": "bigint",
    "total_returned_quantity": "bigint",
    "total_return_value": MONEY,
    "avg_return_value": "double",
    "customers_with_returns": "bigint",
    "first_return_date": "date",
    "last_return_date": "date",
}
# Stored alongside the returns view so that return rates are computed from the same release.
UNITS_SOLD: Columns = {"sold_quantity": "bigint"}
VIEWS: dict[str, Columns] = {
    "sales_by_country": SALES_BY_COUNTRY,
    "monthly_revenue_trend": MONTHLY_REVENUE_TREND,
    "top_products": TOP_PRODUCTS,
    "customer_analysis": CUSTOMER_ANALYSIS,
    "daily_sales_summary": DAILY_SALES_SUMMARY,
    "returns_analysis": RETURNS_ANALYSIS,
}
VIEW_RELEASES: Columns = {
    "view_name": "string",
    "row_count": "bigint",
    "control_total": MONEY,
    "published_at": TIMESTAMP,
}

# Metadata layer

RUN_METRICS: Columns = {
    "execution_id": "bigint",
    "job_name": "string",
    "execution_type": "string",
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "status": "string",
    "rows_processed": "bigint",
    "rows_inserted": "bigint",
    "error_message": "string",
    "credits_consumed": "decimal(10,4)",
    "execution_context": "string",
}
RUN_LOG: Columns = RUN_METRICS | {
    "job_version": "string",
    "rows_updated": "bigint",
    "rows_rejected": "bigint",
    "duration_seconds": "bigint",
    "error_details": "string",
    "application_id": "string",
    "executed_by": "string",
}
CATALOG_IDENTITY: Columns = {
    "catalog_id": "bigint",
    "database_name": "string",
    "schema_name": "string",
    "object_name": "string",
    "object_type": "string",
    "data_owner": "string",
}
DATA_CATALOG: Columns = {
    **CATALOG_IDENTITY,
    "description": "string",
    "business_purpose": "string",
    "technical_owner": "string",
    "row_count": "bigint",
    "column_count": "int",
    "data_size_bytes": "bigint",
    "quality_score": "decimal(3,2)",
    "last_quality_check": TIMESTAMP,
    "source_systems": "string",
    "dependent_objects": "string",
    "query_count_last_30_days": "bigint",
    "last_accessed": TIMESTAMP,
    **AUDIT,
}
LINEAGE_EDGES: Columns = {
    "lineage_id": "bigint",
    "source_object": "string",
    "target_object": "string",
    "transformation_type": "string",
    "transformation_frequency": "string",
}
DATA_LINEAGE: Columns = (
    LINEAGE_EDGES | {"dependency_level": "int", "dependency_type": "string"} | AUDIT
)
QUALITY_METRICS: Columns = {
    "metric_id": "bigint",
    "table_name": "string",
    "column_name": "string",
    "check_type": "string",
    "check_name": "string",
    "check_description": "string",
    "check_timestamp": TIMESTAMP,
    "total_records": "bigint",
    "failed_records": "bigint",
    "pass_rate": "decimal(5,2)",
    "warning_threshold": "decimal(5,2)",
    "error_threshold": "decimal(5,2)",
    "status": "string",
}
USER_ACTIVITY: Columns = {
    "activity_id": "bigint",
    "user_name": "string",
    "session_id": "string",
    "activity_timestamp": TIMESTAMP,
    "activity_type": "string",
    "object_accessed": "string",
    "query_text": "string",
    "query_duration_ms": "bigint",
    "rows_returned": "bigint",
    "access_method": "string",
    "success": "boolean",
}

# Input datasets, keyed by Parquet file or directory name

INPUTS: dict[str, Columns] = {
    "invoice_lines": {"row_number_in_file": "bigint"} | SOURCE,
    "csv_rows": {"receipt_id": "bigint", "row_number_in_file": "bigint"} | SOURCE_TEXT,
    "upload_files": {
        "file_id": "bigint",
        "file_name": "string",
        "uploaded_at": TIMESTAMP,
        "content": "string",
    },
    "staged_lines": SOURCE | LOAD_METADATA,
    "prior_products": PRODUCT_METRICS
    | {"total_revenue": "decimal(15,2)", "product_category": "string"},
    "prior_customers": CUSTOMER_METRICS
    | {"total_amount_spent": "decimal(15,2)", "average_order_value": PRICE},
    "prior_countries": COUNTRY_ATTRIBUTES
    | COUNTRY_METRICS
    | {"total_revenue": "decimal(15,2)"},
    "run_log": RUN_METRICS,
    "run_endings": {
        "ending_id": "bigint",
        "job_name": "string",
        "execution_type": "string",
        "ended_at": TIMESTAMP,
        "status": "string",
        "rows_inserted": "bigint",
        "error_message": "string",
    },
    "catalog_objects": CATALOG_IDENTITY,
    "lineage_edges": LINEAGE_EDGES,
    "user_activity": USER_ACTIVITY,
    "model_staging": {"row_number_in_file": "bigint"} | SOURCE,
    "model_transactions": TRANSACTION_FIELDS | {"total_amount": "decimal(18,2)"},
    "model_dimensions": {
        "dimension": "string",
        **PRODUCT_METRICS,
        **CUSTOMER_METRICS,
        **CUSTOMER_STATUS,
        **COUNTRY_METRICS,
        **dict.fromkeys(
            ("total_revenue", "total_amount_spent", "average_order_value"),
            "decimal(18,2)",
        ),
    },
}


def to_ddl(columns: Columns) -> str:
    """Return the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast the declared columns in schema order, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in columns
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )
