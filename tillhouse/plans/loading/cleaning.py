"""Parse raw rows into typed columns and separate valid lines from rejected ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_valid, line_amount
from tillhouse.functions.text import try_parse_as
from tillhouse.schemas import REQUIRED_COLUMNS, SOURCE
from tillhouse.sources.datasets import read_dataset

RAW_FIELDS_COL = "arrived"
"""Name of the struct column that preserves the raw values of a row's eight source fields."""


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines with ``total_amount`` added. Every report accepts these in place of the fact table."""
    return lines_df.filter(is_valid()).withColumn("total_amount", line_amount())


def read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid invoice lines from ``data_dir`` and add their amounts."""
    return filter_valid_lines(read_dataset(spark, data_dir, "invoice_lines"))


def add_raw_fields(df: DataFrame) -> DataFrame:
    """Copy the source fields into the ``arrived`` struct column."""
    return df.withColumn(RAW_FIELDS_COL, F.struct(*SOURCE))


def parse_fields(raw_df: DataFrame, whole_seconds: bool = True) -> DataFrame:
    """Parse the eight string fields into the model's types, preserving the raw values in ``arrived``.

    Unparseable values become null. Tills and outlets write timestamps in whole seconds; only an export of the main
    source can have sub-second precision.
    """
    parsed_cols = {
        name: try_parse_as(F.col(name), dtype, whole_seconds)
        for name, dtype in SOURCE.items()
    }
    return add_raw_fields(raw_df).withColumns(parsed_cols)


def is_unparseable(col_name: str) -> Column:
    """Check whether a field has a non-empty raw value but is null after parsing."""
    return F.expr(
        f"{col_name} IS NULL AND coalesce({RAW_FIELDS_COL}.{col_name}, '') <> ''"
    )


def count_unparseable_fields() -> Column:
    """Count the fields that failed to parse in each row."""
    return sum(
        is_unparseable(name).cast("int")
        for name, dtype in SOURCE.items()
        if dtype != "string"
    )


def add_raw_data_json(df: DataFrame) -> DataFrame:
    """Replace ``arrived`` with ``raw_data_json``, which is populated only for rejected rows to save storage."""
    raw_data = F.when(
        ~is_valid(), F.to_json(RAW_FIELDS_COL, {"ignoreNullFields": "false"})
    )
    return df.withColumn("raw_data_json", raw_data).drop(RAW_FIELDS_COL)


def add_error_columns(df: DataFrame) -> DataFrame:
    """Add ``error_column``, ``error_type`` and ``error_message`` to the output of ``add_raw_data_json``.

    The first null required column is reported: as ``UNREADABLE`` if its raw value was non-empty, otherwise as
    ``MISSING``. A row with all required values can still fail with ``ZERO_QUANTITY``. All three columns are null for
    valid lines.
    """
    null_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in REQUIRED_COLUMNS
    )
    error_type = F.expr(
        """CASE WHEN get_json_object(raw_data_json, '$.' || _lacking) <> '' THEN 'UNREADABLE'
                WHEN _lacking IS NOT NULL THEN 'MISSING'
                WHEN quantity = 0 THEN 'ZERO_QUANTITY' END"""
    )
    error_column = F.expr("coalesce(_lacking, IF(quantity = 0, 'quantity', NULL))")
    return (
        df.withColumn("_lacking", F.expr(f"CASE {null_cases} END"))
        .withColumns({"error_column": error_column, "error_type": error_type})
        .withColumn(
            "error_message",
            F.expr(
                "error_column || ' is ' || nvl2(_lacking, lower(error_type), 'zero')"
            ),
        )
        .drop("_lacking")
    )


def override_error(
    df: DataFrame, condition: Column, error_type: str, message: str
) -> DataFrame:
    """Override the field-level error with a record- or file-level error where ``condition`` is true."""
    errors = {"error_type": error_type, "error_column": None, "error_message": message}
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in errors.items()
        }
    )


def flag_malformed_rows(df: DataFrame) -> DataFrame:
    """Set a ``MALFORMED`` error on rows where ``is_malformed`` is true."""
    message = "the record has a stray quote, or not as many fields as the header"
    return override_error(df, F.col("is_malformed"), "MALFORMED", message)
