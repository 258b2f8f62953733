"""Bulk loading of entire datasets into named tables."""

import re

from pyspark.sql import DataFrame

from tillhouse.sources.table import APPEND, REPLACE, Table


def bulk_load(
    df: DataFrame, base_dir: str, table_name: str, mode: str = APPEND
) -> Table:
    """Append ``df`` to the table ``table_name`` under ``base_dir``, or replace the table's contents.

    A missing table is created with the schema of ``df``. Appends must match the existing column names and types.
    """
    if mode not in (APPEND, REPLACE):
        raise ValueError(f"mode must be {APPEND!r} or {REPLACE!r}, not {mode!r}")
    if not re.fullmatch(r"[A-Za-z]\w*", table_name):
        raise ValueError(f"not a table name: {table_name!r}")
    table = Table(df.sparkSession, f"{base_dir}/{table_name}", dict(df.dtypes))
    if mode == REPLACE:
        table.replace(df)
        return table

    if current_versions := table.current():
        existing_columns = dict(
            table.spark.read.parquet(current_versions[-1].path).dtypes
        )
        if existing_columns != table.columns:
            raise ValueError(
                f"table {table_name} has the columns {existing_columns}, not {table.columns}"
            )
    table.append(df)
    return table
