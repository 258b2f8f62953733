"""Helpers for combining and creating DataFrames."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import Columns, to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them concurrently and without a join."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def create_literal_df(
    spark: SparkSession, records: list[dict], columns: Columns
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as log entries. Missing fields are null.

    Unlike ``createDataFrame``, this avoids starting a Python worker, which would take longer than writing the rows.
    """
    records_json = json.dumps(records, default=lambda value: value.isoformat())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), f"array<struct<{to_ddl(columns)}>>"))
    )
