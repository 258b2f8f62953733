"""JSON record exports for client applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType


def to_client_records(df: DataFrame) -> DataFrame:
    """Format rows for clients: lowercase column names, cast fractional types to double and replace NaN with null."""
    renamed_df = df.toDF(*(name.lower() for name in df.columns))
    fractional_cols = (
        field.name
        for field in renamed_df.schema
        if isinstance(field.dataType, FractionalType)
    )
    return renamed_df.withColumns(
        {
            name: F.nanvl(F.col(name).cast("double"), F.lit(None))
            for name in fractional_cols
        }
    )


def export_records(df: DataFrame, output_dir: str) -> DataFrame:
    """Write JSON Lines with explicit nulls to a new directory, then read the records back and return them."""
    records_df = to_client_records(df)
    records_df.write.json(output_dir, ignoreNullFields=False)
    return df.sparkSession.read.schema(records_df.schema).json(
        output_dir, mode="FAILFAST"
    )
