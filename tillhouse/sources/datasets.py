"""Readers for the input datasets, stored as Parquet files or directories under a single data directory.

Dataset names and schemas are declared in ``tillhouse.schemas.INPUTS``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.schemas import INPUTS, to_ddl

# By default Spark ignores files a week older than the newest one, which can skip copies that preserve their mtime.
_MAX_FILE_AGE = "36500d"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(INPUTS[name])).parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of dataset ``name``."""
    return (
        build_landing_reader(spark, max_files_per_trigger)
        .schema(to_ddl(INPUTS[name]))
        .parquet(landing_dir)
    )


def build_landing_reader(
    spark: SparkSession, max_files_per_trigger: int
) -> DataStreamReader:
    """Build a stream reader that lists a directory recursively and reads each file once, regardless of age."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_trigger,
        maxFileAge=_MAX_FILE_AGE,
    )
