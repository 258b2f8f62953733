"""Shared storage utilities: file listing and scratch space that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet compression codec for full copies of the invoice lines.
HIGH_COMPRESSION_CODEC = "zstd"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_scratch", default=None
)


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def get_or_record_value(
    spark: SparkSession, folder: str, name: str, value: object
) -> str:
    """Return the value of the ``name`` marker in ``folder``, creating the marker with ``value`` if it is missing."""
    marker_paths = glob_paths(spark, f"{folder}/_{name}.*") or [
        make_folder(spark, f"{folder}/_{name}.{value}")
    ]
    return marker_paths[0].rpartition(f"/_{name}.")[2]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    if not matches:
        return []
    # Fetch the paths from the JVM as a single string, because thousands of individual Py4J calls take seconds.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    return (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a new, empty directory under the checkpoint root. It is deleted when the application exits."""
    path = f"{checkpoint_root(spark)}/{purpose}_{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (scratch_dirs := _scoped_scratch_folders.get()) is not None:
        scratch_dirs.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created inside the block on exit, so long-running jobs do not accumulate them."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_dirs:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once by writing it to shared scratch space, then read it back, optionally in another session.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. Parquet also enables column pruning
    downstream and gives the planner accurate size statistics, so the result is broadcast only if it really is small.
    """
    spark = reader or rows.sparkSession
    path = f"{make_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def observe_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, Callable[[], int]]:
    """Count the rows matching ``condition`` without running an extra job.

    Return the observed DataFrame and a function that gets the count once that DataFrame has been written.
    """
    observation = Observation()
    return (
        rows.observe(observation, F.count_if(F.expr(condition)).alias("rows")),
        lambda: observation.get["rows"],
    )
