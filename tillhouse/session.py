"""SparkSession setup and concurrent submission of independent Spark jobs."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Cap listing parallelism, or Spark launches one task per small uploaded file just to get its size.
FILE_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}

# Tuning only: results do not depend on these settings, on ANSI mode or on the session's time zone.
TUNING_CONF = FILE_LISTING_CONF | {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Lets a restarted streaming query reuse the codegen cache from the previous run.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Number of rows that one task can sort or aggregate without spilling.
ROWS_PER_TASK = 500_000

# For scans whose tasks buffer rows in memory, where the data expands to about 20x its compressed size.
SMALL_SCAN_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "12m"}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_EXCLUDED_RULES_KEY = "spark.sql.optimizer.excludedRules"
_LOCAL_RELATION_RULE = "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"

# Maps (session, config key) to the original value, followed by the value of each active override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=TUNING_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config. A streaming query started inside the block keeps its own copy.

    Blocks in different threads may exit in any order: the most recent active override takes precedence.
    """
    block = object()
    try:
        with _overrides_lock:
            for key, value in settings.items():
                previous_value = spark.conf.get(key)
                spark.conf.set(key, value)
                _overrides.setdefault((spark, key), {None: previous_value})[
                    block
                ] = value
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                if block in _overrides.get((spark, key), ()):
                    _end_override(spark, key, block)


def _end_override(spark: SparkSession, key: str, block: object) -> None:
    del _overrides[spark, key][block]
    *earlier_values, value = _overrides[spark, key].values()
    if not earlier_values:
        del _overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def scale_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to fit the row count. AQE still coalesces small partitions."""
    num_partitions = math.ceil(rows / ROWS_PER_TASK)
    return overridden(
        spark,
        (
            {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
            if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            else {}
        ),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that short stages can use otherwise idle executors.

    All steps finish before the first failure is raised, so none is still writing when the caller handles it.
    """
    # ConvertToLocalRelation evaluates local DataFrames in the optimizer, where steps sharing one race in ``to_json``.
    rules = [
        *(spark.conf.get(_EXCLUDED_RULES_KEY) or "").split(","),
        _LOCAL_RELATION_RULE,
    ]
    excluded_rules = ",".join(filter(None, dict.fromkeys(rules)))
    with overridden(spark, {_EXCLUDED_RULES_KEY: excluded_rules}), ThreadPoolExecutor(
        max_workers=max(len(steps), 1)
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
