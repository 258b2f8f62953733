"""Incremental updates of the dimensional model (fact table and dimensions) from staging.

Each append to staging is an *increment*, identified by its version number. The fact table and each dimension label
their writes with that number and resume from the last one applied, so a run interrupted between any two steps is
completed by the next run.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_dimension_eligible, is_fact_eligible
from tillhouse.operators.dedup import first_per_key
from tillhouse.plans.loading import fact
from tillhouse.plans.loading.dimensions import CUSTOMERS, DIMENSIONS
from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.staging import IMPORTED, LINE_KEY
from tillhouse.schemas import CUSTOMER_STATUS
from tillhouse.session import run_concurrently, scale_shuffle_partitions
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.storage import HIGH_COMPRESSION_CODEC, materialize
from tillhouse.sources.table import APPEND, Version

# Primary key column of each table in the model.
MODEL_KEYS = {"transactions": "transaction_id"} | {
    dimension.name: dimension.key for dimension in DIMENSIONS
}


class Model(NamedTuple):
    """A consistent snapshot of the tables that the analytics views are computed from."""

    transactions: DataFrame
    products: DataFrame
    customers: DataFrame


def update_model(lake: Lake) -> int:
    """Bring the fact table and the dimensions up to date with staging; return how many dimension rows were updated.

    Pending increments are applied together, so that each bucket is rewritten only once. Any that an earlier run
    partially applied are completed first, in their original grouping.
    """
    watermarks = [
        table.last_increment()
        for table in (lake.transactions, *lake.dimensions, *lake.ledgers())
    ]
    last_completed = min(watermarks)
    last_started = max(watermarks)
    pending = [
        version
        for version in lake.staging.history()
        if version.mode == APPEND and version.number > last_completed
    ]
    unfinished = [version for version in pending if version.number <= last_started]
    return sum(
        _apply_increments(lake, increments)
        for increments in (unfinished, pending[len(unfinished) :])
        if increments
    )


def _apply_increments(lake: Lake, increments: list[Version]) -> int:
    """Write the fact table and the three dimensions concurrently, labelled with the last increment's number."""
    increment_number = increments[-1].number
    lines = _read_distinct_lines(lake, increments)
    now = lake.clock()
    if not (row_count := lines.count()):
        return 0

    def append_to_fact() -> None:
        if increment_number > lake.transactions.last_increment():
            fact.append_new_transactions(
                lake.transactions, lines, now, str(increment_number)
            )

    merge_tasks = (
        partial(dimension.merge, increment_number, lines, now)
        for dimension in lake.dimensions
    )
    with scale_shuffle_partitions(lake.spark, row_count):
        _, *updated_counts = run_concurrently(lake.spark, append_to_fact, *merge_tasks)
    return sum(updated_counts)


def _read_distinct_lines(lake: Lake, increments: list[Version]) -> DataFrame:
    """Read the increments' lines, one per key. Only imported rows need deduplication; the rest are already unique."""
    first, *rest = increments
    if first.label != IMPORTED:
        return lake.staging.read(increments)
    return _deduplicate_staged(lake.staging.read([first])).unionByName(
        lake.staging.read(rest)
    )


def read_model_lines(lake: Lake) -> DataFrame:
    """Read all staged lines that are eligible for the model, deduplicated by key."""
    staged = lake.staging.read()
    return _deduplicate_staged(staged) if lake.staging.has(IMPORTED) else staged


def _deduplicate_staged(staged: DataFrame) -> DataFrame:
    """Filter and deduplicate staged rows, as imported ones may have duplicates, null keys or an ineligible source tag.

    Fact-eligible rows take priority, so the fact table and the dimensions use the same row. The result is materialized.
    """
    eligible = staged.filter(
        is_dimension_eligible() & fact.has_key_and_nonzero_quantity()
    )
    with scale_shuffle_partitions(staged.sparkSession, staged.count()):
        deduplicated = first_per_key(
            eligible, LINE_KEY, [is_fact_eligible().desc(), *fact.get_dedup_order()]
        )
        return materialize(deduplicated, compression=HIGH_COMPRESSION_CODEC)


def read_current_model(lake: Lake) -> Model:
    """Read a consistent snapshot of the model. Raise if a load has updated only some of its tables."""
    tables = (lake.transactions, lake.products, lake.customers)
    increments = {table.last_increment() for table in tables}
    model = Model(*(table.read() for table in tables))
    if len(increments | {table.last_increment() for table in tables}) > 1:
        raise RuntimeError(
            "the fact table and the dimensions are at different increments; finish the load first"
        )
    return model


def read_model_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return the lake's fact table and dimensions, keyed by table name."""
    dimensions = {stored.dimension.name: stored.read() for stored in lake.dimensions}
    return {"transactions": lake.transactions.read(), **dimensions}


def read_exported_model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read another lake's exported model, splitting its unioned dimensions. Dimension rows with null keys are dropped."""
    tables = {"transactions": read_dataset(spark, data_dir, "model_transactions")}
    all_dimensions = read_dataset(spark, data_dir, "model_dimensions")
    for dimension in DIMENSIONS:
        dimension_df = all_dimensions.filter(
            F.col("dimension") == dimension.name.upper()
        ).dropna(subset=dimension.key)
        tables[dimension.name] = dimension_df.select(
            *dimension.figures, *(CUSTOMER_STATUS if dimension is CUSTOMERS else ())
        )
    return tables
