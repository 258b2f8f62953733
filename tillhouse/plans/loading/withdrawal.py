"""Roll back loaded batches, leaving the lake as if they had never been loaded."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import batch_number, transaction_id
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.combine import create_literal_df
from tillhouse.plans.loading.fact import clustered, sorted_for_files
from tillhouse.plans.loading.lake import MAIN_FEED, Lake
from tillhouse.plans.loading.model import read_model_lines, update_model
from tillhouse.plans.loading.run_log import Run
from tillhouse.session import (
    SMALL_SCAN_PARTITIONS_CONF,
    overridden,
    run_concurrently,
    scale_shuffle_partitions,
)
from tillhouse.settings import BATCH_SIZE
from tillhouse.sources.spans import (
    get_position_range,
    get_range_of_versions,
    find_overlapping_versions,
)
from tillhouse.sources.storage import materialize

ROLLBACK_JOB = "BATCH_WITHDRAWAL"

# Broadcast up to this many batch numbers to avoid shuffling the remaining lines.
_MAX_BROADCAST_BATCHES = 2_000_000


def roll_back_batches(
    lake: Lake, batches: DataFrame | Sequence[int], batch_size: int = BATCH_SIZE
) -> Run:
    """Delete the main feed's lines in the given batches from staging, the fact table and the dimensions.

    ``batches`` is a sequence of batch numbers or a DataFrame with a ``batch_number`` column. The run is logged with its
    ``rows_removed``. Staging is rewritten last, so an interrupted rollback still finds its lines there on retry, and a
    completed one finds none. A rolled-back batch can be reloaded.
    """
    if not isinstance(batches, DataFrame):
        batches = create_literal_df(
            lake.spark,
            [{"batch_number": number} for number in batches],
            {"batch_number": "bigint"},
        )
    with lake.writing(ROLLBACK_JOB, "MANUAL") as run:
        update_model(lake)
        batch_numbers = materialize(
            batches.select(F.col("batch_number").alias("withdrawn_batch")).distinct()
        )
        can_broadcast = batch_numbers.count() <= _MAX_BROADCAST_BATCHES
        batch_numbers, apply_layout = (
            (F.broadcast(batch_numbers), sorted_for_files)
            if can_broadcast
            else (batch_numbers, clustered)
        )

        def join_batches(df: DataFrame, feed_filter: Column, how: str) -> DataFrame:
            return df.join(
                batch_numbers,
                feed_filter & (batch_number(batch_size) == F.col("withdrawn_batch")),
                how,
            )

        is_main_feed = F.col("feed") == MAIN_FEED
        removed_lines = materialize(
            join_batches(lake.staging.read(), is_main_feed, "left_semi")
        )
        month = truncate_to_month("invoice_date").cast("string")
        run.rows_processed, months = removed_lines.agg(
            F.count("*"), F.collect_set(month)
        ).first()
        run.execution_context["rows_removed"] = run.rows_processed
        if not run.rows_processed:
            return run

        with scale_shuffle_partitions(lake.spark, lake.staging.read().count()):
            with overridden(lake.spark, SMALL_SCAN_PARTITIONS_CONF):
                has_main_feed_id = F.col("transaction_id") == transaction_id()
                retained_facts = join_batches(
                    lake.transactions.read(partitions=months),
                    has_main_feed_id,
                    "left_anti",
                )
                lake.transactions.overwrite(months, apply_layout(retained_facts))

            remaining_lines = join_batches(
                read_model_lines(lake), is_main_feed, "left_anti"
            )
            tasks = (
                partial(dimension.forget, removed_lines, remaining_lines, lake.clock())
                for dimension in lake.dimensions
            )
            run_concurrently(lake.spark, *tasks)

            overlapping = find_overlapping_versions(
                lake.staging.current(), [get_position_range(removed_lines)]
            )
            versions = [
                version
                for version in lake.staging.current()
                if overlapping[0] <= version <= overlapping[-1]
            ]
            retained = join_batches(
                lake.staging.read(versions), is_main_feed, "left_anti"
            )
            span = get_range_of_versions(versions)
            lake.staging.within(lake.staging.buckets_of(versions)).rewrite(
                versions, retained, span.label if span else ""
            )
    return run
