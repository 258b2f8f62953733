"""Streaming ingestion of access events into the activity log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.upkeep import compact_activity
from tillhouse.plans.metadata.activity import log_activity
from tillhouse.streaming.increments import for_each_increment


def start_activity_log(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write each event to the lake's activity log exactly once, even with duplicate or late delivery."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_activity(lake, batch_df, lake.clock())

    checkpoint = f"{lake.root}/checkpoints/activity"
    return for_each_increment(
        events, checkpoint, process_batch, every, upkeep=partial(compact_activity, lake)
    )
