"""Write external events and requests served by the lake to the activity log."""

import time
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.combine import create_literal_df
from tillhouse.operators.dedup import first_per_key, filter_new_rows
from tillhouse.plans.loading.lake import Lake
from tillhouse.schemas import USER_ACTIVITY


def log_activity(lake: Lake, events: DataFrame, now: datetime) -> None:
    """Append events whose id is not yet logged. A null timestamp defaults to ``now`` and a null ``success`` to true.

    The lookup is filtered to the events' id range so that the scan can use data skipping.
    """
    min_id, max_id = events.agg(F.min("activity_id"), F.max("activity_id")).first()
    if min_id is None:
        return
    existing_events = lake.user_activity.read().filter(
        F.col("activity_id").between(min_id, max_id)
    )
    new_events = filter_new_rows(
        first_per_key(events, ["activity_id"], list(USER_ACTIVITY)),
        existing_events,
        ["activity_id"],
    )
    defaults = {"activity_timestamp": timestamp_literal(now), "success": F.lit(True)}
    lake.user_activity.append(
        new_events.withColumns(
            {name: F.coalesce(name, value) for name, value in defaults.items()}
        )
    )


def run_logged_request(
    lake: Lake, user: str, object_name: str, query_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``query_fn`` and log its duration, row count and outcome. Failed requests are logged too.

    The entry gets a random negative id to avoid collisions with event ids from other systems.
    """
    entry = {
        "activity_id": -1 - (uuid4().int & (1 << 62) - 1),
        "user_name": user,
        "session_id": lake.spark.sparkContext.applicationId,
        "activity_timestamp": lake.clock(),
        "activity_type": "QUERY",
        "object_accessed": object_name,
        "access_method": "API",
        "success": False,
    }
    start_time = time.monotonic()
    try:
        result = query_fn()
        entry |= {"rows_returned": result.count(), "success": True}
        return result
    finally:
        entry["query_duration_ms"] = round(1000 * (time.monotonic() - start_time))
        lake.user_activity.append(create_literal_df(lake.spark, [entry], USER_ACTIVITY))
