"""Route each delivered row to either staging or quarantine, without duplicates.

A row's *origin* columns record its lineage. ``feed`` names the source that its position (row number) refers to: the
main source, an outlet's export, or one uploaded file name. ``delivered_at`` and ``delivery_id`` order the deliveries of
a position that was sent more than once.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import (
    BATCH_TAG_PREFIX,
    batch_number,
    is_guest,
    is_return,
    is_valid,
    line_amount,
)
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.dedup import first_per_key, filter_new_rows, filter_new_lines
from tillhouse.operators.joins import salted_join
from tillhouse.plans.loading.lake import MAIN_BUCKET, MAIN_FEED, Lake
from tillhouse.schemas import TIMESTAMP, SOURCE, conform_to_schema
from tillhouse.session import run_concurrently, scale_shuffle_partitions
from tillhouse.settings import BATCH_SIZE
from tillhouse.sources.partitions import BUCKET_COLUMN, BucketedTable
from tillhouse.sources.spans import POSITION_COLUMN, PositionRange, read_position_range
from tillhouse.sources.storage import observe_count

IMPORTED = "imported"

POSITION_KEY = ["feed", "row_number_in_file"]
LINE_KEY = ["row_number_in_file", "invoice_no", "stock_code", "feed"]
ERROR_KEY = [*POSITION_KEY, "delivery_id"]
DELIVERY_ORDER = ["delivered_at", "delivery_id"]


class Delivery(NamedTuple):
    """A delivery's position range, the buckets of its feeds, and whether it may contain duplicate position keys.

    ``scattered`` optionally holds its rows, for when they are not known to cover the whole range.
    """

    span: PositionRange
    buckets: list[int]
    has_repeats: bool
    scattered: DataFrame | None = None

    def neighbours_in(self, table: BucketedTable) -> DataFrame:
        """Read the existing rows that may share a position key with a delivered row."""
        return read_position_range(
            table, self.span, self.scattered, partitions=self.buckets
        )

    def append_to(self, table: BucketedTable, df: DataFrame) -> int:
        """Append rows from this delivery and return the row count. Single-bucket deliveries are not repartitioned."""
        df, get_row_count = observe_count(
            table.gathered(df) if len(self.buckets) > 1 else df
        )
        table.within(self.buckets).append(df, self.span.label)
        return get_row_count()


class IngestResult(NamedTuple):
    """Ingestion metrics for a delivery. Rows that were neither staged nor rejected were duplicates."""

    rows_read: int = 0
    rows_rejected: int = 0
    last_row: int | None = None
    rows_staged: int = 0


def add_batch_origin(
    df: DataFrame,
    batch_size: int = BATCH_SIZE,
    feed: str = MAIN_FEED,
    delivery_id: Column | None = None,
) -> DataFrame:
    """Add origin columns to rows loaded by position: feed, delivery, and their batch's file name and source tag."""
    batch = batch_number(batch_size)
    return df.withColumns(
        {
            "feed": F.lit(feed),
            "delivered_at": F.lit(None).cast(TIMESTAMP),
            "delivery_id": (F.lit(0) if delivery_id is None else delivery_id).cast(
                "bigint"
            ),
            "file_name": F.concat(
                F.lit(f"{feed or 'export'}_batch_"), batch, F.lit(".csv")
            ),
            "data_source": F.concat(F.lit(BATCH_TAG_PREFIX), batch),
        }
    )


def profile_delivery(lake: Lake, df: DataFrame) -> Delivery | None:
    """Build a ``Delivery`` profile from rows with origin columns, or return None if there are no rows.

    Only the position keys are shuffled. A delivery without duplicates can then be staged without shuffling full rows.
    """
    key_counts = df.groupBy(
        POSITION_COLUMN, F.xxhash64("feed"), lake.staging.bucket.alias(BUCKET_COLUMN)
    ).count()
    aggregates = (
        F.min(POSITION_COLUMN),
        F.max(POSITION_COLUMN),
        F.collect_set(BUCKET_COLUMN),
        F.max("count") > 1,
    )
    low, high, buckets, has_duplicates = key_counts.agg(*aggregates).first()
    return (
        None
        if low is None
        else Delivery(
            PositionRange(low, high),
            buckets,
            has_duplicates,
            df if len(buckets) == 1 else None,
        )
    )


def ingest_delivery(
    lake: Lake, df: DataFrame, delivery: Delivery | None = None
) -> IngestResult:
    """Stage new valid lines and quarantine the rejected rows.

    ``df`` must be typed and include the error and origin columns. Deduplication keeps the earliest delivery of a line.
    Reads of existing rows are pruned to the position range and buckets of ``delivery``, which is computed if omitted.
    """
    delivery = delivery or profile_delivery(lake, df)
    if delivery is None:
        return IngestResult()

    result = IngestResult(
        *df.agg(F.count("*"), F.count_if(~is_valid()), F.max(POSITION_COLUMN)).first()
    )

    def update_quarantine() -> None:
        if (
            result.rows_rejected
            or delivery.neighbours_in(lake.load_errors).inputFiles()
        ):
            quarantine(lake, df, delivery)

    with scale_shuffle_partitions(lake.spark, result.rows_read):
        staged_count, _ = run_concurrently(
            lake.spark, lambda: _stage_new_lines(lake, df, delivery), update_quarantine
        )
    return result._replace(rows_staged=staged_count)


def _stage_new_lines(lake: Lake, df: DataFrame, delivery: Delivery) -> int:
    valid_lines = df.filter(is_valid())
    if delivery.has_repeats:
        valid_lines = first_per_key(valid_lines, LINE_KEY, [*DELIVERY_ORDER, *SOURCE])
    new_lines = _add_derived_columns(
        filter_new_lines(valid_lines, delivery.neighbours_in(lake.staging), LINE_KEY)
    )
    return delivery.append_to(
        lake.staging,
        new_lines.withColumn("load_timestamp", timestamp_literal(lake.clock())),
    )


def _add_derived_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "has_missing_customer_id": is_guest(),
            "is_return": is_return(),
            "total_amount": line_amount(),
        }
    )


def import_staging(lake: Lake, staged: DataFrame) -> None:
    """Bootstrap an empty lake from another loader's staging table, taking its rows as is. Rerunning is a no-op."""
    if lake.staging.has(IMPORTED):
        return
    if lake.staging.history():
        raise RuntimeError("staging can only be imported into an empty lake")
    origin_columns = {"feed": F.lit(MAIN_FEED), "delivery_id": F.lit(0)}
    lake.staging.within([MAIN_BUCKET]).append(
        _add_derived_columns(staged).withColumns(origin_columns), IMPORTED
    )


def quarantine(lake: Lake, df: DataFrame, delivery: Delivery) -> None:
    """Append the rejected rows of ``df`` to the load errors table, skipping those already recorded.

    An error is resolved once a valid line arrives for its position. Resolving an error from an earlier run appends a
    second, resolved entry; ``read_quarantined_rows`` returns the latest.
    """
    existing_errors = delivery.neighbours_in(lake.load_errors)
    error_columns = {
        "error_id": F.xxhash64(*ERROR_KEY),
        "load_timestamp": timestamp_literal(lake.clock()),
        "resolved": F.lit(False),
    }
    errors = conform_to_schema(
        df.filter(~is_valid()).withColumns(error_columns), dict(existing_errors.dtypes)
    )
    if delivery.has_repeats or not existing_errors.isEmpty():
        errors = _mark_resolved_errors(
            errors.unionByName(existing_errors), df.filter(is_valid())
        )
    delivery.append_to(
        lake.load_errors,
        filter_new_rows(errors, existing_errors, [*ERROR_KEY, "resolved"]),
    )


def _mark_resolved_errors(errors: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Deduplicate errors and mark as resolved those whose position has a valid line in the same or a later delivery."""
    delivery_order = F.struct(*DELIVERY_ORDER)
    corrections = valid_lines.groupBy(*POSITION_KEY).agg(
        F.max(delivery_order).alias("corrected_by")
    )
    joined = salted_join(
        _deduplicate_errors(errors),
        corrections,
        POSITION_KEY,
        spread_by="delivery_id",
        how="left",
    )
    return joined.withColumn(
        "resolved",
        F.when(F.col("corrected_by") >= delivery_order, True).otherwise(
            F.col("resolved")
        ),
    )


def read_quarantined_rows(lake: Lake) -> DataFrame:
    """Return the deduplicated rejected rows, with their rejection reason and resolution status."""
    return _deduplicate_errors(lake.load_errors.read())


def _deduplicate_errors(errors: DataFrame) -> DataFrame:
    return first_per_key(errors, ERROR_KEY, [F.desc("resolved"), "load_timestamp"])
