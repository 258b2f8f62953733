"""Sort-based exact deduplication, using only DataFrame functions.

Normalised texts are range-partitioned on sampled bounds. Spark's external sort makes equal texts adjacent within each
partition, and each text is compared in full with the previous one. Equality is never decided by a hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import ascii_lower, estimate_num_partitions
from tillhouse.sources.storage import materialize

ROWS_PER_RANGE = 200_000
_SAMPLES_PER_RANGE = 32

# A range bound is a text prefix plus two tie-breakers. The text hash separates texts with the same prefix, and the id
# hash splits a duplicate group that is too large for one partition.
_PREFIX_BYTES = 24
_TEXT_KEY_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _TEXT_KEY_BYTES + 8


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Group exact duplicates and mark the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared in full after ASCII lowercasing, with null treated as empty. Exactly one row per group is
    ``kept``: the one with the ``smallest`` or ``largest`` id. Repeated rows count as additional duplicates, and a row
    with a null id is kept only if all ids in its group are null. Other columns are ignored. Empty input produces empty
    output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep the 'smallest' or the 'largest' id, not {keep!r}")
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    normalised = docs.select(
        "doc_id",
        ascii_lower(F.coalesce("text", F.lit(""))).cast("binary").alias("content"),
    )
    range_bounds = _sample_range_bounds(normalised, rows_per_range)
    runs = materialize(
        _group_equal_texts(_partition_by_range(normalised, range_bounds), id_order)
    )

    # Only texts on a range bound can span partitions, leaving about two runs per partition to compare and broadcast.
    text_window = Window.partitionBy("split_content").orderBy(id_order, "range")
    group_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = runs.filter("split_content IS NOT NULL").select(
        "range",
        "run",
        F.first("doc_id").over(group_window).alias("group_first"),
        F.sum("run_size").over(group_window).alias("group_total"),
        (F.row_number().over(text_window) == 1).alias("leads"),
    )
    return runs.join(F.broadcast(merged_runs), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("group_first", "run_first").alias("keep_id"),
        F.coalesce("group_total", "run_size").alias("group_size"),
        (F.col("opens_run") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def _sort_key() -> Column:
    prefix = F.rpad(
        F.substring("content", 1, _PREFIX_BYTES), _PREFIX_BYTES, F.lit(b"\0")
    )
    tie_breakers = (
        F.unhex(F.lpad(F.hex(F.xxhash64(name)), 16, "0"))
        for name in ("content", "doc_id")
    )
    return F.concat(prefix, *tie_breakers)


def _sample_range_bounds(df: DataFrame, rows_per_range: int) -> list[bytes]:
    """Sample sort keys that split the rows into roughly equal ranges. They affect load balance, never the result."""
    num_rows = df.count()
    num_ranges = estimate_num_partitions(df, num_rows, rows_per_range)
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_rows, 1))
    sample = sorted(
        bytes(key)
        for (key,) in df.filter(F.rand(0) < fraction).select(_sort_key()).collect()
    )
    return (
        sorted({sample[i * len(sample) // num_ranges] for i in range(1, num_ranges)})
        if sample
        else []
    )


def _partition_by_range(df: DataFrame, range_bounds: list[bytes]) -> DataFrame:
    """Repartition rows by ``range``, found by binary search. ``is_split`` flags texts that fall on a range bound."""
    packed_bounds = F.lit(b"".join(range_bounds))
    key = F.col("key")

    def get_bound(index: Column, length: int = _KEY_BYTES) -> Column:
        return F.when(
            index.between(1, len(range_bounds)),
            F.substring(packed_bounds, (index - 1) * _KEY_BYTES + 1, length),
        )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(get_bound(index + step) <= key, index + step).otherwise(index)

    steps = F.lit(
        [1 << power for power in range(len(range_bounds).bit_length(), -1, -1)]
    )
    text_key = F.substring(key, 1, _TEXT_KEY_BYTES)
    on_lower_bound, on_upper_bound = (
        text_key.eqNullSafe(get_bound(F.col("range") + side, _TEXT_KEY_BYTES))
        for side in (0, 1)
    )
    return (
        df.withColumn("key", _sort_key())
        .withColumn("range", F.aggregate(steps, F.lit(0), advance_search))
        .select(
            "doc_id",
            "content",
            "range",
            (on_lower_bound | on_upper_bound).alias("is_split"),
        )
        .repartitionById(len(range_bounds) + 1, "range")
    )


def _group_equal_texts(df: DataFrame, id_order: Column) -> DataFrame:
    """Sort each range and number its runs of equal texts. Only the first row of a split run retains its text."""
    range_window = Window.partitionBy("range").orderBy("content", id_order)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    is_run_start = F.col("opens_run")
    flagged = df.withColumn(
        "opens_run", ~F.col("content").eqNullSafe(F.lag("content").over(range_window))
    )
    numbered = flagged.withColumn(
        "run", F.count_if(is_run_start).over(cumulative_window)
    ).select(
        "doc_id",
        "range",
        "run",
        "opens_run",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(is_run_start & F.col("is_split"), F.col("content")).alias(
            "split_content"
        ),
    )
    run_first_id = F.max(F.when(is_run_start, F.col("doc_id")))
    return numbered.withColumns(
        {
            "run_first": run_first_id.over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )
