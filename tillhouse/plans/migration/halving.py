"""Parallel computation of the legacy loader's running average, ``stored = round((stored + cumulative mean) / 2)``.

Rounding makes the result depend on the full history, and a hot key has a new mean in every batch. However, the
recurrence converges quickly: after one chunk of merges, any initial value is within two cents of the minimum possible
result. Each chunk is therefore folded independently, once to find that minimum, and once for each of the three
possible results of the previous chunk. Chaining these small lookup tables gives the exact value.

All intermediate amounts are integer cents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_ratio
from tillhouse.operators.running import bucket_by_value, add_preceding_aggregates
from tillhouse.sources.storage import materialize

CHUNK_SIZE = 4096
_MERGES_TO_CONVERGE = 64
_NUM_CANDIDATE_RESULTS = 3
_MIN_CENTS = -(1 << 62)


def compute_legacy_means(
    batch_totals: DataFrame, key: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Compute the stored ``mean`` of each key after the last merge.

    ``batch_totals`` has one row per key and batch, with the batch's ``amount`` and ``lines``, and ``merges``, the
    number of merges from that batch onward. Array sizes are bounded by ``chunk_size`` or the number of chunks.
    """
    if chunk_size < _MERGES_TO_CONVERGE:
        raise ValueError(f"chunk_size must be at least {_MERGES_TO_CONVERGE}")
    chunks = (
        _build_constant_mean_runs(batch_totals, key)
        .groupBy(key, F.floor(F.col("place") / chunk_size).alias("chunk"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "below", "above", "nearest", "length"))
            ).alias("spells")
        )
    )
    min_start = F.when(F.col("chunk") > 0, _MIN_CENTS)
    chunks = materialize(chunks.withColumn("lowest_end", _fold_runs(min_start)))

    previous_chunks = chunks.select(
        key,
        (F.col("chunk") + 1).alias("chunk"),
        F.col("lowest_end").alias("lowest_start"),
    )
    candidate_results = F.array(
        *(
            _fold_runs(F.col("lowest_start") + offset)
            for offset in range(_NUM_CANDIDATE_RESULTS)
        )
    )
    chunk_lookup = F.struct(
        "chunk",
        F.zeroifnull("lowest_start").alias("lowest_start"),
        F.when(F.col("chunk") == 0, F.array("lowest_end"))
        .otherwise(candidate_results)
        .alias("ends"),
    )
    final_cents = F.aggregate(
        F.sort_array(F.collect_list(chunk_lookup)),
        F.lit(0).cast("bigint"),
        lambda acc, lookup: F.get(
            lookup["ends"], (acc - lookup["lowest_start"]).cast("int")
        ),
    )
    return (
        chunks.join(previous_chunks, [key, "chunk"], "left")
        .groupBy(key)
        .agg((final_cents * F.expr("0.01")).alias("mean"))
    )


def _build_constant_mean_runs(batch_totals: DataFrame, key: str) -> DataFrame:
    """Return the index, length and mean in cents of each run of merges in which a key's cumulative mean is constant."""
    sentinel_rows = (
        batch_totals.select(key)
        .distinct()
        .withColumns(dict.fromkeys(["merges", "amount", "lines"], F.lit(0)))
    )
    events = batch_totals.unionByName(sentinel_rows).withColumn(
        "time", -F.col("merges")
    )
    running_totals = add_preceding_aggregates(
        bucket_by_value(events, F.col("time")),
        ["time"],
        sums={
            "amount_so_far": F.col("amount"),
            "lines_so_far": F.col("lines"),
            "arrivals_so_far": F.lit(1),
        },
        maxima={"since": F.col("time")},
        within=[key],
    )
    amount = F.col("amount_so_far")
    line_count = F.col("lines_so_far")
    rounded_means = running_totals.filter(line_count > 0).withColumn(
        "mean", rounded_ratio(amount, line_count)
    )
    mean_cents = (F.col("mean") * 100).cast("bigint")
    rounding_error = F.col("mean") * line_count - amount
    return rounded_means.select(
        key,
        (F.col("arrivals_so_far") - 1).alias("place"),
        (mean_cents - (rounding_error > 0).cast("int")).alias("below"),
        (mean_cents + (rounding_error < 0).cast("int")).alias("above"),
        mean_cents.alias("nearest"),
        # The stored value converges under a constant mean, so capping the run length does not change the result.
        F.least(F.col("time") - F.col("since"), F.lit(2 * _MERGES_TO_CONVERGE))
        .cast("int")
        .alias("length"),
    )


def _fold_runs(initial_value: Column) -> Column:
    """Return the stored value after applying the runs in ``spells``. A null initial value means the key is new."""
    return F.aggregate("spells", initial_value.cast("bigint"), _apply_run)


def _apply_run(stored: Column, spell: Column) -> Column:
    mean_floor = spell["below"]
    mean_ceil = spell["above"]

    def apply_merge(acc: Column, _: Column) -> Column:
        return F.when(
            acc + mean_floor >= 0, F.shiftright(acc + mean_floor + 1, 1)
        ).otherwise(-F.shiftright(1 - acc - mean_ceil, 1))

    # For non-negative values, each merge halves the distance to ``mean_floor + 1``, so a run reduces to one bit shift.
    closed_form = (
        mean_floor
        + 1
        + F.call_function(
            "shiftright", stored - mean_floor - 1, F.least(spell["length"], F.lit(63))
        )
    )
    iterative = F.aggregate(F.sequence(F.lit(1), spell["length"]), stored, apply_merge)
    return (
        F.when(stored.isNull(), spell["nearest"])
        .when((stored >= 0) & (mean_floor >= 0), closed_form)
        .otherwise(iterative)
    )
