"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import bucket_by_range, add_preceding_aggregates
from tillhouse.session import ROWS_PER_TASK

_PROBES_PER_TASK = 100


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` with few rows per key, salting hot keys to split them across tasks.

    Use this for skewed joins that adaptive query execution (AQE) cannot split, such as after an aggregation on the
    same key. Hot keys are estimated from a sample, which affects only the distribution of work, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep unmatched lookup rows: {how}")
    fraction = min(1.0, _PROBES_PER_TASK / rows_per_task)
    sampled_keys = (
        df.select(*join_keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*join_keys).alias("_hash"))
    )
    salt_counts = sampled_keys.agg(
        F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_shares")
    )
    return _salt_and_join(df, lookup, join_keys, spread_by, how, salt_counts)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner-join two DataFrames, salting keys by output row count, since AQE only sees input sizes."""
    key_hash = F.xxhash64(*join_keys).alias("_hash")
    tagged_keys = left.select(key_hash, F.lit(True).alias("left")).union(
        right.select(key_hash, F.lit(False))
    )
    left_count = F.count_if("left")
    right_count = F.count_if(~F.col("left"))
    num_salts = F.least(
        F.ceil(left_count / rows_per_task * right_count), left_count
    ).alias("_shares")
    return _salt_and_join(
        left,
        right,
        join_keys,
        spread_by,
        "inner",
        tagged_keys.groupBy("_hash").agg(num_salts),
    )


def _salt_and_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str,
    salt_counts: DataFrame,
) -> DataFrame:
    """Salt hot keys by the hash of ``spread_by``, replicate their lookup rows for each salt, and join.

    Hashing keeps the salt deterministic across task retries. Each hot key accounts for at least a full task's rows, so
    there are fewer hot keys than tasks, which bounds the broadcast size.
    """
    hot_key_table = salt_counts.filter("_shares > 1").toArrow()
    if not hot_key_table.num_rows:
        return df.join(lookup, list(join_keys), how)

    dtypes = dict(df.dtypes)
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(hot_key_table))
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in join_keys))
    num_salts = F.coalesce("_shares", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_hash", key_hash).join(
            hot_keys, "_hash", "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts))
    return salted.join(
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    history_order: Sequence[str],
) -> DataFrame:
    """Add ``match``, the latest ``history`` row with the same key at or before ``time_col``, or null if there is none.

    ``history_order`` lists the history's time column, then tie-breakers; the greatest is selected. ``match`` is a
    struct of the history's non-key columns. Null keys and times never match. Both sides are unioned, sorted and
    scanned once, so no candidate pairs are generated and a hot key can span multiple tasks.
    """
    fields = [
        *history_order,
        *(name for name in history.columns if name not in (*join_keys, *history_order)),
    ]
    can_match = F.expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*join_keys, time_col))
    )
    history_events = history.dropna(subset=[*join_keys, history_order[0]]).select(
        *join_keys,
        F.col(history_order[0]).alias("_time"),
        F.lit(False).alias("_asks"),
        F.struct(*fields).alias("_offer"),
    )
    query_events = df.filter(can_match).withColumns(
        {"_time": F.col(time_col), "_asks": F.lit(True)}
    )
    # Break ties by hash so that rows with the same key and time can still be split across range buckets.
    events = query_events.unionByName(
        history_events, allowMissingColumns=True
    ).withColumn("_tie", F.xxhash64("*"))

    order_by = ["_time", "_asks", "_tie"]
    bucketed = bucket_by_range(events, [*join_keys, *order_by])
    with_match = add_preceding_aggregates(
        bucketed, order_by, maxima={"match": F.col("_offer")}, within=join_keys
    )
    matched = with_match.filter("_asks").select(*df.columns, "match")
    return matched.unionByName(df.filter(~can_match), allowMissingColumns=True)
