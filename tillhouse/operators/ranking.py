"""Top-k, ranks, n-tiles and exact percentiles, without sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.running import (
    bucket_by_value,
    add_preceding_aggregates,
    add_row_numbers,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import materialize


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows in order, with a 1-based ``position``. Each task emits only its local top ``k``."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their ``position``. Spark limits each group before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def _unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], measures: dict[str, str]
) -> DataFrame:
    """Unpivot to one row per input row and measure, so that several measures can be sorted in one pass."""
    aliased_df = df.select(
        *id_cols, *(F.col(measure).alias(name) for name, measure in measures.items())
    )
    return aliased_df.unpivot(list(id_cols), list(measures), "_measure", "_value")


def add_ranks(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Add a descending ``RANK`` for each ``{name: measure}``: 1 plus the number of rows with a strictly greater value.

    Measures are counts or amounts with cent precision; a null measure gets a null rank. Only distinct values are
    sorted, so ties add no cost. ``df`` is read several times and should be materialized.
    """
    value_counts = (
        _unpivot_measures(df, [], measures)
        .dropna()
        .groupBy("_measure", "_value")
        .count()
    )
    bucketed_df = bucket_by_value(value_counts, F.col("_value").cast("double") * -100)
    rank_lookup = materialize(
        add_preceding_aggregates(
            bucketed_df,
            [F.desc("_value")],
            sums={"_ahead": F.col("count")},
            within=["_measure"],
        )
    )

    # The lookup is materialized, so adaptive query execution can split join partitions skewed by ties.
    ranked_df = df
    for name, measure in measures.items():
        join_key = F.col("_value").cast(df.schema[measure].dataType).alias(measure)
        measure_ranks = rank_lookup.filter(F.col("_measure") == name).select(
            join_key, (F.col("_ahead") + 1).alias(name)
        )
        ranked_df = ranked_df.join(measure_ranks, measure, "left")
    return ranked_df.select(*df.columns, *measures)


def add_ntiles(
    df: DataFrame, key_col: str, measures: dict[str, str], num_tiles: int
) -> DataFrame:
    """Add a 1-based tile number for each ``{name: measure}``, ordering by the measure and ``key_col`` ascending.

    As with ``NTILE``, tile sizes differ by at most one, larger tiles come first, and nulls sort first. Only the first
    row of each tile is collected; rows are assigned by comparison with those boundaries, which avoids a join. ``df``
    is read several times and should be materialized.
    """
    order = ["_value", key_col]
    row_count, numbered_df = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: add_row_numbers(
            _unpivot_measures(df, [key_col], measures), ["_measure", *order], "_number"
        ),
    )
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_starts = [
        tile * tile_size + min(tile, remainder) + 1
        for tile in range(1, min(num_tiles, row_count))
    ]
    boundary_positions = [
        idx * row_count + start for idx in range(len(measures)) for start in tile_starts
    ]
    boundary_rows = (
        numbered_df.filter(F.col("_number").isin(boundary_positions))
        .select("_measure", *order)
        .collect()
    )

    sort_key_type = numbered_df.select(F.struct(*order)).schema[0].dataType
    tile_exprs = dict.fromkeys(measures, F.lit(1))
    for name, value, key in boundary_rows:
        reaches_boundary = F.struct(measures[name], key_col).cast(
            sort_key_type
        ) >= F.struct(F.lit(value), F.lit(key)).cast(sort_key_type)
        tile_exprs[name] += reaches_boundary.cast("int")
    return df.withColumns(tile_exprs)


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
    steps_per_unit: int = 1,
) -> DataFrame:
    """Return, per group, ``value_count`` and the nearest-rank percentile for each ``{name: percent}``.

    Uses counts per distinct value, so a group's rows are never shuffled to a single task. Values must be multiples of
    ``1 / steps_per_unit``; nulls are skipped.
    """
    value_counts = (
        df.dropna(subset=[*group_cols, value_col])
        .groupBy(*group_cols, value_col)
        .count()
    )
    bucketed_df = bucket_by_value(value_counts, F.col(value_col) * steps_per_unit)
    cumulative_counts = add_preceding_aggregates(
        bucketed_df,
        [value_col],
        sums={"_below": F.col("count")},
        within=group_cols,
        totals={"value_count": "_below"},
    )
    percentile_exprs = [
        F.max(
            F.when(
                F.col("_below") * 100 < F.col("value_count") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_counts.groupBy(*group_cols, "value_count").agg(*percentile_exprs)
