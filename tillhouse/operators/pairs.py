"""Exact item co-occurrence counts, without shuffling candidate pairs or enumerating all pairs in very large baskets.

Items are hashed into blocks, and each pair of blocks forms a *cell*, whose task receives the matching items of every
basket. Each item pair is therefore generated, counted and filtered in one task, and only frequent pairs are emitted.

Very large baskets are handled with prefix filtering from set-similarity joins (Chaudhuri et al., 2006). Each item
*defers* up to ``min_support - 1`` of its largest oversized baskets and generates candidate pairs only from the rest,
which still covers every pair with enough support. The deferred baskets are then probed for those candidates only, so
an invoice that lists the whole catalogue generates no candidate pairs.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import scale_shuffle_partitions
from tillhouse.sources.storage import materialize

# Basket size, in items, above which probing for candidates is cheaper than enumerating all pairs.
LARGE_BASKET_THRESHOLD = 2048
_MEMBERS_PER_BLOCK = 8_000_000
_CELLS_PER_CORE = 2
_PAIRS_PER_BATCH = 1 << 19

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, oversized: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must hold distinct, non-null ``basket`` and ``item`` rows and should be materialized. The result
    has ``item_a`` < ``item_b``, the pair's ``support``, and each item's basket count in ``support_a`` and ``support_b``.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .where(F.col("support") >= min_support)
    )
    with scale_shuffle_partitions(basket_items.sparkSession, basket_items.count()):
        items = materialize(
            frequent_items.withColumn("item_id", F.monotonically_increasing_id())
        )
        # Both sides of each join are materialized, so adaptive query execution can split skewed item partitions.
        encoded_items = materialize(
            basket_items.join(items, "item").selectExpr(
                "basket AS basket_id", "item_id"
            )
        )
        pairs = materialize(count_cooccurrences(encoded_items, min_support, oversized))
    for side in "ab":
        pairs = pairs.join(
            items.toDF(*(f"{name}_{side}" for name in items.columns)),
            f"item_id_{side}",
            "left",
        )
    return pairs.selectExpr(
        "least(item_a, item_b) AS item_a",
        "greatest(item_a, item_b) AS item_b",
        "met AS support",
        "IF(item_a < item_b, support_a, support_b) AS support_a",
        "IF(item_a < item_b, support_b, support_a) AS support_b",
    )


def count_cooccurrences(
    basket_items: DataFrame, least: int, oversized: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return ``item_id_a``, ``item_id_b`` and their co-occurrence count ``met``, for pairs with ``met >= least``.

    The number of blocks scales with the input row count, which keeps the size of each cell bounded.
    """
    num_cores = basket_items.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.isqrt(2 * _CELLS_PER_CORE * num_cores),
        math.ceil(basket_items.count() / _MEMBERS_PER_BLOCK),
    )
    block_id = F.pmod(F.xxhash64("item_id"), F.lit(num_blocks))
    basket_blocks = (
        basket_items.repartition("basket_id")
        .groupBy("basket_id", block_id)
        .agg(F.collect_list("item_id"))
    )
    left, right = (
        basket_blocks.toDF("basket_id", f"block_{side}", f"items_{side}")
        for side in "ab"
    )
    cells = (
        left.join(right.hint("merge"), "basket_id")
        .where("IF(block_a = block_b, size(items_a) > 1, block_a < block_b)")
        .selectExpr(
            "int(block_b * (block_b + 1) DIV 2 + block_a) AS cell", "items_a", "items_b"
        )
        .repartitionById(num_blocks * (num_blocks + 1) // 2, "cell")
    )
    within_block = {block * (block + 3) // 2 for block in range(num_blocks)}
    count_pairs = partial(
        _count_cell_pairs, least, oversized / num_blocks, within_block
    )
    frequent_pairs = cells.mapInArrow(
        count_pairs,
        "pairs array<struct<item_id_a bigint, item_id_b bigint, met bigint>>",
    )
    return frequent_pairs.select(F.inline("pairs"))


def _count_cell_pairs(
    least: int,
    oversized: float,
    within_block: set[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one cell's frequent pairs in batches. Each input row holds a basket's items from the cell's two blocks."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    cell = pa.Table.from_batches(batches)
    (codes_a, item_ids_a, baskets_a), (codes_b, item_ids_b, baskets_b) = map(
        _encode_members, cell.columns[1:]
    )
    is_diagonal = cell["cell"][0].as_py() in within_block
    num_items_b = len(item_ids_b)
    basket_sizes = np.bincount(baskets_b)
    basket_offsets = np.cumsum(basket_sizes) - basket_sizes
    is_large = basket_sizes > oversized
    large_basket_index = pd.Index(
        (baskets_b * num_items_b + codes_b)[is_large[baskets_b]]
    )

    # Sort by item, then by basket size descending.
    order = np.argsort(codes_a * (num_items_b + 1) - basket_sizes[baskets_a])
    codes_a = codes_a[order]
    baskets_a = baskets_a[order]
    item_offsets = np.searchsorted(codes_a, np.arange(len(item_ids_a)))
    num_deferred = np.minimum(
        np.add.reduceat(is_large[baskets_a], item_offsets, dtype=np.int64), least - 1
    )
    num_candidates = np.where(
        np.arange(len(codes_a)) < (item_offsets + num_deferred)[codes_a],
        0,
        basket_sizes[baskets_a],
    )
    _, batch_starts = np.unique(
        (np.cumsum(num_candidates) - num_candidates)[item_offsets] // _PAIRS_PER_BATCH,
        return_index=True,
    )

    for start, end in pairwise([*item_offsets[batch_starts], len(codes_a)]):
        counts = num_candidates[start:end]
        indices_b = np.repeat(
            basket_offsets[baskets_a[start:end]] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        pair_keys, support = np.unique(
            np.repeat(codes_a[start:end] * num_items_b, counts) + codes_b[indices_b],
            return_counts=True,
        )
        for probe_idx in range(least):
            remaining_probes = np.maximum(
                num_deferred[pair_keys // num_items_b] - probe_idx, 0
            )
            is_candidate = support + remaining_probes >= least
            pair_keys = pair_keys[is_candidate]
            support = support[is_candidate]
            needs_probe = remaining_probes[is_candidate] > 0
            if not needs_probe.any():
                break
            probe_a, probe_b = np.divmod(pair_keys[needs_probe], num_items_b)
            support[needs_probe] += (
                large_basket_index.get_indexer(
                    baskets_a[item_offsets[probe_a] + probe_idx] * num_items_b + probe_b
                )
                >= 0
            )
        id_a = item_ids_a[pair_keys // num_items_b]
        id_b = item_ids_b[pair_keys % num_items_b]
        frequent_pairs = pa.StructArray.from_arrays(
            [id_a, id_b, support], ["item_id_a", "item_id_b", "met"]
        )
        frequent_pairs = (
            frequent_pairs.filter(id_a < id_b) if is_diagonal else frequent_pairs
        )
        yield pa.record_batch(
            {
                "pairs": pa.ListArray.from_arrays(
                    [0, len(frequent_pairs)], frequent_pairs
                )
            }
        )


def _encode_members(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten and dictionary-encode the lists. Return zero-based codes, each code's ID and each value's row index."""
    codes, ids = pd.factorize(pc.list_flatten(lists).cast(pa.int64()).to_numpy())
    return (
        codes,
        ids,
        np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()),
    )
