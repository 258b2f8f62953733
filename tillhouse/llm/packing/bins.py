"""Best-fit decreasing bin packing for a single partition, with a lower bound for checking solution quality."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and its offset within that bin.

    Items are placed longest first into the fullest bin that fits them. Ties preserve input order.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_capacities, length)
        if best_fit_idx == len(free_capacities):
            free_capacity = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_capacity = free_capacities[best_fit_idx]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_idx]
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_capacity
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual feasible function transforms item sizes so that any set of items that fit in a bin still fits, so the
    transformed total also gives a lower bound. This returns the best bound from the family in Fekete and Schepers, "New
    Classes of Fast Lower Bounds for Bin Packing Problems" (2001). For each threshold, smaller items count as zero,
    items larger than ``capacity - threshold`` count as a full bin, and the rest keep their size or are rounded to
    multiples of ``1/k`` of a bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = sizes[: capacity // 2 + 1]
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(transformed_sizes: np.ndarray, transformed_capacity: int) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * transformed_sizes)])
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int(
            (num_large_items + -(-medium_item_totals // transformed_capacity)).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        quotients, remainders = np.divmod(sizes * (k + 1), capacity)
        return quotients * np.where(remainders == 0, k, k + 1)

    return max(
        compute_bound(sizes, capacity),
        *(compute_bound(round_sizes(k), k * (k + 1)) for k in _ROUNDING_STEPS)
    )
