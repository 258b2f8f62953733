"""An R-tree over count vectors, based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using
Tree Structure Indexes" (2017).

Each set's elements are hashed into buckets, and the per-bucket counts form a vector. The intersection size of two sets
is at most the sum of the element-wise minima of their vectors. The same sum over the upper corners of two bounding
boxes is an upper bound for every pair of vectors they contain.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillhouse.llm.jaccard.shingles import SimilarityConfig
from tillhouse.llm.words import mix64

FANOUT = 4
_FEWEST_GROUPS, _MOST_GROUPS = 32, 4096
_COORDINATES_PER_STEP = 1 << 19


class _TreeLevel(NamedTuple):
    """The bounding boxes at one tree level: their upper corners and the minimum and maximum set size in each."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one count vector per set.

    The bucket count scales with the mean set size, because the bound is only selective if few elements share a bucket.
    """
    sizes = [len(elements) for elements in sets]
    num_buckets = min(max(sum(sizes) // len(sets), _FEWEST_GROUPS), _MOST_GROUPS)
    flat_indices = np.repeat(np.arange(len(sets)) * num_buckets, sizes) + (
        mix64(np.concatenate(sets)) % num_buckets
    ).view(np.int64)
    return (
        np.bincount(flat_indices, minlength=len(sets) * num_buckets)
        .reshape(-1, num_buckets)
        .astype(np.int32)
    )


def _bulk_load_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` for bulk loading by splitting them recursively until each part fits in one node.

    Each split is on the dimension with the highest variance, with set size treated as an extra dimension.
    """
    if len(indices) <= FANOUT:
        return indices
    features = np.column_stack([vectors[indices], vectors[indices].sum(axis=1)])
    sorted_indices = indices[
        np.argsort(features[:, features.var(axis=0).argmax()], kind="stable")
    ]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(vectors, sorted_indices[:split]),
            _bulk_load_order(vectors, sorted_indices[split:]),
        ]
    )


class CountTree:
    """A packed R-tree over ``vectors[indices]``. The children of node ``n`` start at ``n * FANOUT``."""

    def __init__(self, vectors: np.ndarray, indices: np.ndarray):
        self.members = _bulk_load_order(vectors, indices)
        sizes = vectors[self.members].sum(axis=1)
        self.levels = [_TreeLevel(vectors[self.members], sizes, sizes)]
        # All trees over the same vectors have the same height, so they can be traversed in lockstep.
        while FANOUT ** len(self.levels) < len(vectors):
            corners, min_sizes, max_sizes = self.levels[-1]
            offsets = np.arange(0, len(corners), FANOUT)
            reduce_max = np.maximum.reduceat
            reduce_min = np.minimum.reduceat
            self.levels.append(
                _TreeLevel(
                    reduce_max(corners, offsets),
                    reduce_min(min_sizes, offsets),
                    reduce_max(max_sizes, offsets),
                )
            )

    def join(
        self, other: "CountTree", similarity: SimilarityConfig
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs whose upper bound meets the threshold. A self-join yields each pair once."""
        batch_size = max(
            _COORDINATES_PER_STEP // (self.levels[0].corners.shape[1] * FANOUT**2), 1
        )
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)

        def descend(height: int, left_parents: np.ndarray, right_parents: np.ndarray):
            left_level = self.levels[height]
            right_level = other.levels[height]
            left = (left_parents[:, None] * FANOUT + left_offsets).ravel()
            right = (right_parents[:, None] * FANOUT + right_offsets).ravel()
            is_valid = (left < len(left_level.corners)) & (
                right < len(right_level.corners)
            )
            if other is self:
                is_valid &= left <= right if height else left < right
            left, right = left[is_valid], right[is_valid]

            summed_minima = np.minimum(
                left_level.corners[left], right_level.corners[right]
            ).sum(axis=1)
            upper_bound = np.minimum(
                summed_minima,
                np.minimum(left_level.largest[left], right_level.largest[right]),
            )
            is_candidate = similarity.reached(
                upper_bound, left_level.smallest[left] + right_level.smallest[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield self.members[left], other.members[right]
                return
            for start in range(0, len(left), batch_size):
                yield from descend(
                    height - 1,
                    left[start : start + batch_size],
                    right[start : start + batch_size],
                )

        root = np.zeros(1, np.int64)
        return descend(len(self.levels) - 1, root, root)
