"""Word shingling and the Jaccard similarity threshold."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.words import (
    combine_hashes,
    iter_chunk_slices,
    find_run_bounds,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) for two texts to match.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size has one shingle, and
    a text with no words has none. Each shingle is represented by a 64-bit hash.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity lies above 0 and up to 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        return [
            shingles
            for chunk_slice in iter_chunk_slices(texts)
            for shingles in self._sets_of_chunk(texts[chunk_slice])
        ]

    def _sets_of_chunk(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = split_words(texts)
        pad_width = self.words - 1
        # Zero-pad each text so that shingles never cross into the next text and short texts still fill one shingle.
        padded_hashes = np.zeros(
            len(tokens.starts) + pad_width * (len(texts) + 1), np.uint64
        )
        padded_hashes[np.arange(len(tokens.starts)) + pad_width * tokens.owners] = (
            tokens.hashes()
        )
        shingles = padded_hashes[: len(padded_hashes) - pad_width]
        for offset in range(1, self.words):
            shingles = combine_hashes(
                shingles, padded_hashes[offset : offset + len(shingles)]
            )

        starts = tokens.bounds[:-1] + pad_width * np.arange(len(texts))
        counts = np.maximum(tokens.per_text - pad_width, tokens.per_text > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        )
        return [hashes[find_run_bounds(hashes)[:-1]] for hashes in sorted_shingles]

    def reached(self, overlap, total_size):
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)
