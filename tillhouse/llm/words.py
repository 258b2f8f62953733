"""Splitting batches of texts into hashed words with array operations, for use inside tasks."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is split at once. The working arrays take about twenty times as much; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower_case: bool = True) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


# Byte translations that turn what separates words into spaces. Bytes beyond ASCII always belong to a word.
SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace.encode())
SPLIT_ON_WHITESPACE_CASED = _build_translation_table(
    string.whitespace.encode(), lower_case=False
)
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hash of a sequence, from the hash of its start and that of its next element."""
    return (earlier ^ (earlier >> 29)) * _HASH_MULTIPLIER + following


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... counted anew for each run."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def find_run_bounds(ordered: np.ndarray) -> np.ndarray:
    """Where the runs of equal neighbours begin, and where the last one ends."""
    is_edge = np.ones(len(ordered) + 1, bool)
    is_edge[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_edge)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def flatten_binary(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of a non-null binary array end to end, and the bounds of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return memoryview(data or b"")[bounds[0] : bounds[-1]], bounds - bounds[0]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut an array between its texts into stretches of about ``chunk_bytes``."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = find_run_bounds(ends // chunk_bytes).tolist()
    return map(slice, cuts, cuts[1:])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of a task in chunks with about ``chunk_bytes`` of ``text``."""
    # Python workers are reused, and Arrow would keep what earlier tasks needed on top of what this one allocates.
    pa.default_memory_pool().release_unused()
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], chunk_bytes)
    )


class Words(NamedTuple):
    """The words of several texts in order. Those of text ``i`` are ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each start, as one number."""
        overlapping = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return overlapping[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        sums = (
            mix64(self.read(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * (positions_in_runs(further) + 1)
        parts = mix64(
            self.read(self.starts[word] + skipped, self.lengths[word] - skipped)
        )
        sums[long] += segment_sums(
            mix64(combine_hashes(parts, skipped.view(np.uint64))),
            sizes_to_bounds(further),
        )
        return mix64(sums)

    def single_spaced(self) -> list[bytes]:
        """Each text as its words, with one space between them and one at either end."""
        data = np.frombuffer(self.data, np.uint8)
        in_word = data != _SPACE
        squeezed = b" " + data[1:][in_word[1:] | in_word[:-1]].tobytes()
        cuts = sizes_to_bounds(self.lengths + 1)[self.bounds].tolist()
        return [squeezed[start : end + 1] for start, end in zip(cuts, cuts[1:])]

    def containing(self, characters: bytes) -> np.ndarray:
        """Whether each word holds one of these ASCII characters, none of which may be a separator."""
        marks = self.data.translate(bytes(code in characters for code in range(256)))
        found = np.zeros(len(self.starts), bool)
        found[
            np.searchsorted(
                self.starts, np.flatnonzero(np.frombuffer(marks, bool)), "right"
            )
            - 1
        ] = True
        return found


def split_words(texts: pa.Array, folding: bytes = SPLIT_ON_WHITESPACE) -> Words:
    """Find the words of whole texts. A null text has none."""
    raw, text_bounds = flatten_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    data = b"".join([b" ", raw, b" " * 8]).translate(folding)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2].copy()
    return Words(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, text_bounds + 1)
    )
