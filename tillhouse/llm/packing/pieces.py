"""Tokenise documents and split them into pieces that fit in a sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.corpus import limit_arrow_batch_size, deduplicate_by_id
from tillhouse.llm.words import (
    sizes_to_bounds,
    flatten_binary,
    positions_in_runs,
    iter_text_chunks,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_PER_VOCABULARY = 48
_WORDS_PER_CALL = 64
# Detects tokenizers that use context across whitespace or preserve whitespace.
_PROBE_TEXT = " It's  one, two\nthree\r\n\t4 5\x0b\x0c. . the end "


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32) per piece.

    Each text is encoded in full without special tokens, then ``eos_token_id`` is appended; a null or empty text yields
    only that token. Documents longer than ``capacity`` are split into full pieces and a remainder. Rows with a null id
    are dropped, and duplicate ids keep the greatest text. Other columns are ignored; empty input returns no rows.
    ``tokenizer_path`` is a ``tokenizers`` file that only needs to be readable on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, data, bounds in _Encoder(tokenizer_json.value).encode(
            iter_text_chunks(batches)
        ):
            ids = np.frombuffer(data, TOKEN_ID_DTYPE)
            bounds = bounds // TOKEN_ID_DTYPE.itemsize
            yield _split_into_pieces(
                doc_ids,
                np.insert(ids, bounds[1:], eos_token_id),
                np.diff(bounds) + 1,
                capacity,
            )

    texts = deduplicate_by_id(
        limit_arrow_batch_size(docs).select(F.col("doc_id").cast("bigint"), "text")
    )
    return texts.mapInArrow(
        tokenise_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _split_into_pieces(
    doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // capacity)
    piece_indices = positions_in_runs(piece_counts)
    piece_lengths = np.minimum(
        np.repeat(lengths, piece_counts) - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": _serialise_token_ids(ids, piece_lengths).cast(pa.binary()),
        }
    )


class _Encoder:
    """Per-task tokenizer wrapper. Encodes each distinct word only once if words are tokenised independently."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        text_ids, *word_ids = self._each_text(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        ).to_pylist()
        self.by_word = (
            text_ids == b"".join(word_ids)
            and word_ids == self._each_word(pa.array(_PROBE_TEXT.split())).to_pylist()
        )

    def encode(
        self, chunks: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, memoryview, np.ndarray]]:
        """Yield each chunk's ``doc_id`` values, concatenated token id bytes and per-text byte offsets."""
        text_chunks = (
            (chunk["doc_id"].to_numpy().copy(), chunk["text"].fill_null(""))
            for chunk in chunks
        )
        if not self.by_word:
            yield from (
                (doc_ids, *flatten_binary(self._each_text(texts.to_pylist())))
                for doc_ids, texts in text_chunks
            )
            return
        for group in batched(
            (
                (doc_ids, *_dictionary_encode_words(texts))
                for doc_ids, texts in text_chunks
            ),
            _CHUNKS_PER_VOCABULARY,
        ):
            unified = (
                pa.chunked_array([words for _, words, _ in group])
                .unify_dictionaries()
                .chunks
            )
            ids_by_word = self._each_word(unified[0].dictionary)
            for (doc_ids, _, text_bounds), words in zip(group, unified, strict=True):
                data, word_bounds = flatten_binary(ids_by_word.take(words.indices))
                yield doc_ids, data, word_bounds[text_bounds]

    def _each_text(self, texts: list[str]) -> pa.Array:
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.large_binary(),
        )

    def _each_word(self, words: pa.Array) -> pa.Array:
        """Encode words in batches to amortise call overhead, mapping tokens back to words by offset."""
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        token_counts = [np.empty(0, np.int64)]
        starts = sizes_to_bounds(pc.utf8_length(words).to_numpy() + 1)
        batch_bounds = [*range(0, len(words), _WORDS_PER_CALL), len(words)]
        for (first, end), line in zip(
            pairwise(batch_bounds),
            pc.binary_join(pa.ListArray.from_arrays(batch_bounds, words), " "),
        ):
            encoding = self.tokenizer.encode(line.as_py(), add_special_tokens=False)
            word_ends = starts[first + 1 : end + 1] - starts[first] - 1
            word_indices = word_ends.searchsorted(
                [start for start, _ in encoding.offsets], "right"
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            token_counts.append(np.bincount(word_indices, minlength=end - first))
        return _serialise_token_ids(np.concatenate(ids), np.concatenate(token_counts))


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and per-text word offsets.

    Only these, not the texts, stay in memory while a vocabulary is built.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.flatten().dictionary_encode(), sizes_to_bounds(
        word_lists.value_lengths().to_numpy()
    )


def _serialise_token_ids(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(sizes_to_bounds(sizes) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
