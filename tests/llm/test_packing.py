"""Tests for sequence packing: token ids round-trip exactly, and lower bounds hold against optimal packings."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import make_df, rows_of, get_sample_dir
from tillhouse.llm import jobs
from tillhouse.llm.packing.bins import best_fit_decreasing, bin_count_lower_bound
from tillhouse.llm.packing.pieces import tokenise_into_pieces
from tillhouse.llm.packing.sequences import assemble_sequences, pack_pieces


def get_tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(
    texts: list[str | None], tokenizer_path: str, capacity: int
) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity].tobytes(),
        )
        for doc_id, ids in enumerate(
            np.array([*encoding.ids, 0], "<u4") for encoding in encodings
        )
        for start in range(0, len(ids), capacity)
    ]


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows_of(
        placements, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and end <= capacity
    return len(sequences)


def make_pieces_df(spark, lengths):
    columns = dict.fromkeys(["doc_id", "piece", "length"], "bigint")
    return make_df(spark, columns, [(n, 0, size) for n, size in enumerate(lengths)])


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@given(st.data(), st.sampled_from([1, 7, 12, 30]))
@settings(deadline=None, database=None, max_examples=300)
def test_lower_bound_never_exceeds_optimum(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= brute_force_min_bins(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(100, 34), 100) == 50
    assert bin_count_lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_best_fit_selects_fullest_bin_with_enough_space():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 5, 0])


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packing(spark, name):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, rng.randrange(40))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    texts += [
        "a " * 31,
        "a " * 32,
        "ΟΔΟΣ e ́ it 's <|endoftext|>x\x1cy\x85z  12's İ",
        "very long " * 9000,
    ]
    pieces = tokenise_into_pieces(
        make_documents_df(spark, texts), get_tokenizer_path(name), 32, 0
    )
    expected = reference_pieces(texts, get_tokenizer_path(name), 32)
    assert rows_of(pieces) == expected

    placements = pack_pieces(pieces.drop("ids"), 32)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(pieces, placements).collect()
    }
    assert validate_and_count_sequences(placements, 32) == len(sequences)
    placement_rows = rows_of(
        placements, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    assert [
        sequences[n][4 * offset : 4 * (offset + length)]
        for _, _, n, offset, length in placement_rows
    ] == [ids for *_, ids in expected]


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    pieces = make_pieces_df(spark, random.Random(2).choices(range(20, 50), k=3000))
    baseline, exchanged = (
        pack_pieces(pieces, 100, exchanges, pieces_per_partition=60)
        for exchanges in (0, 3)
    )
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )
    assert rows_of(exchanged, *pieces.columns) == rows_of(pieces)


def test_certified_partitions_are_not_repacked(spark):
    pieces = make_pieces_df(spark, random.Random(3).choices(range(1, 101), k=3000))
    baseline, exchanged = (
        pack_pieces(pieces, 100, exchanges, pieces_per_partition=60)
        for exchanges in (0, 3)
    )
    assert set() < set(rows_of(baseline.filter("certified"))) < set(rows_of(exchanged))


def test_handles_edge_case_rows_and_rejects_invalid_lengths(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (2, "b b"), (None, "a")]
    )
    assert rows_of(jobs.build_packing_layout(docs), "doc_id", "length", "offset") == [
        (1, 2, 3),
        (2, 3, 0),
    ]
    assert jobs.build_packing_layout(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df(spark, [None, 0, 5, 11]), 10)


def test_job_packs_with_minimal_padding(spark):
    layout = jobs.sequence_layout(spark, get_sample_dir("sf0.01"))
    texts = [
        text
        for _, text in rows_of(
            jobs.read_documents(spark, get_sample_dir("sf0.01")), "doc_id", "text"
        )
    ]
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(texts, get_tokenizer_path(), 2048)
    ]
    assert (
        rows_of(layout, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        validate_and_count_sequences(layout, 2048)
        <= 1.005 * sum(piece[3] for piece in expected) / 2048
    )
