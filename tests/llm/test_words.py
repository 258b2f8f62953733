"""Tests that vectorised word operations match the equivalent Python string operations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import lowercase_ascii, words_of
from tillhouse.llm.words import SPLIT_ON_PUNCTUATION, iter_chunk_slices, split_words

TEXTS = st.lists(
    st.none() | st.text("aAb1é.\x00 \n\t", max_size=40) | st.text("ab", max_size=30),
    max_size=12,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert actual.per_text.tolist() == [len(words_of(text)) for text in texts]
    hashes = actual.hashes().tolist()
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )
    assert actual.containing(b"1").tolist() == ["1" in word for word in expected]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_single_spacing_drops_ascii_punctuation(texts):
    expected = [
        " ".join(["", *re.findall("[a-z0-9é]+", lowercase_ascii(text)), ""]).encode()
        for text in texts
    ]
    assert (
        split_words(pa.array(texts, pa.string()), SPLIT_ON_PUNCTUATION).single_spaced()
        == expected
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_chunks_cover_every_text_exactly_once(texts):
    assert [
        text
        for chunk in iter_chunk_slices(pa.array(texts, pa.string()), 16)
        for text in texts[chunk]
    ] == texts
