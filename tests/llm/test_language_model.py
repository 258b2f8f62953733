"""Tests for the language model: exact counts, normalised probabilities, and held-out scores against the unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words, words_of
from tests.support import assert_same_rows, rows_of, get_sample_dir
from tillhouse.llm import jobs
from tillhouse.llm.language_model.maxent import (
    ModelShape,
    compute_context_gains,
    tokenise,
    make_aligned_copy,
)
from tillhouse.llm.language_model.scoring import score_texts, train_language_model

WORDS = random_words(random.Random(0), 40)


def reference_base_scores(
    train_texts: list[str | None], eval_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.1) / total) for count in freqs),
        )
        for doc_id, freqs in enumerate(
            [counts[token] for token in [*words_of(text), None]] for text in eval_texts
        )
    ]


def generate_skip_gram_words(rng: random.Random) -> list[str]:
    """Interleave two runs of consecutive WORDS, so each word is determined only by the word two positions back."""
    starts = rng.randrange(40), rng.randrange(40)
    return [WORDS[(start + step) % 40] for step in range(15) for start in starts]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return train_language_model(
        make_documents_df(
            spark, [" ".join(generate_skip_gram_words(rng)) for _ in range(600)]
        )
    )


@pytest.mark.parametrize("common_tokens", [0, 5, 10_000])
def test_counts_are_exact_for_any_common_token_limit(spark, common_tokens):
    rng = random.Random(2)
    texts = [
        " ".join(
            rng.choices(WORDS, range(40), k=rng.randrange(30)) + random_words(rng, 1)
        )
        for _ in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS, "one unseen " * 150_000]
    trained = train_language_model(
        make_documents_df(spark, texts[:60]), common_tokens=common_tokens
    )
    assert len(trained.vocabulary.tokens) <= common_tokens
    scores = score_texts(make_documents_df(spark, texts), trained).collect()
    assert_same_rows(
        [row[:4] for row in scores], reference_base_scores(texts[:60], texts)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_next_token_probabilities_sum_to_one(model):
    context = f"{WORDS[3]} {WORDS[9]}"
    vocabulary = model.vocabulary
    tokens = tokenise(
        pa.array([f"{context} {next_word}" for next_word in [*WORDS, "unknown", ""]])
    )
    indices = vocabulary.find(tokens)
    unigram = (vocabulary.counts[indices] + 0.1) / model.total_mass
    probabilities = unigram * 10 ** compute_context_gains(
        vocabulary, model.weights.astype(np.float32), tokens, indices
    )
    next_token_probs = probabilities[tokens.bounds[:-1] + 2]
    assert next_token_probs.sum() == pytest.approx(1, abs=1e-4)
    assert next_token_probs[4] > 0.5


@pytest.mark.parametrize("common_tokens", [0, 10_000], ids=["all rare", "all common"])
def test_context_distinguishes_words_within_a_subclass(spark, common_tokens):
    rng = random.Random(4)
    docs = make_documents_df(
        spark, [" ".join(generate_skip_gram_words(rng)) for _ in range(600)]
    )
    trained = train_language_model(docs, ModelShape(classes=2), common_tokens)
    texts = [
        f"{WORDS[3]} {WORDS[9]} {next_word}" for next_word in [*WORDS, "unknown", ""]
    ]
    vocabulary = trained.vocabulary
    tokens = tokenise(pa.array(texts))
    leaves = vocabulary.leaves_if_seen(tokens, vocabulary.find(tokens))
    gains = compute_context_gains(
        vocabulary, trained.weights.astype(np.float32), tokens, leaves
    )
    counts = dict(trained.counts.collect())
    unigram = (
        np.array([counts.get(token, 0) + 0.1 for token in tokens.hashes.view(np.int64)])
        / trained.total_mass
    )
    next_token_probs = (unigram * 10**gains)[tokens.bounds[:-1] + 2]
    assert next_token_probs.sum() == pytest.approx(1, abs=1e-4)
    assert next_token_probs[4] > 0.5
    scores = (
        score_texts(make_documents_df(spark, texts), trained)
        .orderBy("doc_id")
        .collect()
    )
    expected = np.add.reduceat(gains, tokens.bounds[:-1])
    assert [row.score - row.base_score for row in scores] == pytest.approx(
        expected, abs=1e-4
    )


def test_unseen_text_has_lower_perplexity_ordered_than_shuffled(spark, model):
    rng = random.Random(3)
    words = generate_skip_gram_words(rng)
    docs = make_documents_df(
        spark, [" ".join(words), " ".join(rng.sample(words, len(words)))]
    )
    ordered, shuffled = score_texts(docs, model).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 4 and shuffled.perplexity > 30


def test_handles_duplicate_ids_null_ids_and_empty_input(spark, model):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (2, "b b"), (None, "a")]
    )
    untrained = train_language_model(make_documents_df(spark, []))
    assert rows_of(
        score_texts(docs, untrained), "doc_id", "n_tokens", "n_known", "score"
    ) == [
        (1, 2, 0, pytest.approx(0)),
        (2, 3, 0, pytest.approx(0)),
    ]
    assert score_texts(make_documents_df(spark, []), model).isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = [
        text
        for _, text in rows_of(
            jobs.read_documents(spark, get_sample_dir("sf0.01")), "doc_id", "text"
        )
    ]
    train_texts = [
        text for n, text in enumerate(texts) if zlib.crc32(str(n).encode()) % 10
    ]
    rows = jobs.document_likelihoods(spark, get_sample_dir("sf0.01")).collect()
    base_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    ]
    assert_same_rows(base_scores, reference_base_scores(train_texts, texts))
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8


@pytest.mark.parametrize("rows", [1, 1000, 1 << 17])
def test_aligned_copy_preserves_values_and_starts_on_a_cache_line(rows):
    weights = np.random.default_rng(0).normal(size=(rows, 32)).astype(np.float16)
    aligned = make_aligned_copy(weights)
    assert aligned.dtype == np.float32 and aligned.ctypes.data % 128 == 0
    assert np.array_equal(aligned, weights)
