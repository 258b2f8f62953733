"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words, words_of
from tests.support import assert_matches_sql, rows_of, get_sample_dir
from tillhouse.llm import jobs, sql
from tillhouse.llm.jaccard import join
from tillhouse.llm.jaccard.count_tree import CountTree, build_count_vectors
from tillhouse.llm.jaccard.join import (
    drop_near_duplicates,
    jaccard_join,
    find_similarity_components,
)
from tillhouse.llm.jaccard.neighbourhoods import build_neighbourhoods
from tillhouse.llm.jaccard.shingles import SimilarityConfig


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 2)
        )
    return words


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate star and chain clusters of edited texts, both above and below the similarity threshold.

    Also includes texts that share a passage, exact duplicates and edge cases.
    """
    rng, texts = random.Random(seed), []
    for length, num_variants in [
        (6, 8),
        (12, 12),
        (40, 30),
        (90, 50),
        (300, 20),
        (3000, 3),
    ]:
        base = chained = random_words(rng, length)
        for _ in range(num_variants):
            chained = apply_random_edits(rng, chained, 1 + length // 60)
            texts += [
                apply_random_edits(rng, base, rng.randint(0, 1 + length // 30)),
                chained,
            ]
    passage = random_words(rng, 60)
    texts += [random_words(rng, rng.randint(1, 25)) + passage for _ in range(40)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    texts += ["a b c d e f g", "a b c d e f g h", "la " * 6, "la " * 99]
    return rng.sample(texts, len(texts))


def brute_force_jaccard_join(
    texts: list[str | None], similarity: SimilarityConfig
) -> tuple[list[set], list[tuple]]:
    shingle_size = similarity.words
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    pair_sizes = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return shingle_sets, [
        (a, b, overlap, total - overlap)
        for a, b, overlap, total in pair_sizes
        if overlap and 100 * overlap >= similarity.percent * (total - overlap)
    ]


@pytest.mark.parametrize(
    "similarity, tile_size",
    [
        (SimilarityConfig(), 1000),
        (SimilarityConfig(), 6),
        (SimilarityConfig(2, 40), 25),
    ],
)
def test_components_match_brute_force_reference(spark, similarity, tile_size):
    texts = generate_near_duplicates(tile_size)
    shingle_sets, edges = brute_force_jaccard_join(texts, similarity)
    components = list(range(len(texts)))
    for a, b, *_ in edges:
        low, high = sorted((components[a], components[b]))
        components = [
            low if component == high else component for component in components
        ]
    result_df = find_similarity_components(
        make_documents_df(spark, texts), similarity, tile_size
    )
    assert rows_of(result_df.drop("set_id")) == [
        (n, len(shingle_sets[n]), components[n]) for n in range(len(texts))
    ]


def test_finds_all_similar_pairs_with_broadcast_disabled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.corpus.BROADCAST_VALUES", -1)
    texts = generate_near_duplicates(1)
    shingle_sets, edges = brute_force_jaccard_join(texts, SimilarityConfig())
    join_result = jaccard_join(make_documents_df(spark, texts), tile_size=20)
    assert rows_of(join_result.pairs) == [
        edge
        for edge in edges
        if all(
            shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in edge[:2]
        )
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    assert rows_of(join_result.link_counts()) == [
        (n, degrees[n]) for n in range(len(texts))
    ]


def test_count_tree_yields_exactly_the_pairs_whose_overlap_bound_meets_threshold():
    similarity = SimilarityConfig()
    vectors = build_count_vectors(
        [
            shingles
            for shingles in similarity.sets(pa.array(generate_near_duplicates(2)))
            if len(shingles)
        ]
    )
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(vectors)), 2)
        if similarity.reached(
            np.minimum(vectors[a], vectors[b]).sum(),
            vectors[a].sum() + vectors[b].sum(),
        )
    }

    def get_candidate_pairs(left, right):
        return sorted(
            tuple(sorted(pair))
            for batch in left.join(right, similarity)
            for pair in zip(*batch)
        )

    full_tree, left_tree, right_tree = (
        CountTree(vectors, np.arange(*span))
        for span in [(0, len(vectors)), (0, 21), (21, len(vectors))]
    )
    assert (
        get_candidate_pairs(full_tree, full_tree) == sorted(expected_pairs)
        and len(expected_pairs) < len(vectors) ** 2 / 20
    )
    assert get_candidate_pairs(left_tree, right_tree) == sorted(
        (a, b) for a, b in expected_pairs if a < 21 <= b
    )


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of texts sent to the comparison tasks in each pass."""
    counts, original_search = [], join._search
    monkeypatch.setattr(
        join,
        "_search",
        lambda tiled_df, *args: counts.append(tiled_df.count())
        or original_search(tiled_df, *args),
    )
    return counts


def test_large_near_duplicate_cluster_avoids_pairwise_tile_comparison(spark, sent):
    base = " ".join(random_words(random.Random(3), 80))
    result_df = find_similarity_components(
        make_documents_df(spark, [f"{base} end{n}" for n in range(3000)]), tile_size=100
    )
    assert rows_of(result_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(sent) < 3 * 3000


def test_texts_dominated_by_shared_passage_avoid_pairwise_tile_comparison(spark, sent):
    rng = random.Random(5)
    passage = random_words(rng, 64)
    texts = [
        " ".join(passage + [f"own{n}x{k}" for k in range(5 + n % 50)])
        for n in range(3000)
    ]
    result_df = find_similarity_components(
        make_documents_df(spark, texts), tile_size=100
    )
    assert rows_of(result_df, "doc_id", "component_id") == [
        (n, 0 if n % 50 <= 10 else n) for n in range(3000)
    ]
    assert sum(sent[1:]) < 3000


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = random.Random(4)
    footer = random_words(rng, 40)
    docs = make_documents_df(
        spark, [" ".join(random_words(rng, 164) + footer) for _ in range(300)]
    ).select("doc_id", "text")
    assert build_neighbourhoods(
        docs, docs.select("doc_id", F.lit(200).alias("n_shingles")), SimilarityConfig()
    ).isEmpty()


def test_handles_duplicate_ids_null_ids_and_very_long_texts(spark):
    long_text = " ".join(map(str, range(300_000)))
    docs = make_documents_df(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (2, ""),
            (2, f"{long_text} more"),
            (None, long_text),
            (3, None),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (rows_of(deduplicated_df, "doc_id"), deduplicated_df.columns) == (
        [(1,), (3,), (4,)],
        docs.columns,
    )


def test_empty_table_has_no_components(spark):
    assert find_similarity_components(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_sql(
        jobs.near_duplicate_components(spark, data_dir),
        sql.SIMILARITY_COMPONENTS_SQL,
        data_dir,
    )
