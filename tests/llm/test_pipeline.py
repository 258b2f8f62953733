"""Tests that each pipeline stage removes exactly the records seeded for it. The insults are synthetic test data."""

import random
import zlib

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, write_corpus
from tests.support import rows_of
from tillhouse.llm.corpus import read_table
from tillhouse.llm.jobs import build_sequences
from tillhouse.sources.storage import materialize


def test_each_stage_filters_output_of_previous_stage(spark, tmp_path):
    rng = random.Random(1)
    texts = dict(enumerate(" ".join(random_words(rng, 60)) for _ in range(60)))
    benchmark_text = " ".join(random_words(rng, 20))
    footer = "Subscribe to our letter"
    texts |= {n: f"{texts[n]} numbskull" for n in range(10)}
    texts |= {n: f"{texts[n]}\n{footer}" for n in (5, *range(10, 20))} | {20: footer}
    texts |= {
        21: texts[11].split("\n")[0],
        22: f"{texts[23]} more",
        24: texts[0].removesuffix(" numbskull"),
    }
    texts |= (
        {25: f"{texts[25]} {benchmark_text}"}
        | dict(enumerate(EDGE_CASE_TEXTS[:4], start=60))
        | {64: "very long " * 5000}
    )
    rows = [
        (n, text, None, None, text and len(text) or None) for n, text in texts.items()
    ]
    labels = [(n, None, int(n < 10)) for n in range(1, 60)]
    rows += [rows[30], (None, "nameless", None, None, None)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    original = read_table(spark, data_dir, "documents")
    docs, input_ids, removed_by_stage = (
        original.selectExpr("*", "1 AS score", "1 AS n_dropped"),
        set(texts),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        output_ids = {doc_id for (doc_id,) in rows_of(docs, "doc_id")} - {None}
        input_ids, removed_by_stage[name] = output_ids, sorted(input_ids - output_ids)
        if name != "packing":
            assert (
                docs.dtypes == original.dtypes
                and docs.filter("n_chars <> length(text)").isEmpty()
            )
        if name == "line_dedup":
            assert rows_of(docs.filter(docs.text.contains(footer)), "doc_id") == [(10,)]
    assert removed_by_stage == {
        "toxicity": list(range(10)),
        "line_dedup": [20],
        "jaccard_join": [21, 23],
        "decontamination": [25],
        "packing": [],
    }


def test_deduplicates_shared_passages_and_near_duplicate_documents(spark, tmp_path):
    rng = random.Random(3)
    passage, first, second, ending = (
        " ".join(random_words(rng, n_words)) for n_words in (60, 120, 120, 10)
    )
    texts = [
        f"{first}\n{passage}",
        f"{second}\n{passage}\n{ending}",
        f"{second}\n{passage}\nanother ending",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, None, len(text)) for n, text in enumerate(texts)],
    )
    expected = [
        (n, text, len(text)) for n, text in enumerate([texts[0], f"{second}\n{ending}"])
    ]
    assert (
        rows_of(
            corpus_pipeline.clean_documents(spark, data_dir),
            "doc_id",
            "text",
            "n_chars",
        )
        == expected
    )


def test_sequences_of_cleaned_documents_match_layout(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        " ".join(random_words(rng, n_words)) for n_words in (5, 40, 200, 300, 350, 900)
    ]
    rows = [
        (n, text, None, None, None) for n, text in enumerate([*texts, texts[1], None])
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    sequences = dict(
        rows_of(
            build_sequences(corpus_pipeline.clean_documents(spark, data_dir)),
            "sequence_id",
            "ids",
        )
    )
    layout = corpus_pipeline.run(spark, data_dir).collect()
    assert {piece.doc_id for piece in layout} == {0, 1, 2, 3, 4, 5, 7}
    assert sum(map(len, sequences.values())) == 4 * sum(
        piece.length for piece in layout
    )
    for piece in layout:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
