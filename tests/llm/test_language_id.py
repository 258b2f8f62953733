"""Tests for language identification on held-out documents and edge cases."""

import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df
from tests.support import make_df, rows_of, get_sample_dir
from tillhouse.llm import jobs
from tillhouse.llm.language_id import identify_languages, train_dictionaries

SENTENCES = {
    "en": "The weather was pleasant, and the children walked through the village together.",
    "de": "Das Wetter war schön, und die Kinder gingen zusammen durch das Dorf.",
    "ru": "Погода была хорошая, и дети вместе гуляли по деревне.",
}


def make_labelled_df(spark, rows):
    return make_df(
        spark, {"doc_id": "bigint", "lang": "string", "text": "string"}, rows
    ).withColumn("draw", F.lit(0))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(n, *example) for n, example in enumerate(SENTENCES.items())] * 2
    return train_dictionaries(
        make_labelled_df(
            spark, [*rows, (7, None, "nameless"), (8, "xx", None), (None, "yy", "123")]
        )
    )


def test_accuracy_on_held_out_documents(spark):
    predictions_df = jobs.document_languages(spark, get_sample_dir("sf0.01"))
    rows = predictions_df.join(
        jobs.read_documents(spark, get_sample_dir("sf0.01")), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_rejects_low_margin_predictions_and_scores_full_text(spark, dictionaries):
    assert set(dictionaries) == set(SENTENCES)
    long_text = SENTENCES["en"] * 200 + SENTENCES["de"] * 30_000
    texts = [
        "THE CHILDREN!! WALKED!! TOGETHER!!",
        "ДЕТИ ГУЛЯЛИ ВМЕСТЕ",
        "qzx",
        long_text,
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, texts), dictionaries
    ).withColumn("sure", F.col("score") >= 0.5)
    assert rows_of(predictions_df, "doc_id", "lang_pred", "lang_accepted", "sure") == [
        (0, "en", "en", True),
        (1, "ru", "ru", True),
        (2, "de", "und", False),
        (3, "de", "de", True),
    ]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    docs = make_documents_df(
        spark, [None, "", " \n", "12 + 3 😀", (None, "?"), (1, "")]
    )
    assert (
        rows_of(identify_languages(docs, dictionaries), "lang_pred", "score")
        == [("und", 0.0)] * 6
    )


def test_empty_tables(spark, dictionaries):
    assert identify_languages(make_documents_df(spark, []), dictionaries).isEmpty()
    empty_dictionaries = train_dictionaries(make_labelled_df(spark, []))
    assert rows_of(
        identify_languages(make_documents_df(spark, ["words"]), empty_dictionaries),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
