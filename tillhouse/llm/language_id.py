"""Compression-based language identification: a text compresses best with a dictionary in its own language."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import broadcast_if_small, limit_arrow_batch_size
from tillhouse.llm.words import SPLIT_ON_PUNCTUATION, split_words, iter_text_chunks
from tillhouse.sources.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Scripts without spaces produce arbitrarily long letter sequences, so the length cap splits them into several words.
_WORD_PATTERN = r"[\p{L}\p{M}]{1,24}"
_LETTER_PATTERN = r"\p{L}"
_SEGMENT_BYTES = 2048


def train_dictionaries(
    labelled_docs: DataFrame,
    sample_per_language: int = 1000,
    words_per_language: int = 5000,
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary from the most frequent words of each ``lang``.

    The most frequent words come last, where references to them are cheapest to encode. Frequencies are computed over
    the full text of at most ``sample_per_language`` documents, sampled by the hash of ``doc_id``. Rows with a null
    language or no letters are ignored. To bound the model size, more than ``MAX_LANGUAGES`` languages raise
    ``ValueError``.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    valid_docs = valid_docs.select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    doc_keys = materialize(valid_docs.drop("text"))
    # Pre-filter to about twice the sample size, so the window does not shuffle a whole language into one task.
    keys_with_counts = doc_keys.join(
        materialize(doc_keys.groupBy("lang").count()), "lang"
    )
    candidates = keys_with_counts.filter(
        F.pmod("draw", "count") < 2 * sample_per_language
    )
    hash_rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_keys = candidates.select("lang", "draw", hash_rank.alias("turn")).filter(
        F.col("turn") <= sample_per_language
    )
    sample = valid_docs.join(
        broadcast_if_small(materialize(sample_keys)), ["lang", "draw"], "left_semi"
    )

    words = F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0))
    )
    counts = sample.select("lang", words.alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("rank", rank).filter(
        F.col("rank") <= words_per_language
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False)["word"], " "
    )
    dictionaries = (
        top_words.groupBy("lang").agg(content).orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(dictionaries) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {lang: f" {words} ".encode() for lang, words in dictionaries}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each row using only its full text.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``margin`` and ``lang_accepted``. ``lang_pred`` is the language with
    the smallest compressed size, with ties broken alphabetically. ``margin`` is the fraction of bytes saved over the
    second-best candidate, including a no-dictionary baseline. ``score`` increases with the margin from 0 towards 1.
    Predictions below ``min_margin`` are rejected: ``lang_accepted`` is ``und`` and ``score`` is below 0.5.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``dictionaries`` is empty. Rows
    with null or duplicate ids are processed normally. Other columns are ignored.
    """
    if min_margin <= 0:
        raise ValueError("the margin must be positive")
    dicts_bc = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items())) or {UNDETERMINED: b""}
    )

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(dicts_bc.value)
        compressors = [
            _create_compressor(content) for content in (*dicts_bc.value.values(), b"")
        ]
        for chunk in iter_text_chunks(batches):
            texts = split_words(
                pc.utf8_lower(chunk["text"]), SPLIT_ON_PUNCTUATION
            ).single_spaced()
            sizes = np.array(
                [
                    [_compressed_size(compressor, text) for text in texts]
                    for compressor in compressors
                ]
            )
            best_indices = sizes[:-1].argmin(axis=0)
            margins = np.maximum(
                1 - sizes[:-1].min(axis=0) / np.partition(sizes, 1, axis=0)[1], 0
            )
            columns = [
                chunk["doc_id"],
                chunk["has_letter"],
                languages.take(best_indices),
                pa.array(margins),
            ]
            yield pa.record_batch(columns, ["doc_id", "has_letter", "best", "saved"])

    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").rlike(_LETTER_PATTERN).alias("has_letter"),
        "text",
    )
    predictions = limit_arrow_batch_size(input_df).mapInArrow(
        classify, "doc_id long, has_letter boolean, best string, saved double"
    )
    lang = F.when(F.col("has_letter"), F.col("best")).otherwise(UNDETERMINED)
    margin = F.when(F.col("has_letter"), F.col("saved")).otherwise(0.0)
    return predictions.select(
        "doc_id",
        lang.alias("lang_pred"),
        (margin / (margin + min_margin)).alias("score"),
        margin.alias("margin"),
        F.when(margin >= min_margin, lang)
        .otherwise(UNDETERMINED)
        .alias("lang_accepted"),
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    """Return the total compressed size of the text, compressing each segment independently.

    Without segmenting, a long text would mostly match its own earlier content, shrinking every margin.
    """
    starts = range(0, len(text), _SEGMENT_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _SEGMENT_BYTES]))
        for start in starts
    )


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor tuned for short matches, since a text shares only single words with a dictionary."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=15,
        chain_log=16,
        search_log=3,
        min_match=4,
        write_content_size=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
