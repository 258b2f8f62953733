"""Train a toxicity classifier on labelled documents and score full texts.

A text's terms are 64-bit hashes of its words and their stems (prefixes of four to seven bytes). Stems let the model
recognise word forms not seen in training. Words are split on any non-alphanumeric ASCII character.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    broadcast_if_small,
    limit_arrow_batch_size,
    deduplicate_by_id,
)
from tillhouse.llm.toxicity.machine import FactorizationMachine, TrainingConfig, fit
from tillhouse.llm.words import (
    SPLIT_ON_PUNCTUATION,
    iter_chunk_slices,
    mix64,
    find_run_bounds,
    split_words,
    iter_text_chunks,
)
from tillhouse.sources.storage import materialize

THRESHOLD = 0.5

_STEM_BYTES = range(4, 8)
# Feature values grow with how predictive a term is alone. This floor lets weak terms still contribute to interactions.
_MIN_FEATURE_VALUE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization ``machine`` and the hashed ``terms`` that are its features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty texts are scored as having no known terms."""

        def score_batch(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                self.machine.predict(*_vectorise_texts(texts[rows], self.terms))
                for rows in iter_chunk_slices(texts)
            ]
            return pa.array(np.concatenate([[], *chunk_scores]))

        return F.arrow_udf(score_batch, "double")(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    num_predictive_terms: int = 2048,
    num_common_terms: int = 128,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit the model on at most ``sample_size`` documents that have a ``toxic`` label, sampled by id hash.

    The features are the ``num_predictive_terms`` terms most associated with the label, plus the ``num_common_terms``
    terms found in the most toxic texts, which may matter only in pairwise interactions. Terms are counted on the
    cluster; these three limits bound the training data collected to the driver. Null labels and ids are ignored, and a
    document with several labels is toxic if any of them is. With no labelled documents, nothing is predicted toxic.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sampled_labels = broadcast_if_small(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size), sample_size
    )
    sample = deduplicate_by_id(
        materialize(
            limit_arrow_batch_size(docs)
            .select("doc_id", "text")
            .join(sampled_labels, "doc_id")
        )
    )
    terms, values = _select_features(sample, num_predictive_terms, num_common_terms)

    def vectorise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            feature_indices, bounds = _vectorise_texts(chunk["text"], terms)
            yield chunk.drop_columns("text").append_column(
                "present", pa.ListArray.from_arrays(bounds, feature_indices)
            )

    train_df = sample.select(F.col("doc_id").cast("bigint"), "toxic", "text")
    train_table = (
        train_df.mapInArrow(
            vectorise_batches, "doc_id bigint, toxic boolean, present array<int>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = train_table["present"].combine_chunks()
    is_toxic = train_table["toxic"].to_numpy()
    return ToxicityModel(
        terms,
        fit(
            features.flatten().to_numpy(),
            features.offsets.to_numpy(),
            is_toxic,
            values,
            training,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's text, returning ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5).

    Rows with null or duplicate ids are scored too. Other columns are ignored; empty input returns no rows.
    """
    scored = limit_arrow_batch_size(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, keeping all columns."""
    return limit_arrow_batch_size(docs).filter(model.score(F.col("text")) < THRESHOLD)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the hash and text index of every term occurrence."""
    words = split_words(texts, SPLIT_ON_PUNCTUATION)
    terms = [words.hashes()]
    text_indices = [words.owners]
    for stem_length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= stem_length)
        terms.append(mix64(words.read(words.starts[word_indices], stem_length)))
        text_indices.append(text_indices[0][word_indices])
    return pa.array(np.concatenate(terms).view(np.int64)), np.concatenate(text_indices)


def _deduplicate_terms_per_text(
    term_indices: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (term index, text index) pairs, sorted by text index."""
    pairs = np.sort(text_indices << 32 | term_indices)
    pairs = pairs[find_run_bounds(pairs)[:-1]]
    return pairs.astype(np.int32), pairs >> 32


def _vectorise_texts(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to sparse rows, returning feature indices and row offsets."""
    terms, text_indices = _extract_terms(texts)
    matches = pc.index_in(terms, pa.array(vocabulary, pa.int64()))
    feature_indices, text_indices = _deduplicate_terms_per_text(
        matches.drop_null().to_numpy(), text_indices[np.asarray(matches.is_valid())]
    )
    return feature_indices, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2 << 20):
        terms, text_indices = _extract_terms(chunk["text"])
        encoded = terms.dictionary_encode()
        term_indices, text_indices = _deduplicate_terms_per_text(
            encoded.indices.to_numpy(), text_indices
        )
        is_toxic = np.asarray(chunk["toxic"])[text_indices]
        toxic_freq, clean_freq = (
            np.bincount(term_indices[mask], minlength=len(encoded.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": encoded.dictionary, "in_toxic": toxic_freq, "in_clean": clean_freq}
        )


def _select_features(
    sample: DataFrame, num_predictive_terms: int, num_common_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and their feature values. Association is Dunning's log-likelihood ratio."""
    num_toxic, num_clean = sample.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    toxic_prior = (num_toxic + 1) / (num_toxic + num_clean + 2)
    partial_counts = sample.mapInArrow(
        _count_terms, "term bigint, in_toxic bigint, in_clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("in_toxic", "in_clean"))
    )
    toxic_freq = F.col("in_toxic")
    clean_freq = F.col("in_clean")
    doc_freq = toxic_freq + clean_freq

    def llr_component(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / doc_freq / expected_rate)
        ).otherwise(0.0)

    purity = F.greatest(
        (toxic_freq + toxic_prior) / (doc_freq + 2) - toxic_prior, F.lit(0.0)
    ) / (1 - toxic_prior)
    scored_terms = counts.filter(toxic_freq > 1).select(
        "term",
        F.greatest(purity**2, F.lit(_MIN_FEATURE_VALUE)).alias("value"),
        (
            llr_component(toxic_freq, toxic_prior)
            + llr_component(clean_freq, 1 - toxic_prior)
        ).alias("association"),
        "in_toxic",
    )
    predictive_terms = scored_terms.orderBy(F.desc("association"), "term").limit(
        num_predictive_terms
    )
    common_terms = scored_terms.orderBy(F.desc("in_toxic"), "term").limit(
        num_common_terms
    )
    selected = dict(
        sorted(
            (row.term, row.value)
            for row in predictive_terms.union(common_terms).collect()
        )
    )
    return np.array(list(selected), np.int64), np.array(list(selected.values()))
