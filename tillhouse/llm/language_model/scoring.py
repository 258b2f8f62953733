"""Distributed language model training and full-text scoring.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended; a null or empty text
has only that token. Each token is represented by a 64-bit hash, and training counts are exact. Counts of the most
frequent tokens are sent to every task, which also keeps hot keys out of all shuffles; the other counts are joined.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import limit_arrow_batch_size, deduplicate_by_id
from tillhouse.llm.language_model.maxent import (
    RARE_BUCKETS,
    ModelShape,
    Vocabulary,
    compute_context_gains,
    run_gradient_descent,
    tokenise,
    make_aligned_copy,
)
from tillhouse.llm.words import find_run_bounds, segment_sums, iter_text_chunks
from tillhouse.sources.storage import materialize

_NUM_BLOCKS = 1024
_CHUNKS_PER_COUNT = 48
# A task's weight delta is as large as the model regardless of its input size, so small partitions are coalesced.
_TOKENS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` is a materialized table of every training ``token``; ``vocabulary`` and ``weights`` are bounded in size.
    """

    counts: DataFrame
    train_tokens: int
    total_mass: float
    vocabulary: Vocabulary
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    shape: ModelShape = ModelShape(),
    common_tokens: int = 1 << 18,
    num_shards: int = 2,
    rate: float = 0.3,
) -> LanguageModel:
    """Train on the full text of every document in one pass, using iterative parameter mixing (McDonald et al., 2010).

    Documents are hashed into ``num_shards`` shards. For each shard in turn, every task runs gradient descent on its
    partition starting from the current weights, and the resulting deltas are averaged. The weights therefore depend
    slightly on the partitioning; the counts do not.

    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text. If the input is empty,
    every token is unknown and has probability 1.
    """
    texts = deduplicate_by_id(limit_arrow_batch_size(docs).select("doc_id", "text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token bigint, count bigint")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    train_tokens, num_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    total_mass = train_tokens + shape.smoothing * (num_distinct + 1)

    common = _most_frequent_tokens(counts, common_tokens)
    rare = _count_rare_by_bucket(
        counts,
        int(common["count"].to_numpy().min(initial=train_tokens + 1)),
        shape.smoothing,
    )
    vocabulary = Vocabulary(
        shape, common["token"].to_numpy(), common["count"].to_numpy(), rare
    )
    weights = shape.zero_weights()
    num_tasks = max(
        train_tokens // num_shards // _TOKENS_PER_TASK,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    for shard_index in range(num_shards):
        shard = texts.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)) == shard_index
        ).coalesce(num_tasks)
        train_fn = partial(
            _train_partition, vocabulary, weights, rate / (shard_index + 1)
        )
        deltas = shard.mapInArrow(
            train_fn, "block bigint, rows binary, visits binary, change binary"
        )
        mean_deltas = deltas.groupBy("block").applyInArrow(
            _make_update_averager(shape), "block bigint, change binary"
        )
        for block, delta in mean_deltas.collect():
            weights.reshape(_NUM_BLOCKS, -1)[block] += np.frombuffer(delta, np.float16)
    return LanguageModel(counts, train_tokens, total_mass, vocabulary, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``score`` is the log10 probability of the full text, without truncation, and ``base_score`` is the same quantity
    under the smoothed unigram model. Rows with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text. Other columns are ignored. Empty input returns no rows.
    """
    texts = deduplicate_by_id(
        limit_arrow_batch_size(docs).select(F.col("doc_id").cast("bigint"), "text")
    )
    schema = (
        "doc_id bigint, n_tokens bigint, n_common bigint, log_counts double, gain double, "
        "rare array<struct<token bigint, gain float>>"
    )
    partial_scores = materialize(
        texts.mapInArrow(partial(_scan, model.vocabulary, model.weights), schema)
    )

    # The scan scored every rare token as unknown. Add a correction for those seen in training.
    smoothing = model.vocabulary.shape.smoothing
    known_rare_tokens = partial_scores.select("doc_id", F.inline("rare")).join(
        model.counts, "token"
    )
    corrections = known_rare_tokens.groupBy("doc_id").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") / smoothing + 1)).alias("correction"),
        F.sum("gain").alias("rare_gain"),
    )
    base_score = (
        F.col("log_counts")
        + F.zeroifnull("correction")
        - F.col("n_tokens") * F.log10(F.lit(model.total_mass))
    )
    score = base_score + F.col("gain") + F.zeroifnull("rare_gain")
    return partial_scores.join(corrections, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.zeroifnull("n_rare")).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parts in batched(
        (tokenise(chunk["text"]).hashes for chunk in iter_text_chunks(batches)),
        _CHUNKS_PER_COUNT,
    ):
        tokens = np.concatenate(parts).view(np.int64)
        tokens.sort()
        run_bounds = find_run_bounds(tokens)
        yield pa.record_batch(
            {"token": tokens[run_bounds[:-1]], "count": np.diff(run_bounds)}
        )


def _most_frequent_tokens(counts: DataFrame, max_tokens: int) -> pa.Table:
    """Return the tokens above the lowest count threshold that keeps at most ``max_tokens`` of them.

    The threshold comes from a histogram of counts, which avoids sorting the full vocabulary.
    """
    tokens_by_count = counts.groupBy("count").agg(F.count("*").alias("tokens"))
    histogram = tokens_by_count.orderBy(F.desc("count")).limit(max_tokens + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) > max_tokens
    ]
    common = counts.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return common.sort_by([("count", "descending"), ("token", "ascending")])


def _count_rare_by_bucket(
    counts: DataFrame, threshold: int, smoothing: float
) -> pd.Series:
    """Sum smoothed counts by hash bucket for tokens whose count is below ``threshold``."""
    buckets = counts.where(F.col("count") < threshold).groupBy(
        F.pmod("token", F.lit(RARE_BUCKETS)).alias("bucket")
    )
    masses = (
        buckets.agg(F.sum(F.col("count") + smoothing).alias("mass"))
        .toArrow()
        .sort_by("bucket")
    )
    return pd.Series(masses["mass"].to_numpy(), masses["bucket"].to_numpy())


def _train_partition(
    vocabulary: Vocabulary,
    start: np.ndarray,
    rate: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition from the ``start`` weights and yield float16 deltas of the updated rows, by block."""
    weights = make_aligned_copy(start)
    update_counts = np.zeros(len(start), np.int64)
    for chunk in iter_text_chunks(batches):
        run_gradient_descent(
            vocabulary, weights, update_counts, tokenise(chunk["text"]), rate
        )

    updated_rows = np.flatnonzero(update_counts)
    blocks, rows = np.divmod(updated_rows, len(start) // _NUM_BLOCKS)
    bounds = find_run_bounds(blocks)
    delta = (weights[updated_rows] - start[updated_rows]).astype(np.float16)
    columns = {
        "rows": rows.astype(np.int32),
        "visits": update_counts[updated_rows].astype(np.float32),
        "change": delta,
    }
    serialized = {
        name: pa.array(
            [column[first:end].tobytes() for first, end in zip(bounds, bounds[1:])],
            pa.binary(),
        )
        for name, column in columns.items()
    }
    yield pa.record_batch({"block": blocks[bounds[:-1]]} | serialized)


def _make_update_averager(shape: ModelShape):
    """Return a function that computes a streaming average of a block's deltas, weighted by per-row update counts."""

    def average(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sums = np.zeros(((1 << shape.hash_bits) // _NUM_BLOCKS, shape.classes))
        total_counts = np.zeros((len(weighted_sums), 1))
        for update in (update for batch in batches for update in batch.to_pylist()):
            rows = np.frombuffer(update["rows"], np.int32)
            counts = np.frombuffer(update["visits"], np.float32)[:, None]
            weighted_sums[rows] += counts * np.frombuffer(
                update["change"], np.float16
            ).reshape(len(rows), -1)
            total_counts[rows] += counts
        mean_delta = (weighted_sums / np.maximum(total_counts, 1)).astype(np.float16)
        yield pa.record_batch(
            {"block": [key[0].as_py()], "change": [mean_delta.tobytes()]}
        )

    return average


def _scan(
    vocabulary: Vocabulary, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial score from the in-memory vocabulary and weights, along with its ``rare`` tokens."""
    weights = make_aligned_copy(weights)
    log_counts = np.log10(vocabulary.counts + vocabulary.shape.smoothing)
    for chunk in iter_text_chunks(batches):
        tokens = tokenise(chunk["text"])
        vocab_indices = vocabulary.find(tokens)
        rare = np.flatnonzero(vocab_indices < 0)
        rare_bounds = np.searchsorted(rare, tokens.bounds)
        gains = compute_context_gains(vocabulary, weights, tokens, vocab_indices)
        gains_if_seen = compute_context_gains(
            vocabulary,
            weights,
            tokens,
            vocabulary.leaves_if_seen(tokens, vocab_indices),
            rare,
        )
        rare_cols = [
            tokens.hashes[rare].view(np.int64),
            (gains_if_seen - gains[rare]).astype(np.float32),
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_common": np.diff(tokens.bounds - rare_bounds),
                "log_counts": segment_sums(log_counts[vocab_indices], tokens.bounds),
                "gain": segment_sums(gains, tokens.bounds),
                "rare": pa.ListArray.from_arrays(
                    rare_bounds,
                    pa.StructArray.from_arrays(rare_cols, ["token", "gain"]),
                ),
            }
        )
