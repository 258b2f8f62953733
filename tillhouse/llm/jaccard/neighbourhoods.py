"""Partition a corpus for the similarity join so that every similar pair shares at least one partition.

Count vectors alone cannot do this: unrelated texts of the same length cluster around one point, so bounding boxes over
thousands of texts all overlap. Partitioning instead applies lossless prefix filtering twice, for a threshold ``t``:

1. A set of ``n`` shingles shares at least ``t * n`` with any similar set. Its *sketch* drops the ``2/3 * t * n``
   shingles with the largest hashes, so the sketches of similar sets still share ``t * n / 3``.
2. Each sketch can therefore drop its ``t * n / 3 - 1`` most frequent shingles and still retain the rarest shared one.
   This prevents boilerplate from grouping unrelated texts.

Texts that retain the same shingle are assigned to the neighbourhood of the shortest among them, the *leader*.

Sketches halve the shuffle size, but a text that is more than half boilerplate must retain some of it. Using full sets
(``whole=True``) raises that fraction to ``t``. It also bounds the overlap by the rank of the rarest shared shingle, so
a text is excluded if that bound is too low to match even the leader.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import estimate_num_partitions
from tillhouse.llm.jaccard.shingles import SimilarityConfig
from tillhouse.llm.words import (
    mix64,
    positions_in_runs,
    find_run_bounds,
    iter_text_chunks,
)
from tillhouse.sources.storage import materialize

_SHINGLES_PER_TASK = 3_000_000
_CHUNK_BYTES = 8 << 20
# A shingle's key is its bucket plus 32 hash bits. Key collisions can only add candidates.
_POSTINGS_SCHEMA = "task int, bucket int, keys array<int>, doc_ids array<bigint>"


def build_neighbourhoods(
    texts: DataFrame,
    sizes: DataFrame,
    similarity: SimilarityConfig,
    whole: bool = False,
) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``n_shingles`` for each assignment of a text to a neighbourhood.

    Texts with no possible match are omitted. ``sizes`` is a materialized DataFrame with ``n_shingles`` for each
    ``doc_id`` in ``texts``.
    """
    thirds_left_out = 0 if whole else 2
    buckets = estimate_num_partitions(
        texts, sizes.agg(F.sum("n_shingles")).first()[0] or 0, _SHINGLES_PER_TASK
    )
    # A posting's target partition depends on its chunk, so the row order must be deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    postings = sorted_texts.mapInArrow(
        partial(_build_sketch_postings, similarity, thirds_left_out, buckets),
        _POSTINGS_SCHEMA,
    )
    shared_postings = materialize(
        postings.repartitionById(buckets, "task").mapInArrow(
            _filter_repeated_keys, "key bigint, doc_id bigint"
        )
    )

    frequent_keys = materialize(
        shared_postings.groupBy("key").count().filter("count > 2")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc_nulls_last("count"), "key"
    )
    rank, size = F.col("rank"), F.col("n_shingles")
    prefix_postings = materialize(
        shared_postings.join(frequent_keys, "key", "left")
        .withColumn("rank", F.row_number().over(frequency_window).cast("bigint"))
        .join(sizes, "doc_id")
        .filter(300 * rank >= (3 - thirds_left_out) * similarity.percent * size)
        .select("key", "doc_id", size, rank)
    )
    key_stats = prefix_postings.groupBy("key").agg(
        F.min(F.struct(size, "doc_id")).alias("first"), F.count("*").alias("n")
    )
    leaders = materialize(
        key_stats.filter("n > 1").selectExpr(
            "key", "first.doc_id leader", "first.n_shingles shortest"
        )
    )
    candidates = prefix_postings.join(leaders, "key")
    assignments = (
        candidates.filter(similarity.reached(rank, size + F.col("shortest")))
        if whole
        else candidates
    )
    return materialize(assignments.select("leader", "doc_id", size).distinct())


def _build_sketch_postings(
    similarity: SimilarityConfig,
    thirds_left_out: int,
    buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sketch keys and their document ids, packed into one row per chunk, bucket and task."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        sets = similarity.sets(chunk["text"])
        sketches = [
            shingles[
                : len(shingles)
                - thirds_left_out * similarity.percent * len(shingles) // 300
            ]
            for shingles in sets
        ]
        keys = (mix64(np.concatenate(sketches)) % (buckets << 32)).view(np.int64)
        doc_ids = np.repeat(
            chunk["doc_id"].to_numpy(), [len(sketch) for sketch in sketches]
        )

        # Two postings are enough to show that a key is shared, so salt the rest to spread hot keys across all tasks.
        key_order = np.argsort(keys)
        key_counts = np.diff(find_run_bounds(keys[key_order]))
        is_salted = np.empty(len(keys), bool)
        is_salted[key_order] = (positions_in_runs(key_counts) >= 2) & np.repeat(
            key_counts >= 4, key_counts
        )

        group_ids = (2 * (keys >> 32) + is_salted).astype(
            np.min_scalar_type(2 * buckets)
        )
        order = np.argsort(group_ids, kind="stable")
        bounds = find_run_bounds(group_ids[order])
        bucket, salt_flag = np.divmod(group_ids[order[bounds[:-1]]].astype(np.int64), 2)
        salt = int(keys.sum()) % buckets
        yield pa.record_batch(
            {
                "task": pa.array((bucket + salt_flag * salt) % buckets, pa.int32()),
                "bucket": pa.array(bucket, pa.int32()),
                "keys": pa.ListArray.from_arrays(bounds, keys[order].astype(np.int32)),
                "doc_ids": pa.ListArray.from_arrays(bounds, doc_ids[order]),
            }
        )


def _filter_repeated_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the postings whose key occurs more than once in the partition."""
    keys = [np.empty(0, np.int64)]
    doc_ids = [np.empty(0, np.int64)]
    for batch in batches:
        buckets = np.repeat(
            batch["bucket"].to_numpy().astype(np.int64), batch["keys"].value_lengths()
        )
        keys.append(buckets << 32 | batch["keys"].flatten().to_numpy().view(np.uint32))
        doc_ids.append(batch["doc_ids"].flatten().to_numpy())
    keys = np.concatenate(keys)
    doc_ids = np.concatenate(doc_ids)
    key_order = np.argsort(keys)
    key_counts = np.diff(find_run_bounds(keys[key_order]))
    repeated_indices = key_order[np.repeat(key_counts > 1, key_counts)]
    yield from pa.table(
        {"key": keys[repeated_indices], "doc_id": doc_ids[repeated_indices]}
    ).to_batches(1 << 16)
