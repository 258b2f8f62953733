"""Exact n-gram Jaccard similarity join using count-vector R-trees.

Documents with identical shingle sets are represented by the smallest id. The representatives are partitioned by
``build_neighbourhoods``, and each neighbourhood is split into *tiles* of bounded size. Each task indexes one or two
tiles as R-trees, joins the trees on the overlap bound, and verifies the candidate pairs against their full sets. No
step uses sampling or truncation.

For all operators in this module, a text that is null or has no words has no shingles and matches nothing. Rows with a
null id are dropped, and duplicate ids keep the maximum text. Other columns are ignored, and empty input produces empty
output. Texts are compared in full regardless of length.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    broadcast_if_small,
    limit_arrow_batch_size,
    deduplicate_by_id,
)
from tillhouse.llm.jaccard.count_tree import CountTree, build_count_vectors
from tillhouse.llm.jaccard.neighbourhoods import build_neighbourhoods
from tillhouse.llm.jaccard.shingles import SimilarityConfig
from tillhouse.llm.words import iter_text_chunks
from tillhouse.operators.graphs import connected_components
from tillhouse.sources.storage import materialize

# Target weight per tile. Each document has a weight of 1, plus 1 for every 4,000 shingles.
TILE_SIZE = 250

_WEIGHT_EXPR = "1 + n_shingles div 4000"
_LINK_SCHEMA = (
    "left_id bigint, right_id bigint, intersection_size bigint, union_size bigint"
)
_MERGE_EDGE_SCHEMA = "source bigint, target bigint"


class JaccardJoinResult(NamedTuple):
    """The output of ``jaccard_join``.

    ``members``: ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same non-empty shingle set.

    ``pairs``: ``left_id`` < ``right_id``, ``intersection_size`` and ``union_size`` for all similar representatives.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other documents similar to it, including duplicates."""
        doc_counts = materialize(
            self.members.groupBy("set_id").agg(F.count("*").alias("copies"))
        )
        directed_edges = self.pairs.selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (own, set_id)"
        )
        neighbour_counts = directed_edges.join(doc_counts, "set_id").selectExpr(
            "own AS set_id", "copies"
        )
        partial_counts = neighbour_counts.union(
            doc_counts.selectExpr("set_id", "copies - 1")
        )
        totals = materialize(
            partial_counts.groupBy("set_id").agg(F.sum("copies").alias("n_links"))
        )
        return self.members.join(totals, "set_id").select("doc_id", "n_links")


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct shingle sets. The output is quadratic in the near-duplicate group size."""
    members, assignments, texts = _prepare_join_inputs(docs, similarity)
    tiled = _replicate_to_tile_pairs(
        assignments.withColumns(
            {"component": F.col("doc_id"), "settled": F.lit(False)}
        ),
        tile_size,
    )
    return JaccardJoinResult(
        members,
        materialize(
            _search(
                tiled, texts, partial(_find_similar_pairs, similarity), _LINK_SCHEMA
            ).distinct()
        ),
    )


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``set_id``.

    The components are exactly those of ``jaccard_join``, but already connected pairs are not compared. A first pass
    compares only within overlapping tiles. This resolves every neighbourhood that fits in one tile, and connects a
    near-duplicate group of any size in linear time. ``_merge_across_tiles`` handles the rest.
    """
    members, assignments, texts = _prepare_join_inputs(docs, similarity)
    weights = assignments.groupBy("leader").agg(
        F.expr(f"sum({_WEIGHT_EXPR})").alias("weight")
    )
    oversized = materialize(weights.filter(F.col("weight") > tile_size))

    num_tiles = F.coalesce(F.ceil(2 * F.col("weight") / tile_size), F.lit(1))
    hashed_tiles = F.array_distinct(
        F.array(_assign_tile(num_tiles, 1), _assign_tile(num_tiles, 2))
    )
    assigned_tiles = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), num_tiles - 1)
    ).otherwise(hashed_tiles)
    overlapping_tiles = (
        assignments.join(oversized, "leader", "left")
        .withColumn("tile", F.explode(assigned_tiles))
        .selectExpr(
            "leader",
            "doc_id",
            "doc_id AS component",
            "tile",
            "tile AS low",
            "tile AS high",
        )
    )
    components = connected_components(
        _search(
            overlapping_tiles,
            texts,
            partial(_find_merge_edges, similarity),
            _MERGE_EDGE_SCHEMA,
        )
    )
    if not oversized.isEmpty():
        components = _merge_across_tiles(
            assignments.join(oversized, "leader", "left_semi"),
            texts,
            components,
            similarity,
            tile_size,
        )

    labelled = members.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "set_id").alias("component_id"),
        "set_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    duplicate_ids = materialize(
        find_similarity_components(docs, similarity)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def _prepare_join_inputs(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each shingle set's members, the representatives' neighbourhood assignments, and the assigned texts."""
    texts = deduplicate_by_id(
        limit_arrow_batch_size(docs).select(F.col("doc_id").cast("bigint"), "text")
    )

    def compute_fingerprints(batches):
        for chunk in iter_text_chunks(batches):
            sets = similarity.sets(chunk["text"])
            sizes = [len(shingles) for shingles in sets]
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_shingles": sizes, "digest": digests}
            )

    fingerprints = materialize(
        texts.mapInArrow(
            compute_fingerprints, "doc_id bigint, n_shingles bigint, digest binary"
        )
    )
    by_digest = fingerprints.filter("n_shingles > 0").groupBy("digest")
    duplicate_groups = materialize(
        by_digest.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter(
            "n > 1"
        )
    )
    members = materialize(
        fingerprints.join(duplicate_groups, "digest", "left").selectExpr(
            "doc_id", "n_shingles", "nvl(first, doc_id) AS set_id"
        )
    )

    duplicate_ids = members.filter("doc_id <> set_id").select("doc_id")
    representatives = texts.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    assignments = build_neighbourhoods(
        representatives, members.filter("doc_id = set_id").drop("set_id"), similarity
    )
    assigned_texts = texts.join(
        broadcast_if_small(assignments.select("doc_id")), "doc_id", "left_semi"
    )
    return members, assignments, materialize(assigned_texts)


def _assign_tile(num_tiles: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id", F.lit(salt)), num_tiles)


def _merge_across_tiles(
    assignments: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Merge components by comparing across the tiles of oversized neighbourhoods that are not yet connected.

    Members are first repartitioned on their full shingle sets, which separates those that only share a long passage.
    Members of a neighbourhood's largest component are marked ``settled`` and are not compared with each other.
    """

    def with_component(rows: DataFrame) -> DataFrame:
        joined = rows.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return materialize(
            joined.withColumn("component", F.coalesce("component", "doc_id"))
        )

    assignments = with_component(assignments)
    disconnected = (
        assignments.groupBy("leader")
        .agg(F.expr("min(component) < max(component) AS divided"))
        .filter("divided")
    )
    sizes = materialize(
        assignments.join(materialize(disconnected), "leader")
        .select("doc_id", "n_shingles")
        .distinct()
    )
    if sizes.isEmpty():
        return components
    assignments = with_component(
        build_neighbourhoods(
            texts.join(sizes, "doc_id", "left_semi"), sizes, similarity, whole=True
        )
    )

    component_sizes = assignments.groupBy("leader", "component").count()
    largest_components = materialize(
        component_sizes.groupBy("leader").agg(
            F.max(F.struct("count", "component")).alias("largest")
        )
    )
    flagged = assignments.join(largest_components, "leader").withColumn(
        "settled", F.expr("component = largest.component")
    )
    merge_edges = materialize(
        _search(
            _replicate_to_tile_pairs(flagged, tile_size),
            texts,
            partial(_find_merge_edges, similarity),
            _MERGE_EDGE_SCHEMA,
        )
    )
    return (
        components
        if merge_edges.isEmpty()
        else connected_components(merge_edges.union(components))
    )


def _replicate_to_tile_pairs(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each member to every (``low``, ``high``) pair containing its tile, unless both tiles are settled."""
    tile_counts = assignments.groupBy("leader").agg(
        F.expr(f"ceil(sum(IF(settled, 0, {_WEIGHT_EXPR})) / {tile_size})").alias(
            "open_tiles"
        ),
        F.expr(f"ceil(sum(IF(settled, {_WEIGHT_EXPR}, 0)) / {tile_size})").alias(
            "settled_tiles"
        ),
    )
    is_settled = F.col("settled")
    open_tiles = F.col("open_tiles")
    settled_tiles = F.col("settled_tiles")
    tile = F.when(is_settled, open_tiles + _assign_tile(settled_tiles)).otherwise(
        _assign_tile(open_tiles)
    )
    num_pairs = F.when(is_settled, open_tiles).otherwise(open_tiles + settled_tiles)
    return (
        assignments.join(materialize(tile_counts.filter("open_tiles > 0")), "leader")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_pairs - 1)))
        .selectExpr(
            "leader",
            "doc_id",
            "component",
            "tile",
            "least(tile, other) low",
            "greatest(tile, other) high",
        )
    )


def _search(
    tiled: DataFrame,
    texts: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        tiled.join(texts, "doc_id")
        .groupBy("leader", "low", "high")
        .applyInArrow(lambda rows: compare(rows), schema)
    )


def _find_candidate_pairs(
    similarity: SimilarityConfig, rows: pa.Table
) -> tuple[list[np.ndarray], Iterable[tuple]]:
    """Return the rows' shingle sets and batches of R-tree candidate pairs, within one tile or between two."""
    tiles = {rows["low"][0].as_py(), rows["high"][0].as_py()}
    indices_by_tile = [
        np.flatnonzero(rows["tile"].to_numpy() == tile) for tile in tiles
    ]
    if not all(len(indices) for indices in indices_by_tile):
        return [], []
    sets = similarity.sets(rows["text"].combine_chunks())
    vectors = build_count_vectors(sets)
    trees = [CountTree(vectors, indices) for indices in indices_by_tile]
    return sets, trees[0].join(trees[-1], similarity)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _find_similar_pairs(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    (sets, batches), doc_ids, matches = (
        _find_candidate_pairs(similarity, rows),
        rows["doc_id"].to_pylist(),
        [],
    )
    for left, right in (pair for batch in batches for pair in zip(*batch)):
        overlap = _intersection_size(sets[left], sets[right])
        total_size = len(sets[left]) + len(sets[right])
        if similarity.reached(overlap, total_size):
            matches.append(
                (
                    *sorted((doc_ids[left], doc_ids[right])),
                    overlap,
                    total_size - overlap,
                )
            )
    columns = np.array(matches, np.int64).reshape(-1, 4).T
    return pa.table(
        list(columns), names=["left_id", "right_id", "intersection_size", "union_size"]
    )


def _find_merge_edges(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    """Return edges from each merged component to the smallest component id it connects to within ``rows``."""
    (sets, batches), initial_labels = (
        _find_candidate_pairs(similarity, rows),
        rows["component"].to_numpy(),
    )
    labels = initial_labels.copy()
    for left_indices, right_indices in batches:
        labels_differ = labels[left_indices] != labels[right_indices]
        for left, right in zip(
            left_indices[labels_differ].tolist(), right_indices[labels_differ].tolist()
        ):
            low, high = sorted((labels[left], labels[right]))
            if low < high and similarity.reached(
                _intersection_size(sets[left], sets[right]),
                len(sets[left]) + len(sets[right]),
            ):
                labels[labels == high] = low
    return pa.table({"source": initial_labels, "target": labels}).filter(
        initial_labels != labels
    )
