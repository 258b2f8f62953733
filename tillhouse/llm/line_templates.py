"""Line deduplication using a log template tree.

As in Drain (He et al., 2017), each line is routed through a fixed-depth tree, first by token count and then by leading
tokens. Within a leaf, variable fields are replaced with wildcards. Drain finds them by comparing lines in arrival
order. This implementation uses frequency counts, so the result is independent of row order and partitioning.

A token's document frequency (``votes``) is the number of documents that contain it at the same position. A line's
support is its k-th highest token frequency, where k is the minimum number of fixed tokens in a template. To separate
templates that share a leaf, each line is assigned to a branch keyed by its first token whose frequency equals its
support. Frequencies are then recomputed per branch, and any token below its line's support is treated as variable,
regardless of its absolute frequency. Lines whose template recurs across documents are then dropped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    broadcast_if_small,
    limit_arrow_batch_size,
    deduplicate_by_id,
    estimate_num_partitions,
)
from tillhouse.llm.words import (
    SPLIT_ON_WHITESPACE_CASED,
    sizes_to_bounds,
    combine_hashes,
    mix64,
    positions_in_runs,
    find_run_bounds,
    split_words,
    segment_sums,
    iter_text_chunks,
)
from tillhouse.sources.storage import materialize

# To avoid skew, a leaf with more tokens than this, or more lines than the average partition, is processed with a
# distributed per-token aggregation instead of in a single task.
LEAF_TOKENS = 500_000
_FEW_LINES = 1000

# Each entry in a line's ``fields`` is a positive 31-bit token hash or one of these two wildcard sentinels.
_MASKED, _VARIED = 0, -1
# Tokens with these characters are numbers, timestamps, IDs, addresses or paths, and are masked before leaf assignment.
_MASK_TRIGGER_CHARS = b"0123456789@/"
_LINE_SCHEMA = "doc_id bigint, line_no int, leaf bigint, fields array<int>"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Tree depth and thresholds for detecting recurring templates.

    A template is recurring if it appears in at least ``min_documents`` distinct documents. At least ``fixed_percent``
    of its unmasked tokens must be fixed, and masked tokens must not outnumber fixed ones. This excludes prose that only
    shares a prefix, as well as rows of numbers. Lines longer than ``passage_tokens`` tokens are unlikely to repeat by
    chance, so they only need ``passage_documents`` documents. Lines of mostly masked tokens are compared verbatim, as
    templates without wildcards.
    """

    leading_tokens: int = 2
    min_documents: int = 5
    fixed_percent: int = 70
    passage_tokens: int = 50
    passage_documents: int = 2

    def fewest_documents(self, num_tokens: np.ndarray | Column) -> np.ndarray | Column:
        """Return the minimum document count for a line of this length to be considered recurring."""
        passage_threshold = min(self.passage_documents, self.min_documents)
        if isinstance(num_tokens, Column):
            return F.when(
                num_tokens > self.passage_tokens, passage_threshold
            ).otherwise(self.min_documents)
        return np.where(
            num_tokens > self.passage_tokens, passage_threshold, self.min_documents
        )

    def fewest_fixed(
        self, num_tokens: np.ndarray | Column, num_masked: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return the minimum number of fixed tokens required in a line."""
        min_fixed_x100 = self.fixed_percent * (num_tokens - num_masked)
        if isinstance(num_tokens, Column):
            return F.greatest(
                F.ceil(min_fixed_x100 / 100).cast("int"), num_masked, F.lit(1)
            )
        return np.maximum((min_fixed_x100 + 99) // 100, num_masked).clip(1)


def find_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    leaf_tokens: int = LEAF_TOKENS,
) -> DataFrame:
    """Return one row per line that matches a recurring template. Document IDs must be unique.

    The columns are ``doc_id``, ``line_no`` (zero-based), ``template_id``, ``wildcards`` (positions of the variable
    tokens), ``n_documents`` and ``is_first``, which marks the template's first line in the document with the smallest
    ID.
    """
    texts = limit_arrow_batch_size(docs).select(F.col("doc_id").cast("bigint"), "text")
    lines = texts.mapInArrow(partial(_assign_lines_to_leaves, tree), _LINE_SCHEMA)
    leaf_sizes = materialize(
        lines.groupBy("leaf").agg(
            F.count("*").alias("lines"), F.sum(F.size("fields")).alias("tokens")
        )
    )
    max_leaf_lines = max(
        (leaf_sizes.agg(F.sum("lines")).first()[0] or 0)
        // estimate_num_partitions(texts),
        _FEW_LINES,
    )
    large_leaves = leaf_sizes.filter(
        (F.col("tokens") > leaf_tokens) | (F.col("lines") > max_leaf_lines)
    ).select("leaf")
    num_large_leaves = large_leaves.count()
    large_leaves = broadcast_if_small(large_leaves, num_large_leaves)

    small_leaf_lines = (
        lines.join(large_leaves, "leaf", "left_anti")
        .repartition("leaf")
        .sortWithinPartitions("leaf")
    )
    templated_lines = small_leaf_lines.select(lines.columns).mapInArrow(
        partial(_generalise_small_leaves, tree), _LINE_SCHEMA
    )
    if num_large_leaves:
        templated_lines = templated_lines.union(
            _generalise_large_leaves(
                tree, materialize(lines.join(large_leaves, "leaf", "left_semi"))
            )
        )

    wildcards = F.filter(
        F.sequence(F.lit(0), F.size("fields") - 1),
        lambda pos: F.col("fields")[pos] <= _MASKED,
    )
    template_id = F.xxhash64("leaf", "fields").alias("template_id")
    min_docs = tree.fewest_documents(F.size("fields")).alias("fewest")
    instances = materialize(
        templated_lines.select(
            "doc_id", "line_no", template_id, wildcards.alias("wildcards"), min_docs
        )
    )
    templates = instances.groupBy("template_id", "fewest").agg(
        F.count_distinct("doc_id").alias("n_documents"),
        F.min(F.struct("doc_id", "line_no")).alias("first"),
    )
    recurring_templates = materialize(
        templates.filter("n_documents >= fewest").drop("fewest")
    )
    is_first = (F.struct("doc_id", "line_no") == F.col("first")).alias("is_first")
    return (
        instances.join(recurring_templates, "template_id")
        .select(*instances.columns, "n_documents", is_first)
        .drop("fewest")
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines that match recurring templates, and add ``n_lines`` and ``n_dropped`` columns.

    With ``keep_first``, the first occurrence of each template is kept so that heavily duplicated text is not lost
    entirely. Lines are split on line feeds, tokens on ASCII whitespace, and matching is case-sensitive. Blank lines and
    lines that repeat in fewer documents than the configured threshold are always kept. Null text stays null and has no
    lines. Long lines and texts are never truncated. Rows with null IDs are dropped, and duplicate IDs are resolved by
    keeping the greatest text. Other columns pass through unless their names collide with the added columns. Empty
    input produces empty output.
    """
    docs = deduplicate_by_id(docs).drop("n_lines", "n_dropped")
    recurring_lines = find_recurring_lines(docs, tree)
    lines_to_drop = (
        recurring_lines.filter(~F.col("is_first")) if keep_first else recurring_lines
    )
    dropped_by_doc = materialize(
        lines_to_drop.groupBy("doc_id").agg(F.collect_list("line_no").alias("dropped"))
    )
    dropped_by_doc = broadcast_if_small(
        dropped_by_doc, dropped_by_doc.agg(F.sum(F.size("dropped") + 1)).first()[0] or 0
    )

    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        dropped_by_doc, "doc_id", "left"
    )
    joined = joined.withColumn("lines", F.split("row.text", "\n"))
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(cleaned_text)
    return joined.select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        ),
        F.zeroifnull(F.array_size("lines")).cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
    )


def _assign_lines_to_leaves(
    tree: TemplateTreeConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each non-blank line with its fields and a leaf ID hashed from its token count and leading fields.

    A line with too many masked tokens for a template stays unmasked and shares its leaf only with exact duplicates.
    """
    for chunk in iter_text_chunks(batches):
        lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        lines_per_doc = lines.value_lengths().to_numpy()
        tokens = split_words(lines.flatten(), SPLIT_ON_WHITESPACE_CASED)
        hashes = tokens.hashes()
        is_masked = tokens.containing(_MASK_TRIGGER_CHARS)
        is_verbatim_line = 2 * segment_sums(is_masked, tokens.bounds) > tokens.per_text
        is_verbatim_token = np.repeat(is_verbatim_line, tokens.per_text)
        fields = np.where(
            is_masked & ~is_verbatim_token, _MASKED, np.maximum(hashes >> 33, 1)
        )
        leaf_ids = mix64(tokens.per_text.view(np.uint64))
        for pos in range(tree.leading_tokens):
            has_token = tokens.per_text > pos
            leaf_ids[has_token] = mix64(
                combine_hashes(
                    leaf_ids[has_token], fields[tokens.bounds[:-1][has_token] + pos]
                )
            )
        verbatim_lengths = tokens.per_text[is_verbatim_line]
        positional_hashes = mix64(
            combine_hashes(
                hashes[is_verbatim_token],
                positions_in_runs(verbatim_lengths).view(np.uint64),
            )
        )
        leaf_ids[is_verbatim_line] = segment_sums(
            positional_hashes, sizes_to_bounds(verbatim_lengths)
        )
        columns = {
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), lines_per_doc),
            "line_no": positions_in_runs(lines_per_doc).astype(np.int32),
            "leaf": leaf_ids.view(np.int64),
            "fields": pa.ListArray.from_arrays(tokens.bounds, fields.astype(np.int32)),
        }
        yield pa.record_batch(columns).filter(tokens.per_text > 0)


def _rebatch_by_leaf(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no leaf spans multiple batches. The input must be sorted by leaf."""
    pending = []
    for batch in batches:
        lines = pa.concat_batches([*pending, batch])
        last_leaf_start = int(find_run_bounds(lines["leaf"].to_numpy())[-2])
        yield lines[:last_leaf_start]
        pending = [lines[last_leaf_start:]]
    yield from pending


def _generalise_small_leaves(
    tree: TemplateTreeConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match a template, with variable fields replaced by wildcards."""
    for lines in _rebatch_by_leaf(batches):
        leaf_sizes = np.diff(find_run_bounds(lines["leaf"].to_numpy()))
        lines = lines.filter(
            np.repeat(leaf_sizes, leaf_sizes)
            >= tree.fewest_documents(_count_fields(lines))
        ).sort_by("doc_id")
        token_keys, doc_freqs, support = _count_votes(
            tree, lines, lines["leaf"].to_numpy().view(np.uint64)
        )
        lengths = _count_fields(lines)
        candidate_indices = np.flatnonzero(doc_freqs == np.repeat(support, lengths))
        branch_ids = mix64(
            token_keys[
                candidate_indices[
                    np.searchsorted(candidate_indices, sizes_to_bounds(lengths)[:-1])
                ]
            ]
        )
        has_min_support = support >= tree.fewest_documents(lengths)

        lines = lines.filter(has_min_support)
        lengths = lengths[has_min_support]
        _, doc_freqs, support = _count_votes(tree, lines, branch_ids[has_min_support])
        fields = lines["fields"].flatten().to_numpy()
        template_fields = np.where(
            (doc_freqs >= np.repeat(support, lengths)) | (fields == _MASKED),
            fields,
            np.int32(_VARIED),
        )
        template_fields = pa.ListArray.from_arrays(
            sizes_to_bounds(lengths), template_fields
        )
        yield lines.drop_columns("fields").append_column("fields", template_fields)


def _count_fields(lines: pa.RecordBatch) -> np.ndarray:
    return lines["fields"].value_lengths().to_numpy()


def _count_votes(
    tree: TemplateTreeConfig, lines: pa.RecordBatch, node_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's key and document frequency, and each line's support.

    A token's key is a hash of its node, position and value. Lines must be grouped by document.
    """
    lengths = _count_fields(lines)
    fields = lines["fields"].flatten().to_numpy()
    doc_ids = np.repeat(lines["doc_id"].to_numpy(), lengths)
    token_keys = combine_hashes(
        np.repeat(node_ids, lengths),
        (positions_in_runs(lengths) << 32 | fields).view(np.uint64),
    )

    order = np.argsort(token_keys, kind="stable")
    key_bounds = find_run_bounds(token_keys[order])
    is_first_in_doc = np.zeros(len(order) + 1, bool)
    is_first_in_doc[key_bounds] = is_first_in_doc[find_run_bounds(doc_ids[order])] = (
        True
    )
    doc_freqs = np.empty(len(order), np.int64)
    doc_freqs[order] = np.repeat(
        segment_sums(is_first_in_doc[:-1], key_bounds), np.diff(key_bounds)
    )
    doc_freqs[fields == _MASKED] = 0

    # Pack the line index into the high bits so that a single sort ranks the frequencies within every line.
    bounds = sizes_to_bounds(lengths)
    line_keys = np.arange(len(lengths)) << 32
    ranked = np.sort(np.repeat(line_keys, lengths) - doc_freqs)
    min_fixed = tree.fewest_fixed(lengths, segment_sums(fields == _MASKED, bounds))
    return token_keys, doc_freqs, line_keys - ranked[bounds[:-1] + min_fixed - 1]


def _generalise_large_leaves(tree: TemplateTreeConfig, lines: DataFrame) -> DataFrame:
    """Distributed equivalent of ``_generalise_small_leaves`` for leaves of any size.

    Frequencies are partially aggregated before the shuffle, and no leaf is collected into a single task.
    """
    leaf_lines = _join_votes(tree, lines.withColumn("node", F.col("leaf")))
    branch_pos = F.array_position("votes", F.col("support")) - 1
    branch_id = F.xxhash64("leaf", branch_pos, F.col("fields")[branch_pos]).alias(
        "node"
    )
    frequent_lines = leaf_lines.filter(
        F.col("support") >= tree.fewest_documents(F.size("fields"))
    )

    branch_lines = _join_votes(
        tree, materialize(frequent_lines.select(*lines.columns, branch_id))
    )
    is_fixed = F.zip_with(
        "votes",
        F.array_repeat("support", F.size("votes")),
        lambda doc_freq, support: doc_freq >= support,
    )
    template_fields = F.zip_with(
        "fields",
        is_fixed,
        lambda field, fixed: F.when(fixed | (field == _MASKED), field).otherwise(
            _VARIED
        ),
    )
    return branch_lines.select(
        "doc_id", "line_no", "leaf", template_fields.alias("fields")
    )


def _join_votes(tree: TemplateTreeConfig, lines: DataFrame) -> DataFrame:
    """Add token document frequencies (``votes``) per ``node`` and line ``support``. Expects materialized input."""
    tokens = lines.select(
        "doc_id",
        "line_no",
        "leaf",
        "node",
        F.posexplode("fields").alias("place", "field"),
    )
    is_masked = F.col("field") == _MASKED
    doc_counts = (
        tokens.filter(~is_masked)
        .groupBy("node", "place", "field")
        .agg(F.count_distinct("doc_id").alias("votes"))
    )
    doc_freq = (
        F.when(is_masked, 0).otherwise(F.coalesce("votes", F.lit(1))).alias("votes")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("place", "field", doc_freq)))
    lines_with_freqs = (
        tokens.join(
            materialize(doc_counts.filter("votes > 1")),
            ["node", "place", "field"],
            "left",
        )
        .groupBy("doc_id", "line_no", "leaf")
        .agg(
            sorted_tokens.alias("tokens"),
            tree.fewest_fixed(F.count("*"), F.count_if(is_masked)).alias(
                "fewest_fixed"
            ),
        )
        .withColumns({"fields": F.col("tokens.field"), "votes": F.col("tokens.votes")})
    )
    return lines_with_freqs.withColumn(
        "support", F.sort_array("votes", asc=False)[F.col("fewest_fixed") - 1]
    )
