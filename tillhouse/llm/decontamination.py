"""Detect benchmark passages in training texts with spaced-seed hashing, using only DataFrame functions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, where it tolerates substitutions.
Benchmark seeds are joined with the seeds at every corpus position, and each hit is then verified by comparing the
surrounding words. The masks form a lossless family (Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration",
2005): every overlap that would pass verification has a hit. Items too short for the masks are hashed in full.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import broadcast_if_small, deduplicate_by_id
from tillhouse.operators.combine import union_all
from tillhouse.sources.storage import materialize

# Number of seeds per broadcast, at about 300 bytes each. Larger benchmarks are joined one block at a time.
SEEDS_PER_BLOCK = 400_000

# Matches one character, plus combining marks, from a script written without spaces.
# The first range lets most texts skip the Unicode script lookups.
_UNSPACED_SCRIPT_PATTERN = (
    r"[[^\x00-\x{DFF}]&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\x{30FC}"
    r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]\p{M}*"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and seed masks for matching texts against benchmark items.

    A text overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches. An item
    with fewer words than the required number of matches must appear in full. An item with fewer than ``shortest_item``
    words counts as contamination only if those words total at least ``fewest_characters`` characters.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. Masks that could
    miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("11110111", "111101011", "11001001111")
    fewest_characters: int = 20

    def __post_init__(self):
        full_item_positions = [range(self.shortest_item)]
        for match_positions in [
            *combinations(range(self.window), self.agreeing),
            *full_item_positions,
        ]:
            seeds = (
                {start + offset for offset in offsets}
                for offsets in self.offsets
                for start in match_positions
            )
            if not any(seed <= set(match_positions) for seed in seeds):
                raise ValueError(
                    f"no mask hits an overlap that agrees at {list(match_positions)}"
                )

    @property
    def agreeing(self) -> int:
        return self.window - self.substitutions

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return list(map(_mask_offsets, self.masks))

    @property
    def surroundings(self) -> range:
        """The offsets, relative to the start of a seed, that a window containing the seed can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    seeds_per_block: int = SEEDS_PER_BLOCK,
) -> DataFrame:
    """Return the span of verified seed hits for each overlapping document and benchmark item.

    The output columns are ``doc_id``, ``item_id``, and the zero-based ``first_word`` and ``last_word``.

    The corpus is scanned but never shuffled. Items that share a passage and all of its context are represented by the
    smallest ``item_id``, so a phrase that is common on both sides does not cause join fan-out.
    """
    items = _filter_usable_items(benchmark, config)
    short_lengths = (
        items.filter(F.col("length") < config.shortest_item)
        .agg(F.collect_set("length"))
        .first()[0]
    )
    masks = [*config.masks, *("1" * length for length in sorted(short_lengths))]
    benchmark_seeds = materialize(_extract_benchmark_seeds(items, config, masks))
    num_blocks = max(math.ceil(benchmark_seeds.count() / seeds_per_block), 1)
    doc_seeds = _extract_seeds(docs.select("doc_id", "text"), masks)
    hits = union_all(
        doc_seeds.join(
            F.broadcast(
                benchmark_seeds.filter(
                    F.pmod(F.xxhash64("seed", "around"), F.lit(num_blocks)) == block
                )
            ),
            "seed",
        ).select(
            "doc_id",
            "item_id",
            "place",
            "mask",
            "needed",
            _match_bitmask(config).alias("agreement"),
        )
        for block in range(num_blocks)
    )
    window_starts = range(len(config.surroundings) - config.window + 1)
    window_bitmasks = (
        F.shiftright("agreement", start).bitwiseAND((1 << config.window) - 1)
        for start in window_starts
    )
    # A filter here would be pushed down into the join, duplicating the comparison for every window.
    verified_position = F.when(
        F.array_max(F.array(*map(F.bit_count, window_bitmasks))) >= F.col("needed"),
        F.col("place"),
    )
    seed_end = (
        verified_position + F.lit([len(mask) - 1 for mask in masks])[F.col("mask")]
    )
    spans = hits.groupBy("doc_id", "item_id").agg(
        F.min(verified_position).cast("bigint").alias("first_word"),
        F.max(seed_end).cast("bigint").alias("last_word"),
    )
    return spans.filter("first_word IS NOT NULL")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document, flagging those that overlap the benchmark.

    The output columns are ``doc_id``, ``contaminated``, ``n_items``, the smallest ``item_id``, ``first_word`` and
    ``last_word``.

    Null and empty texts in either table never match, and texts are never truncated. Duplicate items count once, and
    items with a null id still count. Documents with a null id are dropped; duplicate ids keep the maximum text. Other
    columns are ignored. If the benchmark is empty, no document is flagged.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            *overlap_stats.columns[2:],
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents that ``detect_contamination`` reports as clean, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = materialize(
        find_benchmark_overlaps(docs, benchmark, config).select("doc_id")
    )
    return docs.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")


def _word_at_offset(offset: int) -> Column:
    """Return the word at ``place + offset``, or null if that is out of bounds."""
    return F.get("words", F.col("place") + offset)


def _split_text() -> Column:
    spaced_text = F.regexp_replace(F.lower("text"), _UNSPACED_SCRIPT_PATTERN, " $0 ")
    return F.array_remove(F.split(spaced_text, r"[^\p{L}\p{M}\p{N}]+"), "")


def _filter_usable_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the items long enough to indicate contamination, with their word count as ``length``."""
    items = benchmark.select(
        "item_id", "text", F.array_size(_split_text()).alias("length")
    ).filter("length > 0")
    num_chars = F.length(F.array_join(_split_text(), ""))
    return items.filter(
        (F.col("length") >= config.shortest_item)
        | (num_chars >= config.fewest_characters)
    )


def _extract_seeds(texts: DataFrame, masks: list[str]) -> DataFrame:
    """Return one row per word position and mask, with a null ``seed`` where the mask does not fit.

    The ``words`` array is passed by reference until the next exchange.
    """
    hashed = texts.withColumn(
        "words", F.transform(_split_text(), lambda word: F.xxhash64(word))
    )
    positions = hashed.drop("text").withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.array_size("words")))
    )
    seeds = (
        F.when(
            _word_at_offset(offsets[-1]).isNotNull(),
            F.xxhash64(F.lit(mask_index), *map(_word_at_offset, offsets)),
        )
        for mask_index, offsets in enumerate(map(_mask_offsets, masks))
    )
    return positions.select("*", F.posexplode(F.array(*seeds)).alias("mask", "seed"))


def _extract_benchmark_seeds(
    items: DataFrame, config: OverlapConfig, masks: list[str]
) -> DataFrame:
    """Return each distinct ``seed`` with its context words (``around``) and required match count (``needed``)."""
    length = F.col("length")
    covers_item = F.lit([mask.count("1") for mask in masks])[F.col("mask")] == length
    valid_seeds = _extract_seeds(items, masks).filter(
        F.col("seed").isNotNull() & ((length >= config.shortest_item) | covers_item)
    )
    context_words = F.array(*map(_word_at_offset, config.surroundings)).alias("around")
    min_matches = F.least(length, F.lit(config.agreeing)).alias("needed")
    return valid_seeds.groupBy("seed", context_words, min_matches).agg(
        F.min("item_id").alias("item_id")
    )


def _match_bitmask(config: OverlapConfig) -> Column:
    """Build a bitmask with one bit per position around a hit, set where the document and item words match."""
    return sum(
        F.when(_word_at_offset(offset) == F.col("around")[bit], 1 << bit)
        .otherwise(0)
        .cast("bigint")
        for bit, offset in enumerate(config.surroundings)
    )
