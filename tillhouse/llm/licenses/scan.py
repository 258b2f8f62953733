"""Rule-based license detection over full document texts.

A single Aho-Corasick pass finds the keywords in a text, and only the rules with a matching keyword are evaluated.
Overlaps are then resolved: a detection is suppressed by a higher-priority one that overlaps it, or an equal-priority
one that contains it. For example, "GNU Lesser General Public License" is not also reported as the GPL.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.corpus import limit_arrow_batch_size
from tillhouse.llm.licenses.rules import RULES, Rule
from tillhouse.llm.words import SPLIT_ON_PUNCTUATION, split_words, iter_text_chunks

# Phrases that are reported at every occurrence, regardless of rule matches and overlap resolution.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
_BASE_CONFIDENCE = 0.3

_FINDING_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
    }
)
_FINDING_LIST_TYPE = pa.list_(_FINDING_TYPE)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "base": _FINDING_LIST_TYPE,
        "detections": _FINDING_LIST_TYPE,
    }
)


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    rule: Rule
    start: int
    end: int


class LicenseScanner:
    """Applies rules to single-spaced texts. Each pattern is compiled lazily on its first keyword match."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules, self.compiled = rules, {}
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.split("|"):
                rule_ids_by_keyword[f" {keyword} "].append(rule_id)
        self.keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.keywords.add_word(keyword, rule_ids)
        self.keywords.make_automaton()

    def matches(self, text: str) -> list[Detection]:
        """Return all matches in rule order."""
        candidate_ids = sorted(
            {
                rule_id
                for _, rule_ids in self.keywords.iter(text)
                for rule_id in rule_ids
            }
        )
        spans = [
            (rule_id, match.span())
            for rule_id in candidate_ids
            for match in self._expression(rule_id).finditer(text)
        ]
        if not spans:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        return [
            Detection(
                self.rules[rule_id], *np.searchsorted(space_offsets, span).tolist()
            )
            for rule_id, span in spans
        ]

    def _expression(self, rule_id: int) -> re.Pattern:
        if rule_id not in self.compiled:
            self.compiled[rule_id] = re.compile(
                f" (?:{self.rules[rule_id].pattern})(?= )"
            )
        return self.compiled[rule_id]


def resolve_overlaps(matches: Sequence[Detection]) -> list[Detection]:
    """Return the labeled matches that are not suppressed, sorted by position. On a tie, the first match is kept."""
    accepted_by_position: dict[int, list[Detection]] = defaultdict(list)
    accepted = []
    for match in sorted(
        matches, key=lambda match: (-match.rule.priority, match.start - match.end)
    ):
        positions = range(match.start, match.end)
        if not any(
            other.rule.priority > match.rule.priority
            or other.start <= match.start
            and match.end <= other.end
            for pos in positions
            for other in accepted_by_position[pos]
        ):
            accepted.append(match)
            for pos in positions:
                accepted_by_position[pos].append(match)
    return sorted(
        (match for match in accepted if match.rule.label), key=lambda match: match.start
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: dict[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, phrase matches (``base``) and rule matches (``detections``) for each row.

    Both match columns are arrays of structs with ``label``, ``start``, ``end`` (zero-based word offsets) and
    ``confidence``. Words are split on non-alphanumeric ASCII characters. Null or empty texts have no words or findings,
    and long texts are never truncated. Rows with null or duplicate IDs are scanned as usual. Other columns are ignored.
    """
    base_rules = {
        Rule(label, phrase, re.escape(phrase), -1, _BASE_CONFIDENCE)
        for phrase, label in phrases.items()
    }

    def to_findings(detections: Iterable[Detection]) -> list[tuple]:
        return [
            (rule.label, start, end, rule.confidence) for rule, start, end in detections
        ]

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner([*sorted(base_rules), *rules])
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"], SPLIT_ON_PUNCTUATION)
            matches_per_doc = [
                scanner.matches(text.decode(errors="replace"))
                for text in words.single_spaced()
            ]
            base = [
                to_findings(m for m in matches if m.rule in base_rules)
                for matches in matches_per_doc
            ]
            detections = [
                to_findings(
                    resolve_overlaps([m for m in matches if m.rule not in base_rules])
                )
                for matches in matches_per_doc
            ]
            yield pa.record_batch(
                [chunk["doc_id"], words.per_text, base, detections], schema=_SCAN_SCHEMA
            )

    texts = limit_arrow_batch_size(docs).select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))


def summarise_licenses(scan_results: DataFrame) -> DataFrame:
    """Flatten scan results into one summary row per document.

    Labels are deduplicated, sorted and comma-separated. ``score`` is the maximum confidence, or 0 without findings.
    """
    findings = F.concat("base", "detections")

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_results.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(findings["label"]).alias("labels"),
        F.coalesce(F.array_max(findings["confidence"]), F.lit(0.0)).alias("score"),
    )
