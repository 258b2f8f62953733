"""Data skipping by source position range, to check a small batch against a large table without a full scan.

Duplicates of a line share the same ``row_number_in_file``. Each table version is labelled with the position range it
may contain, so a later batch reads only the versions that overlap its own range. New positions require no reads.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.table import Table, Version

POSITION_COLUMN = "row_number_in_file"
_NUM_SUBRANGES = 32


class PositionRange(NamedTuple):
    """An inclusive range of source positions from ``low`` to ``high``."""

    low: int
    high: int

    @property
    def label(self) -> str:
        """Label for a table version whose rows all fall within this range."""
        return f"rows_{self.low}_{self.high}"

    def holds_row(self) -> Column:
        """Return a predicate matching rows in this range. Literal bounds let the scan skip files via pushdown."""
        return F.col(POSITION_COLUMN).between(self.low, self.high)


def get_position_range(df: DataFrame) -> PositionRange | None:
    """Return the min/max position range of ``df``, or None if no row has a position."""
    low, high = df.agg(F.min(POSITION_COLUMN), F.max(POSITION_COLUMN)).first()
    return None if low is None else PositionRange(low, high)


def get_range_of_versions(versions: Sequence[Version]) -> PositionRange | None:
    """Return the range covering all ``versions``, or None if any of them has no range label."""
    label_matches = [
        re.fullmatch(r"rows_(-?\d+)_(-?\d+)", version.label) for version in versions
    ]
    if not all(label_matches):
        return None
    return PositionRange(
        min(int(match[1]) for match in label_matches),
        max(int(match[2]) for match in label_matches),
    )


def find_overlapping_versions(
    versions: Sequence[Version], ranges: Sequence[PositionRange]
) -> list[Version]:
    """Return the versions that may contain a position in any of ``ranges``."""

    def may_overlap(version: Version) -> bool:
        version_range = get_range_of_versions([version])
        return version_range is None or any(
            version_range.low <= position_range.high
            and position_range.low <= version_range.high
            for position_range in ranges
        )

    return list(filter(may_overlap, versions))


def read_position_range(
    table: Table,
    position_range: PositionRange,
    incoming_df: DataFrame | None = None,
    **read_kwargs: object,
) -> DataFrame:
    """Read the table's rows in ``position_range`` without listing versions labelled with a non-overlapping range.

    If ``incoming_df`` is given, subranges that contain none of its positions are pruned too, so one old row in a new
    batch does not force a scan of everything in between. Extra keyword arguments are passed to ``table.read``.
    """
    ranges = [position_range]
    if (
        incoming_df is not None
        and len(find_overlapping_versions(table.current(), ranges)) > 1
    ):
        subrange_id = F.floor(
            F.col(POSITION_COLUMN)
            / float((position_range.high - position_range.low) // _NUM_SUBRANGES + 1)
        )
        ranges = [
            PositionRange(*row[1:])
            for row in incoming_df.groupBy(subrange_id)
            .agg(F.min(POSITION_COLUMN), F.max(POSITION_COLUMN))
            .collect()
        ]
    return table.read(
        find_overlapping_versions(table.current(), ranges), **read_kwargs
    ).filter(reduce(or_, map(PositionRange.holds_row, ranges)))
