"""Upsert: update existing keys and insert new ones, using per-column merge rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MergeRule = Callable[[Column, Column], Column]
"""Combines a column's old and new values. A value is null when the key is missing from its side."""


def add(old: Column, new: Column) -> Column:
    """Sum the old and new values, treating null as 0."""
    return F.zeroifnull(old) + F.zeroifnull(new)


def prefer_new(old: Column, new: Column) -> Column:
    """Return the new value, falling back to the old one if it is null."""
    return F.coalesce(new, old)


def prefer_old(old: Column, new: Column) -> Column:
    """Return the old value, falling back to the new one if it is null."""
    return F.coalesce(old, new)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    rules: dict[str, MergeRule],
) -> DataFrame:
    """Merge ``changes`` into ``target``. Both must have one row per key, so the join cannot be skewed.

    A column without a rule is taken from the side that has it, or from the target if both do. ``F.least`` and
    ``F.greatest`` can be used directly as rules.
    """
    new_cols = [name for name in changes.columns if name not in target.columns]
    incoming = changes.select(
        *key_cols, *new_cols, *(F.col(name).alias(f"_new_{name}") for name in rules)
    )
    merge_exprs = {
        name: rule(F.col(name), F.col(f"_new_{name}")) for name, rule in rules.items()
    }
    return (
        target.join(incoming, list(key_cols), "full")
        .withColumns(merge_exprs)
        .select(*target.columns, *new_cols)
    )
