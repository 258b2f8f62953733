"""Storage and incremental maintenance of a dimension.

Each dimension uses three kinds of table. All are hash-bucketed, and an update accesses only the affected buckets:

* the *dimension table* has one row per key, and stores the sum and count of each mean so that it can be merged exactly;
* a *ledger* for each distinct count tracks the members already counted, such as a product's buyers;
* the *given labels* table holds externally supplied attributes, such as categories, even for keys not yet loaded.

Every write of a load is labelled with its increment number.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.dedup import first_per_key, filter_new_rows
from tillhouse.operators.merge import prefer_new, prefer_old, upsert
from tillhouse.plans.loading.dimensions import (
    CUSTOMERS,
    Dimension,
    members,
    aggregate_totals,
    add_means,
    add_segment_and_recency,
)
from tillhouse.schemas import AUDIT, SOURCE, Columns
from tillhouse.session import run_concurrently
from tillhouse.sources.partitions import BucketedTable, bucket_by_hash
from tillhouse.sources.storage import observe_count, materialize

_INCREMENT_COLUMNS: Columns = {"created_in": "bigint", "updated_in": "bigint"}
_AUDIT_MERGE_RULES = {
    "created_at": prefer_old,
    "created_in": prefer_old,
    "updated_at": prefer_new,
    "updated_in": prefer_new,
}


class StoredDimension:
    """Manages one dimension's tables under ``base_dir``. ``today`` returns the as-of date for customer recency."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        dimension: Dimension,
        today: Callable[[], date],
    ):
        self.dimension = dimension
        self._today = today
        path = f"{base_dir}/{dimension.name}"
        key = dimension.key
        self.table = BucketedTable(
            spark,
            path,
            dimension.table,
            bucket_by_hash(key),
            dimension.helpers | _INCREMENT_COLUMNS,
        )
        label_columns = {
            name: dimension.table[name] for name in (key, *dimension.given_labels)
        }
        self.given_labels = BucketedTable(
            spark, f"{path}_given_labels", label_columns, bucket_by_hash(key)
        )
        self.ledgers = {
            metric: BucketedTable(
                spark,
                f"{path}_{metric}_ledger",
                {name: SOURCE[name] for name in (key, member)},
                bucket_by_hash(key, member),
            )
            for metric, (member, _) in dimension.distinct.items()
        }

    def read(self) -> DataFrame:
        """Read the published columns as of the last increment, recomputing customer segment and recency for today."""
        return self._refreshed(self.table.read()).select(*self.table.columns)

    def last_increment(self) -> int:
        """Return the number of the last fully merged increment, or -1 if there is none."""
        return self.table.last_increment()

    def merge(self, increment: int, lines: DataFrame, now: datetime) -> int:
        """Merge valid lines, which must not occur in an earlier increment, and return the number of keys updated.

        Increments are numbered in ascending order. The ledgers are written first and the merged rows last, so
        rerunning a completed increment is a no-op, and rerunning an interrupted one completes it.
        """
        last_merged = self.last_increment()
        if increment <= last_merged:
            return 0
        last_started = max(ledger.last_increment() for ledger in self.ledgers.values())
        if last_started not in (last_merged, increment):
            raise RuntimeError(
                f"increment {last_started} of {self.dimension.name} must be finished before {increment}"
            )

        ledger_tasks = (
            partial(self._enter_members, metric, increment, lines)
            for metric in self.ledgers
        )
        eligible = lines.filter(self.dimension.covers)
        buckets, *new_members = run_concurrently(
            self.table.spark, partial(self._buckets_to_rewrite, eligible), *ledger_tasks
        )
        audit_columns = dict.fromkeys(AUDIT, timestamp_literal(now)) | dict.fromkeys(
            _INCREMENT_COLUMNS, F.lit(increment)
        )
        changes = aggregate_totals(
            self.dimension, lines, dict(zip(self.ledgers, new_members))
        ).withColumns(audit_columns)

        rules = self.dimension.merge_rules() | _AUDIT_MERGE_RULES
        merged = upsert(
            self.table.read(partitions=buckets), changes, [self.dimension.key], rules
        )
        was_updated = f"created_in < {increment} AND updated_in = {increment}"
        df, get_updated_count = observe_count(
            self._finished(merged, buckets), was_updated
        )
        self._store(df, buckets, increment)
        return get_updated_count()

    def label(self, labels: DataFrame) -> None:
        """Upsert externally supplied labels, which apply both to existing keys and to keys loaded later.

        A null leaves the existing label unchanged. For duplicate keys, the row with the greatest label values is kept.
        """
        key = [self.dimension.key]
        label_names = self.dimension.given_labels
        updates = first_per_key(
            labels.select(*key, *label_names).dropna(subset=key),
            key,
            list(map(F.desc, label_names)),
        )
        buckets = self.given_labels.touched_by(updates)
        merged = upsert(
            self.given_labels.read(partitions=buckets),
            updates,
            key,
            dict.fromkeys(label_names, prefer_new),
        )
        self.given_labels.overwrite(buckets, self.given_labels.gathered(merged))
        self.rewrite(buckets)

    def forget(
        self, removed_lines: DataFrame, remaining_lines: DataFrame, now: datetime
    ) -> None:
        """Recompute the rows for the keys in ``removed_lines`` from ``remaining_lines``. This is idempotent.

        Min and max aggregates are not invertible, so this reads the remaining lines; it writes only what changes.
        """
        dimension = self.dimension
        key = [self.dimension.key]
        affected_keys = materialize(
            removed_lines.filter(dimension.covers).select(*key).distinct()
        )

        # Spark pushes this join below the aggregation if it can broadcast the keys. If not, it shuffles no raw lines.
        def filter_to_affected_keys(aggregated: DataFrame) -> DataFrame:
            return aggregated.join(affected_keys, key, "left_semi")

        def remove_stale_members(metric: str) -> DataFrame:
            ledger = self.ledgers[metric]
            join_keys = list(self.ledgers[metric].columns)
            remaining = filter_to_affected_keys(
                members(dimension, metric, remaining_lines).distinct()
            )
            stale = materialize(
                members(dimension, metric, removed_lines)
                .distinct()
                .join(remaining, join_keys, "left_anti")
            )
            if buckets := ledger.touched_by(stale):
                retained = ledger.read(partitions=buckets).join(
                    stale, join_keys, "left_anti"
                )
                ledger.overwrite(buckets, ledger.gathered(retained))
            return ledger.read()

        ledger_dfs = run_concurrently(
            self.table.spark,
            *(partial(remove_stale_members, metric) for metric in self.ledgers),
        )
        buckets = self._buckets_to_rewrite(affected_keys)
        existing = self.table.read(partitions=buckets)
        recomputed = filter_to_affected_keys(
            aggregate_totals(
                dimension, remaining_lines, dict(zip(self.ledgers, ledger_dfs))
            )
        )
        recomputed = recomputed.join(
            existing.select(*key, "created_at", *_INCREMENT_COLUMNS), key
        )
        recomputed = recomputed.withColumn("updated_at", timestamp_literal(now))
        df = existing.join(affected_keys, key, "left_anti").unionByName(
            recomputed, allowMissingColumns=True
        )
        self._store(self._finished(df, buckets), buckets, self.last_increment())

    def rewrite(self, buckets: list[int] | None = None) -> None:
        """Rewrite ``buckets``, or the whole table, in a single write with the supplied labels and today's recency."""
        if (increment := self.last_increment()) >= 0:
            self._store(
                self._finished(self.table.read(partitions=buckets), buckets),
                buckets,
                increment,
            )

    def _buckets_to_rewrite(self, keys: DataFrame) -> list[int] | None:
        """Return the buckets for ``keys``, or None (all buckets) if the table is new or its recency is stale."""
        versions = self.table.current()
        if (
            not versions
            or self.dimension is CUSTOMERS
            and not versions[-1].label.endswith(f".{self._today()}")
        ):
            return None
        return self.table.touched_by(keys)

    def _enter_members(
        self, metric: str, increment: int, lines: DataFrame
    ) -> DataFrame:
        """Append the increment's new members to the ledger for ``metric`` and return them."""
        ledger = self.ledgers[metric]
        pairs = members(self.dimension, metric, lines)
        new_members = filter_new_rows(
            pairs.distinct(), ledger.read_near(pairs), pairs.columns
        )
        return ledger.append_once(ledger.gathered(new_members), str(increment))

    def _finished(self, df: DataFrame, buckets: list[int] | None) -> DataFrame:
        """Add the supplied labels and derived columns to the rows of ``buckets``, and repartition them for writing."""
        if self.dimension.given_labels and self.given_labels.history():
            labels = self.given_labels.read(partitions=buckets).select(
                *self.given_labels.columns
            )
            df = df.drop(*self.dimension.given_labels).join(
                labels, self.dimension.key, "left"
            )
        return self.table.gathered(self._refreshed(add_means(self.dimension, df)))

    def _store(self, df: DataFrame, buckets: list[int] | None, increment: int) -> None:
        write = (
            self.table.replace
            if buckets is None
            else partial(self.table.overwrite, buckets)
        )
        write(df, f"{increment}.{self._today()}")

    def _refreshed(self, df: DataFrame) -> DataFrame:
        return (
            add_segment_and_recency(df, self._today())
            if self.dimension is CUSTOMERS
            else df
        )
