"""Tables with one directory per partition, so small updates read and rewrite only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import Columns
from tillhouse.sources.storage import glob_paths, get_or_record_value, rename
from tillhouse.sources.table import OVERWRITE, Table, Version

BUCKET_COLUMN = "bucket"
NUM_BUCKETS_KEY = "spark.tillhouse.buckets"


class PartitionedTable(Table):
    """A table partitioned by a single column. ``overwrite`` is an atomic version of Spark's partition overwrite."""

    def read(
        self,
        versions: Sequence[Version] | None = None,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Extend ``Table.read`` with partition pruning: given ``partitions``, only their files are listed."""
        versions = self.current() if versions is None else versions
        if partitions is None and not self._overwrites_after(versions):
            return super().read(versions)
        requested_dirs = (
            None if partitions is None else set(map(self._folder, partitions))
        )
        live_partitions = self.live_partitions(versions)
        return self._scan(
            [
                f"{version.path}/{dir_name}"
                for version, dir_name in live_partitions
                if requested_dirs is None or dir_name in requested_dirs
            ]
        )

    def overwrite(
        self, partitions: Collection, df: DataFrame, label: str = ""
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``, emptying any that have no rows in ``df``."""
        return self._write(df, OVERWRITE, label, list(map(self._folder, partitions)))

    def live_partitions(self, versions: Sequence[Version]) -> list[tuple[Version, str]]:
        """Return the (version, partition directory) pairs in ``versions`` that no later version has overwritten."""
        if not (requested_versions := set(versions)):
            return []
        versions_by_name = {
            version.name: version
            for version in (*versions, *self._overwrites_after(versions))
        }
        partition_paths = glob_paths(
            self.spark,
            f"{self.path}/{{{','.join(versions_by_name)}}}/{self._folder('*')}",
        )
        stored_partitions = sorted(
            (versions_by_name[version_name], dir_name)
            for version_name, dir_name in (
                path.split("/")[-2:] for path in partition_paths
            )
        )
        last_overwrite = {
            dir_name: version
            for version, dir_name in stored_partitions
            if version.mode == OVERWRITE
        }
        return [
            (version, dir_name)
            for version, dir_name in stored_partitions
            if version in requested_versions
            and version >= last_overwrite.get(dir_name, version)
        ]

    def _overwrites_after(self, versions: Sequence[Version]) -> list[Version]:
        oldest = min(versions, default=None)
        return (
            [
                version
                for version in self.history()
                if version.mode == OVERWRITE and version > oldest
            ]
            if oldest
            else []
        )

    def _folder(self, partition: object) -> str:
        return f"{self.partition_by[0]}={partition}"


def bucket_by_hash(*key_cols: str) -> Callable[[int], Column]:
    """Return a hash bucketing function. Keys are cast to string so the hash does not depend on numeric type width."""
    return lambda num_buckets: F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in key_cols)),
        F.lit(num_buckets),
    )


class BucketedTable(PartitionedTable):
    """A table partitioned by bucket. ``bucket_fn`` takes the bucket count and returns the bucket ID expression.

    The bucket count is fixed by the first write under the table's parent directory. It comes from
    ``spark.tillhouse.buckets`` and defaults to the number of cores in the cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        bucket_fn: Callable[[int], Column],
        helpers: Columns | None = None,
    ):
        super().__init__(
            spark,
            path,
            columns,
            (helpers or {}) | {BUCKET_COLUMN: "int"},
            [BUCKET_COLUMN],
        )
        self._bucket_among = bucket_fn
        self._only_bucket: int | None = None

    @cached_property
    def bucket(self) -> Column:
        """Column expression that computes a row's bucket ID."""
        requested_num_buckets = (
            self.spark.conf.get(NUM_BUCKETS_KEY, None)
            or self.spark.sparkContext.defaultParallelism
        )
        return self._bucket_among(
            int(
                get_or_record_value(
                    self.spark,
                    self.path.rpartition("/")[0],
                    "buckets",
                    requested_num_buckets,
                )
            )
        )

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return df.agg(F.collect_set(self.bucket)).first()[0]

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the stored buckets that the rows in ``df`` map to."""
        return self.read(partitions=self.touched_by(df) if self.history() else None)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by bucket to minimize output files. Buckets too large for one task are split."""
        return df.withColumn(BUCKET_COLUMN, self.bucket).hint(
            "rebalance", BUCKET_COLUMN
        )

    def buckets_of(self, versions: Sequence[Version]) -> list[int]:
        """Return the IDs of the buckets that have a live partition directory in ``versions``."""
        return sorted(
            {
                int(dir_name.partition("=")[2])
                for _, dir_name in self.live_partitions(versions)
            }
        )

    def within(self, buckets: Sequence[int]) -> Self:
        """Return a table copy for writing rows that all belong to ``buckets``. Single-bucket writes skip the sort."""
        table = copy(self)
        table._only_bucket = buckets[0] if len(buckets) == 1 else None
        return table

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return super()._scan(paths).drop(BUCKET_COLUMN)

    def _write(self, df: DataFrame, *args) -> DataFrame:
        return super()._write(df.withColumn(BUCKET_COLUMN, self.bucket), *args)

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        if self._only_bucket is None:
            super()._save(df, path, partition_by)
        else:
            # Spark sorts partitioned writes even on a constant partition value, which spills all rows of a large task.
            partition_dir = f"{path}/{self._folder(self._only_bucket)}"
            super()._save(df.drop(BUCKET_COLUMN), partition_dir, [])
            rename(self.spark, f"{partition_dir}/_SUCCESS", f"{path}/_SUCCESS")
