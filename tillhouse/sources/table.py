"""Versioned tables with atomic writes on plain Parquet.

Each write goes to a new numbered directory and is committed only once Spark writes its ``_SUCCESS`` marker::

    products/table_version=00000002-replace-7-3fa9c1d2/    version 2, replace mode, labelled "7"

Files are never overwritten, so readers see a consistent snapshot and failed writes are never visible. Version labels
let a retried job detect writes that it has already committed.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import Columns, conform_to_schema, to_ddl
from tillhouse.sources.storage import make_folder, glob_paths

APPEND = "append"
REPLACE = "replace"
REWRITE = "rewrite"
OVERWRITE = "overwrite"
VERSION_COLUMN = "table_version"

_LABEL_PATTERN = r"[A-Za-z0-9_.-]*"
_MODE_PATTERN = rf"{APPEND}|{REPLACE}|{OVERWRITE}|{REWRITE}_\d+_\d+"
_SUCCESS_MARKER_RE = re.compile(
    rf"(.*/{VERSION_COLUMN}=(\d+)-({_MODE_PATTERN})-({_LABEL_PATTERN})-\w+)/_SUCCESS"
)


class Version(NamedTuple):
    """A committed write to a table."""

    number: int
    mode: str
    label: str
    path: str

    @property
    def name(self) -> str:
        """The name of the version directory."""
        return self.path.rpartition("/")[2]

    @property
    def supersedes(self) -> range:
        """The numbers of the earlier versions that this version replaces."""
        if self.mode.startswith(REWRITE):
            _, first, last = self.mode.split("_")
            return range(int(first), int(last) + 1)
        return range(self.number if self.mode == REPLACE else 0)


_history_cache: ContextVar[dict[str, list[Version]] | None] = ContextVar(
    "table_histories", default=None
)


@contextmanager
def as_only_writer() -> Iterator[None]:
    """Cache each table's version history within the block, invalidating it on writes to that table."""
    outer_cache = _history_cache.get()
    token = _history_cache.set({} if outer_cache is None else outer_cache)
    try:
        yield
    finally:
        _history_cache.reset(token)


class Table:
    """A directory-backed table that supports a single writer and concurrent readers.

    ``columns`` is the public schema; ``helpers`` are internal columns stored for the jobs that maintain the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        helpers: Columns | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.stored_columns = columns | (helpers or {})
        self.partition_by = list(partition_by)
        self.compression: str | None = None

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        cache = _history_cache.get()
        if cache is None:
            return self._list_writes()
        if self.path not in cache:
            cache[self.path] = self._list_writes()
        return cache[self.path]

    def _list_writes(self) -> list[Version]:
        markers = glob_paths(self.spark, f"{self.path}/{VERSION_COLUMN}=*/_SUCCESS")
        parsed_markers = (
            _SUCCESS_MARKER_RE.fullmatch(marker).groups() for marker in markers
        )
        versions = sorted(
            Version(int(number), mode, label, path)
            for path, number, mode, label in parsed_markers
        )
        if len({version.number for version in versions}) < len(versions):
            raise RuntimeError(f"two jobs wrote to {self.path} at the same time")
        return versions

    def current(self) -> list[Version]:
        """Return the active versions, i.e. those not superseded by a later version."""
        active: list[Version] = []
        for version in self.history():
            if superseded := version.supersedes:
                active = [
                    earlier for earlier in active if earlier.number not in superseded
                ]
            active.append(version)
        return active

    def superseded(self) -> list[Version]:
        """Return superseded versions. Their data files can be deleted once no reader needs them; keep the markers."""
        return sorted(set(self.history()) - set(self.current()))

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in self.history())

    def last_increment(self) -> int:
        """Return the highest numeric label prefix (before any dot), or -1. Jobs with numbered input resume after it."""
        prefixes = (version.label.partition(".")[0] for version in self.history())
        return max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=-1)

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given versions. Later writes do not change the result."""
        return self._scan(
            [
                version.path
                for version in (self.current() if versions is None else versions)
            ]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(self.spark.range(1).limit(0), self.stored_columns)
        reader = self.spark.read.schema(to_ddl(self.stored_columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).drop(VERSION_COLUMN)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows and return them as stored."""
        return self._write(df, APPEND, label)

    def append_once(self, df: DataFrame, label: str) -> DataFrame:
        """Append idempotently, skipping the write if ``label`` is already committed. Return that version's rows."""
        committed = [version for version in self.history() if version.label == label]
        return self.read(committed[:1]) if committed else self.append(df, label)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from them, and return the stored rows."""
        return self._write(df, REPLACE, label)

    def rewrite(
        self, versions: Sequence[Version], df: DataFrame, label: str = ""
    ) -> DataFrame:
        """Replace consecutive active versions with ``df``, leaving the rest of the table unchanged."""
        first = versions[0].number
        last = versions[-1].number
        if list(versions) != [
            version for version in self.current() if first <= version.number <= last
        ]:
            raise ValueError("only consecutive current writes can be rewritten")
        return self._write(df, f"{REWRITE}_{first}_{last}", label)

    def _write(
        self, df: DataFrame, mode: str, label: str, subfolders: Sequence[str] = ()
    ) -> DataFrame:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        number = max((version.number for version in self.history()), default=0) + 1
        path = f"{self.path}/{VERSION_COLUMN}={number:08d}-{mode}-{label}-{uuid4().hex[:8]}"
        for name in subfolders:
            make_folder(self.spark, f"{path}/{name}")
        self._save(conform_to_schema(df, self.stored_columns), path, self.partition_by)
        (_history_cache.get() or {}).pop(self.path, None)
        return self._scan([path])

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        writer = df.write.mode("append").partitionBy(partition_by)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path, compression=self.compression)
