"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df
from tillhouse.llm.corpus import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é",
    "é é",
    "a\x00b",
    "a\xa0b",
    "日本語 😀",
    "x" * 5000,
    "one\n",
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """count key leaf fields score label toxic row lines dropped n_lines place words seed mask item_id content
range run set_id component n_shingles leader tile length piece ids offset sequence_id draw token text_sha256""".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. Ids default to the zero-based row index."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs = make_df(
        spark, {"doc_id": "bigint", "text": "string"}, rows_with_ids
    ).repartition(num_partitions, "doc_id")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        columns = dict(column.split() for column in schema.split(", "))
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
