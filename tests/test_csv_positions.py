"""Tests for assigning row numbers to large CSV exports without a shuffle."""

import gzip

import pytest

from tests.support import get_physical_plan, rows_of
from tillhouse.operators.running import add_presorted_row_numbers
from tillhouse.schemas import SOURCE
from tillhouse.sources.csv_files import read_csv_with_positions


def test_row_numbering_does_not_shuffle(spark, as_if_large):
    numbered_df = add_presorted_row_numbers(
        spark.range(40, numPartitions=4).selectExpr("id", "id DIV 10 AS part"),
        ["part"],
        "n",
    )
    assert "hashpartitioning" not in get_physical_plan(numbered_df)
    assert rows_of(numbered_df, "id", "n") == [(n, n + 1) for n in range(40)]


@pytest.mark.parametrize(
    "suffix, pack", [("", bytes), (".gz", gzip.compress)], ids=["plain", "gzip"]
)
def test_row_numbers_ignore_headers_blank_lines_and_quoted_newlines_in_large_files(
    spark, tmp_path, suffix, pack
):
    def make_record(n: int) -> str:
        description = '"TWO\n\nLINES"' if n % 7 == 0 and n < 1500 else "MUG"
        return (
            f"{n},A,{description},1,2024-01-10 10:00:00,2.00,1,Northland\n"
            + "\n" * (n % 11 == 0 and n > 5000)
        )

    for file_index, row_numbers in enumerate([range(1, 4001), range(4001, 6001)]):
        text = ",".join(SOURCE) + "\n" + "".join(map(make_record, row_numbers))
        (tmp_path / f"{file_index}.csv{suffix}").write_bytes(pack(text.encode()))
    records = read_csv_with_positions(spark, str(tmp_path))
    assert rows_of(records, "row_number_in_file", "invoice_no") == [
        (n, str(n)) for n in range(1, 6001)
    ]
