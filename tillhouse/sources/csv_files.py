"""Write large CSV exports in source order and read them back in parallel, preserving each record's position.

Spark either reads a file in splits, which breaks records at quoted newlines, or parses it correctly in a single task.
This module reads the splits as plain text lines. It determines whether a line starts inside a quoted field using only
the lines that contain quotes, propagates that state across splits, and reassembles the few multiline records.
"""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv import ends_inside_quotes, normalize_name
from tillhouse.operators.combine import union_all
from tillhouse.operators.running import (
    add_presorted_row_numbers,
    bucket_by_value,
    add_preceding_aggregates,
)
from tillhouse.schemas import (
    MALFORMED_RECORD,
    SOURCE,
    SOURCE_TEXT,
    conform_to_schema,
    to_ddl,
)
from tillhouse.session import scale_shuffle_partitions
from tillhouse.sources.storage import materialize

# A quote still open after this many lines is treated as unmatched, and the following lines remain separate records.
MAX_LINES_PER_RECORD = 10_000

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LINES_PER_PAGE = 1024
_IS_BLANK = r"line IN ('', '\r')"


def write_csv(df: DataFrame, output_dir: str, compression: str | None = None) -> None:
    """Write the eight source columns to a new directory of CSV part files whose names sort in source order."""
    with scale_shuffle_partitions(df.sparkSession, df.count()):
        export_df = conform_to_schema(df.orderBy("row_number_in_file"), SOURCE_TEXT)
        export_df.write.options(**_DIALECT).csv(
            output_dir, header=True, compression=compression
        )


def count_exported_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return a single-row ``exported_rows`` count for ``write_csv`` output, whose part files each fit in one task."""
    export_df = spark.read.options(**_DIALECT).csv(
        export_dir, to_ddl(SOURCE_TEXT), header=True, multiLine=True
    )
    return export_df.agg(F.count("*").alias("exported_rows"))


def read_csv_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight source columns as strings from CSV files with the same header and LF or CRLF line endings.

    ``row_number_in_file`` numbers records from 1 across all files, in file name order. A record whose field count
    differs from the header's has nulls in the source columns and its raw text in ``malformed_record``.
    """
    return _parse_records(*_read_records(spark, path))


def _read_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the unparsed records (``row_number_in_file``, ``line``) and the header's column names."""
    text_df = spark.read.text(path, lineSep="\n")
    blocks_df = text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    lines_df = add_presorted_row_numbers(blocks_df, ["file", "block"], "line_no")
    first_block_df = lines_df.filter(f"block = 0 AND NOT {_IS_BLANK}")
    header_positions_df = materialize(
        first_block_df.groupBy("file")
        .agg(F.min("line_no").alias("line_no"))
        .drop("file")
    )
    headers_df = materialize(
        first_block_df.join(header_positions_df, "line_no", "left_semi").select(
            "line_no", "line"
        )
    )
    header_names = _parse_header_names(headers_df, path)

    multiline_df = materialize(_find_multiline_record_lines(lines_df))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    reassembled_df = (
        lines_df.join(multiline_df, "line_no")
        .groupBy("first_line")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    single_line_df = lines_df.join(
        multiline_df.select("line_no").union(headers_df.select("line_no")),
        "line_no",
        "left_anti",
    )
    records_df = (
        single_line_df.filter(f"NOT {_IS_BLANK}")
        .select("line_no", "line")
        .union(reassembled_df)
    )
    skipped_dfs = (
        headers_df,
        lines_df.filter(_IS_BLANK),
        multiline_df.filter("line_no > first_line"),
    )
    return (
        _add_row_numbers(
            records_df, lines_df, union_all(df.select("line_no") for df in skipped_dfs)
        ),
        header_names,
    )


def _add_row_numbers(
    records_df: DataFrame, lines_df: DataFrame, skipped_df: DataFrame
) -> DataFrame:
    """Number each record as its ``line_no`` minus the count of preceding skipped lines (those that start no record).

    Skipped line numbers are collected per fixed-size page of lines to avoid sorting the records.
    """
    page = F.expr(f"line_no DIV {_LINES_PER_PAGE}").alias("page")
    all_pages_df = lines_df.select(
        page, F.lit(None).cast("bigint").alias("line_no")
    ).distinct()
    page_entries_df = all_pages_df.union(skipped_df.select(page, "line_no"))
    skipped_by_page_df = materialize(
        page_entries_df.groupBy("page").agg(F.collect_set("line_no").alias("skipped"))
    )
    running_counts_df = add_preceding_aggregates(
        bucket_by_value(skipped_by_page_df, F.col("page")),
        ["page"],
        sums={"earlier": F.size("skipped")},
    )
    page_offsets_df = materialize(
        running_counts_df.select("page", "skipped", "earlier")
    )
    row_number_expr = "line_no - earlier - size(filter(skipped, other -> other < line_no)) AS row_number_in_file"
    return (
        records_df.select("*", page)
        .join(page_offsets_df, "page", "left")
        .selectExpr(row_number_expr, "line")
    )


def _parse_header_names(headers_df: DataFrame, path: str) -> list[str]:
    """Validate the header and return normalized names, e.g. ``invoice_no`` for ``InvoiceNo`` or ``Invoice No``."""
    distinct_headers = [
        line
        for (line,) in headers_df.select(F.rtrim("line", F.lit("\r")))
        .distinct()
        .take(2)
    ]
    if len(distinct_headers) > 1:
        raise ValueError(f"the files in {path} have different headers")
    raw_names = next(csv.reader(distinct_headers), list(SOURCE))
    normalized_names = (
        headers_df.sparkSession.sql("SELECT 1")
        .select(F.transform(F.lit(raw_names), normalize_name))
        .first()[0]
    )
    header_names = [name.lower() for name in normalized_names]
    if missing_or_duplicate := [
        name for name in SOURCE if header_names.count(name) != 1
    ]:
        raise ValueError(
            f"the header of {path} must name each of these exactly once: {', '.join(missing_or_duplicate)}"
        )
    return header_names


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``line_no`` and the record's ``first_line`` for every line of a multiline record.

    Each line either toggles the in-quotes state, preserves it, or resets it to a fixed value. The state at the start
    of a line is therefore the state after the most recent reset, flipped once for each toggle since then.
    """
    line = F.col("line")
    end_states = {
        "if_out": ends_inside_quotes(line, False).cast("int"),
        "if_in": ends_inside_quotes(line, True).cast("int"),
    }
    quoted_df = materialize(
        lines_df.filter(line.contains('"'))
        .withColumns(end_states)
        .select("file", "line_no", *end_states)
    )
    bucketed_df = bucket_by_value(quoted_df, F.col("line_no"))
    window_kwargs = {"order": ["line_no"], "within": ["file"]}
    toggle_counts_df = add_preceding_aggregates(
        bucketed_df, sums={"swaps": F.expr("int(if_out > if_in)")}, **window_kwargs
    )
    state_reset = F.expr(
        "IF(if_out = if_in, struct(line_no, if_out - swaps AS state), NULL)"
    )
    states_df = add_preceding_aggregates(
        toggle_counts_df, maxima={"settled": state_reset}, **window_kwargs
    )
    states_df = states_df.withColumn(
        "inside", F.expr("pmod(nvl(settled.state, 0) + swaps, 2) = 1")
    )

    transitions_df = materialize(states_df.filter("IF(inside, if_in = 0, if_out = 1)"))
    paired_df = add_preceding_aggregates(
        transitions_df, maxima={"first_line": F.col("line_no")}, **window_kwargs
    )
    closing_lines_df = paired_df.filter(
        F.col("inside")
        & (F.col("line_no") - F.col("first_line") < MAX_LINES_PER_RECORD)
    )
    return closing_lines_df.select(
        "first_line", F.explode(F.sequence("first_line", "line_no")).alias("line_no")
    )


def _parse_records(records_df: DataFrame, header_names: list[str]) -> DataFrame:
    schema = to_ddl(
        {f"field_{index}": "string" for index in range(len(header_names))}
        | {MALFORMED_RECORD: "string"}
    )
    options = _DIALECT | {"columnNameOfCorruptRecord": MALFORMED_RECORD}
    line = F.expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)")
    # Wrap in explode so each record is parsed once; a filter on a plain column would re-parse it for every field.
    parsed_df = records_df.select(
        "row_number_in_file",
        F.explode(F.array(F.from_csv(line, schema, options))).alias("fields"),
    )
    malformed_col = F.col("fields")[MALFORMED_RECORD]
    field_values = (
        F.when(
            malformed_col.isNull(), F.col(f"fields.field_{header_names.index(name)}")
        )
        for name in SOURCE
    )
    source_cols = (
        F.nullif(value, F.lit("")).alias(name)
        for name, value in zip(SOURCE, field_values)
    )
    return parsed_df.select(
        "row_number_in_file", *source_cols, malformed_col.alias(MALFORMED_RECORD)
    )
