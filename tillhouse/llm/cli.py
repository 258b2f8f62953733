"""Command-line interface for the corpus operators. Results are corpus-sized, so they are written, not printed."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import jobs
from tillhouse.llm.archives.conversion import convert_arc_to_warc
from tillhouse.session import build_session

JOBS = {
    "exact-copies": jobs.exact_copies,
    "near-copies": jobs.near_duplicate_components,
    "boilerplate": jobs.documents_without_boilerplate,
    "leaks": jobs.benchmark_leaks,
    "languages": jobs.document_languages,
    "toxicity": jobs.document_toxicity,
    "likelihoods": jobs.document_likelihoods,
    "licenses": jobs.document_licenses,
    "layout": jobs.sequence_layout,
    "sequences": jobs.training_sequences,
}


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job and write its result as Parquet."""
    arguments.job(spark, arguments.data).write.parquet(arguments.output)


def convert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Convert a directory of ARC files to WARC. If any are corrupt, write all valid records, list the errors and fail."""
    errors_df = convert_arc_to_warc(spark, arguments.data, arguments.output)
    for file, record_no, error in errors_df.toLocalIterator():
        print(f"{file}, record {record_no}: {error}")
    if not errors_df.isEmpty():
        raise SystemExit("some files could only be converted in part")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active SparkSession if there is one."""
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder to read"
    )
    io_parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new folder for the result"
    )
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        subparsers.add_parser(name, parents=[io_parser], help=job.__doc__).set_defaults(
            action=run_job, job=job
        )
    subparsers.add_parser(
        "arc-to-warc", parents=[io_parser], help=convert.__doc__
    ).set_defaults(action=convert)
    arguments = parser.parse_args(argv)
    arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
