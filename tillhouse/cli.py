"""The command line. Results are printed as JSON lines."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.analytics import jobs as analytics
from tillhouse.plans.analytics.publish import publish_views
from tillhouse.plans.analytics.reports import REPORT_OBJECTS, Reports
from tillhouse.plans.insights import jobs as insights
from tillhouse.plans.loading import jobs as loading
from tillhouse.plans.loading import upkeep
from tillhouse.plans.loading.lake import Lake
from tillhouse.plans.loading.loader import Loader, load_feed
from tillhouse.plans.loading.uploads import load_uploads
from tillhouse.plans.loading.withdrawal import roll_back_batches
from tillhouse.plans.metadata import jobs as metadata
from tillhouse.plans.metadata.activity import run_logged_request
from tillhouse.plans.metadata.catalogue import refresh_catalogue_from_lake
from tillhouse.plans.metadata.deployment import Deployment
from tillhouse.plans.migration import jobs as migration
from tillhouse.plans.models import jobs as models
from tillhouse.plans.quality import jobs as quality
from tillhouse.plans.quality.audit import audit_model
from tillhouse.session import build_session
from tillhouse.settings import BATCH_SIZE
from tillhouse.sources.csv_files import read_csv_with_positions
from tillhouse.sources.datasets import stream_dataset
from tillhouse.sources.json_records import to_client_records
from tillhouse.sources.landing import read_upload_folder
from tillhouse.sources.storage import materialize
from tillhouse.streaming.ingest import start_line_load, start_upload_ingest

JOBS = {
    name: job
    for module in (loading, migration, analytics, insights, quality, metadata, models)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
REPORTS = [name for name in vars(Reports) if not name.startswith("_")]
_REPORT_OPTIONS = {
    "limit": int,
    "sort_by": str,
    "segment": str,
    "start": date.fromisoformat,
    "end": date.fromisoformat,
}
_JOB_OPTIONS = {"store": {"lake_root", "output_dir"}, "period": {"period"}}

Arguments = argparse.Namespace


def number_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Number the records of a CSV export once, and store them as a source for 'load'."""
    read_csv_with_positions(spark, arguments.csv).write.parquet(arguments.output)


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Load batches of a source, and show the table sizes before and after."""
    loader = _create_loader(spark, arguments)
    before = loader.lake.summary()
    if arguments.all:
        runs = loader.load_all()
    elif arguments.next:
        runs = [run] if (run := loader.load_next()) else []
    else:
        runs = [
            (
                loader.backfill(*arguments.range)
                if arguments.range
                else loader.load_batch(arguments.batch)
            )
        ]
    sizes = {
        "before": before.first().asDict(),
        "after": loader.lake.summary().first().asDict(),
    }
    print(json.dumps({"runs": [asdict(run) for run in runs], **sizes}, default=str))


def receive(spark: SparkSession, arguments: Arguments) -> None:
    """Load a folder of CSV uploads, or an outlet's text rows. Lines that were loaded before are passed over."""
    lake = Lake(spark, arguments.lake)
    if arguments.uploads:
        run = load_uploads(lake, read_upload_folder(spark, arguments.uploads))
    else:
        name, path = arguments.feed
        run = load_feed(lake, spark.read.parquet(path), name)
    print(json.dumps(asdict(run), default=str))


def withdraw(spark: SparkSession, arguments: Arguments) -> None:
    """Take loaded batches back out of staging, the fact table and the dimensions."""
    run = roll_back_batches(
        Lake(spark, arguments.lake), arguments.batches, arguments.batch_size
    )
    print(json.dumps(asdict(run), default=str))


def status(spark: SparkSession, arguments: Arguments) -> None:
    """Show the table sizes, the progress through a source, and the next batch."""
    _print_rows(_create_loader(spark, arguments).status())


def watch(spark: SparkSession, arguments: Arguments) -> None:
    """Load the files that have landed in a folder since the last time."""
    lake = Lake(spark, arguments.lake)
    if arguments.uploads:
        start_upload_ingest(
            lake, arguments.uploads, arguments.every, update_model=True
        ).awaitTermination()
    else:
        lines = stream_dataset(spark, arguments.lines, "invoice_lines")
        start_line_load(lake, lines, arguments.every).awaitTermination()
    _print_rows(lake.summary())


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the analytics views, and show their control totals."""
    _print_rows(publish_views(Lake(spark, arguments.lake)))


def deploy(spark: SparkSession, arguments: Arguments) -> None:
    """Create or refresh the lake's objects in Spark's catalog, verify them, and record their sizes, quality and use."""
    deployment = Deployment(Lake(spark, arguments.lake), arguments.name)
    deployment.create()
    deployment.verify()
    refresh_catalogue_from_lake(deployment.lake, arguments.name)
    _print_rows(
        deployment.record_sizes().select(
            "schema_name", "object_name", "column_count", "row_count", "quality_score"
        )
    )


def maintain(spark: SparkSession, arguments: Arguments) -> None:
    """Refresh the customers' recency, and compact tables that many small loads have written."""
    lake = Lake(spark, arguments.lake)
    upkeep.compact(lake)
    upkeep.refresh_recency(lake)


def audit(spark: SparkSession, arguments: Arguments) -> None:
    """Check the fact table and the dimensions against staging, and fail if they differ."""
    findings = materialize(audit_model(Lake(spark, arguments.lake)))
    _print_rows(findings)
    if not findings.filter("NOT is_consistent").isEmpty():
        raise SystemExit("the model does not match staging")


def report(spark: SparkSession, arguments: Arguments) -> None:
    """Answer a dashboard's request from the lake. With a user, the request is entered in the activity log."""
    lake = Lake(spark, arguments.lake)
    answer = getattr(Reports(lake), arguments.name)
    given = {
        name: value
        for name in _REPORT_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if unknown := given.keys() - inspect.signature(answer).parameters.keys():
        raise ValueError(
            f"the report {arguments.name} takes no {', '.join(sorted(unknown))}"
        )
    request = partial(answer, **given)
    subject = f"{metadata.LAKE_NAME}.{REPORT_OBJECTS[arguments.name]}".upper()
    _print_rows(
        run_logged_request(lake, arguments.user, subject, request)
        if arguments.user
        else request()
    )


def job(spark: SparkSession, arguments: Arguments) -> None:
    """Run any job on a folder of data sets."""
    run = JOBS[arguments.name]
    given = {}
    for option, parameters in _JOB_OPTIONS.items():
        taken = dict.fromkeys(
            parameters & inspect.signature(run).parameters.keys(),
            getattr(arguments, option),
        )
        if getattr(arguments, option) and not taken:
            raise ValueError(f"the job {arguments.name} takes no --{option}")
        given |= taken
    result = run(spark, arguments.data, **given)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _print_rows(result)


def _create_loader(spark: SparkSession, arguments: Arguments) -> Loader:
    return Loader(
        Lake(spark, arguments.lake),
        spark.read.parquet(arguments.source),
        arguments.batch_size,
    )


def _print_rows(rows: DataFrame) -> None:
    records = to_client_records(rows).select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    )
    for (record,) in records.toLocalIterator():
        print(record)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Load and analyse retail invoice lines."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[SparkSession, Arguments], None], *paths: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        options.set_defaults(action=action)
        for path in paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        if action in (load, status, withdraw):
            options.add_argument("--batch-size", type=int, default=BATCH_SIZE)
        return options

    command(number_csv, "csv", "output")

    batches = command(load, "lake", "source").add_mutually_exclusive_group(
        required=True
    )
    batches.add_argument("--batch", type=int, metavar="NUMBER")
    batches.add_argument("--range", type=int, nargs=2, metavar=("FIRST", "LAST"))
    batches.add_argument("--next", action="store_true")
    batches.add_argument("--all", action="store_true")
    command(status, "lake", "source")
    command(withdraw, "lake").add_argument(
        "batches", type=int, nargs="+", metavar="BATCH"
    )

    deliveries = command(receive, "lake").add_mutually_exclusive_group(required=True)
    deliveries.add_argument("--uploads", metavar="PATH", help="a folder of CSV uploads")
    deliveries.add_argument(
        "--feed",
        nargs=2,
        metavar=("NAME", "PATH"),
        help="a feed's name and its rows as Parquet",
    )

    options = command(watch, "lake")
    options.add_argument(
        "--every", metavar="INTERVAL", help="keep running, for example every '1 minute'"
    )
    folders = options.add_mutually_exclusive_group(required=True)
    folders.add_argument("--uploads", metavar="PATH", help="a folder of CSV uploads")
    folders.add_argument(
        "--lines",
        metavar="PATH",
        help="a folder of Parquet files of numbered invoice lines",
    )

    command(publish, "lake")
    command(deploy, "lake").add_argument("--name", default=metadata.LAKE_NAME)
    command(maintain, "lake")
    command(audit, "lake")

    options = command(report, "lake")
    options.add_argument("name", choices=REPORTS)
    options.add_argument("--user", metavar="NAME")
    for name, kind in _REPORT_OPTIONS.items():
        options.add_argument(f"--{name.replace('_', '-')}", type=kind)

    options = command(job, "data")
    options.add_argument(
        "name", choices=sorted(JOBS), metavar="NAME", help=", ".join(sorted(JOBS))
    )
    options.add_argument(
        "--store",
        metavar="PATH",
        help="the lake or folder in which the job keeps its tables",
    )
    options.add_argument(
        "--period",
        metavar="NAME",
        help="the period that a merge into a store applies once",
    )
    options.add_argument(
        "--output",
        metavar="PATH",
        help="write Parquet to this new folder instead of printing",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
    except ValueError as error:
        parser.error(str(error))
