"""Command-line interface: `python -m driftline`, or `spark-submit driftline/__main__.py` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import SparkSession

from driftline.errors import DriftlineError
from driftline.operators.documents import count_fields
from driftline.operators.features import enrich_trips
from driftline.operators.ingest import apply_deliveries, load_csv, resume_load
from driftline.plans.index import all_jobs
from driftline.plans.inputs import read_landed_batches
from driftline.session import build_session
from driftline.sources.collection import Collection
from driftline.sources.csv_files import read_csv
from driftline.sources.document_store import export_documents, dry_run_export
from driftline.sources.landing import land_csv_files

_HANDLED_ERRORS = (DriftlineError, PySparkException, Py4JJavaError)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code, which is 1 if anything failed."""
    args = _build_parser().parse_args(argv)
    if args.command is _cmd_list_jobs:
        return _cmd_list_jobs()
    try:
        return args.command(spark or build_session(), args)
    except (DriftlineError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="driftline",
        description="Load and analyse trip feeds whose schema changes.",
    )
    commands = parser.add_subparsers(required=True)

    load = commands.add_parser(
        "load", help="enrich trip CSVs and append them to a collection, one batch each"
    )
    load.add_argument("paths", nargs="+", help="CSV files or folders")
    load.add_argument("--collection", required=True, help="folder of the collection")
    load.add_argument(
        "--replace",
        action="store_true",
        help="replace what the same path loaded before",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="reject a batch with a malformed time or rate code",
    )
    load.add_argument(
        "--zone",
        help="time zone of the trip clocks, for true durations across clock changes",
    )
    load.set_defaults(command=_cmd_load)

    export = commands.add_parser(
        "export", help="enrich a trip CSV and insert it into a document database"
    )
    export.add_argument("path")
    target = export.add_mutually_exclusive_group(required=True)
    target.add_argument("--address", help="mongodb://...")
    target.add_argument(
        "--dry-run",
        metavar="FOLDER",
        help="write the documents below this folder as JSON Lines",
    )
    export.add_argument("--database", required=True)
    export.add_argument("--collection", required=True)
    export.set_defaults(command=_cmd_export)

    show = commands.add_parser("show", help="print one document of a collection")
    show.add_argument("collection")
    show.add_argument("--batch")
    show.set_defaults(command=_cmd_show)

    fields = commands.add_parser(
        "fields", help="count the fields and value types in each batch of a collection"
    )
    fields.add_argument("collection")
    fields.add_argument("--rows", type=int, default=200, help="how many rows to print")
    fields.set_defaults(command=_cmd_fields)

    land = commands.add_parser(
        "land", help="add CSV files to the landing tables, unparsed, one batch each"
    )
    land.add_argument("path", help="a file, folder or glob")
    land.add_argument("data_dir")
    land.add_argument("--feed", required=True, help="who sent the files")
    land.set_defaults(command=_cmd_land)

    resume = commands.add_parser(
        "resume", help="load the landed batches that a collection does not hold yet"
    )
    resume.add_argument("data_dir")
    resume.add_argument("--collection", required=True, help="folder of the collection")
    resume.add_argument(
        "--replace",
        action="store_true",
        help="let a file's redelivery replace the earlier one",
    )
    resume.set_defaults(command=_cmd_resume)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_cmd_list_jobs
    )

    run = commands.add_parser(
        "run", help="run a ready-made job over a folder of landing tables"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="new folder for the tables that the job writes")
    run.add_argument(
        "--save",
        help="new folder for the whole result as Parquet, instead of printing its start",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to print")
    run.set_defaults(command=_cmd_run)
    return parser


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> int:
    collection = Collection(spark, args.collection)
    exit_code = 0
    for path in args.paths:
        try:
            n_stored = load_csv(
                path,
                collection,
                path,
                replace=args.replace,
                strict=args.strict,
                zone=args.zone,
            )
            print(f"{path}: stored {n_stored} documents")
        except _HANDLED_ERRORS as error:
            print(f"{path}: failed, nothing stored: {error}", file=sys.stderr)
            exit_code = 1
    return exit_code


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> int:
    trips = enrich_trips(read_csv(spark, args.path))
    if args.dry_run:
        n_documents = dry_run_export(
            trips, f"{args.dry_run}/{args.database}/{args.collection}"
        )
    else:
        n_documents = export_documents(
            trips, args.address, args.database, args.collection
        )
    print(
        f"{args.path}: {'would insert' if args.dry_run else 'inserted'} {n_documents} documents"
    )
    return 0


def _cmd_show(spark: SparkSession, args: argparse.Namespace) -> int:
    document = Collection(spark, args.collection).find_one(args.batch)
    if document is None:
        raise DriftlineError("no such document")
    print(json.dumps(document, indent=2, ensure_ascii=False))
    return 0


def _cmd_fields(spark: SparkSession, args: argparse.Namespace) -> int:
    counts = count_fields(
        Collection(spark, args.collection).table.read(), group="batch_id", source="doc"
    )
    counts.orderBy("batch_id", "field_name", "value_type").show(
        args.rows, truncate=False
    )
    return 0


def _cmd_land(spark: SparkSession, args: argparse.Namespace) -> int:
    now = datetime.now(UTC).replace(tzinfo=None)
    batch_ids = land_csv_files(spark, args.path, args.feed, now, args.data_dir)
    print(f"landed batches {batch_ids[0]} to {batch_ids[-1]}")
    return 0


def _cmd_resume(spark: SparkSession, args: argparse.Namespace) -> int:
    load_fn = apply_deliveries if args.replace else resume_load
    loaded_batches = load_fn(
        read_landed_batches(spark, args.data_dir), Collection(spark, args.collection)
    )
    print(f"loaded {len(loaded_batches)} batches")
    return 0


def _cmd_list_jobs() -> int:
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in all_jobs().items()
        )
    )
    return 0


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = all_jobs()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise DriftlineError(
            f"{args.job} writes no tables; use --save to keep its result"
        )
    result = (
        job(spark, args.data_dir, output=args.output)
        if args.output
        else job(spark, args.data_dir)
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)
    return 0
