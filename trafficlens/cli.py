"""The command line: one command for each step of the runbook, and ``run`` for the jobs on tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.functions.keys import EXPORT_KINDS, Export
from trafficlens.operators.batching import STAGED_BATCH_FILES
from trafficlens.operators.times import with_event_date
from trafficlens.plans import (
    canonical,
    discovery,
    estimates,
    families,
    impact,
    inventory,
    quality,
    rule_reviews,
    screening,
)
from trafficlens.plans.backfill import Backfill
from trafficlens.plans.views import create_views
from trafficlens.session import build_session
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.canonical import open_canonical_table, insert_new_records
from trafficlens.sinks.compaction import compact_daily_partitions
from trafficlens.sinks.loads import load_json_files, load_parquet_files, stage_and_load
from trafficlens.sinks.resumable import ResumableLoad
from trafficlens.sinks.tables import LOAD_MODES, read_dataset, write_result
from trafficlens.sources.extract import extract_dated_export, extract_export
from trafficlens.sources.listing import list_data_files
from trafficlens.sources.schemas import summarize_column_presence, get_schema_versions
from trafficlens.sources.site import FEED_RECORD_SCHEMA, Site
from trafficlens.sources.transfer import TransferError

log = logging.getLogger(__name__)

JOB_MODULES = (
    inventory,
    canonical,
    quality,
    families,
    rule_reviews,
    impact,
    screening,
    estimates,
    discovery,
)

# How a job's parameter is read from the command line, by its annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job that needs no more than a session and a folder of tables, by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, option in signature.parameters.items()
        if option.default is option.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _extract(spark: SparkSession, args: Namespace) -> object:
    """Copy an export's finished days into a landing folder."""
    export = Export(args.account, args.type)
    return extract_export(
        spark, args.root, args.landing, export, args.window, args.markers, args.dry_run
    )


def _extract_dated(spark: SparkSession, args: Namespace) -> object:
    """Copy a date range of an export of unknown layout into a landing folder."""
    return extract_dated_export(
        spark, args.root, args.landing, args.window, args.force_scan, args.dry_run
    )


def _stage(spark: SparkSession, args: Namespace) -> object:
    """Stage Parquet files and append them to a table under the day of loading."""
    return stage_and_load(
        spark, args.source, args.staging, args.table, args.ingest_date, args.batch_files
    )


def _load(spark: SparkSession, args: Namespace) -> object:
    """Load a folder's Parquet files into a table."""
    names = (
        "partition_by",
        "cluster_by",
        "event_time",
        "batch_files",
        "schema",
        "name",
    )
    options = {name: getattr(args, name) for name in names}
    return load_parquet_files(spark, args.source, args.table, args.mode, **options)


def _load_new(spark: SparkSession, args: Namespace) -> object:
    """Append the Parquet files that were not loaded before, continuing after any stop."""
    batches = ResumableLoad(
        args.source, BatchTable(spark, args.table), args.ledger, args.batch_files
    ).run()
    return f"Loaded {batches} batches"


def _load_json(spark: SparkSession, args: Namespace) -> object:
    """Append newline-delimited JSON decisions to a table, setting bad lines aside."""
    return load_json_files(
        spark,
        args.source,
        args.table,
        args.quarantine,
        args.schema,
        args.event_time,
        args.name,
    )


def _schemas(spark: SparkSession, args: Namespace) -> object:
    """Show which columns a folder's Parquet files have, lack or disagree on, without loading them."""
    return summarize_column_presence(
        get_schema_versions(list_data_files(spark, args.source), args.source)
    )


def _merge(spark: SparkSession, args: Namespace) -> object:
    """Insert the staged rows with new ids into the canonical table."""
    staged = read_dataset(spark, args.staged).drop("ingest_date")
    if args.event_time is not None:
        staged = with_event_date(staged, args.event_time)
    merged = insert_new_records(
        open_canonical_table(spark, args.canonical), staged, args.dedupe, args.name
    )
    return "Merged" if merged else f"The merge {args.name} was done before"


def _compact(spark: SparkSession, args: Namespace) -> object:
    """Rewrite day folders of small files into a new folder of large ones."""
    return compact_daily_partitions(spark, args.source, args.target, args.day_column)


def _backfill(spark: SparkSession, args: Namespace) -> object:
    """Extract, stage, merge and validate a date range, continuing after any stop."""
    export = Export(args.account, args.type)
    options = {"batch_files": args.batch_files, "time_column": args.time_column}
    backfill = Backfill(
        spark, args.root, args.work, args.canonical, export, args.window, **options
    )
    return backfill.run(read_dataset(spark, args.control)).daily_counts.orderBy(
        "event_date"
    )


def _sql(spark: SparkSession, args: Namespace) -> object:
    """Run a Spark SQL query on the site's tables and on its labelled traffic."""
    create_views(spark, args.data_dir, args.window)
    result = spark.sql(args.statement)
    return write_result(result, "query", args.output) if args.output else result


def _run_job(spark: SparkSession, args: Namespace) -> object:
    names = list(inspect.signature(args.job).parameters)[1:]
    result = args.job(spark, **{name: getattr(args, name) for name in names})
    return (
        write_result(result, args.job.__name__, args.output)
        if args.output and "output" not in names
        else result
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    window, export, dry_run, batched, timed, site, named = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    window.add_argument(
        "--start",
        type=date.fromisoformat,
        default=REPORTING_YEAR.start,
        help="first day",
    )
    window.add_argument(
        "--end", type=date.fromisoformat, default=REPORTING_YEAR.end, help="last day"
    )
    export.add_argument("--account", required=True, help="the account id at the vendor")
    export.add_argument(
        "--type",
        choices=EXPORT_KINDS,
        default=EXPORT_KINDS[0],
        help="the kind of export",
    )
    dry_run.add_argument(
        "--dry-run", action="store_true", help="only count what would be copied"
    )
    batched.add_argument(
        "--batch-files", type=int, default=STAGED_BATCH_FILES, help="files per load job"
    )
    timed.add_argument(
        "--time-column",
        help="the logs' event time, if not ts, timestamp or event_timestamp",
    )
    site.add_argument(
        "--table",
        dest="tables",
        action="append",
        default=[],
        metavar="NAME=TABLE",
        help="read one of the site's tables from the catalog or from another path",
    )
    named.add_argument("--event-time", help="the column to derive event_date from")
    named.add_argument("--name", help="a name under which this is applied at most once")

    parser = ArgumentParser(prog="trafficlens")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, locations: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        for location in locations.split():
            added.add_argument(location)
        added.set_defaults(handler=handler)
        return added

    extract = command(_extract, "root landing", window, export, dry_run)
    extract.add_argument(
        "--markers",
        action=BooleanOptionalAction,
        default=True,
        help="wait for _SUCCESS",
    )
    command(_extract_dated, "root landing", window, dry_run).add_argument(
        "--force-scan", action="store_true"
    )
    command(_stage, "source staging table", batched).add_argument(
        "--ingest-date", type=date.fromisoformat
    )
    load = command(_load, "source table", batched, named)
    load.add_argument("--mode", choices=LOAD_MODES, default="append")
    load.add_argument(
        "--partition-by", nargs="+", default=(), help="the columns to make folders of"
    )
    load.add_argument(
        "--cluster-by", nargs="+", default=(), help="the columns to order the rows by"
    )
    load.add_argument(
        "--schema", help="the columns as DDL, in place of those of the files"
    )
    command(_load_new, "source table ledger", batched)
    load_json = command(_load_json, "source table quarantine", named)
    load_json.add_argument(
        "--schema", default=FEED_RECORD_SCHEMA, help="the fields of a line, as DDL"
    )
    command(_schemas, "source")
    merge = command(_merge, "staged canonical", named)
    merge.add_argument(
        "--dedupe", action="store_true", help="insert each new id only once"
    )
    command(_compact, "source target").add_argument(
        "--day-column", default="export_date"
    )
    command(_backfill, "root work canonical control", window, export, batched, timed)
    command(_sql, "data_dir statement", window, site, timed).add_argument(
        "--output", help="where to store the result"
    )

    run = commands.add_parser("run", help="Run a job on the site's tables.")
    job_parsers = run.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        options = dict(list(inspect.signature(job).parameters.items())[2:])
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        parents = (
            [site, timed, window] if options.pop("window", None) else [site, timed]
        )
        description = job.__doc__.replace("``", "")
        job_parser = job_parsers.add_parser(
            name, parents=parents, help=summary, description=description
        )
        job_parser.add_argument("data_dir")
        job_parser.add_argument("--output", help="where to store the result")
        options.pop("output", None)
        for option in options.values():
            kind = _ARGPARSE_KWARGS_BY_TYPE[option.annotation.removesuffix(" | None")]
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}", default=option.default, **kind
            )
        job_parser.set_defaults(handler=_run_job, job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for unusable input and 2 if any file failed to copy."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trafficlens").setLevel(logging.INFO)
    try:
        if "start" in args:
            args.window = DateWindow(args.start, args.end)
        if "tables" in args:
            tables = dict(option.partition("=")[::2] for option in args.tables)
            args.data_dir = Site(args.data_dir, tables, args.time_column)
        result = args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (
        TransferError,
        ValueError,
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
    ) as error:
        log.error("%s", error)
        return 2 if isinstance(error, TransferError) else 1
    if isinstance(result, DataFrame):
        result.show(50, truncate=60)
    else:
        print(result)
    return 0
