"""Build, inspect and report on analytics marts.

Arguments can also be kept in a file, one to a line, and passed as @FILE.
"""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.export import ExportStorage, Source, inventory, run_export
from martwright.export.definition import PERIOD_PLACEHOLDER
from martwright.export.errors import ExportFailure
from martwright.export.ledger import SUCCESS
from martwright.export.raw import get_file_name
from martwright.export.storage import DEFAULT_SCHEMA, RETAINED_RUNS
from martwright.functions.temporal import DayRange
from martwright.plans.monitoring.dashboard import headline_figures, refresh_dashboard
from martwright.plans.monitoring.runs import build_run_report
from martwright.plans.taxi.incremental import IncrementalZoneMart
from martwright.plans.taxi.marts import TAXI_SOURCE
from martwright.session import build_session
from martwright.sources.folders import Folder
from martwright.sources.jdbc import Database
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.store import TableStore
from martwright.sources.tables import read_table
from martwright.streaming.live import watch_run_status
from martwright.streaming.subscription import Subscription

Command = Callable[[SparkSession, argparse.Namespace], int]

EXIT_OK = 0
EXIT_FAILED = 1
MAX_DISPLAY_ROWS = 1_000


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(build_session(), options)
    except ExportFailure as failure:
        print(failure, file=sys.stderr)
        return EXIT_FAILED


def export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest the pinned files, build all marts, and publish them if they pass their checks."""
    storage = _create_storage(spark, options)
    run = run_export(
        _resolve_source(options), options.months, storage, options.incremental
    )
    return EXIT_OK if run.status == SUCCESS else EXIT_FAILED


def inspect(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the row counts of the stored tables and ingested files. Writes nothing."""
    storage = _create_storage(spark, options)
    lines = inventory(storage).collect()
    if not lines:
        print(f"Nothing has been exported to {options.storage} yet.")
    times = (file.ingested_at for file in storage.raw.logged_files())
    for line in lines:
        ingested = f"  ingested {next(times)[:16]} UTC" if line.layer == "files" else ""
        print(f"{line.layer:6}{line.name:40}{line.row_count:18,}{ingested}")
    for path in storage.unused_folders():
        print(f"No longer used: {path}")
    return EXIT_OK


def runs(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the newest runs in the ledger, once or whenever they change."""
    ledger = _create_storage(spark, options).ledger
    if not options.follow:
        return _show(build_run_report(ledger.events()))
    status = watch_run_status(ledger.event_stream())
    Subscription(
        status, create_scratch_folder(spark, "runs"), on_result=_show
    ).start().awaitTermination()
    return EXIT_OK


def merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest the pinned months, and upsert their new trips into the incremental zone mart."""
    mart, files, raw = _ingest_for_zone_mart(spark, options, options.months)
    mart.merge(files, raw["trips"], raw["zones"], options.months)
    return EXIT_OK


def backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest one month, and recompute only its days in the incremental zone mart."""
    mart, files, raw = _ingest_for_zone_mart(spark, options, [options.month])
    mart.backfill(options.month, files, raw["trips"], raw["zones"])
    return EXIT_OK


def dashboard(spark: SparkSession, options: argparse.Namespace) -> int:
    """Refresh and store the dashboard's panels, and show its headline figures."""
    storage = _create_storage(spark, options)
    panels = refresh_dashboard(
        TableStore(Folder(spark, options.storage) / "dashboard", keep=RETAINED_RUNS),
        options.at or datetime.now(UTC),
        run_events=storage.ledger.events(),
        sessions=read_table(spark, options.activity, "db_sessions"),
        statement_log=read_table(spark, options.activity, "statement_log"),
        marts=storage.published(TAXI_SOURCE.specs),
    )
    return _show(headline_figures(panels))


def query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query on a folder of input tables, and show or save its result."""
    result = options.function(spark, options.tables)
    if options.output is None:
        return _show(result)
    result.write.parquet(options.output)
    return EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martwright", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Command, ingests: bool = False) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command, source=TAXI_SOURCE)
        if command is not query:
            options.add_argument(
                "--storage", required=True, help="folder of the export's state"
            )
            options.add_argument(
                "--schema", default=DEFAULT_SCHEMA, help="where marts are served"
            )
        if ingests:
            options.add_argument(
                "--url",
                nargs=2,
                action="append",
                default=[],
                metavar=("TABLE", "URL"),
                help="where a raw table's files come from; {period} stands for the month",
            )
            options.add_argument(
                "--mirror", help="folder with downloaded copies of the files"
            )
        return options

    months = {
        "nargs": "+",
        "required": True,
        "type": _period,
        "help": "the pinned months",
    }
    options = add(export, ingests=True)
    options.add_argument("--months", "--periods", **months)
    options.add_argument("--source", type=_imported, help="a Source, as MODULE:NAME")
    options.add_argument(
        "--incremental",
        action="store_true",
        help="read only files that no such run has read yet",
    )
    add(inspect)
    add(runs).add_argument(
        "--follow", action="store_true", help="keep watching until stopped"
    )
    add(merge, ingests=True).add_argument("--months", **months)
    add(backfill, ingests=True).add_argument("--month", required=True, type=_period)
    options = add(dashboard)
    options.add_argument(
        "--activity", required=True, help="folder of the two database logs"
    )
    options.add_argument(
        "--at", type=_moment, help="refresh time; in UTC unless it names a zone"
    )
    options = add(query)
    options.add_argument("function", type=_imported, help="the query, as MODULE:NAME")
    options.add_argument("tables", help="folder of the input tables")
    options.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    return parser


def _period(text: str) -> str:
    try:
        DayRange.of(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None
    return text


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _imported(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(error) from None


def _resolve_source(options: argparse.Namespace) -> Source:
    source, urls = options.source, dict(options.url)
    if unknown := urls.keys() - {feed.table for feed in source.feeds}:
        raise SystemExit(f"the source has no raw table {', '.join(sorted(unknown))}")
    feeds = [replace(feed, url=urls.get(feed.table, feed.url)) for feed in source.feeds]
    if options.mirror:
        names = {get_file_name(feed.url): feed for feed in feeds}
        is_own = (
            feed.is_lookup or PERIOD_PLACEHOLDER in name for name, feed in names.items()
        )
        if len(names) < len(feeds) or not all(is_own):
            raise SystemExit(
                "a mirror is one folder, so it needs a different name for every file"
            )
        source = replace(
            source, locate=lambda url: f"{options.mirror}/{get_file_name(url)}"
        )
    return replace(source, feeds=feeds)


def _create_storage(spark: SparkSession, options: argparse.Namespace) -> ExportStorage:
    folder = Folder(spark, options.storage)
    return ExportStorage.at(folder, options.schema, Database.configured(spark))


def _ingest_for_zone_mart(
    spark: SparkSession, options: argparse.Namespace, months: Sequence[str]
) -> tuple[IncrementalZoneMart, list[str], dict[str, DataFrame]]:
    """The incremental mart, the URLs of all ingested trip files, and the raw tables."""
    raw = _create_storage(spark, options).raw
    raw.ingest_source(_resolve_source(options), months)
    urls = [file.source_url for file in raw.logged_files("trips")]
    store = TableStore(
        Folder(spark, options.storage) / "incremental", keep=RETAINED_RUNS
    )
    tables = {"trips": raw.table_by_url("trips"), "zones": raw.table("zones")}
    return IncrementalZoneMart(store, "source_url"), urls, tables


def _show(frame: DataFrame) -> int:
    frame.show(MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_OK
