"""Raw layer: accepted source files, each converted once and tracked in an ingest log.

Each file is written to its own folder and only becomes part of its table once committed to the log.
Rejected, partially written and uncommitted files therefore add no rows, and re-ingesting a file is
idempotent. A logged URL is never read again, even if the source file has changed.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from martwright.concurrency import MAX_CONCURRENT_ACTIONS, map_concurrently
from martwright.export.definition import Feed, UrlResolver, Source
from martwright.export.errors import IngestError, format_error, is_data_error
from martwright.operators.combine import union_labelled
from martwright.sources.contracts import ContractViolation
from martwright.sources.folders import Folder, OwnedFolder
from martwright.sources.journal import Journal
from martwright.sources.literals import create_empty_df

logger = logging.getLogger(__name__)

SOURCE_FILE = "source_file"
LOG_SCHEMA = """
    number int, table string, source_url string, row_count bigint, ingested_at timestamp_ntz,
    run_id string"""
_SCHEMA_FILE = "_schema.ddl"


def get_file_name(url: str) -> str:
    """Return the last path segment of a URL, which is used as the ``source_file`` value."""
    return url.rpartition("/")[2]


@dataclass(frozen=True)
class StoredFile:
    """A validated and converted file that may not be committed to the ingest log yet."""

    table: str
    url: str
    folder: OwnedFolder
    row_count: int


class LoggedFile(NamedTuple):
    """An ingest log entry. ``path`` is relative to the raw layer, and timestamps are in UTC."""

    number: int
    table: str
    source_url: str
    path: str
    row_count: int
    ingested_at: str
    run_id: str | None


class RawLayer:
    """Append-only raw tables in one folder."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._log = Journal(folder / "ingest-log")
        self._logged: dict[tuple[str, str], LoggedFile] = {}

    def create_table(self, feed: Feed) -> None:
        """Create an empty table for the feed if it does not exist."""
        folder = self.folder / feed.table
        schema = feed.contract.schema + (
            "" if feed.is_lookup else f", {SOURCE_FILE} string"
        )
        if not folder.has(_SCHEMA_FILE):
            folder.add_text(_SCHEMA_FILE, schema)
        elif folder.read_text(_SCHEMA_FILE) != schema:
            raise ValueError(
                f"raw table {feed.table} was filled under another column contract"
            )

    def ingest_source(
        self, source: Source, periods: Sequence[str], run_id: str | None = None
    ) -> None:
        """Ingest the source's files for ``periods``, in feed order. See ``ingest``."""
        feed_urls = [(feed, feed.urls(periods)) for feed in source.feeds]
        self._ingest(feed_urls, source.locate, run_id)

    def ingest(
        self,
        feed: Feed,
        urls: Sequence[str],
        resolve_url: UrlResolver = str,
        run_id: str | None = None,
    ) -> None:
        """Store pending files and commit them to the ingest log.

        Files are converted concurrently but committed in order. The first rejected file raises
        ``IngestError``: earlier files stay committed, while it and all later files are discarded.
        """
        self._ingest([(feed, urls)], resolve_url, run_id)

    def pending(self, feed: Feed, urls: Sequence[str]) -> list[str]:
        """Return the URLs not yet logged. A loaded lookup has none, even if its URL has changed."""
        logged_urls = {file.source_url for file in self.logged_files(feed.table)}
        if feed.is_lookup and logged_urls:
            return []
        return [url for url in dict.fromkeys(urls) if url not in logged_urls]

    def store(self, feed: Feed, url: str, resolve_url: UrlResolver = str) -> StoredFile:
        """Convert and validate a file in one pass, adding ``source_file`` unless it is a lookup."""
        folder = (self.folder / feed.table).new_folder("file")
        lineage_columns = (
            {} if feed.is_lookup else {SOURCE_FILE: lit(get_file_name(url))}
        )
        violations = Observation()

        def add_metrics_and_lineage(df: DataFrame) -> DataFrame:
            counts = [count_if(gate.violating).alias(gate.name) for gate in feed.gates]
            return (df.observe(violations, *counts) if counts else df).withColumns(
                lineage_columns
            )

        try:
            source_df = feed.read(self.spark, resolve_url(url))
            row_count = feed.contract.copy(
                source_df, (folder / "rows").path, add_metrics_and_lineage
            )
        except Exception as error:
            folder.remove()
            if isinstance(error, ContractViolation):
                raise IngestError(url, str(error), error.column) from error
            if isinstance(error, FileNotFoundError) or is_data_error(error):
                raise IngestError(url, format_error(error)) from error
            raise
        if row_count < feed.min_rows:
            folder.remove()
            raise IngestError(
                url, f"it has {row_count} rows, but needs {feed.min_rows}"
            )
        failed_gates = {
            gate.name: f"{gate.name} ({count} of {row_count} rows, over {gate.max_percent}%)"
            for gate in feed.gates
            if (count := violations.get[gate.name]) * 100 > row_count * gate.max_percent
        }
        if failed_gates:
            folder.remove()
            raise IngestError(
                url, f"it fails {', '.join(failed_gates.values())}", gates=failed_gates
            )
        return StoredFile(feed.table, url, folder, row_count)

    def try_store(
        self, feed: Feed, url: str, resolve_url: UrlResolver = str
    ) -> StoredFile | IngestError:
        """Call ``store``, returning any ``IngestError`` instead of raising it."""
        try:
            return self.store(feed, url, resolve_url)
        except IngestError as error:
            return error

    def log(self, stored_file: StoredFile, run_id: str | None = None) -> None:
        """Commit a stored file to the ingest log, making its rows visible in the table."""
        entries = self._current_log()
        if (stored_file.table, stored_file.url) in entries:
            raise IngestError(stored_file.url, "another run has logged it meanwhile")
        last_entry = next(reversed(entries.values()), None)
        now = datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
        entry = LoggedFile(
            number=len(entries) + 1,
            table=stored_file.table,
            source_url=stored_file.url,
            path=(stored_file.folder / "rows").path.removeprefix(
                f"{self.folder.path}/"
            ),
            row_count=stored_file.row_count,
            ingested_at=max(now, last_entry.ingested_at) if last_entry else now,
            run_id=run_id,
        )
        self._log.add(entry.number, entry._asdict())
        logger.info("ingested %s: %d rows", stored_file.url, stored_file.row_count)

    def logged_files(self, table: str | None = None) -> list[LoggedFile]:
        """Return the ingest log entries for ``table`` (all tables by default), oldest first."""
        return [
            file for file in self._current_log().values() if table in (None, file.table)
        ]

    def log_table(self) -> DataFrame:
        """Return the ingest log as a DataFrame, where ``number`` gives the ingestion order."""
        return self._log.read(LOG_SCHEMA)

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of a raw table. Files committed later are not included."""
        return self.rows(name, self.logged_files(name))

    def table_by_url(self, name: str) -> DataFrame:
        """Return ``table`` with a ``source_url`` column. Filtering on it prunes other files."""
        dfs_by_url = {
            file.source_url: self.rows(name, [file]) for file in self.logged_files(name)
        }
        return union_labelled(dfs_by_url or {"": self.rows(name, [])}, "source_url")

    def rows(self, name: str, files: Sequence[LoggedFile]) -> DataFrame:
        """Read the given subset of a table's logged files."""
        schema = (self.folder / name).read_text(_SCHEMA_FILE)
        paths = [(self.folder / file.path).path for file in files]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def tables(self) -> dict[str, DataFrame]:
        """Return all raw tables in the folder, keyed by name."""
        return {name: self.table(name) for name in self._table_names()}

    def unlogged_folders(self) -> list[str]:
        """Return uncommitted folders from interrupted or in-progress runs. No table reads them."""
        logged_paths = {file.path.rpartition("/")[0] for file in self.logged_files()}
        stored_paths = [
            f"{table}/{name}"
            for table in self._table_names()
            for name in (self.folder / table).subfolders()
        ]
        return [
            (self.folder / path).path
            for path in stored_paths
            if path not in logged_paths
        ]

    def _ingest(
        self,
        feed_urls: Sequence[tuple[Feed, Sequence[str]]],
        resolve_url: UrlResolver,
        run_id: str | None,
    ) -> None:
        for feed, _ in feed_urls:
            self.create_table(feed)
        files = [
            (feed, url) for feed, urls in feed_urls for url in self.pending(feed, urls)
        ]
        for batch in _batch_pending_files(files):
            first_error = None
            for result in map_concurrently(
                self.spark, lambda file: self.try_store(*file, resolve_url), batch
            ):
                if isinstance(result, IngestError):
                    first_error = first_error or result
                elif first_error:
                    result.folder.remove()
                else:
                    self.log(result, run_id)
            if first_error:
                raise first_error

    def _current_log(self) -> dict[tuple[str, str], LoggedFile]:
        """Return the log keyed by table and URL. Entries are immutable, so only new ones are read."""
        for record in self._log.records(after=len(self._logged)):
            self._logged[record["table"], record["source_url"]] = LoggedFile(**record)
        return self._logged

    def _table_names(self) -> list[str]:
        return [
            name
            for name in self.folder.subfolders()
            if (self.folder / name).has(_SCHEMA_FILE)
        ]


def _batch_pending_files(
    files: Sequence[tuple[Feed, str]],
) -> Iterator[Sequence[tuple[Feed, str]]]:
    """Yield ordered batches of pending files to convert concurrently.

    Work on files after a rejected file is discarded, and a retry starts at the rejected file.
    Quality gates make rejections common, so if any feed has gates, the batch size starts at one and
    doubles up to the concurrency limit.
    """
    batch_size = 1 if any(feed.gates for feed, _ in files) else MAX_CONCURRENT_ACTIONS
    while files:
        yield files[:batch_size]
        files = files[batch_size:]
        batch_size = min(2 * batch_size, MAX_CONCURRENT_ACTIONS)
