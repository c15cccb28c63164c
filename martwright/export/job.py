"""Orchestrate an export run: ingest source files, publish marts and update the run ledger."""

import logging
import secrets
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.concurrency import run_concurrently
from martwright.export.audit import MartAudit, audit_marts
from martwright.export.definition import Source, Summary
from martwright.export.errors import (
    BuildError,
    ExportFailure,
    PublishValidationError,
    format_error,
    is_data_error,
)
from martwright.export.ledger import FAILED, RUNNING, SUCCESS
from martwright.export.staging import stage_run
from martwright.export.storage import ExportStorage
from martwright.export.summaries import update_summary
from martwright.functions.temporal import DayRange
from martwright.sources.scratch import ScratchScope, materialize

logger = logging.getLogger(__name__)


def run_export(
    source: Source,
    periods: Sequence[str],
    storage: ExportStorage,
    incremental: bool = False,
) -> "ExportRun":
    """Export the pinned months or years of a source and return the finished run.

    Publishing is all-or-nothing, and every failure is recorded in the ledger. Data errors are
    reported through the run's ``status`` and ``error``; other errors are also re-raised. An invalid
    or empty list of periods is rejected before anything is written. It is safe to rerun an export
    that failed or was killed.

    An ``incremental`` run publishes the same marts, but reuses the stored summaries of previously
    processed files instead of rereading those files.
    """
    run = ExportRun(source, periods, storage)
    with run.recorded():
        run.ingest()
        run.stage(incremental)
        run_concurrently(storage.raw.spark, run.check, run.load)
        run.publish()
    return run


class ExportRun:
    """The steps and state of a single export run."""

    def __init__(
        self, source: Source, periods: Sequence[str], storage: ExportStorage
    ) -> None:
        self.source = source
        self.periods = periods
        self.days = DayRange.covering(periods)
        self.storage = storage
        self.run_id = secrets.token_hex(4)
        self.status = RUNNING
        self.failure: Exception | None = None
        self.staged: dict[str, DataFrame] = {}
        self.audits: dict[str, MartAudit] = {}

    @property
    def error(self) -> str | None:
        """The error message recorded in the ledger, or None if the run has not failed."""
        return None if self.failure is None else format_error(self.failure)

    @contextmanager
    def recorded(self) -> Iterator[None]:
        """Record the run's start in the ledger, and mark it as failed if the block raises.

        A killed run writes no further events, so its status stays ``running``.
        """
        self.storage.ledger.start(self.run_id)
        logger.info("run %s pins %s", self.run_id, ", ".join(self.periods))
        try:
            yield
        except Exception as error:
            self.status, self.failure = FAILED, error
            logger.error("run %s failed: %s", self.run_id, self.error)
            self.storage.ledger.fail(self.run_id, self.error)
            if not isinstance(error, ExportFailure):
                raise

    def ingest(self) -> None:
        """Initialize storage as needed and ingest any pinned files missing from the raw layer."""
        self.storage.target.prepare(self.source.specs)
        self.storage.raw.ingest_source(self.source, self.periods, self.run_id)

    def stage(self, incremental: bool = False) -> None:
        """Build all marts from the full raw layer and write them to this run's staging folder.

        Raw files are not pruned by month, because a file may contain out-of-period rows that belong
        to a pinned month.
        """
        try:
            with ScratchScope():
                summaries = {
                    summary.name: self._summarized(summary, incremental)
                    for summary in self.source.summaries
                }
                mart_dfs = self.source.build(
                    {**self.storage.raw.tables(), **summaries}, self.days
                )
                snapshot = stage_run(
                    self.storage.staging, self.source.marts, mart_dfs, self.run_id
                )
        except Exception as error:
            if is_data_error(error):
                raise BuildError(
                    f"cannot build the marts: {format_error(error)}"
                ) from error
            raise
        self.staged = dict(snapshot)

    def check(self) -> None:
        """Audit the staged marts against their constraints and the published row counts."""
        specs = self.source.specs
        self.audits = audit_marts(specs, self.staged, self.storage.published(specs))

    def load(self, mart_names: Collection[str] | None = None) -> None:
        """Copy the given staged marts (all by default) into load tables hidden from readers."""
        names = self.staged if mart_names is None else mart_names
        self.storage.target.load(
            {name: self.staged[name] for name in names}, self.run_id
        )

    def publish(self) -> None:
        """Publish the loaded marts and record the run as successful, unless an audit failed."""
        specs = self.source.specs
        violations = [
            msg for spec in specs for msg in self.audits[spec.name].objections(spec)
        ]
        if violations:
            raise PublishValidationError(f"publish refused: {'; '.join(violations)}")
        rows_loaded = {
            spec.name: self.audits[spec.name].findings.row_count for spec in specs
        }
        self.storage.target.publish(specs, self.run_id)
        try:
            self.storage.target.refresh_statistics(specs)
        except Exception:
            # The new marts are already visible to readers, so failing the run would be misleading.
            logger.exception(
                "run %s is published, but its statistics are stale", self.run_id
            )
        self.storage.ledger.succeed(self.run_id, rows_loaded)
        self.status = SUCCESS
        logger.info("run %s published %s", self.run_id, rows_loaded)

    def _summarized(self, summary: Summary, incremental: bool) -> DataFrame:
        raw_layer = self.storage.raw
        in_date_range = self.days.holds_day(col("day"))
        if incremental:
            return update_summary(self.storage.summaries, raw_layer, summary).filter(
                in_date_range
            )
        return materialize(
            summary.summarize(raw_layer.table(summary.table)).filter(in_date_range)
        )
