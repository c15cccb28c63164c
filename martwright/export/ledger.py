"""Run ledger: an append-only log of start and finish events, aggregated into one row per run."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    struct,
    unix_micros,
    when,
)

from martwright.operators.constraints import TableSpec
from martwright.sources.folders import Folder
from martwright.sources.literals import create_empty_df
from martwright.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
EVENT_SCHEMA = SCHEMAS["run_events"]
RUNS_SPEC = TableSpec(
    "export_runs",
    {
        "run_id": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "rows_loaded": "string",
        "error": "string",
    },
    key=["run_id"],
    not_null=["started_at", "status"],
)


def get_latest_run_states(events_df: DataFrame) -> DataFrame:
    """Return the latest state of each started run from batch or streaming ledger events.

    The latest finish event determines the status. Ties are broken by ascending status, so a failure
    takes precedence over a simultaneous success. A run with no finish event stays ``running``
    indefinitely. Duplicate and out-of-order events do not affect the result.
    """
    is_start = col("status") == RUNNING
    # Bitwise NOT reverses the timestamp order, so that min() selects the latest finish event.
    recency = bitwise_not(unix_micros("written_at")).alias("recency")
    finish_event = struct(recency, "status", "written_at", "rows_loaded", "error")
    runs_df = events_df.groupBy("run_id").agg(
        F.min(when(is_start, col("written_at"))).alias("started_at"),
        F.min(when(~is_start, finish_event)).alias("finish"),
    )
    return runs_df.filter(col("started_at").isNotNull()).select(
        "run_id",
        "started_at",
        col("finish.written_at").alias("finished_at"),
        coalesce("finish.status", lit(RUNNING)).alias("status"),
        "finish.rows_loaded",
        "finish.error",
    )


def get_run_starts(events_df: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``started_at`` as in ``get_latest_run_states``, but without a sort."""
    starts_df = events_df.filter(col("status") == RUNNING)
    return starts_df.groupBy("run_id").agg(F.min("written_at").alias("started_at"))


class RunEvent(NamedTuple):
    """A single event in the run ledger."""

    run_id: str
    written_at: datetime
    status: str
    rows_loaded: str | None = None
    error: str | None = None


class RunLedger:
    """Append-only log that stores each run event as a small, immutable JSON file.

    The ``mirror`` callback receives every event. The files are the source of truth, so mirror
    errors are logged rather than raised.
    """

    def __init__(
        self, folder: Folder, mirror: Callable[[RunEvent], None] | None = None
    ) -> None:
        self.folder = folder
        self._mirror = mirror

    def start(self, run_id: str) -> None:
        """Record a run as running. Raise ``FileExistsError`` if ``run_id`` was already used."""
        self._write(RunEvent(run_id, datetime.now(UTC), RUNNING))

    def succeed(self, run_id: str, rows_loaded: Mapping[str, int]) -> None:
        """Record a successful run with the row count of each mart."""
        counts_json = json.dumps(rows_loaded) if rows_loaded else None
        self._write(
            RunEvent(run_id, datetime.now(UTC), SUCCESS, rows_loaded=counts_json)
        )

    def fail(self, run_id: str, error: str) -> None:
        """Record a failed run with its error message."""
        self._write(RunEvent(run_id, datetime.now(UTC), FAILED, error=error))

    def events(self) -> DataFrame:
        """Return all events recorded so far."""
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, EVENT_SCHEMA)
        return self.folder.spark.read.schema(EVENT_SCHEMA).json(
            self.folder.path, mode="FAILFAST"
        )

    def event_stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future events."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(EVENT_SCHEMA)
        return reader.json(self.folder.path, mode="FAILFAST")

    def runs(self) -> DataFrame:
        """Return one row per recorded run with its latest state."""
        return get_latest_run_states(self.events())

    def _write(self, event: RunEvent) -> None:
        event_json = json.dumps(event._asdict(), default=datetime.isoformat)
        self.folder.add_text(f"run-{event.run_id}-{event.status}.json", event_json)
        if self._mirror:
            try:
                self._mirror(event)
            except Exception:
                logger.exception(
                    "the ledger's mirror missed a write of run %s", event.run_id
                )
