"""Storage layers that persist between export runs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from martwright.export.ledger import RunLedger
from martwright.export.raw import RawLayer
from martwright.export.targets import DatabaseTarget, FileTarget, ServingTarget
from martwright.operators.constraints import TableSpec
from martwright.sources.catalog import Namespace
from martwright.sources.folders import Folder
from martwright.sources.jdbc import Database
from martwright.sources.store import TableStore

RETAINED_RUNS = 5
DEFAULT_SCHEMA = "analytics"


@dataclass(frozen=True)
class ExportStorage:
    """Handles to an export's persistent state. Creating them does not write to storage.

    Attributes:
        raw: The ingested files.
        summaries: Per-file aggregates maintained by incremental runs.
        staging: The marts built by each run, one folder per run. The latest is the mart layer.
        target: The serving target for published marts.
        ledger: The history of all runs.
    """

    raw: RawLayer
    summaries: TableStore
    staging: TableStore
    target: ServingTarget
    ledger: RunLedger

    @classmethod
    def at(
        cls,
        folder: Folder,
        schema: str = DEFAULT_SCHEMA,
        database: Database | None = None,
    ) -> Self:
        """Open the storage in a folder. Serve marts under ``schema``, in ``database`` if given."""
        if database:
            target = DatabaseTarget(database, schema)
            ledger = RunLedger(folder / "ledger", mirror=target.mirror_ledger)
        else:
            published_store = TableStore(folder / "published", keep=RETAINED_RUNS)
            target = FileTarget(published_store, Namespace(schema, folder / "catalog"))
            ledger = RunLedger(folder / "ledger")
        return cls(
            raw=RawLayer(folder / "raw"),
            summaries=TableStore(folder / "summaries"),
            staging=TableStore(folder / "staging", keep=RETAINED_RUNS),
            target=target,
            ledger=ledger,
        )

    def published(self, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
        """Return the currently published marts by name. Marts never published are empty."""
        marts = self.target.published(specs)
        return {
            spec.name: (
                marts[spec.name] if spec.name in marts else spec.empty(self.raw.spark)
            )
            for spec in specs
        }

    def unused_folders(self) -> list[str]:
        """List expired and orphaned folders. Only valid while no export is running."""
        expired_published = (
            self.target.store.expired() if isinstance(self.target, FileTarget) else []
        )
        expired_intermediate = [*self.summaries.expired(), *self.staging.expired()]
        return [*self.raw.unlogged_folders(), *expired_intermediate, *expired_published]
