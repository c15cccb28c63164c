"""Serving targets for marts: Parquet files or a relational database.

Both load marts into a location hidden from readers, then publish them atomically.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from martwright.concurrency import map_concurrently
from martwright.export.ledger import RUNNING, RUNS_SPEC, RunEvent
from martwright.operators.constraints import TableSpec
from martwright.sources.catalog import (
    ColumnStatistics,
    Namespace,
    AtomicTableAliases,
    versioned_table_name,
)
from martwright.sources.jdbc import Database, TableName, quote_identifiers
from martwright.sources.store import Snapshot, StoredTable, TableStore


class ServingTarget(Protocol):
    """The operations that an export performs on a serving target, in call order."""

    def prepare(self, specs: Sequence[TableSpec]) -> None:
        """Begin a run by creating missing objects, leaving existing ones intact."""

    def published(self, specs: Sequence[TableSpec]) -> Mapping[str, DataFrame]:
        """Return the currently published marts. Marts never published may be absent."""

    def load(self, marts: Mapping[str, DataFrame], run_id: str) -> None:
        """Write marts to the hidden load tables, discarding any data left by earlier runs."""

    def publish(self, specs: Sequence[TableSpec], run_id: str) -> None:
        """Atomically replace all published marts with the loaded ones."""

    def refresh_statistics(self, specs: Sequence[TableSpec]) -> None:
        """Refresh the column statistics of the published marts."""


class FileTarget:
    """Serves marts as a single table store commit.

    ``published`` returns a consistent snapshot that later publishes do not affect. Each mart also
    has a catalog alias for SQL users, and all aliases switch atomically. Statistics are available
    through both access paths.
    """

    def __init__(self, store: TableStore, namespace: Namespace) -> None:
        self.store = store
        self.names = AtomicTableAliases(namespace)
        self._replaced = Snapshot(store.spark)
        self._loaded: dict[str, StoredTable] = {}

    def prepare(self, specs: Sequence[TableSpec]) -> None:
        self._replaced = self.store.current()
        self._loaded = {}

    def published(self, specs: Sequence[TableSpec]) -> Mapping[str, DataFrame]:
        mart_names = {spec.name for spec in specs}
        tables = self.store.current().tables
        return {
            name: self.names.read(name, tables[name])
            for name in tables
            if name in mart_names
        }

    def load(self, marts: Mapping[str, DataFrame], run_id: str) -> None:
        self._loaded = self.store.write(marts, label=run_id)

    def publish(self, specs: Sequence[TableSpec], run_id: str) -> None:
        tables = {spec.name: self._loaded[spec.name] for spec in specs}
        # Commit last, since it is the only step that cannot be rolled back.
        try:
            self.names.switch(tables)
            if (
                self.store.keep
                and (expiring_version := self._replaced.number - self.store.keep) > 0
            ):
                self.names.forget(self.store.snapshot(expiring_version).tables)
            self.store.commit(self._replaced, tables, {"run_id": run_id})
        except BaseException:
            self.names.switch(self.store.current().tables)
            raise

    def refresh_statistics(self, specs: Sequence[TableSpec]) -> None:
        tables = self.store.current().tables
        versioned_names = [
            versioned_table_name(spec.name, tables[spec.name]) for spec in specs
        ]
        map_concurrently(self.store.spark, self.names.versions.analyze, versioned_names)

    def statistics(self, mart: str) -> list[ColumnStatistics]:
        """Return the catalog's column statistics for a published mart."""
        return self.names.versions.statistics(
            versioned_table_name(mart, self.store.current().tables[mart])
        )


@dataclass(frozen=True)
class DatabaseTarget:
    """Serves marts as database tables with key constraints, replaced in a single transaction.

    Spark's writers commit per task, so they only write to the constraint-free load tables.
    Runs share those tables and must not overlap.
    """

    database: Database
    schema: str = "analytics"

    def served_table(self, mart: str) -> TableName:
        """Return the name of the table that readers query."""
        return TableName(self.schema, mart)

    def load_table(self, mart: str) -> TableName:
        """Return the load table's name, in a staging schema that readers need no access to."""
        return TableName(f"{self.schema}_stage", mart)

    def prepare(self, specs: Sequence[TableSpec]) -> None:
        for spec in specs:
            foreign_keys = {
                fk.column: (self.served_table(fk.parent), fk.parent_column)
                for fk in spec.foreign_keys
            }
            self.database.create_table(
                self.served_table(spec.name),
                spec.columns,
                spec.key,
                spec.required,
                foreign_keys,
            )
            self.database.create_table(self.load_table(spec.name), spec.columns)

    def published(self, specs: Sequence[TableSpec]) -> Mapping[str, DataFrame]:
        return {
            spec.name: self.database.read(
                self.served_table(spec.name), _find_integer_key(spec)
            )
            for spec in specs
            if self.database.has_table(self.served_table(spec.name))
        }

    def load(self, marts: Mapping[str, DataFrame], run_id: str) -> None:
        for name, df in marts.items():
            self.database.reload(self.load_table(name), df)

    def publish(self, specs: Sequence[TableSpec], run_id: str) -> None:
        # Unlike TRUNCATE, DELETE lets an MVCC database keep serving the old rows.
        deletes = [
            f"DELETE FROM {self.served_table(spec.name)}" for spec in reversed(specs)
        ]
        inserts = [
            f"INSERT INTO {self.served_table(spec.name)} ({quote_identifiers(*spec.columns)}) "
            f"SELECT {quote_identifiers(*spec.columns)} FROM {self.load_table(spec.name)}"
            for spec in specs
        ]
        self.database.execute(deletes + inserts)

    def refresh_statistics(self, specs: Sequence[TableSpec]) -> None:
        for spec in specs:
            self.database.analyze(self.served_table(spec.name))

    def mirror_ledger(self, event: RunEvent) -> None:
        """Record a run's current state in the ``export_runs`` table of the serving schema."""
        table = self.served_table(RUNS_SPEC.name)
        self.database.create_table(
            table, RUNS_SPEC.columns, RUNS_SPEC.key, RUNS_SPEC.required
        )
        run_id, written_at, status, rows_loaded, error = event
        if status == RUNNING:
            self.database.execute_with(
                f'INSERT INTO {table} ("run_id", "started_at", "status") VALUES (?, ?, ?)',
                [run_id, written_at, status],
            )
        else:
            set_clause = (
                '"finished_at" = ?, "status" = ?, "rows_loaded" = ?, "error" = ?'
            )
            self.database.execute_with(
                f'UPDATE {table} SET {set_clause} WHERE "run_id" = ?',
                [written_at, status, rows_loaded, error, run_id],
            )


def _find_integer_key(spec: TableSpec) -> str | None:
    return next(
        (name for name in spec.key if spec.columns[name] in ("int", "bigint")), None
    )
