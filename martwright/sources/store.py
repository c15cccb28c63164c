"""A Parquet table store with atomic multi-table commits.

Spark cannot replace several Parquet folders atomically, and overwriting even one exposes partial
writes. Data is therefore always written to a new folder, and a commit record then lists the folders
of each table. Readers load one record and get a consistent snapshot regardless of concurrent
writes. A writer that fails before committing leaves the tables unchanged.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.concurrency import map_concurrently
from martwright.sources.folders import Folder, OwnedFolder
from martwright.sources.journal import Journal
from martwright.sources.literals import create_empty_df

UNPARTITIONED = "whole"
_PARTITION_COLUMN = "part"

# Data folders created by this process, keyed by path and shared across TableStore instances.
_own_folders: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the Parquet path of each named partition."""

    schema: StructType
    parts: Mapping[str, str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all partitions as one DataFrame."""
        if not self.parts:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*self.parts.values())

    def appended(self, batch: "StoredTable") -> Self:
        """Return this table with an unpartitioned batch appended, without rewriting any files."""
        return type(self)(
            self.schema,
            {**self.parts, str(len(self.parts)): batch.parts[UNPARTITIONED]},
        )


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """The tables of one commit, keyed by name, with the commit metadata. Version 0 is empty."""

    spark: SparkSession
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def appended(self, batches: Mapping[str, StoredTable]) -> dict[str, StoredTable]:
        """Return all tables, ready to commit, with each batch appended to the table of that name."""
        updated_tables = {
            name: self.tables[name].appended(batch) if name in self else batch
            for name, batch in batches.items()
        }
        return {**self.tables, **updated_tables}


class TableStore:
    """A folder of tables with a commit log that tracks the current files.

    If ``keep`` is set, only that many of the latest commits are retained, and expired data folders
    created by this process are deleted. Folders created by other processes are never deleted;
    ``expired`` lists them for cleanup by storage lifecycle rules.
    """

    def __init__(self, folder: Folder, keep: int | None = None) -> None:
        if keep is not None and keep < 1:
            raise ValueError("a store must keep at least its current commit")
        self.spark = folder.spark
        self.folder = folder
        self.keep = keep
        self.commits = Journal(folder / "commits")
        self._data = folder / "data"

    def current(self) -> Snapshot:
        """Return the latest snapshot."""
        return self.snapshot(self.commits.last_number())

    def snapshot(self, version: int) -> Snapshot:
        """Return the snapshot at the given commit version."""
        if version == 0:
            return Snapshot(self.spark)
        record = self.commits.record(version)
        tables = {
            name: self._from_record(table) for name, table in record["tables"].items()
        }
        return Snapshot(self.spark, version, tables, record["notes"])

    def history(self, after: int = 0) -> list[Snapshot]:
        """Return the retained snapshots newer than version ``after``, oldest first."""
        latest_version = self.commits.last_number()
        cutoff = after if self.keep is None else max(after, latest_version - self.keep)
        return [
            self.snapshot(version) for version in range(cutoff + 1, latest_version + 1)
        ]

    def write(
        self, dfs: Mapping[str, DataFrame], label: str = "v"
    ) -> dict[str, StoredTable]:
        """Write DataFrames concurrently to a new folder, invisible to readers until committed."""
        folder = self._new_folder(label)

        def write_table(name: str) -> StoredTable:
            dfs[name].write.parquet((folder / name).path)
            return StoredTable(dfs[name].schema, {UNPARTITIONED: (folder / name).path})

        return dict(
            zip(dfs, map_concurrently(self.spark, write_table, dfs), strict=True)
        )

    def write_parts(
        self, df: DataFrame, partition_expr: Column, label: str = "v"
    ) -> StoredTable:
        """Write ``df`` partitioned by ``partition_expr`` so partitions can be replaced separately."""
        folder = self._new_folder(label) / "parts"
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder.path)
        partition_paths = {
            name.partition("=")[2]: (folder / name).path for name in folder.subfolders()
        }
        return StoredTable(df.schema, partition_paths)

    def commit(
        self,
        base: Snapshot,
        tables: Mapping[str, StoredTable],
        metadata: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit exactly these tables as the new snapshot. Fails if ``base`` is not the latest."""
        snapshot = Snapshot(
            self.spark, base.number + 1, dict(tables), dict(metadata or {})
        )
        table_records = {name: self._to_record(table) for name, table in tables.items()}
        self.commits.add(
            snapshot.number, {"tables": table_records, "notes": snapshot.notes}
        )
        if self.keep is not None:
            self._remove_own_expired()
        return snapshot

    def replace(
        self,
        dfs: Mapping[str, DataFrame],
        metadata: Mapping[str, Any] | None = None,
        base: Snapshot | None = None,
    ) -> Snapshot:
        """Write the DataFrames and commit them atomically, leaving other tables unchanged.

        Pass the snapshot they were derived from as ``base`` to avoid overwriting a concurrent
        commit.
        """
        base = self.current() if base is None else base
        return self.commit(base, {**base.tables, **self.write(dfs)}, metadata)

    def expired(self) -> list[str]:
        """List data folders that no retained commit references, including in-progress writes."""
        prefix = f"{self._data.path}/"
        referenced_folders = {
            path.removeprefix(prefix).partition("/")[0]
            for snapshot in self.history()
            for table in snapshot.tables.values()
            for path in table.parts.values()
        }
        return [
            prefix + name
            for name in self._data.subfolders()
            if name not in referenced_folders
        ]

    def _to_record(self, table: StoredTable) -> dict[str, Any]:
        """Serialize a table, making paths inside the store relative so it can be moved or copied."""
        partition_paths = _rebase_paths(table.parts, f"{self.folder.path}/", "./")
        return {"schema": table.schema.jsonValue(), "parts": partition_paths}

    def _from_record(self, record: Mapping[str, Any]) -> StoredTable:
        partition_paths = _rebase_paths(record["parts"], "./", f"{self.folder.path}/")
        return StoredTable(StructType.fromJson(record["schema"]), partition_paths)

    def _new_folder(self, label: str) -> OwnedFolder:
        folder = self._data.new_folder(label)
        if self.keep is not None:
            _own_folders[folder.path] = folder
        return folder

    def _remove_own_expired(self) -> None:
        for path in self.expired():
            if owned_folder := _own_folders.pop(path, None):
                owned_folder.remove()


def _rebase_paths(
    paths: Mapping[str, str], old_prefix: str, new_prefix: str
) -> dict[str, str]:
    return {
        name: (
            new_prefix + path.removeprefix(old_prefix)
            if path.startswith(old_prefix)
            else path
        )
        for name, path in paths.items()
    }
