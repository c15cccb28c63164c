"""Register stored tables and their column statistics in the Spark catalog."""

import hashlib
import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructType

from martwright.sources.folders import Folder, OwnedFolder
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.store import UNPARTITIONED, StoredTable


class ColumnStatistics(NamedTuple):
    """Catalog statistics for a column. Only ``distinct_count`` is approximate."""

    column_name: str
    row_count: int
    null_count: int
    min_value: str | None
    max_value: str | None
    distinct_count: int


@dataclass(frozen=True)
class Namespace:
    """A catalog database of external tables. Altering or dropping one leaves its files intact."""

    database: str
    folder: Folder

    @classmethod
    def private(cls, folder: OwnedFolder) -> Self:
        """Return a namespace named after a folder this process owns, to avoid name collisions."""
        return cls(folder.path.rpartition("/")[2].replace("-", "_"), folder)

    @classmethod
    def of_application(cls, spark: SparkSession) -> Self:
        """Return the application-scoped namespace that exposes scratch tables to later queries."""
        database = re.sub(r"\W", "_", f"scratch_{spark.sparkContext.applicationId}")
        return cls(database, create_scratch_folder(spark, "catalog"))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{name}`"

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.folder.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a table through the catalog so the optimizer can use its statistics."""
        return self.folder.spark.table(self.qualified(name))

    def create(self) -> None:
        """Create the database if it does not exist."""
        self.folder.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :path",
            {"path": self.folder.path},
        )

    def expose(self, name: str, stored_table: StoredTable) -> None:
        """Register an unpartitioned table. Replacement is atomic if the schema is unchanged."""
        spark = self.folder.spark
        qualified_name = self.qualified(name)
        sql_args = {"path": stored_table.parts[UNPARTITIONED]}
        schema_ddl = _schema_to_ddl(stored_table.schema)
        if self.has(name):
            # Dropping a managed table would delete its files.
            if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"the name {qualified_name} is taken by something else"
                )
            if _schema_to_ddl(spark.table(qualified_name).schema) == schema_ddl:
                spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION :path", sql_args)
                return
            spark.sql(f"DROP TABLE {qualified_name}")
        spark.sql(
            f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet LOCATION :path",
            sql_args,
        )

    def analyze(self, name: str) -> None:
        """Compute statistics in one pass and save them to the catalog, skipping nested columns."""
        columns = ", ".join(f"`{column}`" for column in self._scalar_columns(name))
        self.folder.spark.sql(
            f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS FOR COLUMNS {columns}"
        )

    def statistics(self, name: str) -> list[ColumnStatistics]:
        """Return the statistics saved by ``analyze``. String columns have no min or max."""
        describe_df = self.folder.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        )
        row_count = json.loads(describe_df.first()[0])["statistics"]["num_rows"]
        return [
            self._column_statistics(name, col, row_count)
            for col in self._scalar_columns(name)
        ]

    def _column_statistics(
        self, name: str, column: str, row_count: int
    ) -> ColumnStatistics:
        describe_df = self.folder.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} `{column}`"
        )
        stats = {key: value for key, value in describe_df.collect() if value != "NULL"}
        return ColumnStatistics(
            column_name=column,
            row_count=row_count,
            null_count=int(stats["num_nulls"]),
            min_value=stats.get("min"),
            max_value=stats.get("max"),
            distinct_count=int(stats["distinct_count"]),
        )

    def _scalar_columns(self, name: str) -> list[str]:
        fields = self.table(name).schema.fields
        return [
            field.name for field in fields if isinstance(field.dataType, AtomicType)
        ]


class AtomicTableAliases:
    """Stable aliases that switch atomically from one set of stored tables to the next.

    The catalog updates one entry at a time, so each table version is registered under a unique
    name, one view unions the current versions, and each alias is a view that selects its table from
    that union. Altering the union view then switches all aliases at once. The optimizer reduces a
    read of an alias to a plain scan of the underlying table, with that table's statistics.
    """

    _STACK = "current_set"

    def __init__(self, served: Namespace) -> None:
        self.served = served
        self.versions = Namespace(
            f"{served.database}_versions", served.folder / "versions"
        )
        self._spark = served.folder.spark

    def switch(self, tables: Mapping[str, StoredTable]) -> None:
        """Publish exactly these tables under their names. A failure never leaves a partial switch."""
        union_view = self.versions.qualified(self._STACK)
        self.served.create()
        self.versions.create()
        previous_names = self._served_names()
        for name, stored_table in tables.items():
            if name not in previous_names and self.served.has(name):
                raise ValueError(
                    f"{self.served.qualified(name)} is taken by something else"
                )
            if not self.versions.has(versioned_table_name(name, stored_table)):
                self.versions.expose(
                    versioned_table_name(name, stored_table), stored_table
                )
        if tables:
            union_sql = " UNION ALL ".join(self._layer(name, tables) for name in tables)
            self._spark.sql(
                f"{'ALTER' if previous_names else 'CREATE'} VIEW {union_view} AS {union_sql}"
            )
        else:
            self._spark.sql(f"DROP VIEW IF EXISTS {union_view}")
        for name in set(previous_names) - set(tables):
            self._spark.sql(f"DROP VIEW IF EXISTS {self.served.qualified(name)}")
        for name in tables:
            if not self.served.has(name):
                self._spark.sql(
                    f"CREATE VIEW {self.served.qualified(name)} WITH SCHEMA EVOLUTION AS "
                    f"SELECT `{name}`.* FROM {union_view} WHERE _table = '{name}'"
                )

    def read(self, name: str, stored_table: StoredTable) -> DataFrame:
        """Read a table version, with its statistics if it is registered in this catalog."""
        versioned_name = versioned_table_name(name, stored_table)
        if self.versions.has(versioned_name):
            return self.versions.table(versioned_name)
        return stored_table.read(self._spark)

    def forget(self, tables: Mapping[str, StoredTable]) -> None:
        """Drop versions that are no longer served from the catalog, leaving their files intact."""
        for name, stored_table in tables.items():
            qualified_name = self.versions.qualified(
                versioned_table_name(name, stored_table)
            )
            self._spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")

    def _served_names(self) -> list[str]:
        if not self.versions.has(self._STACK):
            return []
        return self.versions.table(self._STACK).drop("_table").columns

    def _layer(self, name: str, tables: Mapping[str, StoredTable]) -> str:
        columns = (
            f"{'struct(*)' if alias == name else 'NULL'} AS `{alias}`"
            for alias in tables
        )
        qualified_name = self.versions.qualified(
            versioned_table_name(name, tables[name])
        )
        return f"SELECT '{name}' AS _table, {', '.join(columns)} FROM {qualified_name}"


def versioned_table_name(name: str, stored_table: StoredTable) -> str:
    """Return the catalog name of a table version, derived from a hash of its storage path."""
    return f"{name}_{hashlib.sha256(stored_table.parts[UNPARTITIONED].encode()).hexdigest()[:16]}"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
