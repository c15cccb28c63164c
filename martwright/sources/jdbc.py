"""Read and bulk-load relational databases over JDBC.

Executors read and write all table data, while the driver runs only individual SQL statements. The
JDBC jar must therefore be on both the driver and executor classpaths.
"""

import logging
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.martwright.database"
MAX_LOAD_ATTEMPTS = 3


class Dialect(NamedTuple):
    """The type names and SQL syntax that differ between supported databases."""

    text_type: str
    key_text_type: str
    instant_type: str
    analyze_statement: str


DIALECTS = {
    "postgresql": Dialect("TEXT", "TEXT", "TIMESTAMPTZ", 'ANALYZE "{schema}"."{name}"'),
    "derby": Dialect(
        "CLOB",
        "VARCHAR(1000)",
        "TIMESTAMP",
        "CALL SYSCS_UTIL.SYSCS_UPDATE_STATISTICS('{schema}', '{name}', NULL)",
    ),
}
# Spark SQL types whose standard SQL name differs. The dialect maps string and timestamp.
_STANDARD_TYPES = {
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "timestamp_ntz": "TIMESTAMP",
}


class TableName(NamedTuple):
    """A case-sensitive schema and table name. ``str()`` returns the quoted SQL identifier."""

    schema: str
    name: str

    def __str__(self) -> str:
        return f"{quote_identifiers(self.schema)}.{quote_identifiers(self.name)}"


def quote_identifiers(*identifiers: str) -> str:
    """Quote SQL identifiers and join them with commas."""
    return ", ".join(
        '"' + identifier.replace('"', '""') + '"' for identifier in identifiers
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a connection limit for each read or load."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """Build a client from ``spark.martwright.database.{url,user,password}``, if a URL is set."""
        settings = {
            name: value
            for name in ("url", "user", "password")
            if (value := spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None))
        }
        return cls(spark, settings.pop("url"), settings) if "url" in settings else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Return a new in-memory database. It is private to this JVM, so it requires local mode."""
        # Stop Derby from creating a log file in the working directory when none is configured.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        subprotocol = self.url.split(":")[1]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"tables can be created in {', '.join(DIALECTS)}, not in {subprotocol}"
            )
        return DIALECTS[subprotocol]

    def read(
        self,
        table: TableName,
        partition_column: str | None = None,
        rows_per_partition: int = 100_000,
    ) -> DataFrame:
        """Read a full table, optionally in parallel by range-partitioning on an integer column.

        The outer ranges are unbounded and the first includes nulls, so each row is read once.
        """
        reader = self.spark.read.format("jdbc").options(
            fetchsize=self.batch_rows, **self._options(table)
        )
        if partition_column:
            quoted_column = quote_identifiers(partition_column)
            row_count, lower, upper = self.first_row(
                f"SELECT COUNT(*), MIN({quoted_column}), MAX({quoted_column}) FROM {table}"
            )
            num_partitions = min(
                self.connections, math.ceil(row_count / rows_per_partition)
            )
            if num_partitions > 1 and lower != upper:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=num_partitions,
                )
        return reader.load()

    def reload(self, table: TableName, df: DataFrame) -> None:
        """Truncate a table and reload it from a file-backed DataFrame.

        Tasks commit independently, so a task retried after committing (on executor loss) inserts
        duplicates. The row count is therefore validated and the load retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self.execute([f"TRUNCATE TABLE {table}"])
            df.write.format("jdbc").mode("append").options(
                batchsize=self.batch_rows,
                numPartitions=self.connections,
                **self._options(table),
            ).save()
            (loaded_count,) = self.first_row(f"SELECT COUNT(*) FROM {table}")
            if loaded_count == expected_count:
                return
            logger.warning(
                "%s got %d rows instead of %d", table, loaded_count, expected_count
            )
        raise RuntimeError(
            f"{table} did not get its {expected_count} rows in {MAX_LOAD_ATTEMPTS} attempts"
        )

    def create_table(
        self,
        table: TableName,
        columns: Mapping[str, str],
        primary_key: Sequence[str] = (),
        not_null_columns: Sequence[str] = (),
        foreign_keys: Mapping[str, tuple[TableName, str]] | None = None,
    ) -> None:
        """Create a table and its schema if missing. ``columns`` maps names to Spark SQL types."""
        if self.has_table(table):
            return
        clauses = [
            f"{quote_identifiers(name)} {self._column_type(sql_type, name in primary_key)}"
            + (" NOT NULL" if name in not_null_columns else "")
            for name, sql_type in columns.items()
        ]
        if primary_key:
            clauses.append(f"PRIMARY KEY ({quote_identifiers(*primary_key)})")
        for column, (parent_table, parent_column) in (foreign_keys or {}).items():
            clauses.append(
                f"FOREIGN KEY ({quote_identifiers(column)}) REFERENCES {parent_table} ({quote_identifiers(parent_column)})"
            )
        statements = [f"CREATE TABLE {table} ({', '.join(clauses)})"]
        if not self._has_schema(table.schema):
            statements.insert(0, f"CREATE SCHEMA {quote_identifiers(table.schema)}")
        self.execute(statements)

    def has_table(self, table: TableName) -> bool:
        """Return whether the table exists."""
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, table.schema, table.name, None
            )
            return tuple(table) in _fetch_rows(result_set, "TABLE_SCHEM", "TABLE_NAME")

    def analyze(self, table: TableName) -> None:
        """Refresh the table's statistics in the database."""
        self.execute([self.dialect.analyze_statement.format(**table._asdict())])

    def execute(self, statements: Iterable[str]) -> None:
        """Execute statements atomically in a single transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.execute(sql)
            connection.commit()

    def execute_with(self, sql: str, params: Sequence[str | datetime | None]) -> None:
        """Execute a prepared statement with string and timestamp parameters."""
        java = self.spark._jvm.java
        with self._connection() as connection:
            statement = connection.prepareStatement(sql)
            for index, value in enumerate(params, start=1):
                if isinstance(value, datetime):
                    instant = java.time.OffsetDateTime.parse(
                        value.isoformat()
                    ).toInstant()
                    statement.setTimestamp(
                        index, getattr(java.sql.Timestamp, "from")(instant)
                    )
                else:
                    statement.setString(index, value)
            statement.execute()
            connection.commit()

    def first_row(self, query: str) -> tuple[Any, ...]:
        """Execute a query and return its first row as a tuple."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            column_count = result_set.getMetaData().getColumnCount()
            return tuple(
                result_set.getObject(index + 1) for index in range(column_count)
            )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        credentials = java.util.Properties()
        credentials.putAll(dict(self.credentials))
        with closing(
            java.sql.DriverManager.getConnection(self.url, credentials)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _has_schema(self, schema: str) -> bool:
        with self._connection() as connection:
            return (schema,) in _fetch_rows(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            )

    def _column_type(self, sql_type: str, is_primary_key: bool) -> str:
        if sql_type == "string":
            return (
                self.dialect.key_text_type if is_primary_key else self.dialect.text_type
            )
        if sql_type == "timestamp":
            return self.dialect.instant_type
        return _STANDARD_TYPES.get(sql_type, sql_type.upper())

    def _options(self, table: TableName) -> dict[str, str]:
        return {"url": self.url, "dbtable": str(table), **self.credentials}


def _fetch_rows(result_set: JavaObject, *columns: str) -> list[tuple[str, ...]]:
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(column) for column in columns))
    return rows
