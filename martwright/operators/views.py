"""Logical views, which are recomputed on every read, and materialized views."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.catalog import Namespace
from martwright.sources.store import TableStore


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view from a SELECT statement and return it as a DataFrame.

    A qualified name like ``database.view`` is saved in the catalog; an unqualified name creates a
    temporary view. Only the SQL is stored, so every read sees current data. The view is read-only.
    """
    view_modifier = "" if "." in name else "TEMPORARY"
    spark.sql(f"CREATE OR REPLACE {view_modifier} VIEW {name} AS {query}")
    return spark.table(name)


@dataclass(frozen=True)
class MaterializedView:
    """A query result stored as a named table that only changes when refreshed."""

    name: str
    query: Callable[[Mapping[str, DataFrame]], DataFrame]
    store: TableStore
    namespace: Namespace

    def refresh(self, tables: Mapping[str, DataFrame]) -> None:
        """Run the query against ``tables`` and fully replace the view's contents."""
        snapshot = self.store.replace({self.name: self.query(tables)})
        self.namespace.create()
        self.namespace.expose(self.name, snapshot.tables[self.name])

    def read(self) -> DataFrame:
        """Return the latest snapshot. Later refreshes do not affect the returned DataFrame."""
        return self.store.current()[self.name]
