"""Nested queries with projection, filtering, sorting, pagination and aggregation at every level.

A query is a declarative ``Read`` built from Spark columns. Every table it references, whether
nested or only used in a filter, is first restricted to the data the caller may access, so the
access policy applies before limits and aggregates and on both sides of each relationship.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from martwright.functions.text import to_json_object
from martwright.operators.access import (
    AGGREGATE,
    NO_COLUMN,
    SELECT,
    AccessDenied,
    Caller,
    Policy,
)
from martwright.operators.ranking import TOP_LIST_ROWS, paginate
from martwright.operators.relations import (
    Link,
    filter_related,
    nest_aggregate,
    nest_many,
    nest_one,
)
from martwright.sources.scratch import materialize

_POSITION_COLUMN = "_place"


@dataclass(frozen=True)
class Relationship:
    """A relationship between served tables, nested as a list if ``many`` and else as an object."""

    table: str
    related: str
    link: Link
    many: bool


@dataclass(frozen=True)
class Read:
    """One level of a nested query.

    Attributes:
        source: A table name at the top level; otherwise, a relationship of the parent level.
        fields: The columns to return. A path such as ``totals.trips`` returns one field of a
            nested object as a separate column.
        where: A row filter. Like ``order``, it may reference nested results.
        having: Subqueries on relationships that must each have a match for a row to be returned.
        nested: Subqueries on relationships whose results are nested in each row.
        using: Additional subqueries, available only to ``fields``, ``where`` and ``order``.
        order: Sort keys. They may reference nested objects, as in ``taxi_zone.borough``.
        limit: The maximum number of rows to return, applied per parent row at nested levels.
        offset: The number of rows to skip first.
        measures: Aggregates to return instead of the rows.
        alias: The name of the nested column. Defaults to the relationship name.
        position: At the top level of an ordered query, the name of an extra 1-based row number
            column, so that the order can be recovered after the rows are stored or combined.
    """

    source: str
    fields: Sequence[str] = ()
    where: Column | None = None
    having: Sequence["Read"] = ()
    nested: Sequence["Read"] = ()
    order: Sequence[Column] = ()
    limit: int | None = None
    offset: int = 0
    measures: Mapping[str, Column] = field(default_factory=dict)
    alias: str | None = None
    position: str | None = None
    using: Sequence["Read"] = ()

    @property
    def name(self) -> str:
        """The name of the column that holds this query's nested result."""
        return self.alias or self.source

    @property
    def columns(self) -> list[str]:
        """The columns of each returned row."""
        return [*self.fields, *(subquery.name for subquery in self.nested)]

    @property
    def related(self) -> list["Read"]:
        """All nested subqueries, whether or not their results are returned."""
        return [*self.nested, *self.using]

    def chooses_rows_by(self, subquery: "Read") -> bool:
        """Check whether the filter or sort keys reference a subquery. May give false positives."""
        pattern = re.compile(rf"\b{re.escape(subquery.name)}\b", re.IGNORECASE)
        return any(pattern.search(str(expr)) for expr in [self.where, *self.order])


class Reader:
    """Executes queries against a set of served tables on behalf of one caller."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        relationships: Iterable[Relationship],
        policy: Policy,
        caller: Caller,
    ) -> None:
        self._tables = tables
        self._relationships = {(rel.table, rel.link.name): rel for rel in relationships}
        self._policy = policy
        self._caller = caller

    def read(self, query: Read) -> DataFrame:
        """Return the query's ordered rows, or one row of measures. May raise ``AccessDenied``."""
        try:
            return self._top_level(query)
        except AnalysisException as error:
            condition = error.getCondition() or ""
            if not condition.startswith(("UNRESOLVED_COLUMN", "FIELD_NOT_FOUND")):
                raise
            details = error.getMessageParameters()
            column = details.get("objectName") or details["fieldName"]
            raise AccessDenied(NO_COLUMN, f"column {column} not found") from None

    def documents(self, query: Read) -> DataFrame:
        """Return a JSON ``document`` per row, with its ``position`` if the query is ordered."""
        df = self.read(replace(query, position=_POSITION_COLUMN))
        position = (
            col(_POSITION_COLUMN) if _POSITION_COLUMN in df.columns else lit(None)
        )
        return df.select(
            position.cast("bigint").alias("position"),
            to_json_object(*df.drop(_POSITION_COLUMN).columns).alias("document"),
        )

    def _top_level(self, query: Read) -> DataFrame:
        """Filter and paginate first, so output-only subqueries join to just the selected rows."""
        df = self._chosen(query.source, query)
        is_numbered = bool(query.position and query.order and not query.measures)
        is_top_n = (
            query.limit is not None and query.offset + query.limit <= TOP_LIST_ROWS
        )
        if is_numbered or query.offset or query.limit is not None:
            df = paginate(df, query.order, query.offset, query.limit, _POSITION_COLUMN)
        df = self._completed(df, query.source, query, is_top_n)
        if query.measures:
            return df.agg(
                *(measure.alias(name) for name, measure in query.measures.items())
            )
        if query.order and (is_top_n or not is_numbered):
            df = df.orderBy(*query.order)
        position = [col(_POSITION_COLUMN).alias(query.position)] if is_numbered else []
        return df.select(*position, *query.columns)

    def _chosen(self, table: str, query: Read) -> DataFrame:
        """Apply the access policy and filters, nesting the subqueries needed to filter or sort."""
        operation = AGGREGATE if query.measures else SELECT
        df = self._policy.slice(self._tables, table, self._caller, operation)
        for exists_query in query.having:
            relationship = self._relationship(table, exists_query)
            related = self._chosen(relationship.related, exists_query)
            related = self._completed(related, relationship.related, exists_query)
            df = filter_related(df, related, relationship.link)
        for subquery in filter(query.chooses_rows_by, query.related):
            df = self._nest(df, self._relationship(table, subquery), subquery)
        return df if query.where is None else df.filter(query.where)

    def _completed(
        self, df: DataFrame, table: str, query: Read, is_top_n: bool = False
    ) -> DataFrame:
        """Nest the results of all remaining subqueries into the selected rows."""
        remaining = [
            subquery
            for subquery in query.related
            if not query.chooses_rows_by(subquery)
        ]
        if is_top_n and remaining:
            # The rows are read twice below, and ties at the limit must resolve the same way.
            df = materialize(df)
        parents = df if is_top_n else None
        for subquery in remaining:
            df = self._nest(
                df, self._relationship(table, subquery), subquery, only_for=parents
            )
        return df

    def _nest(
        self,
        df: DataFrame,
        relationship: Relationship,
        query: Read,
        only_for: DataFrame | None = None,
    ) -> DataFrame:
        related = self._chosen(relationship.related, query)
        if only_for is not None:
            related = filter_related(related, only_for, relationship.link.reversed())
        related = self._completed(related, relationship.related, query)
        link = relationship.link.named(query.name)
        pagination = {
            "order": query.order,
            "limit": query.limit,
            "offset": query.offset,
        }
        if query.measures:
            return nest_aggregate(df, related, link, query.measures, **pagination)
        if relationship.many:
            return nest_many(df, related, link, query.columns, **pagination)
        return nest_one(df, related, link, query.columns)

    def _relationship(self, table: str, query: Read) -> Relationship:
        if (table, query.source) not in self._relationships:
            raise AccessDenied(
                NO_COLUMN, f"relationship {query.source} not found on {table}"
            )
        return self._relationships[table, query.source]
