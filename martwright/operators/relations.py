"""Join related tables, nesting the related rows as structs and arrays.

Nesting a relationship never adds or drops parent rows, and null join keys never match.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    lit,
    signum,
    struct,
    when,
)

from martwright.functions.logic import all_not_null
from martwright.operators.combine import scalar_subquery, union_all
from martwright.operators.ranking import RankedGroups, rank_groups
from martwright.operators.skew import join_lookup

DEFAULT_PAGE_ROWS = 10_000


@dataclass(frozen=True)
class Link:
    """A named relationship. No foreign key is required, and either side may be a view.

    Attributes:
        name: The output column that holds the nested rows.
        on: Maps each join column of this table to the matching column of the related table.
        bounded: Whether the data model limits the related rows per key, e.g. to one per day. If
            set, the hot key detection pass is skipped when ranking.
    """

    name: str
    on: Mapping[str, str]
    bounded: bool = False

    def named(self, name: str) -> Self:
        """Return a copy of this link with a different output column name."""
        return replace(self, name=name)

    def reversed(self) -> Self:
        """Return the inverse link, from the related table to this one."""
        return replace(
            self,
            on={related_col: parent_col for parent_col, related_col in self.on.items()},
        )

    @property
    def keys(self) -> list[str]:
        """Temporary join key names that avoid collisions with either table's columns."""
        return [f"_key{index}" for index in range(len(self.on))]


def nest_one(
    parent_df: DataFrame,
    related_df: DataFrame,
    link: Link,
    fields: Sequence[str],
    matches: str | None = None,
) -> DataFrame:
    """Nest the single related row as a struct.

    If no row or multiple rows match, the struct itself is null rather than a struct of nulls.
    ``matches`` names an optional column for the match count.
    """
    candidates_df = (
        _with_join_keys(related_df, link)
        .groupBy(*link.keys)
        .agg(count("*").alias("_matches"), first(struct(*fields)).alias("_nested"))
        .withColumn("_nested", when(col("_matches") == 1, col("_nested")))
    )
    joined_df = _join_related(parent_df, candidates_df, link)
    if matches:
        joined_df = joined_df.withColumn(matches, coalesce("_matches", lit(0)))
    return joined_df.withColumn(link.name, col("_nested")).drop("_matches", "_nested")


def nest_many(
    parent_df: DataFrame,
    related_df: DataFrame,
    link: Link,
    fields: Sequence[str],
    order: Sequence[Column] = (),
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Nest the related rows as a sorted array, which is empty (never null) if no rows match.

    ``limit`` and ``offset`` apply per array. Rows with a hot key are sorted and collected into
    pages across many tasks, and the pages are then concatenated. Without a limit, the whole array
    must still fit in a single row; use ``nest_pages`` if it might not.
    """
    ranked = _rank_related(related_df, link, order, limit, offset)
    items = _collect_in_order("_rank", struct(*fields))
    arrays_df = ranked.ordinary.groupBy(*link.keys).agg(items.alias("_nested"))
    if ranked.hot is not None:
        pages_df = _collect_pages(ranked.hot, link, fields, DEFAULT_PAGE_ROWS)
        flattened = flatten(_collect_in_order("_page", col("_nested")))
        arrays_df = arrays_df.unionByName(
            pages_df.groupBy(*link.keys).agg(flattened.alias("_nested"))
        )
    joined_df = _join_related(parent_df, arrays_df, link)
    return joined_df.withColumn(link.name, _nested_or_default(array())).drop("_nested")


def nest_pages(
    parent_df: DataFrame,
    related_df: DataFrame,
    link: Link,
    fields: Sequence[str],
    order: Sequence[Column],
    page_size: int = DEFAULT_PAGE_ROWS,
) -> DataFrame:
    """Nest all related rows in pages, returning one row per parent row and ``page`` number.

    Each array holds at most ``page_size`` rows. A parent row with no matches gets one empty page.
    """
    ranked = _rank_related(related_df, link, order)
    pages_df = union_all(
        _collect_pages(part_df, link, fields, page_size) for part_df in ranked.parts
    )
    return (
        _join_related(parent_df, pages_df, link)
        .withColumn("page", coalesce("_page", lit(1)))
        .withColumn(link.name, _nested_or_default(array()))
        .drop("_page", "_nested")
    )


def nest_aggregate(
    parent_df: DataFrame,
    related_df: DataFrame,
    link: Link,
    measures: Mapping[str, Column],
    order: Sequence[Column] = (),
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Nest a struct of aggregates over the related rows, after any per-key offset and limit.

    Parent rows with no matches get the aggregates of an empty input: zero counts and null sums.
    """
    aggregates = struct(*(measure.alias(name) for name, measure in measures.items()))
    if limit is None and not offset:
        selected_df = _with_join_keys(related_df, link)
    else:
        selected_df = union_all(
            _rank_related(related_df, link, order, limit, offset).parts
        )
    joined_df = _join_related(
        parent_df,
        selected_df.groupBy(*link.keys).agg(aggregates.alias("_nested")),
        link,
    )
    empty_aggregates = scalar_subquery(related_df.limit(0), aggregates)
    return joined_df.withColumn(link.name, _nested_or_default(empty_aggregates)).drop(
        "_nested"
    )


def filter_related(
    parent_df: DataFrame, related_df: DataFrame, link: Link
) -> DataFrame:
    """Return the parent rows that have at least one related row, using a left semi join."""
    related_keys_df = _with_join_keys(related_df, link).select(*link.keys).distinct()
    return _join_related(parent_df, related_keys_df, link, "left_semi")


def _with_join_keys(related_df: DataFrame, link: Link) -> DataFrame:
    join_keys = dict(zip(link.keys, map(col, link.on.values()), strict=True))
    return related_df.withColumns(join_keys).filter(all_not_null(link.keys))


def _join_related(
    parent_df: DataFrame, lookup_df: DataFrame, link: Link, how: str = "left"
) -> DataFrame:
    keyed_df = parent_df.withColumns(
        dict(zip(link.keys, map(col, link.on), strict=True))
    )
    return join_lookup(keyed_df, lookup_df, link.keys, how).drop(*link.keys)


def _nested_or_default(default: Column) -> Column:
    # Unlike coalesce, this keeps the type nullable, which Arrow requires inside a null struct.
    return when(col("_nested").isNull(), default).otherwise(col("_nested"))


def _rank_related(
    related_df: DataFrame,
    link: Link,
    order: Sequence[Column],
    limit: int | None = None,
    offset: int = 0,
) -> RankedGroups:
    """Add a ``_rank`` to the related rows and apply ``offset`` and ``limit`` per join key."""
    ranked = rank_groups(
        _with_join_keys(related_df, link),
        link.keys,
        order or [col(link.keys[0])],
        "_rank",
        limit=None if limit is None else offset + limit,
        bounded=link.bounded,
    )
    return RankedGroups(
        *(part_df.filter(col("_rank") > offset) for part_df in ranked.parts)
    )


def _collect_pages(
    ranked_df: DataFrame, link: Link, fields: Sequence[str], page_size: int
) -> DataFrame:
    page_number = expr(f"(_rank - 1) div {page_size} + 1").alias("_page")
    return ranked_df.groupBy(*link.keys, page_number).agg(
        _collect_in_order("_rank", struct(*fields)).alias("_nested")
    )


def _collect_in_order(rank_col: str, item: Column) -> Column:
    """Collect items into an array by ascending rank. Only ranks are compared, so any type works."""
    entries = collect_list(struct(col(rank_col).alias("rank"), item.alias("item")))
    return array_sort(entries, lambda a, b: signum(a["rank"] - b["rank"]).cast("int"))[
        "item"
    ]
