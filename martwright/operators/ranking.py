"""Sort, limit and rank rows without moving a whole table or a skewed group into one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from martwright.operators.combine import union_all
from martwright.operators.skew import find_hot_keys
from martwright.sources.scratch import materialize

POSITION = "position"
# Largest N for a top-N query, which merges up to N rows from each partition in a single task.
TOP_LIST_ROWS = 1_000
# monotonically_increasing_id stores the row number in its low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class RankedGroups:
    """Ranked rows. Each ordinary group is in one partition; hot groups span several."""

    ordinary: DataFrame
    hot: DataFrame | None = None

    @property
    def parts(self) -> list[DataFrame]:
        """The ranked DataFrames. Aggregating them separately avoids shuffling the ordinary rows."""
        return [self.ordinary] if self.hot is None else [self.ordinary, self.hot]


def ascending(column: str) -> Column:
    """Sort ascending with nulls last, matching the serving database (Spark puts them first)."""
    return asc_nulls_last(column)


def descending(column: str) -> Column:
    """Sort descending with nulls first, matching the serving database (Spark puts them last)."""
    return desc_nulls_first(column)


def get_top_rows(
    df: DataFrame, order: Sequence[Column], limit: int, position_col: str = POSITION
) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``position`` as the first column.

    Each partition keeps only its own top rows, so the window processes at most ``limit`` rows.
    """
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias(position_col), "*"
    )


def number_rows(
    df: DataFrame, order: Sequence[Column], position_col: str = POSITION
) -> DataFrame:
    """Assign consecutive 1-based row numbers using a distributed sort.

    Rows are numbered within each range partition, then offset by the sizes of the preceding ones.
    """
    sorted_df = _sort_into_range_partitions(df, order)
    # One row per range partition, which bounds the size of both the window and the broadcast.
    stats_df = sorted_df.groupBy("_range").agg(
        count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    last_position = F.sum("rows").over(Window.orderBy("_range"))
    offsets_df = stats_df.select(
        "_range", (last_position - col("last_id")).alias("_shift")
    )
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        (col("_id") + col("_shift")).alias(position_col), *df.columns
    )


def paginate(
    df: DataFrame,
    order: Sequence[Column],
    offset: int = 0,
    limit: int | None = None,
    position_col: str = POSITION,
) -> DataFrame:
    """Skip ``offset`` rows and return up to ``limit`` rows, numbered from 1.

    Row order is arbitrary if ``order`` is empty. This avoids Spark's built-in offset and limit,
    which move all retained rows through a single task.
    """
    order = order or [lit(True)]
    if limit is not None and offset + limit <= TOP_LIST_ROWS:
        numbered_df = get_top_rows(df, order, offset + limit, position_col)
    else:
        numbered_df = number_rows(df, order, position_col)
    page_df = numbered_df.withColumn(position_col, col(position_col) - offset).filter(
        col(position_col) > 0
    )
    return page_df if limit is None else page_df.filter(col(position_col) <= limit)


def with_previous_values(
    df: DataFrame, order: Sequence[Column], column_map: Mapping[str, str]
) -> DataFrame:
    """Add the last non-null values preceding each row in a global sort order.

    ``column_map`` maps each new column to its source column. Values are looked up within each range
    partition, falling back to the last non-null values of the preceding partitions.
    """

    def previous_non_null(column: str, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(column, ignorenulls=True).over(preceding_window)

    def last_non_null(column: str) -> Column:
        return max_by(column, when(col(column).isNotNull(), col("_id")))

    sorted_df = _sort_into_range_partitions(df, order)
    # One row per range partition, which bounds the size of both the window and the broadcast.
    last_values_df = sorted_df.groupBy("_range").agg(
        *(last_non_null(src).alias(dst) for dst, src in column_map.items())
    )
    fallbacks = struct(
        *(
            previous_non_null(dst, Window.orderBy("_range")).alias(dst)
            for dst in column_map
        )
    )
    partition_window = Window.partitionBy("_range").orderBy("_id")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        # Repartition by ID, since hash partitioning would assign several ranges to some tasks.
        sorted_df.repartitionById(num_partitions, "_range")
        .withColumns(
            {
                dst: previous_non_null(src, partition_window)
                for dst, src in column_map.items()
            }
        )
        .join(
            broadcast(last_values_df.select("_range", fallbacks.alias("_carried"))),
            "_range",
        )
        .withColumns({dst: coalesce(dst, col("_carried")[dst]) for dst in column_map})
        .drop("_range", "_id", "_carried")
    )


def number_rows_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    position_col: str = POSITION,
) -> DataFrame:
    """Assign 1-based row numbers in sort order within each group, regardless of group size."""
    return union_all(rank_groups(df, group_cols, order, position_col).parts)


def rank_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    position_col: str = POSITION,
    limit: int | None = None,
    bounded: bool = False,
) -> RankedGroups:
    """Assign 1-based row numbers within each group, keeping the first ``limit`` rows if given.

    Ordinary groups use a window function. Hot groups are numbered together by a distributed sort,
    then each is offset to start at 1. Hot key detection is skipped if the groups are ``bounded``,
    or if the limit is low enough for Spark to apply it before the shuffle.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    may_be_skewed = not bounded and (limit is None or limit > threshold)
    hot_keys = find_hot_keys(df, group_cols) if may_be_skewed else None
    is_within_limit = lit(True) if limit is None else col(position_col) <= limit
    ordinary_df = (
        (hot_keys.ordinary_rows(df) if hot_keys else df)
        .withColumn(
            position_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
        )
        .filter(is_within_limit)
        .withColumn(position_col, col(position_col).cast("bigint"))
    )
    if not hot_keys:
        return RankedGroups(ordinary_df)
    numbered_df = number_rows(
        hot_keys.hot_rows(df), [*map(col, group_cols), *order], position_col
    )
    numbered_df = numbered_df.withColumn("_group", struct(*group_cols))
    # Safe to broadcast: one row per hot key, and find_hot_keys bounds the number of hot keys.
    offsets_df = numbered_df.groupBy("_group").agg(
        (F.min(position_col) - 1).alias("_before")
    )
    hot_df = numbered_df.join(broadcast(offsets_df), "_group").select(
        *df.columns, (col(position_col) - col("_before")).alias(position_col)
    )
    return RankedGroups(ordinary_df, hot_df.filter(is_within_limit))


def _sort_into_range_partitions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort the rows and add an increasing ``_id`` that is consecutive within each ``_range``.

    Ties are broken by source partition ID, so large runs of equal rows still span many ranges. The
    result is materialized because recomputing the sort could produce different range boundaries.
    """
    sorted_df = df.withColumn("_id", spark_partition_id()).orderBy(*order, "_id")
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    return indexed_df.withColumn("_range", shiftright("_id", _ROW_BITS).cast("int"))
