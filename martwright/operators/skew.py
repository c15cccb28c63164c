"""Detect hot keys and salt skewed joins so that no single task is overloaded.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle. A
lookup already grouped by its join key does not, so these joins split hot keys explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from martwright.sources.scratch import ScratchScope, materialize

HOT_KEY_ROWS_SETTING = "spark.martwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Salts are hash partitioned, so balancing tasks takes several times the minimum number of salts.
_SPLIT_HEADROOM = 4
# Upper bound on tasks per stage: a key with under 1/FINEST_SHARE of the rows is below the average
# task load. Fewer than this many keys can exceed that share, which bounds the hot key broadcast.
FINEST_SHARE = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """A DataFrame's hot keys, stored as a table of ``_hot_hash`` and salt count (``_splits``)."""

    columns: Sequence[Column | str]
    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._matched(df, "left_semi")

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._matched(df, "left_anti")

    def with_splits(self, df: DataFrame) -> DataFrame:
        """Add each key's salt count as ``_splits``, which is 1 for keys that are not hot."""
        joined_df = self._matched(df, "left").drop("_hot_hash")
        return joined_df.withColumn("_splits", coalesce("_splits", lit(1)))

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        # Null keys are hashed too, so they match like any other key.
        join_condition = xxhash64(*self.columns) == col("_hot_hash")
        return df.join(broadcast(self.table), join_condition, how)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(df: DataFrame, key_cols: Sequence[Column | str]) -> HotKeys:
    """Find the keys with too many rows for one task, with salt counts proportional to their size.

    Rows are counted in one pre-aggregated pass over the key columns. Small DataFrames skip it.
    """
    if is_broadcastable(df):
        return HotKeys(key_cols)
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    counts_df = df.groupBy(xxhash64(*key_cols).alias("_hot_hash")).agg(
        count("*").alias("rows")
    )
    with ScratchScope() as scope:
        candidates_df = materialize(counts_df.filter(col("rows") > threshold))
        (total_rows,) = candidates_df.agg(F.sum("rows")).first()
        if not total_rows:
            return HotKeys(key_cols)
        load_factor = col("rows") / max(threshold, total_rows / FINEST_SHARE)
        num_splits = (_SPLIT_HEADROOM * ceil(load_factor)).cast("int").alias("_splits")
        return HotKeys(
            key_cols,
            scope.keep(
                candidates_df.filter(load_factor > 1).select("_hot_hash", num_splits)
            ),
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    Equivalent to ``df.join(lookup_df, on, how)``. Spark broadcasts a lookup that is within the
    broadcast threshold. Otherwise both sides are shuffled: rows with a hot key (including null) are
    salted, and only the lookup rows for those keys are replicated per salt. Jobs that join the same
    rows repeatedly can pass precomputed ``hot_keys``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join is not a lookup")
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), how)
    if hot_keys is None:
        hot_keys = find_hot_keys(df, _coerce_join_keys(df, lookup_df, on))
    if not hot_keys:
        return df.join(lookup_df, list(on), how)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return hot_keys.with_splits(input_df).withColumn("_salt", salt).drop("_splits")

    # Salting by partition ID distributes even identical rows and is stable across task retries.
    salted_df = add_salt(df, pmod(spark_partition_id(), "_splits"))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), col("_splits") - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def anti_join_aggregate(
    aggregated_df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the aggregated rows whose key is not in ``existing_df``.

    The anti join is written as a left outer join because the optimizer would push an anti join
    below the aggregation, where a hot key still has many rows instead of one.
    """
    existing_keys_df = existing_df.select(*on, lit(True).alias("_known")).distinct()
    return (
        aggregated_df.join(existing_keys_df, list(on), "left")
        .filter(col("_known").isNull())
        .drop("_known")
    )


def _coerce_join_keys(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> list[Column]:
    """Cast the join keys to their common types so that equal keys have equal hashes."""
    common_schema = left_df.select(*on).unionByName(right_df.select(*on)).schema
    return [col(field.name).cast(field.dataType) for field in common_schema]
