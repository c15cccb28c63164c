"""Table constraints and the queries that validate them, since Parquet does not enforce any."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    inline_outer,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from martwright.functions.logic import all_not_null
from martwright.operators.combine import row_count_subquery, union_labelled
from martwright.operators.skew import join_lookup, anti_join_aggregate
from martwright.sources.literals import create_empty_df
from martwright.sources.scratch import materialize


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``column`` must exist in the parent table's ``parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema and constraints.

    Attributes:
        name: The table's name.
        columns: Each column's Spark SQL type, in order.
        key: The primary key.
        not_null: The non-key columns that must not be null.
        foreign_keys: The references to parent tables.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    not_null: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()

    @property
    def required(self) -> list[str]:
        """All non-nullable columns, including the primary key."""
        return [*self.key, *self.not_null]

    @property
    def value_columns(self) -> list[str]:
        """All non-key columns."""
        return [column for column in self.columns if column not in self.key]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        column_defs = (
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )
        return create_empty_df(spark, ", ".join(column_defs))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns by name and cast them to their declared types."""
        return df.select(
            [col(name).cast(sql_type) for name, sql_type in self.columns.items()]
        )


class AuditResult(NamedTuple):
    """The counts computed by ``audit_table``.

    Attributes:
        row_count: Total rows.
        null_rows: Rows with a null in a required column.
        repeated_keys: Distinct primary keys that have duplicates.
        missing_parents: Distinct foreign key values missing from the parent table.
    """

    row_count: int
    null_rows: int
    repeated_keys: int
    missing_parents: int

    def violations(self, spec: TableSpec) -> list[str]:
        """Return a message for each violated constraint."""
        parents = dict.fromkeys(fk.parent for fk in spec.foreign_keys)
        counts = {
            f"rows with a null in ({', '.join(spec.required)})": self.null_rows,
            f"repeated keys ({', '.join(spec.key)})": self.repeated_keys,
            f"ids missing from {', '.join(parents)}": self.missing_parents,
        }
        return [
            f"{spec.name} has {count} {label}"
            for label, count in counts.items()
            if count
        ]


class ConstraintViolation(Exception):
    """Raised when a table violates its declared constraints."""


def count_where(
    df: DataFrame,
    conditions: Mapping[str, Column],
    label_column: str,
    count_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that match each named condition in a single pass.

    Returns one row per group and condition: the ``by`` columns, the condition's name in
    ``label_column``, the group's ``row_count``, and its matching row count in ``count_column``.
    """
    count_structs = [
        struct(
            lit(name).alias(label_column),
            F.count("*").alias("row_count"),
            count_if(condition).alias(count_column),
        )
        for name, condition in conditions.items()
    ]
    grouped = df.groupBy(*by).agg(array(*count_structs).alias("_tallies"))
    return grouped.select(*by, inline_outer("_tallies"))


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``null_rows`` for each group and ``column_name``."""
    null_conditions = {name: col(name).isNull() for name in columns}
    return count_where(df, null_conditions, "column_name", "null_rows", by)


def repeated_keys(
    df: DataFrame, key: Sequence[str], measures: Sequence[Column] = ()
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any additional aggregates.

    As in SQL, keys that contain a null are never considered equal.
    """
    return (
        df.filter(all_not_null(key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"), *measures)
        .filter(col("row_count") > 1)
    )


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows that may have a duplicate key, as a cheap prefilter for wide keys.

    Only a hash of each key is shuffled to find them. Hash collisions can produce a few false
    positives, which ``repeated_keys`` then filters out.
    """
    hashed = df.filter(all_not_null(key)).withColumn("_key_hash", xxhash64(*key))
    duplicate_hashes = materialize(
        repeated_keys(hashed, ["_key_hash"]).select("_key_hash")
    )
    return join_lookup(hashed, duplicate_hashes, ["_key_hash"], "left_semi").drop(
        "_key_hash"
    )


def missing_parents(
    child: DataFrame, parent: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return each orphaned foreign key value as ``missing_id``, with its ``child_rows`` count.

    Child rows are aggregated before the join, so a hot key joins as a single row.
    """
    child_counts = (
        child.filter(col(foreign_key.column).isNotNull())
        .groupBy(col(foreign_key.column).alias("missing_id"))
        .agg(F.count("*").alias("child_rows"))
    )
    parent_keys = parent.select(col(foreign_key.parent_column).alias("missing_id"))
    return anti_join_aggregate(child_counts, parent_keys, ["missing_id"])


def count_foreign_key_violations(
    child: DataFrame,
    foreign_keys: Mapping[str, ForeignKey],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute ``missing_parents`` per foreign key, named in ``link``, in one scan of the child."""
    references = [
        struct(lit(name).alias("link"), col(fk.column).alias("missing_id"))
        for name, fk in foreign_keys.items()
    ]
    grouped = (
        child.select(inline(array(*references))).dropna().groupBy("link", "missing_id")
    )
    parent_keys = {
        name: parents[fk.parent].select(col(fk.parent_column).alias("missing_id"))
        for name, fk in foreign_keys.items()
    }
    child_counts = grouped.agg(F.count("*").alias("child_rows"))
    return anti_join_aggregate(
        child_counts, union_labelled(parent_keys, "link"), ["link", "missing_id"]
    )


def audit_table(spec: TableSpec, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of ``AuditResult`` counts. ``tables`` holds the table and its parents."""
    df = tables[spec.name]
    key_counts = df.groupBy(*spec.key).agg(
        F.count("*").alias("_rows"),
        count_if(~all_not_null(spec.required)).alias("_null_rows"),
    )
    orphan_counts = [
        row_count_subquery(missing_parents(df, tables[fk.parent], fk))
        for fk in spec.foreign_keys
    ]
    return key_counts.agg(
        zeroifnull(F.sum("_rows")).alias("row_count"),
        zeroifnull(F.sum("_null_rows")).alias("null_rows"),
        count_if(all_not_null(spec.key) & (col("_rows") > 1)).alias("repeated_keys"),
    ).withColumn("missing_parents", sum(orphan_counts, lit(0).cast("bigint")))


def enforce_constraints(spec: TableSpec, tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintViolation`` if the table violates any constraint in ``spec``."""
    if violations := AuditResult(
        **audit_table(spec, tables).first().asDict()
    ).violations(spec):
        raise ConstraintViolation("; ".join(violations))
