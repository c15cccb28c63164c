"""Column contracts: the required columns of a source file, with their target names and types.

Contracts tolerate schema drift: extra columns and changes in column order, case or type. A missing
column or a single failed cast rejects the file instead of silently producing nulls.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count_if, rint
from pyspark.sql.types import DecimalType, FractionalType, StringType, TimestampType

from martwright.functions.temporal import to_utc_timestamp_ntz

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class ContractColumn(NamedTuple):
    """A mapping from a source column to its target name and Spark SQL type."""

    source: str
    name: str
    sql_type: str


class ContractViolation(Exception):
    """A file violates its contract. ``column`` is the first invalid column in contract order."""

    def __init__(self, column: str, reason: str) -> None:
        super().__init__(f"column {column} {reason}")
        self.column = column


@dataclass(frozen=True)
class ColumnContract:
    """The ordered columns to select from every file of a source."""

    columns: Sequence[ContractColumn]

    @property
    def schema(self) -> str:
        """The target schema as a DDL string."""
        return ", ".join(
            f"`{column.name}` {column.sql_type}" for column in self.columns
        )

    def renamed(self, df: DataFrame) -> DataFrame:
        """Rename source columns to their target names, assuming the types are already correct."""
        return df.withColumnsRenamed(
            {column.source: column.name for column in self.columns}
        )

    def copy(
        self, df: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Cast the columns, apply ``transform``, write new Parquet files and return the row count.

        Values are validated during the write, so after a ``ContractViolation`` the path may
        contain output that must not be used.
        """
        cast_columns, cast_failures = [], {}
        for column in self.columns:
            try:
                source_col, cast_col = _try_cast_column(df, column)
            except ContractViolation:
                if cast_failures:
                    _raise_on_cast_failure(
                        df.agg(*_cast_failure_counts(cast_failures)).first().asDict()
                    )
                raise
            cast_columns.append(cast_col.alias(column.name))
            if cast_col is not source_col:
                cast_failures[column.source] = (
                    source_col.isNotNull() & cast_col.isNull()
                )
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.count("*").alias("_rows"),
            *_cast_failure_counts(cast_failures),
        )
        transform(observed_df.select(cast_columns)).write.parquet(path)
        metrics = dict(observation.get)
        row_count = metrics.pop("_rows")
        _raise_on_cast_failure({source: metrics[source] for source in cast_failures})
        return row_count


def _try_cast_column(df: DataFrame, column: ContractColumn) -> tuple[Column, Column]:
    """Return the source column and its cast to the target type, which is null on failure."""
    matches = [
        field for field in df.schema if field.name.lower() == column.source.lower()
    ]
    if len(matches) != 1:
        raise ContractViolation(
            column.source, "is ambiguous" if matches else "is missing"
        )
    source_type = matches[0].dataType
    target_type = column.sql_type
    source_col = col(f"`{matches[0].name}`")
    if source_type.simpleString() == target_type:
        return source_col, source_col
    if target_type == "timestamp_ntz" and isinstance(source_type, TimestampType):
        return source_col, to_utc_timestamp_ntz(source_col)
    # Round half to even, because a plain cast would truncate the fractional part.
    if target_type in _INTEGER_TYPES and isinstance(source_type, FractionalType):
        round_fn = bround if isinstance(source_type, DecimalType) else rint
        return source_col, round_fn(source_col).try_cast(target_type)
    if target_type in _INTEGER_TYPES and isinstance(source_type, StringType):
        rounded = bround(source_col.try_cast("decimal(38,18)"))
        return source_col, coalesce(
            source_col.try_cast(target_type), rounded.try_cast(target_type)
        )
    cast_col = source_col.try_cast(target_type)
    try:
        df.select(cast_col)
    except AnalysisException:
        reason = f"has type {source_type.simpleString()}, which does not convert to {target_type}"
        raise ContractViolation(column.source, reason) from None
    return source_col, cast_col


def _cast_failure_counts(cast_failures: Mapping[str, Column]) -> list[Column]:
    return [
        count_if(condition).alias(source) for source, condition in cast_failures.items()
    ]


def _raise_on_cast_failure(failure_counts: Mapping[str, int]) -> None:
    for source, count in failure_counts.items():
        if count:
            raise ContractViolation(source, f"has {count} values that do not convert")
