"""Union DataFrames and build scalar subqueries."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str | int, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def scalar_subquery(df: DataFrame, measure: Column) -> Column:
    """Return a global aggregate as a scalar subquery, avoiding a join or a collect."""
    return df.agg(measure).scalar()


def row_count_subquery(df: DataFrame) -> Column:
    """Return a DataFrame's row count as a scalar subquery."""
    return scalar_subquery(df, count("*"))
