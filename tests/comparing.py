"""Compare Spark results with expected rows and with DuckDB."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in order, with structs as tuples and aware timestamps in UTC."""
    return _normalize_rows(df.toArrow())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floats only."""
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the SQL result over the folder's tables."""
    expected = run_sql(sql, folder)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(df, _normalize_rows(expected))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL query in DuckDB with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return _normalize_rows(run_sql(sql, folder))


@contextmanager
def explained_writes() -> Iterator[None]:
    """Print the query plan of every DataFrame written as Parquet within the block."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        yield


def _normalize_rows(table: pa.Table) -> list[tuple]:
    return [_normalize_value(row) for row in table.to_pylist()]


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (0,) if value is None else (1, value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
