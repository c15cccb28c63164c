"""Set-based inserts, updates, deletes and upserts on the tables of a store.

Every change is one atomic commit. If ``specs`` are given, a change is validated after it is
written, and is committed only if those tables still satisfy their constraints.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when, zeroifnull

from martwright.functions.logic import is_true
from martwright.operators.combine import scalar_subquery
from martwright.operators.constraints import TableSpec, enforce_constraints
from martwright.operators.ranking import number_rows
from martwright.sources.store import Snapshot, StoredTable, TableStore

AFFECTED = "affected"
ACTION = "action"


@dataclass(frozen=True)
class UpdateResult:
    """The updated table, with an ``affected`` flag on each row, and the affected row count."""

    rows: DataFrame
    affected_rows: int


@dataclass(frozen=True)
class DeleteResult:
    """The remaining and deleted rows of a table after a delete."""

    remaining: DataFrame
    deleted: DataFrame


def insert_rows(
    store: TableStore,
    spec: TableSpec,
    df: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Insert all rows, or none if a constraint is violated, and return them as stored.

    Missing columns are filled with their default, or null. If the key column is missing, serial
    IDs are generated. Existing files are not rewritten.
    """
    base = store.current()
    missing_columns = [
        column for column in spec.columns if column not in (*df.columns, *spec.key)
    ]
    df = df.withColumns(
        {name: (defaults or {}).get(name, lit(None)) for name in missing_columns}
    )
    if not set(spec.key) <= set(df.columns):
        df = with_serial_ids(
            df, spec, base.get(spec.name), order=[*map(col, df.columns)]
        )
    written = store.write({spec.name: spec.conform(df)})
    _validate_and_commit(store, base, base.appended(written), [spec])
    return written[spec.name].read(store.spark)


def with_serial_ids(
    df: DataFrame, spec: TableSpec, table: DataFrame | None, order: Sequence[Column]
) -> DataFrame:
    """Assign consecutive IDs in the given order, starting after the table's maximum ID, if any."""
    (key,) = spec.key
    max_id = lit(0) if table is None else zeroifnull(scalar_subquery(table, F.max(key)))
    return number_rows(df, order, key).withColumn(key, col(key) + max_id)


def update_rows(
    store: TableStore,
    table_name: str,
    condition: Column,
    assignments: Mapping[str, Column],
    specs: Sequence[TableSpec] = (),
) -> UpdateResult:
    """Update matching rows. The condition and assignments are evaluated on the original row."""
    base = store.current()
    schema = base.tables[table_name].schema

    def build_assignment(column: str) -> Column:
        value = assignments[column].cast(schema[column].dataType)
        return when(col(AFFECTED), value).otherwise(col(column))

    observation = Observation()
    updated = (
        base[table_name]
        .withColumn(AFFECTED, is_true(condition))
        .withColumns({column: build_assignment(column) for column in assignments})
        .observe(observation, count_if(AFFECTED).alias("rows"))
    )
    written = store.write({table_name: updated})[table_name]
    # The files include the flag column, but committing the original schema hides it from readers.
    _validate_and_commit(
        store, base, {table_name: StoredTable(schema, written.parts)}, specs
    )
    return UpdateResult(written.read(store.spark), observation.get["rows"])


def delete_rows(
    store: TableStore,
    table_name: str,
    condition: Column,
    specs: Sequence[TableSpec] = (),
) -> DeleteResult:
    """Delete rows where the condition is true. Rows where it evaluates to null are retained.

    The deleted rows are committed to ``<table_name>_deleted``, which the next delete overwrites.
    """
    base = store.current()
    df = base[table_name]
    is_deleted = is_true(condition)
    deleted_name = f"{table_name}_deleted"
    written = store.write(
        {table_name: df.filter(~is_deleted), deleted_name: df.filter(is_deleted)}
    )
    snapshot = _validate_and_commit(store, base, written, specs)
    return DeleteResult(snapshot[table_name], snapshot[deleted_name])


def upsert_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` by key, which must be unique and non-null on both sides.

    The ``action`` column marks each row as ``inserted``, ``updated`` or ``kept``.
    """
    values = struct(*(column for column in target.columns if column not in key))
    joined = target.select(*key, values.alias("_old")).join(
        source.select(*key, values.alias("_new")), list(key), "full"
    )
    action = (
        when(col("_new").isNull(), "kept")
        .when(col("_old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged = joined.select(
        *key, coalesce("_new", "_old").alias("_values"), action.alias(ACTION)
    )
    return merged.select(*key, "_values.*", ACTION)


def _validate_and_commit(
    store: TableStore,
    base: Snapshot,
    changed_tables: Mapping[str, StoredTable],
    specs: Sequence[TableSpec],
) -> Snapshot:
    tables = {**base.tables, **changed_tables}
    for spec in specs:
        enforce_constraints(spec, Snapshot(store.spark, tables=tables))
    return store.commit(base, tables)
