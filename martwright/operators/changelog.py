"""Apply a change log of inserts, updates and deletes to a table, enforcing its constraints.

The table has one serial key column. A change log has these columns:

* ``change_id``: the sequence number. Rows that share it are duplicates and are applied once.
* ``mutation_id``: the request ID. A request's inserts are accepted or rejected atomically.
* ``op``: ``insert``, ``update`` or ``delete``.
* the table's key column: the target row of an update or delete.
* the table's other columns: new values, where null means not supplied.

Changes are not replayed sequentially. A delete overrides all other changes to its row, and each
column of a remaining row takes its latest supplied value, so the log reduces to one aggregation.
Spark partially aggregates before the shuffle, so even a key with a third of all edits adds no skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, struct, when

from martwright.functions.logic import first_matching_condition
from martwright.operators.constraints import TableSpec
from martwright.operators.mutations import with_serial_ids
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import ScratchScope, materialize
from martwright.sources.store import Snapshot, StoredTable, TableStore

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeResult:
    """The result of applying a change log.

    Attributes:
        table: The full table after the changes.
        inserted: The new rows, each with its ``change_id``.
        rejected: ``change_id``, ``mutation_id``, ``op`` and ``reason`` for each rejected change.
    """

    table: DataFrame
    inserted: DataFrame
    rejected: DataFrame


def apply_inserts(
    store: TableStore,
    spec: TableSpec,
    changes: DataFrame,
    defaults: Mapping[str, Column],
) -> ChangeResult:
    """Apply only the log's inserts. The table's existing files are not rewritten.

    New rows get consecutive IDs after the table's maximum ID, in ``change_id`` order. ``defaults``
    fill in missing values and may reference any column of the log.
    """
    base = store.current()
    inserts = _get_pending_changes(
        base, spec, changes.filter(col("op") == INSERT), defaults
    )
    with ScratchScope():
        validated = _reject_partially_invalid_requests(
            materialize(validate_changes(inserts, spec, base))
        )
        inserted = _build_insert_rows(validated, spec, base[spec.name])
        written = store.write(
            {
                spec.name: inserted,
                _outcomes_table_name(spec): _select_outcomes(validated),
            }
        )
    return _build_change_result(
        store.commit(base, base.appended(written)), spec, written
    )


def merge_changes(
    store: TableStore,
    spec: TableSpec,
    changes: DataFrame,
    defaults: Mapping[str, Column],
) -> ChangeResult:
    """Apply the full change log. Updates and deletes target rows that existed before the merge.

    The outcome of every change is committed together with the table. Changes that already have one
    are skipped, so a merge is idempotent and can be rerun after an interruption or on a log that
    has since grown. The aggregated edits are also committed, so a late-arriving update cannot
    overwrite newer values applied by earlier merges.
    """
    base = store.current()
    table = base[spec.name]
    history_name = f"{spec.name}_folded_edits"
    with ScratchScope():
        validated = materialize(
            validate_changes(
                _get_pending_changes(base, spec, changes, defaults), spec, base
            )
        )
        inserts = _reject_partially_invalid_requests(
            validated.filter(col("op") == INSERT)
        )
        edits = validated.filter(col("op") != INSERT)
        # Edits to unknown or deleted rows are no-ops; only the outcome report distinguishes them.
        new_edits = aggregate_edits(
            to_edits(edits.filter(col("reason").isNull()), spec), spec
        )
        new_edits = materialize(new_edits.join(table.select(*spec.key), list(spec.key)))
        previous_edits = base.get(history_name, new_edits.limit(0))
        outcomes = _select_outcomes(inserts).unionByName(
            _select_outcomes(_reject_edits_to_missing_rows(edits, spec, table))
        )
        written = store.write(
            {
                spec.name: _build_insert_rows(inserts, spec, table),
                _outcomes_table_name(spec): outcomes,
                "edited": apply_edits(
                    table,
                    spec,
                    _drop_superseded_values(new_edits, previous_edits, spec),
                ),
                history_name: aggregate_edits(
                    previous_edits.unionByName(new_edits), spec
                ),
            }
        )
    replacements = {
        spec.name: written.pop("edited").appended(written[spec.name]),
        history_name: written.pop(history_name),
    }
    return _build_change_result(
        store.commit(base, {**base.appended(written), **replacements}), spec, written
    )


def validate_changes(
    changes: DataFrame, spec: TableSpec, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate each change independently, adding a rejection ``reason`` that is null if valid."""
    violations = {"unknown op": ~col("op").isin(INSERT, UPDATE, DELETE)}
    for column in spec.not_null:
        violations[f"missing {column}"] = (col("op") == INSERT) & col(column).isNull()
    flags = [f"_known_{fk.column}" for fk in spec.foreign_keys]
    for fk, flag in zip(spec.foreign_keys, flags, strict=True):
        parent_keys = tables[fk.parent].select(col(fk.parent_column).alias(fk.column))
        changes = join_lookup(
            changes, parent_keys.withColumn(flag, lit(True)), [fk.column]
        )
        is_orphan = col(fk.column).isNotNull() & col(flag).isNull()
        violations[f"unknown {fk.column}"] = (col("op") != DELETE) & is_orphan
    return changes.withColumn("reason", first_matching_condition(violations)).drop(
        *flags
    )


def to_edits(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert updates and deletes to a form whose aggregation is order-independent and idempotent.

    Adds a ``deleted`` flag and, for each value column, a ``latest_<column>`` struct that pairs the
    supplied value with its ``change_id``.
    """
    versioned_values = {
        _latest_column_name(column): when(
            (col("op") == UPDATE) & col(column).isNotNull(),
            struct("change_id", col(column).alias("value")),
        )
        for column in spec.value_columns
    }
    return changes.withColumns({"deleted": col("op") == DELETE, **versioned_values})


def aggregate_edits(
    edits: DataFrame, spec: TableSpec, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate edits into one row per key. Also accepts streams and its own output."""
    latest_values = [
        F.max(_latest_column_name(column)).alias(_latest_column_name(column))
        for column in spec.value_columns
    ]
    return edits.groupBy(*spec.key, *extra_keys).agg(
        bool_or("deleted").alias("deleted"), *latest_values
    )


def apply_edits(
    table: DataFrame, spec: TableSpec, aggregated_edits: DataFrame
) -> DataFrame:
    """Return the table with deleted rows removed and the latest values applied to the rest."""
    values = {
        column: coalesce(col(_latest_column_name(column))["value"], column)
        for column in spec.value_columns
    }
    return (
        table.join(aggregated_edits, list(spec.key), "left")
        .filter(~coalesce("deleted", lit(False)))
        .withColumns(values)
        .select(*spec.columns)
    )


def _build_change_result(
    snapshot: Snapshot, spec: TableSpec, written: Mapping[str, StoredTable]
) -> ChangeResult:
    rejected = (
        written[_outcomes_table_name(spec)]
        .read(snapshot.spark)
        .filter(col("reason").isNotNull())
    )
    return ChangeResult(
        snapshot[spec.name], written[spec.name].read(snapshot.spark), rejected
    )


def _drop_superseded_values(
    new_edits: DataFrame, previous_edits: DataFrame, spec: TableSpec
) -> DataFrame:
    """Null out edit values superseded by an already applied change with a higher ``change_id``."""
    columns = [_latest_column_name(column) for column in spec.value_columns]
    change_ids = struct(*(col(column)["change_id"].alias(column) for column in columns))
    retained_values = {
        column: expr(f"if(_applied.{column} > {column}.change_id, NULL, {column})")
        for column in columns
    }
    applied_versions = previous_edits.select(*spec.key, change_ids.alias("_applied"))
    return new_edits.join(applied_versions, list(spec.key), "left").withColumns(
        retained_values
    )


def _get_pending_changes(
    base: Snapshot, spec: TableSpec, changes: DataFrame, defaults: Mapping[str, Column]
) -> DataFrame:
    """Return deduplicated changes with no recorded outcome, applying defaults to inserts."""
    changes = changes.distinct()
    if _outcomes_table_name(spec) in base:
        processed_ids = base[_outcomes_table_name(spec)].select("change_id")
        changes = changes.join(processed_ids, "change_id", "left_anti")
    return changes.withColumns(
        {
            column: coalesce(column, when(col("op") == INSERT, default))
            for column, default in defaults.items()
        }
    )


def _reject_partially_invalid_requests(inserts: DataFrame) -> DataFrame:
    invalid_requests = (
        inserts.filter(col("reason").isNotNull()).select("mutation_id").distinct()
    )
    joined = join_lookup(
        inserts, invalid_requests.withColumn("_spoiled", lit(True)), ["mutation_id"]
    )
    return _reject_where(
        joined, col("_spoiled"), "another row of the request is invalid"
    )


def _reject_edits_to_missing_rows(
    edits: DataFrame, spec: TableSpec, table: DataFrame
) -> DataFrame:
    first_delete = F.min(when(col("op") == DELETE, col("change_id"))).alias(
        "_deleted_by"
    )
    existing_keys = table.select(*spec.key, lit(True).alias("_found"))
    targets = (
        edits.groupBy(*spec.key).agg(first_delete).join(existing_keys, list(spec.key))
    )
    joined = _reject_where(
        join_lookup(edits, targets, spec.key), col("_found").isNull(), "unknown row"
    )
    return _reject_where(
        joined, col("change_id") > col("_deleted_by"), "row already deleted"
    )


def _reject_where(changes: DataFrame, condition: Column, reason: str) -> DataFrame:
    return changes.withColumn("reason", coalesce("reason", when(condition, reason)))


def _build_insert_rows(
    inserts: DataFrame, spec: TableSpec, table: DataFrame
) -> DataFrame:
    accepted = inserts.filter(col("reason").isNull()).select(
        "change_id", *spec.value_columns
    )
    typed_columns = [
        col(name).cast(sql_type) for name, sql_type in spec.columns.items()
    ]
    return with_serial_ids(accepted, spec, table, [col("change_id")]).select(
        "change_id", *typed_columns
    )


def _select_outcomes(validated: DataFrame) -> DataFrame:
    return validated.select("change_id", "mutation_id", "op", "reason")


def _outcomes_table_name(spec: TableSpec) -> str:
    return f"{spec.name}_change_outcomes"


def _latest_column_name(column: str) -> str:
    return f"latest_{column}"
