"""Apply a caller's updates and deletes in order, subject to their grants.

Authorization can depend on earlier changes: a caller restricted to drafts loses access to a row by
publishing it. Even so, changes are not replayed sequentially. Once a row leaves the caller's scope,
no further change applies to it, so it cannot re-enter. Until then every valid change applies, so
each change's before image is simply the latest values supplied so far. These are computed with one
distributed sort, so even a hot key with a third of all changes is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from martwright.functions.logic import any_of, first_matching_condition, is_true
from martwright.operators.access import (
    DELETE,
    NO_COLUMN,
    NO_OPERATION,
    UPDATE,
    Caller,
    Grant,
    Policy,
)
from martwright.operators.changelog import (
    apply_edits,
    to_edits,
    validate_changes,
    aggregate_edits,
)
from martwright.operators.constraints import TableSpec
from martwright.operators.ranking import with_previous_values
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import ScratchScope, materialize
from martwright.sources.store import Snapshot, TableStore

APPLIED = "applied"
NO_ROW = "no_row"


def apply_authorized_edits(
    caller: Caller,
    policy: Policy,
    store: TableStore,
    spec: TableSpec,
    changes: DataFrame,
) -> DataFrame:
    """Atomically commit a change log's authorized updates and deletes, and report each outcome.

    Returns one row per ``change_id``. Its ``outcome`` is the first match among ``no_operation``,
    ``no_column``, ``no_row`` (unknown, deleted or out of scope, which are indistinguishable to the
    caller), ``no_author`` for an unknown ``author_id`` and likewise for other foreign keys, and
    ``applied``. Row values are included only for applied changes: the after image for an update
    and the before image for a delete.
    """
    base = store.current()
    grants = {
        op: policy.grant(caller.role, spec.name, op)
        for op in (UPDATE, DELETE)
        if policy.permits(caller.role, spec.name, op)
    }
    if len({(grant.rows, grant.where) for grant in grants.values()}) > 1:
        raise ValueError("a role must update and delete within the same rows")
    requested = (
        changes.filter(col("op").isin(UPDATE, DELETE))
        .select("change_id", "op", *spec.columns)
        .distinct()
        .withColumn("outcome", _get_denial_reason(grants, spec))
    )
    report = requested.dropna(subset="outcome").select("change_id", "outcome")
    if not grants:
        empty_values = base[spec.name].select(*spec.value_columns).limit(0)
        return report.unionByName(empty_values, allowMissingColumns=True)
    with ScratchScope():
        permitted = requested.filter(col("outcome").isNull())
        evaluated = _evaluate_edits(
            permitted, spec, base, next(iter(grants.values())), caller
        )
        applied = aggregate_edits(
            to_edits(evaluated.filter(col("outcome") == APPLIED), spec), spec
        )
        report = report.unionByName(
            evaluated.drop("op", *spec.key), allowMissingColumns=True
        )
        tables = {
            spec.name: apply_edits(base[spec.name], spec, applied),
            f"{spec.name}_edit_report": report,
        }
        return store.replace(tables, base=base)[f"{spec.name}_edit_report"]


def _get_denial_reason(grants: dict[str, Grant], spec: TableSpec) -> Column:
    """Return the operation- or column-level reason a change is denied, or null if there is none."""
    granted = grants[UPDATE].columns if UPDATE in grants else None
    denied = [
        name
        for name in spec.value_columns
        if granted is not None and name not in granted
    ]
    sets_denied_column = (col("op") == UPDATE) & any_of(
        col(name).isNotNull() for name in denied
    )
    return first_matching_condition(
        {NO_OPERATION: ~col("op").isin(*grants), NO_COLUMN: sets_denied_column}
    )


def _evaluate_edits(
    edits: DataFrame, spec: TableSpec, snapshot: Snapshot, grant: Grant, caller: Caller
) -> DataFrame:
    """Return each change's ``outcome``, including the row's values for applied changes."""
    (key,) = spec.key
    before_images = _with_before_image(
        validate_changes(edits, spec, snapshot), spec, snapshot[spec.name]
    )
    is_accessible = is_true(col("_exists") & grant.reaches(before_images, caller))
    before_images = materialize(before_images.withColumn("_in_reach", is_accessible))
    first_denials = (
        before_images.filter("NOT _in_reach")
        .groupBy(key)
        .agg(F.min("change_id").alias("_lost_at"))
    )
    rejection_conditions = {NO_ROW: expr("NOT _in_reach OR change_id >= _lost_at")}
    for fk in spec.foreign_keys:
        is_orphan = col("reason") == f"unknown {fk.column}"
        rejection_conditions[f"no_{fk.column.removesuffix('_id')}"] = is_orphan
    outcome = coalesce(first_matching_condition(rejection_conditions), lit(APPLIED))
    values = (
        when(outcome == APPLIED, coalesce(f"_new.{name}", name)).alias(name)
        for name in spec.value_columns
    )
    joined = join_lookup(before_images, first_denials, [key])
    return joined.select("change_id", outcome.alias("outcome"), "op", key, *values)


def _with_before_image(
    validated: DataFrame, spec: TableSpec, table: DataFrame
) -> DataFrame:
    """Return each change's ``_new`` values and its row's state after all earlier valid changes."""
    (key,) = spec.key
    is_update = col("op") == UPDATE
    is_delete = col("op") == DELETE
    supplied_values = {
        name: when(is_update & col("reason").isNull(), col(name))
        for name in spec.value_columns
    } | {"_deleted": when(is_delete, True)}
    # The forward fill crosses key boundaries, so tag each value with the key it belongs to.
    tagged = validated.select(
        *("change_id", "op", key, "reason"),
        when(is_update, struct(*spec.value_columns)).alias("_new"),
        *(
            when(value.isNotNull(), struct(key, value.alias("_value"))).alias(
                f"_set_{name}"
            )
            for name, value in supplied_values.items()
        ),
    )
    forward_filled = with_previous_values(
        tagged,
        [col(key), col("change_id")],
        {f"_last_{name}": f"_set_{name}" for name in supplied_values},
    )

    def get_previous_value(name: str) -> Column:
        return when(col(f"_last_{name}")[key] == col(key), col(f"_last_{name}._value"))

    stored = table.select(key, struct(*spec.value_columns).alias("_stored"))
    return join_lookup(forward_filled, stored, [key]).select(
        *("change_id", "op", key, "reason", "_new"),
        (col("_stored").isNotNull() & get_previous_value("_deleted").isNull()).alias(
            "_exists"
        ),
        *(
            coalesce(get_previous_value(name), f"_stored.{name}").alias(name)
            for name in spec.value_columns
        ),
    )
