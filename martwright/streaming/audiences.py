"""Update all consumer subscriptions together, enforcing each caller's grants.

Subscribers who see the same rows share one stored list, so the cost of a micro-batch does not grow
with their number. The lists are fanned out to the subscriptions only when a result is presented.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from martwright.concurrency import run_concurrently
from martwright.operators.access import ALLOWED, SELECT, Grant, Policy
from martwright.operators.combine import scalar_subquery, union_all
from martwright.operators.ranking import POSITION, rank_groups
from martwright.operators.skew import join_lookup
from martwright.plans.consumers.policy import POLICY, USERS
from martwright.plans.consumers.requests import CLAIM_COLUMNS, with_verdict
from martwright.plans.monitoring.runs import EXPORT_RUNS
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_table
from martwright.streaming.live import watch_run_status
from martwright.streaming.replay import replay_live_query
from martwright.streaming.subscription import LiveQuery


def authorize_subscriptions(
    requests: DataFrame, policy: Policy, table: str
) -> DataFrame:
    """Return the distinct select requests for the table with their role, claims and ``verdict``."""
    select_requests = requests.filter(
        (col("op") == SELECT) & (col("target_table") == table)
    )
    verdicts = with_verdict(select_requests, policy)
    return verdicts.select(
        "request_id", "verdict", "role", *CLAIM_COLUMNS.values()
    ).distinct()


def watch_runs_for(
    requests: DataFrame, policy: Policy, events: DataFrame, limit: int = 5
) -> LiveQuery:
    """Track each ledger subscription's ``verdict`` and, if allowed, the latest ``runs``."""
    if not all(grant.is_whole for grant in _get_select_grants(policy, EXPORT_RUNS)):
        raise ValueError(
            "one list of runs cannot be shared by roles that see different slices"
        )
    subscriptions = materialize(authorize_subscriptions(requests, policy, EXPORT_RUNS))
    status_query = watch_run_status(events, limit)

    def fan_out(top_runs: DataFrame) -> DataFrame:
        entry = struct(POSITION, struct("run_id", "status", "rows_loaded").alias("run"))
        runs = scalar_subquery(top_runs, sort_array(collect_list(entry))["run"])
        return subscriptions.select(
            "request_id", "verdict", _if_allowed(runs).alias("runs")
        )

    return replace(status_query, present=fan_out)


def watch_users_for(
    requests: DataFrame, policy: Policy, users: DataFrame, limit: int = 5
) -> LiveQuery:
    """Track each users-table subscription's ``verdict`` and, if allowed, its first ``user_ids``.

    Private users sort first, then public users, then those with a null flag, with ties broken by
    id. Row-level rules apply before the limit. The stored state holds, per role, the top rows
    visible to all its callers and, per subscribed claim, the top rows visible only to that claim.
    """
    subscriptions = materialize(authorize_subscriptions(requests, policy, USERS))
    grants = _get_select_grants(policy, USERS)
    required_cols = {"id", "is_public"}
    if any(
        grant.columns is not None and not required_cols <= set(grant.columns)
        for grant in grants
    ):
        raise ValueError(
            "every role that may subscribe to users must see their id and flag"
        )
    claim = coalesce(*(_claim_value(grant) for grant in grants))
    allowed = subscriptions.filter(col("verdict") == ALLOWED)
    owners = materialize(allowed.select("role", claim.alias("owner")).distinct())
    sort_key = expr(
        "struct(coalesce(int(is_public), 2) AS flag, id IS NULL AS lacks_id, id) AS place"
    )
    user_visibility = users.select(
        sort_key, inline(array_compact(array(*map(_row_visibility, grants))))
    )

    def merge_batch(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        new_parts = [
            batch.filter("owner IS NULL"),
            batch.join(owners, ["role", "owner"], "left_semi"),
        ]
        candidates = union_all(
            new_parts if previous is None else [*new_parts, previous]
        )
        top_users = rank_groups(
            candidates, ["role", "owner"], [col("place")], limit=limit
        )
        return union_all(top_users.parts).drop(POSITION)

    def fan_out(top_users: DataFrame) -> DataFrame:
        user_lists = top_users.groupBy("role", "owner").agg(
            collect_list("place").alias("own")
        )
        # Small enough to broadcast: one row per role, each with at most ``limit`` users.
        shared_lists = broadcast(
            user_lists.filter("owner IS NULL").selectExpr("role", "own AS shared")
        )
        visible_users = sort_array(flatten(array_compact(array("shared", "own"))))
        return (
            join_lookup(
                subscriptions.withColumn("owner", claim), user_lists, ["role", "owner"]
            )
            .join(shared_lists, "role", "left")
            .withColumn("user_ids", _if_allowed(F.slice(visible_users, 1, limit)["id"]))
            .select("request_id", "verdict", "user_ids")
        )

    return LiveQuery("first_users", user_visibility, "append", merge_batch, fan_out)


def live_role_subscriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Authorize logged subscriptions to the ledger or users, and keep allowed ones up to date."""
    requests = read_table(spark, sf_dir, "api_requests")
    run_subscriptions, user_subscriptions = run_concurrently(
        spark,
        lambda: replay_live_query(
            spark, sf_dir, "run_events", partial(watch_runs_for, requests, POLICY)
        ),
        lambda: replay_live_query(
            spark, sf_dir, "app_users", partial(watch_users_for, requests, POLICY)
        ),
    )
    return run_subscriptions.unionByName(user_subscriptions, allowMissingColumns=True)


def _get_select_grants(policy: Policy, table: str) -> list[Grant]:
    return [
        grant
        for grant in policy.grants
        if grant.table == table and SELECT in grant.operations
    ]


def _if_allowed(value: Column) -> Column:
    return when(col("verdict") == ALLOWED, value)


def _claim_value(grant: Grant) -> Column:
    """Return the row-ownership claim, as a string, for subscriptions with the grant's role."""
    claim = col(CLAIM_COLUMNS[grant.rows.claim]) if grant.rows else lit(None)
    return when(col("role") == grant.role, claim.cast("string"))


def _row_visibility(grant: Grant) -> Column:
    """Return who can see a row under the grant: a whole ``role``, one ``owner`` or nobody (null)."""
    is_shared = grant.rows.is_public if grant.rows else lit(True)
    owner = when(~is_shared, col(grant.rows.column) if grant.rows else None).cast(
        "string"
    )
    is_visible = expr(grant.where or "true") & (is_shared | owner.isNotNull())
    return when(is_visible, struct(lit(grant.role).alias("role"), owner.alias("owner")))
