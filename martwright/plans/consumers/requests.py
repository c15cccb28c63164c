"""Authorize and serve a log of consumer requests in batch. Duplicate requests count once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    when,
    zeroifnull,
)

from martwright.functions.temporal import to_utc_date
from martwright.operators.access import AGGREGATE, ALLOWED, INSERT, SELECT, Policy
from martwright.operators.combine import row_count_subquery
from martwright.operators.ranking import ascending
from martwright.operators.relations import Link, nest_many
from martwright.operators.skew import anti_join_aggregate
from martwright.plans.consumers.policy import (
    KIOSK,
    POLICY,
    UNDERAGE_USER,
    USERS,
    load_serving_tables,
)
from martwright.plans.taxi.marts import compute_mart_totals
from martwright.plans.taxi.source import read_zones
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize
from martwright.sources.store import TableStore
from martwright.sources.tables import read_table, create_working_copy

ZONES_PER_KIOSK = 4
INSERTED = "inserted"
EXISTS = "exists"

# Maps each claim that a grant can require to its column in the request log.
CLAIM_COLUMNS = {"borough": "borough_claim", "user_id": "user_id_claim"}


def with_verdict(requests_df: DataFrame, policy: Policy) -> DataFrame:
    """Add a ``verdict`` column containing ``allowed`` or the first denial reason."""
    claims = {claim: col(column) for claim, column in CLAIM_COLUMNS.items()}
    return requests_df.withColumn(
        "verdict", policy.verdict(*_authorization_columns(), col("field_names"), claims)
    )


def compute_daily_request_metrics(requests_df: DataFrame, policy: Policy) -> DataFrame:
    """Count requests, denials and distinct callers per UTC day, app, role and operation."""
    group_cols = ["day", "app", "role", "op"]
    return (
        with_verdict(requests_df, policy)
        .withColumns(
            {
                "day": to_utc_date(col("requested_at")),
                "denied": col("verdict") != ALLOWED,
            }
        )
        .select("request_id", *group_cols, "denied", "user_id_claim")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("requests"),
            count_if("denied").alias("denied"),
            count_distinct("user_id_claim").alias("callers"),
        )
    )


def count_grant_usage(requests_df: DataFrame, policy: Policy) -> DataFrame:
    """Return each granted operation's usage count and last use. Unused grants can be revoked."""
    grant_cols = ["role", "target_table", "op"]
    grants_df = create_literal_df(
        requests_df.sparkSession,
        [
            (grant.role, grant.table, op)
            for grant in policy.grants
            for op in grant.operations
        ],
        "role string, target_table string, op string",
    )
    return (
        with_verdict(requests_df, policy)
        .filter(col("verdict") == ALLOWED)
        .select(*grant_cols, "request_id", "requested_at")
        .distinct()
        .unionByName(grants_df, allowMissingColumns=True)
        .groupBy(*grant_cols)
        .agg(
            count("request_id").alias("requests"),
            F.max("requested_at").alias("last_used_at"),
        )
    )


def serve_kiosk_requests(
    requests_df: DataFrame, zones_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return each kiosk request with its claimed borough's first ``zones`` by name, if ``allowed``.

    Each borough's zone list is built once and joined to the requests.
    """
    grant = policy.grant(KIOSK, "taxi_zones", SELECT)
    claim_col = CLAIM_COLUMNS[grant.rows.claim]
    kiosk_requests_df = (
        with_verdict(_filter_requests(requests_df, KIOSK, "taxi_zones", SELECT), policy)
        .select("request_id", (col("verdict") == ALLOWED).alias("allowed"), claim_col)
        .distinct()
    )
    responses_df = nest_many(
        kiosk_requests_df,
        zones_df,
        Link("zones", {claim_col: grant.rows.column}),
        grant.columns,
        order=[ascending("zone_name"), ascending("zone_id")],
        limit=ZONES_PER_KIOSK,
    )
    zone_list = when(col("allowed"), col("zones"))
    return responses_df.select("request_id", "allowed", zone_list.alias("zones"))


def serve_aggregate_requests(
    requests_df: DataFrame, tables: Mapping[str, DataFrame], policy: Policy
) -> DataFrame:
    """Return each aggregate request with its table's totals if ``allowed``, or nulls otherwise.

    Totals are computed once per table and shared, which is only valid for whole-table grants.
    """
    grants = [grant for grant in policy.grants if AGGREGATE in grant.operations]
    if not all(grant.is_whole for grant in grants):
        raise ValueError(
            "totals cannot be shared between roles that see different slices"
        )
    totals_df = compute_mart_totals(
        {grant.table: tables[grant.table] for grant in grants}, "granted_table"
    )
    is_allowed = policy.covers(*_authorization_columns())
    return (
        requests_df.filter(col("op") == AGGREGATE)
        .select(
            "request_id", when(is_allowed, col("target_table")).alias("granted_table")
        )
        .distinct()
        # Safe to broadcast: one row per granted table.
        .join(broadcast(totals_df), "granted_table", "left")
        .withColumn("allowed", col("granted_table").isNotNull())
        .select("request_id", "allowed", "row_count", "trips", "amount")
    )


def audit_visibility(
    requests_df: DataFrame, users_df: DataFrame, policy: Policy, role: str
) -> DataFrame:
    """Count the user rows visible to each caller in the role, and those visible only to them.

    Public rows are visible to everyone, so they are counted once rather than joined to each caller.
    """
    row_filter = policy.grant(role, USERS, SELECT).rows
    claim_col = CLAIM_COLUMNS[row_filter.claim]
    callers_df = (
        requests_df.filter(col("role") == role).select(claim_col).dropna().distinct()
    )
    private_counts_df = (
        users_df.filter(~row_filter.is_public)
        .groupBy(col(row_filter.column).alias(claim_col))
        .count()
    )
    own_private_count = zeroifnull("count")
    return callers_df.join(private_counts_df, claim_col, "left").select(
        claim_col,
        (
            row_count_subquery(users_df.filter(row_filter.is_public))
            + own_private_count
        ).alias("visible_rows"),
        own_private_count.alias("own_hidden_rows"),
    )


def sign_up_users(
    requests_df: DataFrame,
    store: TableStore,
    table_name: str,
    policy: Policy,
    role: str,
) -> DataFrame:
    """Insert the users requested by callers in the role, and return each request's ``outcome``.

    The user ID always comes from the caller's claim, not the request payload. The earliest request
    for a new ID gets ``inserted``; later requests and requests for existing IDs get ``exists``.
    """
    snapshot = store.current()
    users_df = snapshot[table_name]
    claim_col = CLAIM_COLUMNS[policy.grant(role, USERS, INSERT).rows.claim]
    insert_requests_df = with_verdict(
        _filter_requests(requests_df, role, USERS, INSERT), policy
    )
    is_allowed = col("verdict") == ALLOWED
    earliest_requests_df = (
        insert_requests_df.filter(is_allowed)
        .groupBy(col(claim_col).alias("id"))
        .agg(
            F.min("request_id").alias("request_id"),
            min_by("new_dob", "request_id").alias("dob"),
        )
    )
    new_users_df = materialize(
        anti_join_aggregate(earliest_requests_df, users_df, ["id"])
    )
    inserts_df = users_df.limit(0).unionByName(
        new_users_df.drop("request_id"), allowMissingColumns=True
    )
    store.commit(snapshot, snapshot.appended(store.write({table_name: inserts_df})))
    outcome = (
        when(~is_allowed, col("verdict"))
        .when(col("id").isNull(), EXISTS)
        .otherwise(INSERTED)
    )
    return (
        insert_requests_df.select("request_id", "verdict")
        .distinct()
        .join(new_users_df, "request_id", "left")
        .select("request_id", outcome.alias("outcome"), "id", "dob")
    )


def authorize_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Authorize each request based on its table, operation, columns and required claims."""
    return (
        with_verdict(_log(spark, sf_dir), POLICY)
        .select("request_id", "verdict")
        .distinct()
    )


def request_metrics_by_app(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily request and denial counts per application, role and operation."""
    return compute_daily_request_metrics(_log(spark, sf_dir), POLICY)


def grant_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the requests allowed by each grant in the policy, for a least-privilege audit."""
    return count_grant_usage(_log(spark, sf_dir), POLICY)


def kiosk_zone_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each kiosk request with the first four zones of its claimed borough."""
    return serve_kiosk_requests(_log(spark, sf_dir), read_zones(spark, sf_dir), POLICY)


def role_aggregate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each aggregate request, with totals only if its role may aggregate the table."""
    return serve_aggregate_requests(
        _log(spark, sf_dir), load_serving_tables(spark, sf_dir), POLICY
    )


def user_visibility_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows of the users table visible to each restricted caller."""
    users_df = read_table(spark, sf_dir, "app_users")
    return audit_visibility(_log(spark, sf_dir), users_df, POLICY, UNDERAGE_USER)


def role_insert_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply inserts to a copy of the users table, limiting restricted callers to their own row."""
    store = create_working_copy(spark, sf_dir, "app_users")
    return sign_up_users(_log(spark, sf_dir), store, "app_users", POLICY, UNDERAGE_USER)


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "api_requests")


def _authorization_columns() -> tuple[Column, Column, Column]:
    return col("role"), col("target_table"), col("op")


def _filter_requests(
    requests_df: DataFrame, role: str, table_name: str, operation: str
) -> DataFrame:
    role_col, table_col, op_col = _authorization_columns()
    return requests_df.filter(
        (role_col == role) & (table_col == table_name) & (op_col == operation)
    )
