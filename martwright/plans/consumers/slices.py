"""Per-caller access to the serving tables: authorized rows and columns, and nested reads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.operators.access import AGGREGATE, ALLOWED, AccessDenied, Caller, Policy
from martwright.operators.combine import union_all, union_labelled
from martwright.operators.nested_reads import Read, Reader
from martwright.operators.ranking import ascending, descending
from martwright.plans.consumers.policy import (
    ADMIN,
    ANALYST,
    KIOSK,
    MART_NAMES,
    NESTED_READ_POLICY,
    OPS,
    POLICY,
    RELATIONSHIPS,
    UNDERAGE_USER,
    USERS,
    load_serving_tables,
)
from martwright.plans.monitoring.runs import EXPORT_RUNS, run_recency_order
from martwright.plans.taxi.analytics import FEATURED_BOROUGH, HIGH_REVENUE
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_table

FEATURED_KIOSK = Caller(KIOSK, {"borough": FEATURED_BOROUGH})


def summarize_caller_access(
    tables: Mapping[str, DataFrame], policy: Policy, callers: Sequence[Caller]
) -> DataFrame:
    """Return the columns, row count and aggregate permission per caller and readable table."""
    return union_all(
        df.agg(count("*").alias("row_count")).select(
            lit(caller.role).alias("role"),
            lit(table_name).alias("table_name"),
            lit(sorted(df.columns)).alias("column_names"),
            "row_count",
            lit(policy.permits(caller.role, table_name, AGGREGATE)).alias(
                "may_aggregate"
            ),
        )
        for caller in callers
        for table_name, df in policy.slices(tables, caller).items()
    )


def execute_read(
    tables: Mapping[str, DataFrame], caller: Caller, read: Read
) -> DataFrame:
    """Return a JSON ``document`` per result row, or one row with the denial reason in ``verdict``.

    ``position`` is set for ordered reads and null otherwise.
    """
    reader = Reader(tables, RELATIONSHIPS, NESTED_READ_POLICY, caller)
    try:
        return reader.documents(read).select(lit(ALLOWED).alias("verdict"), "*")
    except AccessDenied as exc:
        spark = next(iter(tables.values())).sparkSession
        schema = "verdict string, position bigint, document string"
        return create_literal_df(spark, [(exc.verdict, None, None)], schema)


def build_default_reads() -> dict[str, tuple[Caller, Read]]:
    """Build the reads issued by known applications, plus some that must always be denied."""
    is_high_revenue = col("total_revenue") > HIGH_REVENUE
    revenue_order = [
        descending("total_revenue"),
        ascending("zone_id"),
        ascending("day"),
    ]
    busiest_days = Read(
        "zone_daily_stats",
        ["day", "trips", "total_revenue"],
        order=[descending("trips"), ascending("day")],
        limit=3,
    )
    totals = Read(
        "zone_daily_stats",
        measures={"trips": F.sum("trips"), "total_revenue": F.sum("total_revenue")},
        alias="totals",
    )
    zone_overview = Read(
        "taxi_zones", ["zone_id", "zone_name"], nested=[busiest_days, totals]
    )
    top_days = Read(
        "zone_daily_stats",
        ["day", "total_revenue"],
        where=is_high_revenue,
        nested=[Read("taxi_zone", ["zone_name", "borough"])],
        order=revenue_order,
        limit=3,
    )
    high_revenue_zones = Read(
        "taxi_zones",
        ["zone_id", "zone_name"],
        having=[Read("zone_daily_stats", where=is_high_revenue)],
    )
    zone_list = Read(
        "taxi_zones",
        ["zone_name", "borough"],
        order=[ascending("zone_name"), ascending("zone_id")],
        limit=4,
    )
    latest_runs = Read(
        EXPORT_RUNS, ["run_id", "status"], order=run_recency_order(), limit=3
    )
    user_directory = Read(USERS, ["id", "name"])
    users_with_roles = Read(
        USERS, ["id", "name"], nested=[Read("user_roles", ["label"])]
    )
    underage_caller = Caller(UNDERAGE_USER, {"user_id": 1})
    return {
        "analyst_zone_overview": (Caller(ANALYST), zone_overview),
        "analyst_city_totals": (Caller(ANALYST), totals),
        "analyst_top_days": (Caller(ANALYST), top_days),
        "analyst_high_revenue_zones": (Caller(ANALYST), high_revenue_zones),
        "analyst_last_runs": (Caller(ANALYST), latest_runs),
        "ops_last_runs": (Caller(OPS), latest_runs),
        "ops_city_totals": (Caller(OPS), totals),
        "kiosk_zone_list": (FEATURED_KIOSK, zone_list),
        "kiosk_zone_overview": (FEATURED_KIOSK, zone_overview),
        "anonymous_zone_list": (Caller(None), zone_list),
        "young_user_directory": (underage_caller, user_directory),
        "young_user_roles": (underage_caller, users_with_roles),
        "admin_user_roles": (Caller(ADMIN), users_with_roles),
    }


def consumer_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each consumer role's access to the marts and the export runs table."""
    serving_tables = load_serving_tables(spark, sf_dir)
    callers = [
        Caller(ADMIN),
        Caller(ANALYST),
        Caller(OPS),
        FEATURED_KIOSK,
        Caller(None),
    ]
    exported_tables = {
        name: serving_tables[name] for name in (*MART_NAMES, EXPORT_RUNS)
    }
    return summarize_caller_access(exported_tables, POLICY, callers)


def users_public_or_own(
    spark: SparkSession, sf_dir: str, caller: Caller | None = None
) -> DataFrame:
    """Return users visible to ``caller`` (default: the first private user, in a restricted role)."""
    users_df = read_table(spark, sf_dir, "app_users")
    if caller is None:
        (first_private_id,) = (
            users_df.filter(~col("is_public")).agg(F.min("id")).first()
        )
        caller = Caller(UNDERAGE_USER, {"user_id": first_private_id or 0})
    return POLICY.slice({USERS: users_df}, USERS, caller)


def role_scoped_nested_query(
    spark: SparkSession,
    sf_dir: str,
    reads: Mapping[str, tuple[Caller, Read]] | None = None,
) -> DataFrame:
    """Execute the given named reads, or the default ones, enforcing each caller's grants."""
    tables = load_serving_tables(spark, sf_dir)
    tables["zone_daily_stats"] = materialize(tables["zone_daily_stats"])
    results = {
        name: execute_read(tables, caller, read).select(
            lit(caller.role).cast("string").alias("role"), "*"
        )
        for name, (caller, read) in (reads or build_default_reads()).items()
    }
    return union_labelled(results, "request")
