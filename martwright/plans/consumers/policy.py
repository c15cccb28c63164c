"""Serving tables, their relationships and their access policies."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.access import (
    AGGREGATE,
    DELETE,
    INSERT,
    SELECT,
    UPDATE,
    Grant,
    RowOwnershipFilter,
    Policy,
)
from martwright.operators.nested_reads import Relationship
from martwright.plans.content.articles import (
    ARTICLES_OF_AUTHOR,
    AUTHOR_OF_ARTICLE,
    PUBLISHED_VIEW,
    published_articles,
)
from martwright.plans.content.users import ROLE_OF_USER
from martwright.plans.monitoring.runs import EXPORT_RUNS, read_runs
from martwright.plans.taxi.analytics import DAYS_OF_ZONE, ZONE_OF_DAY
from martwright.plans.taxi.marts import build_marts
from martwright.plans.taxi.source import read_raw
from martwright.sources.tables import read_table

ADMIN = "admin"
ANALYST = "analyst"
OPS = "ops"
KIOSK = "kiosk"
UNDERAGE_USER = "underage_user"
EDITOR = "editor"
READER = "reader"

USERS = "users"
ROLES = "roles"
MART_NAMES = ("taxi_zones", "zone_daily_stats", "payment_daily_stats")

BOROUGH_ROW_FILTER = RowOwnershipFilter("borough", claim="borough")
USER_ROW_FILTER = RowOwnershipFilter("id", claim="user_id")
PUBLIC_OR_USER_ROW_FILTER = RowOwnershipFilter(
    "id", claim="user_id", public_flag="is_public"
)
DRAFT_PREDICATE = "NOT is_published"

_READ_OPERATIONS = (SELECT, AGGREGATE)
_ALL_OPERATIONS = (SELECT, AGGREGATE, INSERT, UPDATE, DELETE)

# Staging and load tables hold data from incomplete runs, so no role is granted access to them.
POLICY = Policy(
    [
        *(
            Grant(ADMIN, table, _ALL_OPERATIONS)
            for table in (*MART_NAMES, EXPORT_RUNS, USERS)
        ),
        *(Grant(ANALYST, mart, _READ_OPERATIONS) for mart in MART_NAMES),
        Grant(OPS, EXPORT_RUNS, _READ_OPERATIONS),
        Grant(
            KIOSK,
            "taxi_zones",
            [SELECT],
            ["zone_id", "zone_name", "borough"],
            BOROUGH_ROW_FILTER,
        ),
        Grant(
            UNDERAGE_USER,
            USERS,
            [SELECT],
            ["id", "name", "dob", "is_public", "role"],
            PUBLIC_OR_USER_ROW_FILTER,
        ),
        Grant(UNDERAGE_USER, USERS, [INSERT], ["id", "dob"], USER_ROW_FILTER),
    ]
)
# The roles table is not served directly, but admins can read it through a user's role link.
NESTED_READ_POLICY = Policy([*POLICY.grants, Grant(ADMIN, ROLES, _READ_OPERATIONS)])
# Editors may retitle, publish and delete drafts. The view is read-only for everyone.
CONTENT_POLICY = Policy(
    [
        *(Grant(ADMIN, table, _ALL_OPERATIONS) for table in ("authors", "articles")),
        Grant(ADMIN, PUBLISHED_VIEW, _READ_OPERATIONS),
        *(
            Grant(READER, table, [SELECT])
            for table in ("authors", "articles", PUBLISHED_VIEW)
        ),
        Grant(
            EDITOR,
            "articles",
            [UPDATE, DELETE],
            ["title", "is_published"],
            where=DRAFT_PREDICATE,
        ),
    ]
)

RELATIONSHIPS = (
    Relationship("taxi_zones", "zone_daily_stats", DAYS_OF_ZONE, many=True),
    Relationship("zone_daily_stats", "taxi_zones", ZONE_OF_DAY, many=False),
    Relationship(USERS, ROLES, ROLE_OF_USER, many=False),
    Relationship("authors", "articles", ARTICLES_OF_AUTHOR, many=True),
    Relationship(
        "authors", PUBLISHED_VIEW, ARTICLES_OF_AUTHOR.named(PUBLISHED_VIEW), many=True
    ),
    Relationship("articles", "authors", AUTHOR_OF_ARTICLE, many=False),
    Relationship(PUBLISHED_VIEW, "authors", AUTHOR_OF_ARTICLE, many=False),
)


def load_serving_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Load the marts, export runs, users and roles, keyed by consumer-facing table name."""
    return {
        **build_marts(read_raw(spark, sf_dir)),
        EXPORT_RUNS: read_runs(spark, sf_dir),
        USERS: read_table(spark, sf_dir, "app_users"),
        ROLES: read_table(spark, sf_dir, "app_roles"),
    }


def load_content_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Load the authors and articles tables and the published articles view."""
    authors_df = read_table(spark, sf_dir, "authors")
    articles_df = read_table(spark, sf_dir, "articles")
    published_df = published_articles(articles_df, authors_df)
    return {
        "authors": authors_df,
        "articles": articles_df,
        PUBLISHED_VIEW: published_df,
    }
