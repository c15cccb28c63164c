"""Jobs that modify the articles table. Each uses a working copy and leaves the source unchanged."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from martwright.functions.temporal import timestamp_literal
from martwright.operators.changelog import apply_inserts, merge_changes
from martwright.operators.combine import union_labelled
from martwright.operators.mutations import update_rows
from martwright.operators.views import MaterializedView
from martwright.plans.content.articles import (
    ARTICLES,
    PUBLISHED_VIEW,
    published_articles,
)
from martwright.sources.catalog import Namespace
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.store import TableStore
from martwright.sources.tables import read_table, create_working_copy

logger = logging.getLogger(__name__)

DRAFT_CUTOFF = datetime(2023, 7, 1, tzinfo=UTC)
RELEASED_AT = datetime(2024, 4, 1, tzinfo=UTC)


def article_defaults() -> dict[str, Column]:
    """Return the column defaults for new articles: unpublished and created at the request time."""
    return {"is_published": lit(False), "created_at": col("requested_at")}


def read_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the requested changes as a change log for the articles table."""
    return read_table(spark, sf_dir, "article_changes").withColumnRenamed(
        "article_id", "id"
    )


def insert_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the requested articles with auto-increment ids and return the new rows.

    One invalid row causes its entire request to be rejected. Rejection reasons are written to the
    ``articles_change_outcomes`` table in the same store.
    """
    store = create_working_copy(spark, sf_dir, "articles", "authors")
    changes = read_changes(spark, sf_dir)
    return apply_inserts(store, ARTICLES, changes, article_defaults()).inserted


def update_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish old drafts with a new ``created_at`` and return the table with those rows flagged."""
    result = update_rows(
        create_working_copy(spark, sf_dir, "articles"),
        "articles",
        condition=~col("is_published")
        & (col("created_at") < timestamp_literal(DRAFT_CUTOFF)),
        assignments={
            "is_published": lit(True),
            "created_at": timestamp_literal(RELEASED_AT),
        },
    )
    logger.info("published %d old drafts", result.affected_rows)
    return result.rows


def merge_article_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the full change log into the articles and return the resulting table.

    Rejection reasons are written to the ``articles_change_outcomes`` table in the same store.
    """
    return _merge_change_log(
        create_working_copy(spark, sf_dir, "articles", "authors"), sf_dir
    )


def published_view_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the changes, then count materialized view rows per author before and after refresh."""
    store = create_working_copy(spark, sf_dir, "articles", "authors")
    view = MaterializedView(
        PUBLISHED_VIEW,
        lambda tables: published_articles(tables["articles"], tables["authors"]),
        TableStore(create_scratch_folder(spark, "views")),
        Namespace.of_application(spark),
    )
    view.refresh(store.current())
    _merge_change_log(store, sf_dir)
    stale_df = view.read()
    view.refresh(store.current())
    snapshots = {"stale_articles": stale_df, "fresh_articles": view.read()}
    return (
        union_labelled(snapshots, "read")
        .groupBy("author_id")
        .agg(*(count_if(col("read") == name).alias(name) for name in snapshots))
    )


def _merge_change_log(store: TableStore, sf_dir: str) -> DataFrame:
    changes = read_changes(store.spark, sf_dir)
    return merge_changes(store, ARTICLES, changes, article_defaults()).table
