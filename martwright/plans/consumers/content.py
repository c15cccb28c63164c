"""Consumer reads, updates and deletes on the authors and articles tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martwright.concurrency import map_concurrently
from martwright.operators.access import Caller
from martwright.operators.combine import union_labelled
from martwright.operators.granted_edits import apply_authorized_edits
from martwright.operators.nested_reads import Read, Reader
from martwright.operators.ranking import ascending, descending
from martwright.plans.consumers.policy import (
    ADMIN,
    CONTENT_POLICY,
    EDITOR,
    READER,
    RELATIONSHIPS,
    load_content_tables,
)
from martwright.plans.content.articles import (
    ARTICLES,
    PUBLISHED_VIEW,
    article_recency_order,
)
from martwright.plans.content.edits import read_changes
from martwright.sources.tables import create_working_copy


def build_editorial_reads() -> dict[str, Read]:
    """Build reads for each author's older drafts and the published archive after its first page."""
    is_draft = ~col("is_published")
    newest_first = article_recency_order()
    latest_articles = Read(
        "articles", ["id", "is_published"], order=newest_first, limit=2
    )
    return {
        "drafts": Read(
            "authors",
            ["id", "name", "totals.published"],
            having=[Read("articles", where=is_draft)],
            using=[
                Read(PUBLISHED_VIEW, measures={"published": count("*")}, alias="totals")
            ],
            nested=[
                Read(
                    "articles",
                    ["id", "title"],
                    is_draft,
                    order=newest_first,
                    offset=1,
                    limit=3,
                )
            ],
            order=[descending("totals.published"), ascending("id")],
        ),
        "archive": Read(
            PUBLISHED_VIEW,
            ["id", "title"],
            nested=[Read("author", ["name"], nested=[latest_articles])],
            order=[ascending("author_name"), *newest_first],
            offset=10,
        ),
    }


def content_nested_query(
    spark: SparkSession,
    sf_dir: str,
    reads: Mapping[str, Read] | None = None,
    caller: Caller = Caller(ADMIN),
) -> DataFrame:
    """Execute named reads against authors, articles and the published view.

    Each result row has a JSON ``document`` and, for ordered reads, a ``position``. Raises
    ``AccessDenied`` if a read references an unknown or unauthorized table, field or link.
    """
    reader = Reader(
        load_content_tables(spark, sf_dir), RELATIONSHIPS, CONTENT_POLICY, caller
    )
    reads = reads or build_editorial_reads()
    results = map_concurrently(spark, reader.documents, reads.values())
    return union_labelled(dict(zip(reads, results, strict=True)), "read_name")


def role_update_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attempt all requested updates and deletes as three roles, each on its own table copy."""
    roles = (ADMIN, EDITOR, READER)
    changes = read_changes(spark, sf_dir)

    def apply_edits_as_role(role: str) -> DataFrame:
        store = create_working_copy(spark, sf_dir, "articles", "authors")
        return apply_authorized_edits(
            Caller(role), CONTENT_POLICY, store, ARTICLES, changes
        )

    reports = map_concurrently(spark, apply_edits_as_role, roles)
    return union_labelled(dict(zip(roles, reports, strict=True)), "role")
