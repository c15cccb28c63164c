"""Relationship queries over authors, articles and the published articles view."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.constraints import ForeignKey, TableSpec
from martwright.operators.ranking import ascending, descending, number_rows
from martwright.operators.relations import (
    Link,
    filter_related,
    nest_many,
    nest_one,
    nest_pages,
)
from martwright.operators.skew import join_lookup
from martwright.operators.views import create_view
from martwright.sources.tables import read_table, table_path

AUTHORS = TableSpec(
    "authors", {"id": "bigint", "name": "string"}, key=["id"], not_null=["name"]
)
ARTICLES = TableSpec(
    "articles",
    {
        "id": "bigint",
        "title": "string",
        "author_id": "bigint",
        "is_published": "boolean",
        "created_at": "timestamp",
    },
    key=["id"],
    not_null=["title", "author_id", "is_published", "created_at"],
    foreign_keys=[ForeignKey("author_id", "authors", "id")],
)
AUTHOR_OF_ARTICLE = Link("author", {"author_id": "id"})
AUTHOR_BY_NAME = Link("author", {"author_name": "name"})
ARTICLES_OF_AUTHOR = Link("articles", {"id": "author_id"})

PUBLISHED_VIEW = "published_articles"
# SQL definition of the view. The join is simple enough for AQE to handle skew on author_id.
_PUBLISHED_SELECT = """
    SELECT article.id, title, created_at, author_id, author.name AS author_name
    FROM {articles} AS article JOIN {authors} AS author ON author_id = author.id
    WHERE is_published"""
ARTICLES_PER_PAGE = 100


def article_recency_order() -> list[Column]:
    """Return the newest-first sort order for articles, breaking ties by descending id."""
    return [descending("created_at"), descending("id")]


def published_articles(articles: DataFrame, authors: DataFrame) -> DataFrame:
    """Return the view's rows: published articles that have an author, with ``author_name``."""
    names = authors.select(
        col("id").alias("author_id"), col("name").alias("author_name")
    )
    joined = join_lookup(
        articles.filter(col("is_published")), names, ["author_id"], "inner"
    )
    return joined.select("id", "title", "created_at", "author_id", "author_name")


def authors_with_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each author with a nested array of all their articles, sorted by article id."""
    authors, articles = _tables(spark, sf_dir)
    fields = ["id", "title", "is_published"]
    return nest_many(
        authors, articles, ARTICLES_OF_AUTHOR, fields, order=[ascending("id")]
    )


def authors_with_article_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each author's articles, newest first, in pages of 100 to bound the row size."""
    authors, articles = _tables(spark, sf_dir)
    fields = ["id", "title", "is_published"]
    return nest_pages(
        authors,
        articles,
        ARTICLES_OF_AUTHOR,
        fields,
        article_recency_order(),
        ARTICLES_PER_PAGE,
    )


def latest_articles_per_author(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each author with their three latest articles, including drafts."""
    authors, articles = _tables(spark, sf_dir)
    link = ARTICLES_OF_AUTHOR.named("latest_articles")
    fields = ["id", "title", "created_at"]
    return nest_many(
        authors, articles, link, fields, order=article_recency_order(), limit=3
    )


def authors_having_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the authors who have at least one published article."""
    authors, articles = _tables(spark, sf_dir)
    return filter_related(
        authors, articles.filter(col("is_published")), ARTICLES_OF_AUTHOR
    )


def published_articles_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all published articles, numbered newest first, each with a nested author."""
    authors, articles = _tables(spark, sf_dir)
    published = articles.filter(col("is_published")).drop("is_published")
    feed = number_rows(published, article_recency_order())
    return nest_one(feed, authors, AUTHOR_OF_ARTICLE, ["id", "name"]).drop("author_id")


def published_articles_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the read-only ``published_articles`` view over the source files and query it."""
    tables = {
        name: f"parquet.`{table_path(sf_dir, name)}`"
        for name in ("articles", "authors")
    }
    return create_view(spark, PUBLISHED_VIEW, _PUBLISHED_SELECT.format(**tables))


def published_view_author_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the view to authors by name. Duplicate names show in ``matches`` without fan-out."""
    authors, articles = _tables(spark, sf_dir)
    view = published_articles(articles, authors).select("id", "title", "author_name")
    return nest_one(view, authors, AUTHOR_BY_NAME, ["id", "name"], matches="matches")


def authors_with_published_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each author with a nested array of their published articles, newest first."""
    authors, articles = _tables(spark, sf_dir)
    view = published_articles(articles, authors)
    link = ARTICLES_OF_AUTHOR.named(PUBLISHED_VIEW)
    return nest_many(
        authors, view, link, ["id", "title"], order=article_recency_order()
    )


def _tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "authors"), read_table(spark, sf_dir, "articles")
