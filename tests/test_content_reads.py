"""Tests for nested reads of authors, articles and the published view, with hand-computed results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from martwright.operators.access import AccessDenied
from martwright.operators.nested_reads import Read
from martwright.operators.ranking import ascending, descending
from martwright.plans.consumers.content import content_nested_query
from tests.building import utc, write_tables
from tests.comparing import rows

DAY = utc("2024-01-01T00:00")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that executes a read and collects its JSON documents.

    Koa has 12 published articles and one draft; Ines has three drafts.
    """
    articles = [
        (id_, f"t{id_}", 2 if id_ < 14 else 1, id_ < 13, DAY) for id_ in range(1, 17)
    ]
    authors = [(1, "Ines"), (2, "Koa"), (3, "Koa")]
    tables = write_tables(tmp_path, authors=authors, articles=articles)

    def execute_read(read=None):
        result_df = content_nested_query(spark, tables, read and {"own": read})
        return [row[1:] for row in rows(result_df.orderBy("read_name", "position"))]

    return execute_read


def test_default_reads_return_expected_documents(answer):
    koa = '{"name":"Koa","articles":[{"id":13,"is_published":false},{"id":12,"is_published":true}]}'
    older_drafts = '[{"id":15,"title":"t15"},{"id":14,"title":"t14"}]'
    assert answer() == [
        (1, f'{{"id":2,"title":"t2","author":{koa}}}'),
        (2, f'{{"id":1,"title":"t1","author":{koa}}}'),
        (1, '{"id":2,"name":"Koa","published":12,"articles":[]}'),
        (2, f'{{"id":1,"name":"Ines","published":0,"articles":{older_drafts}}}'),
    ]


def test_filters_and_orders_by_unselected_relationships(answer, at_any_scale):
    article_count = Read("articles", measures={"n": F.count("*")}, alias="written")
    read = Read(
        "articles",
        ["id"],
        where=col("writer.written.n") < 5,
        using=[Read("author", ["name"], nested=[article_count], alias="writer")],
        nested=[Read("author", ["name"], nested=[Read("published_articles", ["id"])])],
        order=[ascending("writer.name"), descending("id")],
        offset=1,
        limit=1,
    )
    assert answer(read) == [
        (1, '{"id":15,"author":{"name":"Ines","published_articles":[]}}')
    ]


@pytest.mark.parametrize(("limit", "count"), [(None, 11), (5_000, 11), (4, 4), (0, 0)])
def test_unordered_read_supports_pagination(answer, limit, count):
    read = Read("articles", offset=5, limit=limit, measures={"n": count_distinct("id")})
    assert answer(read) == [(None, f'{{"n":{count}}}')]


def test_rejects_unknown_tables_fields_and_relationships(answer):
    for read in [
        Read("comments", ["id"]),
        Read("authors", ["email"]),
        Read("articles", ["author.email"], using=[Read("author", ["name"])]),
        Read("authors", ["id"], order=[ascending("email")]),
        Read("authors", ["id"], nested=[Read("comments", ["id"])]),
        Read("authors", ["id"], nested=[Read("articles", ["body"])]),
        Read("authors", ["id"], having=[Read("articles", nested=[Read("comments")])]),
    ]:
        with pytest.raises(AccessDenied, match="not found"):
            answer(read)
