"""Tests for nesting related rows as structs, arrays, pages and aggregates."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.operators.ranking import ascending, descending
from martwright.operators.relations import (
    DEFAULT_PAGE_ROWS,
    Link,
    filter_related,
    nest_aggregate,
    nest_many,
    nest_one,
    nest_pages,
)
from tests.comparing import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("at_any_scale")

CHILDREN_LINK = Link("children", {"id": "parent"})


@pytest.fixture
def parents(frame):
    return frame("id int", [(1,), (2,), (2,), (3,), (None,)])


@pytest.fixture
def children(frame):
    first_parent_children = [(id_, 1) for id_ in (13, 11, 15, 12, 14)]
    return frame(
        "id int, parent int", [*first_parent_children, (None, 2), (40, 4), (50, None)]
    )


def test_nested_struct_is_null_unless_exactly_one_row_matches(parents, children):
    nested = nest_one(parents, children, CHILDREN_LINK, ["id"], matches="matches")
    expected = [
        (1, 5, None),
        (2, 1, (None,)),
        (2, 1, (None,)),
        (3, 0, None),
        (None, 0, None),
    ]
    assert_same_rows(nested, expected)


def test_nested_arrays_are_ordered_and_never_null(parents, children):
    nested = nest_many(parents, children, CHILDREN_LINK, ["id"], [descending("id")])
    child_ids = [(15,), (14,), (13,), (12,), (11,)]
    assert_same_rows(
        nested, [(1, child_ids), (2, [(None,)]), (2, [(None,)]), (3, []), (None, [])]
    )


@pytest.mark.parametrize(
    ("limit", "offset", "ids"),
    [(2, 0, [11, 12]), (2, 2, [13, 14]), (None, 3, [14, 15]), (0, 0, [])],
)
def test_limit_and_offset_apply_to_each_array(parents, children, limit, offset, ids):
    nested = nest_many(
        parents, children, CHILDREN_LINK, ["id"], [ascending("id")], limit, offset
    )
    assert rows(nested.filter("id = 1").select("children.id")) == [(ids,)]


def test_array_exceeding_page_size_is_complete_and_ordered(spark, parents):
    length = 2 * DEFAULT_PAGE_ROWS + 7
    related = spark.range(length).withColumn("parent", lit(1))
    nested = nest_many(parents, related, CHILDREN_LINK, ["id"], [descending("id")])
    assert rows(nested.filter("id = 1").select("children.id")) == [
        (list(reversed(range(length))),)
    ]


def test_pages_contain_each_row_exactly_once(parents, children):
    paged = nest_pages(
        parents.filter("id <> 2"), children, CHILDREN_LINK, ["id"], [ascending("id")], 2
    )
    expected = [(1, 1, [11, 12]), (1, 2, [13, 14]), (1, 3, [15]), (3, 1, [])]
    assert_same_rows(
        paged.select("id", "page", col("children.id").alias("ids")), expected
    )


def test_empty_group_has_zero_count_and_null_sum(parents, children):
    measures = {"count": count("*"), "sum": F.sum("id")}
    filtered_parents = parents.filter("id <> 2")
    totals = nest_aggregate(filtered_parents, children, CHILDREN_LINK, measures)
    assert_same_rows(totals, [(1, (5, 65)), (3, (0, None))])
    top_two_totals = nest_aggregate(
        filtered_parents, children, CHILDREN_LINK, measures, [descending("id")], limit=2
    )
    assert_same_rows(top_two_totals, [(1, (2, 29)), (3, (0, None))])


def test_filter_related_does_not_fan_out_rows(parents, children):
    assert_same_rows(
        filter_related(parents, children, CHILDREN_LINK), [(1,), (2,), (2,)]
    )


def test_self_join_on_composite_key_nests_map_columns(frame):
    schema = "a int, b int, counts map<string,int>"
    pairs = frame(schema, [(1, 2, [("x", 1)]), (2, 1, [("y", 2)]), (1, None, [])])
    nested = nest_many(pairs, pairs, Link("reverse", {"a": "b", "b": "a"}), ["counts"])
    expected = [(1, 2, [([("y", 2)],)]), (2, 1, [([("x", 1)],)]), (1, None, [])]
    assert_same_rows(nested.drop("counts"), expected)
