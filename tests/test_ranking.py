"""Tests for ordering, row numbering and skew joins against plain Python reference results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from martwright.operators.combine import union_all
from martwright.operators.ranking import (
    ascending,
    descending,
    number_rows,
    number_rows_within_groups,
    rank_groups,
    get_top_rows,
    with_previous_values,
)
from martwright.operators.skew import find_hot_keys, join_lookup
from tests.building import FORCE_SHUFFLE_SETTINGS
from tests.comparing import assert_same_rows, rows


@pytest.fixture
def skewed():
    """Return (group, id) rows where a hot key and null each account for a third of the rows."""
    ids = random.Random(5).sample(range(10_000), 300)
    return [
        (["hot", None, f"cold {index // 6}"][index % 3], id_)
        for index, id_ in enumerate(ids)
    ]


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_nulls_sort_last_ascending_and_first_descending(frame):
    df = frame("value int", [(2,), (None,), (1,)])
    assert rows(get_top_rows(df, [ascending("value")], 5)) == [
        (1, 1),
        (2, 2),
        (3, None),
    ]
    assert rows(get_top_rows(df, [descending("value")], 2)) == [(1, None), (2, 2)]


def test_all_rows_are_numbered_without_gaps(frame, skewed, at_any_scale):
    numbered = number_rows(frame("group string, id int", skewed), [descending("id")])
    sorted_rows = sorted(skewed, key=lambda row: -row[1])
    assert_same_rows(
        numbered, [(rank, *row) for rank, row in enumerate(sorted_rows, start=1)]
    )


def test_row_numbers_start_at_one_in_each_group(frame, skewed, at_any_scale):
    numbered = number_rows_within_groups(
        frame("group string, id int", skewed), ["group"], [ascending("id")]
    )
    sorted_rows = sorted(skewed, key=lambda row: (str(row[0]), row[1]))
    expected = [
        (*row, rank)
        for _, group_rows in groupby(sorted_rows, key=lambda row: row[0])
        for rank, row in enumerate(group_rows, start=1)
    ]
    assert_same_rows(numbered, expected)


def test_limit_above_pushdown_threshold_uses_skew_handling(spark, configure):
    configure(FORCE_SHUFFLE_SETTINGS)
    single_group = spark.range(3_000).withColumn("group", lit(1))
    ranked = rank_groups(single_group, ["group"], [descending("id")], limit=1_500)
    assert ranked.hot is not None
    assert_same_rows(
        union_all(ranked.parts), [(3_000 - n, 1, n) for n in range(1, 1_501)]
    )


def test_previous_values_forward_fill_across_all_null_ranges(frame, at_any_scale):
    input_rows = [(id_, id_ if id_ in (3, 4, 170) else None, id_) for id_ in range(200)]
    result = with_previous_values(
        frame("id int, rare int, dense int", input_rows),
        [ascending("id")],
        {"last_rare": "rare", "last_dense": "dense"},
    )
    previous_dense = [None, *range(199)]
    expected = [
        (
            *row,
            max((n for n in (3, 4, 170) if n < row[0]), default=None),
            previous_dense[row[0]],
        )
        for row in input_rows
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(frame, configure, skewed, how):
    configure(FORCE_SHUFFLE_SETTINGS)
    facts = frame("group string, id int", skewed + skewed[:1] * 50)
    lookup = frame(
        "group string, label int", [("hot", 1), ("hot", 2), ("cold 1", 3), (None, 4)]
    )
    assert find_hot_keys(facts, ["group"]).table.count() == 2
    expected = facts.join(lookup, "group", how)
    assert_same_rows(join_lookup(facts, lookup, ["group"], how), rows(expected))


def test_split_count_scales_with_hot_key_size(spark, configure):
    configure(FORCE_SHUFFLE_SETTINGS)
    facts = spark.range(9_000).selectExpr("if(id < 6000, id % 1500, 0) AS key")
    hot_keys = find_hot_keys(facts, ["key"])
    splits = dict(rows(hot_keys.with_splits(facts.distinct())))
    assert len(splits) == 1_500
    assert splits.pop(0) > 100 * max(splits.values())
    assert min(splits.values()) > 1
    assert (
        join_lookup(facts, spark.range(1_500).toDF("key"), ["key"], "inner").count()
        == 9_000
    )


def test_hot_key_matches_lookup_key_of_different_type(spark, configure):
    configure(FORCE_SHUFFLE_SETTINGS)
    int_keys = spark.range(80, numPartitions=8).selectExpr("int(id div 100) AS id")
    assert join_lookup(int_keys, spark.range(10), ["id"], "inner").count() == 80


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, configure):
    configure({**FORCE_SHUFFLE_SETTINGS, "spark.martwright.hotKeyRows": "100"})
    duplicates = spark.range(6_400, numPartitions=64).selectExpr("id div 10000 AS id")
    assert max_partition_rows(duplicates.join(spark.range(10), "id")) == 6_400
    assert max_partition_rows(join_lookup(duplicates, spark.range(10), ["id"])) < 2_000


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="not a lookup"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")
