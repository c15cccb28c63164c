"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from functools import partial

import pytest

from martwright.operators.nested_reads import Read
from martwright.operators.ranking import descending
from martwright.plans.consumers.content import content_nested_query
from martwright.plans.content.articles import (
    latest_articles_per_author,
    published_articles_view,
)
from martwright.plans.integrity.keys import check_foreign_key
from martwright.plans.monitoring.runs import latest_runs
from martwright.plans.monitoring.statements import top_statements
from martwright.plans.taxi.marts import payment_daily_stats, zone_daily_stats
from martwright.plans.taxi.quality import mart_reconciliation
from tests.comparing import explained_writes, rows


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain_query(query, mode="simple"):
        query(spark, f"{data_dir}/sf0.001").explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def every_plan(plan, configure):
    """Like ``plan``, but also capture the plans of the query's intermediate writes."""
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    with explained_writes():
        yield plan


def test_zone_mart_scans_trips_once_and_aggregates_before_joining(plan):
    plan_text = plan(zone_daily_stats)
    (trips_subplan,) = re.findall(
        r"hashpartitioning\(zone_id#\d+L, day.*?FileScan", plan_text, re.S
    )
    assert plan_text.count("FileScan") == 2
    assert "partial_sum" in trips_subplan
    assert "Join" not in trips_subplan


def test_payment_mart_shuffles_once(plan):
    assert plan(payment_daily_stats).count("Exchange") == 1


def test_top_n_avoids_global_sort(plan):
    plan_text = plan(latest_runs)
    (aggregate_subplan,) = re.findall(r"partial_min\(CASE.*?FileScan", plan_text, re.S)
    assert "LeftSemi" in aggregate_subplan
    assert "TakeOrderedAndProject" in plan_text
    assert "rangepartitioning" not in plan_text


def test_nested_limit_is_pushed_below_shuffle(plan):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan(latest_articles_per_author)
    )


def test_patterns_are_matched_once_per_statement_and_not_per_call(plan):
    plan_text = plan(top_statements)
    assert plan_text.rindex("LIKE") < plan_text.index("Exchange")


def test_foreign_key_check_aggregates_before_joining(plan):
    aggregate_subplans = re.findall(
        r"partial_count.*?FileScan", plan(check_foreign_key), re.S
    )
    assert len(aggregate_subplans) == 2
    assert not any("Join" in subplan for subplan in aggregate_subplans)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (check_foreign_key, {"trip_records": 1}),
        (mart_reconciliation, {"trip_records": 1}),
    ],
)
def test_large_tables_have_no_redundant_scans(every_plan, query, scans):
    plan_text = every_plan(query)
    assert {
        table: len(re.findall(f"Location: .*{table}", plan_text)) for table in scans
    } == scans


@pytest.mark.parametrize("limit", [None, 1_000_000])
def test_pagination_does_not_shuffle_table_to_single_partition(every_plan, limit):
    read = Read(
        "articles", ["id", "title"], order=[descending("id")], offset=10, limit=limit
    )
    plan_text = every_plan(partial(content_nested_query, reads={"page": read}))
    assert "Limit" not in plan_text and "TakeOrdered" not in plan_text
    assert all(
        "_range" in child for child in re.findall(r"SinglePartition.*\n(.*)", plan_text)
    )


def test_published_articles_view_splits_skewed_author_partition(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    authors = spark.range(500).selectExpr("id", "string(id) AS name")
    articles = spark.range(40_000, numPartitions=8).selectExpr(
        *("id", "string(id) AS title", "true AS is_published", "now() AS created_at"),
        "if(id % 10 = 1, id % 499, 0) AS author_id",
    )
    authors.write.parquet(f"{tmp_path}/authors.parquet")
    articles.write.parquet(f"{tmp_path}/articles.parquet")
    result = published_articles_view(spark, str(tmp_path)).selectExpr(
        "spark_partition_id()", "title"
    )
    assert (
        max(Counter(partition_id for partition_id, _ in rows(result)).values()) < 20_000
    )
