"""Live query definitions, each built from a stream with the columns of its input table.

Functions that take ``(spark, sf_dir)`` replay a full table through a live query in several
micro-batches and return the final result.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from martwright.export.ledger import get_latest_run_states
from martwright.functions.temporal import DayRange
from martwright.operators.access import Caller
from martwright.operators.changelog import (
    DELETE,
    UPDATE,
    apply_edits,
    to_edits,
    aggregate_edits,
)
from martwright.operators.combine import scalar_subquery
from martwright.operators.ranking import POSITION, TOP_LIST_ROWS, get_top_rows
from martwright.plans.consumers.policy import OPS, POLICY
from martwright.plans.content.articles import ARTICLES, article_recency_order
from martwright.plans.monitoring.connections import (
    MONITORED_DATABASE,
    get_latest_poll,
    fill_missing_labels,
)
from martwright.plans.monitoring.runs import EXPORT_RUNS, run_recency_order
from martwright.plans.monitoring.statements import (
    PANEL_ROW_LIMIT,
    for_display,
    is_workload,
    call_count_order,
    compute_statement_totals,
)
from martwright.plans.taxi.marts import (
    build_payment_daily_stats,
    compute_zone_day_totals,
    build_zone_stats_from_totals,
)
from martwright.plans.taxi.source import PINNED_DAYS, TRIP_CONTRACT, read_zones
from martwright.sources.scratch import materialize, create_scratch_folder
from martwright.sources.store import TableStore
from martwright.sources.tables import read_table
from martwright.streaming.replay import replay_table, replay_live_query
from martwright.streaming.subscription import (
    RecomputeFallback,
    LiveQuery,
    Subscription,
    make_top_n_reducer,
)

SUBSCRIBED_DAY = date(2024, 1, 31)


def watch_latest_articles(inserts: DataFrame, limit: int = 5) -> LiveQuery:
    """Track the latest articles in a stream of inserts. The top-N list is the only state."""
    return LiveQuery(
        "latest_articles",
        inserts.select("id", "title", "is_published", "created_at"),
        "append",
        make_top_n_reducer("id", article_recency_order(), limit),
        lambda top_articles: top_articles.drop("created_at"),
    )


def watch_published_articles(
    changes: DataFrame,
    articles: DataFrame,
    authors: DataFrame,
    limit: int = 5,
    buffer_size: int = TOP_LIST_ROWS,
) -> LiveQuery:
    """Track the latest published articles as a stream of updates and deletes changes the table.

    The stored top-N list has ``buffer_size`` extra rows to replace those that drop out. A
    micro-batch looks up only the articles it changes and does not shuffle any table. The full table
    is re-ranked only when the buffer is exhausted. Spark's state store holds the aggregated edits
    for each article.
    """
    edits = to_edits(changes.withColumnRenamed("article_id", "id"), ARTICLES)
    edits = edits.filter(col("op").isin(UPDATE, DELETE) & col("id").isNotNull())
    sets_author = (col("op") == UPDATE) & col("author_id").isNotNull()
    # An inner join lets Spark broadcast a small micro-batch; an outer join would shuffle authors.
    author_edits = edits.filter(sets_author).join(
        authors.selectExpr("id AS author_id"), "author_id"
    )
    valid_edits = edits.filter(~sets_author).unionByName(author_edits)
    output_cols = ["id", "title", "created_at"]

    def get_published(df: DataFrame, merged_edits: DataFrame) -> DataFrame:
        return (
            apply_edits(df, ARTICLES, merged_edits)
            .filter("is_published")
            .select(output_cols)
        )

    def get_top_articles(df: DataFrame) -> DataFrame:
        return get_top_rows(df, article_recency_order(), limit + buffer_size)

    def merge_batch(
        previous: DataFrame | None, merged_edits: DataFrame
    ) -> DataFrame | None:
        if previous is None:
            return None
        # Exclude articles below the last stored row: unchanged, unstored ones might outrank them.
        sort_key = struct("created_at", "id")
        changed = get_published(
            articles.join(merged_edits, "id", "left_semi"), merged_edits
        )
        candidates = changed.filter(
            sort_key >= scalar_subquery(previous, F.min(sort_key))
        )
        unchanged = previous.join(merged_edits, "id", "left_anti").select(output_cols)
        next_result = materialize(get_top_articles(unchanged.unionByName(candidates)))
        return next_result if next_result.count() >= limit else None

    def compact(batches: DataFrame) -> DataFrame:
        return aggregate_edits(batches, ARTICLES)

    return LiveQuery(
        "published_articles",
        aggregate_edits(valid_edits, ARTICLES),
        "update",
        merge_batch,
        lambda top_articles: top_articles.filter(col(POSITION) <= limit),
        RecomputeFallback(
            lambda batches: get_top_articles(get_published(articles, compact(batches))),
            compact,
        ),
    )


def watch_run_status(
    events: DataFrame,
    limit: int = 5,
    visible: Callable[[DataFrame], DataFrame] = lambda runs: runs,
) -> LiveQuery:
    """Track the latest export runs and their current status from a stream of ledger events.

    ``visible`` filters the runs before the limit. A visible run must stay visible when it finishes.
    """
    return LiveQuery(
        "run_status",
        visible(get_latest_run_states(events)).select(
            "run_id", "started_at", "status", "rows_loaded"
        ),
        "update",
        make_top_n_reducer("run_id", run_recency_order(), limit),
        lambda top_runs: top_runs.select(POSITION, "run_id", "status", "rows_loaded"),
    )


def watch_top_statements(
    statement_log: DataFrame, limit: int = PANEL_ROW_LIMIT
) -> LiveQuery:
    """Track the most-called statements since the stream began. Only workload queries use state."""
    totals = compute_statement_totals(
        statement_log.filter(is_workload(col("query_text")))
    )
    top_n_reducer = make_top_n_reducer("query_text", call_count_order(), limit)
    return LiveQuery("top_statements", totals, "update", top_n_reducer, for_display)


def watch_connections(
    sessions: DataFrame, database: str = MONITORED_DATABASE
) -> LiveQuery:
    """Track connection counts at the latest poll in a stream. Only that poll's counts are stored.

    The stored counts include sessions on other databases, so a poll with no sessions on the
    monitored database still replaces the previous poll.
    """
    group_cols = ["application", "state", "sampled_at", "is_served"]
    labelled = fill_missing_labels(sessions).withColumn(
        "is_served", col("datname") == database
    )

    def merge_batch(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        combined = batch if previous is None else previous.unionByName(batch)
        return (
            get_latest_poll(combined)
            .groupBy(*group_cols)
            .agg(F.sum("connections").alias("connections"))
        )

    return LiveQuery(
        "connections",
        labelled.select(*group_cols, lit(1).alias("connections")),
        "append",
        merge_batch,
        lambda counts: counts.filter(col("is_served")).drop("is_served"),
    )


def watch_payment_mart(trips: DataFrame, date_range: DayRange) -> LiveQuery:
    """Maintain the payment mart from a trip stream. The date range, not a watermark, bounds state."""
    return LiveQuery(
        "payment_daily_stats", build_payment_daily_stats(trips, date_range), "complete"
    )


def watch_zone_mart(
    trips: DataFrame, zones: DataFrame, date_range: DayRange
) -> LiveQuery:
    """Maintain the full zone mart from a trip stream. State holds unrounded totals per zone-day."""
    return LiveQuery(
        "zone_daily_stats",
        compute_zone_day_totals(trips, date_range),
        "complete",
        lambda previous, totals: build_zone_stats_from_totals(totals, zones),
    )


def watch_publications(
    store: TableStore, query: Callable[[Mapping[str, DataFrame]], DataFrame]
) -> LiveQuery:
    """Re-run a query over a store's tables whenever a publish commits.

    The stream reads commit records rather than data files, so staged or partially written data is
    never visible. A lagging subscriber skips to the latest commit.
    """

    def rerun_query(previous: DataFrame | None, commits: DataFrame) -> DataFrame:
        return query(store.current())

    return LiveQuery(
        "answer", store.commits.read_stream("number bigint"), "append", rerun_query
    )


def live_latest_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the five latest articles as inserts arrive."""
    return replay_live_query(spark, sf_dir, "articles", watch_latest_articles)


def live_published_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the five latest published articles as rows are edited, unpublished or deleted."""
    articles = read_table(spark, sf_dir, "articles")
    authors = read_table(spark, sf_dir, "authors")
    return replay_live_query(
        spark,
        sf_dir,
        "article_changes",
        lambda changes: watch_published_articles(changes, articles, authors),
    )


def live_run_status(
    spark: SparkSession, sf_dir: str, caller: Caller = Caller(OPS)
) -> DataFrame:
    """Track the five latest export runs visible to the caller, from ``running`` to final status."""

    def apply_policy(runs: DataFrame) -> DataFrame:
        return POLICY.slice({EXPORT_RUNS: runs}, EXPORT_RUNS, caller)

    return replay_live_query(
        spark, sf_dir, "run_events", partial(watch_run_status, visible=apply_policy)
    )


def live_top_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the panel of most-called statements up to date as the statement log grows."""
    return replay_live_query(spark, sf_dir, "statement_log", watch_top_statements)


def live_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the connections panel up to date. Each newer poll replaces the previous one."""
    return replay_live_query(spark, sf_dir, "db_sessions", watch_connections)


def live_payment_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep a stored payment mart up to date as trip files land, including all late-arriving rows."""
    return replay_live_query(
        spark,
        sf_dir,
        "trip_records",
        lambda records: watch_payment_mart(TRIP_CONTRACT.renamed(records), PINNED_DAYS),
        columns=["tpep_pickup_datetime", "payment_type", "total_amount"],
    )


def live_zone_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the zone mart after each micro-batch of trips, while a subscriber tracks one day."""

    def filter_subscribed_day(marts: Mapping[str, DataFrame]) -> DataFrame:
        return marts["zone_daily_stats"].filter(
            col("day") == SUBSCRIBED_DAY.isoformat()
        )

    measures = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    columns = ["tpep_pickup_datetime", "pulocationid", *measures]
    with create_scratch_folder(spark, "replay") as workspace:
        records = replay_table(spark, sf_dir, "trip_records", workspace, columns)
        trips = TRIP_CONTRACT.renamed(records)
        mart_query = watch_zone_mart(trips, read_zones(spark, sf_dir), PINNED_DAYS)
        publisher = Subscription(
            mart_query,
            workspace / "publisher",
            # A replay publishes back to back, so wait for the subscriber to process each commit.
            on_result=lambda result: subscriber_stream.processAllAvailable(),
        )
        day_query = watch_publications(publisher.store, filter_subscribed_day)
        subscriber = Subscription(
            day_query, create_scratch_folder(spark, "subscription")
        )
        subscriber_stream = subscriber.start(interval="50 milliseconds")
        try:
            publisher.catch_up()
        finally:
            subscriber_stream.stop()
    return subscriber.current()
