"""Test live queries one micro-batch at a time, restarting from the checkpoint before each."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from martwright.export.ledger import RunLedger
from martwright.operators.access import AccessDenied, Caller
from martwright.plans.consumers.policy import POLICY
from martwright.plans.taxi.source import PINNED_DAYS, TRIP_CONTRACT, ZONE_CONTRACT
from martwright.session import STATE_SETTINGS
from martwright.sources.folders import Folder
from martwright.sources.store import TableStore
from martwright.sources.tables import SCHEMAS, read_table, table_path
from martwright.streaming import audiences, live
from martwright.streaming.replay import replay_table
from martwright.streaming.subscription import LiveQuery, Subscription
from tests.building import make_trip, utc, write_tables, make_zones
from tests.comparing import assert_same_rows, explained_writes, rows


def at(minute):
    return utc(f"2024-03-01T12:{minute:02d}")


@pytest.fixture
def follow(spark, frame, folder):
    """Subscribe to a table's stream; the returned function appends rows and returns the result."""

    def subscribe(table, build_query):
        input_path = (folder / "inbox").path

        def process_batch(*records):
            frame(SCHEMAS[table], records).write.mode("append").parquet(input_path)
            stream = spark.readStream.schema(SCHEMAS[table]).parquet(input_path)
            return sorted(rows(Subscription(build_query(stream), folder).catch_up()))

        return process_batch

    return subscribe


def test_latest_articles_ranks_late_arriving_rows(follow):
    process_batch = follow(
        "articles", lambda stream: live.watch_latest_articles(stream, limit=2)
    )
    assert process_batch((1, "a", 1, True, at(9))) == [(1, 1, "a", True)]
    late_articles = [(2, "b", 1, False, at(1)), (3, "c", 1, False, at(1))]
    assert process_batch(*late_articles) == [(1, 1, "a", True), (2, 3, "c", False)]


def test_run_status_handles_out_of_order_events(follow):
    process_batch = follow(
        "run_events", lambda stream: live.watch_run_status(stream, limit=2)
    )
    start = ("a", at(1), "running", None, None)
    early_finish = ("b", at(9), "success", "{}", None)
    assert process_batch(start, early_finish) == [(1, "a", "running", None)]
    assert process_batch(
        ("b", at(2), "running", None, None), ("a", at(3), "success", "{}", None)
    ) == [
        (1, "b", "success", "{}"),
        (2, "a", "success", "{}"),
    ]
    older_run = ("c", at(0), "running", None, None)
    tied_failure = ("b", at(9), "failed", None, "x")
    assert process_batch(start, older_run, tied_failure) == [
        (1, "b", "failed", None),
        (2, "a", "success", "{}"),
    ]


def test_ledger_subscription_pushes_run_status_updates(folder):
    ledger = RunLedger(folder / "ledger")
    query = live.watch_run_status(ledger.event_stream())
    updates = []
    subscription = Subscription(
        query, folder, lambda result: updates.append(rows(result))
    )
    ledger.start("r")
    subscription.catch_up()
    ledger.succeed("r", {"m": 3})
    subscription.catch_up()
    assert updates == [[(1, "r", "running", None)], [(1, "r", "success", '{"m": 3}')]]


def make_change(change_id, article_id, op="update", **values):
    return {"change_id": change_id, "article_id": article_id, "op": op, **values}


@pytest.mark.parametrize("reserve", [0, 9])
def test_older_articles_replace_deleted_or_unpublished_articles(follow, frame, reserve):
    articles = frame(
        SCHEMAS["articles"], [(id_, "old", 1, True, at(id_)) for id_ in (1, 2, 3)]
    )
    authors = frame(SCHEMAS["authors"], [(1, "Known")])
    process_batch = follow(
        "article_changes",
        lambda stream: live.watch_published_articles(
            stream, articles, authors, 1, reserve
        ),
    )
    renamed = make_change(5, 3, title="new")
    unpublished = make_change(6, 3, is_published=False)
    assert process_batch(renamed, unpublished) == [(1, 2, "old", at(2))]
    invalid_change = make_change(9, 3, is_published=True, author_id=404)
    assert process_batch(
        invalid_change, make_change(1, 2, "delete", author_id=404)
    ) == [(1, 1, "old", at(1))]
    late_change = make_change(4, 3, title="overtaken", created_at=at(30))
    assert process_batch(
        late_change, make_change(7, 3, is_published=True, author_id=1)
    ) == [(1, 3, "new", at(30))]


def test_ranking_is_recomputed_only_when_reserve_is_exhausted(
    follow, frame, monkeypatch
):
    monkeypatch.setattr("martwright.streaming.subscription.BATCHES_PER_COMPACTION", 2)
    articles = frame(
        SCHEMAS["articles"], [(id_, "old", 1, True, at(id_)) for id_ in range(10, 20)]
    )
    recompute_calls = []

    def build_query(stream):
        query = live.watch_published_articles(
            stream, articles, frame(SCHEMAS["authors"], []), 1, 2
        )

        def recompute_spy(batches):
            recompute_calls.append(batches)
            return query.fallback.recompute(batches)

        return replace(query, fallback=replace(query.fallback, recompute=recompute_spy))

    process_batch = follow("article_changes", build_query)
    assert process_batch(make_change(1, 16, title="edited")) == [(1, 19, "old", at(19))]
    backdated = make_change(2, 19, created_at=at(1))
    below_cutoff = make_change(3, 11, created_at=at(15))
    assert process_batch(backdated, below_cutoff, make_change(4, 18, "delete")) == [
        (1, 17, "old", at(17))
    ]
    assert len(recompute_calls) == 1
    assert process_batch(make_change(5, 17, is_published=False)) == [
        (1, 16, "edited", at(16))
    ]
    assert len(recompute_calls) == 2


def test_small_batch_does_not_shuffle_articles_or_authors(
    spark, frame, folder, data_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    tables = [
        read_table(spark, f"{data_dir}/sf0.1", name) for name in ("articles", "authors")
    ]
    schema = SCHEMAS["article_changes"]
    input_path = (folder / "inbox").path
    frame(schema, [make_change(1, 1, title="new", author_id=1)]).coalesce(
        1
    ).write.parquet(input_path)
    query = live.watch_published_articles(
        spark.readStream.schema(schema).parquet(input_path), *tables
    )
    subscription = Subscription(query, folder)
    streaming_query = subscription.start(None)
    streaming_query.awaitTermination()
    streaming_query.explain()
    stored_tables = subscription.store.current()
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    with explained_writes():
        assert (
            query.advance(stored_tables[query.name], stored_tables["batches"])
            is not None
        )
    plans = capsys.readouterr().out
    assert plans.count("BroadcastHashJoin") == 4
    assert plans.count("Exchange hashpartitioning") == 1


def test_analyst_cannot_subscribe_to_ledger(spark, tmp_path):
    with pytest.raises(AccessDenied, match="export_runs not found"):
        live.live_run_status(spark, write_tables(tmp_path), Caller("analyst"))


def subscription_requests(frame, table, *callers):
    base_request = {"op": "select", "target_table": table}
    requests = [
        {**base_request, "request_id": request_id, **caller}
        for request_id, caller in enumerate(callers)
    ]
    return frame(SCHEMAS["api_requests"], requests * 2)


def test_only_authorized_roles_receive_ledger_rows(follow, frame):
    callers = [{"role": "ops"}, {"role": "analyst"}, {}]
    requests = subscription_requests(frame, "export_runs", *callers)
    process_batch = follow(
        "run_events", partial(audiences.watch_runs_for, requests, POLICY)
    )
    denied = [(1, "no_table", None), (2, "anonymous", None)]
    assert process_batch(("a", at(9), "success", "{}", None)) == [
        (0, "allowed", []),
        *denied,
    ]
    start_events = [
        ("a", at(1), "running", None, None),
        ("b", at(2), "running", None, None),
    ]
    expected_runs = [("b", "running", None), ("a", "success", "{}")]
    assert process_batch(*start_events) == [(0, "allowed", expected_runs), *denied]


def test_user_subscriptions_apply_row_level_security_to_every_batch(follow, frame):
    callers = [{"role": "underage_user", "user_id_claim": id_} for id_ in (7, 8, None)]
    requests = subscription_requests(
        frame, "users", {"role": "admin", "user_id_claim": 7}, *callers
    )
    process_batch = follow(
        "app_users", partial(audiences.watch_users_for, requests, POLICY, limit=3)
    )

    def process_users(*users):
        result = process_batch(
            *({"id": id_, "is_public": is_public} for id_, is_public in users)
        )
        assert result.pop() == (3, "no_claim", None)
        return [ids for _, _, ids in result]

    assert process_users((9, False), (None, False), (8, None)) == [
        [9, None, 8],
        [],
        [8],
    ]
    assert process_users((7, False), (7, False), (None, True)) == [
        [7, 7, 9],
        [7, 7, None],
        [None, 8],
    ]
    assert process_users((1, False), (8, True), (5, True)) == [
        [1, 7, 7],
        [7, 7, 5],
        [5, 8, None],
    ]


def test_uses_rocksdb_state_store_without_session_config(spark, folder):
    unconfigured_session = spark.newSession()
    for name in STATE_SETTINGS:
        unconfigured_session.conf.unset(name)
    ledger = RunLedger(Folder(unconfigured_session, folder.path) / "ledger")
    ledger.start("r")
    streaming_query = Subscription(
        live.watch_run_status(ledger.event_stream()), folder
    ).start(None)
    streaming_query.awaitTermination()
    assert any(
        "rocksdb" in name
        for name in streaming_query.lastProgress.stateOperators[0].customMetrics
    )
    assert not STATE_SETTINGS.keys() & unconfigured_session.conf.getAll.keys()


def test_retains_call_counts_for_statements_outside_top_n(follow):
    process_batch = follow(
        "statement_log", lambda stream: live.watch_top_statements(stream, limit=1)
    )
    a, b, monitoring = ((at(0), text, 0.125, 1) for text in ("a", "b", "pg_stat"))
    first_batch = [a, a, a, b, b, *[monitoring] * 9]
    assert process_batch(*first_batch) == [
        (1, 3, Decimal("0.4"), Decimal("0.13"), 3, "a")
    ]
    assert process_batch(b, b) == [(1, 4, Decimal("0.5"), Decimal("0.13"), 4, "b")]


def test_connections_use_latest_poll_regardless_of_arrival_order(follow):
    process_batch = follow("db_sessions", live.watch_connections)
    assert process_batch((1, at(5), "postgres", "", None)) == [
        ("(unnamed)", "-", at(5), 1)
    ]
    same_poll_row = (2, at(5), "postgres", None, None)
    older_poll_row = (3, at(4), "postgres", "old", "idle")
    assert process_batch(same_poll_row, older_poll_row) == [
        ("(unnamed)", "-", at(5), 2)
    ]
    assert process_batch((4, at(6), None, None, None)) == []
    assert process_batch((5, at(5), "postgres", "late", "idle")) == []


def test_batch_retry_is_idempotent(follow, monkeypatch):
    process_batch = follow(
        "trip_records",
        lambda stream: live.watch_payment_mart(
            TRIP_CONTRACT.renamed(stream), PINNED_DAYS
        ),
    )
    original_commit = TableStore.commit

    def fail_after_commit(*args):
        original_commit(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TableStore, "commit", fail_after_commit)
        process_batch(make_trip(total_amount=0.004), make_trip("2071-01-01T00:00"))
    late_trip = make_trip(total_amount=0.001)
    assert process_batch(late_trip) == [
        ("credit_card", date(2024, 1, 10), 2, Decimal("0.01"))
    ]


def test_subscriber_sees_each_commit_and_ignores_uncommitted_writes(
    spark, follow, frame, folder
):
    lookup = ZONE_CONTRACT.renamed(frame(SCHEMAS["zone_lookup"], make_zones(1)))
    process_batch = follow(
        "trip_records",
        lambda stream: live.watch_zone_mart(
            TRIP_CONTRACT.renamed(stream), lookup, PINNED_DAYS
        ),
    )
    result_store = TableStore(folder / "results")
    query = live.watch_publications(
        result_store, lambda marts: marts["zone_daily_stats"].select("trips")
    )
    subscription = Subscription(query, folder / "subscriber")
    process_batch(make_trip())
    assert rows(subscription.catch_up()) == [(1,)]
    result_store.write({"zone_daily_stats": spark.range(5).toDF("trips")})
    assert rows(subscription.catch_up()) == [(1,)]
    process_batch(make_trip(), make_trip())
    subscription.catch_up()
    assert [rows(result) for result in subscription.history()] == [[(1,)], [(3,)]]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_three_batches(
    spark, frame, folder, tmp_path, files
):
    authors = frame(SCHEMAS["authors"], [(id_, "x") for id_ in range(12)]).coalesce(1)
    writer = authors.write.option("maxRecordsPerFile", 12 // files)
    writer.parquet(table_path(str(tmp_path), "authors"))
    stream = replay_table(spark, str(tmp_path), "authors", folder / "workspace")
    subscription = Subscription(
        LiveQuery("total", stream.groupBy().count(), "complete"), folder
    )
    assert_same_rows(subscription.catch_up(), [(12,)])
    assert [rows(result) for result in subscription.history()] == [
        [(4,)],
        [(8,)],
        [(12,)],
    ]
    assert (folder / "workspace").exists() == (files == 1)


def test_replay_reduces_state_partitions_for_small_table(
    spark, configure, folder, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "5000",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    replay_conf = replay_table(
        spark, write_tables(tmp_path), "authors", folder
    ).sparkSession.conf
    default_parallelism = spark.sparkContext.defaultParallelism
    assert replay_conf.get("spark.sql.shuffle.partitions") == str(default_parallelism)
    assert replay_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
