"""Tests for inserts, updates, deletes and merges against a sequential replay in plain Python."""

import pytest
from pyspark.sql.functions import col, current_timestamp, lit

from martwright.operators.changelog import apply_inserts, merge_changes
from martwright.operators.constraints import ConstraintViolation
from martwright.operators.mutations import (
    delete_rows,
    insert_rows,
    update_rows,
    upsert_rows,
)
from martwright.plans.content.articles import ARTICLES, AUTHORS
from martwright.plans.content.edits import article_defaults
from martwright.sources.store import TableStore
from martwright.sources.tables import read_table, create_working_copy
from tests.building import make_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, rows

TABLES = make_edge_case_tables(seed=21)
REQUEST_REJECTED_REASON = "another row of the request is invalid"


def apply_changes_sequentially(changes):
    """Apply changes in order and return the articles and the rejection reasons by change ID."""
    articles = {row[0]: row for row in TABLES["articles"]}
    original_ids = set(articles)
    author_ids = {row[0] for row in TABLES["authors"]}
    changes = sorted(set(changes), key=lambda change: change[0])

    def get_validation_error(change):
        op, _, title, author_id = change[3:7]
        checks = {
            "unknown op": op not in ("insert", "update", "delete"),
            "missing title": op == "insert" and title is None,
            "missing author_id": op == "insert" and author_id is None,
            "unknown author_id": op != "delete"
            and author_id not in {*author_ids, None},
        }
        return next((reason for reason, failed in checks.items() if failed), None)

    rejected_request_ids = {
        change[1]
        for change in changes
        if change[3] == "insert" and get_validation_error(change)
    }
    next_id, reasons = max(original_ids) + 1, {}
    for change in changes:
        change_id, request_id, requested_at, op, article_id, *values = change
        if get_validation_error(change):
            reasons[change_id] = get_validation_error(change)
        elif op == "insert" and request_id in rejected_request_ids:
            reasons[change_id] = REQUEST_REJECTED_REASON
        elif op == "insert":
            articles[next_id] = (
                next_id,
                *values[:2],
                bool(values[2]),
                values[3] or requested_at,
            )
            next_id += 1
        elif article_id not in original_ids:
            reasons[change_id] = "unknown row"
        elif article_id not in articles:
            reasons[change_id] = "row already deleted"
        elif op == "delete":
            del articles[article_id]
        else:
            pairs = zip(articles[article_id][1:], values, strict=True)
            articles[article_id] = (
                article_id,
                *(old if new is None else new for old, new in pairs),
            )
    return list(articles.values()), reasons


@pytest.fixture
def source(spark, tmp_path):
    return write_tables(tmp_path, **TABLES)


@pytest.fixture
def store(spark, source):
    return create_working_copy(spark, source, "articles", "authors")


@pytest.fixture
def changes(spark, source):
    return read_table(spark, source, "article_changes").withColumnRenamed(
        "article_id", "id"
    )


def test_merge_matches_replay_and_reports_rejection_reasons(
    store, changes, at_any_scale
):
    articles, reasons = apply_changes_sequentially(TABLES["article_changes"])
    assert len(set(reasons.values())) == 7
    result = merge_changes(store, ARTICLES, changes, article_defaults())
    assert_same_rows(store.current()["articles"], articles)
    assert_same_rows(result.rejected.select("change_id", "reason"), reasons.items())


def test_merge_retry_after_failed_commit_is_idempotent(store, changes, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "commit", lambda *args: 1 / 0)
        merge_changes(store, ARTICLES, changes, article_defaults())
    assert_same_rows(store.current()["articles"], TABLES["articles"])
    for _ in range(2):
        result = merge_changes(
            TableStore(store.folder), ARTICLES, changes, article_defaults()
        )
    assert result.inserted.isEmpty()
    assert_same_rows(
        result.table, apply_changes_sequentially(TABLES["article_changes"])[0]
    )


def test_late_arriving_edits_do_not_overwrite_newer_ones(store, changes):
    edits = changes.filter("op <> 'insert'")
    for changelog in (edits.filter("change_id % 2 = 0"), edits):
        merge_changes(TableStore(store.folder), ARTICLES, changelog, article_defaults())
    articles, _ = apply_changes_sequentially(
        row for row in TABLES["article_changes"] if row[3] != "insert"
    )
    assert_same_rows(store.current()["articles"], articles)


def test_inserts_are_append_only_and_idempotent(store, changes):
    articles, reasons = apply_changes_sequentially(
        row for row in TABLES["article_changes"] if row[3] == "insert"
    )
    old_files = set(store.current()["articles"].inputFiles())
    result = apply_inserts(store, ARTICLES, changes, article_defaults())
    assert_same_rows(result.rejected.select("change_id", "reason"), reasons.items())
    rerun_result = apply_inserts(store, ARTICLES, changes, article_defaults())
    assert len(articles) > len(TABLES["articles"])
    assert_same_rows(rerun_result.table, articles)
    assert old_files < set(rerun_result.table.inputFiles())


def test_ids_start_at_one_in_an_empty_table(store, changes):
    store.replace({"articles": ARTICLES.empty(store.spark)})
    inserted = apply_inserts(store, ARTICLES, changes, article_defaults()).inserted
    ids = rows(inserted.orderBy("change_id").select("id"))
    assert ids
    assert ids == [(index + 1,) for index in range(len(ids))]


def test_update_evaluates_all_assignments_against_original_row(frame, folder):
    store = TableStore(folder)
    store.replace({"t": frame("a int, b int", [(1, 2), (3, 2), (None, 2)])})
    result = update_rows(
        store, "t", col("a") < col("b"), {"a": col("b"), "b": col("a")}
    )
    assert result.affected_rows == 1
    assert_same_rows(result.rows, [(2, 1, True), (3, 2, False), (None, 2, False)])
    assert_same_rows(store.current()["t"], [(2, 1), (3, 2), (None, 2)])


def test_delete_keeps_rows_with_null_predicate_and_returns_deleted_rows(frame, folder):
    store = TableStore(folder)
    store.replace({"t": frame("a int", [(1,), (1,), (2,), (None,)])})
    result = delete_rows(store, "t", col("a") == 1)
    assert_same_rows(result.deleted, [(1,), (1,)])
    assert_same_rows(result.remaining, [(2,), (None,)])
    assert delete_rows(store, "t", col("a") == 1).deleted.isEmpty()


def test_upsert_replaces_whole_rows_even_with_nulls(frame):
    existing = frame("key int, value int", [(1, 10), (2, 20)])
    incoming = frame("key int, value int", [(2, None), (3, 30)])
    expected = [(1, 10, "kept"), (2, None, "updated"), (3, 30, "inserted")]
    assert_same_rows(upsert_rows(existing, incoming, ["key"]), expected)


class TestUnderConstraints:
    @pytest.fixture
    def store(self, frame, folder):
        store = TableStore(folder)
        insert_rows(store, AUTHORS, frame("name string", [("Second",), ("First",)]))
        defaults = {"is_published": lit(False), "created_at": current_timestamp()}
        insert_rows(
            store, ARTICLES, frame("author_id int, title string", [(2, "a")]), defaults
        )
        return store

    def test_inserted_rows_get_serial_ids_and_defaults(self, frame, store):
        inserted = insert_rows(
            store, AUTHORS, frame("name string", [("Twin",), ("Twin",)])
        )
        assert_same_rows(inserted, [(3, "Twin"), (4, "Twin")])
        assert store.current()["authors"].count() == 4
        assert_same_rows(
            store.current()["articles"].drop("created_at"), [(1, "a", 2, False)]
        )

    def test_change_violating_a_constraint_is_not_committed(self, frame, store):
        initial_version = store.current().number
        is_second_author = col("id") == 2
        with pytest.raises(ConstraintViolation, match="a null"):
            insert_rows(store, AUTHORS, frame("name string", [("Fine",), (None,)]))
        with pytest.raises(ConstraintViolation, match="repeated keys"):
            insert_rows(store, AUTHORS, frame("id int, name string", [(1, "Again")]))
        with pytest.raises(ConstraintViolation, match="missing from authors"):
            update_rows(
                store, "authors", is_second_author, {"id": lit(9)}, [AUTHORS, ARTICLES]
            )
        with pytest.raises(ConstraintViolation, match="missing from authors"):
            delete_rows(store, "authors", is_second_author, [ARTICLES])
        assert store.current().number == initial_version
        remaining = delete_rows(
            store, "authors", ~is_second_author, [ARTICLES]
        ).remaining
        assert_same_rows(remaining, [(2, "Second")])
