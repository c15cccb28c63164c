"""Tests for export guarantees on file and database targets, using a minimal source."""

import json
from contextlib import suppress
from dataclasses import replace
from functools import reduce
from itertools import count
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.export import (
    ExportRun,
    ExportStorage,
    Feed,
    Mart,
    Source,
    inventory,
    run_export,
)
from martwright.operators.constraints import ForeignKey, TableSpec
from martwright.operators.gates import check_row_count
from martwright.sources.catalog import Namespace
from martwright.sources.contracts import ColumnContract, ContractColumn
from martwright.sources.jdbc import Database
from martwright.sources.store import TableStore
from martwright.streaming.live import watch_publications
from martwright.streaming.subscription import Subscription
from tests.comparing import assert_same_rows, rows

PARENTS = TableSpec(
    "parents", {"id": "bigint", "name": "string"}, key=["id"], not_null=["name"]
)
CHILDREN = TableSpec(
    "children",
    {"code": "string", "parent": "bigint"},
    key=["code"],
    foreign_keys=[ForeignKey("parent", "parents", "id")],
)


class SimulatedKillSignal(BaseException):
    """Simulate a kill signal, which `except Exception` handlers do not catch."""


@pytest.fixture
def source(spark, tmp_path):
    """Return a factory for sources whose marts are SQL queries over a four-row table."""
    spark.range(4).write.parquet(str(tmp_path / "numbers_2024"))
    contract = ColumnContract([ContractColumn("id", "id", "bigint")])

    def make_mart(spec, query):
        return Mart(spec, lambda raw, days: spark.sql(query, numbers=raw["numbers"]))

    def make_source(
        parents_sql="SELECT id, 'first' AS name FROM {numbers}",
        children_sql="SELECT id AS code, id AS parent FROM {numbers}",
    ):
        feed = Feed("numbers", f"{tmp_path}/numbers_{{period}}", contract)
        return Source(
            [feed], [make_mart(PARENTS, parents_sql), make_mart(CHILDREN, children_sql)]
        )

    return make_source


@pytest.fixture
def file_storage(folder):
    export_folder = folder.new_folder("export")
    return ExportStorage.at(export_folder, Namespace.private(export_folder).database)


@pytest.fixture(params=["files", "database"])
def storage(request, spark, folder, file_storage):
    if request.param == "files":
        return file_storage
    return ExportStorage.at(folder, database=Database.embedded(spark))


def get_published_names(storage):
    return {name for _, name in rows(storage.published([PARENTS])["parents"])}


def get_ledger_entry(storage, run):
    return storage.ledger.runs().filter(col("run_id") == run.run_id).first()


def test_row_count_check_boundaries(frame):
    cases = [
        (0, 0, "empty"),
        (0, 1, "ok"),
        (10, 5, "ok"),
        (10, 4, "dropped"),
        (11, 5, "dropped"),
    ]
    counts_df = frame("old bigint, new bigint", [case[:2] for case in cases])
    assert_same_rows(
        counts_df.select("*", check_row_count(col("old"), col("new"))), cases
    )


def test_marts_are_replaced_only_when_all_checks_pass(source, storage):
    first_run = run_export(source(), ["2024"], storage)
    assert json.loads(get_ledger_entry(storage, first_run).rows_loaded) == {
        "parents": 4,
        "children": 4,
    }
    renamed_sql = "SELECT id, 'second' AS name FROM {numbers}"
    errors_by_query = {
        "SELECT id AS code, id AS parent FROM {numbers} WHERE id < 0": "children is empty",
        "SELECT id AS code, id AS parent FROM {numbers} WHERE id = 0": "drops from 4 to 1 rows",
        "SELECT nullif(id, 0) AS code, id AS parent FROM {numbers}": "1 rows with a null in (code)",
        "SELECT id div 2 AS code, id AS parent FROM {numbers}": "2 repeated keys (code)",
        "SELECT id AS code, id + 1 AS parent FROM {numbers}": "1 ids missing from parents",
        "SELECT id AS code, 1 div id AS parent FROM {numbers}": "Division by zero",
    }
    for children_sql, expected_error in errors_by_query.items():
        entry = get_ledger_entry(
            storage, run_export(source(renamed_sql, children_sql), ["2024"], storage)
        )
        assert (entry.status, entry.rows_loaded) == ("failed", None)
        assert expected_error in entry.error
        assert get_published_names(storage) == {"first"}
    halved_sql = (
        "SELECT id AS code, nullif(id, 0) AS parent FROM {numbers} WHERE id < 2"
    )
    assert (
        run_export(source(renamed_sql, halved_sql), ["2024"], storage).status
        == "success"
    )
    assert get_published_names(storage) == {"second"}


def test_killed_run_keeps_running_status_and_never_publishes_partial_load(
    source, storage
):
    run_export(source(), ["2024"], storage)
    killed_run = ExportRun(
        source("SELECT id, 'lost' AS name FROM {numbers}"), ["2024"], storage
    )
    with pytest.raises(SimulatedKillSignal), killed_run.recorded():
        killed_run.ingest()
        killed_run.stage()
        killed_run.load(["parents"])
        raise SimulatedKillSignal
    assert get_published_names(storage) == {"first"}
    run_export(source("SELECT id, 'third' AS name FROM {numbers}"), ["2024"], storage)
    assert_same_rows(
        storage.published([PARENTS])["parents"], [(id_, "third") for id_ in range(4)]
    )
    assert get_ledger_entry(storage, killed_run).status == "running"


def test_catalog_and_storage_reads_use_statistics_and_pushdown(
    source, file_storage, configure, capsys
):
    configure({"spark.sql.cbo.enabled": "true"})
    run_export(source(), ["2024"], file_storage)
    run_export(
        source("SELECT id, string(id) AS name FROM {numbers}"), ["2024"], file_storage
    )
    assert [
        column.distinct_count for column in file_storage.target.statistics("parents")
    ] == [4, 4]
    catalog_df = file_storage.target.names.served.table("parents")
    for parents_df in (catalog_df, file_storage.published([PARENTS])["parents"]):
        assert_same_rows(parents_df, [(id_, str(id_)) for id_ in range(4)])
        parents_df.filter("id > 1").select("id").explain("cost")
        plan = capsys.readouterr().out
        assert "rowCount=4" in plan and plan.count("FileScan") == 1
        assert "GreaterThan(id,1)" in plan and "ReadSchema: struct<id:bigint>" in plan


def test_publish_is_atomic_when_any_step_fails(
    spark, source, file_storage, monkeypatch
):
    def make_versioned_source(version):
        return source(
            f"SELECT id, '{version}' AS name FROM {{numbers}}",
            f"SELECT '{version}' || id AS code, id AS parent FROM {{numbers}}",
        )

    def get_served_versions():
        namespace = file_storage.target.names.served
        committed = file_storage.published(specs)
        version_dfs = [
            namespace.table("parents").select("name"),
            namespace.table("children").select("code"),
        ]
        version_dfs += [
            committed["parents"].select("name"),
            committed["children"].select("code"),
        ]
        return {text[:3] for (text,) in rows(reduce(DataFrame.union, version_dfs))}

    def inject_failure(step):
        def wrapper(*args):
            if next(step_counter) == failure_index:
                raise OSError("the connection dropped")
            return step(*args)

        return wrapper

    specs = [PARENTS, CHILDREN]
    run_export(make_versioned_source("old"), ["2024"], file_storage)
    run = ExportRun(make_versioned_source("new"), ["2024"], file_storage)
    for step in (run.ingest, run.stage, run.check):
        step()
    for failure_index in count():
        run.load()
        step_counter = count()
        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(spark, "sql", inject_failure(spark.sql))
            patch.setattr(TableStore, "commit", inject_failure(TableStore.commit))
            run.publish()
        assert get_served_versions() == {"new" if run.status == "success" else "old"}
        if run.status == "success":
            break
    assert failure_index >= 5


def test_catalog_reflects_schema_changes_and_removed_marts(source, file_storage):
    run_export(source(), ["2024"], file_storage)
    spec = replace(PARENTS, columns={"id": "bigint", "size": "int"}, not_null=[])
    altered_mart = Mart(
        spec, lambda raw, days: raw["numbers"].withColumn("size", lit(7))
    )
    assert (
        run_export(
            replace(source(), marts=[altered_mart]), ["2024"], file_storage
        ).status
        == "success"
    )
    namespace = file_storage.target.names.served
    assert_same_rows(namespace.table("parents").select("size"), [(7,)] * 4)
    assert not namespace.has("children")


def test_run_succeeds_when_statistics_refresh_fails(source, file_storage, monkeypatch):
    monkeypatch.setattr(file_storage.target, "refresh_statistics", lambda specs: 1 / 0)
    assert run_export(source(), ["2024"], file_storage).status == "success"
    assert get_published_names(file_storage) == {"first"}


def test_non_data_error_is_recorded_and_raised(source, file_storage, monkeypatch):
    monkeypatch.setattr(file_storage.target, "load", lambda marts, run_id: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_export(source(), ["2024"], file_storage)
    outcomes_df = file_storage.ledger.runs().select("status", "error")
    assert rows(outcomes_df) == [("failed", "division by zero")]


def test_storage_write_failure_is_not_treated_as_data_error(source, file_storage):
    file_storage.staging.folder.add_text("data", "a file where a folder should be")
    with pytest.raises(Py4JJavaError):
        run_export(source(), ["2024"], file_storage)


def test_ledger_is_mirrored_to_database(spark, source, folder):
    storage = ExportStorage.at(folder, database=Database.embedded(spark))
    statuses = [
        run_export(source(), [year], storage).status for year in ("2024", "1999")
    ]
    storage.ledger.start("unfinished")
    assert statuses == ["success", "failed"]
    mirrored_df = storage.target.database.read(
        storage.target.served_table("export_runs")
    )
    assert_same_rows(mirrored_df, rows(storage.ledger.runs()))


def test_subscriber_receives_only_published_runs(source, file_storage, folder):
    names_query = watch_publications(
        file_storage.target.store,
        lambda marts: marts["parents"].select("name").distinct(),
    )
    subscriber = Subscription(names_query, folder / "subscriber")
    for key, name in [("id", "first"), ("0", "refused"), ("id", "third")]:
        parents_sql = f"SELECT {key} AS id, '{name}' AS name FROM {{numbers}}"
        run_export(source(parents_sql), ["2024"], file_storage)
        subscriber.catch_up()
    assert [rows(result) for result in subscriber.history()] == [
        [("first",)],
        [("third",)],
    ]


def test_empty_period_list_is_rejected_and_inspection_is_read_only(source, folder):
    storage = ExportStorage.at(folder)
    with pytest.raises(ValueError, match="at least one"):
        run_export(source(), [], storage)
    assert rows(inventory(storage)) == []
    assert storage.unused_folders() == []
    assert not Path(folder.path).exists()


def test_marts_must_be_listed_in_dependency_order(source):
    with pytest.raises(ValueError, match="children must come after parents"):
        replace(source(), marts=source().marts[::-1])
