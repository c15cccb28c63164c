"""Tests for folders, journals, the table store, scratch space and catalog namespaces."""

import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, raise_error

from martwright.concurrency import map_concurrently
from martwright.operators.views import MaterializedView, create_view
from martwright.sources.catalog import ColumnStatistics, Namespace
from martwright.sources.folders import Folder
from martwright.sources.journal import Journal
from martwright.sources.scratch import (
    RollingCheckpoint,
    ScratchScope,
    materialize,
    materialized,
    create_scratch_folder,
)
from martwright.sources.store import TableStore
from tests.comparing import assert_same_rows


def test_control_file_is_never_overwritten(folder):
    folder.add_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.add_text("note", "second")
    assert folder.read_text("note") == "première"
    assert [path.name for path in Path(folder.path).glob("*pending*")] == []


def test_journal_finds_last_record_number_at_any_length(folder):
    journal = Journal(folder)
    for number in range(1, 20):
        assert journal.last_number() == number - 1
        journal.add(number, {"square": number**2})
    squares = [record["square"] for record in Journal(folder).records()]
    assert squares == [number**2 for number in range(1, 20)]


def test_snapshot_is_isolated_from_later_table_replacements(spark, folder):
    store = TableStore(folder)
    old_snapshot = store.replace({"a": spark.range(1), "b": spark.range(2)})
    store.replace({"a": spark.range(5)})
    assert {name: df.count() for name, df in old_snapshot.items()} == {"a": 1, "b": 2}
    new_snapshot = TableStore(folder).current()
    assert {name: df.count() for name, df in new_snapshot.items()} == {"a": 5, "b": 2}


def test_copied_store_reads_its_own_files(spark, folder, tmp_path):
    TableStore(folder).replace({"a": spark.range(3)})
    backup_path = shutil.copytree(folder.path, tmp_path / "backup")
    table = TableStore(Folder(spark, str(backup_path))).current()["a"]
    assert table.count() == 3
    assert all(str(backup_path) in file for file in table.inputFiles())


def test_store_at_relative_path_can_be_registered_in_catalog(spark, tmp_path):
    root = Folder(spark, os.path.relpath(tmp_path / "with space")).new_folder("catalog")
    namespace = Namespace.private(root)
    namespace.create()
    namespace.expose("a", TableStore(root).replace({"a": spark.range(3)}).tables["a"])
    assert namespace.table("a").count() == 3


def test_multi_table_replace_is_atomic_on_write_failure(spark, folder):
    store = TableStore(folder)
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(3).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        store.replace({"a": spark.range(9), "b": failing_df})
    assert store.current()["a"].count() == 1
    assert len(store.expired()) == 1


def test_commit_on_stale_snapshot_is_rejected(spark, folder):
    store = TableStore(folder)
    stale_snapshot = store.current()
    store.replace({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        store.replace({"a": spark.range(2)}, base=stale_snapshot)
    assert store.current()["a"].count() == 1


def test_retention_removes_only_folders_created_by_this_process(
    spark, folder, tmp_path
):
    TableStore(Folder(spark, str(tmp_path / "elsewhere"))).replace(
        {"a": spark.range(1)}
    )
    shutil.copytree(tmp_path / "elsewhere", folder.path)
    store = TableStore(folder, keep=2)
    copied_snapshot = store.current()
    store.replace({"lasting": spark.range(7)})
    store.write({"a": spark.range(9)}, label="abandoned")
    for size in (2, 3, 4, 5):
        TableStore(folder, keep=2).replace({"a": spark.range(size)})
    assert [snapshot["a"].count() for snapshot in store.history()] == [4, 5]
    assert store.current()["lasting"].count() == 7
    assert copied_snapshot["a"].count() == 1
    assert len(store.expired()) == 1
    assert len((folder / "data").subfolders()) == 4


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_materialized_rows_are_stable_and_cleaned_up_on_exit(spark):
    with materialized(spark.range(50).select(expr("uuid()").alias("id"))) as df:
        assert df.union(df).distinct().count() == 50
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def is_stored(df) -> bool:
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_scratch_scope_cleans_up_all_but_retained_results(spark):
    with ScratchScope() as scope:
        (intermediate_df,) = map_concurrently(spark, materialize, [spark.range(3)])
        result = scope.keep(intermediate_df)
    assert not is_stored(intermediate_df)
    assert_same_rows(result, [(0,), (1,), (2,)])


def test_rolling_checkpoint_retains_only_latest_state(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    with ScratchScope():
        second_df = checkpoint.store(first_df.filter("id > 0"))
    assert not is_stored(first_df)
    assert_same_rows(second_df, [(1,), (2,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "work")


def test_concurrent_actions_preserve_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    results = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("owner")), range(20)
    )
    context.setLocalProperty("owner", None)
    assert results == [(item, "nightly") for item in range(20)]


def test_statistics_cover_scalar_columns_of_current_table_version(frame, folder):
    root = folder.new_folder("catalog")
    store = TableStore(root)
    namespace = Namespace.private(root)
    namespace.create()
    old_snapshot = store.replace({"t": frame("id int", [(9,)])})
    namespace.expose("t", old_snapshot.tables["t"])
    wider_df = frame(
        "id int, text string, tags array<int>", [(3, "NULL", []), (None, "b", None)]
    )
    namespace.expose("t", store.replace({"t": wider_df}).tables["t"])
    namespace.analyze("t")
    assert namespace.statistics("t") == [
        ColumnStatistics("id", 2, 1, "3", "3", 1),
        ColumnStatistics("text", 2, 0, None, None, 2),
    ]
    assert old_snapshot["t"].count() == 1


def test_managed_table_with_same_name_is_not_overwritten(spark, folder):
    root = folder.new_folder("catalog")
    namespace = Namespace.private(root)
    namespace.create()
    spark.range(3).write.saveAsTable(f"{namespace.database}.t")
    with pytest.raises(ValueError, match="taken by something else"):
        namespace.expose(
            "t", TableStore(root).write({"t": spark.range(1).toDF("other")})["t"]
        )
    assert namespace.table("t").count() == 3


def test_view_reflects_table_changes_and_is_read_only(spark, folder):
    spark.range(2).write.parquet(folder.path)
    create_view(spark, "numbers", f"SELECT * FROM parquet.`{folder.path}`")
    spark.range(2, 3).write.mode("append").parquet(folder.path)
    assert_same_rows(spark.table("numbers"), [(0,), (1,), (2,)])
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO numbers VALUES (7)")
    assert spark.read.parquet(folder.path).count() == 3


def test_database_qualified_view_is_persisted_in_catalog(spark, folder):
    namespace = Namespace.private(folder.new_folder("views"))
    namespace.create()
    create_view(spark, f"{namespace.database}.one", "SELECT 1 AS id")
    assert not spark.catalog.getTable(f"{namespace.database}.one").isTemporary


def test_materialized_view_changes_only_on_refresh(spark, folder):
    root = folder.new_folder("views")
    source_store = TableStore(folder / "tables")
    view = MaterializedView(
        "high",
        lambda snapshot: snapshot["t"].filter("id > 1"),
        TableStore(root),
        Namespace.private(root),
    )
    view.refresh(source_store.replace({"t": spark.range(3)}))
    source_store.replace({"t": spark.range(3, 5)})
    assert_same_rows(view.namespace.table("high"), [(2,)])
    view.refresh(source_store.current())
    assert_same_rows(view.namespace.table("high"), [(3,), (4,)])
    assert_same_rows(view.read(), [(3,), (4,)])
