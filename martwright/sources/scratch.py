"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.folders import Folder, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


class ScratchScope:
    """A context manager that deletes its scratch folders on exit, including those of nested calls.

    DataFrames created in the scope may depend on those folders. To use a result after exit, write
    it to a store or pass it to ``keep``.
    """

    def __init__(self) -> None:
        self._folders: list[OwnedFolder] = []
        self._outer = _current_scope.get()

    def __enter__(self) -> Self:
        _current_scope.set(self)
        return self

    def __exit__(self, *error: object) -> None:
        _current_scope.set(self._outer)
        for folder in self._folders:
            folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the outer scope so that it outlives this one."""
        return _write_and_reload(
            df, _new_folder(df.sparkSession, "result", self._outer)
        )


class RollingCheckpoint:
    """Checkpoints the state of an iterative job, deleting the previous state after each write.

    The final state is retained until the scope in which this object was created exits.
    """

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None
        self._scope = _current_scope.get()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, which may be derived from the previous checkpoint."""
        previous_folder = self._folder
        self._folder = _new_folder(df.sparkSession, "state", self._scope)
        checkpoint_df = _write_and_reload(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``ScratchScope`` ends, or else until the application does.
    """
    return _new_folder(spark, prefix, _current_scope.get())


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates its lineage, gives the optimizer its actual size, and keeps nondeterministic
    values from being recomputed after executor loss. ``options`` are passed to the Parquet writer.
    """
    return _write_and_reload(
        df, create_scratch_folder(df.sparkSession, "materialized"), options
    )


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame and delete its scratch files on exit."""
    with create_scratch_folder(df.sparkSession, "materialized") as folder:
        yield _write_and_reload(df, folder)


def _write_and_reload(
    df: DataFrame, folder: Folder, options: Mapping[str, str] | None = None
) -> DataFrame:
    path = (folder / "rows").path
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_folder(
    spark: SparkSession, prefix: str, scope: ScratchScope | None
) -> OwnedFolder:
    folder = _get_scratch_root(spark).new_folder(prefix)
    folder.remove_at_exit()
    if scope:
        scope._folders.append(folder)
    return folder


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    # Executors share the driver's temp directory only in local mode.
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Folder(spark, f"file://{tempfile.gettempdir()}")
