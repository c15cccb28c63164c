"""Replay a stored table as a stream to backfill a live query with historical data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.folders import Folder
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.tables import read_table, table_path
from martwright.streaming.subscription import LiveQuery, Subscription

DEFAULT_NUM_BATCHES = 3
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def replay_table(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    workspace: Folder,
    columns: Sequence[str] = ("*",),
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream all rows of an input table, unchanged, in roughly ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise, the selected columns are first split
    into more files in the workspace. In both cases, each micro-batch is a subset of the files and
    is read by multiple tasks.
    """
    df = read_table(spark, sf_dir, name).select(*columns)
    path = table_path(sf_dir, name)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        path = (workspace / name).path
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    num_tasks = max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    reader = _cap_shuffle_partitions(spark, num_tasks).readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    ).parquet(path)


def replay_live_query(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    build_query: Callable[[DataFrame], LiveQuery],
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream a full input table through a live query and return the final result."""
    with create_scratch_folder(spark, "replay") as workspace:
        query = build_query(replay_table(spark, sf_dir, name, workspace, columns))
        return Subscription(
            query, create_scratch_folder(spark, "subscription")
        ).catch_up()


def _cap_shuffle_partitions(spark: SparkSession, limit: int) -> SparkSession:
    """Return a session with the same configuration but at most ``limit`` shuffle partitions.

    Adaptive query execution cannot coalesce state store partitions, and each one writes files for
    every micro-batch, so a small table should use fewer partitions than a large one.
    """
    if int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) <= limit:
        return spark
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {
        **spark.conf.getAll,
        _SHUFFLE_PARTITIONS_KEY: str(limit),
    }.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
