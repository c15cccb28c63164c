"""Run a live query, committing its full result once per micro-batch."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.combine import union_labelled
from martwright.operators.ranking import POSITION, get_top_rows
from martwright.session import STATE_SETTINGS
from martwright.sources.folders import Folder
from martwright.sources.scratch import ScratchScope
from martwright.sources.store import Snapshot, StoredTable, TableStore

RETAINED_RESULTS = 20
BATCHES_PER_COMPACTION = 100

BatchReducer = Callable[[DataFrame | None, DataFrame], DataFrame | None]

_BATCHES = "batches"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class RecomputeFallback:
    """A full recompute, used when a result cannot be updated incrementally.

    Attributes:
        recompute: Computes the result from the rows of all batches so far.
        compact: Compacts those rows into a smaller, equivalent set. Applied periodically.
    """

    recompute: Callable[[DataFrame], DataFrame]
    compact: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveQuery:
    """A stream and the logic that updates a result from each of its micro-batches.

    Attributes:
        name: Name of the table that stores the result.
        updates: The streaming DataFrame.
        output_mode: The Spark output mode, which determines what each batch contains.
        advance: Computes the next result from the previous result (initially None) and a batch.
            Returns the batch itself by default.
        present: Transforms a stored result into the output that subscribers see.
        fallback: If set, all batches are stored and ``advance`` may return None to trigger it.
    """

    name: str
    updates: DataFrame
    output_mode: str
    advance: BatchReducer = lambda previous, batch: batch
    present: Callable[[DataFrame], DataFrame] = lambda result: result
    fallback: RecomputeFallback | None = None


class Subscription:
    """A live query whose checkpoint and results are stored in one shared folder.

    Each result is committed together with its batch ID. If Spark stops before checkpointing a
    batch, it replays that batch, and the ID shows that it has already been applied. A subscription
    recreated on the same folder therefore processes its input exactly once.

    ``on_result`` is called with each result after it is committed. After a restart, it may receive
    the latest result a second time.
    """

    def __init__(
        self,
        query: LiveQuery,
        folder: Folder,
        on_result: Callable[[DataFrame], object] | None = None,
        keep: int = RETAINED_RESULTS,
    ) -> None:
        self.query = query
        self.store = TableStore(folder / "results", keep)
        self._on_result = on_result
        self._progress = folder / "progress"

    def start(self, interval: str | None = "10 seconds") -> StreamingQuery:
        """Start the query with the given trigger interval. If None, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_state_store_defaults(self.query.updates.sparkSession):
            return (
                self.query.updates.writeStream.outputMode(self.query.output_mode)
                .option("checkpointLocation", self._progress.path)
                .foreachBatch(self._emit)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the final result."""
        self.start(interval=None).awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        """Return the latest result. Raises ``LookupError`` before the first micro-batch."""
        return self.query.present(self.store.current()[self.query.name])

    def history(self) -> list[DataFrame]:
        """Return the retained results, oldest first."""
        return [
            self.query.present(snapshot[self.query.name])
            for snapshot in self.store.history()
        ]

    def _emit(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = self.store.current()
        if batch_id <= snapshot.notes.get("batch_id", -1):
            # Stateful operators save their state only when their batch is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with ScratchScope():
                self.store.commit(
                    snapshot, self._advanced(snapshot, batch), {"batch_id": batch_id}
                )
        if self._on_result:
            self._on_result(self.current())

    def _advanced(self, snapshot: Snapshot, batch: DataFrame) -> dict[str, StoredTable]:
        name = self.query.name
        fallback = self.query.fallback
        if fallback is None:
            return self.store.write(
                {name: self.query.advance(snapshot.get(name), batch)}
            )
        spark = self.store.spark
        staged_tables = self.store.write({_BATCHES: batch})
        batches = snapshot.appended(staged_tables)[_BATCHES]
        if len(batches.parts) > BATCHES_PER_COMPACTION:
            batches = self.store.write(
                {_BATCHES: fallback.compact(batches.read(spark))}
            )[_BATCHES]
        result = self.query.advance(
            snapshot.get(name), staged_tables[_BATCHES].read(spark)
        )
        if result is None:
            result = fallback.recompute(batches.read(spark))
        return {**self.store.write({name: result}), _BATCHES: batches}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` the session has not set, while a query starts."""
    with _query_start_lock:
        missing_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def make_top_n_reducer(
    key: str, order_by: Sequence[Column], limit: int
) -> BatchReducer:
    """Build a reducer that upserts each batch into a top-N list without rescanning earlier batches.

    The result is exact as long as an update never lowers a row's rank: a row outside the list can
    then enter it only by being updated itself, in which case it appears in a batch.
    """

    def merge_batch(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        if previous is None:
            return get_top_rows(batch, order_by, limit)
        versions = {
            0: batch.orderBy(*order_by).limit(limit),
            1: previous.drop(POSITION),
        }
        is_latest = col("_age") == F.min("_age").over(Window.partitionBy(key))
        # At most 2 * limit rows, so coalesce to one partition to avoid a shuffle.
        candidates = (
            union_labelled(versions, "_age")
            .coalesce(1)
            .withColumn("_newest", is_latest)
        )
        return get_top_rows(
            candidates.filter("_newest").drop("_age", "_newest"), order_by, limit
        )

    return merge_batch
