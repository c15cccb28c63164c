"""Harness for export drills: a landing zone, empty storage and a snapshot after each run."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.concurrency import run_concurrently
from martwright.export import ExportRun, ExportStorage, Source, run_export
from martwright.export.raw import LoggedFile, RawLayer
from martwright.operators.combine import union_labelled
from martwright.plans.taxi.marts import TAXI_SOURCE
from martwright.plans.taxi.source import (
    PINNED_MONTHS,
    ZONE_CONTRACT,
    ZONE_FEED,
    trip_urls,
)
from martwright.sources.catalog import Namespace
from martwright.sources.folders import Folder, OwnedFolder
from martwright.sources.jdbc import Database
from martwright.sources.landing import LandingZone
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.tables import read_table


@dataclass(frozen=True)
class PostRunSnapshot:
    """Storage state right after a run. Files are immutable, so later runs do not affect it."""

    run: ExportRun
    raw: Mapping[str, DataFrame]
    logged_files: Sequence[LoggedFile]
    published: Mapping[str, DataFrame]


@dataclass
class ExportHarness:
    """Runs exports sequentially against the storage in one folder.

    Set ``other_raw_folder`` to override the raw layer for later runs, keeping the marts and ledger.
    """

    source: Source
    landing: LandingZone
    folder: OwnedFolder
    database: Database | None = None
    other_raw_folder: Folder | None = None
    history: list[PostRunSnapshot] = field(default_factory=list)

    @property
    def storage(self) -> ExportStorage:
        """The export storage, reopened on each access so that runs share no in-memory state."""
        schema = Namespace.private(self.folder).database
        storage = ExportStorage.at(self.folder, schema, self.database)
        if self.other_raw_folder:
            return replace(storage, raw=RawLayer(self.other_raw_folder))
        return storage

    def export(
        self, periods: Sequence[str], incremental: bool = False
    ) -> PostRunSnapshot:
        """Run the export and return a snapshot, whether the run succeeds or fails."""
        return self.note(run_export(self.source, periods, self.storage, incremental))

    def note(self, run: ExportRun) -> PostRunSnapshot:
        """Append a snapshot of the current storage state to the history and return it."""
        raw = self.storage.raw
        published = self.storage.published(self.source.specs)
        self.history.append(
            PostRunSnapshot(run, raw.tables(), raw.logged_files(), published)
        )
        return self.history[-1]

    def report(self, run_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union the per-run DataFrames, labelled by ``run_no``, and join the final ledger state."""
        dfs_by_run = {
            run_no: df.withColumn("run_id", lit(snapshot.run.run_id))
            for run_no, (snapshot, df) in enumerate(
                zip(self.history, run_dfs, strict=True), 1
            )
        }
        return union_labelled(dfs_by_run, "run_no").join(
            self.storage.ledger.runs(), "run_id"
        )

    def figures(self, **counts: Column | int) -> DataFrame:
        """Build a single-row DataFrame of counts, each given as an integer or a scalar subquery."""
        one_row = self.folder.spark.range(1, numPartitions=1)
        return one_row.select(
            [lit(n).cast("bigint").alias(name) for name, n in counts.items()]
        )


@contextmanager
def empty_drill(
    spark: SparkSession, source: Source, database: Database | None = None
) -> Iterator[ExportHarness]:
    """Yield a harness with an empty landing zone. Only the export storage is retained on exit."""
    folder = create_scratch_folder(spark, "export")
    with create_scratch_folder(spark, "landing") as landing_folder:
        landing = LandingZone(landing_folder)
        yield ExportHarness(
            replace(source, locate=landing.locate), landing, folder, database
        )


@contextmanager
def taxi_drill(
    spark: SparkSession,
    sf_dir: str,
    months: Sequence[str] = PINNED_MONTHS,
    source: Source = TAXI_SOURCE,
    database: Database | None = None,
) -> Iterator[ExportHarness]:
    """Yield a harness with the zone lookup and the given months' trip files in its landing zone."""
    with empty_drill(spark, source, database) as harness:
        run_concurrently(
            spark,
            lambda: land_trips(harness.landing, spark, sf_dir, trip_urls(months)),
            lambda: land_zones(harness.landing, spark, sf_dir),
        )
        yield harness


def land_trips(
    landing: LandingZone, spark: SparkSession, sf_dir: str, urls: Sequence[str]
) -> None:
    """Write the archived trips to the landing zone as Parquet files for the given URLs."""
    landing.unpack(read_table(spark, sf_dir, "trip_records"), "source_url", urls)


def land_zones(
    landing: LandingZone, spark: SparkSession, sf_dir: str, table: str = "zone_lookup"
) -> None:
    """Write an archived zone lookup to the landing zone as CSV with the original source header."""
    header = [column.source for column in ZONE_CONTRACT.columns]
    landing.add_csv(read_table(spark, sf_dir, table).toDF(*header), ZONE_FEED.url)
