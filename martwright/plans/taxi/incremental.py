"""Update the zone mart incrementally by merging new files or backfilling a single month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.concurrency import map_concurrently
from martwright.functions.logic import any_of
from martwright.functions.temporal import DayRange, format_year_month
from martwright.operators.mutations import ACTION, upsert_rows
from martwright.plans.taxi.marts import (
    ZONE_DAILY_STATS,
    roll_up_totals,
    compute_zone_day_totals,
    build_zone_stats_from_totals,
)
from martwright.plans.taxi.source import (
    FEBRUARY,
    JANUARY,
    MARCH,
    PINNED_MONTHS,
    read_trips,
    read_zones,
    trip_urls,
)
from martwright.sources.scratch import materialized, create_scratch_folder
from martwright.sources.store import Snapshot, StoredTable, TableStore

_STATS_TABLE = ZONE_DAILY_STATS.name
_TOTALS_TABLE = "zone_day_totals"
_KEY_COLUMNS = list(ZONE_DAILY_STATS.key)


class IncrementalZoneMart:
    """A zone mart partitioned by month, for raw layers that are too large to scan on every run.

    Each month's unrounded totals and processed file names are stored alongside its rows, so a
    merge reads only new files and never double-counts one. Every change is a single atomic
    commit, so readers see a consistent snapshot and an interrupted job is safe to rerun.

    ``file_column`` names the column that identifies each trip's source file, such as the full URL.
    """

    def __init__(self, store: TableStore, file_column: str) -> None:
        self.store = store
        self._file = col(file_column)

    def read(self) -> DataFrame:
        """Read the mart, including each row's ``action`` from the latest write to its month."""
        return self.store.current()[_STATS_TABLE]

    def merge(
        self,
        files: Sequence[str],
        trips: DataFrame,
        zones: DataFrame,
        months: Sequence[str],
    ) -> None:
        """Upsert the zone-days in ``months`` with trips in ``files``, including late arrivals."""
        snapshot = self.store.current()
        processed_files = _get_processed_files(snapshot)
        pending_by_month = {
            month: new_files
            for month in months
            if (
                new_files := [
                    file for file in files if file not in processed_files.get(month, ())
                ]
            )
        }
        if not pending_by_month:
            return
        is_new = any_of(
            DayRange.of(month).holds_time(col("pickup_at")) & self._file.isin(new_files)
            for month, new_files in pending_by_month.items()
        )
        files_by_month = {
            month: [*processed_files.get(month, ()), *new_files]
            for month, new_files in pending_by_month.items()
        }
        new_totals = compute_zone_day_totals(
            trips.filter(is_new), DayRange.covering(pending_by_month)
        )
        with materialized(new_totals) as totals:
            if _STATS_TABLE in snapshot:
                affected_keys = totals.select(*_KEY_COLUMNS)
                totals = roll_up_totals(
                    _read_month_partitions(
                        snapshot, _TOTALS_TABLE, pending_by_month
                    ).unionByName(totals),
                    *_KEY_COLUMNS,
                )
                updates = build_zone_stats_from_totals(
                    totals.join(affected_keys, _KEY_COLUMNS, "left_semi"), zones
                )
                stats = upsert_rows(
                    _read_month_partitions(
                        snapshot, _STATS_TABLE, pending_by_month
                    ).drop(ACTION),
                    updates,
                    _KEY_COLUMNS,
                )
            else:
                stats = build_zone_stats_from_totals(totals, zones).withColumn(
                    ACTION, lit("inserted")
                )
            self._replace_months(
                snapshot, files_by_month, {_TOTALS_TABLE: totals, _STATS_TABLE: stats}
            )

    def backfill(
        self, month: str, files: Sequence[str], trips: DataFrame, zones: DataFrame
    ) -> None:
        """Recompute one month's partition from all ``files``. No other month is read or rewritten."""
        snapshot = self.store.current()
        selected_trips = trips.filter(self._file.isin(list(files)))
        with materialized(
            compute_zone_day_totals(selected_trips, DayRange.of(month))
        ) as totals:
            stats = build_zone_stats_from_totals(totals, zones).withColumn(
                ACTION, lit("backfilled")
            )
            self._replace_months(
                snapshot,
                {month: list(files)},
                {_TOTALS_TABLE: totals, _STATS_TABLE: stats},
            )

    def _replace_months(
        self,
        snapshot: Snapshot,
        files_by_month: Mapping[str, list[str]],
        frames: Mapping[str, DataFrame],
    ) -> None:
        if years := [period for period in files_by_month if "-" not in period]:
            raise ValueError(
                f"the mart is kept by month, not by year: {', '.join(years)}"
            )

        def rewrite_partitions(name: str) -> StoredTable:
            new_table = self.store.write_parts(
                frames[name], format_year_month(col("day")), label=name
            )
            old_partitions = snapshot.tables[name].parts if name in snapshot else {}
            unchanged_partitions = {
                month: path
                for month, path in old_partitions.items()
                if month not in files_by_month
            }
            return StoredTable(
                new_table.schema, {**unchanged_partitions, **new_table.parts}
            )

        tables = map_concurrently(self.store.spark, rewrite_partitions, frames)
        metadata = {
            "counted_files": {**_get_processed_files(snapshot), **files_by_month}
        }
        self.store.commit(snapshot, dict(zip(frames, tables, strict=True)), metadata)


def zone_stats_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load two monthly files, merge a third, and return the zone mart with each row's ``action``."""
    trips = read_trips(spark, sf_dir)
    zones = read_zones(spark, sf_dir)
    mart = IncrementalZoneMart(
        TableStore(create_scratch_folder(spark, "zone_mart")), "source_url"
    )
    mart.merge(trip_urls([JANUARY, FEBRUARY]), trips, zones, PINNED_MONTHS)
    mart.merge(trip_urls([MARCH]), trips, zones, PINNED_MONTHS)
    return mart.read()


def backfill_one_month(
    spark: SparkSession, sf_dir: str, month: str = FEBRUARY
) -> DataFrame:
    """Load the zone mart without one month's file, then backfill only that month's partition."""
    trips = read_trips(spark, sf_dir)
    zones = read_zones(spark, sf_dir)
    other_months = [other for other in PINNED_MONTHS if other != month]
    mart = IncrementalZoneMart(
        TableStore(create_scratch_folder(spark, "zone_mart")), "source_url"
    )
    mart.merge(trip_urls(other_months), trips, zones, PINNED_MONTHS)
    mart.backfill(month, trip_urls([*other_months, month]), trips, zones)
    return mart.read().drop(ACTION)


def _get_processed_files(snapshot: Snapshot) -> Mapping[str, list[str]]:
    return snapshot.notes.get("counted_files", {})


def _read_month_partitions(
    snapshot: Snapshot, name: str, months: Mapping[str, object]
) -> DataFrame:
    table = snapshot.tables[name]
    partitions = {month: path for month, path in table.parts.items() if month in months}
    return StoredTable(table.schema, partitions).read(snapshot.spark)
