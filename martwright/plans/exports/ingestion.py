"""Drills that exercise raw layer ingestion in isolation."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    substring_index,
    zeroifnull,
)

from martwright.concurrency import map_concurrently
from martwright.export.errors import IngestError
from martwright.export.raw import SOURCE_FILE, StoredFile
from martwright.plans.exports.drill import empty_drill, land_trips, land_zones
from martwright.plans.taxi.marts import TAXI_SOURCE, TAXI_ZONES
from martwright.plans.taxi.source import PINNED_MONTHS, TRIP_FEED, ZONE_FEED, trip_urls
from martwright.sources.literals import create_literal_df
from martwright.sources.tables import read_table


def ingest_files_with_schema_drift(
    spark: SparkSession, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Land trip files with differing schemas and ingest each independently into one table.

    Return one row per file (``delivery``): whether it was ``accepted``, the ``bad_column`` if it
    was rejected, and summary metrics for the rows it added to the raw table.
    """
    feed = replace(TRIP_FEED, min_rows=0)
    with empty_drill(spark, TAXI_SOURCE) as harness:
        raw = harness.storage.raw
        raw.create_table(feed)

        def land_and_store(name: str) -> StoredFile | IngestError:
            harness.landing.add_parquet(source_dfs[name], name)
            return raw.try_store(feed, name, harness.landing.locate)

        results = map_concurrently(spark, land_and_store, source_dfs)
    statuses = []
    for result in results:
        if isinstance(result, StoredFile):
            raw.log(result)
            statuses.append((result.url, True, None))
        elif result.column:
            statuses.append((result.url, False, result.column))
        else:
            raise result
    rows_by_file = raw.table(feed.table).groupBy(col(SOURCE_FILE).alias("delivery"))
    metrics = rows_by_file.agg(
        count("*").alias("raw_rows"),
        F.min("pickup_at").alias("first_pickup"),
        F.sum("payment_type").alias("payment_sum"),
        count_distinct("pu_zone_id").alias("pickup_zones"),
    )
    status_df = create_literal_df(
        spark, statuses, "delivery string, accepted boolean, bad_column string"
    )
    return status_df.join(metrics, "delivery", "left").fillna(
        {"raw_rows": 0, "pickup_zones": 0}
    )


def ingest_trip_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every archived trip file, with no minimum row count, and return the raw table."""
    urls_df = read_table(spark, sf_dir, "trip_records").select("source_url").distinct()
    urls = sorted(row.source_url for row in urls_df.collect())
    with empty_drill(spark, TAXI_SOURCE) as harness:
        land_trips(harness.landing, spark, sf_dir, urls)
        harness.storage.raw.ingest(
            replace(TRIP_FEED, min_rows=0), urls, harness.landing.locate
        )
    return harness.storage.raw.table(TRIP_FEED.table)


def ingest_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Abort between storing and logging February, retry twice, and compare log and table counts."""
    urls = trip_urls(PINNED_MONTHS)
    with empty_drill(spark, TAXI_SOURCE) as harness:
        land_trips(harness.landing, spark, sf_dir, urls)
        locate = harness.landing.locate
        # A rejected file aborts the attempt and is never logged, so it is missing from the result.
        with suppress(IngestError):
            interrupted_raw = harness.storage.raw
            interrupted_raw.ingest(TRIP_FEED, urls[:1], locate, run_id="1")
            interrupted_raw.store(TRIP_FEED, urls[1], locate)
        for attempt in ("2", "3"):
            with suppress(IngestError):
                harness.storage.raw.ingest(TRIP_FEED, urls, locate, run_id=attempt)
    raw = harness.storage.raw
    counts_by_file = raw.table(TRIP_FEED.table).groupBy(SOURCE_FILE).count()
    join_condition = substring_index("source_url", "/", -1) == col(SOURCE_FILE)
    return (
        raw.log_table()
        .join(counts_by_file, join_condition, "left")
        .select(
            "source_url",
            col("run_id").cast("int").alias("attempt"),
            "ingested_at",
            "row_count",
            zeroifnull("count").alias("raw_rows"),
        )
    )


def load_zone_lookup_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the zone CSV, rerun with a revised file at the same URL, and return the zone mart."""
    with empty_drill(spark, TAXI_SOURCE) as harness:
        for table in ("zone_lookup", "zone_lookup_revised"):
            land_zones(harness.landing, spark, sf_dir, table)
            harness.storage.raw.ingest(
                ZONE_FEED, [ZONE_FEED.url], harness.landing.locate
            )
    return TAXI_ZONES.conform(harness.storage.raw.table(ZONE_FEED.table))
