"""Multi-run export drills on shared storage: reruns, backfills, crashes and validation failures."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, zeroifnull

from martwright.export import ExportRun
from martwright.export.errors import IngestError
from martwright.operators.combine import (
    row_count_subquery,
    scalar_subquery,
    union_labelled,
)
from martwright.plans.exports.drill import ExportHarness, land_zones, taxi_drill
from martwright.plans.taxi.marts import compute_mart_totals
from martwright.plans.taxi.quality import build_null_gates, build_range_gates
from martwright.plans.taxi.source import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    PINNED_MONTHS,
    TRIP_FEED,
    ZONE_FEED,
)
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import create_scratch_folder


def export_cached_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export twice, removing the source files in between. Nothing is re-ingested or duplicated."""
    metrics = []
    with taxi_drill(spark, sf_dir) as harness:
        for _ in range(2):
            snapshot = harness.export(PINNED_MONTHS)
            harness.landing.withdraw(f.source_url for f in snapshot.logged_files)
            new_files = [
                f for f in snapshot.logged_files if f.run_id == snapshot.run.run_id
            ]
            metrics.append(
                harness.figures(
                    files_ingested=len(new_files),
                    raw_trips=row_count_subquery(snapshot.raw["trips"]),
                    ledger_rows=harness.storage.ledger.runs().count(),
                    zone_days=row_count_subquery(
                        snapshot.published["zone_daily_stats"]
                    ),
                    payment_days=row_count_subquery(
                        snapshot.published["payment_daily_stats"]
                    ),
                )
            )
    return harness.report(metrics).select("run_no", "status", *metrics[0].columns)


def export_add_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill February and return the published payment mart from before and after."""
    with taxi_drill(spark, sf_dir) as harness:
        before = harness.export([JANUARY, MARCH]).published["payment_daily_stats"]
        after = harness.export(PINNED_MONTHS).published["payment_daily_stats"]
    return union_labelled({1: before, 2: after}, "run_no")


def export_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add one month per run, reading only its file, and return both fact marts after each run."""
    months = [*PINNED_MONTHS, APRIL]
    with taxi_drill(spark, sf_dir, months) as harness:
        published = {
            run_no: _union_fact_marts(
                harness.export(months[:run_no], incremental=True).published
            )
            for run_no in range(1, len(months) + 1)
        }
    return union_labelled(published, "run_no")


def export_strict_gates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Try adding two months with null gates, range gates, and then both with relaxed thresholds.

    For each run, return any rejected file, the quality gates it failed, and the stored trip counts.
    """
    attempts = [
        ([JANUARY], []),
        (PINNED_MONTHS, build_null_gates()),
        (PINNED_MONTHS, build_range_gates()),
        (
            PINNED_MONTHS,
            build_null_gates(max_percent=10) + build_range_gates(max_percent=10),
        ),
    ]
    results = []
    raw_trips = lit(0).cast("bigint")
    with taxi_drill(spark, sf_dir) as harness:
        for months, gates in attempts:
            harness.source = replace(
                harness.source, feeds=[ZONE_FEED, replace(TRIP_FEED, gates=gates)]
            )
            snapshot = harness.export(months)
            error = snapshot.run.failure
            rejection = (
                (error.url, error.gates)
                if isinstance(error, IngestError)
                else (None, [])
            )
            # Raw files are immutable, so count each only once, after the run that ingested it.
            raw = harness.storage.raw
            new_files = [
                f for f in raw.logged_files("trips") if f.run_id == snapshot.run.run_id
            ]
            if new_files:
                raw_trips += row_count_subquery(raw.rows("trips", new_files))
            metrics = {
                "raw_trips": raw_trips,
                "zone_trips": scalar_subquery(
                    snapshot.published["zone_daily_stats"], _total_trips()
                ),
            }
            result = create_literal_df(
                spark, [rejection], "refused_url string, broken array<string>"
            )
            results.append(result.withColumns(metrics))
    return harness.report(results).select("run_no", "status", *results[0].columns)


def export_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Abort an export mid-load and rerun it. Readers see the old marts until the rerun finishes."""
    with taxi_drill(spark, sf_dir) as harness:
        harness.export([JANUARY, FEBRUARY])
        interrupted_run = ExportRun(harness.source, PINNED_MONTHS, harness.storage)
        with interrupted_run.recorded():
            interrupted_run.ingest()
            interrupted_run.stage()
            interrupted_run.load(["taxi_zones"])
        harness.note(interrupted_run)
        harness.export(PINNED_MONTHS)
    metrics = [
        harness.figures(
            raw_trips=row_count_subquery(snapshot.raw["trips"]),
            zone_days=row_count_subquery(snapshot.published["zone_daily_stats"]),
            zone_trips=scalar_subquery(
                snapshot.published["zone_daily_stats"], _total_trips()
            ),
            payment_trips=scalar_subquery(
                snapshot.published["payment_daily_stats"], _total_trips()
            ),
        )
        for snapshot in harness.history
    ]
    return harness.report(metrics).select("run_no", "status", *metrics[0].columns)


def export_short_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add April, whose file may be truncated, and retry the export.

    A file below the minimum row count never reaches the raw layer.
    """
    months_with_april = [*PINNED_MONTHS, APRIL]
    with taxi_drill(spark, sf_dir, months_with_april) as harness:
        for months in (PINNED_MONTHS, months_with_april, months_with_april):
            harness.export(months)
    metrics = [
        harness.figures(
            logged_files=len(snapshot.logged_files),
            raw_trips=row_count_subquery(snapshot.raw["trips"]),
            zone_days=row_count_subquery(snapshot.published["zone_daily_stats"]),
        )
        for snapshot in harness.history
    ]
    return harness.report(metrics).select(
        "run_no", "status", *metrics[0].columns, "error"
    )


def export_refused_row_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export three months, then one, then two. A mart shrinking by over 50% blocks publishing."""
    with taxi_drill(spark, sf_dir) as harness:
        for months in (PINNED_MONTHS, [JANUARY], [JANUARY, FEBRUARY]):
            harness.export(months)
    new_rows = col("row_count").alias("new_rows")
    return _build_audit_trail(spark, harness).select(
        "run_no", "mart", "old_rows", new_rows, "verdict", "status", "published_rows"
    )


def export_refused_bad_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest afresh with the revised zone lookup, whose nulls or repeated keys block a publish."""
    with taxi_drill(spark, sf_dir) as harness, create_scratch_folder(
        spark, "raw"
    ) as raw_folder:
        harness.export(PINNED_MONTHS)
        land_zones(harness.landing, spark, sf_dir, "zone_lookup_revised")
        harness.other_raw_folder = raw_folder
        harness.export(PINNED_MONTHS)
    staged_rows = col("row_count").alias("staged_rows")
    return _build_audit_trail(spark, harness).select(
        "run_no",
        "mart",
        staged_rows,
        "null_rows",
        "repeated_keys",
        "status",
        "published_rows",
    )


def _total_trips() -> Column:
    return zeroifnull(F.sum("trips"))


def _union_fact_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the two fact marts, filling missing columns with null."""
    zones, payments = (
        marts[name]
        .withColumnRenamed(amount_col, "amount")
        .withColumn("mart", lit(name))
        for name, amount_col in [
            ("zone_daily_stats", "total_revenue"),
            ("payment_daily_stats", "total_amount"),
        ]
    )
    measures = ["trips", "amount", "avg_distance_km", "avg_tip_pct"]
    combined = zones.unionByName(payments, allowMissingColumns=True)
    return combined.select("mart", "zone_id", "payment_type", "day", *measures)


def _build_audit_trail(spark: SparkSession, harness: ExportHarness) -> DataFrame:
    """Return any audit results per run and mart, with published row counts before and after."""
    schema = "mart string, row_count bigint, null_rows bigint, repeated_keys bigint, verdict string"
    run_dfs = []
    for snapshot in harness.history:
        audits = [
            (mart, stats.row_count, stats.null_rows, stats.repeated_keys, verdict)
            for mart, (stats, _, verdict) in snapshot.run.audits.items()
        ]
        counts = compute_mart_totals(snapshot.published).selectExpr(
            "mart", "row_count AS published_rows"
        )
        run_dfs.append(
            counts.join(create_literal_df(spark, audits, schema), "mart", "left")
        )
    prev_count = lag("published_rows", 1, 0).over(
        Window.partitionBy("mart").orderBy("run_no")
    )
    return harness.report(run_dfs).withColumn("old_rows", prev_count)
