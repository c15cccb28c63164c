"""Tests for export scenarios, with expected marts computed from the trips in plain Python."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from martwright.export import ExportRun
from martwright.plans.exports import ingestion, reruns
from martwright.plans.exports.drill import taxi_drill
from martwright.sources.tables import SCHEMAS
from tests.building import (
    make_monthly_trips,
    make_trip,
    trip_url,
    write_tables,
    make_zones,
)
from tests.comparing import assert_same_rows, rows

JAN = "2024-01"
FEB = "2024-02"
MAR = "2024-03"
APR = "2024-04"
QUARTER = [JAN, FEB, MAR]
FILE_ROW_COUNTS = {JAN: 1_000, FEB: 1_100, MAR: 1_200, APR: 999}
TRIPS = make_monthly_trips(FILE_ROW_COUNTS)
ZONE_IDS = [1, 2, 3, 4, 5]
REVISED_ZONE_IDS = [1, 1, 2, 3, None]
MARTS = ZONES, ZONE_DAYS, PAYMENT_DAYS = (
    "taxi_zones",
    "zone_daily_stats",
    "payment_daily_stats",
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sound"),
        trip_records=TRIPS,
        zone_lookup=make_zones(*ZONE_IDS),
        zone_lookup_revised=make_zones(*REVISED_ZONE_IDS),
    )


@pytest.fixture(scope="module")
def without_february(spark, tmp_path_factory):
    trips = [row for row in TRIPS if row["source_url"] != trip_url(FEB)]
    folder = tmp_path_factory.mktemp("gap")
    return write_tables(folder, trip_records=trips, zone_lookup=make_zones(*ZONE_IDS))


def expected_daily_totals(key_fn, pinned=QUARTER, ingested=QUARTER):
    """Return (*group key, day, trip count, total amount) rows, skipping trips with no group key."""
    amounts = defaultdict(list)
    for row in TRIPS:
        day = row["tpep_pickup_datetime"].date()
        is_ingested = row["source_url"] in map(trip_url, ingested)
        if is_ingested and min(pinned) <= f"{day:%Y-%m}" <= max(pinned) and key_fn(row):
            amounts[*key_fn(row), day].append(Decimal(repr(row["total_amount"])))
    return [
        (*key, len(values), sum(values).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, values in amounts.items()
    ]


def expected_zone_daily_stats(known=ZONE_IDS, **months):
    return expected_daily_totals(
        lambda row: row["pulocationid"] in known and [row["pulocationid"]], **months
    )


def expected_payment_daily_stats(**months):
    labels = {1: "credit_card", 2: "cash", 6: "voided"}
    return expected_daily_totals(
        lambda row: [labels.get(row["payment_type"], "other")], **months
    )


def expected_row_counts(**months):
    by_zone = expected_zone_daily_stats(**months)
    by_payment = expected_payment_daily_stats(**months)
    return {
        ZONES: len(ZONE_IDS),
        ZONE_DAYS: len(by_zone),
        PAYMENT_DAYS: len(by_payment),
    }


def sum_trips(mart_rows):
    return sum(row[-2] for row in mart_rows)


def test_incremental_export_matches_full_rebuild(spark, tables):
    expected = []
    for run_no in (1, 2, 3, 4):
        months = dict.fromkeys(["pinned", "ingested"], QUARTER[:run_no])
        means = (Decimal("1.609"), Decimal("0.2"))
        expected += [
            (run_no, ZONE_DAYS, key, None, *rest, *means)
            for key, *rest in expected_zone_daily_stats(**months)
        ]
        expected += [
            (run_no, PAYMENT_DAYS, None, *row, None, None)
            for row in expected_payment_daily_stats(**months)
        ]
    assert_same_rows(reruns.export_incremental(spark, tables), expected)


def test_incremental_run_does_not_reread_trips_even_after_interruption(spark, tables):
    def corrupt_raw_trips():
        # Deliberately corrupt the files so that any attempt to read them fails.
        for file in Path(drill.folder.path, "raw", "trips").rglob("*.parquet"):
            file.write_bytes(b"no longer Parquet")

    with taxi_drill(spark, tables) as drill:
        drill.export([JAN], incremental=True)
        corrupt_raw_trips()
        interrupted_run = ExportRun(drill.source, [JAN, FEB], drill.storage)
        interrupted_run.ingest()
        interrupted_run.stage(incremental=True)
        for _ in range(2):
            corrupt_raw_trips()
            result = drill.export(QUARTER, incremental=True)
    assert_same_rows(result.published[PAYMENT_DAYS], expected_payment_daily_stats())
    assert rows(drill.storage.ledger.runs().select("status")) == [("success",)] * 3


def test_quality_gates_fail_run_at_first_invalid_file(spark, tmp_path):
    def make_trips_for_month(month, **invalid_counts):
        invalid_values = {
            "vendorid": None,
            "tip_amount": None,
            "fare_amount": 0.5,
            "trip_distance": 201.0,
        }
        invalid_rows = [
            {column: invalid_values[column]}
            for column, count in invalid_counts.items()
            for _ in range(count)
        ]
        return [
            make_trip(f"{month}-10T12:00", **overrides)
            for overrides in (invalid_rows + [{}] * 1_000)[:1_000]
        ]

    trips = make_trips_for_month(JAN, vendorid=500) + make_trips_for_month(
        FEB, vendorid=11, tip_amount=100, fare_amount=10
    )
    trips += make_trips_for_month(MAR, fare_amount=11, trip_distance=11)
    tables = write_tables(tmp_path, trip_records=trips, zone_lookup=make_zones(1))
    assert sorted(rows(reruns.export_strict_gates(spark, tables))) == [
        (1, "success", None, [], 1_000, 1_000),
        (2, "failed", trip_url(FEB), ["tip_amount", "vendorid"], 1_000, 1_000),
        (3, "failed", trip_url(MAR), ["distance", "low_fare"], 2_000, 1_000),
        (4, "success", None, [], 3_000, 3_000),
    ]


def test_quality_gate_report_scans_each_raw_file_once(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    invalid_trips = [make_trip(None, pulocationid=None, source_url=trip_url(MAR))] * 20
    trips = [
        make_trip(f"{month}-10T12:00") for month in QUARTER
    ] * 1_000 + invalid_trips
    tables = write_tables(tmp_path, trip_records=trips, zone_lookup=make_zones(1))
    report_df = reruns.export_strict_gates(spark, tables)
    report_df.explain()
    # Spark reuses identical subqueries, so only distinct file lists count as separate scans.
    scans = set(
        re.findall(r"paths\)\[([^]]*/raw/trips/[^]]*)]", capsys.readouterr().out)
    )
    assert sum(scan.count("/raw/trips/") for scan in scans) == len(QUARTER)
    failed_checks = ["pulocationid", "tpep_dropoff_datetime", "tpep_pickup_datetime"]
    assert sorted(rows(report_df)) == [
        (1, "success", None, [], 1_000, 1_000),
        (2, "failed", trip_url(MAR), failed_checks, 2_000, 1_000),
        (3, "success", None, [], 3_020, 3_000),
        (4, "success", None, [], 3_020, 3_000),
    ]


def test_quality_gate_report_has_zero_counts_without_trip_files(spark, tmp_path):
    report_df = reruns.export_strict_gates(
        spark, write_tables(tmp_path, zone_lookup=make_zones(1))
    )
    assert dict(report_df.dtypes)["raw_trips"] == "bigint"
    assert_same_rows(
        report_df, [(n, "failed", trip_url(JAN), [], 0, 0) for n in (1, 2, 3, 4)]
    )


def test_cached_rerun_succeeds_without_source(spark, tables):
    published_counts = len(expected_zone_daily_stats()), len(
        expected_payment_daily_stats()
    )
    expected = [
        (1, "success", 4, 3_300, 1, *published_counts),
        (2, "success", 0, 3_300, 2, *published_counts),
    ]
    assert_same_rows(reruns.export_cached_rerun(spark, tables), expected)


def test_rerun_backfills_added_month(spark, tables):
    stats_with_gap = expected_payment_daily_stats(ingested=[JAN, MAR])
    assert any(day.month == 2 for _, day, *_ in stats_with_gap)
    expected = [(1, *row) for row in stats_with_gap] + [
        (2, *row) for row in expected_payment_daily_stats()
    ]
    assert_same_rows(reruns.export_add_month(spark, tables), expected)


def test_restart_recovers_from_interrupted_run(spark, tables):
    def expected_published_counts(months):
        by_zone = expected_zone_daily_stats(pinned=months, ingested=months)
        by_payment = expected_payment_daily_stats(pinned=months, ingested=months)
        return len(by_zone), sum_trips(by_zone), sum_trips(by_payment)

    expected = [
        (1, "success", 2_100, *expected_published_counts([JAN, FEB])),
        (2, "running", 3_300, *expected_published_counts([JAN, FEB])),
        (3, "success", 3_300, *expected_published_counts(QUARTER)),
    ]
    assert_same_rows(reruns.export_restart_after_stop(spark, tables), expected)


def test_rejects_file_below_minimum_row_count(spark, tables):
    first_run, *retries = sorted(rows(reruns.export_short_file(spark, tables)))
    state = (4, 3_300, len(expected_zone_daily_stats()))
    assert first_run == (1, "success", *state, None)
    assert [retry[:-1] for retry in retries] == [
        (2, "failed", *state),
        (3, "failed", *state),
    ]
    assert all(trip_url(APR) in retry[-1] for retry in retries)


def test_rejects_excessive_row_count_drop(spark, tables):
    full_counts = expected_row_counts()
    jan_counts = expected_row_counts(pinned=[JAN])
    jan_feb_counts = expected_row_counts(pinned=[JAN, FEB])
    jan_verdicts = {ZONES: "ok", ZONE_DAYS: "dropped", PAYMENT_DAYS: "dropped"}
    expected = [
        row
        for mart in MARTS
        for row in [
            (1, mart, 0, full_counts[mart], "ok", "success", full_counts[mart]),
            (
                2,
                mart,
                full_counts[mart],
                jan_counts[mart],
                jan_verdicts[mart],
                "failed",
                full_counts[mart],
            ),
            (
                3,
                mart,
                full_counts[mart],
                jan_feb_counts[mart],
                "ok",
                "success",
                jan_feb_counts[mart],
            ),
        ]
    ]
    assert_same_rows(reruns.export_refused_row_drop(spark, tables), expected)


def test_rejects_lookup_with_null_and_duplicate_keys(spark, tables):
    full_counts = expected_row_counts()
    expected = [
        *(
            (1, mart, count, 0, 0, "success", count)
            for mart, count in full_counts.items()
        ),
        (2, ZONES, 5, 1, 1, "failed", 5),
        (
            2,
            ZONE_DAYS,
            len(expected_zone_daily_stats(known=[1, 2, 3])),
            0,
            0,
            "failed",
            full_counts[ZONE_DAYS],
        ),
        (
            2,
            PAYMENT_DAYS,
            full_counts[PAYMENT_DAYS],
            0,
            0,
            "failed",
            full_counts[PAYMENT_DAYS],
        ),
    ]
    assert_same_rows(reruns.export_refused_bad_lookup(spark, tables), expected)


def test_resumed_ingestion_loads_remaining_files(spark, tables):
    log_df = ingestion.ingest_resume(spark, tables).orderBy("source_url")
    timestamps = rows(log_df.select("ingested_at"))
    assert timestamps == sorted(timestamps)
    assert rows(log_df.drop("ingested_at")) == [
        (trip_url(month), attempt, FILE_ROW_COUNTS[month], FILE_ROW_COUNTS[month])
        for month, attempt in zip(QUARTER, [1, 2, 2], strict=True)
    ]


def test_schema_is_validated_per_file(spark, frame):
    valid_df = frame(
        SCHEMAS["trip_records"],
        [make_trip(), make_trip(None, pulocationid=None, payment_type=4)],
    )
    input_files = {
        "lacking": valid_df.drop("vendorid"),
        "sound": valid_df,
        "empty": valid_df.limit(0),
    }
    expected = [
        ("lacking", False, "vendorid", 0, None, None, 0),
        ("sound", True, None, 2, make_trip()["tpep_pickup_datetime"], 5, 1),
        ("empty", True, None, 0, None, None, 0),
    ]
    assert_same_rows(
        ingestion.ingest_files_with_schema_drift(spark, input_files), expected
    )


class TestWhenAPinnedFileNeverCame:

    def test_row_counts_are_checked_only_when_missing_file_is_not_required(
        self, spark, without_february
    ):
        expected = [
            row
            for mart, count in expected_row_counts(pinned=[JAN], ingested=[JAN]).items()
            for row in [
                (1, mart, 0, None, None, "failed", 0),
                (2, mart, 0, count, "ok", "success", count),
                (3, mart, count, None, None, "failed", count),
            ]
        ]
        assert_same_rows(
            reruns.export_refused_row_drop(spark, without_february), expected
        )

    def test_ingestion_stops_at_missing_file(self, spark, without_february):
        log_df = ingestion.ingest_resume(spark, without_february).drop("ingested_at")
        assert rows(log_df) == [(trip_url(JAN), 1, 1_000, 1_000)]
