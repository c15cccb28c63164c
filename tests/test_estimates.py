"""Tests for approximate aggregates, sigma clipping and the fare model.

Sketches are compared with exact results and clipping with a brute-force reference.
The model is evaluated on held-out months.
"""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from martwright.functions.temporal import DayRange
from martwright.plans.monitoring.statements import (
    daily_statement_count_approx,
    statement_latency_percentiles,
)
from martwright.plans.taxi.fares import fare_model_junk_flags
from martwright.plans.taxi.profiling import (
    amount_limits_by_zone,
    trip_measure_quantiles,
)
from tests.building import INF, NAN, make_trip, trip_url, utc, write_tables
from tests.comparing import assert_same_rows, rows, sql_rows

TRAINING_DAYS = DayRange.covering(["2024-01", "2024-02"]).days()
NON_FINITE_VALUES = [None, NAN, INF, -INF]


def assert_ranks_within(estimates, quantiles, values, rank_error):
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (quantile + rank_error) * count + 1
        assert bisect_right(values, estimate) >= (quantile - rank_error) * count - 1


def test_trip_quantiles_are_within_rank_error(spark, tmp_path):
    rng = random.Random(1)
    fares = [rng.lognormvariate(2, 2) - 1 for _ in range(30_000)] + [7.5] * 15_000
    null_measures = dict.fromkeys(["trip_distance", "tip_amount", "total_amount"])
    trips = [
        make_trip(fare_amount=fare, **null_measures)
        for fare in fares + NON_FINITE_VALUES
    ]
    (profile,) = rows(
        trip_measure_quantiles(spark, write_tables(tmp_path, trip_records=trips))
    )
    assert profile[:5] == (
        trip_url("2024-01"),
        "fare_amount",
        len(fares),
        min(fares),
        max(fares),
    )
    assert_ranks_within(profile[5:], [0.01, 0.25, 0.5, 0.75, 0.99], fares, 0.001)


def test_latency_quantiles_are_within_rank_error(spark, tmp_path):
    rng = random.Random(2)
    call_counts = {"hot": 20_000, "Hot": 300, None: 2, "": 1, "untimed": 0}
    latencies = {
        text: [rng.expovariate(0.1) for _ in range(count)]
        for text, count in call_counts.items()
    }
    timestamp = utc("2024-01-01T00:00")
    log = [
        (timestamp, text, ms, 1)
        for text in latencies
        for ms in latencies[text] + NON_FINITE_VALUES
    ]
    actual = rows(
        statement_latency_percentiles(spark, write_tables(tmp_path, statement_log=log))
    )
    assert len(actual) == 4
    for text, calls, max_latency, *estimates in actual:
        assert (calls, max_latency) == (call_counts[text], max(latencies[text]))
        assert_ranks_within(estimates, [0.5, 0.95, 0.99], latencies[text], 0.005)


def test_approx_distinct_statement_counts_are_within_tolerance(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    statements = {
        date(2024, 1, 1): [None, "", " ", "a", "A", "a"],
        date(2024, 1, 2): [f"SELECT {n}" for n in range(40_000)],
        date(2024, 2, 9): [f"SELECT {n}" for n in range(30_000, 50_000)] * 2,
    }
    log = [
        (utc(f"{day}T23:59"), text, 1.0, 1)
        for day in statements
        for text in statements[day]
    ]
    tables = write_tables(tmp_path, statement_log=log)
    actual = sorted(rows(daily_statement_count_approx(spark, tables)))
    assert actual[0] == (date(2024, 1, 1), 6, 5, 5)
    assert [row[:2] for row in actual] == [
        (day, len(statements[day])) for day in statements
    ]
    assert actual[1][2:] == pytest.approx((40_000, 40_005), rel=0.05)
    assert actual[2][2:] == pytest.approx((20_000, 50_005), rel=0.05)


def reference_clipped_stats(amounts):
    inliers, iterations = amounts, 0
    while iterations < 10:
        mean, max_deviation = (
            statistics.fmean(inliers),
            4 * statistics.pstdev(inliers) + 0.001,
        )
        next_inliers = [
            amount for amount in inliers if abs(amount - mean) <= max_deviation
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        len(inliers),
        len(amounts) - len(inliers),
        min(inliers),
        max(inliers),
        statistics.fmean(inliers),
        iterations,
    )


def test_sigma_clipping_matches_reference(spark, tmp_path, at_any_scale):
    rng = random.Random(4)
    amounts_by_zone = {
        1: [round(rng.lognormvariate(3, 1), 2) for _ in range(3_000)] + [-4e5, 9e5],
        2: [10.0, 11.0] * 50 + [8.0**power for power in range(2, 16)],
        3: [10.0, 10.01] * 500 + [10.5, 1e9, 1e12, 1e15],
        4: [393_023.11] * 1_000 + [393_023.12],
        5: [0.1] * 99 + [0.1005],
        6: [-5.0],
        8: [float(amount) for amount in range(10, 70)] + [1e160],
        9: [float(amount) for amount in range(10, 70)] + [1.7e308, -1e200],
    }
    trips = [
        make_trip(None, pulocationid=zone, total_amount=amount)
        for zone in [*amounts_by_zone, 7, None]
        for amount in amounts_by_zone.get(zone, [] if zone else [1.0])
        + NON_FINITE_VALUES
    ]
    expected = [
        (zone, *reference_clipped_stats(values))
        for zone, values in amounts_by_zone.items()
    ]
    assert {0, 1, 10} <= {row[-1] for row in expected}
    tables = write_tables(tmp_path, trip_records=trips)
    assert_same_rows(amount_limits_by_zone(spark, tables), expected)


def make_trips_with_fare_outliers(month, count, outlier_fare):
    """Generate trips priced by a fixed linear formula, with a synthetic outlier every tenth trip."""
    rng = random.Random(month)
    pickup = datetime(2024, month, 10)
    trips = []
    for index in range(count):
        miles = rng.uniform(0.3, 20)
        minutes = rng.uniform(2, 90)
        fare = 3 + 2.5 * miles + 0.5 * minutes if index % 10 else outlier_fare
        dropoff = pickup + timedelta(minutes=minutes)
        trips.append(
            make_trip(
                pickup.isoformat(),
                tpep_dropoff_datetime=dropoff,
                trip_distance=miles,
                fare_amount=fare,
            )
        )
    return trips


def test_fare_outliers_are_flagged_without_affecting_predictions(spark, tmp_path):
    training_trips = make_trips_with_fare_outliers(
        1, 300, 4e5
    ) + make_trips_with_fare_outliers(2, 300, -70.0)
    training_trips += [make_trip(trip_distance=30.0, fare_amount=0.0)] * 300
    invalid_trips = [
        make_trip("2024-03-01T00:00", **overrides)
        for overrides in (
            {"fare_amount": NAN},
            {"trip_distance": 0.0},
            {"trip_distance": 200.5},
            {"tpep_dropoff_datetime": datetime(2024, 3, 1)},
            {"tpep_dropoff_datetime": datetime(2024, 3, 1, 3, 0, 0, 1)},
        )
    ]
    predictions = []
    for outlier_fare in (1e6, -20.0):
        trips = (
            training_trips
            + invalid_trips
            + make_trips_with_fare_outliers(3, 100, outlier_fare)
        )
        tables = write_tables(tmp_path / str(outlier_fare), trip_records=trips)
        scored_trips = sorted(rows(fare_model_junk_flags(spark, tables)))
        assert len(scored_trips) == 100
        for *_, fare, predicted, is_outlier in scored_trips:
            assert is_outlier == (fare == outlier_fare)
            assert is_outlier or predicted == pytest.approx(fare, rel=0.03)
        predictions.append([row[-2] for row in scored_trips])
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fare_model_halves_median_baseline_error(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    training_filter = (
        "tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-03-01'"
    )
    ((median_fare,),) = sql_rows(
        f"SELECT median(fare_amount) FROM trip_records WHERE {training_filter}", tables
    )
    scored_trips = rows(
        fare_model_junk_flags(spark, tables).select("fare_amount", "expected_fare")
    )
    model_error = statistics.median(
        abs(fare - predicted) for fare, predicted in scored_trips
    )
    assert (
        model_error
        <= statistics.median(abs(fare - median_fare) for fare, _ in scored_trips) / 2
    )
