"""Tests for exact arithmetic, date, timestamp and text helpers."""

import random
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit

from martwright.functions.exact import (
    merge_totals,
    exact_total,
    finalize_ratio_mean,
    sum_ratios,
    finalize_sum,
    to_decimal,
)
from martwright.functions.logic import all_of, any_of, first_matching_condition
from martwright.functions.temporal import (
    DayRange,
    timestamp_literal,
    to_utc_date,
    utc_midnight,
    to_utc_timestamp_ntz,
)
from martwright.functions.text import to_json_object, extract_json_integers
from tests.building import INF, NAN, utc
from tests.comparing import assert_same_rows, rows


def compute_sums(df, *group_cols, agg_fn=exact_total, places=18):
    totals_df = df.groupBy(*group_cols).agg(agg_fn("value").alias("total"))
    return totals_df.select(*group_cols, finalize_sum("total", places))


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum_of_float_reprs(frame, partitions):
    rng = random.Random(3)
    values = [
        (
            rng.randrange(40),
            round(rng.uniform(-1, 1) * 10 ** rng.randint(-2, 14), rng.randint(0, 18)),
        )
        for _ in range(4_000)
    ]
    expected = defaultdict(Decimal)
    with localcontext(Context(prec=60, rounding=ROUND_HALF_UP)):
        for group, value in values:
            expected[group] += Decimal(repr(value)).quantize(Decimal("1e-18"))
    partitioned_df = frame("group int, value double", values).repartition(partitions)
    assert_same_rows(compute_sums(partitioned_df, "group"), expected.items())


def test_exact_sum_skips_nulls_and_returns_null_for_all_null_group(frame):
    df = frame("group int, value double", [(1, 0.1), (1, None), (1, 0.2), (2, None)])
    assert_same_rows(compute_sums(df, "group"), [(1, Decimal("0.3")), (2, None)])


@pytest.mark.parametrize("value", [NAN, INF, -INF, 1e300])
def test_exact_sum_rejects_non_finite_and_out_of_range_values(frame, value):
    with pytest.raises(Exception, match="cannot be computed"):
        compute_sums(frame("value double", [(1.0,), (value,)])).collect()


def test_large_sums_are_exact_and_truncated_towards_zero(frame):
    groups = {
        "2000000000000000000.25": [2e18, 0.25],
        "12299999999999999999999.999": [1.23e22, -1e-9],
        "-12299999999999999999999.999": [-1.23e22, 1e-9],
        "19800000000000000000": [9.9e17] * 20,
        "-1234567890123.5": [5e26, -5e26, -1234567890123.5],
    }
    values = [
        (total, value)
        for total, group_values in groups.items()
        for value in group_values
    ]
    result_df = compute_sums(
        frame("group string, value double", values), "group", places=3
    )
    assert_same_rows(result_df, [(total, Decimal(total)) for total in groups])


def test_large_ratio_is_included_when_mean_does_not_overflow(frame):
    large_ratio_df = frame("value double", [(-3e10 - 0.5,)]).agg(
        sum_ratios("value").alias("total")
    )
    large_count_df = large_ratio_df.selectExpr(
        "struct(0 AS whole, 0.5 AS fraction, 999999999 AS count, 0 AS broken)"
    )
    merged_df = large_ratio_df.union(large_count_df).agg(
        merge_totals("total").alias("total")
    )
    assert rows(merged_df.select(finalize_ratio_mean("total"))) == [(Decimal(-30),)]


def test_mean_of_repeating_decimals_rounds_half_away_from_zero(frame):
    ratios = [1 / 3, 1 / 3, 1 / 3, 0.0002]
    df = frame(
        "sign int, ratio double", [(s, s * r) for s in (1, -1) for r in ratios * 1_000]
    )
    totals_df = df.groupBy("sign").agg(sum_ratios("ratio").alias("total"))
    means_df = totals_df.select(
        "sign", finalize_ratio_mean("total").cast("decimal(6,4)")
    )
    assert_same_rows(means_df, [(1, Decimal("0.2501")), (-1, Decimal("-0.2501"))])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = frame("value decimal(10,3)", [(Decimal("99.995"),)])
    with pytest.raises(Exception, match="overflows"):
        df.select(to_decimal(col("value"), "decimal(4,2)")).collect()


@pytest.mark.parametrize(
    ("periods", "start", "end"),
    [
        (["2024-12"], date(2024, 12, 1), date(2025, 1, 1)),
        (["2023-02"], date(2023, 2, 1), date(2023, 3, 1)),
        (["2024-03", "2024-01"], date(2024, 1, 1), date(2024, 4, 1)),
        (["2023", "2024"], date(2023, 1, 1), date(2025, 1, 1)),
    ],
)
def test_date_range_covers_periods_including_gaps(periods, start, end):
    assert DayRange.covering(periods) == DayRange(start, end)


@pytest.mark.parametrize(
    "periods", [[], ["2024-13"], ["latest"], ["2024-1"], "2024-01"]
)
def test_date_range_rejects_invalid_periods(periods):
    with pytest.raises(ValueError):
        DayRange.covering(periods)


def test_utc_conversions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    timestamp = timestamp_literal(utc("1969-12-31T23:59:59.999999"))
    day = to_utc_date(timestamp)
    assert rows(
        spark.range(1).select(day, utc_midnight(day), to_utc_timestamp_ntz(timestamp))
    ) == [
        (
            date(1969, 12, 31),
            utc("1969-12-31T00:00"),
            datetime(1969, 12, 31, 23, 59, 59, 999_999),
        )
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2024, 1, 1))


def test_condition_helpers_handle_empty_lists_and_nulls(spark):
    null_condition = lit(None).cast("boolean")
    first_match = first_matching_condition(
        {"unknown": null_condition, "a": lit(True), "b": lit(True)}
    )
    assert rows(spark.range(1).select(all_of([]), any_of([]), first_match)) == [
        (True, False, "a")
    ]


def test_to_json_object_preserves_nulls_and_uses_minimal_escaping(frame):
    row = ('"\\\x1f\né/', {"a": None}, None)
    df = frame("text string, inner struct<a:int>, gone int", [row])
    assert rows(df.select(to_json_object("*"))) == [
        ('{"text":"\\"\\\\\\u001F\\né/","inner":{"a":null},"gone":null}',)
    ]


def test_extracts_only_integers_from_well_formed_json_objects(frame):
    cases = {
        '{"b": "x", "a": -1}': -1,
        '{"a": "1"}': None,
        '{"a": 1.5}': None,
        '{"a": true}': None,
        '{"A": 1}': None,
        '[{"a": 1}]': None,
        '{"a": 1, "b":': None,
        '{"a": 1} and more': None,
        '{"a": 1}}': None,
        '{"a": 1},"x": 2': None,
        '{"a": 1},"is_whole": true}': None,
        '{"a": 1}]': None,
        "{'a': 1}": None,
        None: None,
    }
    df = frame("text string", [(text,) for text in cases])
    assert_same_rows(
        df.select("text", extract_json_integers(col("text"), "ab")["a"]), cases.items()
    )
