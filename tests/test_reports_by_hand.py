"""Tests for reports on small inputs, with expected results computed by hand rather than by SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.plans.consumers import requests
from martwright.plans.exports.orders import export_second_source
from martwright.plans.monitoring import runs
from martwright.plans.monitoring.connections import connections_by_state
from martwright.plans.monitoring.statements import top_statements
from martwright.plans.taxi.lookup import zone_lookup_changes
from martwright.plans.taxi.quality import mart_reconciliation, stray_rows_by_file
from martwright.streaming.live import live_top_statements
from tests.building import NAN, make_trip, trip_url, utc, write_tables, make_zones
from tests.comparing import assert_same_rows, rows

NOON = utc("2024-03-30T12:00")


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_request(role, op, table, **overrides):
    return {
        "role": role,
        "op": op,
        "target_table": table,
        "requested_at": NOON,
        **overrides,
    }


def make_duplicated_request_log(api_requests):
    return [
        {"request_id": index, **request} for index, request in enumerate(api_requests)
    ] * 2


def run(run_id, start, status=None, end=None, rows_loaded=None, error=None):
    """Build the ledger events for one run on 2024-03-30."""
    started_at, ended_at = (utc(f"2024-03-30T{time}") for time in (start, end or start))
    events = [
        (run_id, started_at, "running", None, None),
        (run_id, ended_at, status, rows_loaded, error),
    ]
    return events[: 2 if status else 1]


def test_authorization_returns_first_matching_verdict(report):
    restricted_fields = {"field_names": ["zone_id", "service_zone"]}
    cases = [
        (
            make_request(
                "analyst", "select", "zone_daily_stats", field_names=["anything"]
            ),
            "allowed",
        ),
        (make_request("analyst", "aggregate", "payment_daily_stats"), "allowed"),
        (make_request("ops", "select", "export_runs"), "allowed"),
        (
            make_request(
                "kiosk", "select", "taxi_zones", borough_claim="", field_names=[]
            ),
            "allowed",
        ),
        (
            make_request(
                "underage_user", "insert", "users", user_id_claim=0, field_names=["dob"]
            ),
            "allowed",
        ),
        (make_request("admin", "delete", "users"), "allowed"),
        (make_request(None, "select", "taxi_zones"), "anonymous"),
        (make_request("analyst", "select", "export_runs"), "no_table"),
        (make_request("ops", "delete", "zone_daily_stats"), "no_table"),
        (make_request("Admin", "select", "users"), "no_table"),
        (make_request("admin", "select", None), "no_table"),
        (make_request("admin", None, "users"), "no_operation"),
        (
            make_request("kiosk", "aggregate", "taxi_zones", **restricted_fields),
            "no_operation",
        ),
        (
            make_request("kiosk", "select", "taxi_zones", **restricted_fields),
            "no_column",
        ),
        (
            make_request(
                "kiosk", "select", "taxi_zones", borough_claim="x", field_names=[None]
            ),
            "no_column",
        ),
        (
            make_request("underage_user", "insert", "users", field_names=["name"]),
            "no_column",
        ),
        (make_request("kiosk", "select", "taxi_zones", user_id_claim=1), "no_claim"),
    ]
    api_requests, verdicts = zip(*cases, strict=True)
    result = report(
        requests.authorize_requests,
        api_requests=make_duplicated_request_log(api_requests),
    )
    assert_same_rows(result, enumerate(verdicts))


def test_kiosk_gets_first_four_zones_with_exact_borough_match(report):
    lookup = [
        (9, "V", "b"),
        (1, "V", None),
        (5, "V", "a"),
        (4, "V", "b"),
        (6, "V", "Z"),
    ]
    lookup.append((2, "v", "A"))
    api_requests = [
        make_request("kiosk", "select", "taxi_zones", borough_claim=claim)
        for claim in ("V", "%", None)
    ]
    responses = report(
        requests.kiosk_zone_lists,
        api_requests=make_duplicated_request_log(
            [*api_requests, make_request("analyst", "select", "taxi_zones")]
        ),
        zone_lookup=[(*zone, "hidden") for zone in lookup],
    )
    expected_zones = [(6, "Z", "V"), (5, "a", "V"), (4, "b", "V"), (9, "b", "V")]
    assert_same_rows(
        responses, [(0, True, expected_zones), (1, True, []), (2, False, None)]
    )


def test_app_metrics_and_grant_usage_deduplicate_requests(report):
    midnight = utc("2024-03-31T00:00")
    request_log = make_duplicated_request_log(
        [
            make_request("ops", "select", "export_runs", app="board", user_id_claim=1),
            make_request("ops", "select", "users", app="board", user_id_claim=1),
            make_request("ops", "select", "export_runs", app="board", user_id_claim=2),
            make_request(
                "ops", "select", "export_runs", app="board", requested_at=midnight
            ),
            make_request("kiosk", "select", "taxi_zones"),
        ]
    )
    assert_same_rows(
        report(requests.request_metrics_by_app, api_requests=request_log),
        [
            (date(2024, 3, 30), "board", "ops", "select", 3, 1, 2),
            (date(2024, 3, 31), "board", "ops", "select", 1, 0, 0),
            (date(2024, 3, 30), None, "kiosk", "select", 1, 1, 0),
        ],
    )
    usage = rows(report(requests.grant_usage, api_requests=request_log))
    assert len(usage) == 25 + 6 + 2 + 1 + 2
    used_grants = [row for row in usage if row[3:] != (0, None)]
    assert used_grants == [("ops", "export_runs", "select", 3, midnight)]


def test_caller_sees_public_and_own_rows(report):
    users = [
        (1, True),
        (1, False),
        (1, False),
        (2, None),
        (None, True),
        (None, False),
        (4, False),
    ]
    api_requests = [
        make_request("underage_user", "delete", None, user_id_claim=id_)
        for id_ in (1, 2, 3, None)
    ]
    audit = report(
        requests.user_visibility_audit,
        api_requests=make_duplicated_request_log(
            [*api_requests, make_request("admin", "select", "users", user_id_claim=4)]
        ),
        app_users=[{"id": id_, "is_public": is_public} for id_, is_public in users],
    )
    assert_same_rows(audit, [(1, 4, 2), (2, 3, 1), (3, 2, 0)])


def test_row_drop_baseline_is_last_successful_run_with_mart_count(report):
    loads = [
        ("a", "success", '{"taxi_zones": 100, "zone_daily_stats": 9}'),
        ("b", "success", '{"taxi_zones": 50}'),
        ("c", "failed", '{"taxi_zones": 1}'),
        ("d", "success", '{"taxi_zones": 1},"x": 2'),
        ("e", "success", '{"taxi_zones": 24, "zone_daily_stats": 0}'),
        ("f", "success", '{"zone_daily_stats": -1}'),
    ]
    events = [
        event
        for id_, status, counts in loads
        for event in run(id_, "12:00", status, None, counts)
    ]
    assert_same_rows(
        report(runs.ledger_row_drops, run_events=events),
        [
            ("e", "taxi_zones", NOON, "b", 50, 24),
            ("e", "zone_daily_stats", NOON, "a", 9, 0),
        ],
    )


def test_run_reports_on_small_ledger(report):
    def make_timestamp(time):
        return utc(f"2024-03-30T{time}")

    events = [
        *run("a", "00:00:00", "failed", "00:00:01.249999", error="\U0001f695" * 81),
        *run("b", "00:00:00.000001"),
        *run("c", "01:00:00", "success", "01:00:01.25", "{}"),
        *run("d", "01:00:00", "failed", "00:59:59.95", error=""),
        ("never started", NOON, "success", None, None),
    ]
    assert_same_rows(
        report(runs.recent_runs_report, run_events=events * 2),
        [
            (1, "c", "success", make_timestamp("01:00"), Decimal("1.3"), "{}", None),
            (2, "d", "failed", make_timestamp("01:00"), Decimal("-0.1"), None, ""),
            (3, "b", "running", make_timestamp("00:00:00.000001"), None, None, None),
            (
                4,
                "a",
                "failed",
                make_timestamp("00:00"),
                Decimal("1.2"),
                None,
                "\U0001f695" * 80,
            ),
        ],
    )
    assert rows(report(runs.runs_in_window, run_events=events * 2)) == [(3,)]
    assert_same_rows(
        report(runs.export_outages, run_events=events),
        [
            ("c", make_timestamp("01:00:01.25"), make_timestamp("00:00"), 2, 1),
            (None, None, make_timestamp("01:00"), 1, 0),
        ],
    )


def test_connections_are_grouped_by_normalized_labels_and_ranked_per_poll(report):
    app_states = [
        (None, None),
        ("", "-"),
        ("(unnamed)", None),
        (" ", ""),
        ("b", "idle"),
        ("B", "idle"),
    ]
    sessions = [
        (pid, NOON, "postgres", *labels) for pid, labels in enumerate(app_states)
    ]
    assert_same_rows(
        report(
            connections_by_state,
            db_sessions=[*sessions, (9, NOON, "Postgres", "b", "idle")],
        ),
        [
            (NOON, "(unnamed)", "-", 3, 1),
            (NOON, " ", "", 1, 2),
            (NOON, "B", "idle", 1, 3),
            (NOON, "b", "idle", 1, 4),
        ],
    )


@pytest.mark.parametrize("query", [top_statements, live_top_statements])
def test_large_durations_sum_exactly_and_excluded_statements_do_not_overflow(
    report, query
):
    calls = [
        ("slow", 2e18),
        ("slow", 0.25),
        ("slow", NAN),
        ("pg_stat", 1e300),
        ("zz", 1e300),
    ]
    log = [
        (NOON, sql, duration, None)
        for sql, duration in calls + [(str(n), None) for n in range(14)]
    ]
    total = Decimal("2000000000000000000.3")
    mean = Decimal("1000000000000000000.13")
    assert min(rows(report(query, statement_log=log))) == (
        1,
        3,
        total,
        mean,
        None,
        "slow",
    )


def test_marts_reconcile_with_unknown_zones_but_not_duplicate_zones(report):
    trips = [make_trip(pulocationid=zone, total_amount=0.004) for zone in (1, 99, None)]
    trips += [
        make_trip("2024-01-11T00:00", pulocationid=2),
        make_trip("2024-01-12T00:00", total_amount=None),
    ]
    assert_same_rows(
        report(
            mart_reconciliation, trip_records=trips, zone_lookup=make_zones(1, 2, 2)
        ),
        [
            (date(2024, 1, 10), 3, 1, 2, Decimal("0.01"), 0, Decimal("0.01"), True),
            (date(2024, 1, 11), 1, 2, 0, 12, 24, 0, False),
            (date(2024, 1, 12), 1, 1, 0, 0, 0, 0, True),
        ],
    )


def test_rows_are_classified_at_month_and_date_range_boundaries(report):
    pickups = {
        "no_pickup": [None, None],
        "before": ["2009-01-01T00:00", "2023-12-31T23:59:59"],
        "own_month": ["2024-01-01T00:00", "2024-01-31T23:59:59"],
        "other_month": ["2024-02-01T00:00", "2024-03-31T23:59:59"],
        "after": ["2024-04-01T00:00", "2025-01-05T00:00"],
    }
    url = trip_url("2024-01")
    trips = [
        make_trip(pickup, source_url=url)
        for bounds in pickups.values()
        for pickup in bounds
    ]
    expected = [
        (
            url,
            placement,
            2,
            *(pickup and datetime.fromisoformat(pickup) for pickup in bounds),
        )
        for placement, bounds in pickups.items()
    ]
    assert_same_rows(report(stray_rows_by_file, trip_records=trips), expected)


def test_lookup_diff_reports_most_severe_change_per_zone(report):
    revised = [
        *make_zones(1, 3, 3, 6, None),
        (4, "Elsewhere", "Renamed", None),
        (5, "Velmark", "", None),
    ]
    trips = [
        make_trip(pulocationid=2),
        make_trip(pulocationid=2),
        make_trip("2023-01-01T00:00", pulocationid=4),
    ]
    changes = report(
        zone_lookup_changes,
        zone_lookup=make_zones(1, 2, 3, 4, 5),
        zone_lookup_revised=revised,
        trip_records=trips,
    )
    assert sorted(rows(changes)) == [
        (2, "removed", 1, 0, 2),
        (3, "repeated", 1, 2, 0),
        (4, "moved", 1, 1, 0),
        (5, "relabelled", 1, 1, 0),
        (6, "added", 0, 1, 0),
    ]


def test_orders_are_exported_by_segment_and_day(report):
    year_end = datetime(1995, 12, 31, 23)
    new_year = datetime(1996, 1, 1)
    orders = [
        (1, 2e18, year_end),
        (1, 0.005, year_end),
        (2, NAN, new_year),
        (3, None, new_year),
    ]
    orders += [(404, 5.0, year_end), (None, 5.0, year_end), (1, 5.0, None)]
    published = report(
        export_second_source,
        orders=[
            (key, customer_key, "O", price, ordered_at, "")
            for key, (customer_key, price, ordered_at) in enumerate(orders)
        ],
        customer=[
            (key, "", 0, 0.0, segment)
            for key, segment in [(1, "A"), (2, None), (3, "other")]
        ],
    )
    assert_same_rows(
        published,
        [
            ("A", year_end.date(), 2, Decimal("2000000000000000000.01")),
            ("other", new_year.date(), 2, 0),
        ],
    )
