"""Build small input tables for tests. All names, URLs and text values are synthetic."""

import json
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")

# Make small inputs behave like large tables: no broadcast joins, many partitions, and hot keys.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.martwright.hotKeyRows": "3",
}

EDGE_CASE_TEXTS = [
    "plain",
    "Plain",
    "plain ",
    " ",
    "N/A",
    "100%_'",
    'a, "quoted" one',
    "back\\slash\\",
    "two\nlines\r\n",
    "tab\tbell\x07unit\x1f",
    "caf\u00e9",
    "cafe\u0301",
    "\uffee",
    "\U0001f695" * 90,
]
EXTREME_IDS = [-(2**63), -1, 0, 2**62]


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def utc(iso_timestamp: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def trip_url(month: str) -> str:
    """Return the URL of a month's trip file."""
    return f"https://trips.example/tripdata_{month}.parquet"


def make_trip(pickup: str | None = "2024-01-10T12:00", **overrides: object) -> dict:
    """Build a default ``trip_records`` row from its pickup month's file, with optional overrides."""
    pickup_time = datetime.fromisoformat(pickup) if pickup else None
    return {
        "source_url": trip_url(pickup[:7] if pickup else "2024-01"),
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time and pickup_time + timedelta(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 1.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        **overrides,
    }


def make_zones(*ids: int | None) -> list[dict]:
    """Build valid ``zone_lookup`` rows for the given IDs."""
    return [
        {
            "locationid": id_,
            "borough": "Velmark",
            "zone": f"Zone {id_}",
            "service_zone": None,
        }
        for id_ in ids
    ]


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Convert rows to an Arrow table. Columns missing from a dict row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write all input tables to a source folder and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])),
            table_path(str(folder), name),
        )
    assert not tables, f"no such input tables: {list(tables)}"
    return str(folder)


def make_monthly_trips(rows_by_month: Mapping[str, int], seed: int = 1) -> list[dict]:
    """Generate publishable trips per monthly file, with some out-of-month dates and unknown zones."""
    rng = random.Random(seed)
    rows = []
    for month, count in rows_by_month.items():
        for _ in range(count):
            pickup_month = rng.choices([month, "2024-02", "2009-01"], [96, 3, 1])[0]
            rows.append(
                make_trip(
                    f"{pickup_month}-{rng.randint(1, 28):02d}T{rng.randrange(24):02d}:30",
                    source_url=trip_url(month),
                    pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
                    dolocationid=rng.choice([1, 2, 3, 99, None]),
                    payment_type=rng.choice([1, 1, 2, 6, 0, None]),
                    total_amount=rng.randint(-5_000, 90_000) / 1_000,
                )
            )
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate all input tables from small value sets, so nulls, ties and hot keys are common."""
    rng = random.Random(seed)
    return {
        **_make_edge_case_taxi_tables(rng),
        **_make_edge_case_log_tables(rng),
        **_make_edge_case_content_tables(rng),
        "api_requests": _with_duplicates(
            rng, [_random_request(rng, id_) for id_ in range(900)]
        ),
        "customer": [
            {"c_custkey": id_, "c_mktsegment": segment}
            for id_, segment in enumerate(["RETAIL", "retail ", "", "other", None])
        ],
        "orders": [
            {
                "o_orderkey": id_,
                "o_custkey": rng.choice([0, 0, 0, 1, 2, 3, 4, 77, None]),
                "o_totalprice": rng.choice([1.005, 2.5, -0.125, NAN, INF, None]),
                "o_orderdate": rng.choice(
                    [datetime(1995, 12, 31, 23, 59), datetime(1998, 1, 1), None]
                ),
            }
            for id_ in range(120)
        ],
    }


def _make_edge_case_taxi_tables(rng: random.Random) -> dict[str, list]:
    pickups = [
        None,
        "2023-12-31T23:59:59.999999",
        "2024-01-01T00:00",
        "2024-01-31T23:59:59.999999",
        "2024-02-29T12:00",
        "2024-03-10T02:30",
        "2024-03-31T23:59:59",
        "2024-04-01T00:00",
        "2024-06-15T08:00",
        "2071-01-01T00:00",
    ]
    urls = [trip_url(f"2024-0{month}") for month in range(1, 5)] + [
        "s3://b/é [1]_2024-01.parquet"
    ]
    zone_ids = [1, 1, 1, 2, 3, 4, 5, 6, 2**40, 99, None]
    amounts = [None, 0.0, 0.99, 1.0, 1.005, 2.5, 9.6, 16.0, -7.345, 1000.0, 120_000.004]
    trips = [
        make_trip(
            rng.choice(pickups),
            source_url=rng.choice(urls),
            vendorid=rng.choice([1, 1, 2, None]),
            passenger_count=rng.choice([None, 0.5, 1.5, 2.5, -0.6, 3.0]),
            trip_distance=rng.choice([None, 0.0, -1.2, 0.125, 25.0, 200.0, 200.01]),
            pulocationid=rng.choice(zone_ids),
            dolocationid=rng.choice([1, 2, 99, None]),
            payment_type=rng.choice([None, -1, 0, 1, 2, 3, 4, 5, 6, 7]),
            fare_amount=rng.choice(amounts),
            tip_amount=rng.choice(amounts),
            total_amount=rng.choice(amounts),
        )
        for _ in range(500)
    ]

    def make_zone_lookup() -> list[tuple]:
        ids = [1, 2, 2, 3, 4, 5, 7, 8, 8, 9, 10, 2**40, None, None]
        boroughs = ["Velmark", "Velmark", "Velmark", "velmark ", "N/A", "", None]
        names = [*EDGE_CASE_TEXTS, "", None]
        return [
            (id_, rng.choice(boroughs), name, rng.choice(names))
            for id_, name in zip(ids, rng.sample(names, len(ids)), strict=True)
        ]

    return {
        "trip_records": _with_duplicates(rng, trips),
        "zone_lookup": make_zone_lookup(),
        "zone_lookup_revised": make_zone_lookup()[1:],
    }


def _make_edge_case_log_tables(rng: random.Random) -> dict[str, list]:
    def make_rows_loaded_json() -> str | None:
        values = [0, 49, 50, 100, 100, 2**62, -3, 7.5, "12", None]
        marts = rng.sample(["taxi_zones", "zone_daily_stats", "payment_daily_stats"], 2)
        valid_json = json.dumps({mart: rng.choice(values) for mart in marts})
        return rng.choice(
            [valid_json] * 8
            + [valid_json[:-1], f"{valid_json} x", f"[{valid_json}]", "", None]
        )

    run_ids = [f"{rng.choice('aA')}{i:x}" for i in range(90)]
    status_probabilities = {
        "running": 0.9,
        "success": 0.8,
        "failed": 0.25,
        "Running": 0.05,
    }
    errors = [*EDGE_CASE_TEXTS, "", None]
    long_query = "SELECT " + "\U0001f695" * 160
    statements = [*EDGE_CASE_TEXTS, "", None, f"{long_query}1", f"{long_query}2"]
    statements += ["plain"] * 9 + ["from PG_Stat_x", "pg\ncatalog", "pgstat"]
    return {
        "run_events": _with_duplicates(
            rng,
            [
                (
                    run_id,
                    _random_timestamp(rng),
                    status,
                    make_rows_loaded_json(),
                    rng.choice(errors),
                )
                for run_id in run_ids
                for status, probability in status_probabilities.items()
                if rng.random() < probability
            ],
        ),
        "db_sessions": [
            (
                pid,
                _random_timestamp(rng),
                rng.choice(
                    ["postgres", "postgres", "postgres", "Postgres", "postgres ", None]
                ),
                rng.choice(["pool", "pool", "Pool", "", " ", "(unnamed)", None]),
                rng.choice(["idle", "active", "", "-", None]),
            )
            for pid in range(300)
        ],
        "statement_log": [
            (
                _random_timestamp(rng),
                rng.choice(statements),
                rng.choice([0.005, 0.05, 1.125, 2.675, 9e9, NAN, INF, None]),
                rng.choice([0, 5, 2**40, None]),
            )
            for _ in range(150)
        ],
    }


def _make_edge_case_content_tables(rng: random.Random) -> dict[str, list]:
    author_ids = [1, 1, 1, 1, 2, 3, 4, 5, *EXTREME_IDS]
    article_ids = [*range(10, 130, 2), -5, 2**61]
    roles = ["member", "member", "guest", "Guest", "guest ", "editor", "", None]
    changes = [
        (
            change_id,
            rng.choice([7, change_id // 2, change_id // 2, change_id // 2]),
            _random_timestamp(rng),
            rng.choice(["insert"] * 4 + ["update"] * 7 + ["delete", "DELETE"]),
            rng.choice([*article_ids, *[12] * 30, 11, None]),
            rng.choice([*EDGE_CASE_TEXTS, "", None]),
            rng.choice([*author_ids, 404, None, None]),
            rng.choice([True, False, None]),
            rng.choice([_random_timestamp(rng), None]),
        )
        for change_id in range(-20, 280)
    ]
    users = [
        (
            rng.choice([*range(1, 25), *EXTREME_IDS, None, None]),
            rng.choice([*EDGE_CASE_TEXTS, "", None]),
            rng.choice([date(1969, 12, 31), date(1970, 1, 1), date(1899, 5, 5), None]),
            rng.choice([True, False, None]),
            rng.choice(roles),
        )
        for _ in range(60)
    ]
    return {
        "authors": [
            (id_, rng.choice(EDGE_CASE_TEXTS[:6]))
            for id_ in [*range(1, 9), *EXTREME_IDS]
        ],
        "articles": [
            (
                id_,
                rng.choice([*EDGE_CASE_TEXTS, ""]),
                rng.choice([*author_ids, 404]),
                rng.random() < 0.6,
                _random_timestamp(rng),
            )
            for id_ in article_ids
        ],
        "article_changes": _with_duplicates(rng, changes),
        "app_users": _with_duplicates(rng, users),
        "app_roles": [
            ("member", 'The "member"'),
            ("guest", None),
            ("editor", "Editor"),
            ("editor", "Editor"),
            ("", "Blank"),
            (None, "Not set"),
        ],
    }


def _random_request(rng: random.Random, request_id: int) -> dict:
    roles = ["admin", "analyst", "ops", "kiosk", "underage_user", "Admin", "", None]
    tables = [
        "taxi_zones",
        "zone_daily_stats",
        "payment_daily_stats",
        "export_runs",
        "users",
    ]
    random_case = (
        rng.choice(roles),
        rng.choice([*tables, "roles", "stage_taxi_zones", None]),
        rng.choice(
            ["select", *["aggregate"] * 2, "insert", "update", "delete", "SELECT", None]
        ),
    )
    common_cases = [
        ("kiosk", "taxi_zones", "select"),
        ("underage_user", "users", "insert"),
    ]
    role, table, op = rng.choice([*common_cases, *[random_case] * 6])
    field_lists = [
        None,
        [],
        ["zone_id", "borough"],
        ["service_zone"],
        ["id", "dob", "id"],
        ["name"],
        [None],
    ]
    return {
        "request_id": request_id,
        "requested_at": _random_timestamp(rng),
        "app": rng.choice(["portal", "Portal", None]),
        "role": role,
        "borough_claim": rng.choice(
            ["Velmark", "Velmark", "velmark ", "Vel%", "", None]
        ),
        "user_id_claim": rng.choice(
            [500, 500, 500, 501, 502, 3, 7, *EXTREME_IDS, None]
        ),
        "op": op,
        "target_table": table,
        "field_names": rng.choice(field_lists),
        "new_id": rng.choice([3, 999, None]),
        "new_dob": rng.choice([date(2012, 2, 29), date(2013, 1, 1), None]),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    timestamps = [
        "1969-12-31T23:59:59.5",
        "2023-06-30T23:59:59.999999",
        "2023-07-01T00:00",
        "2024-03-30T00:00",
        "2024-03-30T00:00:00.05",
        "2024-03-30T00:00:00.099999",
        "2024-03-30T23:30",
        "2024-11-03T05:30",
        "2024-11-03T06:30",
    ]
    return utc(rng.choice(timestamps))


def _with_duplicates(rng: random.Random, rows: list) -> list:
    """Return the rows in random order, with some duplicated and one duplicated many times."""
    all_rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )
    rng.shuffle(all_rows)
    return all_rows
