"""Tests for column contracts and the raw layer. All malformed files are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from martwright.concurrency import map_concurrently
from martwright.export import Feed
from martwright.export.definition import Gate
from martwright.export.errors import IngestError
from martwright.export.raw import RawLayer
from martwright.plans.taxi.source import ZONE_FEED
from martwright.sources.contracts import ColumnContract, ContractColumn
from martwright.sources.landing import LandingZone
from tests.building import NAN, utc
from tests.comparing import assert_same_rows

FEED = Feed(
    "facts",
    "https://files.example/{period}",
    ColumnContract(
        [
            ContractColumn("Count", "n", "int"),
            ContractColumn("At", "at", "timestamp_ntz"),
        ]
    ),
    min_rows=1,
)
NOON = datetime(2024, 1, 1, 12)


@pytest.fixture
def raw(folder):
    return RawLayer(folder / "raw")


@pytest.fixture
def landing(folder):
    return LandingZone(folder / "landing")


@pytest.fixture
def deliver(frame, landing):
    def add_landing_file(url, rows, schema="count int, at timestamp_ntz"):
        landing.add_parquet(frame(schema, rows), url)
        return url

    return add_landing_file


@pytest.fixture
def gated_feed(spark):
    return replace(FEED, gates=[Gate("no_count", col("n").isNull(), max_percent=50)])


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("AT timestamp_ntz, extra string, COUNT bigint", (NOON, "x", 2)),
        ("count double, at string", (2.5, "2024-01-01 12:00:00")),
        ("count decimal(3,1), at timestamp", (Decimal("1.5"), utc("2024-01-01T12:00"))),
        ("count string, at string", ("2.0", "2024-01-01T12:00")),
    ],
)
def test_schema_drift_is_cast_to_contract(
    configure, raw, landing, deliver, schema, row
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    raw.ingest(
        FEED, [deliver("https://files.example/a", [row], schema)], landing.locate
    )
    assert_same_rows(raw.table("facts"), [(2, NOON, "a")])


@pytest.mark.parametrize(
    ("schema", "row", "column"),
    [
        ("count int", (1,), "At"),
        ("count string, at string", ("n/a", "never"), "Count"),
        ("count string", ("n/a",), "Count"),
        ("count bigint, at timestamp_ntz", (2**31, NOON), "Count"),
        ("count double, at timestamp_ntz", (NAN, NOON), "Count"),
        ("count int, at array<int>", (1, [1]), "At"),
    ],
)
def test_contract_error_reports_first_invalid_column(
    raw, landing, deliver, schema, row, column
):
    with pytest.raises(IngestError) as exc_info:
        raw.ingest(FEED, [deliver("bad", [row], schema)], landing.locate)
    assert exc_info.value.column == column
    assert raw.table("facts").isEmpty()
    assert raw.unlogged_folders() == []


@pytest.mark.parametrize("name", ["absent", "empty_folder", "truncated"])
def test_unreadable_file_is_rejected(raw, tmp_path: Path, name):
    (tmp_path / "empty_folder").mkdir()
    (tmp_path / "truncated").write_bytes(b"PAR1 and then the download broke off")
    with pytest.raises(IngestError, match=name):
        raw.ingest(FEED, [str(tmp_path / name)])


def test_ingest_stops_at_first_file_below_min_rows(raw, landing, deliver):
    urls = [
        deliver(name, [(1, NOON)] * size)
        for name, size in {"a": 3, "b": 2, "c": 3}.items()
    ]
    for _ in range(2):
        with pytest.raises(IngestError, match="cannot ingest b: it has 2 rows"):
            raw.ingest(replace(FEED, min_rows=3), urls, landing.locate)
    assert [(file.source_url, file.row_count) for file in raw.logged_files()] == [
        ("a", 3)
    ]
    assert raw.table("facts").count() == 3
    assert raw.unlogged_folders() == []


def test_retry_after_gate_failure_does_not_read_later_files(
    raw, landing, deliver, gated_feed
):
    def locate_spy(url):
        opened_urls.append(url)
        return landing.locate(url)

    opened_urls = []
    urls = [deliver("bad", [(None, NOON)]), deliver("sound", [(1, NOON)])]
    for _ in range(2):
        with pytest.raises(IngestError, match="cannot ingest bad: it fails no_count"):
            raw.ingest(gated_feed, urls, locate_spy)
    assert opened_urls == ["bad", "bad"]


@pytest.mark.parametrize(
    ("has_gates", "expected"), [(True, [1, 2, 3, 1]), (False, [3, 3, 1])]
)
def test_backfill_converts_files_concurrently(
    raw, landing, deliver, gated_feed, monkeypatch, has_gates, expected
):
    def map_concurrently_spy(spark, action, batch):
        batch_sizes.append(len(batch))
        return map_concurrently(spark, action, batch)

    batch_sizes = []
    monkeypatch.setattr("martwright.export.raw.map_concurrently", map_concurrently_spy)
    monkeypatch.setattr("martwright.export.raw.MAX_CONCURRENT_ACTIONS", 3)
    urls = [deliver(name, [(1, NOON)]) for name in "abcdefg"]
    raw.ingest(gated_feed if has_gates else FEED, urls, landing.locate)
    assert batch_sizes == expected
    assert [file.source_url for file in raw.logged_files()] == urls


@pytest.mark.parametrize(
    ("refused_rows", "reason"),
    [([], "it has 0 rows"), ([(None, None)] * 2, "it fails no_count")],
)
def test_gated_files_are_ingested_unfiltered_until_first_rejection(
    raw, landing, deliver, gated_feed, refused_rows, reason
):
    mixed_rows = [(1, NOON), (None, None)] * 2
    urls = [
        deliver(name, refused_rows if name in "df" else mixed_rows) for name in "abcdef"
    ]
    with pytest.raises(IngestError, match=f"cannot ingest d: {reason}"):
        raw.ingest(gated_feed, urls * 2, landing.locate)
    assert_same_rows(
        raw.table("facts"), [(*row, name) for name in "abc" for row in mixed_rows]
    )
    assert raw.unlogged_folders() == []


def test_logged_file_is_not_reingested_even_if_modified(raw, landing, deliver):
    raw.ingest(FEED, [deliver("a", [(1, NOON)])] * 2, landing.locate)
    RawLayer(raw.folder).ingest(FEED, [deliver("a", [(9, NOON)])], landing.locate)
    assert_same_rows(raw.table("facts"), [(1, NOON, "a")])


def test_stored_but_unlogged_file_is_ingested_once_after_restart(raw, landing, deliver):
    raw.create_table(FEED)
    orphaned_file = raw.store(FEED, deliver("a", [(1, NOON)]), landing.locate)
    assert raw.table("facts").isEmpty()
    RawLayer(raw.folder).ingest(FEED, ["a"], landing.locate)
    with pytest.raises(IngestError, match="logged it meanwhile"):
        raw.log(orphaned_file)
    assert raw.table("facts").count() == 1
    assert raw.unlogged_folders() == [orphaned_file.folder.path]


def test_same_filename_from_different_urls_is_not_deduplicated(raw, landing, deliver):
    urls = [
        deliver(f"https://{host}.example/a", [(1, NOON)]) for host in ("east", "west")
    ]
    raw.ingest(FEED, urls, landing.locate)
    assert raw.table("facts").count() == 2


def test_existing_table_rejects_contract_change(raw):
    raw.create_table(FEED)
    with pytest.raises(ValueError, match="another column contract"):
        raw.create_table(
            replace(FEED, contract=ColumnContract(FEED.contract.columns[:1]))
        )


def test_csv_lookup_is_read_by_column_name_and_ingested_once(raw, tmp_path: Path):
    first_csv = tmp_path / "zones.csv"
    second_csv = tmp_path / "newer.csv"
    header = b"Zone,extra,locationid,service_zone,Borough\r\n"
    first_csv.write_bytes(header + b'" a,""b\\",x,1,,N/A\r\nc,x,,"",d\r\n')
    second_csv.write_text("LocationID,Borough,Zone,service_zone\n5,e,f,g\n")
    for csv_path in (first_csv, second_csv):
        raw.ingest(ZONE_FEED, [str(csv_path)])
    assert_same_rows(
        raw.table("zones"), [(1, "N/A", ' a,"b\\', None), (None, "d", "c", None)]
    )


@pytest.mark.parametrize("body", ["one,a,b,c\n", "1,a,b,c\n2,a\n", "1,a,b,c,d\n"])
def test_malformed_csv_lookup_is_rejected(raw, tmp_path: Path, body):
    (tmp_path / "zones.csv").write_text(f"LocationID,Borough,Zone,service_zone\n{body}")
    with pytest.raises(IngestError):
        raw.ingest(ZONE_FEED, [str(tmp_path / "zones.csv")])
    assert raw.logged_files() == []
