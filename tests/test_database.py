"""Tests for JDBC reads, loads and transactions against an embedded, in-process database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.readwriter import DataFrameWriter

from martwright.export.targets import DatabaseTarget
from martwright.plans.taxi.marts import TAXI_ZONES
from martwright.sources.jdbc import Database, TableName
from martwright.sources.tables import SCHEMAS
from tests.building import make_edge_case_tables
from tests.comparing import assert_same_rows

TABLE = TableName("Some Schema", 'the "users"')
USERS = [
    *make_edge_case_tables()["app_users"],
    (2**63 - 1, "x" * 40_000, None, None, None),
]


@pytest.fixture
def database(spark, frame):
    database = Database.embedded(spark)
    users_df = frame(SCHEMAS["app_users"], USERS)
    database.create_table(TABLE, dict(users_df.dtypes))
    database.reload(TABLE, users_df)
    return database


@pytest.mark.parametrize(("rows_per_reader", "readers"), [(1_000, 1), (30, 3), (1, 8)])
def test_partitioned_read_returns_each_row_once(database, rows_per_reader, readers):
    result_df = database.read(TABLE, "id", rows_per_reader)
    assert result_df.rdd.getNumPartitions() == readers
    assert_same_rows(result_df, USERS)


def test_reload_recovers_from_duplicates_caused_by_task_retry(
    frame, database, monkeypatch
):
    original_save = DataFrameWriter.save
    saves_per_attempt = iter([2, 1])

    def save_with_task_retry(writer):
        for _ in range(next(saves_per_attempt)):
            original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", save_with_task_retry)
    database.reload(TABLE, frame(SCHEMAS["app_users"], USERS[:5]))
    assert_same_rows(database.read(TABLE), USERS[:5])


def test_publish_rolls_back_on_constraint_violation(spark, frame):
    target = DatabaseTarget(Database.embedded(spark))

    def publish(zones):
        target.prepare([TAXI_ZONES])
        mart_df = frame(SCHEMAS["zone_lookup"], zones).toDF(*TAXI_ZONES.columns)
        target.load({"taxi_zones": mart_df}, "r")
        target.publish([TAXI_ZONES], "r")

    publish([(1, "a", "b", None)])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        publish([(2, "c", "d", None)] * 2)
    assert_same_rows(
        target.published([TAXI_ZONES])["taxi_zones"], [(1, "a", "b", None)]
    )


def test_repr_omits_credentials(spark):
    # The URL and password are dummy test values.
    url = "jdbc:postgresql://db.example/x?password=tiger"
    database = Database(spark, url, {"password": "tiger"})
    assert "tiger" not in repr(database)
