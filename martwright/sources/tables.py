"""Input tables, each stored as ``<name>.parquet`` in a source folder (``sf_dir``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources.folders import Folder
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.store import UNPARTITIONED, Snapshot, StoredTable, TableStore

SCHEMAS = {
    "trip_records": """
        source_url string, vendorid bigint, tpep_pickup_datetime timestamp_ntz,
        tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double,
        store_and_fwd_flag string, pulocationid bigint, dolocationid bigint, payment_type bigint,
        fare_amount double, tip_amount double, tolls_amount double, total_amount double""",
    "zone_lookup": "locationid bigint, borough string, zone string, service_zone string",
    "zone_lookup_revised": "locationid bigint, borough string, zone string, service_zone string",
    "run_events": """
        run_id string, written_at timestamp, status string, rows_loaded string, error string""",
    "db_sessions": """
        pid bigint, sampled_at timestamp, datname string, application_name string, state string""",
    "statement_log": "executed_at timestamp, query_text string, exec_ms double, row_count bigint",
    "authors": "id bigint, name string",
    "articles": """
        id bigint, title string, author_id bigint, is_published boolean, created_at timestamp""",
    "article_changes": """
        change_id bigint, mutation_id bigint, requested_at timestamp, op string, article_id bigint,
        title string, author_id bigint, is_published boolean, created_at timestamp""",
    "app_users": "id bigint, name string, dob date, is_public boolean, role string",
    "app_roles": "role string, label string",
    "api_requests": """
        request_id bigint, requested_at timestamp, app string, role string, borough_claim string,
        user_id_claim bigint, op string, target_table string, field_names array<string>,
        new_id bigint, new_dob date""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey bigint, c_acctbal double,
        c_mktsegment string""",
}


def table_path(sf_dir: str, name: str) -> str:
    """Return the path of a table, which is a Parquet file or a folder of Parquet files."""
    return f"{sf_dir}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(sf_dir, name))


def create_working_copy(
    spark: SparkSession, sf_dir: str, *table_names: str
) -> TableStore:
    """Create a scratch store initialized with the given input tables, without copying their files.

    Jobs can modify the tables in the store without affecting the source folder.
    """
    store = TableStore(create_scratch_folder(spark, "tables"))
    source_dir = Folder(spark, sf_dir).path
    tables = {
        name: StoredTable(
            StructType.fromDDL(SCHEMAS[name]),
            {UNPARTITIONED: table_path(source_dir, name)},
        )
        for name in table_names
    }
    store.commit(Snapshot(spark), tables)
    return store
