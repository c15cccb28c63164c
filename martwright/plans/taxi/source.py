"""Schema contracts, feeds and readers for the trip files and the zone lookup."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from martwright.export.definition import Feed
from martwright.functions.temporal import DayRange
from martwright.sources.contracts import ColumnContract, ContractColumn
from martwright.sources.formats import read_csv
from martwright.sources.tables import read_table

# Maps source column names to their names and types in the raw layer.
TRIP_CONTRACT = ColumnContract(
    [
        ContractColumn("vendorid", "vendor_id", "bigint"),
        ContractColumn("tpep_pickup_datetime", "pickup_at", "timestamp_ntz"),
        ContractColumn("tpep_dropoff_datetime", "dropoff_at", "timestamp_ntz"),
        ContractColumn("passenger_count", "passenger_count", "int"),
        ContractColumn("trip_distance", "trip_distance_miles", "double"),
        ContractColumn("pulocationid", "pu_zone_id", "bigint"),
        ContractColumn("dolocationid", "do_zone_id", "bigint"),
        ContractColumn("payment_type", "payment_type", "int"),
        ContractColumn("fare_amount", "fare_amount", "double"),
        ContractColumn("tip_amount", "tip_amount", "double"),
        ContractColumn("total_amount", "total_amount", "double"),
    ]
)
ZONE_CONTRACT = ColumnContract(
    [
        ContractColumn("LocationID", "zone_id", "bigint"),
        ContractColumn("Borough", "borough", "string"),
        ContractColumn("Zone", "zone_name", "string"),
        ContractColumn("service_zone", "service_zone", "string"),
    ]
)

ZONE_FEED = Feed(
    "zones", "https://trips.example/zone_lookup.csv", ZONE_CONTRACT, read=read_csv
)
TRIP_FEED = Feed(
    "trips",
    "https://trips.example/tripdata_{period}.parquet",
    TRIP_CONTRACT,
    min_rows=1_000,
)

# Reporting months for the built-in queries. These are pinned and do not track the latest data.
JANUARY = "2024-01"
FEBRUARY = "2024-02"
MARCH = "2024-03"
APRIL = "2024-04"
PINNED_MONTHS = (JANUARY, FEBRUARY, MARCH)
PINNED_DAYS = DayRange.covering(PINNED_MONTHS)


def trip_urls(months: Iterable[str]) -> list[str]:
    """Return the trip file URLs for the given months."""
    return TRIP_FEED.urls(list(months))


def read_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all trip records, including ``source_url``, with the raw layer's column names."""
    return TRIP_CONTRACT.renamed(read_table(spark, sf_dir, "trip_records"))


def read_zones(
    spark: SparkSession, sf_dir: str, table: str = "zone_lookup"
) -> DataFrame:
    """Read one version of the zone lookup with the raw layer's column names."""
    return ZONE_CONTRACT.renamed(read_table(spark, sf_dir, table))


def read_raw(
    spark: SparkSession, sf_dir: str, lookup: str = "zone_lookup"
) -> dict[str, DataFrame]:
    """Read trips and zones as mart inputs, keyed by raw table name."""
    return {
        TRIP_FEED.table: read_trips(spark, sf_dir),
        ZONE_FEED.table: read_zones(spark, sf_dir, lookup),
    }
