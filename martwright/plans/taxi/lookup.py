"""Review changes in a new version of the zone lookup before rebuilding the raw layer with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from martwright.functions.logic import first_matching_condition
from martwright.functions.temporal import DayRange
from martwright.plans.taxi.marts import filter_trips_by_pickup_date
from martwright.plans.taxi.source import PINNED_DAYS, read_trips, read_zones


def compare_lookups(
    old_zones: DataFrame, new_zones: DataFrame, trips: DataFrame, days: DayRange
) -> DataFrame:
    """Diff two lookup versions by zone ID and count the ``trips`` picked up in each changed zone.

    ``change`` is the first that applies: ``removed`` (its trips would drop out of the zone mart),
    ``repeated`` (the ID is duplicated in either version), ``added``, ``moved`` to another borough,
    or ``relabelled``. Rows with a null ID are excluded.
    """

    def aggregate_by_zone(zones: DataFrame, side: str) -> DataFrame:
        labels = F.min(struct("borough", "zone_name", "service_zone")).alias(side)
        grouped = zones.filter(col("zone_id").isNotNull()).groupBy("zone_id")
        return grouped.agg(count("*").alias(f"{side}_rows"), labels)

    change_type = first_matching_condition(
        {
            "removed": col("new").isNull(),
            "repeated": greatest("old_rows", "new_rows") > 1,
            "added": col("old").isNull(),
            "moved": ~col("old.borough").eqNullSafe(col("new.borough")),
            "relabelled": col("old") != col("new"),
        }
    )
    pickups = filter_trips_by_pickup_date(trips, days).groupBy(
        col("pu_zone_id").alias("zone_id")
    )
    return (
        aggregate_by_zone(old_zones, "old")
        .join(aggregate_by_zone(new_zones, "new"), "zone_id", "full")
        .select("zone_id", change_type.alias("change"), "old_rows", "new_rows")
        .filter(col("change").isNotNull())
        .join(pickups.agg(count("*").alias("trips")), "zone_id", "left")
        .fillna(0)
    )


def zone_lookup_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report changes in the revised zone lookup, with affected trip counts for the pinned months."""
    old_zones = read_zones(spark, sf_dir)
    new_zones = read_zones(spark, sf_dir, "zone_lookup_revised")
    return compare_lookups(old_zones, new_zones, read_trips(spark, sf_dir), PINNED_DAYS)
