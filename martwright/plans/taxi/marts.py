"""The taxi marts: a zone dimension, and daily facts by pickup zone, payment method and route.

Trips are always aggregated before joining the zone lookup. They are scanned once, individual trips
are never shuffled or joined, and even a zone with a third of all trips causes no data skew.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when, zeroifnull

from martwright.export.definition import Mart, Source, Summary
from martwright.functions.exact import (
    EXACT_TYPE,
    merge_totals,
    exact_total,
    finalize_ratio_mean,
    sum_ratios,
    finalize_sum,
    to_decimal,
)
from martwright.functions.temporal import DayRange
from martwright.functions.text import decode_labels
from martwright.operators.combine import union_labelled
from martwright.operators.constraints import ForeignKey, TableSpec
from martwright.plans.taxi.source import (
    PINNED_DAYS,
    TRIP_FEED,
    ZONE_FEED,
    read_trips,
    read_zones,
)

KM_PER_MILE = Decimal("1.60934")
# Fares below the minimum and tip-to-fare ratios above the maximum are treated as meter errors.
MIN_FARE = 1.0
MAX_TIP_RATIO = 10.0
# The source's payment codes.
PAYMENT_LABELS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}
OTHER_PAYMENT = "other"

# LEAST skips nulls, so a null tip yields MAX_TIP_RATIO. Published figures depend on that.
_TIP_RATIO_SQL = f"""CASE
    WHEN greatest(abs(fare_amount), abs(tip_amount)) >= double('inf') THEN double('nan')
    WHEN fare_amount >= {MIN_FARE} THEN least(tip_amount / fare_amount, {MAX_TIP_RATIO}) END"""
_SUM_COLUMNS = ("amount", "miles", "tip_ratio")

MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"

TAXI_ZONES = TableSpec(
    "taxi_zones",
    {
        "zone_id": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    key=["zone_id"],
    not_null=["borough", "zone_name"],
)
ZONE_DAILY_STATS = TableSpec(
    "zone_daily_stats",
    {
        "zone_id": "bigint",
        "day": "date",
        "trips": "bigint",
        "total_revenue": MONEY_TYPE,
        "avg_distance_km": "decimal(8,3)",
        "avg_tip_pct": "decimal(6,4)",
    },
    key=["zone_id", "day"],
    not_null=["trips", "total_revenue"],
    foreign_keys=[ForeignKey("zone_id", "taxi_zones", "zone_id")],
)
PAYMENT_DAILY_STATS = TableSpec(
    "payment_daily_stats",
    {
        "payment_type": "string",
        "day": "date",
        "trips": "bigint",
        "total_amount": MONEY_TYPE,
    },
    key=["payment_type", "day"],
    not_null=["trips", "total_amount"],
)
ROUTE_DAILY_STATS = TableSpec(
    "route_daily_stats",
    {
        "pu_zone_id": "bigint",
        "do_zone_id": "bigint",
        "day": "date",
        "trips": "bigint",
        "total_revenue": MONEY_TYPE,
    },
    key=["pu_zone_id", "do_zone_id", "day"],
    not_null=["trips", "total_revenue"],
    foreign_keys=[
        ForeignKey("pu_zone_id", "taxi_zones", "zone_id"),
        ForeignKey("do_zone_id", "taxi_zones", "zone_id"),
    ],
)


def filter_trips_by_pickup_date(trips: DataFrame, days: DayRange) -> DataFrame:
    """Keep trips picked up in the date range and add their local pickup date as ``day``.

    Files contain rows dated months or decades outside their period, so filtering must use the
    pickup time rather than the source file.
    """
    pickup = col("pickup_at")
    return trips.filter(days.holds_time(pickup)).withColumn("day", pickup.cast("date"))


def compute_zone_day_totals(trips: DataFrame, days: DayRange) -> DataFrame:
    """Compute ``trips`` and unrounded totals per pickup zone and day, in batch or streaming."""
    return _aggregate_by_zone_day(filter_trips_by_pickup_date(trips, days))


def trip_totals(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips by pickup zone, payment method and day for the zone and payment marts."""
    dated_trips = trips.withColumn("day", col("pickup_at").cast("date"))
    return _aggregate_by_zone_day(dated_trips, _payment_label())


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge ``trips`` counts and partial totals into one row per grouping key."""
    aggregations = (merge_totals(name).alias(name) for name in _SUM_COLUMNS)
    return totals.groupBy(*keys).agg(F.sum("trips").alias("trips"), *aggregations)


def with_lookup_row_count(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``lookup_rows``: the number of lookup rows matching the zone, or null if unmatched."""
    lookup_counts = zones.groupBy("zone_id").agg(count("*").alias("lookup_rows"))
    return totals.join(lookup_counts, "zone_id", "left")


def zone_measures() -> dict[str, Column]:
    """Return the zone mart's measure expressions, rounded once, for totals with ``lookup_rows``.

    A trip counts once per matching lookup row, reproducing join fan-out. Duplicate zones therefore
    inflate the mart, but the lookup's primary key check rejects them before publication.
    """
    amount = finalize_sum("amount")
    lookup_rows = col("lookup_rows").cast("int")
    unrounded = {
        # Spark reduces decimal scale to fit a product, so multiply only for duplicated zones.
        "total_revenue": when(
            lookup_rows > 1, (amount * lookup_rows).cast(EXACT_TYPE)
        ).otherwise(amount),
        "avg_distance_km": try_divide(
            finalize_sum("miles") * KM_PER_MILE, "miles.count"
        ),
        "avg_tip_pct": finalize_ratio_mean("tip_ratio"),
    }
    column_types = ZONE_DAILY_STATS.columns
    rounded = {
        name: to_decimal(value, column_types[name]) for name, value in unrounded.items()
    }
    return {"trips": expr("trips * lookup_rows"), **rounded}


def build_zone_stats_from_totals(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build zone mart rows from ``compute_zone_day_totals`` output, dropping unmatched zones."""
    matched_totals = with_lookup_row_count(totals, zones).filter(
        col("lookup_rows").isNotNull()
    )
    measures = [measure.alias(name) for name, measure in zone_measures().items()]
    return matched_totals.select("zone_id", "day", *measures)


def build_payment_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Build payment mart rows from totals with one row per payment method and day."""
    amount = to_decimal(finalize_sum("amount"), MONEY_TYPE).alias("total_amount")
    return totals.select("payment_type", "day", "trips", amount)


def build_zone_daily_stats(
    trips: DataFrame, zones: DataFrame, days: DayRange
) -> DataFrame:
    """Compute trips, revenue, mean kilometres and mean tip ratio per known pickup zone and day.

    ``avg_tip_pct`` is a fraction: the mean of per-trip tip-to-fare ratios, each capped at
    ``MAX_TIP_RATIO``. Fares under ``MIN_FARE`` are excluded from that mean only.
    """
    return build_zone_stats_from_totals(compute_zone_day_totals(trips, days), zones)


def build_payment_daily_stats(trips: DataFrame, days: DayRange) -> DataFrame:
    """Compute the trip count and total amount per payment method and day.

    Accepts batch or streaming input. Trips in unknown zones are included.
    """
    return build_payment_stats_from_totals(
        filter_trips_by_pickup_date(trips, days)
        .groupBy(_payment_label(), "day")
        .agg(count("*").alias("trips"), exact_total("total_amount").alias("amount"))
    )


def build_route_daily_stats(
    trips: DataFrame, zones: DataFrame, days: DayRange
) -> DataFrame:
    """Compute daily trips and revenue per directed pair of known zones. Null amounts count as 0."""
    routes = (
        filter_trips_by_pickup_date(trips, days)
        .groupBy("pu_zone_id", "do_zone_id", "day")
        .agg(count("*").alias("trips"), exact_total("total_amount").alias("amount"))
    )
    zone_ids = zones.select("zone_id").distinct()
    for join_key in ("pu_zone_id", "do_zone_id"):
        routes = routes.join(zone_ids.toDF(join_key), join_key)
    revenue = to_decimal(zeroifnull(finalize_sum("amount")), MONEY_TYPE)
    return ROUTE_DAILY_STATS.conform(routes.withColumn("total_revenue", revenue))


TRIP_TOTALS = Summary("trip_totals", TRIP_FEED.table, trip_totals)


def _build_zone_mart(tables: Mapping[str, DataFrame], days: DayRange) -> DataFrame:
    totals = roll_up_totals(tables[TRIP_TOTALS.name], "zone_id", "day")
    return build_zone_stats_from_totals(totals, tables["zones"])


def _build_payment_mart(tables: Mapping[str, DataFrame], days: DayRange) -> DataFrame:
    return build_payment_stats_from_totals(
        roll_up_totals(tables[TRIP_TOTALS.name], "payment_type", "day")
    )


MARTS = (
    Mart(TAXI_ZONES, lambda raw_tables, days: raw_tables["zones"]),
    Mart(ZONE_DAILY_STATS, _build_zone_mart, sort_by=["day"]),
    Mart(PAYMENT_DAILY_STATS, _build_payment_mart),
)
ROUTE_MART = Mart(
    ROUTE_DAILY_STATS,
    lambda raw_tables, days: build_route_daily_stats(
        raw_tables["trips"], raw_tables["zones"], days
    ),
    sort_by=["day"],
)
TAXI_SOURCE = Source(feeds=(ZONE_FEED, TRIP_FEED), marts=MARTS, summaries=[TRIP_TOTALS])


def build_marts(
    raw_tables: Mapping[str, DataFrame], days: DayRange = PINNED_DAYS
) -> dict[str, DataFrame]:
    """Build the three standard marts, keyed by name, without persisting or validating them."""
    return {
        TAXI_ZONES.name: raw_tables["zones"],
        ZONE_DAILY_STATS.name: build_zone_daily_stats(
            raw_tables["trips"], raw_tables["zones"], days
        ),
        PAYMENT_DAILY_STATS.name: build_payment_daily_stats(raw_tables["trips"], days),
    }


def compute_mart_totals(
    tables: Mapping[str, DataFrame], label_column: str = "mart"
) -> DataFrame:
    """Compute each table's ``row_count`` and, where present, its total ``trips`` and ``amount``."""

    def summarize_table(df: DataFrame) -> DataFrame:
        def sum_first_present(*column_names: str) -> Column:
            return next(
                (F.sum(name) for name in column_names if name in df.columns), lit(None)
            )

        return df.agg(
            count("*").alias("row_count"),
            sum_first_present("trips").cast("bigint").alias("trips"),
            sum_first_present("total_revenue", "total_amount")
            .cast(MONEY_TOTAL_TYPE)
            .alias("amount"),
        )

    return union_labelled(
        {name: summarize_table(df) for name, df in tables.items()}, label_column
    )


def zone_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the main mart, with statistics per pickup zone and day, for the pinned months."""
    return build_zone_daily_stats(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir), PINNED_DAYS
    )


def payment_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the mart of trips and amount per payment method and day for the pinned months."""
    return build_payment_daily_stats(read_trips(spark, sf_dir), PINNED_DAYS)


def _payment_label() -> Column:
    return decode_labels(col("payment_type"), PAYMENT_LABELS, OTHER_PAYMENT).alias(
        "payment_type"
    )


def _aggregate_by_zone_day(dated_trips: DataFrame, *extra_keys: Column) -> DataFrame:
    return (
        dated_trips.withColumns(
            {"zone_id": col("pu_zone_id"), "tip_ratio": expr(_TIP_RATIO_SQL)}
        )
        .groupBy("zone_id", *extra_keys, "day")
        .agg(
            count("*").alias("trips"),
            exact_total("total_amount").alias("amount"),
            exact_total("trip_distance_miles").alias("miles"),
            sum_ratios("tip_ratio").alias("tip_ratio"),
        )
    )
