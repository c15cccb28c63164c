"""Data-quality gates and diagnostics for the trip files and the marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    inline_outer,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from martwright.concurrency import map_concurrently
from martwright.export.definition import Gate
from martwright.functions.exact import merge_totals, is_finite, finalize_sum, to_decimal
from martwright.functions.logic import (
    any_of,
    first_matching_condition,
    is_true,
    all_not_null,
)
from martwright.functions.temporal import DayRange
from martwright.operators.combine import union_labelled
from martwright.operators.constraints import (
    count_where,
    count_nulls,
    find_duplicate_candidates,
    repeated_keys,
)
from martwright.operators.gates import OK, is_within_percent_threshold, check_row_count
from martwright.plans.taxi.marts import (
    MAX_TIP_RATIO,
    MIN_FARE,
    MONEY_TOTAL_TYPE,
    TAXI_SOURCE,
    roll_up_totals,
    build_marts,
    build_payment_stats_from_totals,
    trip_totals,
    filter_trips_by_pickup_date,
    with_lookup_row_count,
    zone_measures,
)
from martwright.plans.taxi.source import (
    APRIL,
    FEBRUARY,
    JANUARY,
    PINNED_DAYS,
    PINNED_MONTHS,
    TRIP_CONTRACT,
    TRIP_FEED,
    read_raw,
    read_trips,
    read_zones,
    trip_urls,
)
from martwright.sources.catalog import Namespace
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize, create_scratch_folder
from martwright.sources.store import TableStore
from martwright.sources.tables import read_table

TRIP_KEY = ["vendor_id", "pickup_at", "dropoff_at", "pu_zone_id", "do_zone_id"]
MAX_MILES = 200
MAX_TOTAL_AMOUNT = 1_000
MAX_VIOLATION_PERCENT = 1
QUARANTINE_TABLE = "quarantined_trips"


def profile_pickup_dates(trips: DataFrame, days: DayRange) -> DataFrame:
    """Compute the trip count and earliest and latest pickup per file and ``placement``.

    ``placement`` classifies the pickup date relative to the date range and the file's month.
    """
    pickup = col("pickup_at")
    # Aggregate by day first, so file names are matched once per day instead of once per trip.
    daily_counts = trips.groupBy("source_url", pickup.cast("date").alias("day")).agg(
        count("*").alias("trips"),
        F.min(pickup).alias("first"),
        F.max(pickup).alias("last"),
    )
    day = col("day")
    expected_suffix = format_string("_%04d-%02d.parquet", year(day), F.month(day))
    placement = first_matching_condition(
        {
            "no_pickup": day.isNull(),
            "before": day < days.start.isoformat(),
            "after": day >= days.end.isoformat(),
            "own_month": col("source_url").endswith(expected_suffix),
            "other_month": lit(True),
        }
    )
    return daily_counts.groupBy("source_url", placement.alias("placement")).agg(
        F.sum("trips").alias("trips"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
    )


def reconcile_marts(trips: DataFrame, zones: DataFrame, days: DayRange) -> DataFrame:
    """Reconcile daily totals between the zone and payment marts.

    Trips in unknown zones appear only in the payment mart and are reported separately.
    """
    totals = materialize(trip_totals(filter_trips_by_pickup_date(trips, days)))
    payment_totals = build_payment_stats_from_totals(
        roll_up_totals(totals, "payment_type", "day")
    ).select(
        "day",
        col("trips").alias("payment_trips"),
        col("total_amount").alias("payment_amount"),
    )
    is_known_zone = col("lookup_rows").isNotNull()
    measures = zone_measures()
    zone_totals = with_lookup_row_count(
        roll_up_totals(totals, "zone_id", "day"), zones
    ).select(
        "day",
        when(is_known_zone, measures["trips"]).alias("zone_trips"),
        when(is_known_zone, measures["total_revenue"]).alias("zone_amount"),
        when(~is_known_zone, col("trips")).alias("unknown_trips"),
        when(~is_known_zone, col("amount")).alias("unknown_amount"),
    )
    count_columns = ["payment_trips", "zone_trips", "unknown_trips"]
    amount_columns = ["payment_amount", "zone_amount"]
    unknown_amount = zeroifnull(finalize_sum("unknown_amount", places=3))
    daily_totals = (
        payment_totals.unionByName(zone_totals, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            *(
                to_decimal(zeroifnull(F.sum(name)), MONEY_TOTAL_TYPE).alias(name)
                for name in amount_columns
            ),
            merge_totals("unknown_amount").alias("unknown_amount"),
        )
        .withColumn("unknown_amount", to_decimal(unknown_amount, MONEY_TOTAL_TYPE))
    )
    expected_trips = col("zone_trips") + col("unknown_trips")
    return daily_totals.withColumn("balanced", col("payment_trips") == expected_trips)


def validate_file_row_counts(
    trips: DataFrame, urls: Sequence[str], min_rows: int
) -> DataFrame:
    """Check each expected file's ``row_count`` against ``min_rows``. Missing files count as 0."""
    expected_files = create_literal_df(
        trips.sparkSession, [(url, 0) for url in urls], "source_url string, rows bigint"
    )
    received_trips = trips.filter(col("source_url").isin(list(urls)))
    return (
        received_trips.select("source_url", lit(1).alias("rows"))
        .unionByName(expected_files)
        .groupBy("source_url")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("passed", col("row_count") >= min_rows)
    )


def validate_month_selections(
    raw_tables: Mapping[str, DataFrame],
    published_months: Sequence[str],
    candidates: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Dry-run the row count gates for each candidate list of months against the published months.

    A day's mart rows do not depend on the range, so each mart is built once over all the months,
    and its rows are counted for every candidate in the same pass.
    """
    all_months = [
        month for months in (published_months, *candidates.values()) for month in months
    ]

    def count_rows_by_candidate(mart: DataFrame) -> DataFrame:
        def count_rows_in(months: Sequence[str]) -> Column:
            if "day" not in mart.columns:
                return count("*")
            return count_if(DayRange.covering(months).holds_day(col("day")))

        entries = [
            struct(
                lit(name).alias("candidate"),
                count_rows_in(published_months).alias("old_rows"),
                count_rows_in(months).alias("new_rows"),
            )
            for name, months in candidates.items()
        ]
        return mart.agg(array(*entries).alias("entries")).select(
            inline_outer("entries")
        )

    marts = build_marts(raw_tables, DayRange.covering(all_months))
    verdict = check_row_count(col("old_rows"), col("new_rows"))
    return union_labelled(
        {name: count_rows_by_candidate(mart) for name, mart in marts.items()}, "mart"
    ).select(
        "candidate",
        "mart",
        "old_rows",
        "new_rows",
        verdict.alias("verdict"),
        bool_and(verdict == OK)
        .over(Window.partitionBy("candidate"))
        .alias("publishable"),
    )


def range_violations() -> dict[str, Column]:
    """Return a predicate per value rule: true for violating trips, otherwise false (never null)."""

    def build_rule(columns: Sequence[str], is_out_of_range: Column) -> Column:
        has_non_finite = any_of(~is_finite(col(name)) for name in columns)
        return all_not_null(columns) & is_true(has_non_finite | is_out_of_range)

    fare = col("fare_amount")
    tip_ratio = when(fare >= MIN_FARE, col("tip_amount") / fare)
    miles = col("trip_distance_miles")
    return {
        "low_fare": build_rule(["fare_amount"], fare < MIN_FARE),
        "high_tip": build_rule(
            ["fare_amount", "tip_amount"], tip_ratio > MAX_TIP_RATIO
        ),
        "distance": build_rule(["trip_distance_miles"], ~miles.between(0, MAX_MILES)),
        "total": build_rule(
            ["total_amount"], ~col("total_amount").between(0, MAX_TOTAL_AMOUNT)
        ),
        "time_order": is_true(col("dropoff_at") < col("pickup_at")),
    }


def build_null_gates(max_percent: float = MAX_VIOLATION_PERCENT) -> list[Gate]:
    """Build a null-rate gate for each trip contract column, named after the source column."""
    columns = TRIP_CONTRACT.columns
    return [
        Gate(column.source, col(column.name).isNull(), max_percent)
        for column in columns
    ]


def build_range_gates(max_percent: float = MAX_VIOLATION_PERCENT) -> list[Gate]:
    """Build a violation-rate gate for each value rule on a trip feed."""
    return [
        Gate(name, is_violation, max_percent)
        for name, is_violation in range_violations().items()
    ]


def quarantine_violations(trips: DataFrame, store: TableStore) -> DataFrame:
    """Quarantine trips that violate a value rule and return the results per file and rule.

    Each invalid trip is written once to ``quarantined_trips`` with its ``broken_rules``. The
    validation results are stored in the same commit.
    """
    rules = range_violations()
    violated_rules = array_compact(
        array(*(when(is_violation, name) for name, is_violation in rules.items()))
    )
    results = count_where(
        trips, rules, "rule_name", "violations", by=["source_url"]
    ).withColumn(
        "passed",
        is_within_percent_threshold(
            col("violations"), col("row_count"), MAX_VIOLATION_PERCENT
        ),
    )
    quarantined = trips.filter(any_of(rules.values())).withColumn(
        "broken_rules", violated_rules
    )
    return store.replace({QUARANTINE_TABLE: quarantined, "verdicts": results})[
        "verdicts"
    ]


def stray_rows_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each file's rows dated in its own month, another pinned month, or out of range."""
    return profile_pickup_dates(read_trips(spark, sf_dir), PINNED_DAYS)


def mart_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the fact marts by day. Only duplicate zones in the lookup cause an imbalance."""
    return reconcile_marts(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir), PINNED_DAYS
    )


def mart_column_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the marts as catalog tables, analyze them, and report the saved statistics.

    Replaces any existing mart tables in ``Namespace.of_application``.
    """
    store = TableStore(create_scratch_folder(spark, "marts"))
    marts = store.replace(build_marts(read_raw(spark, sf_dir)))
    namespace = Namespace.of_application(spark)
    namespace.create()

    def register_and_analyze(name: str) -> list[tuple]:
        namespace.expose(name, marts.tables[name])
        namespace.analyze(name)
        return [(name, *column_stats) for column_stats in namespace.statistics(name)]

    rows = [
        row
        for table_stats in map_concurrently(spark, register_and_analyze, marts)
        for row in table_stats
    ]
    return create_literal_df(
        spark,
        rows,
        """mart string, column_name string, row_count bigint, null_count bigint, min_value string,
        max_value string, distinct_count bigint""",
    )


def gate_min_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the minimum row count for each file from January to May, including missing files."""
    urls = trip_urls([*PINNED_MONTHS, APRIL, "2024-05"])
    return validate_file_row_counts(read_trips(spark, sf_dir), urls, TRIP_FEED.min_rows)


def gate_mart_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the row count gates for four month selections against a January-February baseline."""
    candidates = {
        "quarter": PINNED_MONTHS,
        "january": [JANUARY],
        "february": [FEBRUARY],
        "june": ["2024-06"],
    }
    return validate_month_selections(
        read_raw(spark, sf_dir), [JANUARY, FEBRUARY], candidates
    )


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check required columns for nulls in marts built with the revised zone lookup."""
    marts = build_marts(read_raw(spark, sf_dir, lookup="zone_lookup_revised"))
    null_counts = {
        spec.name: count_nulls(marts[spec.name], spec.required)
        for spec in TAXI_SOURCE.specs
    }
    return union_labelled(null_counts, "mart").withColumn(
        "passed", col("null_rows") == 0
    )


def repeated_trip_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate trip keys from resends, refunds or corrections, which the marts overcount."""
    amount = col("total_amount")
    measures = [
        count_distinct("source_url").alias("files"),
        count_if(amount < 0).alias("refund_rows"),
        count_if(amount.isNull()).alias("unpriced_rows"),
    ]
    return repeated_keys(
        find_duplicate_candidates(read_trips(spark, sf_dir), TRIP_KEY),
        TRIP_KEY,
        measures,
    )


def gate_null_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the null ratio of each contract column per trip file. Ratios above 1% fail."""
    columns = [column.source for column in TRIP_CONTRACT.columns]
    null_rows = col("null_rows")
    row_count = col("row_count")
    null_counts = count_nulls(
        read_table(spark, sf_dir, "trip_records"), columns, by=["source_url"]
    )
    return null_counts.withColumns(
        {
            "null_ratio": null_rows / row_count,
            "passed": is_within_percent_threshold(
                null_rows, row_count, MAX_VIOLATION_PERCENT
            ),
        }
    )


def gate_value_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine out-of-range trips and count them per file and rule. Rates above 1% fail."""
    store = TableStore(create_scratch_folder(spark, "quarantine"))
    return quarantine_violations(read_trips(spark, sf_dir), store)
