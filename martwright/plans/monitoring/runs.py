"""Run ledger reports. ``events`` holds ledger entries and ``runs`` the latest state of each run."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    left,
    lit,
    struct,
    try_divide,
    when,
)

from martwright.export.ledger import (
    RUNNING,
    RUNS_SPEC,
    SUCCESS,
    get_latest_run_states,
    get_run_starts,
)
from martwright.functions.temporal import (
    elapsed_seconds,
    timestamp_literal,
    to_utc_date,
)
from martwright.functions.text import extract_json_integers
from martwright.operators.gates import row_count_dropped_over_half
from martwright.operators.ranking import (
    POSITION,
    ascending,
    descending,
    get_top_rows,
    with_previous_values,
)
from martwright.plans.taxi.marts import TAXI_SOURCE
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.store import TableStore
from martwright.sources.tables import read_table

EXPORT_RUNS = RUNS_SPEC.name
MAX_ERROR_DISPLAY_LENGTH = 80
# Default as-of timestamp for the built-in reports.
REPORT_TIME = datetime(2024, 3, 31, tzinfo=UTC)


def read_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ledger events in the source folder and return the latest state of each run."""
    return get_latest_run_states(read_table(spark, sf_dir, "run_events"))


def run_recency_order() -> list[Column]:
    """Return the newest-first sort order for runs, breaking ties by run id."""
    return [descending("started_at"), ascending("run_id")]


def get_latest_runs(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently started runs of any status, with their ``position``.

    Events are filtered first, so state is only computed for the selected runs.
    """
    latest_starts = get_run_starts(events).orderBy(*run_recency_order()).limit(limit)
    runs = get_latest_run_states(
        events.join(broadcast(latest_starts), "run_id", "left_semi")
    )
    details = runs.select(
        "run_id", "status", "started_at", "finished_at", "rows_loaded", "error"
    )
    return get_top_rows(details, run_recency_order(), limit)


def build_run_report(events: DataFrame, limit: int = 10) -> DataFrame:
    """Format the latest runs for display, rounding durations to 0.1 s and truncating errors."""
    return get_latest_runs(events, limit).select(
        POSITION,
        "run_id",
        "status",
        "started_at",
        _duration_seconds().cast("decimal(18,1)").alias("duration_s"),
        "rows_loaded",
        left("error", lit(MAX_ERROR_DISPLAY_LENGTH)).alias("error"),
    )


def count_recent_runs(
    runs: DataFrame, as_of: datetime, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count the ``runs`` started strictly after ``as_of - window``, with no upper bound."""
    recent = runs.filter(col("started_at") > timestamp_literal(as_of - window))
    return recent.agg(count("*").alias("runs"))


def detect_row_count_drops(runs: DataFrame, marts: Sequence[str]) -> DataFrame:
    """Find successful runs in which a mart's row count dropped by more than half.

    The baseline is the previous successful run that recorded a row count for that mart.
    """

    def build_load_stats(mart: str) -> Column:
        row_count = col("counts")[mart]
        return when(row_count.isNotNull(), struct("run_id", row_count.alias("rows")))

    def build_comparison(mart: str) -> Column:
        return struct(
            lit(mart).alias("mart"),
            "started_at",
            col(f"old_{mart}.run_id").alias("previous_run_id"),
            col(f"old_{mart}.rows").alias("old_rows"),
            col(f"new_{mart}.rows").alias("new_rows"),
        )

    loads = (
        runs.filter(col("status") == SUCCESS)
        .withColumn("counts", extract_json_integers(col("rows_loaded"), marts))
        .select(
            "run_id",
            "started_at",
            *(build_load_stats(mart).alias(f"new_{mart}") for mart in marts),
        )
    )
    oldest_first = [col("started_at"), col("run_id")]
    return (
        with_previous_values(
            loads, oldest_first, {f"old_{mart}": f"new_{mart}" for mart in marts}
        )
        .select("run_id", inline(array(*map(build_comparison, marts))))
        .filter(row_count_dropped_over_half(col("old_rows"), col("new_rows")))
    )


def detect_outages(runs: DataFrame) -> DataFrame:
    """Group consecutive unsuccessful runs into outages, during which the marts went stale.

    ``recovered_by`` is the next successful run by start time, and ``recovered_at`` is its finish
    time. Both are null for an ongoing outage.
    """
    is_success = col("status") == SUCCESS
    success = when(is_success, struct("run_id", "finished_at")).alias("success")
    latest_first = [desc("started_at"), desc("run_id")]
    annotated_runs = runs.select("run_id", "started_at", "status", success)
    return (
        with_previous_values(annotated_runs, latest_first, {"recovery": "success"})
        .filter(~is_success)
        .groupBy(
            col("recovery.run_id").alias("recovered_by"),
            col("recovery.finished_at").alias("recovered_at"),
        )
        .agg(
            F.min("started_at").alias("began_at"),
            count("*").alias("lost_runs"),
            count_if(col("status") == RUNNING).alias("unfinished_runs"),
        )
    )


def compute_daily_run_stats(runs: DataFrame) -> DataFrame:
    """Compute the run count and the mean and maximum duration by UTC start date and status."""
    return (
        runs.withColumn("duration", _duration_seconds())
        .groupBy(to_utc_date(col("started_at")).alias("day"), "status")
        .agg(
            count("*").alias("runs"),
            try_divide(F.sum("duration").cast("double"), count("duration")).alias(
                "mean_duration_s"
            ),
            F.max("duration").cast("double").alias("max_duration_s"),
        )
    )


def run_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the ledger's start and finish events as a table with one row per run."""
    store = TableStore(create_scratch_folder(spark, "ledger"))
    return store.replace({EXPORT_RUNS: read_runs(spark, sf_dir)})[EXPORT_RUNS]


def latest_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five latest export runs with their outcomes."""
    return get_latest_runs(read_table(spark, sf_dir, "run_events"))


def recent_runs_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dashboard panel: the ten latest runs with duration, row counts and a truncated error."""
    return build_run_report(read_table(spark, sf_dir, "run_events"))


def runs_in_window(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Dashboard metric: the number of runs started in the last 24 hours."""
    return count_recent_runs(
        get_run_starts(read_table(spark, sf_dir, "run_events")), as_of
    )


def export_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each export outage with its start time, unsuccessful run count and recovery run."""
    return detect_outages(read_runs(spark, sf_dir))


def ledger_row_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find past runs that were published even though a mart lost over half its rows."""
    return detect_row_count_drops(
        read_runs(spark, sf_dir), [spec.name for spec in TAXI_SOURCE.specs]
    )


def ops_run_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report export health as daily run counts and durations by status."""
    return compute_daily_run_stats(read_runs(spark, sf_dir))


def _duration_seconds() -> Column:
    return elapsed_seconds(col("started_at"), col("finished_at"))
