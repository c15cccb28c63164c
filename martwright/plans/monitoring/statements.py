"""Workload statistics for the serving database, from a statement log with one row per call.

Statements are grouped by their full, exact query text. NaN and infinite execution times are
treated as null, but those calls are still counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    lit,
    when,
    xxhash64,
)

from martwright.functions.exact import (
    exact_total,
    finite_or_null,
    finalize_mean,
    finalize_sum,
    to_decimal,
)
from martwright.functions.temporal import to_utc_date
from martwright.operators.quantiles import profile_measures
from martwright.operators.ranking import POSITION, ascending, descending, get_top_rows
from martwright.sources.tables import read_table

# Matches monitoring and catalog queries, which would crowd out the real workload. Equivalent to
# ILIKE '%pg_stat%' or ILIKE '%pg_catalog%', where the underscore matches any single character.
SYSTEM_QUERY_PATTERN = "(?is)pg.(stat|catalog)"
PANEL_ROW_LIMIT = 15
MAX_TEXT_DISPLAY_LENGTH = 160

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# HyperLogLog (HLL) distinct counts use 2 ** 14 registers, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def summarize_statements(log: DataFrame) -> DataFrame:
    """Compute ``calls``, ``total_ms``, ``mean_ms`` and ``total_rows`` per statement.

    Null query text forms its own group.
    """
    exec_ms = finite_or_null(col("exec_ms"))
    return log.groupBy("query_text").agg(
        count("*").alias("calls"),
        F.sum(exec_ms).alias("total_ms"),
        avg(exec_ms).alias("mean_ms"),
        F.sum("row_count").alias("total_rows"),
    )


def count_statements(log: DataFrame) -> DataFrame:
    """Return the exact count of distinct ``statements``, counting null text as one value."""
    return log.select("query_text").distinct().agg(count("*").alias("statements"))


def compute_statement_totals(log: DataFrame) -> DataFrame:
    """Compute exact totals per statement, including null text, from batch or streaming input."""
    return (
        log.withColumn("exec_ms", finite_or_null(col("exec_ms")))
        .groupBy("query_text")
        .agg(
            count("*").alias("calls"),
            exact_total("exec_ms").alias("exec_ms"),
            F.sum("row_count").alias("total_rows"),
        )
    )


def is_workload(
    query_text: Column, exclude_pattern: str = SYSTEM_QUERY_PATTERN
) -> Column:
    """Return a predicate that filters out null query text and matches of ``exclude_pattern``."""
    return ~query_text.rlike(exclude_pattern)


def call_count_order() -> list[Column]:
    """Return the panel's sort order: calls descending, with ties broken by the full query text."""
    return [descending("calls"), ascending("query_text")]


def for_display(ranked_totals: DataFrame) -> DataFrame:
    """Round times and truncate query text in statement totals. Apply only after ranking."""
    return ranked_totals.select(
        POSITION,
        "calls",
        to_decimal(finalize_sum("exec_ms", places=3), "decimal(24,1)").alias(
            "total_ms"
        ),
        to_decimal(finalize_mean("exec_ms", places=3), "decimal(24,2)").alias(
            "mean_ms"
        ),
        "total_rows",
        left("query_text", lit(MAX_TEXT_DISPLAY_LENGTH)).alias("query_text"),
    )


def build_workload_panel(totals: DataFrame, limit: int = PANEL_ROW_LIMIT) -> DataFrame:
    """Return the most-called non-system statements from ``compute_statement_totals`` output."""
    # Referencing an aggregate stops the optimizer from pushing the expensive regex filter below the
    # aggregation, where it would run once per call instead of once per statement.
    workload = totals.filter(is_workload(when(col("calls") > 0, col("query_text"))))
    return for_display(get_top_rows(workload, call_count_order(), limit))


def estimate_daily_statements(log: DataFrame) -> DataFrame:
    """Count ``calls`` and estimate daily and cumulative distinct ``statements`` per UTC day.

    Only one fixed-size HLL sketch per day is shuffled, regardless of query text cardinality, so
    the cumulative union processes at most one row per calendar day.
    """
    # Hash the text first, because the sketch would skip nulls and empty strings.
    sketch = hll_sketch_agg(xxhash64("query_text"), SKETCH_BITS)
    daily_sketches = log.groupBy(to_utc_date(col("executed_at")).alias("day")).agg(
        count("*").alias("calls"), sketch.alias("sketch")
    )
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "day",
        "calls",
        hll_sketch_estimate("sketch").alias("statements"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "statements_to_date"
        ),
    )


def estimate_latencies(log: DataFrame) -> DataFrame:
    """Compute ``timed_calls``, maximum latency and approximate latency quantiles per statement."""
    profile = profile_measures(
        log, "query_text", ["exec_ms"], LATENCY_QUANTILES, rank_error=0.005
    )
    return profile.selectExpr(
        "query_text",
        "value_count AS timed_calls",
        "max_value AS max_ms",
        *LATENCY_QUANTILES
    )


def statement_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the call count, total and mean execution time, and total rows per statement."""
    return summarize_statements(read_table(spark, sf_dir, "statement_log"))


def statement_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact number of distinct statements for the dashboard."""
    return count_statements(read_table(spark, sf_dir, "statement_log"))


def top_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most-called non-system statements for the dashboard."""
    return build_workload_panel(
        compute_statement_totals(read_table(spark, sf_dir, "statement_log"))
    )


def daily_statement_count_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct statement counts using HLL sketches."""
    return estimate_daily_statements(read_table(spark, sf_dir, "statement_log"))


def statement_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail latency per statement, which the mean alone does not show."""
    return estimate_latencies(read_table(spark, sf_dir, "statement_log"))
