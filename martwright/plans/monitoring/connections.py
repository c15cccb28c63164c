"""Connection metrics for the serving database, computed from a table of polled sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from martwright.functions.text import fill_empty
from martwright.operators.combine import scalar_subquery
from martwright.operators.ranking import (
    POSITION,
    ascending,
    descending,
    number_rows_within_groups,
)
from martwright.sources.tables import read_table

MONITORED_DATABASE = "postgres"
# Dashboard placeholders for sessions with a missing application name or state.
APPLICATION_PLACEHOLDER = "(unnamed)"
STATE_PLACEHOLDER = "-"


def get_latest_poll(sessions: DataFrame) -> DataFrame:
    """Return the sessions from the latest poll across all databases."""
    return sessions.filter(
        col("sampled_at") == scalar_subquery(sessions, F.max("sampled_at"))
    )


def count_connections_per_poll(
    sessions: DataFrame, database: str = MONITORED_DATABASE
) -> DataFrame:
    """Count ``connections`` to a database per poll, with 0 if a poll only saw other sessions."""
    is_target_db = col("datname") == database
    return sessions.groupBy("sampled_at").agg(
        count_if(is_target_db).alias("connections")
    )


def fill_missing_labels(sessions: DataFrame) -> DataFrame:
    """Set non-null ``application`` and ``state`` columns, using placeholders for missing values."""
    return sessions.withColumns(
        {
            "application": fill_empty(col("application_name"), APPLICATION_PLACEHOLDER),
            "state": coalesce("state", lit(STATE_PLACEHOLDER)),
        }
    )


def rank_connection_counts(
    sessions: DataFrame, database: str = MONITORED_DATABASE
) -> DataFrame:
    """Count a database's ``connections`` by poll, application and state, and rank them per poll."""
    counts = (
        fill_missing_labels(sessions.filter(col("datname") == database))
        .groupBy("sampled_at", "application", "state")
        .agg(count("*").alias("connections"))
    )
    order = [descending("connections"), ascending("application"), ascending("state")]
    ranked = number_rows_within_groups(counts, ["sampled_at"], order)
    return ranked.withColumn(POSITION, col(POSITION).cast("int"))


def connection_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dashboard time series: open connections to the serving database at each poll."""
    return count_connections_per_poll(read_table(spark, sf_dir, "db_sessions"))


def connections_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dashboard panel: connection counts by application and state at each poll, highest first."""
    return rank_connection_counts(read_table(spark, sf_dir, "db_sessions"))
