"""Profile trip measures to set thresholds for value-range gates and detect data drift."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.outliers import ClippingRule, clip_outliers
from martwright.operators.quantiles import profile_measures
from martwright.plans.taxi.source import read_trips
from martwright.sources.tables import read_table

MEASURES = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
OUTLIER_CLIPPING_RULE = ClippingRule(deviations=4, slack=0.001, max_passes=10)


def trip_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of distances and amounts per trip file."""
    records = read_table(spark, sf_dir, "trip_records")
    return profile_measures(
        records, "source_url", MEASURES, QUANTILES, rank_error=0.001
    )


def amount_limits_by_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute plausible ``total_amount`` bounds per pickup zone using four-sigma clipping."""
    limits = clip_outliers(
        read_trips(spark, sf_dir), "pu_zone_id", "total_amount", OUTLIER_CLIPPING_RULE
    )
    return limits.toDF(
        "zone_id",
        "kept",
        "removed",
        "low_amount",
        "high_amount",
        "mean_amount",
        "rounds",
    )
