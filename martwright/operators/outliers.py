"""Compute value bounds per group by iteratively removing outliers (sigma clipping)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, sqrt, when

from martwright.functions.exact import is_finite
from martwright.operators.combine import union_all
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import ScratchScope, materialize

# A power of two, so scaling preserves precision. Small enough that no scaled square overflows.
_DOWNSCALE_FACTOR = 2.0**-600


@dataclass(frozen=True)
class ClippingRule:
    """Each pass removes values more than ``deviations * stddev + slack`` from the mean."""

    deviations: float
    slack: float
    max_passes: int

    def __post_init__(self) -> None:
        if self.deviations <= 1:
            raise ValueError(
                "within one deviation, a pass could remove every value of a group"
            )


def clip_outliers(
    df: DataFrame, group_key: str, value_column: str, rule: ClippingRule
) -> DataFrame:
    """Remove each group's outliers iteratively, since extreme outliers mask milder ones.

    Null groups and non-finite values are excluded. Returns one row per group: the ``kept`` and
    ``removed`` counts, the ``low``, ``high`` and ``mean`` of the retained values, and the number of
    ``passes`` that removed values.

    The input is scanned once into counts per group and distinct value, which is far smaller for
    prices. Each group retains one interval, so a pass is a join with its bounds and an aggregation.
    """
    threshold = rule.deviations * col("deviation") + rule.slack
    has_outliers = F.expr("greatest(high - mean, mean - low)") > threshold
    narrowed_bounds = {
        "low": greatest("low", col("mean") - threshold),
        "high": least("high", col("mean") + threshold),
    }
    with ScratchScope() as scope:
        value_counts = materialize(
            df.filter(col(group_key).isNotNull() & is_finite(col(value_column)))
            .groupBy(group_key, col(value_column).alias("value"))
            .agg(count("*").alias("copies"))
        )
        bounds, final_stats = (
            materialize(_initialize_bounds(value_counts, group_key)),
            [],
        )
        for iteration in range(rule.max_passes + 1):
            observation = Observation()
            stats = materialize(
                _compute_group_stats(value_counts, bounds, group_key)
                .withColumn("goes_on", has_outliers & (iteration < rule.max_passes))
                .observe(observation, count_if("goes_on").alias("open_groups"))
            )
            final_stats.append(
                stats.filter("NOT goes_on").withColumn("passes", lit(iteration))
            )
            if not observation.get["open_groups"]:
                break
            bounds = stats.filter("goes_on").withColumns(narrowed_bounds)
        removed_count = F.expr("total - kept AS removed")
        columns = [group_key, "kept", removed_count, "low", "high", "mean", "passes"]
        return scope.keep(union_all(final_stats).select(columns))


def _initialize_bounds(value_counts: DataFrame, group_key: str) -> DataFrame:
    """Return bounds covering all values of each group, and its approximate median as ``centre``.

    Sums of squares are computed around the centre to avoid precision loss, however large the
    outliers are. The median is computed over logarithmic bins to limit the aggregate's memory use.
    """
    median_bin = "percentile(rint(sign(value) * log1p(abs(value)) * 100), 0.5, copies)"
    median = f"sign({median_bin}) * expm1(abs({median_bin}) / 100)"
    return value_counts.groupBy(group_key).agg(
        F.expr("sum(copies) AS total"),
        F.expr(f"greatest(least({median}, max(value)), min(value)) AS centre"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )


def _compute_group_stats(
    value_counts: DataFrame, bounds: DataFrame, group_key: str
) -> DataFrame:
    """Compute the count, min, max, mean and population stddev within each group's bounds."""

    def weighted_avg(expr: Column) -> Column:
        return F.sum(expr * col("copies")) / F.sum("copies")

    def mean(scale: float) -> Column:
        return weighted_avg(col("value") * scale) / scale

    def stddev(scale: float) -> Column:
        offset = col("value") * scale - col("centre") * scale
        variance = weighted_avg(offset * offset) - weighted_avg(offset) ** 2
        return sqrt(greatest(variance, lit(0.0))) / scale

    def rescale_on_overflow(stat_fn: Callable[[float], Column]) -> Column:
        return when(is_finite(stat_fn(1.0)), stat_fn(1.0)).otherwise(
            stat_fn(_DOWNSCALE_FACTOR)
        )

    return (
        join_lookup(value_counts, bounds, [group_key], "inner")
        .filter("value >= low AND value <= high")
        .groupBy(group_key, "total", "centre")
        .agg(
            F.expr("sum(copies) AS kept"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            rescale_on_overflow(mean).alias("mean"),
            rescale_on_overflow(stddev).alias("deviation"),
        )
    )
