"""Approximate quantiles per group using two-stage aggregation of KLL sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline_outer,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
)

from martwright.functions.exact import finite_or_null

PARTITIONS_PER_MERGE = 1_000
# A KLL sketch of size k has a worst-case rank error of about 2 / k. This gives a 4x safety margin.
_SKETCH_SIZE_TIMES_ERROR = 8


def profile_measures(
    df: DataFrame,
    by: str,
    measures: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute summary statistics for the finite values of double columns in a single pass.

    Returns one row per group and ``measure`` that has values. ``value_count``, ``min_value`` and
    ``max_value`` are exact. Each named quantile is an input value with a normalized rank error of
    at most ``rank_error``.

    Only sketches are shuffled. A group present in every input partition has one sketch from each,
    so they are first merged in buckets of 1,000 partitions to avoid sending them all to one task.
    """
    sketch_size = round(_SKETCH_SIZE_TIMES_ERROR / rank_error)

    def build_partial_profile(measure: str) -> Column:
        value = finite_or_null(col(measure))
        return struct(
            count(value).alias("count"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            kll_sketch_agg_double(value, sketch_size).alias("sketch"),
        ).alias(measure)

    def merge_partial_profiles(measure: str) -> Column:
        partial_profile = col(measure)
        return struct(
            lit(measure).alias("measure"),
            F.sum(partial_profile["count"]).alias("value_count"),
            F.min(partial_profile["min"]).alias("min_value"),
            F.max(partial_profile["max"]).alias("max_value"),
            kll_merge_agg_double(partial_profile["sketch"], sketch_size).alias(
                "_sketch"
            ),
        )

    estimates = kll_sketch_get_quantile_double("_sketch", lit(list(quantiles.values())))
    return (
        df.select(by, *measures)
        .withColumn("_lot", floor(spark_partition_id() / PARTITIONS_PER_MERGE))
        .groupBy(by, "_lot")
        .agg(*map(build_partial_profile, measures))
        .groupBy(by)
        .agg(array(*map(merge_partial_profiles, measures)).alias("_profiles"))
        .select(by, inline_outer("_profiles"))
        .filter(col("value_count") > 0)
        .withColumns({name: estimates[index] for index, name in enumerate(quantiles)})
        .drop("_sketch")
    )
