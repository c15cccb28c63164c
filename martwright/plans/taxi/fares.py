"""Fit a model of expected trip fares and flag outliers that suggest meter errors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, expr, percentile, rint

from martwright.functions.exact import is_finite
from martwright.functions.temporal import DayRange
from martwright.plans.taxi.quality import MAX_MILES
from martwright.plans.taxi.source import FEBRUARY, JANUARY, MARCH, read_trips

MAX_TRIP_MINUTES = 180
# A fare is an outlier if its deviation from the expected fare exceeds both thresholds.
OUTLIER_ABS_THRESHOLD = 10
OUTLIER_REL_THRESHOLD = 0.5

# Bins per unit on the asinh scale. Valid trips span fewer than 10,000 distance-duration cells.
_GRID_RESOLUTION = 16
_FARE_RESOLUTION = 200
_FIT_ITERATIONS = 60
_CENT = 0.01


@dataclass(frozen=True)
class FareModel:
    """Linear fare model with a base charge and per-mile and per-minute rates."""

    base: float = 0.0
    per_mile: float = 0.0
    per_minute: float = 0.0

    @property
    def fare(self) -> Column:
        """The predicted fare for a row returned by ``filter_valid_trips``."""
        distance_charge = self.per_mile * col("trip_distance_miles")
        return self.base + distance_charge + self.per_minute * col("minutes")


def filter_valid_trips(trips: DataFrame, days: DayRange) -> DataFrame:
    """Keep trips in the date range with a finite fare and a plausible distance and duration.

    Adds the duration as a ``minutes`` column.
    """
    miles = col("trip_distance_miles")
    pickup = col("pickup_at")
    dropoff = col("dropoff_at")
    valid_trips = trips.filter(
        days.holds_time(pickup)
        & is_finite(col("fare_amount"))
        & (miles > 0)
        & (miles <= MAX_MILES)
        & (dropoff > pickup)
        & (dropoff <= pickup + expr(f"INTERVAL {MAX_TRIP_MINUTES} MINUTES"))
    )
    seconds = (dropoff - pickup).cast("decimal(18,6)").cast("double")
    return valid_trips.withColumn("minutes", seconds / 60)


def fit_fare_model(valid_trips: DataFrame) -> FareModel:
    """Fit a fare model that is robust to outliers. Empty input yields all-zero coefficients.

    A single pass bins the trips into a fixed distance-duration grid and takes each cell's median
    fare to suppress outliers. Least absolute deviations (LAD) regression over the cells then
    limits the influence of sparse cells whose median is itself an outlier.
    """

    def bin_column(column: str, resolution: int) -> Column:
        return rint(asinh(column) * resolution).alias(f"{column}_step")

    cell_keys = [
        bin_column("trip_distance_miles", _GRID_RESOLUTION),
        bin_column("minutes", _GRID_RESOLUTION),
    ]
    histogram = valid_trips.groupBy(
        *cell_keys, bin_column("fare_amount", _FARE_RESOLUTION)
    ).count()
    cells = histogram.groupBy("trip_distance_miles_step", "minutes_step").agg(
        percentile("fare_amount_step", 0.5, col("count")), F.sum("count")
    )
    grid = np.array(sorted(cells.collect()), dtype=float)
    if not grid.size:
        return FareModel()
    predictors = np.column_stack(
        [np.ones(len(grid)), np.sinh(grid[:, :2] / _GRID_RESOLUTION)]
    )
    fares = np.sinh(grid[:, 2] / _FARE_RESOLUTION)
    # Square-root weighting keeps one heavily duplicated outlier from dominating the fit.
    weights = np.sqrt(grid[:, 3])
    return FareModel(*map(float, _fit_lad_regression(predictors, fares, weights)))


def flag_fare_outliers(valid_trips: DataFrame, model: FareModel) -> DataFrame:
    """Add ``expected_fare`` and an ``is_junk`` flag for deviations above both outlier thresholds."""
    expected = col("expected_fare")
    abs_error = F.abs(col("fare_amount") - expected)
    return valid_trips.withColumn("expected_fare", model.fare).withColumn(
        "is_junk",
        (abs_error > OUTLIER_ABS_THRESHOLD)
        & (abs_error > expected * OUTLIER_REL_THRESHOLD),
    )


def fare_model_junk_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag fare outliers in March using a model trained only on January and February."""
    trips = read_trips(spark, sf_dir)
    model = fit_fare_model(
        filter_valid_trips(trips, DayRange.covering([JANUARY, FEBRUARY]))
    )
    return flag_fare_outliers(
        filter_valid_trips(trips, DayRange.of(MARCH)), model
    ).select(
        "pickup_at",
        "dropoff_at",
        "pu_zone_id",
        "trip_distance_miles",
        "fare_amount",
        "expected_fare",
        "is_junk",
    )


def _fit_lad_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by iteratively reweighted least squares, starting from a weighted-median intercept."""
    coefficients = np.zeros(x.shape[1])
    coefficients[0] = np.quantile(y, 0.5, weights=weights, method="inverted_cdf")
    for _ in range(_FIT_ITERATIONS):
        residuals = y - x @ coefficients
        irls_weights = weights / np.maximum(np.abs(residuals), _CENT)
        coefficients += np.linalg.lstsq(
            x.T @ (x * irls_weights[:, None]), x.T @ (residuals * irls_weights)
        )[0]
    return coefficients
