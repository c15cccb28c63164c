"""Data quality gates: row count thresholds that data must pass before moving downstream."""

from pyspark.sql import Column
from pyspark.sql.functions import when

OK = "ok"
EMPTY = "empty"
DROPPED = "dropped"


def row_count_dropped_over_half(old_count: Column, new_count: Column) -> Column:
    """Check whether a previously non-empty table's row count fell by strictly more than half."""
    return (old_count > 0) & (new_count.cast("decimal(20,0)") * 2 < old_count)


def check_row_count(old_count: Column, new_count: Column) -> Column:
    """Check if a table may replace its published version: ``ok``, ``empty`` or ``dropped``."""
    has_dropped = row_count_dropped_over_half(old_count, new_count)
    return when(new_count == 0, EMPTY).when(has_dropped, DROPPED).otherwise(OK)


def is_within_percent_threshold(
    invalid_count: Column, row_count: Column, percent: int
) -> Column:
    """Check whether invalid rows are at most ``percent`` of all rows, using integer arithmetic."""
    return invalid_count * 100 <= row_count * percent
