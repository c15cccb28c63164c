"""Exact, order-independent arithmetic on floating-point columns.

Sources store monetary amounts as doubles. Summing doubles can change the last cent depending on
partitioning, and casting each row to a decimal makes an aggregation about four times slower. These
aggregates instead split each value into digit groups and sum each group as a 64-bit integer.

A total is a struct holding the sums of the ``whole`` and ``fraction`` parts, the ``count`` of
values, and the number of invalid values (``broken``). Building or merging totals never raises on an
invalid value. Only finalizing a total does, so invalid values only affect rows that are returned.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error, try_divide, when

EXACT_TYPE = "decimal(37,18)"
_TOTAL_FIELDS = {
    "whole": "decimal(38,0)",
    "fraction": EXACT_TYPE,
    "count": "bigint",
    "broken": "bigint",
}


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def exact_total(column: str) -> Column:
    """Aggregate doubles into a total, using their decimal representation to 18 decimal places.

    Nulls are skipped. NaN, infinities and values with more than 27 integer digits (too large for
    any result) are counted in ``broken``.
    """
    value = f"`{column}`"
    millionths = f"rint({value} * 1e6)"
    # A decimal of up to 15 digits that round-trips to the same double is its printed form.
    # Nearly all values take this fast path and skip the slow cast below.
    round_trips = f"abs({value}) < 1e9 AND {millionths} / 1e6 = {value}"
    fraction = f"CAST(try_cast({value} AS {EXACT_TYPE}) % 1 AS decimal(18,18))"
    return _aggregate_total(
        value,
        {
            -6: f"if({round_trips}, bigint({millionths}), bigint({fraction} * 1e6BD)) % 1000000",
            -12: f"if({round_trips}, 0, bigint({fraction} * 1e12BD) % 1000000)",
            -18: f"if({round_trips}, 0, bigint({fraction} * 1e18BD) % 1000000)",
        },
    )


def sum_ratios(column: str) -> Column:
    """Aggregate a column of ratios into a total, rounding each to 14 decimal places."""
    value = f"`{column}`"
    scaled = f"if(abs({value}) < 1e18, {value} - bigint({value}), 0) * 1e7"
    return _aggregate_total(
        value,
        {
            -7: f"bigint(rint({scaled}))",
            -14: f"bigint(rint(({scaled} - rint({scaled})) * 1e7))",
        },
    )


def merge_totals(column: str) -> Column:
    """Aggregate a column of partial totals into a single total."""
    return _build_total_struct(
        {field: f"sum(`{column}`.{field})" for field in _TOTAL_FIELDS}
    )


def finalize_sum(total_col: str, places: int = 18) -> Column:
    """Convert totals to decimals. Empty totals yield null, and invalid values raise an error.

    Fewer ``places`` allow larger sums. Extra digits are truncated toward zero, which does not
    affect later rounding to a smaller scale.
    """
    whole, fraction, count, invalid_count = (
        f"`{total_col}`.{field}" for field in _TOTAL_FIELDS
    )
    dtype = f"decimal(37,{places})"
    is_negative = f"{whole} < -floor({fraction})"
    truncated = (
        f"if({is_negative}, ceil({fraction}, {places}), floor({fraction}, {places}))"
    )
    sum_expr = f"try_cast(try_cast({whole} AS {dtype}) + CAST({truncated} AS {dtype}) AS {dtype})"
    error = f"raise_error('{total_col} cannot be computed from NaN, infinite or oversized values')"
    return F.expr(
        f"if({count} > 0, coalesce(if({invalid_count} = 0, {sum_expr}, NULL), {error}), NULL)"
    )


def finalize_mean(total_col: str, places: int = 18) -> Column:
    """Return ``finalize_sum`` divided by the number of values."""
    return try_divide(finalize_sum(total_col, places), col(total_col)["count"])


def finalize_ratio_mean(total_col: str) -> Column:
    """Return the mean of a ``sum_ratios`` total, or null if it has no values.

    The last decimal place is rounded off because it only holds the ratios' rounding error. Three
    thirds must sum to one, or a mean exactly on a rounding midpoint would later round incorrectly.
    """
    return F.round(finalize_mean(total_col), 13)


def to_decimal(value: Column, decimal_type: str) -> Column:
    """Round half away from zero to ``decimal_type``. Overflow is an error in any SQL mode."""
    overflow_error = when(
        value.isNotNull(), raise_error(f"a value overflows {decimal_type}")
    )
    return coalesce(value.try_cast(decimal_type), overflow_error)


def _aggregate_total(value: str, fraction_groups: Mapping[int, str]) -> Column:
    # Java 17 prints some round values above 1e16 with a spurious digit, so try 15 digits first.
    rounded_text = f"format_string('%.14e', {value})"
    text = f"if(double({rounded_text}) = {value}, {rounded_text}, string({value}))"
    decimal_value = f"try_cast({text} AS decimal(36,9))"
    is_small = f"abs({value}) < 1e9 OR {value} IS NULL"
    whole_groups = {
        0: f"if({is_small}, bigint({value}), bigint({decimal_value} % 1e9BD))",
        9: f"if({is_small}, 0, ({decimal_value} div 1e9BD) % 1000000000)",
        18: f"if({is_small}, 0, {decimal_value} div 1e18BD)",
    }
    return _build_total_struct(
        {
            "whole": _sum_digit_groups(whole_groups, _TOTAL_FIELDS["whole"]),
            "fraction": _sum_digit_groups(fraction_groups, EXACT_TYPE),
            "count": f"count({value})",
            "broken": f"count_if(abs({value}) >= 1e27)",
        }
    )


def _build_total_struct(fields: Mapping[str, str]) -> Column:
    casts = (
        f"CAST({expr} AS {_TOTAL_FIELDS[name]}) AS {name}"
        for name, expr in fields.items()
    )
    return F.expr(f"struct({', '.join(casts)})")


def _sum_digit_groups(groups: Mapping[int, str], decimal_type: str) -> str:
    """Build SQL that sums each digit group, scales it by its power of ten and adds the results."""
    total = "0"
    for power, digits in groups.items():
        term = f"CAST(coalesce(sum({digits}), 0) AS decimal(19,0)) * 1e{power}BD"
        total = f"CAST({total} + CAST({term} AS {decimal_type}) AS {decimal_type})"
    return total
