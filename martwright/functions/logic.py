"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false so that it can be negated safely."""
    return condition.eqNullSafe(True)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    cases = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*cases, lit(None).cast("string"))
