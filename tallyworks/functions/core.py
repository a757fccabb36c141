"""Shared helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias every expression with its key."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true when there are no conditions."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false when there are no conditions."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate function: check whether a group has more than one distinct value.

    Variance is unreliable here, as floating-point error can make it nonzero for a constant.
    """
    return F.min(value) < F.max(value)
