"""Expressions for bucketing and categorizing values."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, as_column

ALL = "all"
UNKNOWN = "unknown"


def bucketize(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[Any]
) -> Column:
    """Return the label of the bucket containing ``value``, or null for null input.

    Each bucket includes its lower edge, and ``labels[0]`` is for values below the first edge.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("there must be one more label than edges")
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError("edges must rise")
    value = as_column(value)
    bucket = F.when(value.isNull(), F.lit(None))
    for edge, label in zip(edges, labels):
        bucket = bucket.when(value < edge, F.lit(label))
    return bucket.otherwise(F.lit(labels[-1]))


def classify_position(position: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``first`` for position 1, else ``last`` if it equals ``total``, else ``other``."""
    position = as_column(position)
    boundary_label = F.when(position == 1, "first").when(
        position == as_column(total), "last"
    )
    return boundary_label.otherwise("other")


def indicator(category: ColumnOrName, value: Any) -> Column:
    """Compare ``category`` to ``value`` with null-safe equality, so negating it keeps nulls."""
    return as_column(category).eqNullSafe(value)


def is_in(category: ColumnOrName, values: Collection[Any]) -> Column:
    """Check whether ``category`` is in ``values``; false if ``values`` is empty."""
    return as_column(category).isin(*values) if values else F.lit(False)


def label_or_unknown(value: ColumnOrName) -> Column:
    """Cast the value to a string, replacing null with ``unknown``."""
    return F.coalesce(as_column(value).cast("string"), F.lit(UNKNOWN))


def in_daypart(
    weekday: ColumnOrName, time: ColumnOrName, day: str, start_time: str, end_time: str
) -> Column:
    """Check whether a row falls on ``day``, strictly between two ``HH:mm:ss`` times."""
    return (
        (as_column(weekday) == day)
        & (as_column(time) > start_time)
        & (as_column(time) < end_time)
    )
