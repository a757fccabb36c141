"""Time ranges for loads, refreshes and dashboard filters."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column

from tallyworks.functions.core import ColumnOrName, as_column
from tallyworks.functions.temporal import EPOCH, timestamp_literal

ONE_SECOND = timedelta(seconds=1)


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range between two naive UTC timestamps, in whole seconds."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound.tzinfo is not None or bound.microsecond:
                raise ValueError(f"{bound} must be a whole second without a time zone")
        if self.start > self.end:
            raise ValueError(
                f"the range starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> TimeRange:
        """Read two ISO times, such as ``2019-09-24 18:00``. An offset is converted to UTC."""
        return cls(_parse_utc(start), _parse_utc(end))

    @classmethod
    def parse_optional(cls, start: str | None, end: str | None) -> TimeRange | None:
        """Like :meth:`parse`, but return ``None`` if neither bound is given."""
        if (start is None) != (end is None):
            raise ValueError("give both a start and an end, or neither")
        return None if start is None else cls.parse(start, end)

    def widened(self, margin: timedelta) -> TimeRange:
        """Return the range extended by ``margin`` at both ends."""
        return TimeRange(self.start - margin, self.end + margin)

    def days(self) -> list[str]:
        """Return the dates that the range overlaps, as ``yyyy-MM-dd``."""
        start_date = self.start.date()
        end_date = self.end.date()
        return [
            str(start_date + timedelta(days=n))
            for n in range((end_date - start_date).days + 1)
        ]

    def holds(self, time_col: ColumnOrName) -> Column:
        """Return a predicate for ``timestamp_ntz`` values within the range."""
        return as_column(time_col).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def holds_epoch_ms(self, epoch_ms: ColumnOrName) -> Column:
        """Return a predicate for epoch milliseconds in the range, including its entire last second.

        The bounds are converted rather than the column, to allow predicate pushdown to the file scan.
        """
        start_ms, end_ms = (
            (bound - EPOCH) // ONE_SECOND * 1000 for bound in (self.start, self.end)
        )
        return as_column(epoch_ms).between(start_ms, end_ms + 999)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``max_ranges`` inclusive ranges, split at the widest gaps."""
    starts, ends = [], []
    for start, end in sorted(ranges):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    widest_gap_indices = sorted(
        range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
    )
    split_points = sorted({0, *widest_gap_indices[: max_ranges - 1], len(starts)})
    return [(starts[low], ends[high - 1]) for low, high in pairwise(split_points)]


def _parse_utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC).replace(tzinfo=None)
    )
