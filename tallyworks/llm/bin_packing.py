"""Bin packing on a histogram of item lengths.

Items of equal length are interchangeable, so a plan only records how many bins use each pattern of
lengths. Plan size and running time depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """``n_bins`` identical bins, whose ``content`` is given as (length, count per bin) pairs."""

    content: tuple[tuple[int, int], ...]
    n_bins: int


class RemainingItems:
    """A multiset of the lengths of items not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = {length: count for length, count in counts.items() if count}
        self.lengths = sorted(self.counts)

    def ascending(self, above: int, exclude: Sequence[int]) -> Iterator[int]:
        """Yield sorted items longer than ``above``, minus ``exclude``, up to three per length."""
        for index in range(bisect_right(self.lengths, above), len(self.lengths)):
            length = self.lengths[index]
            yield from repeat(
                length, min(self.counts[length] - exclude.count(length), 3)
            )

    def longest(self, free_space: int, exclude: Sequence[int]) -> int:
        """Return the longest item that fits once ``exclude`` is removed, or 0 if there is none."""
        for index in reversed(range(bisect_right(self.lengths, free_space))):
            if self.counts[length := self.lengths[index]] > exclude.count(length):
                return length
        return 0

    def can_fit(
        self, n_items: int, free_space: int, exclude: Sequence[int], above: int = 0
    ) -> bool:
        """Check whether any ``n_items`` items longer than ``above`` fit together in the space."""
        shortest = list(islice(self.ascending(above, exclude), n_items))
        return len(shortest) == n_items and sum(shortest) <= free_space

    def fill_bins(self, items: Sequence[int]) -> BinPattern:
        """Fill as many bins as possible with the pattern ``items``, removing the items used."""
        content = Counter(items)
        n_bins = min(
            self.counts[length] // per_bin for length, per_bin in content.items()
        )
        for length, per_bin in content.items():
            self.counts[length] -= n_bins * per_bin
            if not self.counts[length]:
                del self.counts[length], self.lengths[bisect_left(self.lengths, length)]
        return BinPattern(tuple(content.items()), n_bins)


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length: dominance reduction, then best fit."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello-Toth reduction; return bins of an optimal packing and the leftover counts.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of a distinct
    item of A. A set that dominates all other sets containing its first item can be fixed as a bin.
    Removing items only removes competing sets, so the pattern is repeated until its items run out.
    """
    remaining = RemainingItems(counts)
    fixed_patterns = []
    while True:
        n_fixed = len(fixed_patterns)
        for length in remaining.lengths[::-1]:
            while length in remaining.counts and (
                items := _find_dominant_set(remaining, length, capacity)
            ):
                fixed_patterns.append(remaining.fill_bins(items))
        if len(fixed_patterns) == n_fixed:
            return fixed_patterns, remaining.counts


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin that fits it, or to a new bin.

    The chosen bin remains the best fit for items of the same length until no more fit, so
    identical bins are filled in one step.
    """
    open_bins: list[tuple[int, BinPattern]] = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            index = bisect_left(open_bins, (length,))
            is_new = index == len(open_bins)
            free_space, (content, n_bins) = (
                (capacity, ((), n_remaining)) if is_new else open_bins.pop(index)
            )
            per_bin = min(free_space // length, n_remaining)
            n_filled = min(n_bins, n_remaining // per_bin)
            insort(
                open_bins,
                (
                    free_space - per_bin * length,
                    BinPattern((*content, (length, per_bin)), n_filled),
                ),
            )
            if n_filled < n_bins and not is_new:
                insort(open_bins, (free_space, BinPattern(content, n_bins - n_filled)))
            n_remaining -= n_filled * per_bin
    return [pattern for _, pattern in open_bins]


def _find_dominant_set(
    remaining: RemainingItems, item: int, capacity: int
) -> tuple[int, ...] | None:
    """Return a provably dominant set of up to three items that includes ``item``, or None."""
    free_space = capacity - item
    second = remaining.longest(free_space, [item])
    if not second:
        return (item,)
    if second == free_space or not remaining.can_fit(2, free_space, [item]):
        return item, second
    if remaining.can_fit(3, free_space, [item]):
        return None

    # At most two more items fit, and no item that fits is longer than `second`.
    if third := remaining.longest(free_space - second, [item, second]):
        has_competing_pair = remaining.can_fit(2, free_space, [item], above=third)
        return None if has_competing_pair else (item, second, third)
    for shorter in remaining.ascending(0, [item]):
        if 2 * shorter > free_space:
            break
        if shorter + remaining.longest(free_space - shorter, [item, shorter]) > second:
            return None
    return item, second
