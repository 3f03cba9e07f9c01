"""Bin-packing plans computed from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are bins with equal free space. The plan therefore
assigns them in bulk, and its size depends on the bin capacity rather than on the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of a range of equal-length pieces to consecutive bins, ``per_bin`` to each."""

    length: int
    first_number: int
    pieces: int
    first_bin: int
    first_offset: int
    per_bin: int


class _BinPacker:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = counts
        self.waiting = Counter(counts)
        self.placements: list[Placement] = []
        self._bins = 0
        self._with_gap: defaultdict[int, deque[range]] = defaultdict(deque)

    def _open(self, num_bins: int) -> range:
        self._bins += num_bins
        return range(self._bins - num_bins, self._bins)

    def _fill(
        self, bins: range, free_space: int, per_bin_counts: Mapping[int, int]
    ) -> None:
        """Place ``per_bin_counts[length]`` pieces of each length in every bin of ``bins``."""
        for length, per_bin in per_bin_counts.items():
            start = self.counts[length] - self.waiting[length]
            count = len(bins) * per_bin
            offset = self.capacity - free_space
            self.placements.append(
                Placement(length, start, count, bins.start, offset, per_bin)
            )
            self.waiting[length] -= count
            free_space -= length * per_bin
        self._with_gap[free_space].append(bins)

    def match(self, length: int) -> None:
        """Place each large piece in a new bin, paired with the longest large piece that fits."""
        for other_length in range(
            min(length, self.capacity - length), self.capacity // 3, -1
        ):
            pair = Counter([length, other_length])
            if num_pairs := min(
                self.waiting[size] // count for size, count in pair.items()
            ):
                self._fill(self._open(num_pairs), self.capacity, pair)
            if not self.waiting[length]:
                return
        if self.waiting[length]:
            self._fill(self._open(self.waiting[length]), self.capacity, {length: 1})

    def best_fit(self, length: int) -> None:
        """Place each small piece in the fullest bin that fits it, opening a new bin if needed."""
        free_space = length
        while remaining := self.waiting[length]:
            while free_space < self.capacity and not self._with_gap[free_space]:
                free_space += 1
            # After taking a piece, a bin remains the best fit until no more pieces fit.
            per_bin = min(free_space // length, remaining)
            num_bins = remaining // per_bin
            candidates = self._with_gap[free_space]
            bins = candidates.popleft() if candidates else self._open(num_bins)
            if bins[num_bins:]:
                candidates.appendleft(bins[num_bins:])
            self._fill(bins[:num_bins], free_space, {length: per_bin})


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` pieces of each length to bins, longest first.

    Pieces over a third of the capacity are paired greedily, at most two per bin. The rest are
    packed using best-fit decreasing.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    packer = _BinPacker(counts, capacity)
    for length in sorted(counts, reverse=True):
        if 3 * length > capacity:
            packer.match(length)
        else:
            packer.best_fit(length)
    return packer.placements
