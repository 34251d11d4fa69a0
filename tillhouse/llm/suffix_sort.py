"""Suffix array construction by merge sort, with O(log n) comparisons between suffixes.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the longest common prefix
(LCP) of two suffixes, and the next byte determines their order. The comparisons of each merge step are vectorised.
Hashes can collide, so the result is verified against the raw bytes, and the sort is retried with another base on failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import offsets_to_segment_ids, concat_ranges, mix64

# Bases of the polynomial hash modulo 2**64, tried in order. Bases congruent to 5 modulo 8 have the longest period.
HASH_BASES = tuple(
    int(seed) & ~7 | 5 for seed in mix64(np.arange(1, 9, dtype=np.uint64))
)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class PrefixHashes:
    """Polynomial hashes of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASES[0]):
        self.base = base
        self.powers = _powers(base, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[1:], out=self.sums[1:])

    def of_windows(self, length: int) -> np.ndarray:
        """Return the position-independent rolling hash of each substring of `length` bytes."""
        shifted = self.sums[length:] - self.sums[:-length]
        return shifted * _powers(pow(self.base, -1, 1 << 64), len(shifted))

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        sums, powers = self.sums, self.powers
        return (sums[a + length] - sums[a]) * powers[b] == (
            sums[b + length] - sums[b]
        ) * powers[a]

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based longest common extension of each pair of positions, capped at `limit` bytes."""
        mismatch_idx = np.flatnonzero(~self._equal(a, b, limit))
        a = a[mismatch_idx]
        b = b[mismatch_idx]
        high = limit[mismatch_idx]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            matches = self._equal(a, b, middle)
            low = np.where(matches, middle, low)
            high = np.where(matches, high, middle)
        extension = limit.copy()
        extension[mismatch_idx] = low
        return extension


@dataclass(frozen=True)
class SuffixArray:
    """Suffix indices in sorted `order`, and in `common` each one's LCP length with its predecessor in the group."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, shared by those in a group with the same first `length` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


class _SuffixSorter:
    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        group_offsets: np.ndarray,
        base: int,
    ):
        self.data = np.append(data, np.uint8(0))
        self.hashes = PrefixHashes(data, base)
        self.starts, self.lengths = starts, lengths
        group_ids = offsets_to_segment_ids(group_offsets)
        self.group_start = group_offsets[group_ids]
        self.group_end = group_offsets[group_ids + 1]

    def _compare(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the comparison result (negative, zero or positive) and the LCP length for each pair of suffixes."""
        a, b = self.starts[x], self.starts[y]
        limit = np.minimum(self.lengths[x], self.lengths[y])
        lcp = self.hashes.common_extension(a, b, limit)
        next_byte_diff = self.data[a + lcp].astype(np.int64) - self.data[b + lcp]
        return (
            np.where(lcp < limit, next_byte_diff, self.lengths[x] - self.lengths[y]),
            lcp,
        )

    def _merge_runs(self, order: np.ndarray, width: int) -> None:
        """Merge adjacent sorted runs in place, using binary search to find each suffix's rank in the other run."""
        run = (np.arange(len(order)) - self.group_start) // width
        other_run_start = self.group_start + (run ^ 1) * width
        merge_idx = np.flatnonzero(other_run_start < self.group_end)
        suffixes = order[merge_idx]
        is_right_run = run[merge_idx] & 1
        other_run_start = other_run_start[merge_idx]
        low = other_run_start.copy()
        high = np.minimum(other_run_start + width, self.group_end[merge_idx])
        active = np.arange(len(merge_idx))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            sorts_before = (
                self._compare(order[middle], suffixes[active])[0] < is_right_run[active]
            )
            low[active[sorts_before]] = middle[sorts_before] + 1
            high[active[~sorts_before]] = middle[~sorts_before]
            active = active[low[active] < high[active]]
        order[merge_idx - is_right_run * width + low - other_run_start] = suffixes

    def sort(self) -> SuffixArray | None:
        """Return the suffix array, or `None` if verification fails because of a hash collision."""
        positions = np.arange(len(self.starts))
        order = positions.copy()
        for level in range(
            int((positions - self.group_start).max(initial=0)).bit_length()
        ):
            self._merge_runs(order, 1 << level)

        non_first_idx = np.flatnonzero(positions > self.group_start)
        previous = order[non_first_idx - 1]
        current = order[non_first_idx]
        signs, lcp = self._compare(previous, current)
        matches = (
            self.data[concat_ranges(self.starts[previous], lcp)]
            == self.data[concat_ranges(self.starts[current], lcp)]
        )
        if not (
            matches.all() and (signs <= 0).all() and (np.sort(order) == positions).all()
        ):
            return None
        lcp_array = np.full(len(order), -1)
        lcp_array[non_first_idx] = lcp
        return SuffixArray(order, lcp_array)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    bases: Sequence[int] = HASH_BASES,
) -> SuffixArray:
    """Sort the strings `data[start : start + length]` within each group of `group_offsets`. The result is exact."""
    for base in bases:
        if result := _SuffixSorter(data, starts, lengths, group_offsets, base).sort():
            return result
    raise ArithmeticError("Hashes collided for every base.")
