"""Patience diff: align two sequences on items that are unique in both, and detect moved blocks."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from itertools import pairwise
from typing import NamedTuple

Match = tuple[int, int]


def _index_positions(items: Sequence[Hashable]) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos, item in enumerate(items):
        positions[item].append(pos)
    return positions


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Match items that are unique on both sides. If there are none, match shared items by order of occurrence."""
    right_index = _index_positions(right)
    shared = [
        (left_pos, right_index[item])
        for item, left_pos in _index_positions(left).items()
        if item in right_index
    ]
    unique = [
        (left_pos, right_pos)
        for left_pos, right_pos in shared
        if len(left_pos) == len(right_pos) == 1
    ]
    return sorted(
        match
        for left_pos, right_pos in unique or shared
        for match in zip(left_pos, right_pos)
    )


def _longest_increasing_matches(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches with increasing right positions, using patience sorting."""
    tops: list[int] = []
    piles: list[tuple] = []
    for match in matches:
        pile = bisect_left(tops, match[1])
        tops[pile : pile + 1] = [match[1]]
        piles[pile : pile + 1] = [(match, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, increasing on both sides."""
    matches: list[Match] = []
    gaps = [(0, 0, len(left), len(right))]
    while gaps:
        a, b, a_end, b_end = gaps.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        anchors = [
            (a + x, b + y)
            for x, y in _longest_increasing_matches(
                _find_anchors(left[a:a_end], right[b:b_end])
            )
        ]
        if anchors:
            matches += anchors
            gaps += [
                (x + 1, y + 1, *end)
                for (x, y), end in pairwise([(a - 1, b - 1), *anchors, (a_end, b_end)])
            ]
    return sorted(matches)


class IndexedSequence:
    """A sequence with a position index of its `items`, so alignment cost depends only on the shared items."""

    def __init__(self, items: Sequence[Hashable]):
        self.items = items
        self.places = _index_positions(items)

    def excerpt(self, shared: set[Hashable]) -> list[int]:
        """Return the positions of shared items, plus the start of each unshared run to represent it in alignment."""
        positions = [pos for item in shared for pos in self.places[item]]
        return sorted(
            {0, *positions, *(pos + 1 for pos in positions)} - {len(self.items)}
        )


class MatchingBlock(NamedTuple):
    """A run of `size` matching items starting at positions `left` and `right`."""

    left: int
    right: int
    size: int


def find_common_blocks(
    left: IndexedSequence, right: IndexedSequence
) -> list[MatchingBlock]:
    """Return the aligned runs of items that are contiguous in both sequences."""
    shared = left.places.keys() & right.places.keys()
    left_pos = left.excerpt(shared)
    right_pos = right.excerpt(shared)
    blocks: list[MatchingBlock] = []
    continuation = None
    for a, b in align(
        [left.items[pos] for pos in left_pos], [right.items[pos] for pos in right_pos]
    ):
        size = blocks.pop().size if (a, b) == continuation else 0
        blocks.append(MatchingBlock(left_pos[a] - size, right_pos[b] - size, size + 1))
        continuation = (a + 1, b + 1)
    return blocks


class _SuffixAutomaton:
    """A suffix automaton. Each state represents the substrings with the same end positions; `end` holds the first."""

    def __init__(self, items: Sequence[Hashable]):
        transitions, suffix_links, size, end = (
            self.moves,
            self.shorter,
            self.size,
            self.end,
        ) = ([{}], [-1], [0], [0])

        def add_state(*values) -> int:
            for column, value in zip((transitions, suffix_links, size, end), values):
                column.append(value)
            return len(transitions) - 1

        last = 0
        for pos, item in enumerate(items, 1):
            state, last = last, add_state({}, 0, pos, pos)
            while state >= 0 and item not in transitions[state]:
                transitions[state][item] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][item]
            if size[target] > size[state] + 1:
                clone = add_state(
                    dict(transitions[target]),
                    suffix_links[target],
                    size[state] + 1,
                    end[target],
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][item] == target:
                    transitions[state][item] = clone
                    state = suffix_links[state]

    def longest_in(self, left: Sequence[Hashable]) -> list[MatchingBlock]:
        """Return the maximal runs of `left` that occur in the indexed sequence, in order. They may overlap."""
        blocks: list[MatchingBlock] = []
        state = size = 0
        for pos, item in enumerate(left, 1):
            while state and item not in self.moves[state]:
                state = self.shorter[state]
                size = self.size[state]
            if item in self.moves[state]:
                state, size = self.moves[state][item], size + 1
                if blocks and blocks[-1].left == pos - size:
                    blocks.pop()
                blocks.append(MatchingBlock(pos - size, self.end[state] - size, size))
        return blocks


def find_covering_blocks(
    left: IndexedSequence,
    right: IndexedSequence,
    predicate: Callable[[MatchingBlock], bool],
) -> list[MatchingBlock]:
    """Return blocks covering every run of `left` that satisfies `predicate` and occurs anywhere in `right`.

    Moved and repeated runs are included. `predicate` must be monotonic: if it accepts part of a run, it must accept
    the whole run. Aligned blocks come first. The rest are found in one linear pass, whereas repeated alignment would
    take one pass per moved block.
    """
    blocks = list(filter(predicate, find_common_blocks(left, right)))
    shared = left.places.keys() & right.places.keys()
    unmatched = {pos for item in shared for pos in left.places[item]}
    unmatched.difference_update(
        *(range(start, start + size) for start, _, size in blocks)
    )
    if not unmatched:
        return blocks
    left_pos = left.excerpt(shared)
    right_pos = right.excerpt(shared)
    runs = _SuffixAutomaton([right.items[pos] for pos in right_pos]).longest_in(
        [left.items[pos] for pos in left_pos]
    )
    end = 0
    for run in filter(
        predicate,
        (MatchingBlock(left_pos[a], right_pos[b], size) for a, b, size in runs),
    ):
        start, end = max(run.left, end), run.left + run.size
        if not unmatched.isdisjoint(range(start, end)):
            blocks.append(
                MatchingBlock(start, run.right + start - run.left, end - start)
            )
    return blocks
