"""Line-level patience diff of two documents, with a running time that scales with the shorter one."""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

Match = tuple[int, int]


class LineIndex:
    """A document's line hashes and lengths, with an index from hash to positions. Blank lines are never anchors."""

    def __init__(self, hashes: Sequence[int], lengths: Sequence[int]):
        self.hashes = hashes
        self.lengths = lengths
        self._places = defaultdict(list)
        for pos in itertools.compress(itertools.count(), lengths):
            self._places[hashes[pos]].append(pos)

    def first_two(self, line_hash: int, start: int, end: int) -> list[int]:
        """Return up to the first two positions of a line in ``[start, end)``, which is enough to test uniqueness."""
        positions = self._places.get(line_hash, ())
        first = bisect_left(positions, start)
        return [pos for pos in positions[first : first + 2] if pos < end]


def common_blocks(
    earlier: LineIndex, later: LineIndex, min_block_chars: int
) -> Iterator[int]:
    """Yield the later document's line numbers in aligned blocks of at least ``min_block_chars`` characters.

    Blank lines at the start of a block are skipped. A single alignment cannot capture reordered blocks, so each
    unmatched range of the later document is realigned with the earlier document until no more lines match.
    """
    alignment = {}
    unmatched_ranges = [(0, len(later.hashes))]
    while unmatched_ranges:
        start, end = unmatched_ranges.pop()
        if start < end and (matches := patience_matches(earlier, later, start, end)):
            alignment.update(
                (later_pos, earlier_pos) for earlier_pos, later_pos in matches
            )
            boundaries = [start - 1, *[later_pos for _, later_pos in matches], end]
            unmatched_ranges += [
                (before + 1, after) for before, after in itertools.pairwise(boundaries)
            ]
    ranked = enumerate(sorted(alignment))
    for _, block in itertools.groupby(
        ranked, lambda item: (item[1] - item[0], alignment[item[1]] - item[0])
    ):
        positions = [pos for _, pos in block]
        if sum(later.lengths[pos] for pos in positions) >= min_block_chars:
            yield from itertools.dropwhile(
                lambda pos: not later.lengths[pos], positions
            )


def patience_matches(
    earlier: LineIndex, later: LineIndex, start: int, end: int
) -> list[Match]:
    """Align ``earlier`` with a range of ``later`` and return the matching line positions, increasing in both."""
    matches = []
    gaps = [(0, len(earlier.hashes), start, end)]
    while gaps:
        left, left_end, right, right_end = gaps.pop()
        while (
            left < left_end
            and right < right_end
            and earlier.hashes[left] == later.hashes[right]
        ):
            matches.append((left, right))
            left, right = left + 1, right + 1
        while (
            left < left_end
            and right < right_end
            and earlier.hashes[left_end - 1] == later.hashes[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if anchors := _longest_increasing_subsequence(
            _find_anchors(earlier, later, left, left_end, right, right_end)
        ):
            matches += anchors
            boundaries = [(left - 1, right - 1), *anchors, (left_end, right_end)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in itertools.pairwise(boundaries)
            ]
    return sorted(matches)


def _find_anchors(
    earlier: LineIndex,
    later: LineIndex,
    left: int,
    left_end: int,
    right: int,
    right_end: int,
) -> list[Match]:
    """Match lines that occur exactly once on each side, falling back to the first occurrence of each common line."""
    shorter = (
        earlier.hashes[left:left_end]
        if left_end - left < right_end - right
        else later.hashes[right:right_end]
    )
    occurrences = [
        (earlier.first_two(h, left, left_end), later.first_two(h, right, right_end))
        for h in set(shorter)
    ]
    unique = [(i[0], j[0]) for i, j in occurrences if len(i) == len(j) == 1]
    return sorted(unique or [(i[0], j[0]) for i, j in occurrences if i and j])


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches that increases on both sides, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        pile_nodes[pile : pile + 1] = [(match, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]
