"""Find word pairs at edit distance 1 in a vocabulary partition by composing its acceptor with an edit transducer."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from os.path import commonprefix

# Letter -> (next state, number of accepted words that sort before those taking this arc).
Arcs = Mapping[str, tuple[int, int]]

# Transducer states before and after the edit. Any other state is the letter that was just inserted.
_BEFORE, _AFTER = None, ""


class Acceptor:
    """Minimal deterministic acceptor for distinct, sorted words (Daciuk et al., 2000).

    Equivalent states are merged. The offsets on a word's arcs sum to its index in ``words`` (minimal
    perfect hashing), so a traversal can identify a word without reconstructing the string.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[Arcs] = []
        self.is_final: list[bool] = []
        self._accepted: list[int] = []
        self._register: dict[tuple, int] = {}
        # States along the previous word, which may still gain arcs. Each is stored as [is_final, *arcs].
        path, prev_word = [[False]], ""
        for word in words:
            self._close(path, prev_word, len(commonprefix([prev_word, word])))
            path += [[False] for _ in range(len(word) + 1 - len(path))]
            path[-1][0], prev_word = True, word
        self._close(path, prev_word, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[list], word: str, prefix_length: int) -> None:
        for letter in reversed(word[prefix_length:]):
            state = self._state(*path.pop())
            path[-1].append((letter, state))

    def _state(self, is_final: bool, *arcs: tuple[str, int]) -> int:
        state = self._register.setdefault((is_final, arcs), len(self.arcs))
        if state == len(self.arcs):
            offsets = list(
                itertools.accumulate(
                    (self._accepted[target] for _, target in arcs),
                    initial=int(is_final),
                )
            )
            self.arcs.append(
                {
                    letter: (target, offset)
                    for (letter, target), offset in zip(arcs, offsets)
                }
            )
            self.is_final.append(is_final)
            self._accepted.append(offsets[-1])
        return state


def one_edit_arcs(
    state: str | None, input_arcs: Arcs, output_arcs: Arcs
) -> Iterator[tuple[str, str, str | None]]:
    """Yield (input label, output label, next state) for each edit transducer arc compatible with the given arcs.

    The transducer applies exactly one edit. To have a single path per unordered word pair, it only substitutes
    a letter with a later one, inserts but never deletes, and extends a run of repeated letters only at its end.
    """
    for letter in input_arcs.keys() & output_arcs.keys():
        if letter != state:
            yield letter, letter, _BEFORE if state is _BEFORE else _AFTER
    if state is _BEFORE:
        for out_label in output_arcs:
            yield "", out_label, out_label
            yield from (
                (in_label, out_label, _AFTER)
                for in_label in input_arcs
                if in_label < out_label
            )


def accepted_pairs(acceptor: Acceptor) -> Iterator[tuple[int, int, int]]:
    """Yield both word indices and the edit position for each pair of words at edit distance 1.

    Lazily traverses the composition of acceptor, edit transducer and acceptor, expanding only reachable states.
    """
    arcs, is_final = acceptor.arcs, acceptor.is_final
    stack = [(acceptor.start, _BEFORE, acceptor.start, 0, 0, 0)]
    while stack:
        left, state, right, left_index, right_index, edit_pos = stack.pop()
        if state is not _BEFORE and is_final[left] and is_final[right]:
            yield left_index, right_index, edit_pos
        for in_label, out_label, next_state in one_edit_arcs(
            state, arcs[left], arcs[right]
        ):
            next_left, left_offset = arcs[left][in_label] if in_label else (left, 0)
            next_right, right_offset = arcs[right][out_label]
            next_edit_pos = edit_pos + (next_state is _BEFORE)
            stack.append(
                (
                    next_left,
                    next_state,
                    next_right,
                    left_index + left_offset,
                    right_index + right_offset,
                    next_edit_pos,
                )
            )
