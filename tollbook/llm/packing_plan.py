"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Running time and plan size depend on the sequence capacity, and only logarithmically on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each holding ``pieces[length]`` pieces of every listed length."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(counts: np.ndarray) -> Iterator[PackingPattern]:
    """Pack ``counts[length]`` pieces of each positive length into sequences of ``len(counts) - 1`` tokens.

    Each sequence starts with the longest remaining piece. If one, two or three available pieces fill the free space
    exactly, they complete it. Otherwise the best-fitting piece is added and the search repeats on the space left. The
    resulting pattern is then reused as many times as the remaining counts allow.
    """
    remaining = counts.astype(np.int64)
    index = _SumIndex(remaining > 0)
    while remaining.any():
        pieces = _fill_sequence(remaining.copy(), index)
        repeats = int(
            min(remaining[length] // copies for length, copies in pieces.items())
        )
        for length, copies in pieces.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                index.remove(length)
        yield PackingPattern(pieces, repeats)


class _SumIndex:
    """Lookup table where ``ways[n][total]`` counts the ordered ``n``-tuples of available lengths summing to ``total``.

    Totals are small integers, so they are used directly as array indices.
    """

    def __init__(self, is_available: np.ndarray):
        singles = is_available.astype(np.int64)
        pairs = np.convolve(singles, singles)[: len(singles)]
        self.ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: len(singles)],
        }

    def remove(self, length: int) -> None:
        """Subtract every tuple that contains ``length`` once, twice or three times."""
        singles, pairs, triples = self.ways.values()
        singles[length] = 0
        pairs[length:] -= 2 * singles[:-length]
        pairs[2 * length :][:1] -= 1
        triples[length:] -= 3 * pairs[:-length]
        triples[2 * length :] -= 3 * singles[: -2 * length]
        triples[3 * length :][:1] -= 1

    def complement(
        self, target: int, n_pieces: int, remaining: np.ndarray
    ) -> list[int] | None:
        """Find ``n_pieces`` remaining lengths that sum to ``target``, preferring common ones to preserve variety."""
        if not self.ways[n_pieces][target]:
            return None
        if n_pieces == 1:
            return [target] if remaining[target] else None
        candidate_counts = remaining[: target + 1] * (
            self.ways[n_pieces - 1][target::-1] > 0
        )
        while candidate_counts[first := int(candidate_counts.argmax())]:
            candidate_counts[first] = 0
            remaining[first] -= 1
            rest = self.complement(target - first, n_pieces - 1, remaining)
            remaining[first] += 1
            if rest:
                return [first, *rest]
        return None


def _fill_sequence(remaining: np.ndarray, index: _SumIndex) -> Counter[int]:
    pieces, free_space = Counter(), len(remaining) - 1
    while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
        longest = int(candidate_lengths[-1])
        # Add copies in bulk, since three pieces cannot fill more than three times the longest length.
        copies = int(min(remaining[longest], max(1, free_space // longest - 3)))
        pieces[longest] += copies
        remaining[longest] -= copies
        free_space -= longest * copies
        for n_pieces in index.ways:
            if exact_fit := index.complement(free_space, n_pieces, remaining):
                return pieces + Counter(exact_fit)
    return pieces
