"""Executor-side routines for the suffix index: suffix sampling and match extension.

A *window* is a substring of the minimum repeat length, and a suffix's *head* is its fixed-length prefix. Each window
samples its minimizer: among the suffixes whose head lies inside it, the one whose leading bytes have the lowest hash.
Equal windows thus sample equal heads at the same offset, so no repeat is missed (Grabowski and Raniszewski, "Sampling
the Suffix Array with Minimizers", 2015). The consecutive windows that sample the same suffix form its *segment*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tollbook.llm.words import GOLDEN_RATIO_64, Utf8Buffer

HASHED_BYTES = 8
_WINDOWS_PER_CHUNK = 1 << 18
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class SuffixSample(NamedTuple):
    """A suffix at ``position`` and its segment. ``head`` is None for a span that repeats within its own text."""

    head: bytes | None
    position: int
    start: int
    stop: int


def sample_suffixes(
    text: bytes, window: int, head_bytes: int
) -> Iterator[SuffixSample]:
    """Yield a text's sampled suffixes, deduplicated by segment so periodic text does not yield one per period."""
    first_starts: dict[bytes, int] = {}
    repeated_spans = []
    for position, start, stop in _iter_segments(text, window, head_bytes):
        first_start = first_starts.setdefault(text[start:stop], start)
        if first_start == start:
            yield SuffixSample(
                text[position : position + head_bytes], position, start, stop
            )
        else:
            repeated_spans += [(first_start, first_start + stop - start), (start, stop)]
    if repeated_spans:
        starts, stops = np.array(sorted(set(repeated_spans))).T
        max_stops = np.maximum.accumulate(stops)
        is_new_span = np.append(True, starts[1:] > max_stops[:-1])
        for start, stop in zip(
            starts[is_new_span].tolist(),
            max_stops[np.roll(is_new_span, -1)].tolist(),
            strict=True,
        ):
            yield SuffixSample(None, start, start, stop)


def find_repeated_windows(
    groups: np.ndarray, segments: Utf8Buffer, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the segments in each group byte by byte, aligned on their suffixes at ``anchors``.

    Returns the indices of segments that share a window with another, and the offsets of their first and last shared
    windows. Segments are sorted twice, by the bytes left of the anchor and by the bytes right of it. Two windows are
    equal if and only if their longest common prefix (LCP) is long enough in both sort orders.
    """
    lengths = np.diff(segments.bounds)
    count = len(groups)
    aligned = np.zeros((count, 2 * window), np.uint8)
    columns = np.arange(2 * window, dtype=np.int32) - window
    aligned[
        (columns >= -anchors[:, None]) & (columns < (lengths - anchors)[:, None])
    ] = segments.data
    left_rank, left_lcp = _sort_suffixes(groups, aligned[:, window - 1 :: -1])
    right_rank, right_lcp = _sort_suffixes(groups, aligned[:, window:])

    # A window starting `left_len` bytes before the anchor needs a long enough match with a neighbour on each side.
    max_left = np.minimum(
        anchors, np.maximum(left_lcp[left_rank], left_lcp[left_rank + 1])
    )
    max_right = np.minimum(
        lengths - anchors, np.maximum(right_lcp[right_rank], right_lcp[right_rank + 1])
    )
    first = np.full(count, -1)
    last = np.full(count, -1)
    for left_len in range(max_left.max() + 1):
        rows = np.flatnonzero((left_len <= max_left) & (window - left_len <= max_right))
        left_class = np.cumsum(left_lcp < left_len)[left_rank[rows]]
        right_class = np.cumsum(right_lcp < window - left_len)[right_rank[rows]]
        _, inverse, sizes = np.unique(
            left_class * (count + 1) + right_class,
            return_inverse=True,
            return_counts=True,
        )
        rows = rows[sizes[inverse] > 1]
        first[rows] = anchors[rows] - left_len
        last[rows] = np.maximum(last[rows], first[rows])
    matched = np.flatnonzero(first >= 0)
    return matched, first[matched], last[matched]


def _iter_segments(
    text: bytes, window: int, head_bytes: int
) -> Iterator[tuple[int, int, int]]:
    n_candidates = window - head_bytes + 1
    for base in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        n_suffixes = (
            min(_WINDOWS_PER_CHUNK, len(text) - window + 1 - base) + n_candidates - 1
        )
        hashes = np.ndarray(n_suffixes, "<u8", text, base, strides=1) * GOLDEN_RATIO_64
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            base, base + n_suffixes, dtype=np.uint64
        )
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        boundaries = (np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()
        positions = (minimizers[[0, *boundaries]] & _POSITION_MASK).tolist()
        for position, start, stop in zip(
            positions, [0, *boundaries], [*boundaries, len(minimizers)], strict=True
        ):
            yield position, base + start, base + stop - 1 + window


def _sort_suffixes(
    groups: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's rank by group and bytes, and each rank's LCP with the previous one (-1 at group boundaries)."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    order = order[np.argsort(groups[order], kind="stable")]
    sorted_rows = rows[order]
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    lcp[np.diff(groups[order]) != 0] = -1
    return np.argsort(order), np.concatenate([[-1], lcp, [-1]])
