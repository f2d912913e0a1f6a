"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012).
"""

from dataclasses import dataclass
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.tasks import offsets, concat_ranges, slice_by_weight
from tollbook.llm.words import (
    SPACE,
    character_classes,
    hash_windows,
    hash_words,
    split_words,
    as_utf8_buffer,
)

# MinHash values are truncated to 16 bits, so different values collide with probability 1 in 65,536.
SIGNATURE_TYPE = np.dtype("<u2")

# Sized so that a batch of shingles stays in the CPU cache while all hash functions are applied to it.
_SHINGLE_BATCH_SIZE = 32_768


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words per
    shingle) is at least ``threshold``. Candidate pairs match on all ``band_width`` MinHash values in at least one of
    ``bands`` bands; with the defaults, a pair exactly at the threshold is missed about once in a billion times. A lower
    threshold needs more or narrower bands. Candidates are compared ``step`` values at a time and pruned once their
    probability of meeting the threshold falls below ``tolerance``. A task holds two blocks of a bucket, each limited to
    roughly ``block_texts`` texts and ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 4
    step: int = 32
    tolerance: float = 1e-9
    block_texts: int = 1024
    block_shingles: int = 1_000_000

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_width


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' shingle hashes, including duplicates, and each text's offset into them.

    Words are split on whitespace and lowercased. A text with fewer than ``width`` words produces a single shingle.
    """
    encoded = as_utf8_buffer(texts)
    words = split_words(encoded, character_classes(encoded.data) != SPACE)
    n_words = np.diff(words.bounds)
    padded_lengths = np.maximum(n_words, width)
    starts = offsets(padded_lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_words(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    n_shingles = padded_lengths - width + 1
    return hash_windows(padded, width)[concat_ranges(starts[:-1], n_shingles)], offsets(
        n_shingles
    )


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one row of ``n_hashes`` MinHash values per text."""
    multipliers = hash_words(pa.array(map(str, range(n_hashes)))).astype(
        np.uint32
    ) | np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.empty((n_hashes, len(bounds) - 1), np.uint32)
    for chunk in slice_by_weight(np.diff(bounds), _SHINGLE_BATCH_SIZE):
        chunk_values = values[bounds[chunk.start] : bounds[chunk.stop]]
        starts = bounds[chunk] - bounds[chunk.start]
        for hash_idx, multiplier in enumerate(multipliers):
            min_hashes[hash_idx, chunk] = np.minimum.reduceat(
                chunk_values * multiplier, starts
            )
    return np.ascontiguousarray(min_hashes.T, SIGNATURE_TYPE)


def probability_above_threshold(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability, under a uniform prior, that a pair's similarity is at least ``threshold``.

    The posterior is Beta(n_matches + 1, n_compared - n_matches + 1), whose upper tail is the lower tail of a binomial.
    """
    n_trials = n_compared + 1
    return sum(
        comb(n_trials, k) * threshold**k * (1 - threshold) ** (n_trials - k)
        for k in range(n_matches + 1)
    )


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return the columns of ``pairs`` (two row indices each) that pass the Bayesian test at every comparison step."""
    n_matches = np.zeros(pairs.shape[1], np.int64)
    for start in range(0, config.n_hashes, config.step):
        values = signatures[:, start : start + config.step]
        n_matches += np.count_nonzero(values[pairs[0]] == values[pairs[1]], axis=1)
        is_candidate = n_matches >= _min_required_matches(
            config, start + values.shape[1]
        )
        pairs = pairs[:, is_candidate]
        n_matches = n_matches[is_candidate]
    return pairs


@cache
def _min_required_matches(config: SimilarityConfig, n_compared: int) -> int:
    probs = (
        probability_above_threshold(config.threshold, n_matches, n_compared)
        for n_matches in range(n_compared)
    )
    return sum(prob < config.tolerance for prob in probs)
