"""Vectorised word splitting for batches of texts, without creating a Python object per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SPACE, LETTER, DIGIT, SYMBOL = range(4)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Utf8Buffer(NamedTuple):
    """Concatenated UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Dictionary-encoded words. For text ``i``, ``codes[bounds[i]:bounds[i + 1]]`` indexes into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def as_utf8_buffer(texts: pa.Array) -> Utf8Buffer:
    """Return a view of the bytes of a string or binary array, which must not contain nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return Utf8Buffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_arrow_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from the bytes of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def character_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte of valid UTF-8 belongs to. Combining marks count as letters."""
    classes = translate(data, _ASCII_CLASSES)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    if len(non_ascii_indices):
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        table = np.zeros(unique_code_points[-1] + 1, np.uint8)
        table[unique_code_points] = [
            _classify_character(chr(code_point)) for code_point in unique_code_points
        ]
        classes[non_ascii_indices] = table[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
    return classes


def split_words(
    texts: Utf8Buffer, word_mask: np.ndarray, breaks: np.ndarray | None = None
) -> Words:
    """Extract each run of bytes selected by ``word_mask`` as a word. ``breaks[i]`` forces a split after byte ``i``."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    if breaks is not None:
        continues_word[1:-1] &= ~breaks
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    offsets = np.zeros(2 * len(starts) + 1, np.int32)
    offsets[1::2] = starts
    offsets[2::2] = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    gaps_and_words = to_arrow_array(texts.data, offsets, pa.string())
    encoded = gaps_and_words.take(
        np.arange(1, len(gaps_and_words), 2)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, texts.bounds),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each sliding window of ``window_size`` word hashes."""
    window_hashes = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + len(window_hashes)]
        window_hashes *= GOLDEN_RATIO_64
    return window_hashes


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )


_ASCII_CLASSES = bytes(_classify_character(chr(byte)) for byte in range(256))
