"""Encode texts to token IDs using a Hugging Face ``tokenizers`` file.

Most words in a corpus are repeats. If the tokenizer encodes each word independently, a worker only tokenizes uncached
words and assembles each text from cached IDs. Any other tokenizer receives the full texts. Both paths produce the same
IDs.
"""

import json
import os
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tollbook.llm.words import Words, hash_words, split_words, translate, as_utf8_buffer

# A worker resets its word cache once it exceeds this size (about a million words).
_WORD_CACHE_BYTES = 56_000_000
_TEXTS_PER_CALL = 256

# Pipeline configuration of the lowercasing word-level tokenizers, for which per-word encoding is exact.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Punctuation that always starts a new token after a letter.
_PUNCTUATION = '.,;:!?")#$%&*'

_IS_VISIBLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_IS_ASCII_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))


class Tokens(NamedTuple):
    """Token IDs as little-endian 32-bit integers. The IDs of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


Encoder = Callable[[pa.Array], Tokens]


def load_encoder(spark: SparkSession, tokenizer_file: str, end_id: int) -> Encoder:
    """Return an executor-side function that encodes texts without special tokens and appends ``end_id`` to each.

    A relative ``tokenizer_file`` is resolved against ``$TOKENIZER_DIR``, if set. Only the driver reads the file.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    return lambda texts: _get_worker_encoder(broadcast_json.value).encode(texts, end_id)


class _WordCache:
    """Cache of token IDs per word, indexed by sorted hashes. Flat arrays use a third of the memory of a dict."""

    def __init__(self):
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        self._hashes = hash_words(self._words)
        self._rows = np.zeros(1, np.int32)

    def size(self) -> int:
        return sum(
            arr.nbytes for arr in (self._words, self._ids, self._hashes, self._rows)
        )

    def recall(
        self, words: pa.Array, tokenize: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the token IDs of distinct ``words``, tokenizing and storing any cache misses."""
        hashes = hash_words(words)
        sort_order = np.argsort(hashes)
        words = words.take(sort_order)
        hashes = hashes[sort_order]
        positions = np.searchsorted(self._hashes, hashes)
        row_indices = self._rows.take(positions, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._words.take(row_indices), words))
        row_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(tokenize(words.take(misses).to_pylist()), pa.binary())]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], row_indices[misses])
        return self._ids.take(row_indices[np.argsort(sort_order)])


class _CachingEncoder:
    def __init__(self, tokenizer_json: str):
        # Avoid oversubscribing the CPU: Spark already runs tasks on the other cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_word_level(json.loads(tokenizer_json))
        self._memory = _WordCache()

    def encode(self, texts: pa.Array, end_id: int) -> Tokens:
        if self._by_word:
            words = _pre_tokenize(texts)
            data, byte_offsets = as_utf8_buffer(
                self._recall(words.vocabulary).take(words.codes)
            )
            offsets = byte_offsets[words.bounds] // 4
        else:
            data, byte_offsets = as_utf8_buffer(
                pa.array(self._ask(texts.to_pylist()), pa.large_binary())
            )
            offsets = byte_offsets // 4
        return Tokens(
            np.insert(data.view("<i4"), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        if self._memory.size() > _WORD_CACHE_BYTES:
            self._memory = _WordCache()
        lowercased = _lowercase_latin1_words(vocabulary).dictionary_encode()
        return (
            self._memory.recall(lowercased.dictionary, self._ask)
            .take(lowercased.indices)
            .cast(pa.large_binary())
        )

    def _ask(self, texts: list[str]) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str) -> _CachingEncoder:
    return _CachingEncoder(tokenizer_json)


def _is_word_level(config: dict) -> bool:
    def is_never_split(token: dict) -> bool:
        content = token["content"]
        is_literal = not (token["normalized"] or token["single_word"])
        return (
            is_literal
            and "<" in content
            and set(content).isdisjoint(string.whitespace + _PUNCTUATION)
        )

    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(map(is_never_split, config["added_tokens"]))
    )


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and between a Latin-1 letter and punctuation. No token can span these boundaries."""
    buffer = as_utf8_buffer(texts)
    data = buffer.data
    is_letter_end = translate(data, _IS_ASCII_LETTER).view(bool)
    # 0xC3 is the UTF-8 lead byte of the accented Latin-1 letters, but also of the multiplication and division signs.
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    breaks = is_letter_end[:-1] & translate(data[1:], _IS_PUNCTUATION).view(bool)
    return split_words(buffer, translate(data, _IS_VISIBLE).view(bool), breaks)


def _lowercase_latin1_words(words: pa.Array) -> pa.Array:
    """Lowercase words containing only Latin-1 letters. Lowercasing other words could change how they normalise."""
    return pc.if_else(
        pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"),
        pc.utf8_lower(words),
        words,
    )
