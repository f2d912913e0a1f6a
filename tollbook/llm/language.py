"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is compressed once with each
dictionary and assigned the language with the smallest output. Classification scans the corpus once, with no shuffle.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tollbook.llm.tasks import map_texts, offsets, concat_ranges
from tollbook.llm.words import LETTER, Utf8Buffer, character_classes, as_utf8_buffer
from tollbook.operators.joins import join_lookup
from tollbook.session import materialize

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Compress in blocks; otherwise a long text would act as its own dictionary and reduce the margin between languages.
_BLOCK_BYTES = 2048
# This level's lazy matching uses every dictionary word it finds. Both faster and slower levels skip many of them.
_COMPRESSION_LEVEL = 6
# Without compressible padding, zstandard stores short blocks uncompressed and all languages tie.
_PADDING = bytes(32)
_WORD_PATTERN = r"[\p{L}\p{M}]{1,64}"


def fit_dictionaries(
    labelled_docs: DataFrame,
    texts_per_language: int = 500,
    dictionary_bytes: int = 64 * 1024,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, most frequent language first.

    Samples at most ``texts_per_language`` distinct texts per language by hash, so the result is independent of row
    order and duplicate rows. Rows with a null ``lang`` or no letters are ignored.
    Raises ``ValueError`` for more than ``max_languages`` labels, because all dictionaries are sent to every task.
    """
    valid_docs = labelled_docs.filter(col("lang").isNotNull() & _has_letter())
    valid_docs = valid_docs.select("lang", "text", xxhash64("text").alias("draw"))
    text_hashes = materialize(valid_docs.select("lang", "draw").distinct())
    hash_rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_hashes = text_hashes.withColumn("place", hash_rank).filter(
        col("place") <= texts_per_language
    )
    sample = (
        join_lookup(valid_docs, materialize(sampled_hashes), ["lang", "draw"])
        .select("lang", "text")
        .distinct()
    )

    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    word_counts = (
        sample.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    cumulative_sizes = word_counts.withColumn(
        "filled", F.sum(octet_length("word") + 1).over(frequency_window)
    )
    # Put the most frequent words last, where back-references to them are cheapest to encode.
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    contents = (
        cumulative_sizes.filter(col("filled") < dictionary_bytes)
        .groupBy("lang")
        .agg(array_join(sorted_words, " "))
    )
    languages = contents.join(text_hashes.groupBy("lang").count(), "lang").take(
        max_languages + 1
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages.sort(key=lambda row: (-row["count"], row["lang"]))
    return {lang: f" {content} ".encode() for lang, content, _ in languages}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, based only on its full text.

    ``score`` is the margin: the fraction of bytes the best dictionary saves over the runner-up. With a single language,
    the runner-up is compression without a dictionary. A text scoring below ``min_margin`` is ``rejected`` but keeps its
    predicted language; ties go to the earlier dictionary. Case, digits and punctuation are ignored. A text that is null
    or has no letters is labelled ``und``, scored 0 and rejected, as is every text when ``dictionaries`` is empty.
    Duplicate rows each get a prediction. Existing columns are preserved unless an added column has the same name.
    Empty input gives empty output.
    """
    lang, margin = _predict_language(docs, dictionaries)
    rejected = (lang == UNDETERMINED) | (margin < min_margin)
    return docs.withColumns({"lang_pred": lang, "score": margin, "rejected": rejected})


def filter_identified_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, with their columns unchanged."""
    lang, margin = _predict_language(docs, dictionaries)
    return docs.filter((lang != UNDETERMINED) & (margin >= min_margin))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes]
) -> tuple[Column, Column]:
    if not dictionaries:
        return lit(UNDETERMINED), lit(0.0)
    prediction = map_texts(
        docs.sparkSession,
        partial(_classify, dict(dictionaries)),
        "lang string, margin double",
    )
    lang = when(_has_letter(), prediction["lang"]).otherwise(UNDETERMINED)
    return lang, when(_has_letter(), prediction["margin"]).otherwise(0.0)


def _classify(dictionaries: dict[str, bytes], texts: pa.Array) -> pa.Array:
    normalized = _normalize_texts(texts)
    candidates = [*dictionaries.values(), b""][: max(len(dictionaries), 2)]
    sizes = np.column_stack(
        [_compressed_sizes(normalized, content) for content in candidates]
    )
    best_idx = sizes[:, : len(dictionaries)].argmin(axis=1)
    runner_up_size = np.sort(sizes, axis=1)[:, 1]
    margin = (runner_up_size - sizes[np.arange(len(texts)), best_idx]) / np.maximum(
        runner_up_size, 1
    )
    return pa.StructArray.from_arrays(
        [pa.array(list(dictionaries)).take(best_idx), pa.array(margin)],
        ["lang", "margin"],
    )


def _normalize_texts(texts: pa.Array) -> Utf8Buffer:
    """Lowercase the texts and keep only their words, with a single space before, between and after them."""
    data, bounds = as_utf8_buffer(
        pc.utf8_lower(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "))
    )
    is_letter = character_classes(data) == LETTER
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    return Utf8Buffer(
        np.where(is_letter, data, np.uint8(ord(" ")))[keep_idx],
        np.searchsorted(keep_idx, bounds),
    )


def _compressed_sizes(texts: Utf8Buffer, dict_content: bytes) -> np.ndarray:
    n_blocks = -(-np.diff(texts.bounds) // _BLOCK_BYTES)
    starts = np.repeat(texts.bounds[:-1], n_blocks) + _BLOCK_BYTES * concat_ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    stops = np.minimum(starts + _BLOCK_BYTES, np.repeat(texts.bounds[1:], n_blocks))
    compress = _build_compressor(dict_content).compress
    data = texts.data.tobytes()
    sizes = [
        len(compress(data[start:stop] + _PADDING))
        for start, stop in zip(starts, stops, strict=True)
    ]
    return np.diff(offsets(sizes)[offsets(n_blocks)])


def _build_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(dict_content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
