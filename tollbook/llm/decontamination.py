"""Detect benchmark items in a corpus, including variants with different numbers, names and units.

Both sides are normalized to templates and joined on hashed token windows. A fixed-size bit filter drops nearly all
corpus windows before the join, so the benchmark itself can be of any size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    min_by,
    shiftrightunsigned,
    size,
    struct,
    when,
)

from tollbook.llm.tasks import Batches, map_batches, sanitized_text, split_batches
from tollbook.llm.templates import NAME, UNIT, WORD, Template, to_template
from tollbook.llm.text_keys import join_by_text_key, text_key, exclude_texts
from tollbook.llm.words import hash_windows
from tollbook.operators.joins import join_lookup
from tollbook.session import materialize

_WINDOW_SCHEMA = "window long, position long, n_tokens long, kinds array<tinyint>, values array<long>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Windows are ``window`` tokens long; a shorter item forms a single window. Windows with fewer than ``min_words``
    plain words are skipped as too generic. An item matches if matching windows cover at least ``min_tokens`` of its
    tokens or a ``min_coverage`` fraction of them. The bit filter has ``2 ** filter_bits`` bits; an undersized filter
    slows the join but never drops a match.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.6
    filter_bits: int = 26


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching ``text_key`` and ``item_id``, with its ``coverage`` and ``reparameterised`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An occurrence's windows count only if their slot bindings
    are consistent: the item's names and units must map one-to-one to those in the document. Numbers are
    unconstrained, since equal numbers in a question are often unrelated. Null and empty texts never match.
    """
    id_type = benchmark.select("item_id").dtypes[0][1]
    items = benchmark.select(
        "item_id", text_key().alias("item_key"), sanitized_text()
    ).distinct()
    item_schema = f"item_id {id_type}, item_key binary, {_WINDOW_SCHEMA}"
    item_windows = materialize(
        map_batches(
            items, partial(_extract_benchmark_windows, config), item_schema
        ).distinct()
    )
    widths = [
        width for (width,) in item_windows.select(size("kinds")).distinct().collect()
    ]
    extract_candidates = partial(
        _extract_candidate_windows,
        widths,
        _broadcast_bit_filter(item_windows, config.filter_bits),
        config.filter_bits,
    )
    doc_windows = map_batches(
        docs.select(text_key(), sanitized_text()),
        extract_candidates,
        f"text_key binary, {_WINDOW_SCHEMA}",
    )
    doc_windows = doc_windows.selectExpr(
        "text_key", "window", "position AS seen_at", "values AS seen_values"
    ).distinct()

    tokens = join_lookup(doc_windows, item_windows, ["window"]).selectExpr(
        "text_key",
        "struct(item_id, item_key, n_tokens) AS item",
        "seen_at - position AS shift",
        "inline(transform(kinds, (kind, i) -> struct(position + i, kind, values[i], seen_values[i])))"
        " AS (token, kind, value, seen_value)",
    )
    binding = when(col("kind").isin(NAME, UNIT), struct("value", "seen_value"))
    occurrences = tokens.groupBy("text_key", "item", "shift").agg(
        collect_set("token").alias("tokens"),
        collect_set(binding).alias("bindings"),
        bool_or(col("value") != col("seen_value")).alias("changed"),
    )
    one_to_one = [
        size(array_distinct(f"bindings.{field}")) == size("bindings")
        for field in ("value", "seen_value")
    ]
    matches = occurrences.filter(one_to_one[0] & one_to_one[1]).groupBy(
        "text_key", "item"
    )
    item_coverage = matches.agg(
        size(array_distinct(flatten(collect_list("tokens")))).alias("covered"),
        bool_or("changed").alias("reparameterised"),
    ).withColumn("coverage", col("covered") / col("item.n_tokens"))
    meets_threshold = (col("covered") >= config.min_tokens) | (
        col("coverage") >= config.min_coverage
    )
    return item_coverage.filter(meets_threshold).select(
        "text_key", "item.item_id", "coverage", "reparameterised"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the highest-coverage match from ``find_benchmark_matches`` to every row.

    Ties are broken by lowest ``item_id``; uncontaminated rows have null match columns. Matching uses only the text, so
    null and duplicate ids have no effect, and duplicate benchmark rows count once.
    Existing columns are preserved unless an added column has the same name. Empty input gives empty output, and an
    empty benchmark gives no matches.
    """
    best_match = min_by(
        struct("item_id", "coverage", "reparameterised"),
        struct(-col("coverage"), "item_id"),
    )
    by_text = find_benchmark_matches(docs, benchmark, config).groupBy("text_key")
    match_summary = by_text.agg(count("*").alias("n_items"), best_match.alias("best"))
    flags = materialize(
        match_summary.select(
            "text_key", lit(True).alias("contaminated"), "n_items", "best.*"
        )
    )
    return join_by_text_key(docs, flags).fillna({"contaminated": False, "n_items": 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that match no benchmark item, with their columns unchanged."""
    return exclude_texts(
        docs,
        materialize(
            find_benchmark_matches(docs, benchmark, config)
            .select("text_key")
            .distinct()
        ),
    )


def _broadcast_bit_filter(item_windows: DataFrame, filter_bits: int) -> Broadcast:
    bit_idx = shiftrightunsigned("window", 64 - filter_bits).alias("bit")
    word_masks = (
        item_windows.select(bit_idx)
        .groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    word_idx, masks = (column.to_numpy() for column in word_masks.toArrow().columns)
    bitmap = np.zeros(2**filter_bits // 64, "<i8")
    bitmap[word_idx] = masks
    return item_windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_benchmark_windows(config: MatchConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        template = to_template(batch["text"])
        lengths = np.diff(template.bounds)
        window_widths = np.repeat(np.minimum(lengths, config.window), lengths)
        for variant in (template, template.without_names()):
            for width in np.unique(window_widths):
                hashes = hash_windows(variant.canonical(), width)
                n_words = np.convolve(
                    variant.kinds == WORD, np.ones(width, int), "valid"
                )
                is_eligible = (window_widths[: len(hashes)] == width) & (
                    n_words >= config.min_words
                )
                yield _build_window_batch(
                    batch, variant, hashes, np.flatnonzero(is_eligible), width
                )


def _extract_candidate_windows(
    widths: list[int], bit_filter: Broadcast, filter_bits: int, batches: Batches
) -> Batches:
    for batch in split_batches(batches):
        template = to_template(batch["text"])
        for variant in (template, template.without_names()):
            canonical = variant.canonical()
            for width in widths:
                hashes = hash_windows(canonical, width)
                bit_idx = (hashes >> np.uint64(64 - filter_bits)).view(np.int64)
                is_candidate = (
                    bit_filter.value[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8)
                ) & 1
                yield _build_window_batch(
                    batch, variant, hashes, np.flatnonzero(is_candidate), width
                )


def _build_window_batch(
    batch: pa.RecordBatch,
    template: Template,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Return the windows at ``starts`` with their rows' non-text columns, skipping any that cross a text boundary."""
    text_idx = np.searchsorted(template.bounds, starts, side="right") - 1
    in_bounds = starts + width <= template.bounds[text_idx + 1]
    text_idx, starts = text_idx[in_bounds], starts[in_bounds]
    token_idx = (starts[:, None] + np.arange(width)).ravel()
    bounds = np.arange(len(starts) + 1) * width
    return pa.record_batch(
        {
            **{
                name: batch[name].take(text_idx)
                for name in batch.column_names
                if name != "text"
            },
            "window": hashes[starts].view(np.int64),
            "position": starts - template.bounds[text_idx],
            "n_tokens": np.diff(template.bounds)[text_idx],
            "kinds": pa.ListArray.from_arrays(bounds, template.kinds[token_idx]),
            "values": pa.ListArray.from_arrays(
                bounds, template.values[token_idx].view(np.int64)
            ),
        }
    )
