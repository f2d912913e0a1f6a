"""Exact substring deduplication: remove all occurrences of any long passage that is repeated in a corpus.

The suffix index identifies suffixes with a common prefix (head). Only their segments are fetched and compared.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    zip_with,
)

from tollbook.llm.suffix_arrays import find_repeated_windows
from tollbook.llm.suffix_index import SuffixIndex
from tollbook.llm.tasks import Batches, map_batches, rebatch_by_key
from tollbook.llm.text_keys import join_by_text_key, fetch_texts, text_key
from tollbook.llm.words import as_utf8_buffer
from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_lookup, join_salted
from tollbook.session import materialize, shuffle_partitions


def remove_repeats(
    docs: DataFrame, index: SuffixIndex, crowd: int = 20_000
) -> DataFrame:
    """Add ``removed`` (maximal repeated byte spans, as ``start`` and ``stop``) and ``kept`` (the remaining bytes).

    ``docs`` must be all the rows added to ``index``. A byte is repeated if it lies in a substring of length
    ``index.min_bytes`` that also occurs at another position, in the same text or another. ``kept`` is binary because
    a span boundary may fall inside a character. Null text is treated as empty. Each row is a separate document
    regardless of its id, so duplicate rows count as repeats of each other. A head with more than ``crowd`` suffixes
    is treated as skewed and distributed across tasks, which does not affect the result.
    Other columns are preserved unless an added column has the same name. Empty input produces empty output.
    """
    with_spans = join_by_text_key(
        docs, materialize(_merge_spans(_find_repeated_spans(docs, index, crowd)))
    )
    text = coalesce(col("text"), lit("")).cast("binary")
    removed = coalesce("removed", array())
    starts = array_prepend("removed.stop", 0)
    stops = array_append("removed.start", length("kept"))
    # array_join concatenates strings in one pass, and casting binary to string and back is lossless.
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: substring("kept", start + 1, stop - start).cast("string"),
    )
    with_full_text = with_spans.withColumns({"removed": removed, "kept": text})
    return with_full_text.withColumn("kept", array_join(parts, "").cast("binary"))


def _find_repeated_spans(docs: DataFrame, index: SuffixIndex, crowd: int) -> DataFrame:
    doc_spans = docs.select(
        text_key(), lit(0).alias("start"), octet_length("text").alias("stop")
    )
    duplicates = (
        doc_spans.filter(col("stop") >= index.min_bytes)
        .groupBy(*doc_spans.columns)
        .count()
        .filter("count > 1")
    )

    matches = materialize(index.matches())
    suffixes = matches.dropna(subset="group")
    skewed_groups = (
        suffixes.groupBy("group")
        .agg((count("*") > crowd).alias("crowded"))
        .filter("crowded")
    )
    segments = _fetch_segments(docs, suffixes, materialize(skewed_groups))
    span_dfs = [
        duplicates,
        matches.filter(isnull("group")),
        _compare_within_groups(segments.filter("crowded IS NULL"), index.min_bytes),
        _compare_by_window_hash(segments.filter("crowded"), index.min_bytes),
    ]
    return union_by_name([df.select("text_key", "start", "stop") for df in span_dfs])


def _fetch_segments(
    docs: DataFrame, suffixes: DataFrame, skewed_groups: DataFrame
) -> DataFrame:
    flagged = join_lookup(suffixes, skewed_groups, ["group"], "left")
    locations = flagged.groupBy("text_key", "crowded").agg(
        collect_list(struct("group", "position", "start", "stop")).alias("wanted")
    )
    texts = fetch_texts(docs, suffixes).withColumn("text", col("text").cast("binary"))
    segments = materialize(texts.join(locations, "text_key")).select(
        "text_key", "crowded", "text", inline("wanted")
    )
    segment_exprs = [
        "position - start AS anchor",
        "substring(text, start + 1, stop - start) AS bytes",
    ]
    return segments.selectExpr("text_key", "crowded", "group", "start", *segment_exprs)


def _compare_within_groups(segments: DataFrame, window: int) -> DataFrame:
    grouped = segments.repartition(
        shuffle_partitions(segments.sparkSession), "group"
    ).sortWithinPartitions("group")
    return map_batches(
        grouped,
        partial(_extend_matches, window),
        "text_key binary, start int, stop int",
    )


def _compare_by_window_hash(segments: DataFrame, window: int) -> DataFrame:
    """Find repeated windows by shuffling on each window's hash, which distributes skewed groups evenly."""
    windows = segments.selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {window})) AS shift"
    ).selectExpr(
        "text_key",
        "start + shift AS start",
        f"start + shift + {window} AS stop",
        f"substring(unhex(sha2(substring(bytes, shift + 1, {window}), 256)), 1, 16) AS digest",
    )
    repeated = windows.groupBy("digest").count().filter("count > 1")
    return join_salted(windows, repeated, ["digest"], spread_by=["text_key"])


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("text_key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    numbered = flagged.withColumn("run", count_if("opens").over(window_spec))
    merged = numbered.groupBy("text_key", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.groupBy("text_key").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("removed")
    )


def _extend_matches(window: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "group"):
        groups, starts, anchors = (
            batch[name].to_numpy() for name in ("group", "start", "anchor")
        )
        rows, first, last = find_repeated_windows(
            groups, as_utf8_buffer(batch["bytes"]), anchors, window
        )
        # Every window in a segment contains its head, so the first and last overlap and cover those in between.
        start, stop = (
            pa.array(starts[rows] + offset, pa.int32())
            for offset in (first, last + window)
        )
        yield pa.record_batch(
            {"text_key": batch["text_key"].take(rows), "start": start, "stop": stop}
        )
