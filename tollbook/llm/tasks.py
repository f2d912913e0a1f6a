"""Helpers for running vectorised Python in Spark tasks with bounded batch sizes."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import tollbook
from tollbook import filesystem
from tollbook.session import shared_folder

# Intermediate arrays are roughly 20 times the size of the input text.
SLICE_BYTES = 2 * 1024 * 1024

# Spark sends Python batches of up to 64 MB, and several of them are in off-heap memory at once.
_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

Batches = Iterator[pa.RecordBatch]

_prepared_contexts: WeakSet = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured, and ensure executors can import this library."""
    if spark.conf.get(_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_BATCH_LIMIT_SETTING, _BATCH_BYTES)
    root = Path(tollbook.__file__).parent
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts and root.is_dir():
            _ship_source(spark, root)
            _prepared_contexts.add(spark.sparkContext)


def _ship_source(spark: SparkSession, root: Path) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in root.rglob("*.py"):
            archive.write(source, source.relative_to(root.parent))
    location = f"{shared_folder(spark)}/tollbook-source.zip"
    fs, path = filesystem.resolve_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(location)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors."""
    prepare_workers(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # The worker is reused across tasks and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives slices of non-null, valid UTF-8 strings."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])

    return arrow_udf(apply, result_type)(sanitized_text())


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized item gets its own slice."""
    prefix_sums = offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of ``texts`` limited to ``SLICE_BYTES``, except that a single text is never split."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def split_batches(batches: Batches) -> Batches:
    """Split batches into smaller ones based on the byte size of their ``text`` column."""
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield batch[chunk]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by an integer ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    output_offsets = offsets(lengths)
    return np.repeat(starts - output_offsets[:-1], lengths) + np.arange(
        output_offsets[-1]
    )
