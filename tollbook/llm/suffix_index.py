"""An incremental suffix index, stored as sorted levels using the logarithmic method (Bentley and Saxe, 1980).

Each batch gets a sparse suffix array, which is merge-scanned against the existing levels for suffixes with the same
prefix (head) and then becomes a new level. Levels with the same number of batches are compacted, so after n batches
there are at most log2(n) + 1 levels and a suffix has been rewritten at most log2(n) times. Texts are never reindexed.

A level is a Parquet table, bucketed and sorted by suffix head, so scans and merges need no shuffle.
Suffixes with equal heads share one entry, which prevents very frequent passages from skewing their bucket.
"""

import re
import uuid
from contextlib import closing
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tollbook import filesystem
from tollbook.llm.suffix_arrays import HASHED_BYTES, sample_suffixes
from tollbook.llm.tasks import Batches, map_batches, split_batches
from tollbook.llm.text_keys import text_key
from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_broadcast_or_salted
from tollbook.session import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    shuffle_partitions,
)

_LOCATION_SCHEMA = "text_key binary, position int, start int, stop int"
_LOCATION_COLUMNS = ("text_key", "position", "start", "stop")
_ENTRY_SCHEMA = f"head binary, place struct<{_LOCATION_SCHEMA}>, tied boolean"
_SAMPLE_TYPE = pa.struct(
    {
        "text_key": pa.binary(),
        "head": pa.binary(),
        "position": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)


class _CompletedLoad(NamedTuple):
    """Metadata for a committed load: the cumulative batch count, the index settings and the load's folder id."""

    batches: int
    min_bytes: int
    head_bytes: int
    buckets: int
    folder_id: int


class SuffixIndex:
    """A suffix index in ``folder``, created if it does not exist. Only one application may write to it at a time.

    It detects repeats of at least ``min_bytes``. Suffixes are sorted by their first ``head_bytes``: longer heads mean
    a larger index but fewer false positives. These settings and the number of ``buckets`` are fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 400,
        head_bytes: int = 48,
        buckets: int | None = None,
    ):
        if not HASHED_BYTES <= head_bytes <= min_bytes:
            raise ValueError(
                f"head_bytes must lie between {HASHED_BYTES} and min_bytes"
            )
        self._spark = spark
        self._folder = filesystem.qualified(spark, folder)
        self.min_bytes = min_bytes
        self.head_bytes = head_bytes
        markers = [
            path.rpartition("/")[2]
            for path in filesystem.glob_paths(spark, f"{self._folder}/completed/*")
        ]
        self._loads = sorted(
            _CompletedLoad(*map(int, re.findall(r"\d+", marker))) for marker in markers
        )
        self._buckets = (
            self._loads[0].buckets
            if self._loads
            else buckets or shuffle_partitions(spark)
        )
        for load in self._loads:
            if (load.min_bytes, load.head_bytes) != (min_bytes, head_bytes):
                raise ValueError(
                    f"{folder} has min_bytes {load.min_bytes} and head_bytes {load.head_bytes}"
                )

    @property
    def batches(self) -> int:
        """The number of batches added so far."""
        return self._loads[-1].batches if self._loads else 0

    @property
    def levels(self) -> list[range]:
        """The batches in each level, oldest and largest first."""
        return _level_ranges(self.batches)

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Index the full texts of ``docs``, hash-partitioned into ``batches`` consecutive batches.

        A load writes only to a new folder and is committed on completion, so a failed load is safe to retry.
        """
        numbers = range(self.batches, self.batches + batches)
        load = _CompletedLoad(
            numbers.stop,
            self.min_bytes,
            self.head_bytes,
            self._buckets,
            uuid.uuid4().int,
        )
        with scratch_scope(self._spark):
            samples = self._sample(docs, numbers)
            batch_matches = []
            with closing(
                _LevelTables(self._spark, self._buckets, self._lasting_levels(load))
            ) as levels:
                run_concurrently(
                    self._spark,
                    *[
                        partial(_build_batch_suffix_array, levels, samples, number)
                        for number in numbers
                    ],
                )
                for number in numbers:
                    batch_matches.append(_merge_scan(levels, number))
                    _compact_levels(levels, number)
                matches = materialize(union_by_name(batch_matches))
            _with_tied_suffixes(matches, samples).write.parquet(
                f"{self._folder_of(load)}/matches"
            )
        marker = ",".join(
            f"{setting}={value}" for setting, value in load._asdict().items()
        )
        filesystem.make_folder(self._spark, f"{self._folder}/completed/{marker}")
        self._loads.append(load)

    def matches(self) -> DataFrame:
        """Return ``text_key``, ``position``, ``start`` and ``stop`` for every suffix whose head also occurs elsewhere.

        Suffixes with equal heads share a ``group``. A null group marks a span that repeats within its own text.
        """
        folders = [f"{self._folder_of(load)}/matches" for load in self._loads]
        return (
            self._spark.read.schema(f"group long, {_LOCATION_SCHEMA}")
            .parquet(*folders)
            .distinct()
        )

    def _folder_of(self, load: _CompletedLoad) -> str:
        return f"{self._folder}/loads/{load.folder_id}"

    def _lasting_levels(self, new_load: _CompletedLoad) -> dict[range, str]:
        """Map each level present before or after ``new_load`` to the folder of the load that added its last batch."""
        return {
            level: self._folder_of(
                next(
                    load
                    for load in [*self._loads, new_load]
                    if load.batches >= level.stop
                )
            )
            for level in [*self.levels, *_level_ranges(new_load.batches)]
        }

    def _sample(self, docs: DataFrame, batches: range) -> DataFrame:
        texts = docs.filter(octet_length("text") >= self.min_bytes).select(
            text_key(), col("text").cast("binary")
        )
        schema = "text_key binary, head binary, position int, start int, stop int"
        samples = map_batches(
            texts, partial(_sample_texts, self.min_bytes, self.head_bytes), schema
        )
        batched = samples.withColumn(
            "batch", batches.start + pmod(F.hash("text_key"), lit(len(batches)))
        )
        folder = f"{create_scratch_folder(self._spark, 'suffixes')}/rows"
        batched.write.partitionBy("batch").parquet(folder, compression="zstd")
        return self._spark.read.schema(batched.schema).parquet(folder)


class _LevelTables:
    """The level tables used during one load. Intermediate levels compacted during the load use scratch space."""

    def __init__(
        self, spark: SparkSession, buckets: int, persistent_folders: dict[range, str]
    ):
        self._spark = spark
        self._buckets = buckets
        self._lasting = persistent_folders
        self._scratch = create_scratch_folder(spark, "levels")
        self._tables: dict[range, str] = {}

    def write(self, level: range, entries: DataFrame) -> None:
        writer = (
            entries.repartition(self._buckets, "head")
            .write.bucketBy(self._buckets, "head")
            .sortBy("head")
        )
        writer.saveAsTable(
            self._table(level),
            "parquet",
            path=self._location(level),
            compression="zstd",
        )

    def read(self, level: range) -> DataFrame:
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table(level)} ({_ENTRY_SCHEMA}) USING parquet"
            f" CLUSTERED BY (head) SORTED BY (head) INTO {self._buckets} BUCKETS LOCATION {self._location(level)!r}"
        )
        return self._spark.table(self._table(level))

    def close(self) -> None:
        """Drop the catalog entries, which Spark needs only for bucketing metadata. The data files are retained."""
        for table in self._tables.values():
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _table(self, level: range) -> str:
        return self._tables.setdefault(level, f"suffix_level_{uuid.uuid4().hex}")

    def _location(self, level: range) -> str:
        return f"{self._lasting.get(level, self._scratch)}/level-{level.start}-{level.stop}"


def _build_batch_suffix_array(
    levels: _LevelTables, samples: DataFrame, number: int
) -> None:
    """Build and write a batch's suffix array. An entry is ``tied`` if it represents suffixes at multiple locations."""
    suffixes = samples.filter((col("batch") == number) & col("head").isNotNull())
    first = F.min(struct(*_LOCATION_COLUMNS))
    last = F.max(struct(*_LOCATION_COLUMNS))
    entries = suffixes.groupBy("head").agg(
        first.alias("place"), (first != last).alias("tied")
    )
    levels.write(range(number, number + 1), entries)


def _merge_scan(levels: _LevelTables, number: int) -> DataFrame:
    """Return a batch's tied entries, plus the entries in older levels that share a head with the batch."""
    entries = levels.read(range(number, number + 1))
    matches = [
        levels.read(level).join(entries.hint("merge"), "head", "left_semi")
        for level in _level_ranges(number)
    ]
    return union_by_name([entries.filter("tied"), *matches]).select(
        xxhash64("head").alias("group"), "place.*"
    )


def _compact_levels(levels: _LevelTables, number: int) -> None:
    """Compact levels after a new batch, like carries in a binary counter. Cascading carries run as a single merge."""
    target = _level_ranges(number + 1)[-1]
    if len(target) > 1:
        inputs = [
            levels.read(level)
            for level in [*_level_ranges(number), range(number, number + 1)]
            if level.start in target
        ]
        # Spark 4.1 preserves bucketing across a union only if its inputs are row-based, and plain scans are columnar.
        by_head = union_by_name(
            [df.select("head", "place.*") for df in inputs]
        ).groupBy("head")
        levels.write(
            target,
            by_head.agg(
                F.min(struct(*_LOCATION_COLUMNS)).alias("place"),
                lit(False).alias("tied"),
            ),
        )


def _with_tied_suffixes(matches: DataFrame, samples: DataFrame) -> DataFrame:
    """Union the matched entries with the new suffixes that share their heads and the spans repeated within a text."""
    locations = samples.select(
        when(col("head").isNotNull(), xxhash64("head")).alias("group"),
        *_LOCATION_COLUMNS,
    )
    tied = join_broadcast_or_salted(
        locations.dropna(subset="group"),
        matches.select("group").distinct(),
        ["group"],
        ["text_key"],
    )
    return union_by_name([matches, tied, locations.filter(isnull("group"))])


def _level_ranges(batches: int) -> list[range]:
    sizes = [
        1 << bit for bit in reversed(range(batches.bit_length())) if batches >> bit & 1
    ]
    return [range(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(len(sizes))]


def _sample_texts(window: int, head_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        rows = [
            (key, *sample)
            for key, text in zip(*batch.to_pydict().values(), strict=True)
            for sample in sample_suffixes(text, window, head_bytes)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _SAMPLE_TYPE))
