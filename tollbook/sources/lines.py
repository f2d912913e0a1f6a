"""Read and write text files as DataFrames of numbered lines.

Each line is a row of ``file_name``, ``line_no`` and ``line_text``. A logical file is either a single file,
identified by its path relative to the delivery folder, or, when written in parallel, a folder
``parts_of_0=<name in hex>`` whose part files are concatenated in name order.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    expr,
    first,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    spark_partition_id,
    split,
    struct,
    unhex,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tollbook import filesystem
from tollbook.operators.joins import fits_broadcast
from tollbook.operators.ranking import rank_in_groups
from tollbook.session import materialize, create_scratch_folder
from tollbook.sources.feeds import file_stream_reader

_MULTIPART_PREFIX = "parts_of_"
# File systems limit folder names to 255 bytes, so longer names are split across nested folders.
_HEX_DIGITS_PER_FOLDER = 240

# File names that Spark's readers ignore, and the subset that writers create as markers or metadata.
_HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc", re.DOTALL
)
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of every file under ``folder``, numbered from 1 within each file."""
    scan = scan_text(spark, folder)
    blocks = materialize(describe_blocks(scan).select("block", "offset", "file_name"))
    return join_blocks(scan, blocks).select("file_name", "line_no", "line_text")


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the text files under ``folder`` as input for :func:`describe_blocks` and :func:`join_blocks`.

    Both must see the same file splits. By default splits depend on the core count, which changes as executors are added
    or removed, so this pins ``spark.sql.files.minPartitionNum`` to the current default parallelism if it is unset.
    """
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return _scan(spark.read, folder)


def stream_text(
    spark: SparkSession, folder: str, max_batch_bytes: int = 0
) -> DataFrame:
    """Stream the text files arriving under ``folder``. Each micro-batch can be used like a :func:`scan_text` result."""
    return _scan(file_stream_reader(spark, max_batch_bytes), folder)


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files and folders under ``folder`` that Spark skips because of their names, excluding marker files."""
    hidden_paths = []
    root = _glob_base_path(spark, folder)
    pattern = folder
    while paths := filesystem.glob_paths(spark, pattern):
        for path in paths:
            *parents, name = (
                path.removeprefix(root).strip("/") or path.rpartition("/")[2]
            ).split("/")
            if (
                _HIDDEN_FILE_PATTERN.fullmatch(name)
                and not _MARKER_FILE_PATTERN.fullmatch(name)
                and not any(map(_HIDDEN_FILE_PATTERN.fullmatch, parents))
            ):
                hidden_paths.append("/".join([*parents, name]))
        pattern += "/*"
    return hidden_paths


def describe_blocks(scan: DataFrame) -> DataFrame:
    """Return one metadata row per ``block`` (file split), without sorting or shuffling the file contents.

    Lines are counted per block, and each ``offset`` is derived from the line counts of the file's preceding blocks.
    Rows also include the file's ``file_name``, ``base_name``, ``first_line`` and ``filled_lines`` (non-empty line
    count). ``opens_file`` flags the first block of each file.
    """
    # Including collect_set makes Spark use hash aggregation; the string aggregate alone would force a sort.
    location = collect_set(struct("folder_depth", "path", "block_start"))[0]
    blocks = (
        _with_monotonic_id(scan)
        .groupBy("block")
        .agg(
            location.alias("place"),
            count("*").alias("block_lines"),
            expr("count_if(line_text != '') AS filled_lines"),
            F.min("tick").alias("first_tick"),
            min_by("line_text", "tick").alias("first_line"),
        )
    )
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy(length("path"), "path", "block_start")
    lines_before = F.sum("block_lines").over(running_window) - col("block_lines")
    named_blocks = blocks.select("*", "place.*").withColumns(_file_name_columns())
    return named_blocks.select(
        "block",
        (lines_before + 1 - col("first_tick")).alias("offset"),
        "file_name",
        "base_name",
        first("first_line").over(running_window).alias("first_line"),
        F.sum("filled_lines").over(file_window).alias("filled_lines"),
        (lines_before == 0).alias("opens_file"),
    )


def join_blocks(scan: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join lines to the materialized ``blocks`` table, returning ``line_no``, ``line_text`` and the block metadata.

    ``blocks`` is broadcast to avoid a shuffle. If it is too large to broadcast, the lines are shuffled only once.
    """
    lines = _with_monotonic_id(scan).select("block", "tick", "line_text")
    can_broadcast = fits_broadcast(blocks)
    offset = coalesce(
        "offset",
        raise_error(
            "The files were cut into other blocks than when they were described"
        ),
    )
    joined_df = lines.join(
        broadcast(blocks) if can_broadcast else blocks, "block", "left"
    )
    numbered_df = joined_df.withColumn("line_no", col("tick") + offset).drop(
        "block", "tick", "offset"
    )
    return numbered_df if can_broadcast else materialize(numbered_df)


def write_lines(
    lines: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write lines as text files to a new ``folder``, optionally partitioned by the ``partition_by`` columns.

    The lines are range-partitioned, so a file of any size is written in parallel as ordered part files.
    """
    max_hex_length = lines.agg(F.max(2 * octet_length("file_name"))).first()[0] or 1
    name_chunks = {
        f"{_MULTIPART_PREFIX}{start}": F.hex("file_name").substr(
            start + 1, _HEX_DIGITS_PER_FOLDER
        )
        for start in range(0, max_hex_length, _HEX_DIGITS_PER_FOLDER)
    }
    partition_cols = [*partition_by, *name_chunks]
    partitioned_df = lines.repartitionByRange(*partition_by, "file_name", "line_no")
    sorted_df = partitioned_df.withColumns(name_chunks).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        partition_cols
    ).text(folder, lineSep="\r\n")


def restore_files(archive: DataFrame) -> str:
    """Restore a delivery's archived lines to text files and return the path of their temporary folder."""
    folder = f"{create_scratch_folder(archive.sparkSession, 'delivery')}/files"
    write_lines(archive, folder)
    return folder


def with_archived_line_numbers(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Map ``line_no`` in rows read from restored files back to the archive's line numbers.

    Restored files are numbered consecutively from 1; an archive may start elsewhere or have gaps. Usually a no-op.
    """
    is_gapless = expr("min(line_no) = 1 AND max(line_no) = count(*)").alias(
        "is_gapless"
    )
    if archive.groupBy("file_name").agg(is_gapless).filter("NOT is_gapless").isEmpty():
        return df
    line_numbers = rank_in_groups(
        archive.select("file_name", "line_no"), ["file_name"], ["line_no"]
    )
    restored_df = df.withColumnRenamed("line_no", "position")
    return restored_df.join(line_numbers, ["file_name", "position"]).select(df.columns)


def _glob_base_path(spark: SparkSession, folder: str) -> str:
    return re.sub(r"/[^/]*[*?\[{].*", "", filesystem.qualified(spark, folder)).rstrip(
        "/"
    )


def _scan(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    text_df = reader.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    depth = len(re.split("/+", _glob_base_path(text_df.sparkSession, folder)))
    return text_df.selectExpr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        f"{depth} AS folder_depth",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
    )


def _with_monotonic_id(scan: DataFrame) -> DataFrame:
    """Add a ``block`` ID and a monotonic line ID, ``tick``, comparable only within the same block and task."""
    block_id = xxhash64("path", "block_start", spark_partition_id())
    return scan.withColumns({"block": block_id, "tick": monotonically_increasing_id()})


def _file_name_columns() -> dict[str, Column]:
    # Escape "+" first: it is literal in a URI, but url_decode uses form encoding and would turn it into a space.
    segments = split(url_decode(replace("path", lit("+"), lit("%2B"))), "/+")
    relative_depth = greatest(size(segments) - col("folder_depth"), lit(1))
    relative_path = array_join(F.slice(segments, -relative_depth, relative_depth), "/")
    name_chunks = regexp_extract_all(
        relative_path, lit(rf"(?:^|/){_MULTIPART_PREFIX}\d+=([0-9A-F]*)")
    )
    multipart_name = when(
        size(name_chunks) > 0, unhex(array_join(name_chunks, "")).cast("string")
    )
    return {
        "file_name": coalesce(multipart_name, relative_path),
        "base_name": coalesce(multipart_name, element_at(segments, -1)),
    }
