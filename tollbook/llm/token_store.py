"""Store a tokenised corpus as Parquet list columns, optimised for selective reads.

Documents are sorted by ascending ``doc_id`` within and across files. Row groups and pages are small and have
statistics and page indexes, so range queries can skip unrelated data. Lengths and offsets are stored in separate
columns, so a training run can be planned without reading any tokens.
"""

from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tollbook.llm.tasks import Batches, map_batches, sanitized_text, split_batches
from tollbook.llm.tokenization import Encoder
from tollbook.operators.joins import join_lookup

_DOCUMENTS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and layout settings for token ids.

    ``dictionary`` encoding packs each id into as few bits as the row group's distinct ids need, and suits text.
    ``delta`` encoding stores differences, and suits sequential ids. The row group size bounds how much a reader must
    fetch to get one document, and the page size bounds how much it must decode.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        """Return these settings as options for Spark's Parquet writer, which always writes page indexes."""
        use_dictionary = {"dictionary": "true", "delta": "false"}[self.encoding]
        return {
            "compression": self.compression,
            # Version 2 delta-encodes the integer columns that have no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Document lengths vary too much for the writer to estimate when to check the page size next.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


def write_tokens(
    docs: DataFrame,
    encode: Encoder,
    folder: str,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenise each row's full text and write the token ids to ``folder``, which must not already contain a store.

    Null text is treated as empty and yields only the end-of-text token. Each row is a document, including duplicates.
    Null ``doc_id`` values sort first, and ties are broken by text hash. Other columns are not stored. Empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    # Sort before encoding, because the texts are smaller than their token ids.
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    encoded = map_batches(
        sorted_texts, partial(_encode_part, encode), _DOCUMENTS_SCHEMA
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{folder}/documents")

    # The parts table has one row per file. It is written last, so it also serves as the completion marker.
    part_sizes = (
        _read_documents(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` from a token store.

    Filtering on ``doc_id`` skips row groups and pages, and omitting ``ids`` reads only the metadata columns.
    """
    joined = join_lookup(
        _read_documents(spark, folder),
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts"),
        ["part"],
    )
    return joined.select(
        "doc_id",
        (col("part_start") + col("start_in_part")).alias("start"),
        "n_tokens",
        "ids",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")


def _encode_part(encode: Encoder, batches: Batches) -> Batches:
    token_offset = 0
    for batch in split_batches(batches):
        ids, bounds = encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "start_in_part": token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.ListArray.from_arrays(bounds, ids),
            }
        )
        token_offset += len(ids)
