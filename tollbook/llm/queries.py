"""Predefined corpus queries over a directory of ``documents``, ``benchmark`` and ``embeddings`` Parquet tables."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)

from tollbook import filesystem
from tollbook.llm.decontamination import flag_contamination
from tollbook.llm.jaccard_join import cluster_near_duplicates
from tollbook.llm.language import fit_dictionaries, identify_languages
from tollbook.llm.neighbours import build_index, find_nearest_neighbours
from tollbook.llm.packing import tokenize_and_split, pack_pieces
from tollbook.llm.pii import find_pii, fit_detector
from tollbook.llm.pii_candidates import KINDS
from tollbook.llm.pii_examples import generate_synthetic_examples
from tollbook.llm.repeats import remove_repeats
from tollbook.llm.sharding import assign_shards, build_equality_edges
from tollbook.llm.suffix_index import SuffixIndex
from tollbook.llm.tasks import Batches, map_batches
from tollbook.llm.text_keys import text_key
from tollbook.llm.token_store import read_tokens, write_tokens
from tollbook.llm.tokenization import load_encoder
from tollbook.session import materialize, create_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096

# A file up to this size is usually one row group, which a single task would read even if other cores are idle.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 2 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning for parallelism if it is likely a single row group of several megabytes."""
    location = f"{data_dir}/{name}.parquet"
    df, (fs, path) = spark.read.parquet(location), filesystem.resolve_path(
        spark, location
    )
    size_bytes = fs.getFileStatus(path).getLen()
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth out of training so that accuracy can be measured."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    dictionaries = fit_dictionaries(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return identify_languages(docs, dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards, co-locating identical texts where possible."""
    text = coalesce("text", lit(""))
    size = (octet_length(text).cast("long") + 1).alias("size")
    checksum = crc32(text).alias("text_crc32")
    docs = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", size, checksum, text_key()
        )
    )
    return assign_shards(
        docs, build_equality_edges(docs, "text_key"), shards=16
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 digest of the strict matches."""
    pii_df = find_pii(
        read_table(spark, data_dir, "documents"),
        fit_detector(generate_synthetic_examples(spark)),
    )
    strict_spans = F.filter("pii", lambda span: span["strict"])
    counts = [
        expr(f"size(filter(pii, span -> span.strict AND span.kind = '{kind}'))")
        for kind in KINDS
    ]
    return pii_df.select(
        "doc_id",
        *[
            count.cast("long").alias(f"n_{kind}")
            for kind, count in zip(KINDS, counts, strict=True)
        ],
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token store, and read back each document's position, length and checksum."""
    output_dir = create_output_folder(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        load_encoder(spark, TOKENIZER_FILE, EOS_TOKEN_ID),
        output_dir,
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_tokens(spark, output_dir), _checksum_ids, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 400 bytes or more; return per-document stats and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    index = SuffixIndex(
        spark, create_output_folder(spark, "suffix-index"), min_bytes=400
    )
    index.add(docs, batches=4)
    return remove_repeats(docs, index).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    encode = load_encoder(spark, TOKENIZER_FILE, EOS_TOKEN_ID)
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), encode, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at 0.8 Jaccard similarity on 5-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _checksum_ids(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"].values.to_numpy()
        checksums = [
            zlib.crc32(ids[start:stop])
            for start, stop in pairwise(batch["ids"].offsets.to_pylist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
