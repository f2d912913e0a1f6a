"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Stage output is
materialized as Parquet on shared storage, so executor loss never recomputes an earlier stage. Every stage except
the last preserves its input schema, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tollbook.llm.decontamination import drop_contaminated
from tollbook.llm.jaccard_join import deduplicate_by_cluster
from tollbook.llm.language import fit_dictionaries, filter_identified_languages
from tollbook.llm.packing import tokenize_and_split, pack_pieces
from tollbook.llm.pii import fit_detector, redact_pii
from tollbook.llm.pii_examples import generate_synthetic_examples
from tollbook.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    TOKENIZER_FILE,
    read_table,
)
from tollbook.llm.tokenization import load_encoder
from tollbook.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit dictionaries on the ``lang`` labels, and drop texts that are null, have no letters or no confident match."""
    return filter_identified_languages(docs, fit_dictionaries(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, per cluster of exact and near duplicates. All null texts are kept."""
    return deduplicate_by_cluster(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_pii(docs, fit_detector(generate_synthetic_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and sequence position. Null text is treated as empty."""
    pieces = tokenize_and_split(
        docs, load_encoder(spark, TOKENIZER_FILE, EOS_TOKEN_ID), SEQUENCE_LENGTH
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages in order to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
