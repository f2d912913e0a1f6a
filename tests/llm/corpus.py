"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "so", "pa"],
    "bb": ["schw", "ung", "ich", "ärt", "zen", "heit", "ver"],
    "cc": ["да", "но", "ви", "ре", "сто", "ли", "жу"],
}

# Column names that the operators add or use internally, for testing name collisions.
CONFLICTING_COLUMNS = "score shard slot _salt text_key row count rank position copies before offset removed entry pii".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    struct_array = pa.array(
        rows, pa.struct({"doc_id": pa.int64(), "text": pa.string()})
    )
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_struct_array(struct_array)).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and blank texts, null IDs, a duplicate row, and an ID shared by two texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \n "),
        (None, generate_text(904, 90)),
        (None, None),
        (905, generate_text(905, 90)),
        (905, generate_text(905, 90)),
        (906, generate_text(906, 90)),
        (906, generate_text(907, 90)),
    ]
