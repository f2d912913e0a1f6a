"""Entity resolution: find records and subscribers that likely belong to the same person."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    least,
    levenshtein,
    lit,
    size,
    struct,
    when,
)

from tollbook.functions.text import normalize_text, trigrams
from tollbook.operators.components import connected_components
from tollbook.operators.joins import join_salted
from tollbook.operators.similarity import (
    fingerprint,
    minhash_signatures,
    one_edit_signatures,
    find_similar_pairs,
)
from tollbook.rules import PLACEHOLDER_PHONES
from tollbook.schemas import PHONE
from tollbook.session import materialize

# With six hashes per LSH band, two people who share only a surname rarely become a candidate pair.
_HASHES_PER_BAND = 6


def identity() -> Column:
    """Build a struct of birth date and normalized first and last names, or null if any of them is missing."""
    first_name = normalize_text("first_name")
    last_name = normalize_text("last_name")
    is_complete = (
        col("date_of_birth").isNotNull()
        & first_name.isNotNull()
        & last_name.isNotNull()
    )
    return when(
        is_complete,
        struct(
            "date_of_birth",
            first_name.alias("first_name"),
            last_name.alias("last_name"),
        ),
    )


def find_typo_pairs(dimension: DataFrame) -> DataFrame:
    """Find all phone pairs with the same birth date and a combined name edit distance of at most one."""
    people = dimension.filter(col(PHONE) != "").select(
        col(PHONE).alias("member"), identity().alias("value")
    )
    birth_date, first_name, last_name = (
        col(f"value.{name}") for name in ("date_of_birth", "first_name", "last_name")
    )
    signatures = concat(
        one_edit_signatures(first_name, birth_date, lit("first name"), last_name),
        one_edit_signatures(last_name, birth_date, lit("last name"), first_name),
    )
    # With a threshold, levenshtein runs in time linear in the name length and returns -1 above the threshold.
    edit_distances = [
        levenshtein(f"value_a.{name}", f"value_b.{name}", 1)
        for name in ("first_name", "last_name")
    ]
    total_distance = when(
        least(*edit_distances) >= 0, edit_distances[0] + edit_distances[1]
    )
    return find_similar_pairs(
        people.dropna(),
        signatures,
        total_distance,
        accept=lambda distance: distance <= 1,
    ).selectExpr(
        "member_a AS phone_a",
        "member_b AS phone_b",
        "value.date_of_birth",
        "score AS name_distance",
    )


def find_similar_name_pairs(
    dimension: DataFrame, min_similarity: float = 0.7, recall: float = 0.99
) -> DataFrame:
    """Find phone pairs in the same region with similar full names, by trigram Jaccard similarity.

    Scores are exact, and names with identical trigram sets are always paired. Other pairs are found by
    MinHash LSH, with probability ``recall`` at exactly ``min_similarity`` and higher probability above it.
    """
    names = dimension.filter(col(PHONE) != "").select(
        col(PHONE).alias("member"),
        normalize_text("region").alias("region"),
        concat(
            normalize_text("first_name"), lit(" "), normalize_text("last_name")
        ).alias("full_name"),
    )
    people = names.dropna().withColumn(
        "value", struct("region", trigrams("full_name").alias("pieces"))
    )
    num_bands = math.ceil(-math.log1p(-recall) / min_similarity**_HASHES_PER_BAND)
    signatures = minhash_signatures(
        col("value.pieces"), col("value.region"), num_bands, _HASHES_PER_BAND
    )
    trigram_cols = ("value_a.pieces", "value_b.pieces")
    jaccard = size(array_intersect(*trigram_cols)) / size(array_union(*trigram_cols))
    return find_similar_pairs(
        people, signatures, jaccard, accept=lambda score: score >= min_similarity
    ).selectExpr(
        "member_a AS phone_a",
        "member_b AS phone_b",
        "value.region",
        "score AS similarity",
    )


def cluster_records(audit: DataFrame) -> DataFrame:
    """Cluster records into connected components linked by shared phone numbers or identities.

    Graph nodes are distinct phones and identities rather than records, so a phone or name shared by
    millions of records is a single node. Each cluster's ID is its lowest ``unique_id``.
    """
    phone_key = when(
        ~col(PHONE).isin(*PLACEHOLDER_PHONES), concat(lit("phone:"), PHONE)
    )
    identity_key = concat(lit("identity:"), F.hex(fingerprint(identity())))
    node_id = coalesce("phone", "person", concat(lit("record:"), "unique_id"))
    records = audit.select(
        "unique_id", PHONE, phone_key.alias("phone"), identity_key.alias("person")
    )
    records = materialize(records.withColumn("node", node_id))

    nodes = records.groupBy("node").agg(
        F.min("unique_id").alias("first_id"),
        count("*").alias("records"),
        (count("phone") > 0).alias("is_phone"),
    )
    labelled_nodes = nodes.join(
        connected_components(records.select("phone", "person")), "node", "left"
    )
    labelled_nodes = materialize(
        labelled_nodes.withColumn("component", coalesce("component", "node"))
    )
    clusters = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("cluster_id"),
        F.sum("records").alias("cluster_records"),
        count_if("is_phone").alias("cluster_phones"),
    )
    node_clusters = join_salted(
        labelled_nodes.select("node", "component"),
        clusters,
        ["component"],
        spread_by=["node"],
    )
    return join_salted(
        records, node_clusters, ["node"], spread_by=["unique_id"]
    ).select("unique_id", PHONE, "cluster_id", "cluster_records", "cluster_phones")
