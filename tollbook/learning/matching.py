"""Record linkage: predict whether two subscriber records are the same person, using manual reviews as labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, when

from tollbook.functions.text import normalize_text
from tollbook.learning.classifier import fit_logistic_regression
from tollbook.operators.joins import join_salted
from tollbook.rules import PLACEHOLDER_BIRTH_DATE, PLACEHOLDER_PHONES
from tollbook.schemas import FEED_SCHEMAS, PHONE, Table
from tollbook.session import materialize

UNMATCHED_REVIEWS = Table("reviews_of_missing_records", FEED_SCHEMAS["match_reviews"])


def _edit_similarity_sql(left: str, right: str) -> str:
    edit_distance = f"if({left} = {right}, 0, levenshtein({left}, {right}))"
    return (
        f"coalesce(1 - {edit_distance} / greatest(length({left}), length({right})), 0)"
    )


def _agreement_features(field: str) -> dict[str, str]:
    # Both flags are 0 if the field is null in either record.
    return {
        f"{field}_agrees": f"double(coalesce(one.{field} = other.{field}, false))",
        f"{field}_differs": f"double(coalesce(one.{field} != other.{field}, false))",
    }


_COMPARISON_FIELDS = (
    "phone",
    "first_name",
    "last_name",
    "born",
    "activated",
    "region",
    "source",
)

# All features are symmetric: swapping the two records gives the same values.
_FEATURES = {
    **{
        name: sql
        for field in _COMPARISON_FIELDS
        for name, sql in _agreement_features(field).items()
    },
    "phone_likeness": _edit_similarity_sql("one.phone", "other.phone"),
    "first_name_likeness": _edit_similarity_sql("one.first_name", "other.first_name"),
    "last_name_likeness": _edit_similarity_sql("one.last_name", "other.last_name"),
    "swapped_name_likeness": (
        f"{_edit_similarity_sql('one.first_name', 'other.last_name')} * {_edit_similarity_sql('one.last_name', 'other.first_name')}"
    ),
}


def compare_reviewed_records(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Join each review to its two cleaned records, adding comparison features and a ``both_exist`` flag."""
    comparison_struct = struct(
        when(~col(PHONE).isin(*PLACEHOLDER_PHONES), col(PHONE)).alias("phone"),
        *[
            normalize_text(name).alias(name)
            for name in ("first_name", "last_name", "region")
        ],
        nullif("date_of_birth", lit(PLACEHOLDER_BIRTH_DATE)).alias("born"),
        col("sim_activation_date").alias("activated"),
        col("source_system_name").alias("source"),
    )
    pairs = reviews
    for side, name in (("left", "one"), ("right", "other")):
        join_keys = [f"{side}_source", f"{side}_uniqueid"]
        side_records = records.select(
            "source_system_name", "uniqueid", comparison_struct
        ).toDF(*join_keys, name)
        pairs = join_salted(
            pairs, side_records, join_keys, spread_by=["review_id"], how="left"
        )
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    both_exist = "one IS NOT NULL AND other IS NOT NULL AS both_exist"
    return materialize(pairs.selectExpr(*reviews.columns, both_exist, *feature_exprs))


def score_reviews(comparisons: DataFrame, split_date: date) -> DataFrame:
    """Train on reviews labelled before ``split_date`` and predict ``match_probability`` where both records exist."""
    split = (
        when(col("same_person").isNull() | col("reviewed_on").isNull(), "pending")
        .when(col("reviewed_on") < split_date, "train")
        .otherwise("test")
    )
    pairs = comparisons.filter("both_exist").withColumn("split", split)
    probability = fit_logistic_regression(
        pairs.filter("split = 'train'"), list(_FEATURES), "same_person"
    )
    return pairs.select(
        "review_id", "split", "same_person", probability.alias("match_probability")
    )
