"""Track changes to each phone's master record and owner over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    length,
    levenshtein,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from tollbook.functions.text import normalize_text
from tollbook.rules import PLACEHOLDER_BIRTH_DATE, PLACEHOLDER_NAMES, PLACEHOLDER_PHONES
from tollbook.schemas import FACT_PHONE, PHONE, Table
from tollbook.subscribers.mastering import select_masters, survivorship_key

HISTORY = Table(
    "dimension_history",
    "cell_phone_number STRING, version_no INT, valid_from DATE, valid_to DATE, source_system_name STRING, "
    "uniqueid BIGINT, first_name STRING, last_name STRING, date_of_birth DATE, sim_activation_date DATE, "
    "region STRING",
)


def build_master_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of master records, each valid from its delivery date until the next version's.

    Only the top-ranked record of each delivery can become master, so the windows process one row per phone
    and delivery date regardless of how many records the phone has.
    """
    delivery_window = Window.partitionBy(PHONE).orderBy("delivery_date")
    candidates = select_masters(records, "delivery_date").withColumn(
        "key", survivorship_key()
    )
    changes = candidates.withColumn(
        "best_key", F.min("key").over(delivery_window)
    ).filter("key = best_key")
    versions = changes.withColumns(
        {
            "version_no": row_number().over(delivery_window),
            "valid_from": col("delivery_date"),
            "valid_to": lead("delivery_date").over(delivery_window),
        }
    )
    return versions.select(HISTORY.columns)


def join_regions_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Return each qualifying week with its region as of the reporting date (Sunday) and its current region."""
    as_of_condition = expr(
        f"{FACT_PHONE} = {PHONE} AND valid_from <= reporting_date "
        "AND (valid_to IS NULL OR reporting_date < valid_to)"
    )
    return fact.join(
        history.withColumnRenamed("region", "region_then"), as_of_condition, "left"
    ).selectExpr(
        f"{FACT_PHONE} AS {PHONE}",
        "reporting_date",
        "total_revenue",
        "version_no",
        "region_then",
        "region AS region_now",
        "version_no IS NOT NULL AND region_then IS DISTINCT FROM region AS region_changed",
    )


def detect_owner_changes(records: DataFrame, max_edit_distance: int = 2) -> DataFrame:
    """Return one row for each reactivation of a phone number by a different person.

    Two records are the same person if both names match, in either order, or if one name and the birth date match.
    Name matching allows one edit per three letters, up to ``max_edit_distance``. Only the top-ranked record of each
    activation date is compared with that of the previous activation. Records with a missing name are skipped.

    Source priority takes precedence over recency, so a recycled number can keep a former owner as master.
    ``master_is_outdated`` flags changes where the master is a different person from the new owner and was not
    activated later, in which case the reward would be addressed to the wrong person.
    """
    normalized_names = {
        name: normalize_text(name) for name in ("first_name", "last_name")
    }
    name_cols = [
        when(~value.isin(*PLACEHOLDER_NAMES), value).alias(name)
        for name, value in normalized_names.items()
    ]
    birth_date = nullif("date_of_birth", lit(PLACEHOLDER_BIRTH_DATE)).alias("born")
    valid_phone_records = records.filter(~col(PHONE).isin(*PLACEHOLDER_PHONES))
    activations = select_masters(valid_phone_records, "sim_activation_date")
    owners = activations.withColumn(
        "owner",
        struct(*name_cols, birth_date, col("sim_activation_date").alias("since")),
    )
    phone_window = Window.partitionBy(PHONE)
    changes = (
        owners.withColumn(
            "master", min_by("owner", survivorship_key()).over(phone_window)
        )
        .filter(
            "owner.since IS NOT NULL AND owner.first_name IS NOT NULL AND owner.last_name IS NOT NULL"
        )
        .withColumn(
            "former", lag("owner").over(phone_window.orderBy("sim_activation_date"))
        )
        .filter(_are_different_people("owner", "former", max_edit_distance))
    )
    master_is_newer = expr("coalesce(master.since > owner.since, false)")
    return changes.select(
        PHONE,
        "sim_activation_date",
        expr("concat(owner.first_name, ' ', owner.last_name) AS new_owner"),
        expr("former.since AS former_activation_date"),
        expr("concat(former.first_name, ' ', former.last_name) AS former_owner"),
        (
            _are_different_people("owner", "master", max_edit_distance)
            & ~master_is_newer
        ).alias("master_is_outdated"),
    )


def _are_different_people(
    left_col: str, right_col: str, max_edit_distance: int
) -> Column:
    """Check whether two owner structs describe different people. A missing name is neither a match nor a mismatch."""

    def names_match(left_field: str, right_field: str) -> Column:
        left_name = col(f"{left_col}.{left_field}")
        right_name = col(f"{right_col}.{right_field}")
        return levenshtein(left_name, right_name, max_edit_distance).between(
            0, (greatest(length(left_name), length(right_name)) + 1) / 3
        )

    first_name_match = names_match("first_name", "first_name")
    last_name_match = names_match("last_name", "last_name")
    swapped_match = names_match("first_name", "last_name") & names_match(
        "last_name", "first_name"
    )
    birth_date_match = expr(f"coalesce({left_col}.born = {right_col}.born, false)")
    return coalesce(
        ~(
            (first_name_match & last_name_match)
            | swapped_match
            | ((first_name_match | last_name_match) & birth_date_match)
        ),
        lit(False),
    )
