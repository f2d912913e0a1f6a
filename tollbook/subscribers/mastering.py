"""Select one master record per phone using survivorship rules.

Records are ranked by highest source priority, then latest activation date, then earliest arrival.
The master record is kept intact and is never filled in from its duplicates.
Arrival order across source systems is determined by their names.

Blank and placeholder phone numbers cause heavy data skew. Masters are therefore selected with an
aggregation, which allows partial aggregation before the shuffle, rather than a window partitioned by phone.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct, when

from tollbook.functions.text import is_present
from tollbook.operators.ranking import number_rows, rank_in_groups
from tollbook.schemas import PHONE, SUBSCRIBER_ATTRIBUTES
from tollbook.subscribers.cleaning import source_priority

_MAX_INT = 2**31 - 1


def survivorship_key(priority: Column | None = None) -> Column:
    """Build a unique sort key that is lowest for the master record. ``priority`` defaults to ``source_priority``."""
    priority = col("source_priority") if priority is None else priority
    return struct(
        coalesce(-priority, lit(_MAX_INT)).alias("priority"),
        expr(f"coalesce(-unix_date(sim_activation_date), {_MAX_INT}) AS recency"),
        col("source_system_name").alias("source"),
        "uniqueid",
    )


def select_masters(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the full master record and ``record_count``, grouped by phone and any ``extra_keys``.

    Also supports streaming DataFrames.
    """
    keys = [PHONE, *extra_keys]
    record = struct(*[name for name in records.columns if name not in keys])
    groups = records.groupBy(keys).agg(
        min_by(record, survivorship_key()).alias("master"),
        count("*").alias("record_count"),
    )
    return groups.select(*keys, "master.*", "record_count")


def add_audit_columns(records: DataFrame) -> DataFrame:
    """Add ``unique_id`` (the row number in arrival order) and the ``is_master_record`` flag to every record."""
    numbered = number_rows(records, ["source_system_name", "uniqueid"], "unique_id")
    masters = numbered.groupBy(PHONE).agg(
        min_by("unique_id", survivorship_key()).alias("master_id")
    )
    flagged = numbered.join(
        masters.drop(PHONE), col("unique_id") == col("master_id"), "left"
    )
    return flagged.withColumn("is_master_record", col("master_id").isNotNull()).drop(
        "master_id"
    )


def select_masters_with_priorities(
    records: DataFrame, priorities: Mapping[str, int]
) -> DataFrame:
    """Select master records using custom source priorities and add a ``differs_from_default`` flag."""
    record = struct(*SUBSCRIBER_ATTRIBUTES, "source_system_name", "uniqueid")
    masters = records.groupBy(PHONE).agg(
        min_by(record, survivorship_key(source_priority(priorities))).alias("other"),
        min_by(record, survivorship_key()).alias("usual"),
    )
    return masters.selectExpr(
        PHONE, "other.*", "other != usual AS differs_from_default"
    )


def rank_by_survivorship(records: DataFrame) -> DataFrame:
    """Rank records within each phone, with their master and the rule that ranked each duplicate below it."""
    master_cols = {
        "master_source": col("source_system_name"),
        "master_uniqueid": col("uniqueid"),
        "master_key": col("key"),
    }
    keyed = records.select(
        "source_system_name", "uniqueid", PHONE, survivorship_key().alias("key")
    )
    return rank_in_groups(keyed, [PHONE], ["key"], from_first=master_cols).selectExpr(
        "source_system_name",
        "uniqueid",
        PHONE,
        "position AS survivor_rank",
        "group_size",
        "master_source",
        "master_uniqueid",
        """CASE WHEN key.priority != master_key.priority THEN 'priority'
                WHEN key.recency != master_key.recency THEN 'recency'
                WHEN position > 1 THEN 'arrival' END AS lost_on""",
    )


def build_golden_records(records: DataFrame) -> DataFrame:
    """Build golden records by filling each missing master attribute from the top-ranked duplicate that has it.

    Records without a phone number are excluded because they belong to unrelated people.
    """
    missing_flags = struct(
        *[(~is_present(name)).alias(name) for name in SUBSCRIBER_ATTRIBUTES]
    )
    keyed = records.filter(col(PHONE) != "").withColumn("key", survivorship_key())
    golden_records = keyed.groupBy(PHONE).agg(
        *[
            min_by(name, when(is_present(name), col("key"))).alias(name)
            for name in SUBSCRIBER_ATTRIBUTES
        ],
        min_by("source_system_name", "key").alias("source_system_name"),
        min_by(missing_flags, "key").alias("master_lacks"),
    )
    filled_count_expr = " + ".join(
        f"int(master_lacks.{name} AND {name} IS NOT NULL)"
        for name in SUBSCRIBER_ATTRIBUTES
    )
    return golden_records.withColumn("filled_fields", expr(filled_count_expr)).drop(
        "master_lacks"
    )
