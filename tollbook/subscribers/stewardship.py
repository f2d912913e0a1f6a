"""Data stewardship reports: source overlap, attribute conflicts, and alternative spellings of town names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    sort_array,
    struct,
)

from tollbook.functions.numbers import safe_divide
from tollbook.functions.text import normalize_text
from tollbook.operators.components import connected_components
from tollbook.operators.joins import join_lookup, join_many_to_many, join_salted
from tollbook.rules import PLACEHOLDER_PHONES
from tollbook.schemas import AMOUNT_SUM_TYPE, PHONE, REVENUE, SUBSCRIBER_ATTRIBUTES
from tollbook.session import materialize
from tollbook.subscribers.mastering import survivorship_key


def compute_source_overlap(records: DataFrame) -> DataFrame:
    """Count phones and records, grouped by each phone's set of source systems and its master record's source."""
    per_source = records.groupBy(PHONE, "source_system_name").agg(
        count("*").alias("records"), F.min(survivorship_key()).alias("key")
    )
    per_phone = per_source.groupBy(PHONE).agg(
        array_join(sort_array(collect_set("source_system_name")), "").alias("sources"),
        min_by("source_system_name", "key").alias("master_source"),
        F.sum("records").alias("records"),
        (F.max("records") > 1).alias("is_repeated"),
    )
    return per_phone.groupBy("sources", "master_source").agg(
        count("*").alias("phone_count"),
        F.sum("records").alias("record_count"),
        count_if("is_repeated").alias("repeated_in_source"),
    )


def find_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Return each phone's conflicting attributes, with the master record's value and the most frequent value.

    Comparison ignores case, surrounding spaces and missing values. Frequency ties resolve to the lowest value.
    """
    attribute_values = (
        records.filter(col(PHONE) != "")
        .withColumn("key", survivorship_key())
        .withColumns(
            {name: normalize_text(f"string({name})") for name in SUBSCRIBER_ATTRIBUTES}
        )
        .unpivot([PHONE, "key"], list(SUBSCRIBER_ATTRIBUTES), "attribute_name", "value")
    )
    value_counts = attribute_values.groupBy(PHONE, "attribute_name", "value").agg(
        count("value").alias("votes"), F.min("key").alias("key")
    )
    attribute_stats = value_counts.groupBy(PHONE, "attribute_name").agg(
        count("value").alias("value_count"),
        F.sum("votes").alias("record_count"),
        min_by("value", "key").alias("master_value"),
        min_by("value", struct(-col("votes"), "value")).alias("majority_value"),
    )
    return attribute_stats.filter("value_count > 1")


def find_region_aliases(records: DataFrame) -> DataFrame:
    """Find candidate town aliases: pairs of region names that co-occur on two or more phones.

    The self-join uses each phone's distinct regions rather than its records, and only regions shared with
    another phone. The phone with the most regions is excluded from the join: any qualifying pair also occurs
    on a second phone, so the excluded phone only adds one to the counts of pairs already found.
    """
    valid_records = records.filter(~col(PHONE).isin(*PLACEHOLDER_PHONES))
    phone_regions = materialize(
        valid_records.select(PHONE, normalize_text("region").alias("region"))
        .dropna()
        .distinct()
    )
    hot_key = (
        phone_regions.groupBy(PHONE).count().agg(max_by(PHONE, "count")).first()[0]
    )
    is_hot_key = col(PHONE).eqNullSafe(hot_key)
    region_counts = phone_regions.groupBy("region").agg(
        count("*").alias("phones"), count_if(is_hot_key).alias("on_widest")
    )

    candidates = join_lookup(
        phone_regions.filter(~is_hot_key),
        region_counts.filter("phones > 1"),
        ["region"],
    )
    left, right = (
        candidates.withColumnsRenamed(
            {name: f"{name}_{side}" for name in region_counts.columns}
        )
        for side in "ab"
    )
    return (
        join_many_to_many(left, right, [PHONE], ["region_a"], ["region_b"])
        .filter("region_a < region_b")
        .groupBy("region_a", "region_b")
        .agg(
            expr("count(*) + max(on_widest_a * on_widest_b) AS shared_phones"),
            F.max("phones_a").alias("phones_a"),
            F.max("phones_b").alias("phones_b"),
        )
        .filter("shared_phones > 1")
        .withColumn(
            "overlap", safe_divide("shared_phones", "least(phones_a, phones_b)")
        )
    )


def resolve_canonical_towns(
    aliases: DataFrame, min_shared_phones: int = 3, min_overlap: float = 0.15
) -> DataFrame:
    """Map each ``folded_region`` with aliases to a ``town``, the most frequent name in its connected component.

    Subscribers who relocate create a few spurious pairs between any two towns. A pair from
    :func:`find_region_aliases` therefore becomes an edge only if it has enough shared phones, both as a count
    and as a fraction of the rarer name's phones.
    """
    has_min_support = (col("shared_phones") >= min_shared_phones) & (
        col("overlap") >= min_overlap
    )
    edges = materialize(aliases.filter(has_min_support))
    nodes = materialize(
        edges.selectExpr(
            "stack(2, region_a, phones_a, region_b, phones_b) AS (node, phones)"
        )
        .distinct()
        .join(
            connected_components(edges.select("region_a", "region_b")), "node", "left"
        )
        .withColumn("component", coalesce("component", "node"))
    )
    towns = nodes.groupBy("component").agg(
        expr("min_by(node, struct(-phones, node)) AS town")
    )
    return join_salted(nodes, towns, ["component"], spread_by=["node"]).selectExpr(
        "node AS folded_region", "town"
    )


def canonicalize_regions(df: DataFrame, towns: DataFrame) -> DataFrame:
    """Map ``region`` to its town from :func:`resolve_canonical_towns`, or normalize it if it has no alias."""
    joined = join_lookup(
        df.withColumn("folded_region", normalize_text("region")),
        materialize(towns),
        ["folded_region"],
        "left",
    )
    return joined.withColumn("region", coalesce("town", "folded_region")).select(
        df.columns
    )


def find_pre_activation_usage(
    dated_events: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Find subscribers charged before SIM activation, which indicates a recycled number or a wrong master record."""
    daily_usage = dated_events.groupBy(PHONE, "event_date").agg(
        count("*").alias("events"),
        F.sum(REVENUE).alias("revenue"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return (
        daily_usage.join(dimension, PHONE)
        .filter(f"{PHONE} != '' AND event_date < sim_activation_date")
        .groupBy(PHONE, "sim_activation_date", "source_system_name")
        .agg(
            F.sum("events").alias("early_events"),
            F.sum("revenue").cast(AMOUNT_SUM_TYPE).alias("early_revenue"),
            F.min("first_time").alias("first_early_time"),
            F.max("last_time").alias("last_early_time"),
        )
    )
