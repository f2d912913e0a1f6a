"""Constraint checks across the warehouse layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tollbook.operators.columns import union_by_name
from tollbook.operators.integrity import primary_key_violations, width_violations
from tollbook.plans.layers import Layers
from tollbook.schemas import (
    AUDIT,
    DIMENSION,
    FACT_REVENUE_DIGITS,
    PHONE,
    REVENUE,
    TYPE_ID,
    WEEK,
)
from tollbook.session import materialize
from tollbook.usage.cleaning import label_events
from tollbook.usage.qualification import (
    is_qualifying_week,
    meets_threshold,
    stored_revenue,
)
from tollbook.usage.totals import extra_label_flag


def find_key_violations(layers: Layers) -> DataFrame:
    """Find null and duplicate keys. The audit table is checked via the cleaned records, which map to it one-to-one."""
    return _union_with_labels(
        "table_name",
        {
            "usage_types": primary_key_violations(layers.lookup, TYPE_ID),
            "usage_records": primary_key_violations(layers.raw_usage, "record_id"),
            "subscriber_audit": primary_key_violations(layers.subscribers, PHONE),
            "subscriber_dimension": primary_key_violations(layers.dimension, PHONE),
        },
    )


def find_orphan_keys(layers: Layers) -> DataFrame:
    """Find phones missing from the dimension at each stage from event to fact, and type ids missing from the lookup."""
    dimension = layers.dimension
    threshold = layers.rules.threshold
    labelled_events = label_events(layers.events, layers.lookup, extra_label_flag())
    # All four checks share one scan of the events. A type missing from the lookup has no label, so its flag is null.
    unmatched_type_id = when(col("is_extra_label").isNull(), col(TYPE_ID)).alias(
        TYPE_ID
    )
    event_totals = materialize(
        labelled_events.groupBy(PHONE, WEEK, unmatched_type_id).agg(
            expr("count_if(is_extra_label IS NOT TRUE) AS events"),
            F.sum(REVENUE).alias("total_revenue"),
        )
    )
    weeks = (
        event_totals.dropna(subset=WEEK)
        .groupBy(PHONE, WEEK)
        .agg(F.sum("total_revenue").alias("total_revenue"))
    )
    references = _union_with_labels(
        "relation",
        {
            "usage_phone": event_totals.select(PHONE, "events"),
            "weekly_phone": weeks.filter(meets_threshold(threshold)).select(PHONE),
            "fact_phone": weeks.filter(is_qualifying_week(threshold))
            .join(dimension, PHONE)
            .select(PHONE),
        },
    )
    phones = references.groupBy("relation", PHONE).agg(
        expr("sum(coalesce(events, 1)) AS child_rows")
    )
    orphan_types = (
        event_totals.dropna(subset=TYPE_ID)
        .groupBy(TYPE_ID)
        .agg(F.sum("events").alias("child_rows"))
    )
    return union_by_name(
        [
            phones.join(dimension, PHONE, "left_anti").selectExpr(
                "relation", f"{PHONE} AS missing_key", "child_rows"
            ),
            orphan_types.selectExpr(
                "'usage_type' AS relation",
                f"string({TYPE_ID}) AS missing_key",
                "child_rows",
            ),
        ]
    )


def find_oversized_values(layers: Layers) -> DataFrame:
    """Texts too long for the audit and dimension tables, and weekly totals too large for the fact."""
    overflows = layers.subscriber_weeks.filter(
        meets_threshold(layers.rules.threshold) & stored_revenue().isNull()
    )
    return _union_with_labels(
        "table_name",
        {
            AUDIT.name: width_violations(layers.audit, "unique_id", AUDIT.widths),
            DIMENSION.name: width_violations(layers.dimension, PHONE, DIMENSION.widths),
            "fact": overflows.selectExpr(
                f"concat({PHONE}, ':', string({WEEK})) AS row_key",
                "'total_revenue' AS column_name",
                "length(string(floor(round(total_revenue, 2)))) AS actual_size",
                f"{FACT_REVENUE_DIGITS} AS allowed_size",
            ),
        },
    )


def _union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
