"""Aggregation levels for summaries by week, by region, by both and overall."""

from pyspark.sql import Column
from pyspark.sql.functions import grouping_id, lit

# Indexed by grouping_id() over a cube of week and region.
_AGGREGATION_LEVELS = ["week_region", "week", "region", "total"]


def summary_level() -> Column:
    """Return the level name in ``cube(week, region).agg(...)``, which distinguishes a null region from a subtotal."""
    return lit(_AGGREGATION_LEVELS)[grouping_id().cast("int")].alias("summary_level")
