"""Helper for counting shuffles of text columns in a physical plan."""

from pyspark.sql import DataFrame


def count_string_shuffles(df: DataFrame) -> int:
    """Count the planned shuffles whose schema contains a string field, including nested fields."""

    def count_shuffles(node) -> int:
        is_string_shuffle = (
            node.nodeName() == "Exchange" and "string" in node.schema().catalogString()
        )
        return is_string_shuffle + sum(
            count_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_shuffles(df._jdf.queryExecution().executedPlan().initialPlan())
