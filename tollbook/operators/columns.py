"""DataFrame column and schema helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, comparing names case-insensitively.

    Missing columns are filled with null, and extra columns are dropped.
    """
    existing_columns = {name.lower() for name in df.columns}
    columns = {
        name: col(name) if name.lower() in existing_columns else lit(None)
        for name in schema.names
    }
    return df.select(
        [columns[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def prevent_pushdown(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression in downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression. It can't push one
    below a generator, and exploding a single-element array leaves the rows unchanged.
    """
    return explode(array(expr))
