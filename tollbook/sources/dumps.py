r"""Lossless CSV serialization of typed tables.

Every file starts with a header row. Strings are always double-quoted, with embedded quotes doubled, so an unquoted
``NULL`` is null, ``"NULL"`` is a string and ``""`` is empty; Spark's CSV reader can't distinguish these. Line breaks
and backslashes are escaped as ``\n``, ``\r`` and ``\\``, so each row is one line and files are splittable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    expr,
    format_string,
    lit,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField

from tollbook.functions.fields import split_fields, unquote
from tollbook.operators.columns import conform_to_schema, prevent_pushdown
from tollbook.operators.ranking import row_index_in_partition
from tollbook.schemas import Table
from tollbook.session import materialize
from tollbook.sources.lines import describe_blocks, join_blocks, scan_text

_NULL_MARKER = "NULL"
_LINE_BREAK_ESCAPES = {"\n": r"\n", "\r": r"\r"}


class InvalidDumpError(ValueError):
    """Raised when a dump does not match the schema of the table being restored."""


def write_dump(rows: DataFrame, table: Table, folder: str) -> None:
    """Write ``rows`` to a new folder, one file per task, without a shuffle. Empty input writes only the header."""
    lines = conform_to_schema(rows, table.schema).select(
        concat_ws(",", *map(_serialize_column, table.schema))
    )
    placeholder_df = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS line"
    )
    header = when(row_index_in_partition() == 0, ",".join(table.columns))
    output_df = placeholder_df.union(lines).select(concat_ws("\n", header, "line"))
    output_df.write.option("maxRecordsPerFile", 0).text(folder)


def read_dump(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read a dump with the table's schema. Raise :class:`InvalidDumpError` on a header mismatch or malformed line."""
    header = ",".join(table.columns)
    scan = scan_text(spark, folder)
    blocks = materialize(describe_blocks(scan))
    if blocks.agg(every(col("first_line") == header)).first()[0] is not True:
        raise InvalidDumpError(
            f"Every file in {folder} must start with the header of {table.name}: {header}"
        )

    lines = join_blocks(scan, blocks.select("block", "offset", "file_name")).filter(
        "line_no > 1"
    )
    split_df = lines.withColumn(
        "fields", prevent_pushdown(split_fields("line_text", "','"))
    )
    values = [
        _parse_field(f"get(fields, {index})", column)
        for index, column in enumerate(table.schema)
    ]
    typed_df = split_df.select(
        "file_name", "line_no", "fields", prevent_pushdown(struct(*values)).alias("row")
    )
    null_value_count = sum(
        col("row")[name].isNull().cast("int") for name in table.columns
    )
    null_marker_count = size("fields") - size(array_remove("fields", _NULL_MARKER))
    is_malformed = (size("fields") != len(values)) | (
        null_value_count != null_marker_count
    )
    location = format_string("Line %d of %s", "line_no", "file_name")
    parsed_df = materialize(
        typed_df.select("row.*", when(is_malformed, location).alias("faulty_line"))
    )
    if (
        malformed_row := parsed_df.filter("faulty_line IS NOT NULL")
        .select("faulty_line")
        .first()
    ):
        raise InvalidDumpError(
            f"{malformed_row[0]} in {folder} is no row of {table.name}"
        )
    return parsed_df.select(table.columns)


def _serialize_column(column: StructField) -> Column:
    value = col(column.name)
    if column.dataType == StringType():
        for char, escaped in {"\\": "\\\\", '"': '""', **_LINE_BREAK_ESCAPES}.items():
            value = replace(value, lit(char), lit(escaped))
        value = concat(lit('"'), value, lit('"'))
    elif column.dataType == BooleanType():
        value = value.cast("int")
    return coalesce(value.cast("string"), lit(_NULL_MARKER))


def _parse_field(field_sql: str, column: StructField) -> Column:
    value = unquote(field_sql)
    if column.dataType == StringType():
        segments = transform(split(value, r"\\\\"), _unescape_line_breaks)
        value = when(
            expr(field_sql).contains("\\"), array_join(segments, "\\")
        ).otherwise(value)
    return when(expr(field_sql) != _NULL_MARKER, value.try_cast(column.dataType)).alias(
        column.name
    )


def _unescape_line_breaks(text: Column) -> Column:
    for char, escaped in _LINE_BREAK_ESCAPES.items():
        text = replace(text, lit(escaped), lit(char))
    return text
