"""Parse delivered files whose delimiter, header and column order vary from file to file.

Each file's header becomes one row of a layout table. Joining the layouts back to the lines lets a single
scan parse any number of files. Every data line is either skipped, accepted or rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    size,
    when,
)

from tollbook.functions.fields import (
    detect_delimiter,
    sanitize_column_name_sql,
    split_fields,
    unquote,
    unquote_sql,
)
from tollbook.functions.numbers import parse_whole_number
from tollbook.operators.columns import prevent_pushdown, union_by_name
from tollbook.operators.joins import join_lookup
from tollbook.rules import DEFAULT_FILE_PREFIXES
from tollbook.schemas import PHONE, TYPE_ID, USAGE_FIELDS, Table
from tollbook.session import materialize, run_concurrently
from tollbook.sources.lines import (
    describe_blocks,
    list_hidden_files,
    join_blocks,
    scan_text,
)
from tollbook.sources.suppression import drop_erased_lines
from tollbook.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class FileSpec:
    """Parsing and validation rules for one type of delivered file.

    ``columns`` maps each target column to a regex. Columns are resolved in order, each to the leftmost
    unassigned field whose sanitized header name matches. With ``all_required``, a file missing a column is
    rejected along with all its lines; otherwise the column is null. If ``column_count`` is set, a file whose
    header has a different number of fields is also rejected.

    ``prefixes`` maps each source system to its file name prefix. Files are assigned by longest prefix match on the base
    name, falling back to the path within the delivery. If prefixes are given, a file that matches none is rejected.
    ``own_columns`` holds per-system patterns that replace the default ones.
    """

    name: str
    columns: Mapping[str, str]
    delimiters: tuple[str, ...] = (";",)
    all_required: bool = False
    column_count: int | None = None
    prefixes: Mapping[str, str] = field(default_factory=dict)
    own_columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


# Header aliases that the source systems use for each subscriber column.
SUBSCRIBER_HEADERS = {
    PHONE: ("Cell_Number", "Cell", "CellNo"),
    "first_name": ("First_Name", "Name", "FirstName"),
    "last_name": ("Last_Name", "Surname", "LastName"),
    "date_of_birth": ("Birthday", "Date"),
    "sim_activation_date": ("SIM_Activation_Date", "Activate", "SIMDate"),
    "region": ("Location", "City", "Area"),
}

# Values that represent a missing usage type label in the lookup file.
NULL_LABELS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def header_patterns(headers: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Build a regex for each column that exactly matches any of its sanitized header aliases."""
    return {column: f"^({'|'.join(aliases)})$" for column, aliases in headers.items()}


def subscriber_file_spec(
    prefixes: Mapping[str, str] = DEFAULT_FILE_PREFIXES,
    headers: Mapping[str, Sequence[str]] = SUBSCRIBER_HEADERS,
    delimiters: tuple[str, ...] = (";",),
) -> FileSpec:
    """Build a subscriber file spec from source system prefixes and each column's sanitized header aliases."""
    return FileSpec(
        "subscriber_lines", header_patterns(headers), delimiters, prefixes=prefixes
    )


SUBSCRIBER_FILE_SPEC = subscriber_file_spec()
USAGE_FILE_SPEC = FileSpec(
    "usage_lines",
    {column: f"(?iu){column}" for column in USAGE_FIELDS},
    (";", ","),
    all_required=True,
)
LOOKUP_FILE_SPEC = FileSpec(
    "lookup_lines", {TYPE_ID: ".*", "usage_type": ".*"}, column_count=2
)

REJECTED_LINE_SCHEMA = (
    "file_name STRING, line_no BIGINT, line_text STRING, reason STRING"
)
REJECTED_FILE_SCHEMA = "file_name STRING, column_count INT, missing_keyword STRING, data_lines BIGINT, reason STRING"
QUARANTINED_LINES = Table(
    "quarantined_lines", f"table_name STRING, {REJECTED_LINE_SCHEMA}", ("table_name",)
)
QUARANTINED_FILES = Table(
    "quarantined_files", f"table_name STRING, {REJECTED_FILE_SCHEMA}", ("table_name",)
)


def _get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first line and non-empty line count, using the column names of ``describe_blocks``."""
    file_stats = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        expr("count_if(line_text != '') AS filled_lines"),
    )
    first_lines = join_lookup(lines, materialize(file_stats), ["file_name", "line_no"])
    return first_lines.selectExpr(
        "file_name",
        "file_name AS base_name",
        "line_no AS header_line_no",
        "line_text AS first_line",
        "filled_lines",
    )


def _parse_headers(first_lines: DataFrame, spec: FileSpec) -> DataFrame:
    return (
        first_lines.withColumn(
            "data_lines", expr("filled_lines - if(first_line = '', 0, 1)")
        )
        .withColumn("header", regexp_replace("first_line", "^\N{BYTE ORDER MARK}", ""))
        .withColumn("delimiter", detect_delimiter("header", spec.delimiters))
        .withColumn("fields", split_fields("header", "delimiter"))
        .withColumn(
            "raw_names", expr(f"transform(fields, field -> {unquote_sql('field')})")
        )
        .withColumn(
            "clean_names",
            expr(f"transform(raw_names, name -> {sanitize_column_name_sql('name')})"),
        )
    )


def header_columns(lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Return each header field with its sanitized name and a flag for case-insensitive name collisions."""
    fields = _parse_headers(_get_first_lines(lines), spec).selectExpr(
        "file_name", "posexplode(arrays_zip(raw_names, clean_names)) AS (offset, field)"
    )
    return fields.selectExpr(
        f"'{spec.name}' AS table_name",
        "file_name",
        "offset + 1 AS column_no",
        "field.raw_names AS raw_name",
        "field.clean_names AS clean_name",
        "count(*) OVER (PARTITION BY file_name, lower(field.clean_names)) > 1 AS collides",
    )


def infer_file_layouts(lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Return one row per file with its delimiter, target column positions (``<column>_at``) and validation result."""
    positions = [f"{column}_at" for column in spec.columns]
    return _with_layout(_get_first_lines(lines), spec).select(
        "file_name",
        "delimiter",
        "column_count",
        *positions,
        "missing_keyword",
        "accepted",
        "data_lines",
    )


def _with_layout(first_lines: DataFrame, spec: FileSpec) -> DataFrame:
    source_matches = [
        when(col(name).startswith(spec.prefixes[source]), source)
        for name in ("base_name", "file_name")
        for source in sorted(
            spec.prefixes, key=lambda source: -len(spec.prefixes[source])
        )
    ]
    system = coalesce(*source_matches, lit(None).cast("string"))
    layouts = _parse_headers(first_lines, spec).withColumns(
        {"column_count": size("clean_names"), "owner": system}
    )
    positions: list[str] = []
    for column in spec.columns:
        layouts = layouts.withColumn(
            f"{column}_at",
            _leftmost_free_match(_pattern_sql(spec, column), taken=positions),
        )
        positions.append(f"{column}_at")

    required_columns = spec.columns if spec.all_required else ()
    missing_columns = [
        when(col(f"{column}_at").isNull(), column.upper())
        for column in required_columns
    ]
    missing_keyword = coalesce(*missing_columns, lit(None).cast("string"))
    reject_reason = (
        when(missing_keyword.isNotNull(), "missing_column")
        .when(col("column_count") != lit(spec.column_count), "wrong_column_count")
        .when(col("owner").isNull() & lit(bool(source_matches)), "no_source_system")
    )
    validation_cols = {
        "missing_keyword": missing_keyword,
        "fault": reject_reason,
        "accepted": reject_reason.isNull(),
    }
    return layouts.withColumns(validation_cols).drop(
        "first_line", "header", "fields", "raw_names", "clean_names"
    )


def _project_layouts(layouts: DataFrame, spec: FileSpec, *keys: str) -> DataFrame:
    """Select only the columns needed for parsing, so layouts can be broadcast even with many files."""
    positions = array(*[f"{column}_at" for column in spec.columns]).alias("at")
    return layouts.select(
        *keys,
        "delimiter",
        "column_count",
        positions,
        "missing_keyword",
        "owner",
        "accepted",
    )


def _pattern_sql(spec: FileSpec, column: str) -> str:
    """Build SQL for a column's header pattern by source system (``owner``), or null if that system lacks the column."""
    default_pattern = f"r'{spec.columns[column]}'"
    cases = [
        f"WHEN '{source}' THEN "
        + (f"r'{patterns[column]}'" if column in patterns else "NULL")
        for source, patterns in spec.own_columns.items()
    ]
    return (
        f"CASE owner {' '.join(cases)} ELSE {default_pattern} END"
        if cases
        else default_pattern
    )


def _leftmost_free_match(pattern_sql: str, taken: list[str]) -> Column:
    conditions = [
        f"name RLIKE {pattern_sql}",
        *[f"offset + 1 IS DISTINCT FROM {position}" for position in taken],
    ]
    matches = f"transform(clean_names, (name, offset) -> if({' AND '.join(conditions)}, offset + 1, NULL))"
    return expr(f"array_min({matches})")


def _split_and_validate(data_lines: DataFrame) -> DataFrame:
    reject_reason = expr(
        "CASE WHEN missing_keyword IS NOT NULL THEN 'missing_column' "
        "WHEN size(fields) > column_count THEN 'extra_fields' END"
    )
    fields = prevent_pushdown(split_fields("line_text", "delimiter"))
    return data_lines.withColumn("fields", fields).withColumn("reason", reject_reason)


@dataclass(frozen=True)
class Delivery:
    """A set of files sharing one spec: their ``layouts``, ``data_lines`` and the names of skipped ``hidden`` files."""

    kind: FileSpec
    layouts: DataFrame
    data_lines: DataFrame
    hidden: Sequence[str] = ()

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, spec: FileSpec) -> Delivery:
        """Create a delivery from the files under a folder or matching a glob pattern."""
        return replace(
            cls.of_scan(scan_text(spark, folder), spec),
            hidden=list_hidden_files(spark, folder),
        )

    @classmethod
    def of_scan(cls, scan: DataFrame, spec: FileSpec) -> Delivery:
        """Create a delivery from a text scan or one micro-batch of a text stream."""
        blocks = materialize(_with_layout(describe_blocks(scan), spec))
        lines = join_blocks(
            scan, _project_layouts(blocks, spec, "block", "offset", "file_name")
        )
        return cls(
            spec,
            blocks.filter("opens_file"),
            lines.filter("line_no > 1 AND line_text != ''"),
        )

    @classmethod
    def of_lines(cls, lines: DataFrame, spec: FileSpec) -> Delivery:
        """Create a delivery from files archived as a table of numbered lines."""
        layouts = materialize(_with_layout(_get_first_lines(lines), spec))
        joined_df = join_lookup(
            lines,
            _project_layouts(layouts, spec, "file_name", "header_line_no"),
            ["file_name"],
        )
        return cls(
            spec,
            layouts,
            joined_df.filter("line_no > header_line_no AND line_text != ''"),
        )

    def rows(self) -> DataFrame:
        """Parse the accepted lines into untrimmed string columns. Missing trailing fields become ``''``."""
        field_exprs = [
            f"if(at[{index}] IS NULL, NULL, coalesce(get(fields, at[{index}] - 1), '')) AS {column}"
            for index, column in enumerate(self.kind.columns)
        ]
        source_exprs = ["owner AS source_system_name"] if self.kind.prefixes else []
        return (
            _split_and_validate(self.data_lines)
            .filter("accepted AND reason IS NULL")
            .selectExpr(*source_exprs, "file_name", "line_no", *field_exprs)
            .withColumns({column: unquote(column) for column in self.kind.columns})
        )

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines unchanged, with the reason ``missing_column`` or ``extra_fields``."""
        # Pre-filter by delimiter count, which is much cheaper than splitting and rules out nearly all lines.
        has_extra_delimiter = (
            "substring_index(line_text, delimiter, column_count) != line_text"
        )
        candidates_df = self.data_lines.filter(f"NOT accepted OR {has_extra_delimiter}")
        rejected_df = _split_and_validate(candidates_df).filter("reason IS NOT NULL")
        return rejected_df.select("file_name", "line_no", "line_text", "reason")

    def rejected_files(self) -> DataFrame:
        """Return rejected and hidden files with the ``reason``, header column count and first missing keyword."""
        columns = [
            "file_name",
            "column_count",
            "missing_keyword",
            "data_lines",
            "fault AS reason",
        ]
        rejected_df = self.layouts.filter("NOT accepted").selectExpr(*columns)
        if not self.hidden:
            return rejected_df
        hidden_rows = [(name, "hidden_name") for name in self.hidden]
        return union_by_name(
            [
                rejected_df,
                rejected_df.sparkSession.createDataFrame(
                    hidden_rows, "file_name STRING, reason STRING"
                ),
            ]
        )

    def quarantine(self, warehouse: Warehouse) -> None:
        """Write rejected files and lines to the quarantine tables, overwriting this spec's previous load."""
        lines = drop_erased_lines(warehouse, self.rejected_lines())
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.reload_partition(
                QUARANTINED_LINES, lines, self.kind.name
            ),
            lambda: warehouse.reload_partition(
                QUARANTINED_FILES, self.rejected_files(), self.kind.name
            ),
        )


def cast_lookup(df: DataFrame) -> DataFrame:
    """Cast the lookup file's type ID to INT and replace missing-label placeholders with null."""
    label = col("usage_type")
    return df.withColumns(
        {
            TYPE_ID: parse_whole_number(TYPE_ID),
            "usage_type": when(~label.isin(*NULL_LABELS), label),
        }
    )
