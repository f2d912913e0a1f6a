"""A warehouse of typed Parquet tables under one directory, registered as a database in the Spark catalog."""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tollbook import filesystem
from tollbook.operators.columns import conform_to_schema, union_by_name
from tollbook.operators.joins import join_lookup
from tollbook.schemas import Table
from tollbook.session import create_output_folder

PartitionValue = str | int

_ALTERNATE_SUFFIX = ".alternate"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Warehouse:
    """Creates, reads and writes declared tables.

    Input columns are matched by name and cast to the table's schema. Tables are created on first use.
    Tables written by an earlier application are re-registered with their data, so the catalog does not
    need to be persistent. ``database`` defaults to a name derived from the root directory.

    Reloads alternate between the directories ``<name>`` and ``<name>.alternate``. New data is written to the
    inactive directory, which becomes active once the write completes and it has the higher ``_version_<n>`` marker.
    """

    def __init__(self, spark: SparkSession, root_dir: str, database: str | None = None):
        self.spark = spark
        self.folder = filesystem.qualified(spark, root_dir)
        self.database = (
            database
            or f"tollbook_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        self._catalog_lock = threading.Lock()
        self._created: set[Table] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_to_sql_literal(self.folder)}"
        )
        catalog_location = unquote(
            spark.catalog.getDatabase(f"`{self.database}`").locationUri
        )
        if filesystem.qualified(spark, catalog_location) != self.folder:
            raise ValueError(
                f"The database {self.database} belongs to another folder: {catalog_location}"
            )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a new output directory."""
        return cls(spark, create_output_folder(spark, "warehouse"))

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def create(self, table: Table) -> None:
        """Create the table if it does not exist. An existing table keeps its schema and rows."""
        name = self.sql_name(table.name)
        location = self._location(table)
        with self._catalog_lock:
            if not self.spark.catalog.tableExists(name):
                has_files = filesystem.exists(self.spark, location)
                filesystem.make_folder(self.spark, location)
                partition_clause = (
                    f"PARTITIONED BY ({', '.join(table.partition_by)})"
                    if table.partition_by
                    else ""
                )
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {partition_clause} "
                    f"LOCATION {_to_sql_literal(location)}"
                )
                if has_files and table.partition_by:
                    self.spark.catalog.recoverPartitions(name)
            else:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_to_sql_literal(location)}"
                )
            self._created.add(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its columns in declared order."""
        return self.spark.table(self._ready(table)).select(table.columns)

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, without creating it."""
        return filesystem.exists(self.spark, self._location(table))

    def has_rows(self, table: Table) -> bool:
        """Return whether the table exists and is non-empty, without creating it."""
        return self.exists(table) and not self.read(table).isEmpty()

    def folder_names(self) -> set[str]:
        """Return the names of the tables and any other entries in the warehouse directory."""
        paths = filesystem.glob_paths(self.spark, f"{_escape_glob(self.folder)}/*")
        return {
            path.rpartition("/")[2].removesuffix(_ALTERNATE_SUFFIX) for path in paths
        }

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view for ``query`` in the warehouse database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._insert(table, df, "INTO")

    def reload(self, table: Table, df: DataFrame) -> None:
        """Overwrite all rows, keeping the table definition. Existing data is preserved on failure."""
        self._swap(
            table, _rebalance_by_partition(table, df), redefine=bool(table.partition_by)
        )

    def retain(self, table: Table, df: DataFrame) -> None:
        """:meth:`reload` with a subset of the table's rows. They are already partitioned, so no shuffle is needed."""
        self._swap(
            table,
            conform_to_schema(df, table.schema),
            redefine=bool(table.partition_by),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace both the data and the table definition. The existing table is preserved on failure."""
        self._swap(table, _rebalance_by_partition(table, df), redefine=True)

    def empty_spare_copy(self, table: Table) -> None:
        """Truncate the inactive copy, which otherwise retains the previous data until the next reload."""
        inactive_dir = self._folder_of(table, self._version(table) + 1)
        if filesystem.exists(self.spark, inactive_dir):
            self.read(table).limit(0).write.parquet(inactive_dir, "overwrite")

    def reload_partition(
        self, table: Table, df: DataFrame, value: PartitionValue
    ) -> None:
        """Overwrite a single partition with ``df``, making the load idempotent.

        ``df`` may read from the table's other partitions, and those may be written concurrently.
        """
        name, (column,) = self._ready(table), table.partition_by
        writer = (
            conform_to_schema(df, table.schema).drop(column).write.mode("overwrite")
        )
        writer.option(_SUCCESS_MARKER_SETTING, True).parquet(
            self._partition_location(table, value)
        )
        self.spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column} = {_to_sql_literal(value)})"
        )
        self.spark.catalog.refreshTable(name)

    def is_complete(self, table: Table, value: PartitionValue) -> bool:
        """Return whether the last :meth:`reload_partition` of this partition completed successfully."""
        return filesystem.exists(
            self.spark, f"{self._partition_location(table, value)}/_SUCCESS"
        )

    def reload_dates(self, table: Table, df: DataFrame, dates: DataFrame) -> None:
        """Overwrite only the partitions listed in the single-column DataFrame ``dates``.

        Listed partitions with no new rows are truncated, which dynamic partition overwrite alone would not do.
        ``df`` and ``dates`` are evaluated more than once and must not read directly from the target table.
        """
        (column,) = table.partition_by
        dates = dates.toDF(column).distinct()
        self._insert(table, join_lookup(df, dates, [column]), "OVERWRITE")
        empty_dates = dates.subtract(df.select(column).distinct()).select(
            col(column).cast("string")
        )
        for (day,) in empty_dates.toLocalIterator():
            self.reload_partition(table, df.limit(0), day)

    def stream_into(self, table: Table, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream exactly once. Read its output with :meth:`read_streamed`."""
        writer = _rebalance_by_partition(table, stream).writeStream.format("parquet")
        return writer.partitionBy(*table.partition_by).option(
            "path", self._location(table)
        )

    def read_streamed(self, table: Table) -> DataFrame:
        """Read the rows committed by a streaming sink, excluding files from failed batches."""
        return self.spark.read.schema(table.schema).parquet(self._location(table))

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partition values as strings."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._ready(table)}"
        ).collect()
        return [row[0].partition("=")[2] for row in partition_rows]

    def forget_partitions(
        self, table: Table, values: Collection[PartitionValue]
    ) -> None:
        """Drop partitions from the catalog without deleting their files."""
        if values:
            specs = ", ".join(
                f"PARTITION ({table.partition_by[0]} = {_to_sql_literal(value)})"
                for value in values
            )
            self.spark.sql(f"ALTER TABLE {self._ready(table)} DROP IF EXISTS {specs}")

    def describe(self, tables: Iterable[Table]) -> DataFrame:
        """Return one row per catalog column with its table name, column name, data type and table row count."""
        return union_by_name(self._describe(table) for table in tables)

    def _describe(self, table: Table) -> DataFrame:
        table_df = self.spark.table(self.sql_name(table.name))
        columns = [
            struct(
                lit(name).alias("column_name"),
                lit(data_type.upper()).alias("data_type"),
            )
            for name, data_type in table_df.dtypes
        ]
        row_count_df = table_df.agg(count("*").alias("table_rows"))
        return row_count_df.select(
            lit(table.name).alias("table_name"), inline(array(*columns)), "table_rows"
        )

    def _version(self, table: Table) -> int:
        table_dirs = [
            _escape_glob(self._folder_of(table, version)) for version in (0, 1)
        ]
        markers = [
            marker
            for path in table_dirs
            for marker in filesystem.glob_paths(self.spark, f"{path}/_version_*")
        ]
        return max((int(marker.rpartition("_")[2]) for marker in markers), default=0)

    def _folder_of(self, table: Table, version: int) -> str:
        return f"{self.folder}/{table.name}{_ALTERNATE_SUFFIX if version % 2 else ''}"

    def _location(self, table: Table) -> str:
        return self._folder_of(table, self._version(table))

    def _partition_location(self, table: Table, value: PartitionValue) -> str:
        if not re.fullmatch(r"[\w+-]+", str(value)):
            raise ValueError(f"Not a plain partition value: {value!r}")
        return f"{self._location(table)}/{table.partition_by[0]}={value}"

    def _ready(self, table: Table) -> str:
        if table not in self._created:
            self.create(table)
        return self.sql_name(table.name)

    def _swap(self, table: Table, df: DataFrame, redefine: bool) -> None:
        version = (
            self._version(table) + 1
            if filesystem.exists(self.spark, self._folder_of(table, 0))
            else 0
        )
        location = self._folder_of(table, version)
        writer = df.write.partitionBy(*table.partition_by)
        writer.option("partitionOverwriteMode", "static").parquet(location, "overwrite")
        filesystem.make_folder(self.spark, f"{location}/_version_{version}")
        if redefine:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table.name)}")
        self.create(table)

    def _insert(self, table: Table, df: DataFrame, mode: str) -> None:
        name = self._ready(table)
        target = f"{name} WITH (partitionOverwriteMode = 'dynamic')"
        df.sparkSession.sql(
            f"INSERT {mode} {target} BY NAME SELECT * FROM {{rows}}",
            rows=_rebalance_by_partition(table, df),
        )
        self.spark.catalog.refreshTable(name)


def _rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    df = conform_to_schema(df, table.schema)
    # Rebalancing writes each small partition as a single file and splits large ones across tasks.
    return df.hint("rebalance", *table.partition_by) if table.partition_by else df


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _to_sql_literal(value: PartitionValue) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
