"""Load source files as string fields, quarantining rejected files and lines."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tollbook.operators.columns import union_by_name
from tollbook.operators.ranking import number_rows
from tollbook.schemas import DIMENSION, SUBSCRIBER_FIELDS, Table
from tollbook.session import run_concurrently
from tollbook.sources.delimited import SUBSCRIBER_FILE_SPEC, Delivery, FileSpec
from tollbook.sources.suppression import drop_erased_rows
from tollbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TABLE_PREFIX = "file_staging_"
_STAGED_LINE_SCHEMA = "uniqueid BIGINT, file_name STRING, line_no BIGINT, " + ", ".join(
    f"{column} STRING" for column in SUBSCRIBER_FIELDS
)


class UnusableDeliveryError(ValueError):
    """Raised when loading the delivered files would leave a populated warehouse without subscribers."""


def file_staging(source: str) -> Table:
    """Return the staging table definition for a source system's files."""
    return Table(f"{_TABLE_PREFIX}{source.lower()}", _STAGED_LINE_SCHEMA)


def list_file_staging_tables(warehouse: Warehouse) -> list[Table]:
    """List the staging tables of all source systems that have ever delivered files to the warehouse."""
    return [
        Table(name, _STAGED_LINE_SCHEMA)
        for name in sorted(warehouse.folder_names())
        if name.startswith(_TABLE_PREFIX)
    ]


def load_files(warehouse: Warehouse, input_dir: str, spec: FileSpec) -> DataFrame:
    """Quarantine the rejected files and lines in ``input_dir`` and return the accepted rows."""
    delivery = Delivery.in_folder(warehouse.spark, input_dir, spec)
    delivery.quarantine(warehouse)
    return delivery.rows()


def stage_subscriber_files(
    warehouse: Warehouse, input_dir: str, spec: FileSpec = SUBSCRIBER_FILE_SPEC
) -> DataFrame:
    """Overwrite the raw staging table of each source system in ``spec`` and return the union of the staged rows.

    ``uniqueid`` numbers each source's rows from 1 by file name and line, and is the downstream tie-breaker. Files that
    match no source are quarantined. If no file matches a source, populated subscriber tables are left unchanged.
    """
    delivery = Delivery.in_folder(warehouse.spark, input_dir, spec)
    _validate_delivery(warehouse, delivery)
    return stage_delivery(warehouse, delivery)


def stage_delivery(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Stage an incremental delivery like :func:`stage_subscriber_files`, but allow every file to be rejected."""
    spark = warehouse.spark
    accepted_df = drop_erased_rows(warehouse, delivery.rows())
    numbered_df, _ = run_concurrently(
        spark,
        lambda: number_rows(
            accepted_df, ["source_system_name", "file_name", "line_no"], "row_no"
        ),
        lambda: delivery.quarantine(warehouse),
    )
    min_row_no_by_source = dict(
        numbered_df.groupBy("source_system_name").min("row_no").collect()
    )

    def stage_source(source: str) -> DataFrame:
        source_df = numbered_df.filter(col("source_system_name") == source)
        uniqueid = col("row_no") - min_row_no_by_source.get(source, 1) + 1
        warehouse.reload(
            file_staging(source), source_df.withColumn("uniqueid", uniqueid)
        )
        return warehouse.read(file_staging(source)).select(
            lit(source).alias("source_system_name"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark, *[partial(stage_source, source) for source in delivery.kind.prefixes]
        )
    )


def _validate_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    rejected = delivery.rejected_files().orderBy("file_name").first()
    if rejected is None:
        return
    log.warning(
        "Ignoring subscriber files such as %s (%s)", rejected.file_name, rejected.reason
    )
    tables = [DIMENSION, *map(file_staging, delivery.kind.prefixes)]
    if delivery.layouts.filter("accepted").isEmpty() and any(
        map(warehouse.has_rows, tables)
    ):
        delivery.quarantine(warehouse)
        raise UnusableDeliveryError(
            f"No subscriber file can be loaded; {rejected.file_name} has {rejected.reason}"
        )
