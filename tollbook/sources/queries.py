"""Predefined queries over source file deliveries archived as line tables in ``data_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators.columns import union_by_name
from tollbook.session import run_concurrently
from tollbook.sources import delimited
from tollbook.sources.delimited import (
    LOOKUP_FILE_SPEC,
    SUBSCRIBER_FILE_SPEC,
    USAGE_FILE_SPEC,
    Delivery,
    FileSpec,
)
from tollbook.sources.feeds import FeedReader
from tollbook.sources.lines import restore_files, with_archived_line_numbers
from tollbook.sources.staging import load_files, stage_subscriber_files
from tollbook.sources.warehouse import Warehouse


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each source file's header to sanitized column names and flag name collisions."""
    feeds = FeedReader(spark, data_dir)
    file_specs = (SUBSCRIBER_FILE_SPEC, USAGE_FILE_SPEC)
    return union_by_name(
        delimited.header_columns(feeds.read(spec.name), spec) for spec in file_specs
    )


def usage_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage file's delimiter, required column positions, and whether it can be loaded."""
    layouts = delimited.infer_file_layouts(
        FeedReader(spark, data_dir).read(USAGE_FILE_SPEC.name), USAGE_FILE_SPEC
    )
    return layouts.withColumnsRenamed(
        {
            "msisdn_at": "phone_column",
            "usage_event_type_id_at": "type_column",
            "usage_event_revenue_at": "revenue_column",
            "usage_event_date_time_at": "time_column",
        }
    )


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their rejection reason so that none are silently dropped."""
    feeds = FeedReader(spark, data_dir)
    warehouse = Warehouse.fresh(spark)

    def quarantine(spec: FileSpec) -> None:
        Delivery.of_lines(feeds.read(spec.name), spec).quarantine(warehouse)

    run_concurrently(
        spark,
        *[
            partial(quarantine, spec)
            for spec in (SUBSCRIBER_FILE_SPEC, USAGE_FILE_SPEC, LOOKUP_FILE_SPEC)
        ]
    )
    return warehouse.read(delimited.QUARANTINED_LINES)


def stage_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source system's subscriber files into its own staging table, keeping the fields as strings."""
    archive_df = FeedReader(spark, data_dir).read(SUBSCRIBER_FILE_SPEC.name)
    staged_df = stage_subscriber_files(
        Warehouse.fresh(spark), restore_files(archive_df)
    )
    return with_archived_line_numbers(staged_df, archive_df)


def read_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read usage files with mixed delimiters, headers and column orders into one DataFrame of string fields."""
    return _load_restored_files(spark, data_dir, USAGE_FILE_SPEC)


def read_lookup_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the two-column usage type lookup file, naming its columns by position."""
    return delimited.cast_lookup(
        _load_restored_files(spark, data_dir, LOOKUP_FILE_SPEC)
    )


def _load_restored_files(
    spark: SparkSession, data_dir: str, spec: FileSpec
) -> DataFrame:
    archive_df = FeedReader(spark, data_dir).read(spec.name)
    loaded_df = load_files(Warehouse.fresh(spark), restore_files(archive_df), spec)
    return with_archived_line_numbers(loaded_df, archive_df)
