"""Predefined warehouse jobs over the feeds in ``data_dir``. Each runs in a fresh warehouse.

The incremental jobs first load the data that arrived before ``CUTOVER`` and then ingest the rest.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tollbook.plans import (
    history,
    incremental,
    loads,
    merging,
    refresh,
    transfer,
    views,
)
from tollbook.plans.deliveries import IncrementalRefresh
from tollbook.plans.layers import Layers
from tollbook.quality.reconciliation import rows_per_subscriber
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import AUDIT, CORE_TABLES, DIMENSION, FACT, FACT_PHONE
from tollbook.session import materialize, create_output_folder, run_concurrently
from tollbook.sources.delimited import (
    LOOKUP_FILE_SPEC,
    SUBSCRIBER_FILE_SPEC,
    USAGE_FILE_SPEC,
)
from tollbook.sources.feeds import FeedReader
from tollbook.sources.lines import restore_files
from tollbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CUTOVER = date(2025, 1, 1)
DATABASE_URL_SETTING = "spark.tollbook.databaseUrl"


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six core tables, load staging, rerun table creation, and describe the resulting tables."""
    warehouse = Warehouse.fresh(spark)
    loads.create_tables(warehouse)
    loads.stage_feeds(warehouse, FeedReader(spark, data_dir).subscribers())
    loads.create_tables(warehouse)
    return warehouse.describe(CORE_TABLES)


def subscriber_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table: every cleaned record, with exactly one master flagged per phone."""
    return _store_audit(Warehouse.fresh(spark), FeedReader(spark, data_dir))


def subscriber_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from the stored audit table: one full master record per phone."""
    warehouse = Warehouse.fresh(spark)
    audit = _store_audit(warehouse, FeedReader(spark, data_dir))
    return loads.prepare_dimension(loads.select_flagged_masters(audit)).store(warehouse)


def qualifying_fact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the fact table of known subscribers' weekly totals at or above the revenue threshold."""
    layers = Layers(spark, data_dir, rules)
    return _store_fact(Warehouse.fresh(spark), layers, layers.dimension)


def weekly_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the star schema and export the sorted marketing report of qualifying subscribers."""
    warehouse = Warehouse.fresh(spark)
    layers = Layers(spark, data_dir, rules)
    masters = materialize(layers.dimension)
    run_concurrently(
        spark,
        lambda: loads.prepare_dimension(masters).store(warehouse),
        lambda: _store_fact(warehouse, layers, masters),
    )
    return refresh.publish_report(warehouse, create_output_folder(spark, "exports"))


def full_refresh(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild every layer in one run, from an archived delivery's files to the exported report."""
    feeds = FeedReader(spark, data_dir)
    archives = [
        feeds.read(spec.name)
        for spec in (SUBSCRIBER_FILE_SPEC, USAGE_FILE_SPEC, LOOKUP_FILE_SPEC)
    ]
    folders = refresh.DeliveryFolders(
        *run_concurrently(spark, *[partial(restore_files, a) for a in archives])
    )
    return refresh.refresh_from_files(
        Warehouse.fresh(spark), folders, create_output_folder(spark, "exports"), rules
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh failure between the dimension and fact loads, rerun it, and count rows per subscriber."""
    folder = create_output_folder(spark, "warehouse")
    layers = Layers(spark, data_dir)
    initial_records, _ = _split_at_cutover(layers.raw_subscribers, "delivery_date")
    initial_usage, _ = _split_at_cutover(layers.raw_usage, "received_at")
    refresh.refresh_tables(
        Warehouse(spark, folder), initial_records, initial_usage, layers.lookup
    )

    inputs = (layers.raw_subscribers, layers.raw_usage, layers.lookup)
    try:
        refresh.refresh_tables(
            Warehouse(spark, folder), *inputs, stop_before=lambda table: table == FACT
        )
    except refresh.RefreshStopped as exc:
        log.warning("%s; starting it again", exc)

    warehouse = Warehouse(spark, folder)
    refresh.refresh_tables(warehouse, *inputs)
    audit, dimension, fact = (
        warehouse.read(table) for table in (AUDIT, DIMENSION, FACT)
    )
    loads.validate_fact_foreign_key(fact, dimension)
    return rows_per_subscriber(audit, dimension, fact)


def gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the views, append new usage, and query the report view, which reflects the appended rows."""
    warehouse = Warehouse.fresh(spark)
    layers = Layers(spark, data_dir)
    initial_usage, new_usage = _split_at_cutover(layers.raw_usage, "received_at")
    run_concurrently(
        spark,
        lambda: warehouse.reload(AUDIT, layers.audit),
        lambda: warehouse.reload(history.USAGE_TYPES, layers.feeds.read("usage_types")),
        lambda: warehouse.reload(history.USAGE, initial_usage),
    )
    views.define_views(warehouse)
    warehouse.append(history.USAGE, new_usage)
    return spark.sql(f"SELECT * FROM {warehouse.sql_name(views.REPORT_VIEW)}")


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new subscriber deliveries to a stored table by column name, continuing its surrogate key sequence."""
    warehouse = Warehouse.fresh(spark)
    deliveries = _split_at_cutover(Layers(spark, data_dir).subscribers, "delivery_date")
    for load_no, records in enumerate(deliveries, start=1):
        incremental.append_delivery(warehouse, records, load_no)
    return warehouse.read(incremental.DELIVERED_RECORDS)


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new subscriber records into a stored dimension and report the merge action for each phone."""
    initial_records, new_records = _split_at_cutover(
        Layers(spark, data_dir).subscribers, "delivery_date"
    )
    dimension = incremental.MergedDimension(Warehouse.fresh(spark))
    dimension.merge(initial_records)
    before = dimension.read()
    dimension.merge(new_records)
    return incremental.diff_dimension(before, dimension.read())


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new usage into a stored fact table, restating past weeks affected by late-arriving events and refunds."""
    layers = Layers(spark, data_dir)
    initial_usage, new_usage = _split_at_cutover(layers.raw_usage, "received_at")
    fact = incremental.WeeklyFact(
        Warehouse.fresh(spark), materialize(layers.dimension), layers.lookup
    )
    fact.merge(initial_usage, increment_id=0)
    before = materialize(fact.read())
    fact.merge(new_usage, increment_id=1)
    return incremental.diff_fact(before, fact.read())


def fact_decimal_comma_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill revenue from decimal-comma amounts and report which subscriber weeks gain or lose qualification."""
    layers = Layers(spark, data_dir)
    fact = incremental.WeeklyFact(
        Warehouse.fresh(spark), materialize(layers.dimension), layers.lookup
    )
    fact.merge(layers.raw_usage, increment_id=0)
    before = materialize(fact.read())
    fact.recover_decimal_commas(layers.raw_usage)
    effect_by_action = {
        "insert": "gained",
        "delete": "lost",
        "update": "changed",
        "keep": "same",
    }
    return (
        incremental.diff_fact(before, fact.read())
        .replace(effect_by_action, subset=["merge_action"])
        .selectExpr(
            FACT_PHONE,
            "reporting_date",
            "old_revenue",
            "total_revenue",
            "merge_action AS effect",
        )
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly report one delivery at a time, matching earlier usage to late-arriving subscriber records."""
    layers = Layers(spark, data_dir)
    job = IncrementalRefresh(Warehouse.fresh(spark))
    record_batches = _split_at_cutover(layers.subscribers, "delivery_date")
    usage_batches = _split_at_cutover(layers.raw_usage, "received_at")
    for delivery_no, delivery in enumerate(
        zip(record_batches, usage_batches, strict=True)
    ):
        job.take_in(delivery_no, *delivery, layers.lookup)
    return job.publish_report(create_output_folder(spark, "exports"))


def merge_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next delivery's files into a refreshed warehouse and return a diff of the report view."""
    warehouse = Warehouse.fresh(spark)
    feeds = FeedReader(spark, data_dir)
    _, *folders = run_concurrently(
        spark,
        lambda: refresh.refresh_from_feeds(warehouse, feeds, keep_usage=True),
        *[
            partial(restore_files, feeds.read(spec.name))
            for spec in (SUBSCRIBER_FILE_SPEC, USAGE_FILE_SPEC)
        ],
    )
    report_view = warehouse.sql_name(views.REPORT_VIEW)
    before = materialize(spark.table(report_view))
    merging.merge_files(warehouse, *folders)
    refresh.publish_report(
        warehouse, create_output_folder(spark, "exports"), upper_case_headers=True
    )
    return merging.diff_reports(before, spark.table(report_view))


def warehouse_dump_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump a populated warehouse to CSV, restore it into an empty one, and return all restored rows."""
    source = Warehouse.fresh(spark)
    target = Warehouse.fresh(spark)
    dump_dir = create_output_folder(spark, "dumps")
    refresh.refresh_from_feeds(source, FeedReader(spark, data_dir))
    transfer.dump_warehouse(source, dump_dir)
    transfer.restore_warehouse(target, dump_dir)
    return transfer.union_core_tables(target)


def _store_audit(warehouse: Warehouse, feeds: FeedReader) -> DataFrame:
    return loads.prepare_audit(loads.stage_feeds(warehouse, feeds.subscribers())).store(
        warehouse
    )


def _store_fact(
    warehouse: Warehouse, layers: Layers, dimension: DataFrame
) -> DataFrame:
    return loads.prepare_fact(
        layers.raw_usage, layers.lookup, dimension, layers.rules
    ).store(warehouse)


def _split_at_cutover(df: DataFrame, arrival_col: str) -> tuple[DataFrame, DataFrame]:
    is_before_cutover = col(arrival_col) < lit(CUTOVER)
    return df.filter(is_before_cutover), df.filter(~is_before_cutover)
