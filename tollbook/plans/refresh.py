"""Weekly full refresh that rebuilds every layer from its inputs.

A refresh is idempotent: it reads no output from earlier refreshes and fully overwrites each table, so a failure at
any point can be recovered by rerunning it. Phone numbers erased from the warehouse remain excluded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame

from tollbook.campaign.report import export_report, build_ordered_report
from tollbook.plans import history, loads, views
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import AUDIT, DIMENSION, FACT, Table
from tollbook.session import materialize, run_concurrently
from tollbook.sources.delimited import (
    LOOKUP_FILE_SPEC,
    SUBSCRIBER_FILE_SPEC,
    USAGE_FILE_SPEC,
    FileSpec,
    cast_lookup,
)
from tollbook.sources.feeds import FeedReader
from tollbook.sources.registry import FileSource, build_file_kind
from tollbook.sources.staging import load_files, stage_subscriber_files
from tollbook.sources.suppression import drop_erased_rows
from tollbook.sources.warehouse import Warehouse
from tollbook.usage.cleaning import clean_types

log = logging.getLogger(__name__)

_TABLES = (AUDIT, DIMENSION, FACT)


class RefreshStopped(RuntimeError):
    """Raised when a refresh is stopped before all its tables are written."""


@dataclass(frozen=True)
class DeliveryFolders:
    """Paths to the subscriber, usage and lookup files. Each is a directory, a file or a glob like ``in/usage_*``.

    The file specs define how each input is read: delimiters, headers and, for subscribers, the source systems.
    """

    subscribers: str
    usage: str
    lookup: str
    subscriber_kind: FileSpec = SUBSCRIBER_FILE_SPEC
    usage_kind: FileSpec = USAGE_FILE_SPEC
    lookup_kind: FileSpec = LOOKUP_FILE_SPEC


def load_delivery(warehouse: Warehouse, folders: DeliveryFolders) -> list[DataFrame]:
    """Return a delivery's staged subscriber records, raw usage and typed lookup, quarantining all rejected input."""
    return run_concurrently(
        warehouse.spark,
        lambda: stage_subscriber_files(
            warehouse, folders.subscribers, folders.subscriber_kind
        ),
        lambda: load_files(warehouse, folders.usage, folders.usage_kind),
        lambda: materialize(
            cast_lookup(load_files(warehouse, folders.lookup, folders.lookup_kind))
        ),
    )


def refresh_tables(
    warehouse: Warehouse,
    staged: DataFrame,
    usage: DataFrame,
    lookup: DataFrame,
    rules: Rules = DEFAULT_RULES,
    stop_before: Callable[[Table], bool] | None = None,
    keep_usage: bool = False,
) -> None:
    """Rebuild the audit, dimension and fact tables, validating all output before overwriting any table.

    ``stop_before`` is called for each table in order, so a scheduler can stop a run without leaving a table
    partially written. It is evaluated before reading usage, to skip that read if the fact won't be written, and
    again before any write. A stopped run raises :class:`RefreshStopped`.

    With ``keep_usage``, the usage and lookup are also persisted and the SQL views are created over them, so more files
    can be merged incrementally. Later refreshes keep these tables and views up to date.
    """
    staged, usage = drop_erased_rows(warehouse, staged), drop_erased_rows(
        warehouse, usage
    )
    audit = loads.prepare_audit(staged, rules)
    master_records = loads.select_flagged_masters(audit.rows)
    if FACT in _tables_before_stop(stop_before):
        dimension, fact = run_concurrently(
            warehouse.spark,
            lambda: loads.prepare_dimension(master_records),
            lambda: loads.prepare_fact(usage, lookup, master_records, rules),
        )
        loads.validate_fact_foreign_key(fact.rows, dimension.rows)
        prepared_loads = [audit, dimension, fact]
    else:
        prepared_loads = [audit, loads.prepare_dimension(master_records)]
    loads_to_write = prepared_loads[: len(_tables_before_stop(stop_before))]
    run_concurrently(
        warehouse.spark, *[partial(load.store, warehouse) for load in loads_to_write]
    )
    log.info("Stored the tables %s", [load.table.name for load in loads_to_write])
    if len(loads_to_write) < len(_TABLES):
        raise RefreshStopped(
            f"The refresh stopped before it wrote the {_TABLES[len(loads_to_write)].name} table"
        )
    if keep_usage or warehouse.exists(history.USAGE):
        history.reset_history(warehouse, usage, lookup, fact.chosen_from, rules)
        views.define_views(warehouse, rules)


def refresh_from_feeds(
    warehouse: Warehouse,
    feeds: FeedReader,
    rules: Rules = DEFAULT_RULES,
    keep_usage: bool = False,
) -> None:
    """Stage the subscriber feeds, and rebuild the other tables from them and the usage feed."""
    staged = loads.stage_feeds(warehouse, feeds.subscribers())
    lookup = clean_types(feeds.read("usage_types"))
    refresh_tables(
        warehouse,
        staged,
        feeds.read("usage_records"),
        lookup,
        rules,
        keep_usage=keep_usage,
    )


def publish_report(
    warehouse: Warehouse, export_folder: str, upper_case_headers: bool = False
) -> DataFrame:
    """Build and return the weekly report from the fact and dimension tables, exporting it unless it is empty."""
    report = build_ordered_report(warehouse.read(FACT), warehouse.read(DIMENSION))
    export_report(report, export_folder, upper_case_headers)
    return report


def refresh_from_files(
    warehouse: Warehouse,
    folders: DeliveryFolders,
    export_folder: str,
    rules: Rules = DEFAULT_RULES,
    keep_usage: bool = False,
    upper_case_headers: bool = False,
) -> DataFrame:
    """Run the pipeline end to end, from input files to report export, and return the report.

    Rejected files and lines are quarantined without failing the run. Any stage failure aborts it.
    """
    staged, usage, lookup = load_delivery(warehouse, folders)
    refresh_tables(warehouse, staged, usage, lookup, rules, keep_usage=keep_usage)
    return publish_report(warehouse, export_folder, upper_case_headers)


def refresh_from_sources(
    warehouse: Warehouse,
    sources: Sequence[FileSource],
    folders: DeliveryFolders,
    export_folder: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run :func:`refresh_from_files` for a list of source systems, each with its own files, headers and priority.

    Subscriber and lookup files accept the same delimiters as usage files, detected from each file's header.
    """
    delimiters = folders.usage_kind.delimiters
    lookup_spec = replace(folders.lookup_kind, delimiters=delimiters)
    folders = replace(
        folders,
        subscriber_kind=build_file_kind(sources, delimiters),
        lookup_kind=lookup_spec,
    )
    priorities = {source.name: source.priority for source in sources}
    return refresh_from_files(
        warehouse, folders, export_folder, replace(rules, priorities=priorities)
    )


def _tables_before_stop(stop_before: Callable[[Table], bool] | None) -> list[Table]:
    return list(
        takewhile(lambda table: not (stop_before and stop_before(table)), _TABLES)
    )
