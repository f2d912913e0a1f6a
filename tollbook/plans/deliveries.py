"""Incremental weekly refresh for a history too large to rebuild. Each delivery's records are read only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tollbook.campaign.report import export_report, build_ordered_report
from tollbook.plans.history import RULES_SCHEMA, rules_to_columns, rules_from_row
from tollbook.plans.incremental import FACT_BY_WEEK, MergedDimension, WeeklyFact
from tollbook.plans.refresh import DeliveryFolders, load_delivery
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.sources.batches import BatchTable
from tollbook.sources.warehouse import Warehouse
from tollbook.subscribers.cleaning import clean_records

_LOG_ENTRY_SCHEMA = f"is_complete BOOLEAN, {RULES_SCHEMA}"
# Record IDs restart at 1 in each delivery, so they are offset by this much per delivery to preserve arrival order.
_IDS_PER_DELIVERY = 10**13


class IncrementalRefresh:
    """Maintains dimension and fact tables equivalent to a full refresh over all deliveries so far.

    When a subscriber record arrives after its usage, the subscriber's earlier weeks are backfilled.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES):
        self._warehouse = warehouse
        self._rules = rules
        self._dimension = MergedDimension(warehouse)
        self._log = BatchTable(warehouse, "delivery_log", _LOG_ENTRY_SCHEMA)

    def take_in(
        self, delivery_no: int, records: DataFrame, usage: DataFrame, lookup: DataFrame
    ) -> None:
        """Merge one delivery's cleaned subscriber records and raw usage.

        Deliveries are numbered from 0. Rerun the latest delivery to correct it or to recover from a failure.
        """
        self._require_turn(delivery_no)
        self._write_log(delivery_no, is_complete=False)
        self._dimension.merge(records, delivery_no)
        changed_phones = (
            self._dimension.phones_written_by(delivery_no) if delivery_no else None
        )
        fact = WeeklyFact(self._warehouse, self._dimension.read(), lookup, self._rules)
        fact.merge(usage, delivery_no, changed_phones)
        self._write_log(delivery_no, is_complete=True)

    def take_in_files(self, delivery_no: int, folders: DeliveryFolders) -> None:
        """Ingest a delivery of delimited files via :meth:`take_in`. Its rejected rows overwrite the quarantine."""
        self._require_turn(delivery_no)
        staged, usage, lookup = load_delivery(self._warehouse, folders)
        renumbered = staged.withColumn(
            "uniqueid", col("uniqueid") + delivery_no * _IDS_PER_DELIVERY
        )
        self.take_in(
            delivery_no,
            clean_records(renumbered, self._rules.priorities),
            usage,
            lookup,
        )

    def publish_report(
        self, export_folder: str, upper_case_headers: bool = False
    ) -> DataFrame:
        """Return the weekly report over all deliveries so far, exporting it unless it is empty."""
        report = build_ordered_report(
            self._warehouse.read(FACT_BY_WEEK), self._dimension.read()
        )
        export_report(report, export_folder, upper_case_headers)
        return report

    def _require_turn(self, delivery_no: int) -> None:
        """Raise if the delivery is out of sequence, or if the previous one is incomplete or used different rules."""
        if delivery_no < max(self._log.next_batch_id() - 1, 0):
            raise ValueError(
                f"Delivery {delivery_no} is out of turn: only the latest can be run again"
            )
        if delivery_no == 0:
            return
        previous_entry = (
            self._log.read_batches(delivery_no - 1).filter("is_complete").first()
        )
        if previous_entry is None:
            raise ValueError(
                f"Delivery {delivery_no} is out of turn: the one before it is not complete"
            )
        if rules_from_row(previous_entry) != self._rules:
            raise ValueError(
                "Earlier deliveries were merged under other rules; start a new warehouse for these"
            )

    def _write_log(self, delivery_no: int, is_complete: bool) -> None:
        entry = {"is_complete": lit(is_complete), **rules_to_columns(self._rules)}
        self._log.write(
            self._warehouse.spark.range(1, numPartitions=1).withColumns(entry),
            delivery_no,
        )
