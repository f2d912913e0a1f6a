"""Idempotent incremental loads whose cost scales with the new data rather than the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tollbook import filesystem
from tollbook.functions.numbers import parse_comma_amount
from tollbook.operators.columns import union_by_name
from tollbook.operators.pruning import DateRanges
from tollbook.operators.ranking import number_rows
from tollbook.rules import DEFAULT_RULES, Rules
from tollbook.schemas import (
    DIMENSION,
    FACT_PHONE,
    PHONE,
    QUALIFYING_WEEK_SCHEMA,
    REVENUE,
    WEEK,
    Table,
)
from tollbook.session import materialize
from tollbook.sources.batches import BATCH_ID, BatchTable, UpsertTable
from tollbook.sources.warehouse import Warehouse
from tollbook.subscribers.mastering import select_masters, survivorship_key
from tollbook.usage.cleaning import clean_events, label_events, filter_dated_events
from tollbook.usage.qualification import qualifying_weeks
from tollbook.usage.totals import WEEKLY_TOTAL_SCHEMA, weekly_totals

DELIVERED_RECORDS = Table(
    "delivered_records",
    "record_key BIGINT, load_no INT, source_system_name STRING, uniqueid BIGINT, cell_phone_number STRING, "
    "first_name STRING, last_name STRING, date_of_birth DATE, sim_activation_date DATE, region STRING",
    partition_by=("load_no",),
)

FACT_BY_WEEK = Table(
    "fact_by_week", QUALIFYING_WEEK_SCHEMA, partition_by=("reporting_date",)
)
STALE_WEEKS = Table("stale_weeks", "increment_id BIGINT, week_end_date DATE")

FACT_MEASURES = ("total_revenue", "total_call_count", "total_sms_count")


def append_delivery(warehouse: Warehouse, records: DataFrame, load_no: int) -> None:
    """Append cleaned records as one load, continuing the surrogate key sequence of earlier loads."""
    previous_loads = warehouse.read(DELIVERED_RECORDS).filter(col("load_no") < load_no)
    max_key = previous_loads.agg(F.max("record_key")).first()[0] or 0
    keyed_records = number_rows(
        records, ["source_system_name", "uniqueid"], "record_key", first=max_key + 1
    )
    warehouse.reload_partition(DELIVERED_RECORDS, keyed_records, load_no)


class MergedDimension:
    """A stored dimension that upserts new records without reprocessing earlier ones."""

    def __init__(self, warehouse: Warehouse):
        ddl = f"{DIMENSION.ddl}, uniqueid BIGINT, source_priority INT"
        self._masters = UpsertTable(warehouse, "merged_dimension", ddl, key=[PHONE])

    def merge(self, records: DataFrame, merge_no: int | None = None) -> None:
        """Upsert each phone's top-ranked cleaned record if the phone is new or it outranks the stored master.

        Merges are numbered from 0. Passing the latest merge's number overwrites that merge.
        """
        next_batch_id = self._masters.next_batch_id()
        batch_id = next_batch_id if merge_no is None else merge_no
        if not max(next_batch_id - 1, 0) <= batch_id <= next_batch_id:
            raise ValueError(
                f"Number {batch_id} is out of turn: the next is {next_batch_id}"
            )
        stored_keys = self._masters.read(before=batch_id).select(
            PHONE, survivorship_key().alias("stored_key")
        )
        candidates = select_masters(records).join(stored_keys, PHONE, "left")
        should_upsert = col("stored_key").isNull() | (
            survivorship_key() < col("stored_key")
        )
        self._masters.apply(candidates.filter(should_upsert), batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the current master records, unaffected by the next merge."""
        return self._masters.read().drop("source_priority")

    def phones_written_by(self, merge_no: int) -> DataFrame:
        """Return the phones written by the latest merge, including all whose master record it changed."""
        return (
            self._masters.versions(before=merge_no + 1)
            .filter(col(BATCH_ID) == merge_no)
            .select(PHONE)
        )


def diff_dimension(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the master records after a merge, each with its ``merge_action``: insert, update or keep."""
    previous_masters = before.select(
        PHONE, struct("source_system_name", "uniqueid").alias("earlier")
    )
    action = expr(
        "CASE WHEN earlier IS NULL THEN 'insert' "
        "WHEN earlier = struct(source_system_name, uniqueid) THEN 'keep' ELSE 'update' END"
    )
    return (
        after.join(previous_masters, PHONE, "left")
        .withColumn("merge_action", action)
        .drop("earlier")
    )


class WeeklyFact:
    """A fact table partitioned by week, so that individual weeks can be restated.

    Each increment's totals are also stored for every phone and week, qualifying or not. A late-arriving event or a
    refund can therefore insert, update or delete a fact row without rereading earlier usage records.
    Only the phone-week pairs affected by an increment are aggregated and joined, and a partition is rewritten only
    if one of its affected pairs qualifies or previously qualified.
    """

    _COMMA_CORRECTION_ID = -1

    def __init__(
        self,
        warehouse: Warehouse,
        dimension: DataFrame,
        lookup: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        self._warehouse = warehouse
        self._dimension = dimension
        self._lookup = lookup
        self._rules = rules
        self._increments = BatchTable(
            warehouse, "usage_increments", WEEKLY_TOTAL_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the stored qualifying weeks."""
        return self._warehouse.read(FACT_BY_WEEK)

    def merge(
        self,
        usage: DataFrame,
        increment_id: int,
        changed_phones: DataFrame | None = None,
    ) -> None:
        """Merge new usage records, replacing any previously merged with the same ``increment_id``.

        ``changed_phones`` holds the phones inserted or updated in the dimension since the last merge. Their
        earlier weeks are restated too.
        """
        if increment_id < 0:
            raise ValueError(f"An increment's id can't be negative: {increment_id}")
        self._restate(
            self._totals(usage, self._rules.decimal_comma), increment_id, changed_phones
        )

    def recover_decimal_commas(self, merged_usage: DataFrame) -> None:
        """Backfill revenue that counted as 0 because of a decimal comma, given all usage merged so far.

        The recovered amounts form one correction increment, which a rerun overwrites. Their events have
        already been counted, and partitions with no recovered amounts are not rewritten.
        """
        if self._rules.decimal_comma:
            raise ValueError(
                "This fact already reads decimal commas, so there is nothing to recover"
            )
        decimal_comma_usage = merged_usage.filter(
            parse_comma_amount(REVENUE).isNotNull()
        )
        zero_counts = dict.fromkeys(
            ("event_count", "total_call_count", "total_sms_count"), lit(0)
        )
        recovered_totals = self._totals(
            decimal_comma_usage, decimal_comma=True
        ).withColumns(zero_counts)
        self._restate(recovered_totals, self._COMMA_CORRECTION_ID)

    def _totals(self, usage: DataFrame, decimal_comma: bool) -> DataFrame:
        return weekly_totals(
            label_events(
                filter_dated_events(clean_events(usage, decimal_comma)), self._lookup
            )
        )

    def _mark_stale(self, totals: DataFrame, increment_id: int) -> None:
        """Record the weeks that the increment must restate, so that a retry still covers them after a failure."""
        weeks = totals.select(WEEK).distinct()
        self._warehouse.append(
            STALE_WEEKS, weeks.withColumn("increment_id", lit(increment_id))
        )

    def _restate(
        self,
        increment: DataFrame,
        increment_id: int,
        changed_phones: DataFrame | None = None,
    ) -> None:
        is_retry = self._begin(increment_id)
        if is_retry:
            self._mark_stale(self._increments.read_batches(increment_id), increment_id)
        # Sort by week so that later merges can use Parquet statistics to skip unaffected weeks.
        self._increments.write(increment.sortWithinPartitions(WEEK), increment_id)
        affected = [self._increments.read_batches(increment_id)]
        if changed_phones is not None:
            affected.append(
                materialize(
                    self._increments.read()
                    .select(PHONE, WEEK)
                    .join(changed_phones, PHONE, "semi")
                )
            )
            self._mark_stale(affected[-1], increment_id)
        if is_retry:
            # The previous attempt may have left any row in its weeks changed or missing, so rebuild them in full.
            affected.append(
                self._warehouse.read(STALE_WEEKS).filter(
                    col("increment_id") == increment_id
                )
            )
        self._rewrite(
            union_by_name(affected)
            .select([WEEK] if is_retry else [PHONE, WEEK])
            .distinct()
        )

    def _begin(self, increment_id: int) -> bool:
        """Create the increment's start marker and return whether a previous attempt had already created it."""
        spark = self._warehouse.spark
        marker_path = f"{self._warehouse.folder}/begun_increments/{increment_id}"
        is_retry = filesystem.exists(spark, marker_path)
        filesystem.make_folder(spark, marker_path)
        return is_retry

    def _rewrite(self, keys: DataFrame) -> None:
        """Recompute the fact rows for the given phone-week pairs, or entire weeks, from the stored totals."""
        week_ranges = DateRanges.covering(keys, WEEK)
        partial_totals = (
            self._increments.read()
            .filter(week_ranges.contain(WEEK))
            .join(keys, keys.columns, "semi")
        )
        totals = partial_totals.groupBy(PHONE, WEEK).agg(
            *[F.sum(name).alias(name) for name in FACT_MEASURES]
        )
        restated = qualifying_weeks(
            totals, self._dimension, self._rules.threshold
        ).withColumn("state", lit("new"))
        stale_keys = keys.withColumnsRenamed(
            {PHONE: FACT_PHONE, WEEK: "reporting_date"}
        )
        stored_fact = self.read().filter(week_ranges.contain("reporting_date"))
        flagged = stored_fact.join(
            stale_keys.withColumn("state", lit("outdated")), stale_keys.columns, "left"
        )
        rows = materialize(
            union_by_name([restated, flagged.fillna({"state": "untouched"})])
        )
        changed_weeks = rows.filter("state != 'untouched'").select("reporting_date")
        self._warehouse.reload_dates(
            FACT_BY_WEEK, rows.filter("state != 'outdated'"), changed_weeks
        )


def diff_fact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each phone-week pair in either snapshot with its ``merge_action``, ``old_revenue`` and new measures."""
    join_keys = [FACT_PHONE, "reporting_date"]
    old = before.select(*join_keys, struct(*FACT_MEASURES).alias("old"))
    new = after.select(*join_keys, struct(*FACT_MEASURES).alias("new"))
    return old.join(new, join_keys, "full").selectExpr(
        *join_keys,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' "
        "WHEN old = new THEN 'keep' ELSE 'update' END AS merge_action",
        "old.total_revenue AS old_revenue",
        "new.*",
    )
