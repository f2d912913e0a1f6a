"""Merge new delimited files into a warehouse whose last refresh retained its usage history.

A merge first stores the rows of the new files, and then applies them to the audit, dimension and fact tables. Both
steps are idempotent, so after a failure the next merge completes the pending work. Only the affected phones and
weeks are recomputed; all other rows are copied unchanged and keep their keys.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tollbook.operators.columns import union_by_name
from tollbook.operators.joins import join_lookup, join_broadcast_or_salted
from tollbook.operators.ranking import number_rows
from tollbook.plans import history, loads
from tollbook.plans.history import (
    MERGED_FILES,
    MERGED_RECORDS,
    MERGED_USAGE,
    USAGE_TOTALS,
    MergeState,
)
from tollbook.plans.incremental import FACT_MEASURES
from tollbook.schemas import AUDIT, DIMENSION, FACT, FACT_PHONE, PHONE, WEEK, Table
from tollbook.session import materialize, run_concurrently
from tollbook.sources.delimited import (
    SUBSCRIBER_FILE_SPEC,
    USAGE_FILE_SPEC,
    Delivery,
    FileSpec,
)
from tollbook.sources.staging import load_files, stage_delivery
from tollbook.sources.suppression import drop_erased_rows
from tollbook.sources.warehouse import Warehouse
from tollbook.subscribers.cleaning import clean_records, source_priority
from tollbook.subscribers.mastering import survivorship_key
from tollbook.usage.cleaning import clean_events, clean_types, label_events
from tollbook.usage.qualification import qualifying_weeks
from tollbook.usage.totals import weekly_totals

_FACT_KEY = [FACT_PHONE, "reporting_date"]


def merge_files(
    warehouse: Warehouse,
    subscriber_dir: str,
    usage_dir: str,
    subscriber_spec: FileSpec = SUBSCRIBER_FILE_SPEC,
    usage_spec: FileSpec = USAGE_FILE_SPEC,
) -> None:
    """Merge subscriber and usage files using the rules and lookup from the warehouse's last refresh.

    The resulting tables match a full rebuild from the old and new rows, except for surrogate keys, and agree with the
    views. Files already merged with the same name and rows are skipped. Rejected rows are quarantined.
    """
    state = MergeState.of(warehouse)
    if not state.is_applied:
        _apply_merge(warehouse, state)
    state = MergeState(state.merge_no + 1, False, state.rules)
    new_files = run_concurrently(
        warehouse.spark,
        lambda: _store_records(
            warehouse,
            Delivery.in_folder(warehouse.spark, subscriber_dir, subscriber_spec),
            state,
        ),
        lambda: _store_usage(
            warehouse, load_files(warehouse, usage_dir, usage_spec), state
        ),
    )
    if not union_by_name(new_files).isEmpty():
        warehouse.reload_partition(
            MERGED_FILES, union_by_name(new_files), state.merge_no
        )
        state.store(warehouse)
        _apply_merge(warehouse, state)


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` report with a ``report_change`` column: new, restated or same."""
    join_keys = ["reporting_date", PHONE]
    values = struct(*[name for name in after.columns if name not in join_keys])
    change_type = when(col("earlier").isNull(), "new").when(
        values.eqNullSafe(col("earlier")), "same"
    )
    joined = after.join(
        before.select(*join_keys, values.alias("earlier")), join_keys, "left"
    )
    return joined.select(
        *after.columns, change_type.otherwise("restated").alias("report_change")
    )


def _find_new_files(warehouse: Warehouse, df: DataFrame, merge_no: int) -> DataFrame:
    """Return the source files in ``df`` that no earlier merge ingested, each with a checksum of its numbered rows."""
    digest = bit_xor(xxhash64(*df.columns))
    files = df.groupBy("file_name").agg(
        count("*").alias("row_count"), digest.alias("digest")
    )
    merged_files = warehouse.read(MERGED_FILES).filter(col("merge_no") < merge_no)
    return materialize(files.join(merged_files, files.columns, "anti"))


def _store_records(
    warehouse: Warehouse, delivery: Delivery, state: MergeState
) -> DataFrame:
    staged, new_files = run_concurrently(
        warehouse.spark,
        lambda: stage_delivery(warehouse, delivery),
        lambda: _find_new_files(warehouse, delivery.rows(), state.merge_no),
    )
    records = clean_records(
        join_lookup(staged, new_files.select("file_name"), ["file_name"]),
        state.rules.priorities,
    )
    keyed_records = number_rows(
        records,
        ["source_system_name", "uniqueid"],
        "unique_id",
        _next_surrogate_key(warehouse, AUDIT),
    )
    warehouse.reload_partition(MERGED_RECORDS, keyed_records, state.merge_no)
    return new_files


def _store_usage(
    warehouse: Warehouse, usage: DataFrame, state: MergeState
) -> DataFrame:
    new_files = _find_new_files(warehouse, usage, state.merge_no)
    new_usage = drop_erased_rows(
        warehouse, join_lookup(usage, new_files.select("file_name"), ["file_name"])
    )
    warehouse.reload_partition(MERGED_USAGE, new_usage, state.merge_no)
    events = clean_events(
        _read_merge_rows(warehouse, MERGED_USAGE, state), state.rules.decimal_comma
    )
    lookup = clean_types(warehouse.read(history.USAGE_TYPES))
    history.store_totals(
        warehouse, weekly_totals(label_events(events, lookup)), state.merge_no
    )
    return new_files


def _apply_merge(warehouse: Warehouse, state: MergeState) -> None:
    new_records = _read_merge_rows(warehouse, MERGED_RECORDS, state)
    # Each merge assigns contiguous surrogate keys, so the key range alone identifies its records.
    min_key, max_key = new_records.agg(F.min("unique_id"), F.max("unique_id")).first()
    is_new_record = col("unique_id").between(min_key, max_key)
    existing_records = warehouse.read(AUDIT).filter(
        ~coalesce(is_new_record, lit(False))
    )
    audit = materialize(_merge_into_audit(existing_records, new_records, state))
    new_masters = materialize(loads.select_flagged_masters(audit.filter(is_new_record)))
    dimension = materialize(
        union_by_name(
            [warehouse.read(DIMENSION).join(new_masters, PHONE, "anti"), new_masters]
        )
    )
    dimension_load, fact = run_concurrently(
        warehouse.spark,
        lambda: loads.prepare_dimension(dimension),
        lambda: materialize(_restate_fact(warehouse, dimension, new_masters, state)),
    )
    loads.validate_fact_foreign_key(fact, dimension_load.rows)
    run_concurrently(
        warehouse.spark,
        lambda: loads.build_audit_load(audit, state.rules).store(warehouse),
        lambda: dimension_load.store(warehouse),
        lambda: warehouse.reload(FACT, fact),
    )
    replace(state, is_applied=True).store(warehouse)


def _merge_into_audit(
    existing_records: DataFrame, new_records: DataFrame, state: MergeState
) -> DataFrame:
    """Union the existing audit rows with the new records and reselect the master for each affected phone."""
    records = union_by_name([existing_records, new_records])
    affected_phones = new_records.select(
        PHONE, lit(True).alias("is_contested")
    ).distinct()
    flagged = join_broadcast_or_salted(
        records, affected_phones, [PHONE], ["unique_id"], "left"
    )
    candidates = flagged.filter("is_contested").withColumn("uniqueid", col("unique_id"))
    master_id = min_by(
        "unique_id", survivorship_key(source_priority(state.rules.priorities))
    )
    masters = (
        candidates.groupBy(PHONE)
        .agg(master_id.alias("unique_id"))
        .select("unique_id", lit(True).alias("wins"))
    )
    is_master = expr("if(is_contested, wins IS TRUE, is_master_record)")
    return (
        flagged.join(masters, "unique_id", "left")
        .withColumn("is_master_record", is_master)
        .select(AUDIT.columns)
    )


def _restate_fact(
    warehouse: Warehouse,
    dimension: DataFrame,
    new_masters: DataFrame,
    state: MergeState,
) -> DataFrame:
    """Return the fact table, recomputed for phone-week pairs with new events and for phones with a new master."""
    totals = warehouse.read(USAGE_TOTALS).filter(col("merge_no") <= state.merge_no)
    stored_fact = warehouse.read(FACT)
    # New masters get a null week in the union, which acts as a wildcard for all weeks of that phone.
    changes = union_by_name(
        [_read_merge_rows(warehouse, USAGE_TOTALS, state), new_masters]
    )
    affected_keys = changes.selectExpr(
        f"{PHONE} AS touched_phone", f"{WEEK} AS touched_week"
    )
    is_affected = expr(
        f"{PHONE} = touched_phone AND (touched_week IS NULL OR {WEEK} = touched_week)"
    )
    sum_exprs = [F.sum(name).alias(name) for name in FACT_MEASURES]
    new_totals = materialize(
        totals.join(affected_keys, is_affected, "semi")
        .groupBy(PHONE, WEEK)
        .agg(*sum_exprs)
    )
    stale_keys = new_totals.select(PHONE, WEEK).toDF(*_FACT_KEY)
    old_ids = stored_fact.join(stale_keys, _FACT_KEY, "semi").select(
        "fact_id", *_FACT_KEY
    )
    restated = materialize(
        qualifying_weeks(new_totals, dimension, state.rules.threshold).join(
            old_ids, _FACT_KEY, "left"
        )
    )
    rows_without_id = restated.filter("fact_id IS NULL").drop("fact_id")
    inserts = number_rows(
        rows_without_id, _FACT_KEY, "fact_id", _next_surrogate_key(warehouse, FACT)
    )
    return union_by_name(
        [
            stored_fact.join(stale_keys, _FACT_KEY, "anti"),
            restated.filter("fact_id IS NOT NULL"),
            inserts,
        ]
    )


def _read_merge_rows(
    warehouse: Warehouse, table: Table, state: MergeState
) -> DataFrame:
    return (
        warehouse.read(table).filter(col("merge_no") == state.merge_no).drop("merge_no")
    )


def _next_surrogate_key(warehouse: Warehouse, table: Table) -> int:
    return (warehouse.read(table).agg(F.max(table.columns[0])).first()[0] or 0) + 1
