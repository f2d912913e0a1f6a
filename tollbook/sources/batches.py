"""Warehouse tables written incrementally by a stream or by repeated merges.

Tables are partitioned by batch ID. Retrying a failed batch overwrites only its own partition,
which makes writes idempotent and gives exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tollbook.operators.columns import union_by_name
from tollbook.schemas import Table
from tollbook.sources.warehouse import Warehouse

BATCH_ID = "batch_id"
IS_DELETED = "is_deleted"


class BatchTable:
    """A table to which each batch appends its rows as a separate partition."""

    def __init__(self, warehouse: Warehouse, name: str, ddl: str):
        self._warehouse = warehouse
        self._table = Table(name, f"{ddl}, {BATCH_ID} BIGINT", partition_by=(BATCH_ID,))
        self.columns = Table(name, ddl).columns

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting its partition if it exists."""
        self._warehouse.reload_partition(self._table, df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        df = self._warehouse.read(self._table)
        return (df if before is None else df.filter(col(BATCH_ID) < before)).drop(
            BATCH_ID
        )

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        return self._warehouse.read(self._table).filter(col(BATCH_ID).isin(*batch_ids))

    def batch_ids(self) -> set[int]:
        """Return the batch IDs registered in the catalog."""
        return set(map(int, self._warehouse.partitions(self._table)))

    def next_batch_id(self) -> int:
        """Return the highest completed batch ID plus one, or 0 if no batch has completed."""
        batch_ids = sorted(self.batch_ids(), reverse=True)
        return next(
            (
                batch_id + 1
                for batch_id in batch_ids
                if self._warehouse.is_complete(self._table, batch_id)
            ),
            0,
        )

    def keep_only(self, *batch_ids: int) -> None:
        """Drop all other batches from the catalog. Their files are left for warehouse cleanup."""
        self._warehouse.forget_partitions(
            self._table, self.batch_ids().difference(batch_ids)
        )


class UpsertTable:
    """A merge-on-read table in which each batch inserts, updates and deletes rows by key.

    Each batch writes only its changes, to ``<name>_changes``. Reads return the latest version of each key, except that
    ``summed`` columns are summed across all versions. The view ``<name>`` exposes the snapshot as of the last completed
    batch. Batch IDs are consecutive from 0, and only the latest batch may be replayed.

    With ``merge_every=16``, every 16th batch compacts the previous 15 into its own partition, every 256th
    compacts the previous 255, and so on. Reads therefore scan few partitions, and write amplification stays
    low even for long-running streams. Set ``sorted_by`` to sort files by a column that reads filter on.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        ddl: str,
        key: Sequence[str],
        summed: Collection[str] = (),
        merge_every: int = 16,
        sorted_by: str | None = None,
    ):
        if merge_every < 2:
            raise ValueError("A merge needs at least two batches")
        self._warehouse = warehouse
        self._name = name
        self._changes = BatchTable(
            warehouse, f"{name}_changes", f"{ddl}, {IS_DELETED} BOOLEAN"
        )
        self._key = list(key)
        self._summed = summed
        self._merge_every = merge_every
        self._sorted_by = sorted_by
        if not warehouse.spark.catalog.tableExists(warehouse.sql_name(name)):
            self._publish(before=self.next_batch_id())

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. A row with ``is_deleted`` true deletes its key."""
        if batch_id in self._changes.batch_ids():
            self._publish(before=batch_id)
        if (first_batch_id := self._first_covered(batch_id)) < batch_id:
            recent_versions = self.versions(before=batch_id).filter(
                col(BATCH_ID) >= first_batch_id
            )
            changes = self._merge(
                union_by_name(
                    [recent_versions, changes.withColumn(BATCH_ID, lit(batch_id))]
                )
            )
        self._changes.write(
            (
                changes.sortWithinPartitions(self._sorted_by)
                if self._sorted_by
                else changes
            ),
            batch_id,
        )
        self._publish(before=batch_id + 1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one before the latest batch. It stays valid until the batch after next."""
        return self.resolve(
            self.versions(self.next_batch_id() if before is None else before)
        )

    def versions(self, before: int) -> DataFrame:
        """Return the row versions underlying ``read(before)``, so they can be filtered before :meth:`resolve`."""
        if not self._changes.batch_ids().issuperset(self._covering(before)):
            raise ValueError(
                f"The rows of {self._name} before batch {before} are not kept"
            )
        return self._changes.read_batches(*self._covering(before))

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Merge versions into one row per key, dropping keys whose latest version is a tombstone."""
        active_df = self._merge(versions).filter(f"{IS_DELETED} IS NOT TRUE")
        return active_df.select(self._changes.columns).drop(IS_DELETED)

    def next_batch_id(self) -> int:
        """Return the ID that the next batch must use."""
        return self._changes.next_batch_id()

    def _publish(self, before: int) -> None:
        """Point the view at batches preceding ``before``. Drop those not needed to read it or replay the last batch."""
        key = ", ".join(self._key)
        batch_ids = ", ".join(map(str, self._covering(before))) or "NULL"
        columns = ", ".join(
            name for name in self._changes.columns if name != IS_DELETED
        )
        agg_exprs = ", ".join(self._merged_values())
        changes_table = self._warehouse.sql_name(f"{self._name}_changes")
        merge_sql = f"SELECT {key}, {agg_exprs} FROM {changes_table} WHERE {BATCH_ID} IN ({batch_ids}) GROUP BY {key}"
        self._warehouse.define_view(
            self._name,
            f"SELECT {columns} FROM ({merge_sql}) WHERE {IS_DELETED} IS NOT TRUE",
        )
        self._changes.keep_only(before - 1, *self._covering(before - 1))

    def _covering(self, before: int) -> list[int]:
        """Return the batch IDs whose partitions together contain all changes preceding ``before``."""
        batch_ids = []
        while before > 0:
            batch_ids.append(before - 1)
            before = self._first_covered(before - 1)
        return batch_ids

    def _first_covered(self, batch_id: int) -> int:
        """Return the ID of the earliest batch whose changes are stored in this batch's partition."""
        num_batches = 1
        while (batch_id + 1) % (num_batches * self._merge_every) == 0:
            num_batches *= self._merge_every
        return batch_id + 1 - num_batches

    def _merge(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(self._key).agg(*map(expr, self._merged_values()))

    def _merged_values(self) -> list[str]:
        return [
            (
                f"sum({name}) AS {name}"
                if name in self._summed
                else f"max_by({name}, {BATCH_ID}) AS {name}"
            )
            for name in self._changes.columns
            if name not in self._key
        ]
