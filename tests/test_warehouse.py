"""Tests for warehouse tables: schema enforcement, partitions, batches, and registering an earlier application's data."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tollbook.plans.queries import create_warehouse
from tollbook.schemas import Table
from tollbook.sources.batches import BatchTable, UpsertTable
from tollbook.sources.warehouse import Warehouse

PRICES = Table("prices", "phone STRING, amount DECIMAL(10,2), note STRING")
BY_DAY = Table("by_day", "day DATE, amount INT", partition_by=("day",))
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, warehouse):
    warehouse.append(
        PRICES, spark.sql("SELECT 2 AS AMOUNT, '007' AS phone, 'left out' AS other")
    )
    warehouse.append(PRICES, spark.sql("SELECT 'x' AS note"))
    assert warehouse.read(PRICES).schema == PRICES.schema
    assert set(warehouse.read(PRICES).collect()) == {
        ("007", 2, None),
        (None, None, "x"),
    }


def test_reload_preserves_schema_and_replace_overwrites_it(spark, warehouse):
    warehouse.append(PRICES, spark.sql("SELECT 'old' AS phone"))
    warehouse.reload(PRICES, spark.sql("SELECT 'new' AS phone"))
    assert warehouse.read(PRICES).collect() == [("new", None, None)]
    warehouse.replace(Table("prices", "id BIGINT"), spark.range(1))
    assert spark.sql(f"SELECT * FROM {warehouse.sql_name('prices')}").collect() == [
        (0,)
    ]


@pytest.mark.parametrize("write", [Warehouse.reload, Warehouse.replace])
def test_failed_write_preserves_existing_rows_across_applications(
    spark, tmp_path, write
):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    for row_count in (5, 3, 4):
        write(warehouse, PRICES, spark.range(row_count).toDF("amount"))
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(
                warehouse,
                PRICES,
                spark.range(9).selectExpr(
                    "if(id < 8, id, raise_error('lost')) AS amount"
                ),
            )
        assert spark.table(warehouse.sql_name("prices")).count() == row_count
        assert (
            Warehouse(spark, warehouse.folder, f"later_{write.__name__}_{row_count}")
            .read(PRICES)
            .count()
            == row_count
        )


def test_reload_drops_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse.reload(BY_DAY, spark.createDataFrame([(MONDAY, 1)], BY_DAY.ddl))
    warehouse.reload(BY_DAY, spark.createDataFrame([(TUESDAY, 2)], BY_DAY.ddl))
    assert warehouse.read(BY_DAY).collect() == [(TUESDAY, 2)]


def test_reload_dates_overwrites_or_clears_only_requested_partitions(spark, warehouse):
    warehouse.reload(
        BY_DAY,
        spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], BY_DAY.ddl),
    )
    updates_df = spark.createDataFrame([(MONDAY, 9), (WEDNESDAY, 9)], BY_DAY.ddl)
    warehouse.reload_dates(
        BY_DAY, updates_df, spark.createDataFrame([MONDAY, TUESDAY], "DATE")
    )
    assert sorted(warehouse.read(BY_DAY).collect()) == [(MONDAY, 9), (WEDNESDAY, 3)]


def test_registers_existing_tables_missing_from_catalog(spark, tmp_path):
    folder = str(tmp_path / "it's 100% here")
    Warehouse(spark, folder).reload_partition(
        BY_DAY, spark.sql("SELECT 1 AS amount"), str(MONDAY)
    )
    assert Warehouse(spark, folder, database="later_application").read(
        BY_DAY
    ).collect() == [(MONDAY, 1)]


def test_rejects_database_registered_at_another_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_core_table_creation_is_idempotent(spark, awkward_dir):
    columns = create_warehouse(spark, awkward_dir).collect()
    row_counts = {row.table_name: row.table_rows for row in columns}
    assert row_counts == {
        "staging_a": 62,
        "staging_b": 62,
        "staging_c": 62,
        "audit": 0,
        "dimension": 0,
        "fact": 0,
    }
    assert {row.data_type for row in columns} == {
        "BIGINT",
        "STRING",
        "DATE",
        "BOOLEAN",
        "DECIMAL(10,2)",
    }
    staging_columns = [
        row.column_name for row in columns if row.table_name == "staging_b"
    ]
    assert (
        staging_columns
        == spark.read.parquet(f"{awkward_dir}/subscribers_b.parquet").columns
    )


def test_failed_batch_is_not_committed(spark, warehouse):
    BatchTable(warehouse, "log", "id BIGINT").write(spark.range(2), 0)
    with pytest.raises((PySparkException, Py4JJavaError)):
        BatchTable(warehouse, "log", "id BIGINT").write(
            spark.range(2).selectExpr("raise_error('lost') AS id"), 1
        )
    reopened = BatchTable(
        Warehouse(spark, warehouse.folder, database="after_failure"), "log", "id BIGINT"
    )
    assert reopened.next_batch_id() == 1
    assert reopened.read().count() == 2


def test_upsert_table_applies_changes_across_compactions_and_replays(spark, warehouse):
    table = UpsertTable(
        warehouse, "stock", "key STRING, amount INT", key=["key"], merge_every=2
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": None}, {"b": None, "c": 3}, {"a": 4}, {}, {"c": None}]
    ):
        rows = [(key, amount, amount is None) for key, amount in changes.items()]
        for _attempt in range(2):
            table.apply(
                spark.createDataFrame(
                    rows, "key STRING, amount INT, is_deleted BOOLEAN"
                ),
                batch_id,
            )
        expected = {
            key: amount
            for key, amount in {**expected, **changes}.items()
            if amount is not None
        }
        assert (
            dict(table.read().collect())
            == dict(spark.table(warehouse.sql_name("stock")).collect())
            == expected
        )
    # Two partitions cover all six batches, and the later compaction did not rewrite the older rows.
    versions_df = table.versions(before=6).select("batch_id", "key")
    assert sorted(versions_df.collect()) == [(3, "a"), (3, "b"), (3, "c"), (5, "c")]
    partitions = spark.sql(
        f"SHOW PARTITIONS {warehouse.sql_name('stock_changes')}"
    ).collect()
    assert sorted(row[0] for row in partitions) == [
        "batch_id=3",
        "batch_id=4",
        "batch_id=5",
    ]

    reopened = Warehouse(spark, warehouse.folder, database="later_stock")
    UpsertTable(reopened, "stock", "key STRING, amount INT", key=["key"], merge_every=2)
    assert dict(spark.table("later_stock.stock").collect()) == expected
    assert spark.sql("SHOW PARTITIONS later_stock.stock_changes").count() == 3


def test_summed_columns_count_each_batch_once_across_compactions_and_replays(
    spark, warehouse
):
    table = UpsertTable(
        warehouse,
        "tally",
        "key STRING, amount INT",
        key=["key"],
        summed=["amount"],
        merge_every=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.apply(spark.sql(f"SELECT 'a' AS key, {10**batch_id} AS amount"), batch_id)
    assert [table.read(before).collect() for before in (0, 4, 5)] == [
        [],
        [("a", 1111)],
        [("a", 11111)],
    ]
    with pytest.raises(ValueError, match="not kept"):
        table.read(before=3)
