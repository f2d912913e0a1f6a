"""Migrate core tables between warehouses using CSV dumps."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tollbook import filesystem
from tollbook.operators.columns import conform_to_schema, union_by_name
from tollbook.operators.integrity import primary_key_violations, require_none
from tollbook.plans.loads import validate_fact_foreign_key
from tollbook.rules import SOURCE_SYSTEMS
from tollbook.schemas import (
    CORE_TABLES,
    DIMENSION,
    FACT,
    FACT_PHONE,
    FACT_REVENUE_TYPE,
    PHONE,
    STAGING,
    Table,
)
from tollbook.session import run_concurrently
from tollbook.sources.dumps import read_dump, write_dump
from tollbook.sources.suppression import (
    ERASED_PHONES,
    suppress_phones,
    drop_erased_rows,
)
from tollbook.sources.warehouse import Warehouse

_COMMON_ROW_SCHEMA = (
    "table_name STRING, row_key STRING, cell_phone_number STRING, first_name STRING, last_name STRING, "
    "date_of_birth STRING, sim_activation_date STRING, region STRING, delivery_date DATE, source_system_name STRING, "
    f"is_master_record BOOLEAN, reporting_date DATE, total_revenue {FACT_REVENUE_TYPE}, total_call_count BIGINT, "
    "total_sms_count BIGINT"
)
_COLUMN_MAPPINGS = {
    FACT: {FACT_PHONE: PHONE},
    **{STAGING[source.name]: source.columns for source in SOURCE_SYSTEMS},
}


def dump_warehouse(warehouse: Warehouse, folder: str) -> None:
    """Dump each core table (with surrogate keys) and any erased phone numbers to a new ``<folder>/<table>``."""
    tables = [*CORE_TABLES, *filter(warehouse.has_rows, [ERASED_PHONES])]
    dump_tasks = [
        partial(write_dump, warehouse.read(table), table, f"{folder}/{table.name}")
        for table in tables
    ]
    run_concurrently(warehouse.spark, *dump_tasks)


def restore_warehouse(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the core tables from their dumps, preserving surrogate keys. The restore is idempotent.

    All headers, lines, primary keys and fact foreign keys are validated before any table is modified. Phone numbers
    erased in either the source or the target warehouse remain excluded.
    """
    spark = warehouse.spark

    def read_and_validate(table: Table) -> DataFrame:
        df = read_dump(spark, table, f"{folder}/{table.name}")
        require_none(
            primary_key_violations(df, table.columns[0]),
            f"The primary key of {table.name}",
        )
        return df

    def restore_table(table: Table) -> None:
        warehouse.reload(table, drop_erased_rows(warehouse, dumps_by_table[table]))

    validated_dumps = run_concurrently(
        spark, *[partial(read_and_validate, table) for table in CORE_TABLES]
    )
    dumps_by_table = dict(zip(CORE_TABLES, validated_dumps, strict=True))
    validate_fact_foreign_key(dumps_by_table[FACT], dumps_by_table[DIMENSION])
    if filesystem.exists(spark, erased_phones_path := f"{folder}/{ERASED_PHONES.name}"):
        suppress_phones(
            warehouse, read_dump(spark, ERASED_PHONES, erased_phones_path).toDF(PHONE)
        )
    run_concurrently(spark, *[partial(restore_table, table) for table in CORE_TABLES])


def union_core_tables(warehouse: Warehouse) -> DataFrame:
    """Union all core tables under a common schema, so two warehouses can be compared in one query.

    ``row_key`` is the table's first column cast to string. Missing columns are filled with null.
    """

    def read_conformed(table: Table) -> DataFrame:
        df = warehouse.read(table).withColumns(
            {"table_name": lit(table.name), "row_key": col(table.columns[0])}
        )
        return conform_to_schema(
            df.withColumnsRenamed(dict(_COLUMN_MAPPINGS.get(table, {}))),
            StructType.fromDDL(_COMMON_ROW_SCHEMA),
        )

    return union_by_name(map(read_conformed, CORE_TABLES))
