"""Helpers for comparing Spark results against DuckDB reference queries."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollbook.schemas import FEED_SCHEMAS
from tollbook.statements import statement


def run_sql(data_dir: str, sql: str, **views: str) -> pa.Table:
    """Run SQL over the feeds in DuckDB. Each keyword maps a view name to the named SQL statement that defines it."""
    with duckdb.connect() as conn:
        for feed in FEED_SCHEMAS:
            conn.execute(f"CREATE VIEW {feed} AS FROM '{data_dir}/{feed}.parquet'")
        for view_name, statement_name in views.items():
            conn.execute(f"CREATE VIEW {view_name} AS {statement(statement_name)}")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal rows in any order. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (result, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )
