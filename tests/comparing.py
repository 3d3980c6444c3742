"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesfloor.sources.schemas import SOURCE_TABLES


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for source_table in SOURCE_TABLES:
            connection.read_parquet(
                f"{folder}/{source_table.name}.parquet"
            ).create_view(source_table.name)
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floating-point values."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_column, expected_column = actual[name], expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            values = (
                column.drop_null().to_numpy()
                for column in (actual_column, expected_column)
            )
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
            )
        else:
            assert actual_column.equals(expected_column), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
