"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterline.sources.dataset import TABLE_SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in run_sql(query, data_dir).columns])
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-double columns, then by doubles at float32 precision, using full precision only to break ties."""
    double_columns = [
        field.name for field in table.schema if pa.types.is_float64(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in double_columns
    }
    sort_keys |= {name: pc.cast(table[name], pa.float32()) for name in double_columns}
    sort_keys |= {f"{name} in full": table[name] for name in double_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values may differ by up to ``tolerance`` to allow for summation order.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=0,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            is_equal = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, replacing NaN with 'NaN' so that it compares equal."""
    df = df.select(*columns) if columns else df
    return [
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in df.coalesce(1).sortWithinPartitions(*df.columns).collect()
    ]
