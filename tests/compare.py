"""Helpers for comparing Spark results with each other, DuckDB results and literal values."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gapsignals.plans.definitions import build_sql_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            db.read_parquet(str(path)).create_view(path.stem)
        return db.sql(sql).to_arrow_table()


def get_expected_rows(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition to get its expected rows."""
    return run_sql(build_sql_definition(query_name), data_dir)


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in non_float_columns])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with tolerance."""
    actual_table = _sort_rows(actual)
    expected_table = _sort_rows(expected)
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        left, right = actual_table[name], expected_table[name].cast(
            actual_table[name].type
        )
        if pa.types.is_floating(left.type):
            is_close = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
            )
            mismatches = ~(
                is_close | (left.is_null().to_numpy() & right.is_null().to_numpy())
            )
        elif left.equals(right):
            continue
        else:
            mismatches = np.array(
                [a != b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        if mismatches.any():
            row_index = int(mismatches.argmax())
            raise AssertionError(
                f"{name} differs in {mismatches.sum()} rows, first in\n"
                f"{actual_table.slice(row_index, 1).to_pylist()}, expected\n{expected_table.slice(row_index, 1).to_pylist()}"
            )


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect columns as tuples (scalars if only one), sorted on `by` or `df`'s first two columns."""
    table = df.orderBy(by or df.columns[:2]).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))
