"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcensus.sources.tables import SCHEMAS

_REPORT_MEAN_PATTERN = re.compile(
    r"(?s)(#.* Results\. mean plddt: )(-?[0-9][0-9.eE+-]*)"
)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"max_temp_directory_size": "1GB"}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(query))


def _normalize_row(row: dict) -> list:
    """Return a row's values, splitting report headers into a text prefix and a numeric mean."""
    cells = []
    for value in row.values():
        match = isinstance(value, str) and _REPORT_MEAN_PATTERN.fullmatch(value)
        cells += [match[1], float(match[2])] if match else [value]
    return cells


def _row_sort_key(cells: list) -> tuple:
    non_floats = [repr(cell) for cell in cells if not isinstance(cell, float)]
    return non_floats, [round(cell, 6) for cell in cells if isinstance(cell, float)]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert _get_column_types(tables[0]) == _get_column_types(tables[1]), [
        _get_column_types(table) for table in tables
    ]
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, table.to_pylist()), key=_row_sort_key)
        for table in tables
    )
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(map(_values_equal, a, b)), f"{a} is not {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
