"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lanegauge.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def to_sorted_records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Return a result's rows as dictionaries in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else list(result)
    return sorted(
        rows,
        key=lambda row: (_sort_key(row, floats=False), _sort_key(row, floats=True)),
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, in any order and within ``tolerance``."""
    actual = to_sorted_records(actual)
    expected = to_sorted_records(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value, floats: bool) -> tuple:
    if isinstance(value, dict):
        return (3, [_sort_key(value[name], floats) for name in sorted(value)])
    if isinstance(value, list):
        return (3, [_sort_key(item, floats) for item in value])
    if isinstance(value, float):
        return (2, float(f"{value:.7g}") if floats else 0.0)
    return (0, "") if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        same_keys = actual.keys() == expected.keys()
        return same_keys and all(
            _is_close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
