"""Test helpers for comparing results with each other and with their SQL specifications."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from stayweave.sources.schemas import SCHEMAS
from stayweave.specs import expand_references


def create_duckdb_connection(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each raw table in ``source_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
        )
    return connection


def query(source_dir: str | Path, sql: str, **extra_tables: pa.Table) -> list[tuple]:
    """Run SQL in DuckDB over the raw tables, ``${spec}`` references and the given Arrow tables."""
    connection = create_duckdb_connection(source_dir)
    for name, table in extra_tables.items():
        connection.register(name, table)
    return connection.sql(expand_references(sql)).fetchall()


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return _sorted_rows((frame.select(*columns) if columns else frame).toArrow())


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Yield a list that records every DataFrame written to scratch or to a store, from any thread."""
    written_dfs = []

    def wrap_write(write):
        return lambda writer, *args, **kwargs: written_dfs.append(writer._df) or write(
            writer, *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save", "saveAsTable"):
            patch.setattr(
                DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
            )
        yield written_dfs


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats to nine digits."""
    assert actual.column_names == expected.column_names
    assert_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert equal rows in the same order, comparing floats to nine digits."""
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Compare two Spark DataFrames using ``assert_same_table``."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        map(_normalize_value, table.to_pylist()),
        key=lambda row: (_sort_key(row, 7), _sort_key(row, 17)),
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value


def _sort_key(value, digits: int):
    """Return a null- and NaN-safe sort key, rounding floats to ``digits`` significant digits."""
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item, digits) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.{digits}g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right
