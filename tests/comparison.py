"""Compare Spark and DuckDB results by schema and content, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reviewmill import schemas
from reviewmill.sources.tables import table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got\n{actual_row}\nbut expected\n{expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value: Any) -> str:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return "\0".join(map(_sort_key, value))
    if hasattr(value, "timestamp"):
        return f"{value.timestamp():.6f}"
    return f"{value:.9g}" if isinstance(value, float) else repr(value)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
