"""Helpers for comparing Spark results with each other and with DuckDB results."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.sources.datasets import DATASETS


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each dataset."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = data_dir / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and floating-point rounding."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(_to_hashable, df.toArrow().to_pylist()))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [
        (field.name, format_type(field.type).replace(" not null", ""))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_floats_first_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted(map(_to_hashable, table.to_pylist()), key=non_floats_first_key)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
