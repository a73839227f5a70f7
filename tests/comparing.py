"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(
    result_df: DataFrame,
    query: str,
    folder: Path | str,
    ignored_columns: Sequence[str] = (),
) -> None:
    """Assert that column names, types and rows match the query, excluding ``ignored_columns``."""
    actual = result_df.drop(*ignored_columns).toArrow()
    expected = run_sql(query, folder)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(to_tuples(actual), to_tuples(expected.select(actual.column_names)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).replace("large_", "") for field in table.schema}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
