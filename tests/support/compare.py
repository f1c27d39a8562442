"""Order-insensitive result assertions, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stockwright.sources.schemas import INPUT_TABLES, table_path

_, *_DECLARATIONS = (
    Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .replace("\n    ", " ")
    .splitlines()
)
_RESULT_COLUMNS = dict(line.split(": ", 1) for line in _DECLARATIONS)


def connect_duckdb(folder: str):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'"
        )
    return connection


def assert_columns(result: DataFrame, job: str) -> None:
    """The result has the names and types that `result_columns.txt` lists for the job."""
    actual = ", ".join(map(" ".join, result.dtypes))
    assert (
        actual == _RESULT_COLUMNS[job]
    ), f"   found {actual}\nexpected {_RESULT_COLUMNS[job]}"


def assert_rows(actual: DataFrame, expected: Iterable[tuple | dict]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order.

    Rows given as dicts are matched by column name, and missing columns are treated as null.
    """
    columns = actual.columns
    actual_rows = _sort_rows(
        row.asDict(recursive=True).values() for row in actual.collect()
    )
    expected_rows = _sort_rows(
        [row.get(name) for name in columns] if isinstance(row, dict) else row
        for row in expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"{columns}\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return found == wanted and type(found) is type(wanted)
