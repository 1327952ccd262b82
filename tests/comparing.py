"""Comparing a job's result with its expected SQL."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view of each raw table."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    exact = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    rough = [
        round(value, 6) if isinstance(value, float) else value is None for value in row
    ]
    return (
        repr(
            [
                value if isinstance(value, (str, list)) else hash(value)
                for value in exact
            ]
        ),
        rough,
    )


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected


def assert_same_rows(rows: list[tuple], expected: list[tuple]) -> None:
    """Both lists hold the same rows as often, in any order. Doubles may differ by rounding noise."""
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, wanted in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            map(_values_match, row, wanted)
        ), f"{tuple(row)} instead of {tuple(wanted)}"


def _type_family(data_type: object) -> str:
    """A type of either engine without its width, which each engine chooses by rules of its own."""
    name = str(data_type).lower()
    kinds = {
        "list": r"^array|\[]$",
        "whole": "int",
        "text": "string|varchar",
        "time": "timestamp",
        "exact": "decimal",
    }
    return next(
        (kind for kind, pattern in kinds.items() if re.search(pattern, name)), name
    )


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> None:
    """The result has the columns, in order and of the same kinds, and the rows that the SQL gives on the raw tables."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result.columns == expected.columns
        ), f"{result.columns} instead of {expected.columns}"
        kinds = {
            name: _type_family(data_type)
            for name, data_type in zip(expected.columns, expected.types, strict=True)
        }
        own_kinds = {name: _type_family(data_type) for name, data_type in result.dtypes}
        assert own_kinds == kinds, own_kinds.items() ^ kinds.items()
        assert_same_rows(result.collect(), expected.fetchall())


def values(rows: DataFrame, *columns: str) -> list:
    """The rows' values in the given columns, sorted with nulls first: tuples, or plain values for a single column."""
    ordered = rows.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in ordered]
