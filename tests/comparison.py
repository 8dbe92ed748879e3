"""Helpers for comparing a DataFrame with expected rows or with a DuckDB query over the same extracts."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.extracts import SCHEMAS, STAFF_RECORD_SCHEMAS

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def query_extracts(
    source_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the extracts and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS | STAFF_RECORD_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns,
                    (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types),
                )
            ),
            result.fetchall(),
        )


def assert_matches_sql(
    actual: DataFrame, source_dir: str, sql: str, allow_empty: bool = True
) -> None:
    columns, rows = query_extracts(source_dir, sql)
    assert rows or allow_empty, "the input gives no rows to compare"
    assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
    assert_rows(actual, rows)


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
