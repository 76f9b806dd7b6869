"""Helpers for comparing a DataFrame with reference SQL over the same Parquet tables and inspecting its query plan."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from voltmart.sources.schemas import SCHEMAS


def run_reference_sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection.sql(statement).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _is_close(left: tuple, right: tuple) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance because summation order can vary."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = _to_tuples(actual), _to_tuples(expected)
    if not ordered:
        actual_rows, expected_rows = sorted(actual_rows, key=_sort_key), sorted(
            expected_rows, key=_sort_key
        )
    assert len(actual_rows) == len(expected_rows)
    differences = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=True)
        if not _is_close(a, b)
    ]
    assert not differences, differences[:3]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    lines, skipped_depth = [], math.inf
    for line in explain_output.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth < skipped_depth:
            skipped_depth = depth if line.endswith("== Initial Plan ==") else math.inf
            lines.append(line)
    return "\n".join(lines)
