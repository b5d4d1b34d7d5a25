"""Helpers for building small input datasets and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from demand_signals.sources.schemas import INPUTS


def make_input_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the input's declared schema. Omitted trailing columns are null."""
    schema = to_arrow_schema(INPUTS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def append_parquet_files(
    data_dir: Path, **tables: Iterable[Sequence] | pa.Table
) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_input_table(name, rows)
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(table, table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def count_versions(output_dir: Path) -> int:
    """Count the published versions of an output."""
    return len(list(output_dir.glob("*/_PUBLISHED")))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(
    result: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-7,
) -> None:
    """Assert that rows match in any order, comparing floats within a relative or absolute ``tolerance``."""
    actual_rows = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else map(tuple, result),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        is_match = row == expected_row or all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row, strict=True)
        )
        assert is_match, f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so rounding differences cannot reorder rows with a unique key."""
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row]
    return non_floats, floats
