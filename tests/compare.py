"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.plans.directory import load_sql_statements, expand_sql_steps
from touchline.sources.tables import SCHEMAS, table_path

STATEMENTS = load_sql_statements()


def run_duckdb(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def query_finished_sides(
    data_dir: str | Path, table: str, columns: str, clauses: str = ""
) -> list[tuple]:
    """Select ``columns`` from the sides of a table's finished matches in DuckDB, appending any SQL ``clauses``."""
    return collect_rows(
        run_duckdb(
            data_dir,
            expand_sql_steps(
                f"SELECT {columns} FROM {{{table} | staged | finished | sides}} {clauses}"
            ),
        )
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns), strict=True)
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-10
) -> None:
    """Assert that a result has exactly the expected rows, in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a result matches the columns, types and rows of the query's reference SQL in DuckDB."""
    actual, expected = _to_arrow(result), run_duckdb(data_dir, STATEMENTS[query_name])
    actual = actual.select(
        [column for column in actual.column_names if column != "calculated_at"]
    )
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    try:
        assert_rows(actual, collect_rows(expected))
    except AssertionError as error:
        error.add_note(f"in {query_name}")
        raise
