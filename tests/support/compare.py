"""Compare results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lateline.plans import sql
from lateline.sources.schemas import TABLE_SCHEMAS


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def collect_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a result as a list of tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [_to_hashable(row) for row in result]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality of rows, tolerating float differences caused by summation order."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(collect_tuples(expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    summary = (
        f"{len(extra)} surplus rows {extra[:3]}, {len(missing)} lacking {missing[:3]}"
    )
    non_floats_match = Counter(map(_mask_floats, extra)) == Counter(
        map(_mask_floats, missing)
    )
    assert non_floats_match, summary
    expected_by_key = {_mask_floats(row): row for row in missing}
    for row in extra:
        expected_row = expected_by_key[_mask_floats(row)]
        float_pairs = [
            (a, b) for a, b in zip(row, expected_row) if isinstance(a, float)
        ]
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in float_pairs
        ), (row, expected_row)


def run_sql(
    name: str, data_dir: str | None = None, **table_overrides: pa.Table
) -> pa.Table:
    """Run a job's DuckDB query against `data_dir`, optionally overriding input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(f"{data_dir}/{table}.parquet")
            if table in table_overrides:
                connection.register(table, table_overrides[table])
            elif data_dir and path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            field.name,
            field.type.value_type if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the job's DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(name, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)
