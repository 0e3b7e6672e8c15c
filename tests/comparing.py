"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "channels",
    "readings",
    "polls",
    "probes",
    "roster",
    "run_log",
    "rollup_calls",
    "quality_calls",
    "channel_pairs",
    "panels",
)


def run_sql(
    data_dir: str, query: str, tables: Sequence[str] = INPUT_TABLES
) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a 1e-7 tolerance; other types are exact."""
    result, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (result, expected)
    )
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert result.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(result.schema, key=lambda field: field.type == pa.float64())
    ]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in result.column_names:
        if result[name].equals(expected[name]):
            continue
        for index, (value, expected_value) in enumerate(
            zip(result[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                value, expected_value
            ), f"{name}: {value!r} is not {expected_value!r} in {result.slice(index, 1).to_pylist()}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-7)
    return actual == expected
