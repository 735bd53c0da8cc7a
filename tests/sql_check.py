"""Compare a Spark result with a DuckDB reference query over the same files."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_result(actual_df: DataFrame, sql: str, folder: Path | str) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    expected = run_sql(sql, folder)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        f.name
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
