"""Helpers for comparing Spark results with reference SQL or each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from unspent.queries import sql
from unspent.sources.raw import SCHEMAS


def run_reference_sql(query: str, data_dir: str) -> pa.Table:
    """Resolve a query's shared SQL and run it in DuckDB against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(sql.resolve_shared_sql(query)).to_arrow_table()


def get_expected_result(query_name: str, data_dir: str) -> pa.Table:
    """Return the result of the named query's reference SQL."""
    return run_reference_sql((sql.SQL_DIR / f"{query_name}.sql").read_text(), data_dir)


def assert_tables_equal(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floats."""
    actual, wanted = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, wanted)
    )
    assert _get_column_types(actual) == _get_column_types(wanted)
    assert (
        actual.num_rows == wanted.num_rows
    ), f"{actual.num_rows} rows, not {wanted.num_rows}"
    for row, expected in zip(_sorted_rows(actual), _sorted_rows(wanted)):
        assert all(
            map(_is_close, row, expected)
        ), f"{actual.column_names}: {row} is not {expected}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
