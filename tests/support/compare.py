"""Compare results against reference SQL queries, ignoring row order."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickwork.sources.dataset import TABLE_SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-11


def run_sql(
    statement: str, data_dir: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run a statement in DuckDB against the tables in ``data_dir`` and any given Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS if data_dir else ():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_equality_mask(actual[name], expected[name]))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()} instead of\n"
            f"{expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_rows(actual: DataFrame, expected: Iterable[Mapping]) -> None:
    """Like :func:`assert_same_rows`. Missing keys are treated as null and extra keys are ignored."""
    table = actual.toArrow()
    schema = pa.schema(field.with_nullable(True) for field in table.schema)
    assert_same_rows(table, pa.Table.from_pylist(list(expected), schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output. Capturing it from stdout is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual, expected, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE, equal_nan=True
        )
        return nulls_match & is_close
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
