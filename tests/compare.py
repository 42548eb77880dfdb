"""Helpers for comparing query results with each other and with reference SQL."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quotemill.catalog import all_queries, load_sql

_MAX_CONCURRENT_QUERIES = 6


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def load_sessions_by_symbol(data_dir: str) -> dict[str, list[dict]]:
    """Load each symbol's trading sessions in date order, without using Spark."""
    sql = f"WITH {load_sql('sessions')} SELECT symbol, list(s ORDER BY date) FROM sessions s"
    symbols, sessions = run_sql(f"{sql} GROUP BY symbol", data_dir).to_pydict().values()
    return dict(zip(symbols, sessions, strict=True))


def get_selected_cases(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the requesting module's tests selected for this run."""
    tests = (item for item in request.session.items if item.module is request.module)
    return [test.callspec.params for test in tests if hasattr(test, "callspec")]


@contextmanager
def started_queries(
    spark: SparkSession, cases: Iterable[tuple[str, str]]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run ``(query, data_dir)`` cases concurrently, as one small query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return all_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a 1e-9 tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i in range(len(actual_col))
                if not actual_col[i].equals(expected_col[i])
            )
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            )


def assert_has_rows(actual: pa.Table, expected: Iterable[tuple]) -> None:
    """Like ``assert_same_rows``, but with the expected rows given as tuples."""
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return list(zip(table.column_names, table.schema.types, strict=True))


def as_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    tuples = (tuple(row.values()) for row in df.toArrow().to_pylist())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def count_rows_by_file(folder: str) -> dict[Path, int]:
    """Return the row count of each Parquet file under ``folder``."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(folder).rglob("*.parquet")
    }


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_doubles_last = sorted(
        table.schema, key=lambda field: field.type == pa.float64()
    )
    return table.sort_by([(field.name, "ascending") for field in fields_doubles_last])
