"""Test every query against its reference SQL and on empty tables."""

from inspect import getdoc
from pathlib import Path

import pytest

from quotemill.catalog import all_queries, has_sql, load_sql
from tests.compare import assert_same_rows, run_sql, get_selected_cases, started_queries

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    available_cases = (
        case for case in get_selected_cases(request) if case["dataset"] in datasets
    )
    cases = ((case["name"], datasets[case["dataset"]]) for case in available_cases)
    with started_queries(spark, cases) as futures:
        yield futures


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in all_queries() if has_sql(name)])
def test_query_matches_reference_sql(results, datasets, name, dataset):
    expected = run_sql(load_sql(name), datasets[dataset])
    assert expected.num_rows > 0
    assert_same_rows(results[name, datasets[dataset]].result(), expected)


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", all_queries())
def test_query_returns_no_rows_for_empty_tables(results, datasets, name, dataset):
    assert results[name, datasets[dataset]].result().num_rows == 0


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", all_queries())
def test_docs_list_query_description_and_columns(results, datasets, name, dataset):
    columns = ", ".join(results[name, datasets[dataset]].result().column_names)
    entry = f"| `{name}` | {getdoc(all_queries()[name])} | {columns} |"
    assert entry in QUERY_DOCS_PATH.read_text(encoding="utf-8").splitlines()
