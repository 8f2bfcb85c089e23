"""Verify each query's result against the sample tables and synthetic edge-case tables.

Use `--tables` to test other tables instead: a directory, `empty`, or `odd:N` for edge-case
data generated with random seed N.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.support import expected, made_up


def pytest_generate_tests(metafunc):
    if "tables_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables_name", metafunc.config.option.tables or ["sample", "odd:7"]
        )


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected checks concurrently, since a single check leaves most cores idle."""

    @cache
    def get_tables_dir(tables_name):
        if tables_name == "empty":
            return made_up.write_tables(tmp_path_factory.mktemp("empty"))
        if tables_name.startswith("odd:"):
            rows = made_up.generate_edge_case_rows(
                seed=int(tables_name.removeprefix("odd:"))
            )
            return made_up.write_tables(tmp_path_factory.mktemp("odd"), **rows)
        return (
            request.getfixturevalue("sample_dir")
            if tables_name == "sample"
            else tables_name
        )

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables_name"])
        for item in request.session.items
        if getattr(item, "function", None) is test_result
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, tables_name): pool.submit(
            expected.check, query, spark, get_tables_dir(tables_name)
        )
        for query, tables_name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", expected.QUERIES)
def test_result(checks, query, tables_name):
    checks[query, tables_name].result()


def test_every_query_has_an_expected_result():
    for module in {inspect.getmodule(query) for query in expected.QUERIES}:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                assert function in expected.QUERIES
