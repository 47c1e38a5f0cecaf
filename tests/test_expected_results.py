"""Check that every query expressible in SQL returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cvelake.queries import discover_queries
from cvelake.queries.expected import load_expected_sql, list_sql_queries
from tests.compare import assert_same_table, run_sql


@pytest.fixture(scope="module")
def results(request, run):
    """Run the selected queries concurrently, since on small tables they spend most of their time waiting."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return run(discover_queries()[name]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(results, snapshot, name):
    expected = run_sql(snapshot, load_expected_sql(name))
    assert expected.num_rows
    assert_same_table(results[name].result(), expected)
