"""Test that every query expressible in SQL matches its reference SQL, including on edge cases."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_tables_equal, get_expected_result
from tests.plans import watching_plans
from unspent.queries import catalog, sql

SLOW_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def results(request, spark, odd_source):
    """Run the selected queries in a thread pool, since a single query leaves most cores idle.

    A query fails if any of its intermediate or final plans contains a slow operator.
    """

    def assert_no_slow_operators(plan):
        assert not SLOW_OPERATORS.search(plan)

    def run_query(name):
        return catalog()[name](spark, odd_source).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    with watching_plans(assert_no_slow_operators):
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, odd_source, name):
    assert_tables_equal(results[name].result(), get_expected_result(name, odd_source))
