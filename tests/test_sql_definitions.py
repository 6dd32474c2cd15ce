"""Every query with an SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staycast.queries.catalog import all_queries, sql_definition
from tests.helpers import assert_matches_sql, force_group_slicing

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_definition(query)
}


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def comparisons(request):
    """Run the selected comparisons concurrently on one dataset and return futures by query name."""
    dataset = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare(query) -> None:
        assert_matches_sql(
            query(dataset.spark, dataset.folder), sql_definition(query), dataset.folder
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "awkward":
            force_group_slicing(patch)
        return {name: pool.submit(compare, QUERIES_WITH_SQL[name]) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
