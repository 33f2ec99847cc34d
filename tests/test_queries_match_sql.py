"""Check each catalog query that has reference SQL against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bezelbook.queries.catalog import get_all_queries
from bezelbook.queries.statements import build_query_sql, load_sql_fragments
from tests.support.compare import assert_matches_sql, connect

REFERENCE_SQL = load_sql_fragments()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since query planning uses only one core."""

    def compare_query(name: str) -> int:
        result_df = get_all_queries()[name](spark.newSession(), awkward_dir)
        return assert_matches_sql(
            result_df, connect(awkward_dir), build_query_sql(name)
        )

    selected = [item for item in request.session.items if item.module is request.module]
    query_names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name in REFERENCE_SQL]
)
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0
