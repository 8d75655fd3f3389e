"""Compare each named query with its reference SQL, where one exists.

Each query runs on the sample tables, then on edge-case data with limits that force skew handling.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cepmill.registry import load_expected_sql, discover_queries
from tests.support import TIGHT_LIMITS, run_sql, session_settings

QUERIES = discover_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if load_expected_sql(query)
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir):
    """Yield a future per selected case. They run concurrently, as one leaves most cores idle."""
    skew_session = spark.newSession()
    setups = {"sample": (spark, data_dir), "awkward": (skew_session, awkward_dir)}

    def run_case(name: str, data: str):
        query, (session, input_dir) = QUERIES[name], setups[data]
        return query(session, input_dir).toArrow(), run_sql(
            load_expected_sql(query), input_dir
        )

    selected_cases = (
        item.callspec
        for item in request.session.items
        if "results" in item.fixturenames
    )
    with session_settings(skew_session, TIGHT_LIMITS), ThreadPoolExecutor(4) as pool:
        yield {case.id: pool.submit(run_case, **case.params) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []
