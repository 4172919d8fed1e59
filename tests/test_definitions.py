"""Test each query against its reference SQL and check every executed plan for scalability."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.plans import assert_scalable, capture_plans
from tests.support.tables import assert_matches_reference_sql
from trayline.catalog import QUERIES
from trayline.plans.definitions import list_definitions

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in list_definitions()]
CASES = [
    *(("sample", name) for name in QUERIES_WITH_REFERENCE_SQL),
    *(("odd", name) for name in QUERIES_WITH_REFERENCE_SQL),
    *(("empty", name) for name in QUERIES),
]


def check(session, folder, name):
    result_df = QUERIES[name](session, folder)
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(result_df, folder, name)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since a single small query leaves most cores idle.

    Auto-broadcast is disabled for the edge-case dataset so its joins are planned as at scale.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = {
        "sample": (spark, small_dir),
        "odd": (no_broadcast_session, odd_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        (test.callspec.params["tables"], test.callspec.params["name"])
        for test in request.session.items
        if test.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        capture_plans(patch, assert_scalable)
        yield {
            (dataset, name): pool.submit(check, *inputs[dataset], name)
            for dataset, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(outcomes, tables, name):
    outcomes[tables, name].result()
