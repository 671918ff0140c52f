"""Compare each query with its reference SQL, if it has any, on sample and edge-case datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dexloom import plain_sql
from dexloom.catalog import QUERIES
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = sorted(name for name in QUERIES if plain_sql.has_statement(name))
# Individual steps are also covered by the jobs that contain them.
END_TO_END_QUERIES = [
    name for name in QUERIES_WITH_SQL if not QUERIES[name].__module__.endswith("_steps")
]


def comparisons(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run all selected tests' comparisons concurrently, as one small query leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    executor = ThreadPoolExecutor(max_workers=5)
    yield {name: executor.submit(compare, name) for name in query_names}
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_dir):
    yield from comparisons(request, spark.newSession(), sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    yield from comparisons(request, non_utc_session, odd_dir)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_sample_tables(on_samples, name):
    on_samples[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(on_odd_rows, name):
    on_odd_rows[name].result()
