"""Run every job on realistic, edge-case and empty tables, and compare it with its reference SQL if it has any."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from moodmill.cli import find_jobs
from moodmill.plain_sql import has_plain_sql, plain_sql
from tests.support import to_multiset, query_duckdb, get_physical_plan

JOBS = find_jobs()


class Result(NamedTuple):
    data_dir: str
    columns: list[str]
    plan: str
    rows: Counter


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future[Result]]]:
    """Run the selected cases in a thread pool, because a single small job leaves most cores idle."""

    def run_job(name: str, data_dir: str) -> Result:
        df = JOBS[name](spark.newSession(), data_dir)
        return Result(data_dir, df.columns, get_physical_plan(df), to_multiset(df))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job(results, name, data):
    result = results[name, data].result()

    assert "CartesianProduct" not in result.plan and "NestedLoop" not in result.plan
    assert "BatchEvalPython" not in result.plan
    assert result.rows or data == "empty_dir"
    if has_plain_sql(JOBS[name]):
        expected_columns, expected_rows = query_duckdb(
            result.data_dir, plain_sql(JOBS[name])
        )
        assert result.columns == expected_columns
        assert result.rows == to_multiset(expected_rows)
