"""Every batch job with a SQL definition exactly matches that query and its plain-Python reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import thermowatch
from tests.compare import run_sql
from tests.plain import history, traces, verdicts
from thermowatch.catalog import TABLE_JOBS
from thermowatch.definitions import build_query

JOBS_WITH_SQL = sorted(
    TABLE_JOBS.keys()
    & {path.stem for path in Path(thermowatch.__file__).parent.rglob("*.sql")}
)
PYTHON_REFERENCES = vars(verdicts) | vars(history) | vars(traces)


@pytest.fixture(scope="module", params=JOBS_WITH_SQL)
def runs(request, spark, sample, awkward, empty):
    """Run one job on all three datasets concurrently, since each run uses only one or two cores."""
    job = TABLE_JOBS[request.param]
    sql = build_query(request.param)

    def run_job(data_dir: str):
        expected_results = [run_sql(sql, data_dir)]
        if data_dir == awkward and request.param in PYTHON_REFERENCES:
            expected_results.append(list(PYTHON_REFERENCES[request.param]()))
        return job(spark, data_dir).toArrow(), expected_results

    with ThreadPoolExecutor() as pool:
        data_dirs = {"sample": sample, "awkward": awkward, "empty": empty}
        yield {
            dataset: pool.submit(run_job, data_dir)
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", sorted(TABLE_JOBS.keys() - set(JOBS_WITH_SQL)))
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty, name):
    assert TABLE_JOBS[name](spark, empty).collect() == []
