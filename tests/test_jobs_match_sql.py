"""Check each job expressible in SQL against its brute-force reference query on realistic, edge-case and empty data."""

import importlib
import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, connect
from twinledger.catalog import discover_jobs

JOBS = discover_jobs()
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)
# These jobs return estimates, samples, models, hashes or free text, and are tested separately.
JOBS_WITHOUT_SQL = {
    "answer_data_question",
    "approx_payment_quantiles",
    "approx_profile_distincts",
    "claim_fingerprints",
    "fabricated_claim_scores",
    "file_fingerprints",
    "payment_change_drivers",
    "payment_sample",
    "report_check_details",
    "table_catalog",
}
# Free-text columns that the reference SQL omits.
FREE_TEXT_COLUMNS = {"question_context": "description", "stock_answers": "answer"}


def get_reference_sql(job_name: str) -> str:
    job_module = JOBS[job_name].__module__
    sql_module = (
        "twinledger.streaming.results_sql"
        if ".streaming." in job_module
        else f"{job_module}_sql"
    )
    return getattr(importlib.import_module(sql_module), job_name.upper())


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases concurrently, since a single small job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_sql"
    ]
    data_dirs = {
        name: request.getfixturevalue(name)
        for name in {case["folder"] for case in cases}
    }
    connections = {name: connect(data_dir) for name, data_dir in data_dirs.items()}

    def assert_job_matches_reference(job: str, folder: str) -> None:
        result_df = JOBS[job](spark, data_dirs[folder])
        assert result_df.dtypes == [
            tuple(column.split()) for column in RESULT_COLUMNS[job].split(",")
        ]
        assert_matches_sql(
            (
                result_df.drop(FREE_TEXT_COLUMNS[job])
                if job in FREE_TEXT_COLUMNS
                else result_df
            ),
            connections[folder],
            get_reference_sql(job),
        )

    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["folder"]): pool.submit(assert_job_matches_reference, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if name not in JOBS_WITHOUT_SQL])
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_sql(comparisons, job, folder):
    comparisons[job, folder].result()
