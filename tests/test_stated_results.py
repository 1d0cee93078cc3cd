"""Check each job that has a reference SQL query against it on sample, edge-case and empty datasets."""

import pytest

from tests.support import REFERENCE_QUERIES, assert_results_equal, run_reference_query
from tillhouse.catalogue import discover_jobs
from tillhouse.session import run_in_parallel

JOBS = discover_jobs()


@pytest.fixture(
    scope="module", params=[name for name in JOBS if name in REFERENCE_QUERIES]
)
def results(request, spark, odd_dir, sample_dir, empty_dir):
    """Return the job and reference query results for each dataset, running the three datasets in parallel."""
    data_dirs = {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}

    def run_job_and_reference(data_dir):
        return JOBS[request.param](spark, data_dir).toArrow(), run_reference_query(
            data_dir, request.param
        )

    return dict(
        zip(
            data_dirs, run_in_parallel(spark, run_job_and_reference, data_dirs.values())
        )
    )


@pytest.mark.parametrize("data", ["odd", "sample", "empty"])
def test_job_matches_reference_query(results, data):
    actual, expected = results[data]
    assert_results_equal(actual, expected)
    assert (
        expected.num_rows or data != "odd"
    ), "the odd market should give every job something to report"


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in REFERENCE_QUERIES]
)
def test_job_without_reference_query_handles_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == (
        45 if name == "approx_column_profile" else 0
    )
