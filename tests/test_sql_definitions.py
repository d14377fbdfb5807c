"""Every job that has an SQL definition of its name returns exactly that definition's rows, in its published types."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import pytest

import payloom
from payloom.gold.review import approx_amount_quantiles, audit_sample
from payloom.models.accounts import account_classifier
from payloom.models.forecast import high_value_count_forecast
from payloom.quality.loads import approx_load_lag
from payloom.quality.profiles import approx_distinct_counts
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_definition,
    assert_published_columns,
    spark_settings,
)


def _discover_jobs():
    for path in sorted(Path(payloom.__file__).parent.glob("*/*.sql")):
        package = path.parent
        for module in iter_modules([str(package)], f"payloom.{package.name}."):
            job = getattr(import_module(module.name), path.stem, None)
            if job and job.__module__ == module.name:
                yield job


JOBS = list(_discover_jobs())

APPROXIMATE_JOBS = (
    account_classifier,
    approx_amount_quantiles,
    approx_distinct_counts,
    approx_load_lag,
    audit_sample,
    high_value_count_forecast,
)

CASES = {
    "sample tables": ("sample_dir", {}),
    "messy tables": ("messy_dir", {}),
    "messy tables, large plans": ("messy_dir", LARGE_TABLE_CONF),
    "empty tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    """The outcome of comparing each selected job. Small jobs mostly wait, so several run at a time."""
    fixture, settings = CASES[request.param]
    data_dir = request.getfixturevalue(fixture)
    selected = {
        item.callspec.params.get("job")
        for item in request.session.items
        if item.module is request.module
    }

    def compare(job):
        assert_matches_definition(job(spark, data_dir), data_dir, job.__name__)

    with spark_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(compare, job) for job in JOBS if job in selected}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_the_rows_of_its_definition(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize(
    "estimate", APPROXIMATE_JOBS, ids=lambda estimate: estimate.__name__
)
def test_jobs_without_a_definition_have_their_published_types(
    spark, empty_dir, estimate
):
    assert_published_columns(estimate(spark, empty_dir), estimate.__name__)
