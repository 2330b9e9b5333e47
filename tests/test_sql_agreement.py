"""Tests that every job with a reference SQL query returns the same result as that query."""

import importlib

import pytest

from tests.support import assert_same_rows, run_sql
from tonescale.catalog import JOBS


def get_job_sql(job_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"),
        job_name.upper(),
        None,
    )


@pytest.mark.parametrize("data", ["typical_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(get_job_sql(name), data_dir))


@pytest.mark.parametrize("name", [name for name in JOBS if not get_job_sql(name)])
def test_job_without_reference_sql_handles_empty_tables(spark, empty_data, name):
    expected_row_counts = {
        "approx_vocabulary_size": 1,
        "tree_rules": 1,
        "compare_models": 4,
        "svm_learning_curve": 4,
        "cleaning_ablation": 8,
        "svm_random_search": 50,
    }
    assert len(JOBS[name](spark, empty_data).collect()) == expected_row_counts.get(
        name, 0
    )
