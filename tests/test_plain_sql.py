"""Tests that each upload job with a plain SQL equivalent returns the same rows as that SQL on dirty data."""

import importlib
import inspect
from pathlib import Path

import pytest

import tabwright
from tabwright.plain_sql import has_sql
from tests.rough_tables import write_dirty_tables
from tests.support import JobResults, assert_same_rows, run_sql

JOBS = [
    job
    for path in sorted(Path(tabwright.__file__).parent.glob("*/queries.py"))
    if path.parent.name != "llm"
    for name, job in inspect.getmembers(
        importlib.import_module(f"tabwright.{path.parent.name}.queries")
    )
    if inspect.isfunction(job) and has_sql(name)
]


@pytest.fixture(scope="module")
def rough_dir(small_dir, tmp_path_factory):
    return write_dirty_tables(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def results(spark, rough_dir, tmp_path_factory):
    return JobResults(spark, rough_dir, JOBS, tmp_path_factory.mktemp("output"))


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_its_sql(results, rough_dir, job):
    assert_same_rows(results.table(job), run_sql(rough_dir, job.__name__))
