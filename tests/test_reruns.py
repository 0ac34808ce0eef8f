"""Tests that jobs writing tables return the same rows when rerun with the same output folder."""

from __future__ import annotations

import inspect

import pytest

from tests.support import to_multiset, run_concurrently
from varve.cli import discover_jobs
from varve.jobs import streams, tuning

# Exclude stream replays, which reject a used folder, and merge tuning, which appends trials by design.
WRITING_JOBS = [
    job
    for job in discover_jobs().values()
    if "out_dir" in inspect.signature(job).parameters
    and job.__module__ != streams.__name__
    and job is not tuning.learned_merge_tuning
]


@pytest.fixture(scope="module")
def results(request, spark, messy_lake, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("twice")

    def run_twice(job) -> list:
        out_dir = str(base_dir / job.__name__)
        return [
            to_multiset(job(spark, messy_lake, out_dir).drop("stored_bytes"))
            for _ in range(2)
        ]

    yield from run_concurrently(request, run_twice, "job")


@pytest.mark.parametrize("job", WRITING_JOBS, ids=lambda job: job.__name__)
def test_job_is_idempotent(results, job):
    first_run, second_run = results[job,].result()
    assert first_run
    assert second_run == first_run
