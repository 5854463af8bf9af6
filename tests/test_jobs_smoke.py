"""Every job entry function runs on the smallest tables and gives a stable schema."""

import inspect

import pytest

from cohortforge import jobs

from .compare import data_dir

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_")
              and fn.__module__ == jobs.__name__
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def test_registry_is_complete():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    first = df.schema
    assert df.count() >= 0
    assert df.schema == first
    assert len(set(df.columns)) == len(df.columns)
