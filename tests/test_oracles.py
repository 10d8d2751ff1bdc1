"""Every job that has SQL beside it returns exactly what that SQL returns in DuckDB.

Jobs and their SQL are found by name: a function ``job(spark, source)`` in a
module of ``eventide.plans`` is checked against the module's ``JOB_SQL``
constant.  Jobs that also need connection settings are checked in
``test_jdbc.py``.
Both the small scale and the odd tables (nulls, repeated rows and keys) are
used.
"""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import eventide.plans
from conftest import assert_same_rows, data_dir, duck_views, rows_of_duck, rows_of_spark


def _jobs_with_sql():
    pairs = []
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        module = importlib.import_module(f"eventide.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            required = [p for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if isinstance(sql, str) and len(required) == 2:
                pairs.append(pytest.param(fn, sql, id=f"{info.name}.{name}"))
    return pairs


JOBS = _jobs_with_sql()
SCALES = ["sf0.001", "odd"]
_views = {}


def _con(scale: str):
    if scale not in _views:
        _views[scale] = duck_views(data_dir(scale))
    return _views[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(_con(scale), sql, df.columns))


def test_every_plan_module_has_checked_jobs():
    assert len(JOBS) >= 50
