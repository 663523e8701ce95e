"""Every job that has reference SQL returns the same rows as DuckDB running it over the same tables."""

from __future__ import annotations

import os

import pytest
from oracle import compare, duck

from tabprep.plans import cleaning, evaluation, profiling, tables
from tabprep.streaming import jobs as streaming

MODULES = (profiling, evaluation, tables, cleaning, streaming)
PAIRS = [(m, name[:-4].lower()) for m in MODULES for name in dir(m) if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", PAIRS, ids=[j for _, j in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, module, job):
    tables_dir = os.path.join(data_root, folder)
    con = duck(tables_dir)
    ok, msg = compare(getattr(module, job)(spark, tables_dir), con, getattr(module, f"{job.upper()}_SQL"))
    assert ok, msg
