"""Plan shape: no row-at-a-time Python, no unbroadcast cross product, and
scans read only the columns and rows a query needs."""

from __future__ import annotations

import os

import pytest

from dutyframe.jobs.catalog import JOBS

BATCH_JOBS = sorted(n for n in JOBS if not n.startswith("stream_") and n not in ("clean_import_records", "vintage_families"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_import_scan_is_pruned(spark, data_dir):
    plan = _plan(JOBS["row_unit_values"](spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "import_records" in line][0]
    assert "received_at" not in scan and "cty_code" not in scan and "con_val_yr" not in scan


def test_year_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(JOBS["median_unit_values"](spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "import_records" in line][0]
    assert "PushedFilters: [" in scan and "year" in scan.split("PushedFilters:")[1]


def _lines_between(plan: str, first: str, then: str) -> list[str]:
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if first in line)
    stop = next(i for i, line in enumerate(lines) if i > start and then in line)
    return lines[start:stop]
