"""Every query with reference SQL returns exactly what the SQL returns.

Run on the smallest scale and on the odd copy, whose nulls, repeated rows
and repeated keys exercise the edge rules.
"""

from __future__ import annotations

import os

import pytest

from dutyframe.jobs.catalog import JOBS
from dutyframe.jobs.oracles import ORACLE_SQL

from .reference_compare import diff, duck_connection, duck_rows, spark_rows

NAMES = sorted(set(ORACLE_SQL) & set(JOBS))


def test_every_sql_names_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    got = spark_rows(JOBS[name](spark, root))
    want = duck_rows(duck_connection(root), ORACLE_SQL[name])
    problem = diff(got, want)
    assert problem is None, problem
