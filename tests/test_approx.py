"""Sketch-based queries stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from dutyframe.jobs.catalog import JOBS
from dutyframe.operators import imports as imp


def _root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_ok(values, picked, target_rank):
    """``picked`` is one of ``values`` whose rank is within max(1, 1% n) of ``target_rank``."""
    n = len(values)
    slack = max(1, math.floor(0.01 * n))
    lo = bisect.bisect_left(values, picked) + 1
    hi = bisect.bisect_right(values, picked)
    return hi >= lo and lo - slack <= target_rank <= hi + slack


def test_approx_median_unit_values(spark, data_dir):
    root = _root(data_dir)
    imports = spark.read.parquet(os.path.join(root, "import_records.parquet"))
    rows = imp.window_unit_values(imports, 2010).collect()
    by_line = defaultdict(lambda: ([], []))
    for r in rows:
        if r.uv_q1 is not None:
            by_line[r.hts8][0].append(r.uv_q1)
        if r.uv_q2 is not None:
            by_line[r.hts8][1].append(r.uv_q2)
    got = JOBS["approx_median_unit_values"](spark, root).collect()
    assert {r.hts8 for r in got} == {r.hts8 for r in rows}
    for r in got:
        for vals, picked in zip(by_line[r.hts8], (r.approx_uv_q1, r.approx_uv_q2)):
            vals = sorted(vals)
            if not vals:
                assert picked is None
                continue
            assert _rank_ok(vals, picked, (len(vals) + 1) / 2), (r.hts8, picked)


def test_approx_value_quantiles(spark, data_dir):
    root = _root(data_dir)
    imports = spark.read.parquet(os.path.join(root, "import_records.parquet"))
    rows = imp.with_codes(imp.records_once(imports)).where(F.col("gen_val_yr").isNotNull()).select(
        "year", "hs6", "gen_val_yr").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.year, r.hs6)].append(r.gen_val_yr)
    got = JOBS["approx_value_quantiles"](spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.year, r.hs6)])
        assert r.n_values == len(vals)
        assert _rank_ok(vals, r.p50, math.ceil(0.5 * len(vals)))
        assert _rank_ok(vals, r.p90, math.ceil(0.9 * len(vals)))


def test_approx_partners_per_line(spark, data_dir):
    root = _root(data_dir)
    imports = spark.read.parquet(os.path.join(root, "import_records.parquet"))
    exact = {
        (r.year, r.hts8): (r.p, r.n)
        for r in imp.with_codes(imports).groupBy("year", "hts8").agg(
            F.countDistinct("cty_code").alias("p"), F.countDistinct("record_id").alias("n")).collect()
    }
    got = JOBS["approx_partners_per_line"](spark, root).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        p, n = exact[(r.year, r.hts8)]
        assert r.n_records == n
        if p == 0:
            assert r.approx_partners == 0
            close += 1
            continue
        err = abs(r.approx_partners - p) / p
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(got)


def test_partner_counts_keep_small_sketches(spark):
    """Lines with few partners must not each hold a full-size sketch; the records are made up."""
    rows = [(1, 2020, 101210000.0, "1000"), (2, 2020, 101210000.0, "2000"), (2, 2020, 101210000.0, "2000"), (3, 2021, 101210000.0, None)]
    found = imp.approx_partners_per_line(spark.createDataFrame(rows, "record_id long, year int, commodity double, cty_code string"))
    assert {(r.year, r.hts8, r.approx_partners, r.n_records) for r in found.collect()} == {(2020, "01012100", 2, 2), (2021, "01012100", 0, 1)}
    assert "hllsketchagg" in found._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
