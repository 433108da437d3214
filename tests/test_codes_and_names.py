"""Misread codes, unknown partner names, split shares, unit values by run and product levels. All rows are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dutyframe.operators import imports as imp
from dutyframe.operators.components import connected_labels
from dutyframe.operators.measures import tidy_measures, unparsed_values, with_clean_headers
from dutyframe.operators.name_candidates import partner_name_candidates
from dutyframe.operators.notices import scanned_codes
from dutyframe.operators.split_shares import fit_shares, trade_split_shares
from dutyframe.plans.reports import product_level_means
from dutyframe.sources.tables import read_table


def test_misread_codes_go_back_to_the_only_valid_one(spark):
    texts = [(1, "7208.10.10, 17208.10.119 7208.10.11 9903.88.15"), (2, "8471.30.01 and 5555.55.55"), (3, None), (4, "")]
    valid = spark.createDataFrame([("72081010",), ("72081010",), ("84713001",), ("84713002",), ("84713003",)], "hts8 string")
    found = scanned_codes(spark.createDataFrame([*texts, (5, "8471.30.09")], "doc_id long, text string"), valid).collect()
    assert {(r.doc_id, r.read_code): (r.status, r.hts8, r.n_candidates) for r in found} == {
        (1, "72081010"): ("valid", "72081010", 0), (1, "72081011"): ("repaired", "72081010", 1),
        (2, "84713001"): ("valid", "84713001", 0), (2, "55555555"): ("unknown", None, 0), (5, "84713009"): ("ambiguous", None, 3)}


def test_unknown_names_get_their_nearest_partners(spark):
    partners = spark.createDataFrame([("1", "Aland", "AAA"), ("2", "Bland", "BBB"), ("3", "Far  Away", "CCC"), ("4", "Region", None)], "cty_code string, i_name string, i_iso3 string")
    aliases = spark.createDataFrame([("Old Bland", "BBB"), ("Aalnd", "XXX")], "alias string, i_iso3 string")
    raw = spark.createDataFrame([("m1", "aland; ALND,  "), ("m2", "Alnd, old blant"), ("m2", "alnd"), ("m3", None), ("m4", "Aalnd")], "id string, partners string")
    rows = partner_name_candidates(raw, partners, aliases).collect()
    assert {(r.name, r["rank"]): (r.i_iso3, r.distance, r.n_measures) for r in rows} == {
        ("alnd", 1): ("AAA", 1, 2), ("alnd", 2): ("BBB", 2, 2), ("alnd", 3): ("CCC", 7, 2),
        ("old blant", 1): ("BBB", 1, 1), ("old blant", 2): ("AAA", 6, 1), ("old blant", 3): ("CCC", 7, 1)}


def test_families_of_long_chains(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)] + [("z", "y"), ("y", "y")]
    found = {r.node: r.family for r in connected_labels(spark.createDataFrame(chain, "src string, dst string")).collect()}
    assert found == {**{f"n{i:04d}": "n0000" for i in range(301)}, "z": "y", "y": "y"}


def test_known_splits_come_back_from_trade(spark):
    """Two sources feed three targets in known parts; a third has no trade and splits equally."""
    parts = {("111111", "900001"): 30.0, ("111111", "900002"): 70.0, ("222222", "900002"): 20.0, ("222222", "900003"): 5.0}
    links = [("HS2017", a, b, "n:n") for a, b in parts] + [("HS2017", "333333", b, None) for b in ("900008", "900009")] + [("HS2022", "444444", "900001", "1:1")]
    trade = defaultdict(float)
    for (a, b), v in parts.items():
        trade[2018, a] += v
        trade[2014, b] += v
    rows = [(i, year, float(code + "0000"), v) for i, ((year, code), v) in enumerate(trade.items())]
    imports = spark.createDataFrame([*rows, rows[0], (99, 2014, 1.0, -5.0)], "record_id long, year int, commodity double, gen_val_yr double")
    got = {(r.hs_version, r.hs6_from, r.hs6_to): r.share for r in trade_split_shares(imports, spark.createDataFrame(links, "hs_version string, hs6_from string, hs6_to string, relationship string")).collect()}
    want = {("HS2017", a, b): v / trade[2018, a] for (a, b), v in parts.items()}
    want |= {("HS2017", "333333", "900008"): 0.5, ("HS2017", "333333", "900009"): 0.5, ("HS2022", "444444", "900001"): 1.0}
    assert got == {k: pytest.approx(v, abs=1e-3) for k, v in want.items()}


def test_shares_follow_the_stated_steps():
    """Against the same scaling written with plain loops."""
    rng = np.random.default_rng(4)
    for _ in range(20):
        pairs = sorted({(int(a), int(b)) for a, b in rng.integers(0, 6, (14, 2))})
        source, target = np.unique([a for a, _ in pairs], return_inverse=True)[1], np.unique([b for _, b in pairs], return_inverse=True)[1]
        out, into = rng.integers(0, 4, source.max() + 1) * 10.0, rng.integers(0, 4, target.max() + 1) * 10.0
        count = np.bincount(source)
        flow = [out[s] / count[s] for s in source]
        for _ in range(3000):
            sums = np.bincount(target, flow, len(into))
            flow = [f * into[t] / sums[t] if sums[t] else 0.0 for f, t in zip(flow, target)]
            sums = np.bincount(source, flow, len(out))
            flow = [f * out[s] / sums[s] if sums[s] else out[s] / count[s] for f, s in zip(flow, source)]
        want = [f / out[s] if out[s] else 1 / count[s] for f, s in zip(flow, source)]
        got = fit_shares(source, target, out, into)
        assert np.abs(got - want).max() < 1e-3 and np.abs(np.bincount(source, got) - 1).max() < 1e-9


def test_any_run_of_years_is_within_its_rank_error(spark, data_dir):
    imports = read_table(spark, os.path.join(data_dir, "odd"), "import_records")
    summaries = imp.yearly_unit_value_summaries(imports)
    found = {(r.first_year, r.last_year, r.hts8): r for r in imp.unit_values_by_run(summaries).collect()}
    assert len({k[:2] for k in found}) == 120
    values, counts = defaultdict(list), defaultdict(int)
    for r in imp.row_unit_values(imports).where(F.col("year").between(2010, 2024)).collect():
        counts[r.year, r.hts8] += 1
        values[r.year, r.hts8].append(r.uv_q1)
    for (first, last, line), row in list(found.items())[::7]:
        pooled = np.sort([v for y in range(first, last + 1) for v in values[y, line] if v is not None])
        assert row.n_records == sum(counts[y, line] for y in range(first, last + 1))
        if not len(pooled):
            assert row.approx_uv_q1 is None
            continue
        low, high = np.searchsorted(pooled, row.approx_uv_q1, "left") + 1, np.searchsorted(pooled, row.approx_uv_q1, "right")
        middle, allowed = (len(pooled) + 1) / 2, max(1, len(pooled) / 100)
        assert low - allowed <= middle <= high + allowed


def test_every_product_level_is_a_mean_over_lines(spark):
    lines = spark.createDataFrame([("01012100", 0.1), ("01012110", 0.3), ("01022100", 0.5), ("72081010", 0.9)], "hts8 string, mfn_ave double").selectExpr(
        "DATE'2020-01-01' AS quarter", "hts8", "mfn_ave", "CAST(NULL AS double) AS col2_ave", "CAST(array() AS array<struct<indicator:string,rate:double>>) AS scheme_rates")
    weights = spark.createDataFrame([("01012100", 1.0), ("01012110", 3.0), ("72081010", 4.0)], "hts8 string, w8_main double")
    partners = spark.createDataFrame([("1", "Aland", "AAA"), ("2", "Cuba", "CUB")], "cty_code string, i_name string, i_iso3 string")
    rows = product_level_means(lines, weights, partners, spark.createDataFrame([], "indicator string, i_iso3 string")).collect()
    value = lambda *v: tuple(x if x is None else pytest.approx(x) for x in v)
    assert {(r.level, r.code): (r.n_hts8, r.tariff_weighted, r.tariff_simple) for r in rows if r.i_iso3 == "AAA"} == {
        ("hs6", "010121"): value(2, 0.25, 0.2), ("hs6", "010221"): value(1, None, 0.5), ("hs6", "720810"): value(1, 0.9, 0.9),
        ("heading", "0101"): value(2, 0.25, 0.2), ("heading", "0102"): value(1, None, 0.5), ("heading", "7208"): value(1, 0.9, 0.9),
        ("chapter", "01"): value(3, 0.25, 0.3), ("chapter", "72"): value(1, 0.9, 0.9), ("total", "all"): value(4, 4.6 / 8, 0.45)}
    assert {(r.n_hts8, r.tariff_weighted, r.tariff_simple) for r in rows if r.i_iso3 == "CUB"} == {(0, None, None)}


def test_measure_sheets_may_have_typed_headers(spark):
    headers = ["ID", "Partners", " Start Date", "end-date", "Program", "EFFECT", "Rate Type", "rate.value", "HS revision", "HS scope 1", "hs_scope_2", "Notes", "notes ", "?"]
    row = ("a1", "Canada", "2020-01-05", "TBD", "P", " Adjust ", "adval", "25", "hs2017", "all", None, "x", "y", "z")
    raw = spark.createDataFrame([row], ", ".join(f"`{h}` string" for h in headers))
    assert with_clean_headers(raw).columns[-3:] == ["notes", "notes_2", "column"]
    tidy = tidy_measures(raw).first()
    assert (tidy.id, str(tidy.start_date), tidy.end_date, tidy.effect, float(tidy.rate_value), tidy.hs_revision) == ("a1", "2020-01-05", None, "adjust", 25.0, "HS2017")
    assert unparsed_values(raw).first().bad_end
