"""Hand-worked cases, one per rule, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dutyframe.functions.codes import hts10_text, normalize_code
from dutyframe.functions.dates import serial_to_date
from dutyframe.functions.rates import ad_valorem_equivalent
from dutyframe.operators import measures as ms
from dutyframe.operators import notices as nt
from dutyframe.operators import schedule as sch
from dutyframe.operators.concordance import harmonize_to_base
from dutyframe.operators.rollup import weighted_rollup
from dutyframe.plans.panels import blend_final_rate

D = dt.date
MEASURE_SCHEMA = ", ".join(f"{c} string" for c in ms.MEASURE_COLUMNS)


def measure(id_, partners="Aland", start="2020-01-01", end=None, program="p", effect="adjust",
            rate_type="adval", rate="0.1", revision="HS2017", scope1=None, scope2=None):
    return (id_, partners, start, end, program, effect, rate_type, rate, revision, scope1, scope2)


def test_normalize_codes(spark):
    df = spark.createDataFrame([("0101.21.00",), ("1012100",), ("7208",), ("",), (None,)], "c string")
    got = df.select(normalize_code("c", 8).alias("w8"), normalize_code("c", 6).alias("w6")).collect()
    assert [r.w8 for r in got] == ["01012100", "01012100", "00007208", None, None]
    assert got[2].w6 == "007208"


def test_commodity_to_ten_digits(spark):
    df = spark.createDataFrame([(101210010.0,), (8471300100.0,)], "c double")
    assert [r[0] for r in df.select(hts10_text("c")).collect()] == ["0101210010", "8471300100"]


def test_serial_dates(spark):
    df = spark.createDataFrame([(43831,), (1,)], "s int")
    assert [r[0] for r in df.select(serial_to_date("s")).collect()] == [D(2020, 1, 1), D(1899, 12, 31)]


def test_ad_valorem_equivalent_by_type(spark):
    codes = [str(t) for t in range(8)] + ["9", "K", " 7 ", None]
    df = spark.createDataFrame([(c, 0.05, 2.0, 3.0) for c in codes], "t string, a double, s double, o double")
    got = [r[0] for r in df.select(ad_valorem_equivalent("t", "a", "s", "o", 10.0, 20.0)).collect()]
    want = [0.0, 0.2, 0.1, 0.35, 0.25, 0.15, 0.4, 0.05, None, None, 0.05, None]
    assert [None if g is None else round(g, 12) for g in got] == want


def test_ave_null_part_gives_null(spark):
    df = spark.createDataFrame([("4", None, 2.0, None), ("3", 0.1, 2.0, None)], "t string, a double, s double, o double")
    assert [r[0] for r in df.select(ad_valorem_equivalent("t", "a", "s", "o")).collect()] == [None, None]


def _schedule(spark, rows):
    cols = ["schedule_year int", "hts8 string", "quantity_1_code string", "quantity_2_code string",
            "begin_effect_date string", "end_effective_date string"]
    for r in ("mfn", "col2", "tka"):
        cols += [f"{r}_rate_type_code string", f"{r}_ad_val_rate double", f"{r}_specific_rate double", f"{r}_other_rate double"]
    cols += ["gsx_indicator string", "tka_indicator string"]
    return spark.createDataFrame(rows, ", ".join(cols))


def _line(hts8, begin, end, mfn, col2=None, gsx=None, tka=None, tka_rate=None, year=2020):
    return (year, hts8, "KG", None, begin, end,
            "7" if mfn is not None else None, mfn, None, None,
            "7" if col2 is not None else None, col2, None, None,
            "7" if tka_rate is not None else None, tka_rate, None, None, gsx, tka)


def test_schedule_row_in_force_at_quarter_start(spark):
    # valid [2020-01-01, 2020-04-01): in Q1 only; a row starting mid-quarter shows from the next quarter
    sched = _schedule(spark, [_line("01012100", "1/1/2020 0:00:00", "4/1/2020", 0.05),
                              _line("01012200", "2/15/2020", "12/31/2050", 0.07)])
    got = sch.quarter_schedule(sched, "2020-01-01", "2020-07-01").select("quarter", "hts8").collect()
    assert sorted((r.quarter, r.hts8) for r in got) == [
        (D(2020, 1, 1), "01012100"), (D(2020, 4, 1), "01012200"), (D(2020, 7, 1), "01012200")]


def test_baseline_choice(spark):
    # made-up partner codes; PRK is charged column 2 even when that rate is null
    sched = _schedule(spark, [
        _line("01012100", "1/1/2024", "12/31/2050", 0.05, year=2024, gsx="A"),
        _line("01012200", "1/1/2024", "12/31/2050", 0.08, col2=0.3, year=2024, tka="T", tka_rate=0.02),
        _line("99038815", "1/1/2024", "12/31/2050", 0.25, year=2024),
    ])
    partners = spark.createDataFrame([("0001", "Aland", "AAA"), ("0002", "Borduria", "BBB"), ("0003", "North", "PRK")],
                                     "cty_code string, i_name string, i_iso3 string")
    members = spark.createDataFrame([("A", "BBB"), ("T", "BBB"), ("T", "BBB")], "indicator string, i_iso3 string")
    got = {(r.hts8, r.i_iso3): r for r in sch.stand_in_baseline(sched, partners, members, "2024-01-01").collect()}
    assert len(got) == 6  # chapter 99 left out
    assert got[("01012100", "AAA")].applied_ave == pytest.approx(0.05)
    assert got[("01012100", "BBB")].applied_ave == 0.0  # a scheme without rate columns gives 0
    assert got[("01012200", "BBB")].applied_ave == pytest.approx(0.02)
    assert got[("01012100", "PRK")].applied_ave is None
    assert got[("01012200", "PRK")].applied_ave == pytest.approx(0.3)


def test_blend_final_rate(spark):
    df = spark.createDataFrame([(0.05, 0.25, 0.4, 0.5), (0.05, None, None, None), (None, 0.1, None, None)],
                               "schedule_ave double, shifter_adval double, ov_share double, ov_rate double")
    got = [r.applied_ave for r in blend_final_rate(df).collect()]
    assert got == pytest.approx([0.38, 0.05, 0.1])


def test_scope_grammar(spark):
    raw = spark.createDataFrame([
        measure("m1", scope1="hs6: 010121-010123; 020110"),
        measure("m2", scope1="0105–0103", scope2=" All Products "),
        measure("m3", scope1="hs8:0101.21.00, 12-0103, abc", scope2="hts8: 01012100"),
        measure("m4", scope1="   ", scope2=None),
    ], MEASURE_SCHEMA)
    got = {(r.id, r.level, r.code) for r in ms.measure_scope_codes(raw).collect()}
    assert got == {
        ("m1", "hs6", "010121"), ("m1", "hs6", "010122"), ("m1", "hs6", "010123"), ("m1", "hs6", "020110"),
        # a descending range counts down; a Unicode dash is a hyphen; the wildcard is its own row
        ("m2", "hts8", "0103"), ("m2", "hts8", "0104"), ("m2", "hts8", "0105"), ("m2", "ALL", None),
        # dots are dropped; 'hts8:' is no known prefix, so its digits stay in the code
        ("m3", "hts8", "01012100"), ("m3", "hts8", "801012100"),
    }
    # '12-0103' has ends of unequal width: it gives no codes and is reported
    errors = ms.scope_errors(raw).collect()
    assert [(r.id, r.bad_range) for r in errors] == [("m3", True)]


def test_quarter_proration(spark):
    raw = spark.createDataFrame([measure("m1", start="2020-02-15", end="2020-07-01"),
                                 measure("m2", start="2021-05-01", end="2021-05-01")], MEASURE_SCHEMA)
    got = [(r.quarter, r.overlap_days, r.quarter_days) for r in ms.measure_quarters(raw).orderBy("quarter").collect()]
    assert got == [(D(2020, 1, 1), 46, 91), (D(2020, 4, 1), 91, 91)]


def test_quarter_days_sum_to_interval(spark):
    rng = random.Random(7)
    rows = []
    for i in range(40):
        start = D(2013, 1, 1) + dt.timedelta(days=rng.randrange(4000))
        end = start + dt.timedelta(days=rng.randrange(1, 900))
        rows.append(measure(f"r{i}", start=start.isoformat(), end=end.isoformat()))
    raw = spark.createDataFrame(rows, MEASURE_SCHEMA)
    q = ms.measure_quarters(raw)
    sums = q.groupBy("id", "start_date", "end_date").agg(F.sum("overlap_days").alias("d")).collect()
    clip = D(2025, 7, 1)
    for r in sums:
        assert r.d == (min(r.end_date, clip) - r.start_date).days


def test_dotted_code_extraction(spark):
    text = "2710.19.30, 9903.88.15, 12710.19.30, 8471.30.0100 (0101.21.00);1111.11.11 2222.22.22"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = sorted(r.hts8 for r in nt.notice_codes(df).collect())
    assert got == ["01012100", "11111111", "22222222", "27101930"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "id string, partner string, quarter date, hts8 string, program string, "
                                       "effect string, rate_type string, rate_value double, frac_of_quarter double")


def test_stacked_shifters(spark):
    q = D(2020, 4, 1)
    lines = _lines(spark, [
        ("x1", "P", q, "01012100", "x", "adjust", "adval", 0.25, 1.0),
        ("x2", "P", q, "01012100", "x", "exemption", "adval", 0.0, 1 / 91),
        ("y1", "P", q, "01012100", "y", "adjust", "adval", 0.10, 0.5),
        ("y1", "P", q, "01012100", "y", "adjust", "adval", 0.10, 0.25),
        ("z1", "P", q, "01012100", "z", "adjust", "specific", 9.0, 1.0),
    ])
    r = ms.stack_shifters(lines).collect()
    assert len(r) == 1
    assert r[0].shifter_adval == pytest.approx(0.05)
    assert r[0].n_measures == 3


def test_blended_overrides(spark):
    q = D(2020, 4, 1)
    lines = _lines(spark, [
        ("o1", "P", q, "01012100", "x", "override", "adval", 0.2, 1.0),
        ("o2", "P", q, "01012100", "x", "override", "adval", 0.5, 0.5),
    ])
    r = ms.blend_overrides(lines).collect()[0]
    assert r.ov_share == pytest.approx(1.0)
    assert r.ov_rate == pytest.approx(0.3)


def test_weighted_rollup(spark):
    df = spark.createDataFrame([("010121", 0.1, 0.6), ("010121", 0.3, 0.2), ("010121", 0.8, None)],
                               "hs6 string, r double, s_h8_in_h6 double")
    r = weighted_rollup(df, ["hs6"], {"r": ("weighted", "simple")}).collect()[0]
    assert (r.weighted, r.simple, r.n_hts8) == (pytest.approx(0.15), pytest.approx(0.4), 3)


def test_harmonize_to_base(spark):
    df = spark.createDataFrame([("HS2022", "111111", 0.1, 1), ("HS2022", "222222", 0.4, 2), ("HS2022", "333333", None, 1),
                                ("HS2012", "444444", 0.7, 5)],
                               "hs_version string, hs6 string, x double, n long")
    shares = spark.createDataFrame([("HS2022", "111111", "999999", 1.0), ("HS2022", "222222", "999999", 0.5),
                                    ("HS2022", "222222", "888888", 0.5), ("HS2022", "333333", "999999", 1.0)],
                                   "hs_version string, hs6_from string, hs6_to string, share double")
    got = {r.hs6: (r.x, r.n) for r in harmonize_to_base(df, [], ["x"], "n", shares).collect()}
    assert got["999999"][0] == pytest.approx(0.2) and got["999999"][1] == 4
    assert got["888888"] == (pytest.approx(0.4), 2)
    assert got["444444"] == (pytest.approx(0.7), 5)


def test_explicit_line_reaches_its_siblings(spark):
    # a listed HTS8 line carries its HS6 parent, so every line under that HS6 is covered
    raw = spark.createDataFrame([measure("m1", start="2020-01-01", end="2020-02-01", revision="HS2017",
                                         scope1="01012100")], MEASURE_SCHEMA)
    tree = spark.createDataFrame([("HS2017", "010121", "01012100"), ("HS2017", "010121", "01012110"),
                                  ("HS2017", "010122", "01012200")], "vintage string, hs6 string, hts8 string")
    conc = spark.createDataFrame([], "from_vintage string, to_vintage string, hs6_from string, hs6_to string")
    got = sorted(r.hts8 for r in ms.materialized_lines(raw, tree, conc).collect())
    assert got == ["01012100", "01012110"]
