"""Small panels and reports worked out by hand. All lines, partners and rates are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from dutyframe.plans import panels, reports

Q = dt.date(2015, 1, 1)
LINES = "quarter date, hts8 string, mfn_ave double, col2_ave double, scheme_rates array<struct<indicator:string,rate:double>>, "
ADJUSTMENTS = "adj map<string,struct<shifter_adval:double,ov_share:double,ov_rate:double>>"


@pytest.fixture
def world(spark):
    lines = spark.createDataFrame(
        [
            (Q, "72081000", 0.10, 0.40, [("P", 0.02)], {"CHN": (0.25, None, None), "CAN": (0.05, 0.5, 0.30)}),
            (Q, "72082000", 0.20, None, [], None),
        ],
        LINES + ADJUSTMENTS,
    )
    partners = spark.createDataFrame([("CHN",), ("CAN",), ("CUB",)], "i_iso3 string")
    members = spark.createDataFrame([("P", "CAN")], "indicator string, i_iso3 string")
    return lines, partners, members


def test_panel_rates_by_hand(world):
    lines, partners, members = world
    rows = {(r.i_iso3, r.hts8): r for r in panels.build_hts8_panel(lines, partners, members, None).collect()}
    assert len(rows) == 6
    # MFN plus surcharge
    assert rows["CHN", "72081000"].applied_ave == pytest.approx(0.35)
    # half a quarter of the override, half of preference plus surcharge
    assert rows["CAN", "72081000"].applied_ave == pytest.approx(0.5 * 0.30 + 0.5 * (0.02 + 0.05))
    assert rows["CUB", "72081000"].applied_ave == pytest.approx(0.40)
    assert rows["CAN", "72082000"].schedule_ave == pytest.approx(0.20)


def test_only_adjusted_lines_are_listed(world):
    lines, partners, members = world
    got = {(r.i_iso3, r.hts8, r.shifter_adval, r.ov_rate) for r in reports.adjusted_lines(lines, partners, members).collect()}
    assert got == {("CHN", "72081000", 0.25, None), ("CAN", "72081000", 0.05, 0.30)}


def test_exposure_weighs_lines_by_imports(spark, world):
    weights = spark.createDataFrame([("72081000", 30.0), ("72082000", 10.0)], "hts8 string, w8_main double")
    rows = {r.i_iso3: r for r in reports.partner_exposure(world[0], weights, *world[1:]).collect()}
    assert rows["CHN"].tariff_weighted == pytest.approx((30 * 0.35 + 10 * 0.20) / 40)
    assert rows["CHN"].tariff_simple == pytest.approx((0.35 + 0.20) / 2)
    assert rows["CHN"].schedule_weighted == pytest.approx((30 * 0.10 + 10 * 0.20) / 40)


def test_exposure_leaves_lines_in_their_partitions(spark, world):
    weights = spark.createDataFrame([("72081000", 30.0), ("72082000", 10.0)], "hts8 string, w8_main double")
    plan = reports.partner_exposure(world[0].repartition(3, "quarter", "hts8"), weights, *world[1:])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
