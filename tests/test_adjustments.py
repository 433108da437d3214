"""Surcharges and overrides with all-products measures kept as defaults. All measures, codes and rates are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dutyframe.operators import measures as ms
from dutyframe.plans import adjustments
from dutyframe.plans.adjustments import attach_adjustments, build_adjustments, combine_terms, listed_terms, with_terms
from dutyframe.sources.tables import read_table

MEASURE = "id string, partners string, start_date string, end_date string, program string, effect string, rate_type string, " \
          "rate_value string, hs_revision string, hs_scope_1 string, hs_scope_2 string"
SIDES = [("HS2017", "010121", "01012100"), ("HS2017", "010121", "01012110"), ("HS2017", "010122", "01012200")]


def terms(spark, measures, aliases=None, exact_lines=False):
    """{(partner, line): (surcharge, override share, override rate)} in the first quarter of 2018, without empty ones."""
    partners = spark.createDataFrame([("1000", "Aland", "AAA"), ("2000", "Bland", "BBB")], "cty_code string, i_name string, i_iso3 string")
    tree = spark.createDataFrame(SIDES, "vintage string, hs6 string, hts8 string")
    links = spark.createDataFrame([], "from_vintage string, to_vintage string, hs6_from string, hs6_to string")
    raw = spark.createDataFrame([(i, p, a, b, program, effect, "adval", rate, "HS2017", scope, None) for i, p, a, b, program, effect, rate, scope in measures], MEASURE)
    if aliases:
        aliases = spark.createDataFrame(aliases, "alias string, i_iso3 string")
    found = build_adjustments(raw, tree, links, partners, aliases, exact_lines)
    lines = spark.createDataFrame([(line,) for _, _, line in SIDES] + [("99999999",)], "hts8 string").withColumn("quarter", F.lit("2018-01-01").cast("date"))
    grid = attach_adjustments(lines, found).crossJoin(spark.createDataFrame([("AAA",), ("BBB",)], "i_iso3 string"))
    rows = with_terms(grid, found.defaults).where("terms is not null").select("i_iso3", "hts8", "terms.*").collect()
    return {(r.i_iso3, r.hts8): tuple(v if v is None else pytest.approx(v) for v in r[2:]) for r in rows}


def test_listed_and_all_products_measures_meet_on_their_lines(spark):
    found = terms(spark, [
        ("m1", "Aland", "2018-01-01", "2018-04-01", "steel", "adjust", "0.10", "all"),
        ("m2", "ALAND", "2018-01-01", "2018-04-01", "steel", "adjust", "0.20", "hs6: 010122"),
        ("m1", "Aland", "2018-01-01", "2018-04-01", "steel", "adjust", "0.30", "hs6: 010122"),
        ("m3", "Aland", "2018-03-31", None, "steel", "exemption", None, "hs6: 010121"),
        ("m4", "Aland;Bland", "2018-01-01", "2018-02-15", "farm", "override", "0.40", "all products"),
        ("m5", "Bland", "2018-01-01", "2018-04-01", "farm", "override", "0.10", "01012200"),
    ])
    half = (None, 0.5, 0.4)
    assert found == {
        # the names Aland and ALAND are stacked apart: 0.3, the highest rate of m1, and 0.2
        ("AAA", "01012200"): (0.5, 0.5, 0.4), ("AAA", "01012100"): (0.0, 0.5, 0.4), ("AAA", "01012110"): (0.0, 0.5, 0.4),
        ("BBB", "01012100"): half, ("BBB", "01012110"): half, ("BBB", "01012200"): (None, 1.0, (0.4 * 0.5 + 0.1) / 1.5),
    }


def test_lines_outside_the_tree_have_no_default(spark):
    assert set(terms(spark, [("m1", "Aland", "2017-01-01", None, "p", "adjust", "0.1", "all")])) == {("AAA", line) for _, _, line in SIDES}


def test_aliases_and_exact_lines_are_options(spark):
    rows = [("m1", "Old  Bland", "2018-01-01", None, "p", "adjust", "0.1", "01012100"), ("m2", "Nowhere", "2018-01-01", None, "p", "adjust", "0.1", "all")]
    assert terms(spark, rows) == {}
    aliases = [("old bland", "BBB"), ("Aland", "BBB")]
    assert set(terms(spark, rows, aliases)) == {("BBB", "01012100"), ("BBB", "01012110")}
    assert set(terms(spark, rows, aliases, exact_lines=True)) == {("BBB", "01012100")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_defaults_equal_the_full_expansion(spark, data_dir, folder):
    """Every all-products measure written out to every line gives the same terms."""
    table = lambda name: read_table(spark, os.path.join(data_dir, folder), name)
    raw, tree, links, partners = (table(n) for n in ("policy_measures", "code_tree", "vintage_concordance", "partner_countries"))
    raw, early = raw.where(F.crc32("id") % 3 == 0), F.col("quarter") < "2019-01-01"
    rows = ms.measure_rows(raw).where("rate_type = 'adval' AND effect IN ('adjust', 'exemption', 'override')")
    lines = ms.resolve_partner_names(ms.materialize_lines(rows, tree, links), partners).where(F.col("i_iso3").isNotNull() & early)
    full = combine_terms(lines).select("quarter", "hts8", "i_iso3", "shifter_adval", "ov_share", "ov_rate")

    found = build_adjustments(raw, tree, links, partners)
    own = found.by_line.where(early).select("quarter", "hts8", F.explode("adj").alias("i_iso3", "terms")).select("quarter", "hts8", "i_iso3", "terms.*")
    vintage = F.when(F.col("quarter") < "2017-01-01", "HS2012").otherwise("HS2017")
    usual = found.defaults.where(early).withColumn("vintage", vintage).join(found.tree_lines, "vintage")
    usual = usual.join(own, ["quarter", "hts8", "i_iso3"], "left_anti")
    both = own.unionByName(usual.select(own.columns))
    rounded = lambda df: df.select("quarter", "hts8", "i_iso3", *[F.round(c, 9).alias(c) for c in ("shifter_adval", "ov_share", "ov_rate")])
    assert both.count() == full.count() > 1000
    assert rounded(full).exceptAll(rounded(both)).isEmpty()


def test_all_products_measures_meet_listed_ones_as_sums(spark):
    """However many all-products measures a partner has, a listed line gets one row of them."""
    many = [(f"w{i}", "Aland", "2018-01-01", "2018-04-01", "steel", "adjust", "0.10", "all") for i in range(30)]
    held = spark.createDataFrame(
        [(1, "HS2017", False, "m", 0.2, "adjust")] + [(2 + i, "HS2017", True, m[0], 0.1, "adjust") for i, m in enumerate(many)],
        "_row long, vintage string, all_scope boolean, id string, rate_value double, effect string")
    held = held.withColumns({"i_iso3": F.lit("AAA"), "partner": F.lit("Aland"), "program": F.lit("steel"), "frac_of_quarter": F.lit(1.0), "quarter": F.lit("2018-01-01").cast("date")})
    lines = spark.createDataFrame([(1, "HS2017", "01012200")], "_row long, vintage string, hts8 string")
    found = listed_terms(held, lines, lines.select("vintage", "hts8")).collect()
    assert len(found) == 1 and found[0].adj["AAA"].shifter_adval == pytest.approx(3.2)
    exempt = terms(spark, [*many[:3], ("x", "Aland", "2018-01-01", None, "steel", "exemption", None, "01012200")])
    assert exempt["AAA", "01012200"][0] == 0.0


def test_sums_on_lines_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(adjustments, "TASK_ROWS", 10)
    lines = spark.createDataFrame([(1, "HS2017", f"0101{k:04d}") for k in range(40)] + [(2, "HS2017", "01010000")], "_row long, vintage string, hts8 string")
    rows = spark.createDataFrame([(1, "HS2017", [1, 2, 3]), (2, "HS2017", [4])], "_row long, vintage string, parts array<int>")
    assert adjustments.tasks_for(lines, rows) == 13
    assert adjustments.tasks_for(lines.where("_row = 2"), rows) == int(spark.conf.get("spark.sql.shuffle.partitions"))
