"""Measures restated between code editions, medians in any plan, and writes and reads of uneven files, on made-up rows."""

import glob

import pytest

from dutyframe.operators.measures import MEASURE_COLUMNS, anchored_scopes
from dutyframe.sources.raw import load_schedules


@pytest.mark.parametrize("declared, start, lines", [
    ("HS2012", "2014-01-01", {"10000000"}),
    ("HS2012", "2018-01-01", {"20000000", "20000001"}),
    ("HS2017", "2023-01-01", {"30000000"}),
    ("HS2022", "2014-01-01", {"10000000"}),
])
def test_scopes_reach_the_edition_in_force(spark, declared, start, lines):
    """One product is 100000 in HS2012, 200000 in HS2017 and 300000 in HS2022."""
    code = {"HS2012": "100000", "HS2017": "200000", "HS2022": "300000"}[declared]
    row = dict.fromkeys(MEASURE_COLUMNS) | {"id": "m", "partners": "A", "start_date": start, "program": "p", "effect": "adjust", "rate_type": "adval", "rate_value": "5", "hs_revision": declared, "hs_scope_1": f"hs6:{code}"}
    raw = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    tree = spark.createDataFrame([("HS2012", "100000", "10000000"), ("HS2017", "200000", "20000000"), ("HS2017", "200000", "20000001"), ("HS2022", "300000", "30000000")], "vintage string, hs6 string, hts8 string")
    links = spark.createDataFrame([("HS2017", "HS2012", "200000", "100000"), ("HS2022", "HS2017", "300000", "200000")], "from_vintage string, to_vintage string, hs6_from string, hs6_to string")
    assert {r.hts8 for r in anchored_scopes(raw, tree, links).collect()} == lines


def test_a_schedule_with_words_for_rates_loads(spark, tmp_path):
    (tmp_path / "s.txt").write_text("HTS8,mfn_ad_val_rate\n01010101,Free\n01010102,0.5\n")
    got = load_schedules(spark, {2020: str(tmp_path / "s.txt")}).orderBy("hts8").collect()
    assert [r.mfn_ad_val_rate for r in got] == [None, 0.5]
