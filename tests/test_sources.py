"""Raw file readers: stacked yearly schedules, stacked imports, intervention
extracts and the fixed-width country list.  All files are written by the test
(made-up content)."""

from __future__ import annotations

import pytest

from dutyframe.operators.interventions import screen_interventions
from dutyframe.sources.raw import load_schedules, parse_fixed_width, stack_extracts, stack_imports, unreadable_rates


def test_schedules_change_delimiter_and_columns(spark, tmp_path):
    old = tmp_path / "tariff_2016.txt"
    old.write_text("hts8|mfn_rate_type_code|mfn_ad_val_rate|begin_effect_date\n01012100|7|0.05|1/1/2016 0:00:00\n")
    new = tmp_path / "tariff_2020.csv"
    new.write_text("hts8,mfn_rate_type_code,mfn_ad_val_rate,begin_effect_date,rbx_ind\n1012100,07,0.1,1/1/2020,R\n")
    df = load_schedules(spark, {2016: str(old), 2020: str(new)})
    rows = {r.schedule_year: r for r in df.collect()}
    assert rows[2016].mfn_ad_val_rate == 0.05 and rows[2016].rbx_ind is None
    assert rows[2020].hts8 == "1012100" and rows[2020].mfn_rate_type_code == "07" and rows[2020].rbx_ind == "R"


def test_imports_pick_the_value_column(spark, tmp_path):
    a = tmp_path / "a.csv"
    a.write_text("year,commodity,con_val_yr\n2012,101210010,5\n")
    b = tmp_path / "b.csv"
    b.write_text("year,commodity,con_val_yr\n2013,101210020,7\n")
    df = stack_imports(spark, [str(a), str(b)], fmt="csv")
    assert sorted(r.value for r in df.collect()) == [5.0, 7.0]
    c = tmp_path / "c.csv"
    c.write_text("year,commodity\n2013,101210020\n")
    with pytest.raises(ValueError):
        stack_imports(spark, [str(c)], fmt="csv")


def test_extracts_are_numbered_by_file(spark, tmp_path):
    (tmp_path / "x_2014.csv").write_text('id,title\n1,"A, b"\n2,c\n')
    (tmp_path / "x_2015.csv").write_text("id,title\n1,d\n")
    df = stack_extracts(spark, str(tmp_path))
    got = sorted((r.source_file, r.id, r.title) for r in df.collect())
    assert got == [(1, "1", "A, b"), (1, "2", "c"), (2, "1", "d")]


def test_fixed_width_countries_keep_the_first_line(spark, tmp_path):
    def line(code, name):
        return "  " + code + " " * 12 + name + "   "

    (tmp_path / "countries.txt").write_text(line("1010", "Greenland") + "\r\n" + line("1220", "Canada") + "\r\n")
    got = sorted((r.cty_code, r.i_name) for r in parse_fixed_width(spark, str(tmp_path / "countries.txt")).collect())
    assert got == [("1010", "Greenland"), ("1220", "Canada")]


def test_extracts_load_typed_and_can_be_screened(spark, tmp_path):
    # Made-up extracts: columns in different orders, a missing one, a date and a number that cannot be read.
    (tmp_path / "a.csv").write_text(
        'Intervention ID,State Act Title,Eligible Firm,Date Implemented,Date Removed,Is Horizontal\n'
        '7,"Duty, ""raised""\non steel",all,2020-01-01,2020-03-01,True\n'
        'x,Removed at once,all,2020-01-01,2020-01-01,False\n'
    )
    (tmp_path / "b.csv").write_text("Eligible Firm,State  Act Title,Intervention ID,Date Implemented\nall,Soon,8,TBD\n")
    loaded = stack_extracts(spark, str(tmp_path))
    rows = {r.state_act_title: r for r in loaded.collect()}
    raised = rows['Duty, "raised"\non steel']
    assert (raised.intervention_id, raised.is_horizontal, raised.source_file) == (7, True, 1)
    assert rows["Removed at once"].intervention_id is None
    assert (rows["Soon"].date_implemented, rows["Soon"].is_horizontal, rows["Soon"].source_file) == (None, None, 2)
    assert {r.intervention_id for r in screen_interventions(loaded).collect()} == {7, 8}


def test_words_in_rate_columns_are_reported(spark, tmp_path):
    path = tmp_path / "s.txt"
    path.write_text("hts8,mfn_ad_val_rate\n01012100,Free\n01012900,0.1\n01013000,Free\n")
    got = [tuple(r) for r in unreadable_rates(spark, {2020: str(path)}).collect()]
    assert got == [(2020, "mfn_ad_val_rate", "Free", 2)]
