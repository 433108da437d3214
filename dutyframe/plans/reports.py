"""Summaries for analysts: tariff profiles, preference margins, exposure, and coverage of inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.functions.codes import pad_code
from dutyframe.operators import schedule as sch
from dutyframe.operators.joins import broadcast_if_small, spread
from dutyframe.operators.rollup import weighted_rollup
from dutyframe.plans import panels
from dutyframe.plans.adjustments import with_terms

PEAK_RATE = 0.15
TOLERANCE = 1e-9

# Rate types with a per-unit part, and the quantity units whose value they need.
NEEDS_FIRST_UNIT = ("1", "3", "4", "6")
NEEDS_SECOND_UNIT = ("2", "3", "5", "6")


def tariff_profiles(schedule: DataFrame, first_year: int = 2013, last_year: int = 2025, peak: float = PEAK_RATE,
                    chapters=panels.EXCLUDED_CHAPTERS) -> DataFrame:
    """Per year and chapter, the lines in force on January 1: how many are rated, free or at a peak, mean and top rate."""
    dates = [dt.date(year, 1, 1) for year in range(first_year, last_year + 1)]
    lines = sch.drop_chapters(sch.mfn_by_date(schedule, dates), chapters)
    rate = F.col("mfn_ave")
    return lines.groupBy(F.year("asof").alias("year"), F.substring("hts8", 1, 2).alias("chapter")).agg(
        F.count("*").alias("n_lines"),
        F.count(rate).alias("n_rated"),
        F.count_if(rate == 0).alias("n_free"),
        F.count_if(rate > peak + TOLERANCE).alias("n_peaks"),
        F.avg(rate).alias("mean_rate"),
        F.max(rate).alias("max_rate"),
    )


def schemes_by_quarter(periods: DataFrame, quarters: DataFrame) -> DataFrame:
    """(quarter, i_iso3, schemes): the schemes each partner belongs to at each quarter start.

    A membership runs from ``joined_on`` up to but not including ``left_on``; a null sets no limit.
    """
    begun = F.col("joined_on").isNull() | (F.col("joined_on") <= F.col("quarter"))
    going = F.col("left_on").isNull() | (F.col("left_on") > F.col("quarter"))
    held = periods.join(F.broadcast(quarters.select("quarter")), begun & going)
    return held.groupBy("quarter", "i_iso3").agg(F.array_sort(F.collect_set("indicator")).alias("schemes"))


def preference_margins(schedule: DataFrame, periods: DataFrame, first=sch.PANEL_FIRST_QUARTER,
                       last=sch.PANEL_LAST_QUARTER) -> DataFrame:
    """Per quarter and partner: lines with a preference, those where it is lower, and the mean cut from the MFN rate.

    Partners in the same schemes have the same margins, so these are worked out once per set of schemes.
    """
    held = schemes_by_quarter(periods, sch.quarter_calendar(schedule.sparkSession, first, last))
    sets = held.select("quarter", "schemes").dropDuplicates()
    lines = spread(panels.baseline_lines(schedule, None, first, last), "quarter", "hts8")
    rated = lines.join(broadcast_if_small(sets), "quarter").withColumn("pref_ave", panels.best_preference())
    cut = F.col("mfn_ave") - F.col("pref_ave")
    per_set = rated.where(F.col("pref_ave").isNotNull()).groupBy("quarter", "schemes").agg(
        F.count("*").alias("n_lines"),
        F.count_if(cut > TOLERANCE).alias("n_lower"),
        F.avg(F.greatest(cut, F.lit(0.0))).alias("mean_margin"),
    )
    return held.join(per_set, ["quarter", "schemes"]).select("quarter", "i_iso3", "n_lines", "n_lower", "mean_margin")


def unit_value_coverage(schedule: DataFrame, unit_values: DataFrame, chapters=panels.EXCLUDED_CHAPTERS) -> DataFrame:
    """Per schedule year: lines with a per-unit duty, and those of them with every unit value they need."""
    rows = schedule.select(
        "schedule_year", pad_code("hts8", 8).alias("hts8"), F.trim("mfn_rate_type_code").alias("_type"),
        "quantity_1_code", "quantity_2_code",
    ).dropDuplicates()
    first, second = F.col("_type").isin(*NEEDS_FIRST_UNIT), F.col("_type").isin(*NEEDS_SECOND_UNIT)
    per_unit = F.coalesce(first | second, F.lit(False)) & ~F.substring("hts8", 1, 2).isin(*chapters)
    measured = (~first | F.col("u1").isNotNull()) & (~second | F.col("u2").isNotNull())
    lines = panels.attach_unit_values(rows, unit_values).groupBy("schedule_year", "hts8").agg(
        F.max(per_unit).alias("per_unit"), F.min(F.when(per_unit, measured)).alias("measured"),
    )
    return lines.groupBy("schedule_year").agg(
        F.count_if("per_unit").alias("n_lines"), F.count_if("measured").alias("n_measured"),
    )


def adjusted_lines(lines: DataFrame, partners: DataFrame, scheme_members: DataFrame, defaults: DataFrame | None = None) -> DataFrame:
    """The panel rows that a surcharge or an override touches, with all parts of the rate side by side."""
    grid = with_terms(panels.expand_to_partners(lines, partners, scheme_members), defaults).where("terms is not null")
    rates = grid.select("quarter", "i_iso3", "hts8", F.col("applied_ave").alias("schedule_ave"), "terms.*")
    return panels.blend_final_rate(rates)


def partner_exposure(lines: DataFrame, weights: DataFrame, partners: DataFrame, scheme_members: DataFrame,
                     defaults: DataFrame | None = None) -> DataFrame:
    """Mean tariff per partner and quarter over all lines, simple and weighted by the lines' mean annual imports.

    ``lines`` come from ``adjustments.attach_adjustments`` and stay in the partitions they have there.
    """
    value = weights.select("hts8", "w8_main").dropDuplicates(["hts8"])
    rows = lines.join(broadcast_if_small(value), "hts8", "left")
    grid = panels.build_hts8_panel(rows, partners, scheme_members, defaults, keep=("w8_main",))
    return weighted_rollup(
        grid, ["i_iso3", "quarter"],
        {"applied_ave": ("tariff_weighted", "tariff_simple"), "schedule_ave": ("schedule_weighted", "schedule_simple")},
        weight="w8_main", basis="applied_ave", count_name="n_lines",
    )


LEVELS = {"hs6": 6, "heading": 4, "chapter": 2}


def product_level_means(lines: DataFrame, weights: DataFrame, partners: DataFrame, scheme_members: DataFrame) -> DataFrame:
    """Weighted and simple mean rates per partner and quarter for HS6 codes, headings, chapters and all products.

    All levels are means over lines.  The grid is summed once per HS6 code, where it is made, and
    grouping sets add these few sums up to every level.
    """
    value = weights.select("hts8", "w8_main").dropDuplicates(["hts8"])
    rows = lines.join(value, "hts8", "left").withColumn("hs6", F.substring("hts8", 1, 6))
    grid = panels.expand_to_partners(spread(rows, "quarter", "hs6"), partners, scheme_members)
    rate, both = F.col("applied_ave"), F.col("applied_ave").isNotNull() & F.col("w8_main").isNotNull()
    sums = grid.groupBy("i_iso3", "quarter", "hs6").agg(
        F.count(rate).alias("n"), F.sum(rate).alias("total"), F.sum(F.when(both, rate * F.col("w8_main"))).alias("weighted"), F.sum(F.when(both, F.col("w8_main"))).alias("weight"))
    keys = ["i_iso3", "quarter"]
    for name, width in LEVELS.items():
        sums = sums.withColumn(name, F.substring("hs6", 1, width))
    sets = [[*keys, name] for name in LEVELS] + [keys]
    level = F.lit("total")
    for name in LEVELS:
        level = F.when(F.grouping(name) == 0, name).otherwise(level)
    means = sums.groupingSets(sets, *keys, *LEVELS).agg(
        level.alias("level"), F.sum("n").alias("n_hts8"), F.try_divide(F.sum("weighted"), F.sum("weight")).alias("tariff_weighted"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("tariff_simple"))
    return means.select(*keys, "level", F.coalesce(*LEVELS, F.lit("all")).alias("code"), "n_hts8", "tariff_weighted", "tariff_simple")
