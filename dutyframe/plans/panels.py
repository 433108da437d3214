"""The tariff panel builds.

1. Unit values (median dutiable value per unit) and trade weights from imports.
2. The schedule baseline per quarter, line and partner: MFN, best preference,
   column 2, and the applied minimum.
3. The HTS8 panel: baseline plus surcharges, blended with overrides (see ``adjustments``).
4. The HS6 panel (trade-weighted and simple means restated in HS2012) and its
   annual means.

Each build is one lazy plan.  The panel is lines x partners x quarters, so
rates are computed per line before the partner cross, the partner dimension is
broadcast, and a partner's best preference is picked from per-line arrays of
scheme rates with array functions, so the grid itself is never shuffled for
the preference lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.functions.codes import pad_code
from dutyframe.functions.dates import vintage_at
from dutyframe.operators import imports as imp
from dutyframe.operators import measures as ms
from dutyframe.operators import schedule as sch
from dutyframe.operators.concordance import concordance_shares, harmonize_to_base
from dutyframe.operators.joins import broadcast_if_small, spread
from dutyframe.operators.quantiles import exact_medians
from dutyframe.operators.rollup import annualize, weighted_rollup
from dutyframe.plans.adjustments import with_terms
from dutyframe.sources.outputs import read_panel

UNIT_VALUE_START_YEAR = 2010
WEIGHT_YEARS = (2012,)
EXCLUDED_CHAPTERS = ("99",)


# ---------------------------------------------------------------- 1. imports


def build_unit_values(imports: DataFrame, schedule: DataFrame, start_year: int = UNIT_VALUE_START_YEAR,
                      n_years: int = 3, meta_year: int | None = None) -> DataFrame:
    """(hts8, quantity_code, unit_value): pooled exact medians paired with the
    quantity codes of the metadata year (default: the middle year)."""
    meta = meta_year if meta_year is not None else start_year + n_years // 2
    rows = imp.window_unit_values(imports, start_year, n_years)
    med = exact_medians(rows, ["hts8"], {"uv_q1": "m1", "uv_q2": "m2"})
    codes = schedule.where(F.col("schedule_year") == meta).select(
        pad_code("hts8", 8).alias("hts8"), "quantity_1_code", "quantity_2_code"
    ).dropDuplicates()
    paired = med.join(codes, "hts8")
    out = paired.select(
        "hts8",
        F.inline(
            F.array(
                F.struct(F.col("quantity_1_code").alias("quantity_code"), F.col("m1").alias("unit_value")),
                F.struct(F.col("quantity_2_code").alias("quantity_code"), F.col("m2").alias("unit_value")),
            )
        ),
    )
    return out.where(F.col("quantity_code").isNotNull() & F.col("unit_value").isNotNull()).dropDuplicates()


def build_weights(imports: DataFrame, years=WEIGHT_YEARS) -> DataFrame:
    """Trade weights of each HTS8 line within its HS6 group."""
    return imp.trade_weights(imports, years)


# ---------------------------------------------------------------- 2. baseline


def attach_unit_values(snap: DataFrame, unit_values: DataFrame | None, choose=F.min) -> DataFrame:
    """Add u1 and u2: the unit values of the line's two quantity codes (null when unknown).

    Where a code has several values, ``choose`` takes one.  Without a unit value table the
    stand-in values are used.
    """
    if unit_values is None:
        return snap.withColumn("u1", F.lit(sch.STAND_IN_U1)).withColumn("u2", F.lit(sch.STAND_IN_U2))
    uv = unit_values.groupBy("hts8", "quantity_code").agg(choose("unit_value").alias("_uv"))
    u1 = uv.select("hts8", F.col("quantity_code").alias("quantity_1_code"), F.col("_uv").alias("u1"))
    u2 = uv.select("hts8", F.col("quantity_code").alias("quantity_2_code"), F.col("_uv").alias("u2"))
    return snap.join(u1, ["hts8", "quantity_1_code"], "left").join(u2, ["hts8", "quantity_2_code"], "left")


def row_rates(rows: DataFrame, schedule: DataFrame) -> list[Column]:
    """MFN and column-2 AVE of schedule rows with u1 and u2, and the array of their known scheme rates."""
    u1, u2, regimes, schemes = F.col("u1"), F.col("u2"), set(sch.rate_regimes(schedule)), []
    for col, stem in sch.indicator_columns(schedule):
        rate = sch.regime_ave(rows, stem, u1, u2) if stem in regimes else F.lit(0.0)
        schemes.append(F.struct(F.col(col).alias("indicator"), rate.cast("double").alias("rate")))
    known = F.filter(F.array(*schemes).cast("array<struct<indicator:string,rate:double>>"), lambda s: s["indicator"].isNotNull() & s["rate"].isNotNull())
    return [sch.regime_ave(rows, "mfn", u1, u2).alias("mfn_ave"), sch.regime_ave(rows, "col2", u1, u2).alias("col2_ave"), known.alias("scheme_rates")]


def quarter_line_rates(schedule: DataFrame, unit_values: DataFrame | None, first=sch.PANEL_FIRST_QUARTER,
                       last=sch.PANEL_LAST_QUARTER, chapters=EXCLUDED_CHAPTERS) -> DataFrame:
    """Per (quarter, hts8): smallest MFN and column-2 AVE and the array of scheme rates."""
    spark = schedule.sparkSession
    cal = sch.quarter_calendar(spark, first, last).select("quarter", "schedule_year")
    # Each schedule row becomes one row per quarter it is in force; spread the
    # (small) schedule first so that work does not stay in its few scan tasks.
    snap = sch.drop_chapters(sch.snapshots(spread(schedule, "hts8"), cal, "quarter"), chapters)
    snap = attach_unit_values(snap, unit_values)
    rows = snap.select("quarter", "hts8", *row_rates(snap, schedule))
    return rows.groupBy("quarter", "hts8").agg(
        F.min("mfn_ave").alias("mfn_ave"),
        F.min("col2_ave").alias("col2_ave"),
        F.array_distinct(F.flatten(F.collect_list("scheme_rates"))).alias("scheme_rates"),
    )


def partner_schemes(partners: DataFrame, scheme_members: DataFrame) -> DataFrame:
    """(i_iso3, schemes, scheme_set): each partner with the sorted indicator values of its schemes.

    ``scheme_set`` is the same list as one text key; partners with equal
    memberships share it.  One row per partner code.
    """
    iso = sch.partner_codes(partners)
    mem = sch.members(scheme_members).groupBy("i_iso3").agg(F.array_sort(F.collect_set("indicator")).alias("schemes"))
    out = iso.join(mem, "i_iso3", "left")
    out = out.withColumn("schemes", F.coalesce("schemes", F.array().cast("array<string>")))
    return out.withColumn("scheme_set", F.concat_ws(SET_SEPARATOR, "schemes"))


# Joins indicator values into one membership key; no indicator contains it.
SET_SEPARATOR = "\u0001"


def baseline_lines(schedule: DataFrame, unit_values: DataFrame | None, first=sch.PANEL_FIRST_QUARTER,
                   last=sch.PANEL_LAST_QUARTER) -> DataFrame:
    """Per (quarter, hts8) rates of the lines that stay in the panel (known MFN AVE)."""
    return quarter_line_rates(schedule, unit_values, first, last).where(F.col("mfn_ave").isNotNull())


def best_preference() -> Column:
    """Lowest rate in ``scheme_rates`` among the schemes listed in ``schemes``; null if none."""
    held = F.filter("scheme_rates", lambda s: F.array_contains(F.col("schemes"), s["indicator"]))
    return F.array_min(F.transform(held, lambda s: s["rate"]))


def expand_to_partners(lines: DataFrame, partners: DataFrame, scheme_members: DataFrame,
                       listed=sch.COLUMN2_PARTNERS) -> DataFrame:
    """Cross per-line rates with every partner and choose the schedule rate.

    Column-2 partners (from their first listed year) get the column-2 AVE
    even when null; the others get the smaller of MFN and their best
    preference.  The best preference depends only on the line and the
    partner's set of schemes, so it is computed once per line and distinct
    scheme set (far fewer than partners) and then fanned out to the partners
    of that set by a broadcast hash join.  Both small sides are broadcast
    after a size check, so the grid is generated where the line rows are and
    never shuffled.
    """
    who = partner_schemes(partners, scheme_members)
    sets = broadcast_if_small(who.select("scheme_set", "schemes").dropDuplicates(["scheme_set"]))
    per_set = lines.crossJoin(sets).withColumn("pref_ave", best_preference()).drop("schemes", "scheme_rates")
    grid = per_set.join(broadcast_if_small(who.select("scheme_set", "i_iso3")), "scheme_set").drop("scheme_set")
    col2_from = F.lit(None).cast("int")
    for iso, year in listed:
        col2_from = F.when(F.col("i_iso3") == iso, F.lit(year)).otherwise(col2_from)
    is_col2 = F.coalesce(F.year("quarter") >= col2_from, F.lit(False))
    return grid.withColumn(
        "applied_ave", F.when(is_col2, F.col("col2_ave")).otherwise(F.least("mfn_ave", "pref_ave"))
    )


def build_baseline(schedule: DataFrame, unit_values: DataFrame | None, partners: DataFrame,
                   scheme_members: DataFrame, first=sch.PANEL_FIRST_QUARTER, last=sch.PANEL_LAST_QUARTER,
                   listed=sch.COLUMN2_PARTNERS) -> DataFrame:
    """Schedule-based applied AVE per quarter, line and partner.

    Lines whose MFN AVE is null leave the panel.
    """
    lines = spread(baseline_lines(schedule, unit_values, first, last), "quarter", "hts8")
    out = expand_to_partners(lines, partners, scheme_members, listed)
    return ms.with_quarter_labels(out).select(
        "year", "qtr", "yearq", "quarter", "i_iso3", "hts8", "applied_ave", "mfn_ave", "pref_ave", "col2_ave"
    )


# ---------------------------------------------------------------- 3. HTS8 panel


def blend_final_rate(df: DataFrame) -> DataFrame:
    """applied = share*rate + (1-share)*(baseline + surcharge) when an override is set; the
    baseline is kept as schedule_ave."""
    plus = F.coalesce("schedule_ave", F.lit(0.0)) + F.coalesce("shifter_adval", F.lit(0.0))
    has_ov = F.col("ov_rate").isNotNull() & F.col("ov_share").isNotNull()
    return df.withColumn(
        "applied_ave",
        F.when(has_ov, F.col("ov_share") * F.col("ov_rate") + (1 - F.col("ov_share")) * plus).otherwise(plus),
    )


def adjusted_rates(grid: DataFrame, keep=(), defaults: DataFrame | None = None) -> DataFrame:
    """Look each partner's surcharge and override up and blend them with the schedule rate."""
    return blend_final_rate(with_terms(grid, defaults).select(
        "quarter", "i_iso3", "hts8", *keep, "mfn_ave", "pref_ave", "col2_ave",
        F.col("applied_ave").alias("schedule_ave"), "terms.shifter_adval", "terms.ov_share", "terms.ov_rate",
    ))


def build_hts8_panel(lines: DataFrame, partners: DataFrame, scheme_members: DataFrame,
                     defaults: DataFrame | None = None, listed=sch.COLUMN2_PARTNERS, keep=()) -> DataFrame:
    """Quarterly applied tariff per partner and HTS8 line.

    The schedule rate is the baseline; surcharges add to it; an override
    replaces its share of the quarter.  ``lines`` carry the adjustment maps of
    ``adjustments.attach_adjustments`` (one row per quarter and line), and
    ``defaults`` are the terms on lines that no map names.  ``keep`` names
    further line columns to carry into the output unchanged (and with them the
    line rows' partitioning).
    """
    out = adjusted_rates(expand_to_partners(lines, partners, scheme_members, listed), keep, defaults)
    return ms.with_quarter_labels(out).select(
        "year", "qtr", "yearq", "quarter", "i_iso3", "hts8", "applied_ave", "schedule_ave",
        "mfn_ave", "pref_ave", "col2_ave", *keep,
    )


# ---------------------------------------------------------------- 4. HS6 panels

HS6_VALUES = ("tariff_weighted", "schedule_weighted", "tariff_simple", "schedule_simple")


def hs6_line_rows(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Line rows for the HS6 panel: each (quarter, hts8) row with its HS6 code,
    year and trade weight, hash-partitioned by (year, hs6).

    The line rows are small next to the grid.  Clustering them by a subset of
    the roll-up's group keys puts every line of an HS6 group, and so every
    grid row the partner cross makes from them, in one task: the roll-up then
    aggregates the grid where it is generated and the grid is never shuffled.
    The year (not the quarter) is the cluster key so that the annual means of
    the panel need no shuffle either.
    """
    w = weights.select("hs6", "hts8", "s_h8_in_h6").dropDuplicates(["hs6", "hts8"])
    rows = lines.withColumn("hs6", F.substring("hts8", 1, 6)).withColumn("_year", F.year("quarter"))
    rows = rows.join(broadcast_if_small(w), ["hs6", "hts8"], "left")
    return spread(rows, "_year", "hs6")


def build_hs6_panel(line_rows: DataFrame, partners: DataFrame, scheme_members: DataFrame,
                    correlation: DataFrame, defaults: DataFrame | None = None, listed=sch.COLUMN2_PARTNERS) -> DataFrame:
    """Trade-weighted and simple mean tariffs per partner, HS6 (in HS2012 codes) and quarter.

    ``line_rows`` come from ``hs6_line_rows`` over lines that carry their
    adjustment maps.  Weights are renormalised to lines with an applied rate
    and a weight; the weighted schedule mean uses the same denominator.
    Later vintages are restated in HS2012 codes through share-weighted direct
    links.  The output stays clustered by (year, hs6): HS2012 rows keep the
    line rows' clustering and restated rows are shuffled by (year, target
    code), since a year never spans two vintages.
    """
    keep = ("hs6", "s_h8_in_h6", "_year")
    return roll_up_panel(build_hts8_panel(line_rows, partners, scheme_members, defaults, listed, keep=keep), correlation)


def roll_up_panel(grid: DataFrame, correlation: DataFrame) -> DataFrame:
    """HTS8 panel rows with ``hs6``, trade weight and ``_year`` to HS6 means in HS2012 codes."""
    rows = grid.withColumn("hs_version", vintage_at("quarter"))
    rolled = weighted_rollup(
        rows, ["i_iso3", "hs6", "hs_version", "quarter", "_year"],
        {"applied_ave": ("tariff_weighted", "tariff_simple"), "schedule_ave": ("schedule_weighted", "schedule_simple")},
        basis="applied_ave",
    )
    # Simple schedule mean skips null schedule rates on its own.
    shares = concordance_shares(correlation)
    out = harmonize_to_base(rolled, ["i_iso3", "quarter", "_year"], list(HS6_VALUES), "n_hts8", shares,
                            base_unique=True, cluster=("_year",))
    out = out.withColumnRenamed("_year", "year").withColumn("qtr", F.quarter("quarter"))
    return out.select("i_iso3", "quarter", "year", "qtr", "hs6", *HS6_VALUES, "n_hts8")


def hs6_from_stored_panel(spark: SparkSession, path: str, weights: DataFrame, correlation: DataFrame) -> DataFrame:
    """The HS6 panel from an HTS8 panel stored at ``path``, which is read and not rebuilt.

    Fails if nothing is stored there, or once it meets a row without quarter or line.
    """
    needed = lambda name, kind: F.coalesce(name, F.raise_error(F.lit(f"stored panel row without {name}")).cast(kind))
    panel = read_panel(spark, path).select(
        "i_iso3", needed("quarter", "date").alias("quarter"), needed("hts8", "string").alias("hts8"),
        "applied_ave", "schedule_ave",
    )
    w = weights.select("hts8", "s_h8_in_h6").dropDuplicates(["hts8"])
    rows = panel.join(broadcast_if_small(w), "hts8", "left")
    rows = rows.withColumn("hs6", F.substring("hts8", 1, 6)).withColumn("_year", F.year("quarter"))
    return roll_up_panel(rows, correlation)


def build_annual_hs6_panel(hs6_panel: DataFrame, first_year: int = 2013, last_year: int = 2024) -> DataFrame:
    """Annual null-skipping means of the quarterly HS6 panel."""
    return annualize(hs6_panel, ["i_iso3", "hs6"], list(HS6_VALUES), first_year, last_year)
