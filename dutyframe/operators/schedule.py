"""Rate schedule operators: dated snapshots, long form, ad valorem equivalents,
preference schemes, column-2 rates and the applied baseline.

The schedule is wide and its columns vary by year: per regime ``r`` there are
``r_rate_type_code``, ``r_ad_val_rate``, ``r_specific_rate`` and
``r_other_rate``; schemes are flagged in columns ending ``_ind`` or
``indicator``.  Regimes and schemes are discovered from the schema, never
listed by hand.  Snapshots join the schedule to a small generated calendar on
the file year, so a panel over many quarters is one scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.functions.codes import pad_code
from dutyframe.functions.dates import parse_mdy_date, quarter_starts, to_date
from dutyframe.functions.rates import STAND_IN_U1, STAND_IN_U2, ad_valorem_equivalent
from dutyframe.operators.joins import broadcast_if_small

RATE_SUFFIXES = ("rate_type_code", "ad_val_rate", "specific_rate", "other_rate")
INDICATOR_SUFFIXES = ("_indicator", "_ind")

# Partners charged the column-2 rate, and the first year each is listed.
COLUMN2_PARTNERS = (("PRK", 2013), ("CUB", 2013), ("BLR", 2023), ("RUS", 2023))

# Panel range: first and last quarter start.
PANEL_FIRST_QUARTER = "2013-01-01"
PANEL_LAST_QUARTER = "2025-04-01"


# ---------------------------------------------------------------- discovery


def rate_regimes(schedule: DataFrame) -> list[str]:
    """Stems with a ``<stem>_rate_type_code`` column, in schema order (mfn, col2, schemes)."""
    return [c[: -len("_rate_type_code")] for c in schedule.columns if c.endswith("_rate_type_code")]


def indicator_columns(schedule: DataFrame) -> list[tuple[str, str]]:
    """(column, stem) for every column whose name ends in ``_ind`` or ``indicator``."""
    out = []
    for c in schedule.columns:
        if c.endswith("indicator") or c.endswith("_ind"):
            stem = c
            for suffix in INDICATOR_SUFFIXES:
                if c.endswith(suffix):
                    stem = c[: -len(suffix)]
                    break
            out.append((c, stem))
    return out


def indicator_for_stem(schedule: DataFrame, stem: str) -> str | None:
    for col, s in indicator_columns(schedule):
        if s == stem:
            return col
    return None


def rate_column(schedule: DataFrame, regime: str, suffix: str) -> Column:
    """One rate column of a regime; null where the schedule lacks it."""
    name = f"{regime}_{suffix}"
    return F.col(name) if name in schedule.columns else F.lit(None).cast("string" if suffix == RATE_SUFFIXES[0] else "double")


# ---------------------------------------------------------------- parsing


def with_dates(schedule: DataFrame) -> DataFrame:
    """Pad hts8 to eight digits and parse the M/D/YYYY validity dates."""
    return (
        schedule.withColumn("hts8", pad_code("hts8", 8))
        .withColumn("begin_date", parse_mdy_date("begin_effect_date"))
        .withColumn("end_date", parse_mdy_date("end_effective_date"))
    )


def regime_ave(schedule: DataFrame, regime: str, u1=STAND_IN_U1, u2=STAND_IN_U2):
    """AVE column expression of one regime's rate columns."""
    return ad_valorem_equivalent(*[rate_column(schedule, regime, suffix) for suffix in RATE_SUFFIXES], u1, u2)


def drop_chapters(df: DataFrame, chapters=("99",), col: str = "hts8") -> DataFrame:
    """Drop lines whose two-digit chapter is listed."""
    return df.where(~F.substring(col, 1, 2).isin(list(chapters)))


# ---------------------------------------------------------------- snapshots


def calendar(spark: SparkSession, dates) -> DataFrame:
    """A small table of snapshot dates with the schedule year each one reads."""
    rows = [(to_date(d),) for d in dates]
    cal = spark.createDataFrame(rows, "asof date")
    return cal.withColumn("schedule_year", F.year("asof"))


def quarter_calendar(spark: SparkSession, first=PANEL_FIRST_QUARTER, last=PANEL_LAST_QUARTER) -> DataFrame:
    """Quarter starts from ``first`` to ``last`` with year, qtr and a ``2013Q1`` label."""
    cal = calendar(spark, quarter_starts(first, last)).withColumnRenamed("asof", "quarter")
    return (
        cal.withColumn("year", F.year("quarter"))
        .withColumn("qtr", F.quarter("quarter"))
        .withColumn("yearq", F.format_string("%dQ%d", F.col("year"), F.col("qtr")))
    )


def snapshots(schedule: DataFrame, dates_df: DataFrame, date_col: str = "asof") -> DataFrame:
    """Schedule rows in force on each date: that year's file, begin <= date < end.

    ``dates_df`` holds ``date_col`` and ``schedule_year``; it is a generated
    calendar (one row per snapshot date), so it is broadcast.  Rows with a
    missing or unparsable date drop.
    """
    rows = with_dates(schedule).where(F.col("begin_date").isNotNull() & F.col("end_date").isNotNull())
    cal = F.broadcast(dates_df)
    cond = (
        (rows["schedule_year"] == cal["schedule_year"])
        & (rows["begin_date"] <= cal[date_col])
        & (rows["end_date"] > cal[date_col])
    )
    return rows.join(cal, cond).drop(cal["schedule_year"])


def snapshot_at(schedule: DataFrame, asof) -> DataFrame:
    """Schedule rows in force on one date, from that date's year file."""
    d = to_date(asof)
    rows = with_dates(schedule.where(F.col("schedule_year") == d.year))
    lit = F.lit(d).cast("date")
    return rows.where((F.col("begin_date") <= lit) & (F.col("end_date") > lit)).withColumn("asof", lit)


def quarter_schedule(schedule: DataFrame, first=PANEL_FIRST_QUARTER, last=PANEL_LAST_QUARTER) -> DataFrame:
    """Rows in force at each quarter start of the panel, from that year's file."""
    cal = quarter_calendar(schedule.sparkSession, first, last).select("quarter", "schedule_year")
    snap = snapshots(schedule, cal, "quarter")
    return snap.select("quarter", "hts8", "begin_date", "end_date", "mfn_rate_type_code", "mfn_ad_val_rate")


# ---------------------------------------------------------------- reshapes


def long_form(schedule: DataFrame) -> DataFrame:
    """One row per input row and regime whose rate type code is set.

    Regimes are mfn, col2 and every scheme stem with a rate type column; a
    scheme row carries that scheme's indicator value.  One scan: the regimes
    are stacked with ``inline`` rather than a union of selects.
    """
    rows = with_dates(schedule)
    structs = []
    for regime in rate_regimes(schedule):
        ind = indicator_for_stem(schedule, regime)
        structs.append(
            F.struct(
                F.lit(regime).alias("regime"),
                (F.col(ind) if ind else F.lit(None).cast("string")).alias("indicator"),
                F.trim(F.col(f"{regime}_rate_type_code")).alias("rate_type_code"),
                rate_column(schedule, regime, "ad_val_rate").cast("double").alias("ad_val"),
                rate_column(schedule, regime, "specific_rate").cast("double").alias("specific"),
                rate_column(schedule, regime, "other_rate").cast("double").alias("other"),
            )
        )
    stacked = rows.select(
        "schedule_year", "hts8", "begin_date", "end_date", "quantity_1_code", "quantity_2_code",
        F.inline(F.array(*structs)),
    )
    return stacked.where(F.col("rate_type_code").isNotNull()).select(
        "schedule_year", "hts8", "begin_date", "end_date", "quantity_1_code", "quantity_2_code",
        "regime", "indicator", "rate_type_code", "ad_val", "specific", "other",
    )


def ad_valorem_equivalents(schedule: DataFrame, u1=STAND_IN_U1, u2=STAND_IN_U2) -> DataFrame:
    """MFN and column-2 AVE of every schedule row."""
    return schedule.select(
        "schedule_year",
        pad_code("hts8", 8).alias("hts8"),
        "begin_effect_date",
        regime_ave(schedule, "mfn", u1, u2).alias("mfn_ave"),
        regime_ave(schedule, "col2", u1, u2).alias("col2_ave"),
    )


def scheme_rates(snap: DataFrame, u1=STAND_IN_U1, u2=STAND_IN_U2) -> DataFrame:
    """(hts8, indicator, rate) for every set indicator column of every snapshot row.

    A scheme whose stem has no rate columns gives 0 on every line it flags.
    Extra grouping columns of the snapshot (``asof``, ``quarter``) are kept.
    """
    regimes = set(rate_regimes(snap))
    structs = []
    for col, stem in indicator_columns(snap):
        rate = regime_ave(snap, stem, u1, u2) if stem in regimes else F.lit(0.0)
        structs.append(F.struct(F.col(col).alias("indicator"), rate.cast("double").alias("rate")))
    extra = [c for c in ("asof", "quarter") if c in snap.columns]
    out = snap.select(*extra, "hts8", F.inline(F.array(*structs)))
    return out.where(F.col("indicator").isNotNull())


def members(scheme_members: DataFrame) -> DataFrame:
    """Distinct (indicator, i_iso3) scheme memberships."""
    return scheme_members.select("indicator", "i_iso3").dropDuplicates()


def preference_rates(snap: DataFrame, scheme_members: DataFrame, u1=STAND_IN_U1, u2=STAND_IN_U2) -> DataFrame:
    """Lowest scheme rate per line and member partner; null rates drop.

    Memberships are a dimension of partners x schemes (a few hundred rows in
    practice), so after a size check they are broadcast to the per-line
    scheme rows.
    """
    rates = scheme_rates(snap, u1, u2).where(F.col("rate").isNotNull())
    extra = [c for c in ("asof", "quarter") if c in rates.columns]
    joined = rates.join(broadcast_if_small(members(scheme_members)), "indicator")
    return joined.groupBy(*extra, "hts8", "i_iso3").agg(F.min("rate").alias("pref_ave"))


def partner_codes(partners: DataFrame) -> DataFrame:
    """Distinct non-null ISO3 codes of the partner table."""
    return partners.select("i_iso3").where(F.col("i_iso3").isNotNull()).dropDuplicates()


def column2_members(spark: SparkSession, partners: DataFrame, listed=COLUMN2_PARTNERS) -> DataFrame:
    """(i_iso3, from_year) of the column-2 partners present in the partner table."""
    listed_df = spark.createDataFrame(list(listed), "i_iso3 string, from_year int")
    return listed_df.join(partner_codes(partners), "i_iso3")


def column2_rates(schedule: DataFrame, partners: DataFrame, first=PANEL_FIRST_QUARTER, last=PANEL_LAST_QUARTER,
                  listed=COLUMN2_PARTNERS) -> DataFrame:
    """Column-2 AVE per quarter, line and listed partner (null rates kept)."""
    spark = schedule.sparkSession
    cal = quarter_calendar(spark, first, last).select("quarter", "schedule_year")
    snap = snapshots(schedule, cal, "quarter").select(
        "quarter", "hts8", regime_ave(schedule, "col2").alias("col2_ave")
    ).dropDuplicates()
    who = F.broadcast(column2_members(spark, partners, listed))
    out = snap.join(who, F.year(snap["quarter"]) >= who["from_year"])
    return out.select("quarter", "hts8", "i_iso3", "col2_ave").dropDuplicates()


def mfn_partner_grid(schedule: DataFrame, partners: DataFrame, asof="2020-01-01", chapters=("99",)) -> DataFrame:
    """Every line with a known MFN AVE at ``asof`` crossed with every partner.

    The partner side is the partner dimension (one row per partner code);
    after a size check it is broadcast, so the cross product is a nested loop
    over the line rows, never a shuffle of the grid.
    """
    snap = drop_chapters(snapshot_at(schedule, asof), chapters)
    lines = snap.select("hts8", regime_ave(schedule, "mfn").alias("mfn_ave")).where(
        F.col("mfn_ave").isNotNull()
    ).dropDuplicates()
    return lines.crossJoin(broadcast_if_small(partner_codes(partners))).select("hts8", "i_iso3", "mfn_ave")


def line_rates(snap: DataFrame, u1=STAND_IN_U1, u2=STAND_IN_U2, keys=("hts8",)) -> DataFrame:
    """Per line (and snapshot date): smallest non-null MFN and column-2 AVE."""
    return snap.groupBy(*keys).agg(
        F.min(regime_ave(snap, "mfn", u1, u2)).alias("mfn_ave"),
        F.min(regime_ave(snap, "col2", u1, u2)).alias("col2_ave"),
    )


def stand_in_baseline(schedule: DataFrame, partners: DataFrame, scheme_members: DataFrame, asof="2024-01-01",
                      chapters=("99",), listed=COLUMN2_PARTNERS) -> DataFrame:
    """Applied rate per line and partner at one date.

    Column-2 partners get the column-2 AVE even when it is null; the rest get
    the smaller of MFN and best preference, skipping nulls.  The grid is built
    from per-line rates (computed before the partner cross) plus per-partner
    preferences, so the expensive AVE work is never repeated per partner.
    """
    d = to_date(asof)
    snap = drop_chapters(snapshot_at(schedule, d), chapters)
    rates = line_rates(snap).where(F.col("mfn_ave").isNotNull())
    grid = rates.crossJoin(broadcast_if_small(partner_codes(partners)))
    prefs = preference_rates(snap, scheme_members).drop("asof")
    col2_now = [iso for iso, year in listed if year <= d.year]
    out = grid.join(prefs, ["hts8", "i_iso3"], "left")
    applied = F.when(F.col("i_iso3").isin(col2_now), F.col("col2_ave")).otherwise(
        F.least("mfn_ave", "pref_ave")
    )
    return out.select("hts8", "i_iso3", "mfn_ave", "pref_ave", "col2_ave", applied.alias("applied_ave"))


# ---------------------------------------------------------------- time series of MFN rates


def mfn_by_date(schedule: DataFrame, dates, u1=STAND_IN_U1, u2=STAND_IN_U2) -> DataFrame:
    """(asof, hts8, mfn_ave): smallest non-null MFN AVE per line at each date (null if none)."""
    cal = calendar(schedule.sparkSession, dates)
    snap = snapshots(schedule, cal, "asof")
    return snap.groupBy("asof", "hts8").agg(F.min(regime_ave(snap, "mfn", u1, u2)).alias("mfn_ave"))


def annual_mfn_means(schedule: DataFrame, first_year: int = 2013, last_year: int = 2024) -> DataFrame:
    """Mean of the four quarter-start MFN AVEs per line and year."""
    dates = quarter_starts(f"{first_year}-01-01", f"{last_year}-10-01")
    q = mfn_by_date(schedule, dates)
    return q.groupBy(F.year("asof").alias("year"), "hts8").agg(
        F.avg("mfn_ave").alias("mfn_mean"), F.count("mfn_ave").alias("n_quarters")
    )


def january_mfn(schedule: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(year, hts8, mfn_ave) at January 1 of each year, non-null only."""
    dates = [_dt.date(y, 1, 1) for y in range(first_year, last_year + 1)]
    return (
        mfn_by_date(schedule, dates)
        .where(F.col("mfn_ave").isNotNull())
        .select(F.year("asof").alias("year"), "hts8", "mfn_ave")
    )


def yearly_mfn_changes(schedule: DataFrame, first_year: int = 2013, last_year: int = 2025, tol: float = 1e-12) -> DataFrame:
    """Lines whose January-first MFN AVE differs from the year before."""
    cur = january_mfn(schedule, first_year, last_year)
    prev = cur.select((F.col("year") + 1).alias("year"), "hts8", F.col("mfn_ave").alias("previous"))
    out = cur.join(prev, ["year", "hts8"]).where(F.abs(F.col("mfn_ave") - F.col("previous")) > tol)
    return out.select(
        "year", "hts8", "previous", F.col("mfn_ave").alias("current"),
        (F.col("mfn_ave") - F.col("previous")).alias("change"),
    )


# ---------------------------------------------------------------- schemes


def indicator_values(schedule: DataFrame) -> DataFrame:
    """(schedule_year, hts8, column, stem, indicator) for every set indicator cell."""
    structs = [
        F.struct(F.lit(col).alias("column"), F.lit(stem).alias("stem"), F.col(col).alias("indicator"))
        for col, stem in indicator_columns(schedule)
    ]
    out = schedule.select("schedule_year", pad_code("hts8", 8).alias("hts8"), F.inline(F.array(*structs)))
    return out.where(F.col("indicator").isNotNull())


def scheme_list(schedule: DataFrame) -> DataFrame:
    """Each indicator value with the stem holding it, whether the stem has rates, and its line count."""
    regimes = rate_regimes(schedule)
    vals = indicator_values(schedule)
    out = vals.groupBy("indicator", F.col("stem").alias("scheme")).agg(F.countDistinct("hts8").alias("n_lines"))
    return out.select("indicator", "scheme", F.col("scheme").isin(regimes).alias("has_rates"), "n_lines")


def scheme_line_counts(schedule: DataFrame, scheme_members: DataFrame, partners: DataFrame) -> DataFrame:
    """Per schedule year and indicator value: lines carrying it and known member partners."""
    vals = indicator_values(schedule)
    lines = vals.groupBy("schedule_year", "indicator").agg(F.countDistinct("hts8").alias("n_lines"))
    known = members(scheme_members).join(partner_codes(partners), "i_iso3")
    n_members = known.groupBy("indicator").agg(F.countDistinct("i_iso3").alias("n_members"))
    out = lines.join(n_members, "indicator", "left")
    return out.select("schedule_year", "indicator", "n_lines", F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"))


def unknown_scheme_members(scheme_members: DataFrame, partners: DataFrame, schedule: DataFrame) -> DataFrame:
    """Member pairs whose partner code is unknown or whose scheme no schedule line carries."""
    pairs = scheme_members.groupBy("indicator", "i_iso3").agg(F.count("*").alias("n_rows"))
    known_partners = partner_codes(partners).withColumn("_p", F.lit(True))
    known_schemes = indicator_values(schedule).select("indicator").dropDuplicates().withColumn("_s", F.lit(True))
    out = pairs.join(known_partners, "i_iso3", "left").join(known_schemes, "indicator", "left")
    out = out.select(
        "indicator", "i_iso3",
        F.col("_p").isNull().alias("unknown_partner"),
        F.col("_s").isNull().alias("unknown_scheme"),
        "n_rows",
    )
    return out.where(F.col("unknown_partner") | F.col("unknown_scheme"))


# ---------------------------------------------------------------- audits of validity intervals


def schedule_overlaps(schedule: DataFrame) -> DataFrame:
    """Pairs of rows of one year file and line whose [begin, end) intervals overlap.

    A self-join on (schedule_year, hts8): a line has a handful of rows per
    year, so the join grows linearly with the schedule.  Identical rows are
    first counted, not compared with each other: a row delivered twice
    overlaps its copy over its whole interval.
    """
    rows = with_dates(schedule).where(F.col("begin_date").isNotNull() & F.col("end_date").isNotNull())
    rows = rows.groupBy(*schedule.columns, "begin_date", "end_date").agg(F.count("*").alias("_copies"))
    rows = rows.withColumn("_rid", F.xxhash64(*[F.col(c) for c in schedule.columns]))
    a = rows.select("schedule_year", "hts8", F.col("_rid").alias("r1"), F.col("begin_date").alias("b1"), F.col("end_date").alias("e1"))
    b = rows.select("schedule_year", "hts8", F.col("_rid").alias("r2"), F.col("begin_date").alias("b2"), F.col("end_date").alias("e2"))
    pairs = a.join(b, ["schedule_year", "hts8"]).where(
        (F.col("r1") != F.col("r2"))
        & (F.col("b1") < F.col("e2"))
        & (F.col("b2") < F.col("e1"))
        & ((F.col("b1") < F.col("b2")) | ((F.col("b1") == F.col("b2")) & (F.col("r1") < F.col("r2"))))
    )
    days = F.datediff(F.least("e1", "e2"), F.greatest("b1", "b2"))
    copies = rows.where((F.col("_copies") > 1) & (F.col("begin_date") < F.col("end_date"))).select(
        "schedule_year", "hts8", F.col("begin_date").alias("b1"), F.col("begin_date").alias("b2"),
        F.datediff("end_date", "begin_date").alias("_days"),
    )
    both = pairs.select("schedule_year", "hts8", "b1", "b2", days.alias("_days")).unionByName(copies)
    return both.groupBy("schedule_year", "hts8", F.col("b1").alias("begin_1"), F.col("b2").alias("begin_2")).agg(
        F.max("_days").alias("overlap_days")
    )


def mid_quarter_changes(schedule: DataFrame) -> DataFrame:
    """Rows whose validity starts after the first day of its quarter."""
    rows = with_dates(schedule).where(F.col("begin_date").isNotNull())
    q = F.trunc("begin_date", "quarter")
    out = rows.select("schedule_year", "hts8", "begin_date", q.alias("quarter"))
    out = out.withColumn("days_late", F.datediff("begin_date", "quarter"))
    return out.where(F.col("days_late") > 0)
