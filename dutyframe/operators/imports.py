"""Import record operators: de-duplication, code repair, unit values and trade weights.

Import records are the largest input.  Every operator first keeps each
``record_id`` once (a shuffle on the unique record key, so it is balanced even
though one commodity carries a tenth of the rows) and aggregates before any
join, so joins see one row per line or per partner rather than per record.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyframe.functions.codes import hts10_text
from dutyframe.functions.dates import FIRST_VINTAGE, vintage_at
from dutyframe.operators.joins import broadcast_if_small
from dutyframe.operators.quantiles import exact_median, exact_medians

VALUE_COLUMNS = ("gen_qy1_yr", "gen_qy2_yr", "dut_val_yr", "gen_val_yr", "con_val_yr")


def records_once(imports: DataFrame) -> DataFrame:
    """Each record_id once; delivered copies are identical rows."""
    return imports.dropDuplicates(["record_id"])


def with_codes(df: DataFrame, commodity: str = "commodity") -> DataFrame:
    """Add hts10 (ten-digit text), hts8 and hs6 derived from a numeric commodity."""
    hts10 = hts10_text(commodity)
    return df.withColumn("hts10", hts10).withColumn("hts8", F.substring("hts10", 1, 8)).withColumn(
        "hs6", F.substring("hts10", 1, 6)
    )


def repaired_commodities(imports: DataFrame) -> DataFrame:
    """One row per distinct commodity with its ten-digit code, parents and record count."""
    per = imports.select("commodity", "record_id").dropDuplicates(["commodity", "record_id"])
    counted = per.groupBy("commodity").agg(F.count("*").alias("n_records"))
    return with_codes(counted).select("commodity", "hts10", "hts8", "hs6", "n_records")


def row_unit_values(imports: DataFrame) -> DataFrame:
    """Dutiable value per unit of each quantity, per record with a positive dutiable value."""
    rows = records_once(imports.select("record_id", "year", "commodity", "gen_qy1_yr", "gen_qy2_yr", "dut_val_yr"))
    rows = with_codes(rows.where(F.col("dut_val_yr") > 0))
    return rows.select(
        "record_id",
        "year",
        "hts8",
        F.when(F.col("gen_qy1_yr") > 0, F.col("dut_val_yr") / F.col("gen_qy1_yr")).alias("uv_q1"),
        F.when(F.col("gen_qy2_yr") > 0, F.col("dut_val_yr") / F.col("gen_qy2_yr")).alias("uv_q2"),
    )


def window_unit_values(imports: DataFrame, start_year: int, n_years: int = 3) -> DataFrame:
    """Row unit values of the records in ``start_year .. start_year + n_years - 1``."""
    years = list(range(start_year, start_year + n_years))
    return row_unit_values(imports.where(F.col("year").isin(years)))


def median_unit_values(imports: DataFrame, start_year: int = 2010, n_years: int = 3) -> DataFrame:
    """Exact pooled median unit value per HTS8 line and quantity slot over the window.

    Both slots and the record count come from one stacked pass over the
    records, so the import table is scanned and de-duplicated once.
    """
    rows = window_unit_values(imports, start_year, n_years)
    return exact_medians(
        rows, ["hts8"], {"uv_q1": "median_uv_q1", "uv_q2": "median_uv_q2"}, count_alias="n_records"
    ).select("hts8", "median_uv_q1", "median_uv_q2", F.col("n_records").cast("long").alias("n_records"))


def approx_median_unit_values(
    imports: DataFrame, start_year: int = 2010, n_years: int = 3, accuracy: int = 10000
) -> DataFrame:
    """Approximate pooled medians from mergeable quantile sketches (rank error about n/accuracy)."""
    rows = window_unit_values(imports, start_year, n_years)
    return rows.groupBy("hts8").agg(
        F.percentile_approx("uv_q1", 0.5, accuracy).alias("approx_uv_q1"),
        F.percentile_approx("uv_q2", 0.5, accuracy).alias("approx_uv_q2"),
        F.count("*").alias("n_records"),
    )


def line_values(imports: DataFrame, years=None, value: str = "gen_val_yr") -> DataFrame:
    """v8: positive import value summed per (year, hts8, hs6), each record once."""
    rows = imports.select("record_id", "year", "commodity", value)
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    rows = with_codes(records_once(rows).where(F.col(value) > 0))
    return rows.groupBy("year", "hts8", "hs6").agg(F.sum(value).alias("v8"))


def mean_annual_imports(imports: DataFrame, years=range(2010, 2025), value: str = "gen_val_yr") -> DataFrame:
    """Mean of the yearly line value over the years the line appears in."""
    v8 = line_values(imports, years, value)
    return v8.groupBy("hts8").agg(F.avg("v8").alias("w8_main"), F.count("*").alias("n_years"))


def trade_weights(imports: DataFrame, years=(2012,), value: str = "gen_val_yr") -> DataFrame:
    """Each HTS8 line's share of its HS6 group's mean annual import value.

    The window runs over one row per line, so its groups are bounded by the
    product code space, not by the record count.
    """
    v8 = line_values(imports, years, value)
    w8 = v8.groupBy("hs6", "hts8").agg(F.avg("v8").alias("w8_main"))
    g = Window.partitionBy("hs6")
    return (
        w8.withColumn("n_h8", F.count("*").over(g))
        .withColumn("w6", F.sum("w8_main").over(g))
        .withColumn("s_h8_in_h6", F.when(F.col("w6") > 0, F.col("w8_main") / F.col("w6")))
        .select("hs6", "hts8", "n_h8", "s_h8_in_h6", "w8_main", "w6")
    )


def lines_per_hs6(weights: DataFrame) -> DataFrame:
    """Minimum, exact median and maximum count of HTS8 lines per HS6 group."""
    per = weights.groupBy("hs6").agg(F.countDistinct("hts8").alias("n_lines"))
    stats = per.agg(
        F.count("*").alias("n_hs6"), F.min("n_lines").alias("min_lines"), F.max("n_lines").alias("max_lines")
    )
    med = exact_median(per, [], "n_lines", "median_lines")
    return stats.crossJoin(med).select(
        "n_hs6", "min_lines", F.col("median_lines").cast("double").alias("median_lines"), "max_lines"
    )


def partner_year_totals(imports: DataFrame, partners: DataFrame) -> DataFrame:
    """Import value per (year, i_iso3); unknown or unmatched partners fall to i_iso3 null.

    Records are summed per (year, cty_code) before the partner lookup, so the
    join sees one row per partner code and year.  The partner table is a
    dimension keyed by partner code; it is broadcast after a size check.
    """
    rows = records_once(imports.select("record_id", "year", "cty_code", "gen_val_yr", "con_val_yr", "dut_val_yr"))
    per_code = rows.groupBy("year", "cty_code").agg(
        F.count("*").alias("n_records"),
        F.sum("gen_val_yr").alias("gen_val"),
        F.sum("con_val_yr").alias("con_val"),
        F.sum("dut_val_yr").alias("dut_val"),
    )
    dim = partners.select("cty_code", "i_iso3").where(F.col("cty_code").isNotNull()).dropDuplicates(["cty_code"])
    joined = per_code.join(broadcast_if_small(dim), "cty_code", "left")
    return joined.groupBy("year", "i_iso3").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("gen_val").alias("gen_val"),
        F.sum("con_val").alias("con_val"),
        F.sum("dut_val").alias("dut_val"),
    )


def imports_in_base_codes(imports: DataFrame, partners: DataFrame, shares: DataFrame) -> DataFrame:
    """Import value per year, partner and HS6 code, restated in HS2012 codes.

    A record carries codes of its year's edition.  Later editions' values are divided over the HS2012
    codes by ``shares``; values whose code has no link fall to hs6 null, unknown partners to i_iso3 null.
    """
    rows = imports.select("record_id", "year", "commodity", "cty_code", "gen_val_yr").where(F.col("gen_val_yr").isNotNull())
    per_code = with_codes(records_once(rows)).groupBy("year", "cty_code", "hs6").agg(F.sum("gen_val_yr").alias("value"))
    dim = partners.select("cty_code", "i_iso3").where(F.col("cty_code").isNotNull()).dropDuplicates(["cty_code"])
    known = per_code.join(broadcast_if_small(dim), "cty_code", "left").withColumn(
        "hs_version", vintage_at(F.make_date("year", F.lit(1), F.lit(1)))
    )
    links = shares.where(F.col("hs_version") != FIRST_VINTAGE).withColumnRenamed("hs6_from", "hs6")
    linked = known.join(links, ["hs_version", "hs6"], "left")
    target = F.when(F.col("hs_version") == FIRST_VINTAGE, F.col("hs6")).otherwise(F.col("hs6_to"))
    return linked.groupBy("year", "i_iso3", target.alias("hs6")).agg(
        F.sum(F.col("value") * F.coalesce("share", F.lit(1.0))).alias("value")
    )


def top_partners(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest partners by general import value in each year."""
    ranked = totals.where(F.col("i_iso3").isNotNull() & F.col("gen_val").isNotNull()).withColumn(
        "partner_rank",
        F.row_number().over(Window.partitionBy("year").orderBy(F.col("gen_val").desc(), F.col("i_iso3").asc())),
    )
    return ranked.where(F.col("partner_rank") <= k).select(
        "year", F.col("partner_rank").cast("int"), "i_iso3", F.col("gen_val").alias("value")
    )


def late_and_repeated(imports: DataFrame, grace_days: int = 90) -> DataFrame:
    """Per year: records, records whose first delivery came after period end + grace, repeats, late value."""
    per = imports.groupBy("record_id").agg(
        F.first("year").alias("year"),
        F.first("month").alias("month"),
        F.first("gen_val_yr", ignorenulls=True).alias("gen_val_yr"),
        F.min("received_at").alias("first_received"),
        F.count("*").alias("n_rows"),
    )
    period_end = F.add_months(F.make_date(F.col("year"), F.col("month"), F.lit(1)), 1)
    late = F.col("first_received") > F.date_add(period_end, grace_days).cast("timestamp")
    return per.groupBy("year").agg(
        F.count("*").alias("n_records"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("n_rows") > 1, 1)).alias("n_repeated"),
        F.coalesce(F.sum(F.when(late, F.col("gen_val_yr"))), F.lit(0.0)).alias("late_value"),
    )


def approx_partners_per_line(imports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct partner codes per (year, hts8); record count exact.

    The sketches grow with the partners they have seen, so a task can hold those of many lines.
    """
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    rows = with_codes(records_once(imports.select("record_id", "year", "commodity", "cty_code")))
    return rows.groupBy("year", "hts8").agg(F.hll_sketch_agg("cty_code", lg_k).alias("partners"), F.count("*").alias("n_records")).select(
        "year", "hts8", F.hll_sketch_estimate("partners").alias("approx_partners"), "n_records")


def approx_value_quantiles(imports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median and 90th percentile of record value per (year, hs6)."""
    rows = with_codes(records_once(imports.select("record_id", "year", "commodity", "gen_val_yr")))
    rows = rows.where(F.col("gen_val_yr").isNotNull())
    return rows.groupBy("year", "hs6").agg(
        F.percentile_approx("gen_val_yr", 0.5, accuracy).alias("p50"),
        F.percentile_approx("gen_val_yr", 0.9, accuracy).alias("p90"),
        F.count("*").alias("n_values"),
    )


def latest_records(imports: DataFrame) -> DataFrame:
    """One current row per record_id: the delivery with the latest received_at."""
    cols = [c for c in imports.columns if c != "record_id"]
    latest = imports.groupBy("record_id").agg(F.max_by(F.struct(*cols), "received_at").alias("_r"))
    return latest.select("record_id", "_r.*")


def clean_records(imports: DataFrame) -> DataFrame:
    """Latest delivery per record with ten-digit code and parents, in the published column order."""
    return with_codes(latest_records(imports)).select(
        "record_id", "year", "month", "hts10", "hts8", "hs6", "cty_code",
        "gen_qy1_yr", "gen_qy2_yr", "dut_val_yr", "gen_val_yr", "con_val_yr", "received_at",
    )


# Size parameter of the stored sketches: a rank is off by about 0.2 % of the values, far below 1 %.
SKETCH_K = 2000


def yearly_unit_value_summaries(imports: DataFrame, first_year: int = 2010, last_year: int = 2024) -> DataFrame:
    """One row per (year, hts8): the record count and a mergeable quantile sketch of each unit value.

    Sketches have a bounded size, so a summary of all years stays small however many records there are.
    """
    rows = row_unit_values(imports.where(F.col("year").between(first_year, last_year)))
    return rows.groupBy("year", "hts8").agg(
        F.count("*").alias("n_records"), F.count("uv_q1").alias("n_q1"), F.count("uv_q2").alias("n_q2"),
        F.kll_sketch_agg_double("uv_q1", SKETCH_K).alias("sketch_q1"), F.kll_sketch_agg_double("uv_q2", SKETCH_K).alias("sketch_q2"))


def unit_values_by_run(summaries: DataFrame) -> DataFrame:
    """Typical unit values per line for every run of years, from the yearly summaries alone.

    Each value's rank lies within 1 % of the middle of the run's values; a line without values has null.
    """
    years = summaries.select("year").dropDuplicates()
    runs = years.select(F.col("year").alias("first_year")).join(F.broadcast(years.select(F.col("year").alias("last_year"))), F.col("first_year") <= F.col("last_year"))
    rows = summaries.join(F.broadcast(runs), F.col("year").between(F.col("first_year"), F.col("last_year")))
    merged = rows.groupBy("first_year", "last_year", "hts8").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_q1").alias("n_q1"), F.sum("n_q2").alias("n_q2"),
        F.kll_merge_agg_double("sketch_q1", SKETCH_K).alias("sketch_q1"), F.kll_merge_agg_double("sketch_q2", SKETCH_K).alias("sketch_q2"))
    middle = lambda q: F.when(F.col(f"n_{q}") > 0, F.kll_sketch_get_quantile_double(f"sketch_{q}", F.lit(0.5))).alias(f"approx_uv_{q}")
    return merged.select("first_year", "last_year", "hts8", "n_records", middle("q1"), middle("q2"))
