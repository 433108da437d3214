"""Product codes cited in published notice texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dotted HTS8 code dddd.dd.dd that touches no other digit.
DOTTED_HTS8 = r"(?<![0-9])([0-9]{4}\.[0-9]{2}\.[0-9]{2})(?![0-9])"
EXCLUDED_CHAPTERS = ("99",)


def notice_codes(notices: DataFrame, keep=("doc_id",)) -> DataFrame:
    """Distinct (doc_id, hts8) of every dotted code in the text; chapter 99 dropped.

    ``keep`` lists the notice columns carried along (``published`` for the
    first-citation queries).
    """
    found = notices.select(*keep, F.explode(F.regexp_extract_all("text", F.lit(DOTTED_HTS8), 1)).alias("_c"))
    codes = found.withColumn("hts8", F.regexp_replace("_c", r"\.", "")).drop("_c")
    codes = codes.where(~F.substring("hts8", 1, 2).isin(list(EXCLUDED_CHAPTERS)))
    return codes.dropDuplicates()


def notice_code_lists(notices: DataFrame) -> DataFrame:
    """Per notice: the number of cited codes and the ``hs8: a, b, ...`` scope string."""
    codes = notice_codes(notices)
    per = codes.groupBy("doc_id").agg(F.sort_array(F.collect_set("hts8")).alias("_codes"))
    return per.select(
        "doc_id", F.size("_codes").cast("long").alias("n_codes"),
        F.concat(F.lit("hs8: "), F.array_join("_codes", ", ")).alias("scope"),
    )


def first_citations(codes: DataFrame) -> DataFrame:
    """Per code: the first citing notice in (published, doc_id) order and the citing-notice count.

    ``codes`` holds one row per (doc_id, hts8), so a plain count counts notices;
    that keeps the aggregate valid in a streaming query too.
    """
    per = codes.groupBy("hts8").agg(
        F.min(F.struct("published", "doc_id")).alias("_first"), F.count("*").alias("n_docs")
    )
    return per.select(
        "hts8", F.col("_first.doc_id").alias("first_doc_id"), F.col("_first.published").alias("first_published"), "n_docs"
    )


def new_notice_codes(notices: DataFrame) -> DataFrame:
    """(doc_id, published, hts8) where the notice is the first to cite the code."""
    first = first_citations(notice_codes(notices, keep=("doc_id", "published")))
    return first.select(
        F.col("first_doc_id").alias("doc_id"), F.col("first_published").alias("published"), "hts8"
    )


def cited_value_by_year(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Import value per year against the value on lines cited by notices published by year end.

    ``lines`` holds (year, hts8, value) summed per line; ``codes`` holds
    (hts8, published).  Only the first citation date of a code matters.
    """
    first = codes.groupBy("hts8").agg(F.min("published").alias("_first"))
    joined = lines.join(first, "hts8", "left")
    cited = F.col("_first") <= F.make_date(F.col("year"), F.lit(12), F.lit(31))
    out = joined.groupBy("year").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"),
        F.coalesce(F.sum(F.when(cited, F.col("value"))), F.lit(0.0)).alias("cited_value"),
    )
    return out.withColumn(
        "share", F.when(F.col("total_value") != 0, F.col("cited_value") / F.col("total_value"))
    )


# A dotted code as scanning may leave it: it may touch other digits.
SCANNED_HTS8 = r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}"


def _one_digit_masks(code: str):
    """The code eight times, each time with another digit hidden."""
    return F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.overlay(F.col(code), F.lit("_"), i))


def scanned_codes(notices: DataFrame, valid: DataFrame) -> DataFrame:
    """Codes in scanned notices, with misread digits led back to the valid codes (``hts8``) they can stand for.

    One row per notice and code as read: ``status`` is valid, repaired (exactly one valid code
    differs in a single digit; it becomes ``hts8``), ambiguous (several do) or unknown.  Every
    valid code is filed under its eight masks, so a misread code finds its neighbours by equal
    keys.  Each distinct code is looked up once, however many notices hold it.
    """
    found = notices.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(SCANNED_HTS8), 0)).alias("_c"))
    read = found.select("doc_id", F.regexp_replace("_c", r"\.", "").alias("read_code")).dropDuplicates()
    read = read.where(~F.substring("read_code", 1, 2).isin(list(EXCLUDED_CHAPTERS)))
    valid = valid.select("hts8").dropDuplicates()
    misread = read.select("read_code").dropDuplicates().join(valid, F.col("read_code") == F.col("hts8"), "left_anti")
    near = misread.select("read_code", F.explode(_one_digit_masks("read_code")).alias("mask")).join(
        valid.select("hts8", F.explode(_one_digit_masks("hts8")).alias("mask")), "mask", "left")
    looked_up = near.groupBy("read_code").agg(F.count("hts8").alias("n_candidates"), F.min("hts8").alias("hts8"))
    status = F.when(F.col("n_candidates").isNull(), "valid").when(F.col("n_candidates") == 0, "unknown").when(
        F.col("n_candidates") == 1, "repaired").otherwise("ambiguous")
    return read.join(looked_up, "read_code", "left").select(
        "doc_id", "read_code", status.alias("status"),
        F.when(F.col("n_candidates").isNull(), F.col("read_code")).when(F.col("n_candidates") == 1, F.col("hts8")).alias("hts8"),
        F.coalesce("n_candidates", F.lit(0).cast("long")).alias("n_candidates"))
