"""Monitored trade interventions: stacking extracts, screening, quarter coverage
and the products they list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.functions.codes import normalize_code
from dutyframe.functions.dates import date_to_serial, parse_iso_date, serial_to_date
from dutyframe.operators.measures import explode_quarters

# Titles of state acts that are not tariff interventions of interest (matched
# case-sensitively as substrings).
EXCLUDED_TITLE_PHRASES = (
    "Reclassification",
    "GSP",
    "Generalized System of Preferences",
    "Import tariff changes in",
    "Termination of trade preferences for India and Turkiye",
    "Government to suspend import duties on baby formula",
    "The U.S. Administration supports revocation of the Most-Favoured-Nation tariff treatment for Russia",
)
OPEN_TO_ALL = "all"
COVERAGE_CUTOFF = "2025-06-30"

# Columns of an intervention extract after tidying, with their types.
EXTRACT_COLUMNS = {
    "intervention_id": "bigint", "intervention_url": "string",
    "state_act_id": "bigint", "state_act_url": "string", "state_act_title": "string",
    "evaluation": "string", "implementing_jurisdictions": "string", "implementation_level": "string",
    "eligible_firm": "string", "intervention_type": "string", "mast_chapter": "string",
    "affected_sectors": "string", "affected_products": "string", "affected_jurisdictions": "string",
    "is_horizontal": "boolean", "date_announced": "date", "date_implemented": "date", "date_removed": "date",
    "is_in_force": "int",
}

SCREENED_COLUMNS = (
    "intervention_id", "state_act_id", "state_act_title", "eligible_firm",
    "date_implemented", "date_removed", "duration", "source_file",
)


def tidy_name(heading: str) -> str:
    """A heading as a column name: lower case, white space as single underscores."""
    return "_".join(heading.lower().split())


def _typed(name: str, kind: str) -> Column:
    text = F.when(F.col(name) != "", F.col(name))
    if kind == "string":
        return text
    return parse_iso_date(text) if kind == "date" else F.trim(text).try_cast(kind)


def stack_extracts(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Stack every CSV extract of a folder and its subfolders into one typed table.

    Columns are matched by their tidied headings; one that a file lacks is null there, and columns
    beyond ``EXTRACT_COLUMNS`` follow as text.  Empty text, and dates or numbers that cannot be read, are null.  ``source_file`` is the 1-based position of
    the file in path order.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    paths = sorted(row.path for row in listing.load(folder).select("path").collect())
    if not paths:
        raise FileNotFoundError(f"no extract like {pattern} in {folder}")
    parts = []
    for number, path in enumerate(paths, start=1):
        raw = spark.read.csv(path, header=True, escape='"', multiLine=True)
        raw = raw.toDF(*map(tidy_name, raw.columns))
        found = [_typed(c, kind).alias(c) if c in raw.columns else F.lit(None).cast(kind).alias(c)
                 for c, kind in EXTRACT_COLUMNS.items()]
        further = [_typed(c, "string").alias(c) for c in raw.columns if c not in EXTRACT_COLUMNS]
        parts.append(raw.select(*found, F.lit(number).alias("source_file"), *further))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _has_phrase(col, phrases) -> F.Column:
    return reduce(lambda a, b: a | b, [col.contains(p) for p in phrases], F.lit(False))


def with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("duration", F.datediff("date_removed", "date_implemented"))


def screen_interventions(df: DataFrame, phrases=EXCLUDED_TITLE_PHRASES, min_days: int = 1) -> DataFrame:
    """Keep rows open to all firms whose title is set, names no excluded phrase,
    and that were not removed within ``min_days`` of implementation."""
    rows = with_duration(df)
    keep = (
        (F.col("eligible_firm") == OPEN_TO_ALL)
        & F.col("state_act_title").isNotNull()
        & ~_has_phrase(F.col("state_act_title"), phrases)
        & (F.col("duration").isNull() | (F.col("duration") >= min_days))
    )
    return rows.where(keep).select(*SCREENED_COLUMNS)


def intervention_quarters(df: DataFrame, cutoff: str = COVERAGE_CUTOFF) -> DataFrame:
    """Interventions in force per implementing jurisdiction and quarter, weighted by quarter share."""
    rows = df.where(F.col("eligible_firm") == OPEN_TO_ALL)
    span = rows.groupBy("intervention_id").agg(
        F.min("date_implemented").alias("start_date"),
        F.when(F.count_if(F.col("date_removed").isNull()) > 0, F.lit(None).cast("date"))
        .otherwise(F.max("date_removed")).alias("end_date"),
    )
    juris = rows.select("intervention_id", "implementing_jurisdictions").dropDuplicates()
    q = explode_quarters(span, cutoff).join(juris, "intervention_id")
    return q.groupBy("implementing_jurisdictions", "quarter").agg(
        F.count_distinct("intervention_id").alias("n_interventions"),
        F.sum("frac_of_quarter").alias("coverage"),
    )


def intervention_products(df: DataFrame) -> DataFrame:
    """Per listed HS6 code: distinct interventions listing it and the first implementation date."""
    pieces = df.select(
        "intervention_id", "date_implemented", F.explode(F.split("affected_products", ",")).alias("_p")
    )
    codes = pieces.withColumn("hs6", normalize_code(F.trim("_p"), 6)).where(F.col("hs6").isNotNull())
    return codes.groupBy("hs6").agg(
        F.count_distinct("intervention_id").alias("n_interventions"),
        F.min("date_implemented").alias("first_implemented"),
    )


def convert_serial_dates(df: DataFrame, columns: dict) -> DataFrame:
    """Add calendar dates for spreadsheet day-serial columns: ``columns`` maps serial -> output."""
    for serial, out in columns.items():
        df = df.withColumn(out, serial_to_date(F.col(serial)))
    return df


def to_serials(df: DataFrame, columns: dict) -> DataFrame:
    """Add spreadsheet day serials for date columns: ``columns`` maps date -> output."""
    for date, out in columns.items():
        df = df.withColumn(out, date_to_serial(F.col(date)).cast("int"))
    return df
