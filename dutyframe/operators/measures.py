"""Hand-coded policy measures: tidying, scope parsing, partner lists, quarter
proration, restatement in code vintages and the surcharge/override reductions.

A measure row says: these partners, these products (a scope string), from a
start date to an end date, a program, an effect (adjust, exemption,
override) and a rate.  The jobs expand rows into (partner, HTS8 line, quarter)
contributions with set-based joins: scopes and partners are exploded with
``split``/``explode``, ranges with ``sequence``, and product codes are carried
between vintages by joining to a precomposed bridge of concordance paths.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyframe.functions.codes import normalize_code
from dutyframe.functions.dates import parse_iso_date, vintage_at
from dutyframe.functions.text import parse_decimal, squeeze, strip, unify_dashes
from dutyframe.operators.concordance import bridge_paths, clean_tree
from dutyframe.operators.joins import broadcast_if_small, merged, spread, spread_join

CUTOFF = "2025-06-30"
WILDCARDS = ("all", "all products", "all tariff lines")
VINTAGE_DEFAULT_SWITCH = "2022-01-01"
LATEST_VINTAGE = "HS2022"
DEFAULT_VINTAGE_BEFORE_SWITCH = "HS2017"
# Declared vintage -> vintage in force at the start date: the restatements an
# HS6 scope may take in the narrow reading (the same vintage, or back to an older one).
ANCHOR_STEPS = (
    ("HS2017", "HS2012"),
    ("HS2022", "HS2012"),
    ("HS2017", "HS2017"),
    ("HS2022", "HS2017"),
    ("HS2022", "HS2022"),
)
# Ranges are expanded in chunks of this many codes so that one long range is
# spread over many tasks.
RANGE_CHUNK = 4096

MEASURE_COLUMNS = (
    "id", "partners", "start_date", "end_date", "program", "effect",
    "rate_type", "rate_value", "hs_revision", "hs_scope_1", "hs_scope_2",
)


# ---------------------------------------------------------------- tidy


def with_clean_headers(raw: DataFrame) -> DataFrame:
    """Columns named as in a typed table: ``Start Date`` and ``start-date`` become ``start_date``.

    A name that comes up again gets a number (``notes``, ``notes_2``); the first keeps the plain one.
    """
    names = []
    for header in raw.columns:
        name = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_") or "column"
        number, free = 1, name
        while free in names:
            number += 1
            free = f"{name}_{number}"
        names.append(free)
    return raw.toDF(*names)


def declared_revision(c) -> Column:
    r = F.upper(strip(c))
    return F.when(r != "", r)


def tidy_measures(raw: DataFrame) -> DataFrame:
    """Typed measures: lower-case trimmed program/effect/rate_type, upper-case
    revision (null when blank), ISO dates and decimal rates (null when bad).
    Headers may be as typed in the sheet."""
    return with_clean_headers(raw).select(
        "id",
        "partners",
        parse_iso_date("start_date").alias("start_date"),
        parse_iso_date("end_date").alias("end_date"),
        F.lower(strip("program")).alias("program"),
        F.lower(strip("effect")).alias("effect"),
        F.lower(strip("rate_type")).alias("rate_type"),
        parse_decimal("rate_value").alias("rate_value"),
        declared_revision("hs_revision").alias("hs_revision"),
        "hs_scope_1",
        "hs_scope_2",
    )


def unparsed_values(raw: DataFrame) -> DataFrame:
    """Rows whose start date, end date or rate was given but did not parse."""
    def bad(text, parsed):
        return F.col(text).isNotNull() & (strip(text) != "") & parsed.isNull()

    flags = with_clean_headers(raw).select(
        "id", "start_date", "end_date", "rate_value",
        bad("start_date", parse_iso_date("start_date")).alias("bad_start"),
        bad("end_date", parse_iso_date("end_date")).alias("bad_end"),
        bad("rate_value", parse_decimal("rate_value")).alias("bad_rate"),
    )
    return flags.where(F.col("bad_start") | F.col("bad_end") | F.col("bad_rate"))


def with_vintages(tidy: DataFrame) -> DataFrame:
    """Add anchor_vintage (declared, or defaulted from the start date) and start_vintage."""
    switch = F.lit(VINTAGE_DEFAULT_SWITCH).cast("date")
    default = F.when(F.col("start_date") >= switch, F.lit(LATEST_VINTAGE)).otherwise(
        F.lit(DEFAULT_VINTAGE_BEFORE_SWITCH)
    )
    return tidy.withColumn("anchor_vintage", F.coalesce(F.col("hs_revision"), default)).withColumn(
        "start_vintage", vintage_at("start_date")
    )


def measure_vintages(raw: DataFrame) -> DataFrame:
    """Declared, anchor and start-date vintage of each measure row, and whether they conflict."""
    v = with_vintages(tidy_measures(raw))
    switch = F.lit(VINTAGE_DEFAULT_SWITCH).cast("date")
    conflict = F.coalesce((F.col("start_date") >= switch) & (F.col("anchor_vintage") != LATEST_VINTAGE), F.lit(False))
    return v.select(
        "id", "start_date", F.col("hs_revision").alias("declared"), "anchor_vintage", "start_vintage",
        conflict.alias("conflict"),
    )


# ---------------------------------------------------------------- scopes


def _scope_struct(c: str) -> Column:
    s = unify_dashes(F.col(c))
    blank = s.isNull() | (strip(s) == "")
    is_all = F.lower(squeeze(s)).isin(list(WILDCARDS))
    level = F.when(s.rlike(r"^\s*hs6\s*:"), F.lit("hs6")).otherwise(F.lit("hts8"))
    body = F.regexp_replace(s, r"^\s*hs(6|8)\s*:\s*", "")
    return F.struct(
        F.lit(c).alias("scope_column"),
        blank.alias("blank"),
        is_all.alias("is_all"),
        level.alias("level"),
        F.split(body, r"\s*[,;]\s*").alias("items"),
    )


def scope_items(df: DataFrame, scope_cols=("hs_scope_1", "hs_scope_2")) -> DataFrame:
    """One row per non-blank scope item (or one wildcard row) of every input row.

    Adds ``scope_column``, ``level`` ('hs6', 'hts8' or 'ALL') and ``item`` (trimmed).
    """
    scopes = df.withColumn("_scope", F.explode(F.array(*[_scope_struct(c) for c in scope_cols])))
    scopes = scopes.where(~F.col("_scope.blank"))
    wild = scopes.where(F.col("_scope.is_all")).select(
        "*", F.col("_scope.scope_column").alias("scope_column"), F.lit("ALL").alias("level"),
        F.lit(None).cast("string").alias("item"),
    )
    listed = scopes.where(~F.col("_scope.is_all")).select(
        "*", F.col("_scope.scope_column").alias("scope_column"), F.col("_scope.level").alias("level"),
        F.explode(F.col("_scope.items")).alias("item"),
    )
    listed = listed.withColumn("item", strip("item")).where(F.col("item") != "")
    return wild.unionByName(listed).drop("_scope")


def _range_parts(item: Column):
    lo = F.regexp_extract(item, r"^([0-9]+)", 1)
    hi = F.regexp_extract(item, r"([0-9]+)$", 1)
    return lo, hi


def range_width_mismatch(item: Column) -> Column:
    """True for a range item whose two end digit runs differ in width."""
    lo, hi = _range_parts(item)
    return item.contains("-") & (lo != "") & (hi != "") & (F.length(lo) != F.length(hi))


def expand_items(items: DataFrame) -> DataFrame:
    """Scope items to codes: ranges become every code between their ends (either
    direction), zero-padded to the ends' width; plain items keep their digits.

    Adds ``code``; wildcard rows keep a null code.  Bad ranges give nothing.
    """
    item = F.col("item")
    lo, hi = _range_parts(item)
    ranged = items.where((F.col("level") != "ALL") & item.contains("-"))
    ranged = ranged.withColumn("_lo_s", lo).withColumn("_hi_s", hi).where(
        (F.col("_lo_s") != "") & (F.col("_hi_s") != "") & (F.length("_lo_s") == F.length("_hi_s"))
    )
    ranged = (
        ranged.withColumn("_w", F.length("_lo_s"))
        .withColumn("_lo", F.expr("try_cast(_lo_s as bigint)"))
        .withColumn("_hi", F.expr("try_cast(_hi_s as bigint)"))
        .where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull())
        .withColumn("_dir", F.when(F.col("_hi") >= F.col("_lo"), F.lit(1)).otherwise(F.lit(-1)).cast("bigint"))
        .withColumn("_n", F.abs(F.col("_hi") - F.col("_lo")) + 1)
    )
    chunk = F.lit(RANGE_CHUNK).cast("bigint")
    chunks = ranged.withColumn(
        "_k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk).cast("bigint")))
    )
    # Spread the chunks of long ranges over tasks before generating codes.
    chunks = spread(chunks, "id", "_k")
    first = F.col("_lo") + F.col("_dir") * F.col("_k") * chunk
    last = F.col("_lo") + F.col("_dir") * F.least((F.col("_k") + 1) * chunk - 1, F.col("_n") - 1)
    codes = chunks.withColumn("_c", F.explode(F.sequence(first, last, F.col("_dir"))))
    codes = codes.withColumn("code", F.lpad(F.col("_c").cast("string"), F.col("_w"), "0")).drop(
        "_lo_s", "_hi_s", "_w", "_lo", "_hi", "_dir", "_n", "_k", "_c"
    )
    plain = items.where((F.col("level") != "ALL") & ~item.contains("-")).withColumn(
        "code", F.regexp_replace(item, r"[^0-9]", "")
    ).where(F.col("code") != "")
    wild = items.where(F.col("level") == "ALL").withColumn("code", F.lit(None).cast("string"))
    return plain.unionByName(codes).unionByName(wild)


def measure_scope_codes(raw: DataFrame) -> DataFrame:
    """Distinct (id, level, code) of every measure's two scope strings."""
    codes = expand_items(scope_items(raw.select("id", "hs_scope_1", "hs_scope_2")))
    return spread(codes.select("id", "level", "code"), "id", "code").dropDuplicates()


def range_errors(raw: DataFrame) -> DataFrame:
    """Range items whose ends differ in width, with the row id and the scope column."""
    items = scope_items(raw.select("id", "hs_scope_1", "hs_scope_2"))
    return items.where((F.col("level") != "ALL") & range_width_mismatch(F.col("item"))).select(
        "id", "scope_column", "item"
    )


def scope_errors(raw: DataFrame) -> DataFrame:
    """Per measure row, flags for bad ranges, impossible revisions, missing starts and bad rates."""
    def row_has_bad_range(c: str) -> Column:
        s = unify_dashes(F.col(c))
        body = F.regexp_replace(s, r"^\s*hs(6|8)\s*:\s*", "")
        items = F.transform(F.split(body, r"\s*[,;]\s*"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
        not_all = ~F.coalesce(F.lower(squeeze(s)).isin(list(WILDCARDS)), F.lit(False))
        return F.coalesce(not_all & F.exists(items, range_width_mismatch), F.lit(False))

    start = parse_iso_date("start_date")
    rev = declared_revision("hs_revision")
    switch = F.lit(VINTAGE_DEFAULT_SWITCH).cast("date")
    flags = raw.select(
        "id",
        F.col("start_date").alias("start_text"),
        (row_has_bad_range("hs_scope_1") | row_has_bad_range("hs_scope_2")).alias("bad_range"),
        F.coalesce(rev.isNotNull() & (rev != LATEST_VINTAGE) & (start >= switch), F.lit(False)).alias("bad_revision"),
        start.isNull().alias("no_start"),
        F.coalesce(parse_decimal("rate_value").isNull(), F.lit(True)).alias("bad_rate"),
    )
    return flags.where(F.col("bad_range") | F.col("bad_revision") | F.col("no_start") | F.col("bad_rate"))


# ---------------------------------------------------------------- partners


def partner_names(partners: Column) -> Column:
    """Array of partner names: squeezed list split on ',' or ';', pieces trimmed and squeezed."""
    pieces = F.split(squeeze(partners), r"\s*[,;]\s*")
    return F.transform(pieces, lambda p: F.trim(F.regexp_replace(p, r"\s+", " ")))


def split_partners(df: DataFrame, keep_empty: bool = True, col: str = "partners") -> DataFrame:
    """One row per partner name; empty pieces and blank lists give a null partner
    (``keep_empty``) or nothing."""
    names = partner_names(F.col(col))
    if keep_empty:
        out = df.withColumn("partner", F.explode_outer(names))
        return out.withColumn("partner", F.when(F.col("partner") != "", F.col("partner")))
    out = df.withColumn("partner", F.explode(names))
    return out.where(F.col("partner").isNotNull() & (F.col("partner") != ""))


def measure_partners(raw: DataFrame) -> DataFrame:
    """Distinct (id, partner) with null partners for empty pieces and blank lists."""
    return split_partners(raw.select("id", "partners")).select("id", "partner").dropDuplicates()


def name_key(c) -> Column:
    return F.lower(squeeze(c))


def partner_name_index(partners: DataFrame) -> DataFrame:
    """(name_key, i_iso3) of partner rows with an ISO3 code: the lookup for names.

    A dimension (one row per partner code), broadcast after a size check.
    """
    dim = partners.where(F.col("i_iso3").isNotNull()).select(name_key("i_name").alias("name_key"), "i_iso3")
    return dim.groupBy("name_key").agg(F.min("i_iso3").alias("i_iso3"))


def resolve_partner_names(df: DataFrame, partners: DataFrame, col: str = "partner") -> DataFrame:
    """Attach i_iso3 to a partner-name column (null when nothing matches)."""
    idx = broadcast_if_small(partner_name_index(partners))
    return df.withColumn("name_key", name_key(col)).join(idx, "name_key", "left").drop("name_key")


def resolved_measure_partners(raw: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct (id, partner, i_iso3) for every named partner of every measure."""
    names = split_partners(raw.select("id", "partners"), keep_empty=False).select("id", "partner").dropDuplicates()
    return resolve_partner_names(names, partners).select("id", "partner", "i_iso3")


def unmatched_partner_names(resolved: DataFrame) -> DataFrame:
    """Partner names that matched no partner, with how many measures use them."""
    return resolved.where(F.col("i_iso3").isNull()).groupBy("partner").agg(F.count("*").alias("n_measures"))


# ---------------------------------------------------------------- quarters


def explode_quarters(df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row per quarter overlapping [start_date, e), e = end_date clipped to cutoff + 1 day.

    Adds quarter, overlap_days, quarter_days and frac_of_quarter.  Empty and
    reversed intervals are filtered before the stepped ``sequence``.
    """
    clip = F.date_add(F.lit(cutoff).cast("date"), 1)
    e = F.least(F.coalesce(F.col("end_date"), clip), clip)
    rows = df.where(F.col("start_date").isNotNull()).withColumn("_e", e).where(F.col("start_date") < F.col("_e"))
    qs = F.sequence(
        F.trunc("start_date", "quarter"), F.trunc(F.date_sub(F.col("_e"), 1), "quarter"), F.expr("interval 3 months")
    )
    rows = rows.withColumn("quarter", F.explode(qs))
    nxt = F.add_months("quarter", 3)
    rows = (
        rows.withColumn("overlap_days", F.datediff(F.least("_e", nxt), F.greatest("start_date", "quarter")))
        .withColumn("quarter_days", F.datediff(nxt, "quarter"))
        .withColumn("frac_of_quarter", F.col("overlap_days") / F.col("quarter_days"))
        .drop("_e")
    )
    return rows.where(F.col("overlap_days") > 0)


def measure_quarters(raw: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Quarter spread of each distinct (id, start_date, end_date)."""
    dated = raw.select("id", parse_iso_date("start_date").alias("start_date"), parse_iso_date("end_date").alias("end_date"))
    q = explode_quarters(dated.dropDuplicates(), cutoff)
    return q.select("id", "start_date", "end_date", "quarter", "overlap_days", "quarter_days", "frac_of_quarter")


# ---------------------------------------------------------------- restatement in vintages

ROW_ATTRS = ("id", "partners", "start_date", "end_date", "program", "effect", "rate_type", "rate_value")


def measure_rows(raw: DataFrame) -> DataFrame:
    """Tidy measure rows with vintages, a wildcard flag, and a key identifying the row."""
    tidy = with_vintages(tidy_measures(raw.select(*MEASURE_COLUMNS)))
    tidy = tidy.withColumn("_row", F.xxhash64(*[F.col(c) for c in tidy.columns]))
    wild = F.lower(squeeze(unify_dashes(F.col("hs_scope_1")))).isin(list(WILDCARDS)) | F.lower(
        squeeze(unify_dashes(F.col("hs_scope_2")))
    ).isin(list(WILDCARDS))
    return tidy.withColumn("all_scope", F.coalesce(wild, F.lit(False))).dropDuplicates(["_row"])


def row_codes(rows: DataFrame, *keep: str) -> DataFrame:
    """(_row, keep, level, code6/code8) of the non-wildcard rows with a start date."""
    listed = rows.where(~F.col("all_scope") & F.col("start_date").isNotNull()).select(
        "_row", *keep, "hs_scope_1", "hs_scope_2"
    )
    codes = expand_items(scope_items(listed).withColumn("id", F.col("_row")))
    return spread(codes.where(F.col("level") != "ALL").select("_row", *keep, "level", "code"), "_row", "code").dropDuplicates()


def anchor_scopes(rows: DataFrame, tree: DataFrame, concordance: DataFrame, narrow: bool = False) -> DataFrame:
    """Restate each row's codes in the vintage in force at its start date.

    HTS8 codes stay as given (with their HS6 parent); HS6 codes walk from the
    declared vintage to the start vintage through the concordance, forward or
    back, then expand to the HTS8 lines of the tree.  With ``narrow``, HS6
    codes are only kept or taken back to an older vintage, and rows starting
    in the latest vintage must declare it; others give nothing.  Conflicts
    are reported by ``scope_errors`` in either reading.

    Returns (_row, anchor_vintage, source_level, hs6, hts8).
    """
    if narrow:
        rows = rows.where((F.col("start_vintage") != LATEST_VINTAGE) | (F.col("anchor_vintage") == LATEST_VINTAGE))
    codes = row_codes(rows, "anchor_vintage", "start_vintage")
    explicit = codes.where(F.col("level") == "hts8").select(
        "_row",
        F.col("start_vintage").alias("vintage"),
        F.lit("hts8").alias("source_level"),
        normalize_code("code", 8).alias("hts8"),
    ).withColumn("hs6", F.substring("hts8", 1, 6))
    hs6 = codes.where(F.col("level") == "hs6").select(
        "_row",
        F.col("anchor_vintage").alias("from_vintage"),
        F.col("start_vintage").alias("to_vintage"),
        normalize_code("code", 6).alias("hs6_from"),
    )
    if narrow:
        steps = codes.sparkSession.createDataFrame(list(ANCHOR_STEPS), "from_vintage string, to_vintage string")
        hs6 = hs6.join(F.broadcast(steps), ["from_vintage", "to_vintage"])
    paths = bridge_paths(concordance, tree, include_identity=True)
    walked = merged(hs6).join(paths, ["from_vintage", "hs6_from", "to_vintage"]).select(
        "_row", F.col("to_vintage").alias("vintage"), F.col("hs6_to").alias("hs6")
    )
    lines = merged(walked).join(clean_tree(tree), ["vintage", "hs6"]).select(
        "_row", "vintage", F.lit("hs6").alias("source_level"), "hs6", "hts8"
    )
    out = explicit.select("_row", "vintage", "source_level", "hs6", "hts8").unionByName(lines)
    return out.withColumnRenamed("vintage", "anchor_vintage").dropDuplicates()


def anchored_scopes(raw: DataFrame, tree: DataFrame, concordance: DataFrame) -> DataFrame:
    """Each measure row's HTS8 lines in the vintage of its start date, with the row's terms."""
    rows = measure_rows(raw)
    anchored = anchor_scopes(rows, tree, concordance)
    return merged(anchored).join(rows.select("_row", *ROW_ATTRS), "_row").select(
        *ROW_ATTRS, "anchor_vintage", "source_level", "hs6", "hts8"
    ).dropDuplicates()


def quarter_rows(rows: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Measure rows x partner names x quarters, with the quarter's vintage."""
    q = explode_quarters(split_partners(rows), cutoff)
    return q.withColumn("quarter_vintage", vintage_at("quarter"))


def row_lines_by_vintage(rows: DataFrame, tree: DataFrame, concordance: DataFrame) -> DataFrame:
    """(_row, vintage, hts8): the lines a non-wildcard row covers in each vintage.

    In the anchor vintage: the anchored lines plus every line under their HS6
    codes.  In other vintages: the lines under the HS6 codes reached through
    one or two concordance hops in either direction.  Computed once per row
    and vintage, before the cross with partners and quarters.
    """
    anchored = anchor_scopes(rows, tree, concordance)
    direct = anchored.select("_row", F.col("anchor_vintage").alias("vintage"), "hts8")
    parents = anchored.select("_row", F.col("anchor_vintage").alias("from_vintage"), F.col("hs6").alias("hs6_from")).dropDuplicates()
    paths = bridge_paths(concordance, tree, include_identity=True)
    moved = merged(parents).join(paths, ["from_vintage", "hs6_from"]).select(
        "_row", F.col("to_vintage").alias("vintage"), F.col("hs6_to").alias("hs6")
    )
    via_tree = merged(moved).join(clean_tree(tree), ["vintage", "hs6"]).select("_row", "vintage", "hts8")
    return direct.unionByName(via_tree).dropDuplicates()


def tree_lines(tree: DataFrame) -> DataFrame:
    """Distinct (vintage, hts8) of the tree, hash-spread so joins against it run wide."""
    lines = clean_tree(tree).select("vintage", "hts8").dropDuplicates()
    return spread(lines, "hts8")


LINE_COLUMNS = ("id", "partner", "quarter", "program", "effect", "rate_type", "rate_value", "frac_of_quarter", "hts8")


def materialize_lines(rows: DataFrame, tree: DataFrame, concordance: DataFrame, cutoff: str = CUTOFF,
                      distinct: bool = True) -> DataFrame:
    """HTS8 lines each measure row covers in each quarter's vintage, wildcards included.

    Returns (id, partner, quarter, program, effect, rate_type, rate_value,
    frac_of_quarter, hts8), distinct unless ``distinct`` is false.  The
    reductions take per-measure maxima and distinct counts, which repeated
    rows do not change, so they skip the work that keeps rows distinct.
    """
    q = quarter_rows(rows, cutoff)
    lines = row_lines_by_vintage(rows, tree, concordance).withColumnRenamed("vintage", "quarter_vintage")
    if distinct:
        return distinct_quarter_lines(q, lines, tree)
    key = ["_row", "quarter_vintage"]
    listed = merged(spread(q.where(~F.col("all_scope")), *key)).join(spread(lines, *key), key)
    wild = wildcard_quarter_lines(q.where(F.col("all_scope")), tree)
    return listed.select(*LINE_COLUMNS).unionByName(wild.select(*LINE_COLUMNS))


def distinct_quarter_lines(quarters: DataFrame, lines: DataFrame, tree: DataFrame) -> DataFrame:
    """Distinct ``LINE_COLUMNS`` of quarter rows and the ``lines`` (_row, quarter_vintage, hts8) they list.

    Quarter rows with equal terms are put together, and so are the lines of the measure rows
    behind them, before the two are crossed: the result, far larger than both, is never shuffled.
    """
    terms = [c for c in LINE_COLUMNS if c != "hts8"]
    row = F.when(~F.col("all_scope"), F.col("_row"))
    held = quarters.groupBy(*terms, "quarter_vintage").agg(F.array_sort(F.collect_set(row)).alias("rows"), F.bool_or("all_scope").alias("wild"))
    key = ["rows", "quarter_vintage"]
    listing = held.where(F.size("rows") > 0)
    found = merged(listing.select(*key).dropDuplicates().withColumn("_row", F.explode("rows"))).join(lines, ["_row", "quarter_vintage"])
    known = tree_lines(tree).select(F.col("vintage").alias("quarter_vintage"), "hts8", F.lit(True).alias("in_tree"))
    found = merged(found.select(*key, "hts8").dropDuplicates()).join(known, ["quarter_vintage", "hts8"], "left")
    listed = merged(spread(listing, *key)).join(spread(found, *key), key).where(~F.col("wild") | F.col("in_tree").isNull())
    everything = wildcard_quarter_lines(held.where("wild"), tree)
    return listed.select(*LINE_COLUMNS).unionByName(everything.select(*LINE_COLUMNS))


def wildcard_quarter_lines(wild_quarters: DataFrame, tree: DataFrame) -> DataFrame:
    """Wildcard quarter rows crossed with every line of the quarter's vintage.

    The join key (the vintage) has three values, so it must not be a plain
    shuffle join.  The lines are bounded by the code space and broadcast when
    they are small, while the quarter rows, which grow with the measures, are
    spread over tasks; each output row is made where its quarter row is.
    """
    n = int(tree.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = clean_tree(tree).select("vintage", "hts8").dropDuplicates()
    quarters = spread(wild_quarters, *wild_quarters.columns)
    return spread_join(quarters, lines, "quarter_vintage", "vintage", "id", n).drop("vintage")


def materialized_lines(raw: DataFrame, tree: DataFrame, concordance: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Every measure's HTS8 lines per partner and quarter (the input of the reductions)."""
    return materialize_lines(measure_rows(raw), tree, concordance, cutoff)


def wildcard_lines(raw: DataFrame, tree: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """(id, quarter, hts8) for the measure rows that have an all-products scope; other rows of their ids add nothing."""
    dated = measure_rows(raw).where("all_scope").select("id", "start_date", "end_date")
    q = explode_quarters(dated, cutoff).withColumn("quarter_vintage", vintage_at("quarter"))
    q = q.select("id", "quarter", "quarter_vintage").dropDuplicates()
    return wildcard_quarter_lines(q, tree).select("id", "quarter", "hts8")


# ---------------------------------------------------------------- reductions


def shifter_rows(lines: DataFrame) -> DataFrame:
    """Ad valorem adjust and exemption rows."""
    return lines.where((F.col("rate_type") == "adval") & F.col("effect").isin("adjust", "exemption"))


def override_rows(lines: DataFrame) -> DataFrame:
    """Ad valorem override rows."""
    return lines.where((F.col("rate_type") == "adval") & (F.col("effect") == "override"))


def stack_shifters(lines: DataFrame, partner: str = "partner") -> DataFrame:
    """Additive surcharge per (partner, hts8, quarter).

    Per measure id: the largest rate x quarter fraction.  Per program: the sum
    over ids, or 0 when any id is an exemption (for the whole quarter).  Per
    line: the sum over programs.  ``n_measures`` counts ids per program,
    exemptions included.

    The rows are clustered once by (quarter, hts8), a subset of every level's
    keys (and of the per-line keys the panel aggregates by next), so the
    levels aggregate without further shuffles.
    """
    rows = spread(shifter_rows(lines), "quarter", "hts8")
    per_id = rows.groupBy("id", partner, "quarter", "hts8", "program").agg(
        F.max(F.col("rate_value") * F.col("frac_of_quarter")).alias("c"),
        F.bool_or(F.col("effect") == "exemption").alias("x"),
    )
    per_prog = per_id.groupBy(partner, "quarter", "hts8", "program").agg(
        F.when(F.bool_or("x"), F.lit(0.0)).otherwise(F.coalesce(F.sum("c"), F.lit(0.0))).alias("p"),
        F.count_distinct("id").alias("n"),
    )
    return per_prog.groupBy(partner, "hts8", "quarter").agg(
        F.sum("p").alias("shifter_adval"), F.sum("n").cast("long").alias("n_measures")
    )


def blend_overrides(lines: DataFrame, partner: str = "partner") -> DataFrame:
    """Replacement rate and covered share per (partner, hts8, quarter).

    Per measure id: max(rate x fraction) and max(fraction), independently.
    share = min(1, sum of fractions); rate = sum of rate contributions over the
    uncapped sum of fractions.  Both levels run on one clustering by
    (quarter, hts8).
    """
    rows = spread(override_rows(lines), "quarter", "hts8")
    per_id = rows.groupBy("id", partner, "quarter", "hts8").agg(
        F.max(F.col("rate_value") * F.col("frac_of_quarter")).alias("r"),
        F.max("frac_of_quarter").alias("f"),
    )
    out = per_id.groupBy(partner, "hts8", "quarter").agg(F.sum("f").alias("_F"), F.sum("r").alias("_R"))
    return out.select(
        partner, "hts8", "quarter",
        F.least(F.lit(1.0), F.col("_F")).alias("ov_share"),
        F.when(F.col("_F") > 0, F.col("_R") / F.col("_F")).alias("ov_rate"),
    )


def with_quarter_labels(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("year", F.year("quarter"))
        .withColumn("qtr", F.quarter("quarter"))
        .withColumn("yearq", F.concat(F.col("year").cast("string"), F.lit("Q"), F.col("qtr").cast("string")))
    )


def measure_shifters(raw: DataFrame, tree: DataFrame, concordance: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Surcharges per partner name, HTS8 line and quarter from the measures."""
    rows = measure_rows(raw)
    lines = materialize_lines(shifter_rows(rows), tree, concordance, cutoff, distinct=False)
    return with_quarter_labels(stack_shifters(lines))


def measure_overrides(raw: DataFrame, tree: DataFrame, concordance: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Override rate and share per partner name, HTS8 line and quarter from the measures."""
    rows = measure_rows(raw)
    lines = materialize_lines(override_rows(rows), tree, concordance, cutoff, distinct=False)
    return with_quarter_labels(blend_overrides(lines))
