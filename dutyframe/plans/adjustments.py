"""Surcharges and overrides per partner, line and quarter, from the measures.

A measure on all products gives every line the same terms, so it is kept per partner and
quarter, as a default.  Only lines that another measure lists for the same partner and
quarter get a row of their own, with all measures that meet there combined.  What is
stored therefore grows with the listed lines, not with lines times all-products measures.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyframe.functions.dates import vintage_at
from dutyframe.operators import measures as ms
from dutyframe.operators.exact_scopes import listed_lines, partner_codes
from dutyframe.operators.joins import broadcast_if_small, merged, spread
from dutyframe.session import compact, durable

TERMS = ("shifter_adval", "ov_share", "ov_rate")
# What measures add to lines is summed up in several steps within a task.  With this many
# rows at most, on average, the sums stay in memory.
TASK_ROWS = 250_000


class Adjustments(NamedTuple):
    """``by_line`` (quarter, hts8, adj) maps partner codes to their terms on that line;
    ``defaults`` (quarter, i_iso3, shifter_adval, ov_share, ov_rate) holds on all other lines of
    ``tree_lines`` (vintage, hts8)."""

    by_line: DataFrame
    defaults: DataFrame
    tree_lines: DataFrame


def is_rated() -> Column:
    """Measure rows that can change an ad valorem rate."""
    return (F.col("rate_type") == "adval") & F.col("effect").isin("adjust", "exemption", "override")


def partner_quarters(rows: DataFrame, codes: DataFrame, cutoff: str = ms.CUTOFF) -> DataFrame:
    """Measure rows per partner and quarter in force, with the quarter's code edition; unknown names drop."""
    q = ms.explode_quarters(ms.split_partners(rows, keep_empty=False), cutoff).withColumn("name_key", ms.name_key("partner"))
    return q.join(broadcast_if_small(codes), "name_key").select(
        "_row", "id", "partner", "i_iso3", "quarter", vintage_at("quarter").alias("vintage"), "program", "effect",
        "rate_type", "rate_value", "frac_of_quarter", "all_scope")


def combine_terms(contributions: DataFrame) -> DataFrame:
    """One row per (quarter, hts8, i_iso3) with the stacked surcharge and the blended override.

    Surcharges are stacked per partner name and then added up per partner code; override
    rows are blended per partner code, so two names of one partner blend into one row.
    """
    named = contributions.withColumn("partner", F.struct("i_iso3", "partner"))
    none = F.lit(None).cast("double")
    shifters = ms.stack_shifters(named).select("quarter", "hts8", F.col("partner.i_iso3").alias("i_iso3"), "shifter_adval", none.alias("ov_share"), none.alias("ov_rate"))
    overrides = ms.blend_overrides(contributions, partner="i_iso3").select("quarter", "hts8", "i_iso3", none.alias("shifter_adval"), "ov_share", "ov_rate")
    return shifters.unionByName(overrides).groupBy("quarter", "hts8", "i_iso3").agg(
        F.sum("shifter_adval").alias("shifter_adval"), F.max("ov_share").alias("ov_share"), F.max("ov_rate").alias("ov_rate"))


def held_parts(held: DataFrame) -> DataFrame:
    """What each held row adds to its partner's terms in a quarter: an ``amount`` and a ``share`` of the quarter.

    A measure counts once in each ``channel``: a program under one partner name, or all overrides (``replaces``).
    """
    replaces = F.col("effect") == "override"
    return held.select(
        "_row", "vintage", "all_scope", "i_iso3", "quarter", replaces.alias("replaces"),
        F.when(replaces, F.lit(0).cast("long")).otherwise(F.xxhash64("partner", "program")).alias("channel"), F.xxhash64("id").alias("measure"),
        (F.col("rate_value") * F.col("frac_of_quarter")).alias("amount"), F.col("frac_of_quarter").alias("share"), (F.col("effect") == "exemption").alias("exempt"))


def channel_rate(amount: str, exempt: Column) -> Column:
    """The surcharge of a channel with this sum: 0 under an exemption; null for overrides."""
    return F.when(~F.col("replaces"), F.when(exempt, 0.0).otherwise(F.coalesce(amount, F.lit(0.0))))


def tasks_for(lines: DataFrame, rows: DataFrame) -> int:
    """Into how many tasks to deal ``lines`` when each gets all ``parts`` of its row in ``rows``."""
    sizes = rows.select("_row", "vintage", F.size("parts").cast("long").alias("n_parts"))
    met = lines.groupBy("_row", "vintage").agg(F.count("*").alias("n_lines")).join(sizes, ["_row", "vintage"])
    total = met.agg(F.sum(F.col("n_lines") * F.col("n_parts"))).first()[0] or 0
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_ROWS))


def listed_terms(held: DataFrame, lines: DataFrame, tree_lines: DataFrame) -> DataFrame:
    """(quarter, hts8, adj): the terms of each partner on the ``lines`` (_row, vintage, hts8) that measures list.

    All-products measures are summed up per partner and quarter first and meet the listed ones
    as sums, so no line is crossed with each of them.  Where a measure has both kinds of rows, its
    listed ones count with what they add to the others.  The rows of a line are brought together
    while partners and quarters still lie in arrays; they are spread out where they are added up,
    in as many tasks as it takes to hold the sums in memory.
    """
    parts, channel = held_parts(held), ["i_iso3", "quarter", "replaces", "channel"]
    highest = [F.max("amount").alias("amount"), F.max("share").alias("share"), F.bool_or("exempt").alias("exempt")]
    sums = [F.sum("amount").alias("amount"), F.sum("share").alias("share"), F.bool_or("exempt").alias("exempt")]
    everywhere = durable(parts.where("all_scope").groupBy(*channel, "measure").agg(*highest))
    usual = durable(everywhere.groupBy(*channel).agg(*sums).withColumn("rate", channel_rate("amount", F.col("exempt"))))

    also = everywhere.select(*channel, "measure", F.col("amount").alias("all_amount"), F.col("share").alias("all_share"))
    met = usual.select(*channel, F.col("amount").alias("met_amount"), F.col("exempt").alias("met_exempt"), F.col("rate").alias("met_rate"))
    listed = parts.where("NOT all_scope").join(also, [*channel, "measure"], "left").join(met, channel, "left")
    others = ["all_amount", "all_share", "met_amount", "met_exempt", "met_rate"]
    rows = durable(listed.groupBy("_row", "vintage", "measure").agg(F.collect_list(F.struct(*channel, "amount", "share", "exempt", *others)).alias("parts")))

    lines = compact(lines.join(tree_lines.withColumn("in_tree", F.lit(True)), ["vintage", "hts8"], "left"))
    placed = merged(lines).join(rows, ["_row", "vintage"]).select("hts8", "in_tree", "measure", "parts")
    placed = placed.repartition(tasks_for(lines, rows), "hts8").select("hts8", "in_tree", "measure", F.inline("parts"))
    placed = placed.withColumns({c: F.when(F.col("in_tree"), F.col(c)) for c in others})
    cell = ["quarter", "hts8", "i_iso3", "in_tree"]
    per_measure = placed.groupBy(*cell, "replaces", "channel", "measure").agg(*highest, *[F.max(c).alias(c) for c in others])
    beyond = {c: F.when(F.col(f"all_{c}").isNull(), F.col(c)).otherwise(F.greatest(F.col(c) - F.col(f"all_{c}"), F.lit(0.0))) for c in ("amount", "share")}
    per_channel = per_measure.withColumns(beyond).groupBy(*cell, "replaces", "channel").agg(*sums, *[F.max(c).alias(c) for c in others[2:]])
    total = F.coalesce(F.col("amount") + F.col("met_amount"), "amount", "met_amount")
    per_channel = per_channel.withColumn("total", total).withColumn("rate", channel_rate("total", F.col("exempt") | F.coalesce("met_exempt", F.lit(False))))
    override = lambda c: F.max(F.when(F.col("replaces"), F.col(c))).alias(c)
    own = per_channel.groupBy(*cell).agg(
        F.sum("rate").alias("rate"), F.sum("met_rate").alias("met_rate"), F.count_if(F.col("met_rate") != 0).alias("n_met"), override("amount"), override("share"))

    everything = usual.groupBy("i_iso3", "quarter").agg(
        F.sum("rate").alias("all_rate"), F.count_if(F.col("rate") != 0).alias("n_all"), override("amount").alias("all_amount"), override("share").alias("all_share"))
    own = own.join(F.broadcast(everything.withColumn("in_tree", F.lit(True))), ["i_iso3", "quarter", "in_tree"], "left")
    # without a channel left, the rest is 0 and not what rounding makes of it
    rest = F.when(F.col("n_all") > F.col("n_met"), F.col("all_rate") - F.coalesce("met_rate", F.lit(0.0))).when(F.col("all_rate").isNotNull(), 0.0)
    both = lambda c: F.coalesce(F.col(c) + F.col(f"all_{c}"), c, f"all_{c}")
    own = own.select("quarter", "hts8", "i_iso3", F.coalesce(F.col("rate") + rest, "rate", rest).alias("shifter_adval"), both("share").alias("share"), both("amount").alias("amount"))
    terms = own.withColumn("ov_share", F.when(F.col("share").isNotNull(), F.least("share", F.lit(1.0)))).withColumn("ov_rate", F.when(F.col("share") > 0, F.col("amount") / F.col("share")))
    entry = F.struct("i_iso3", F.struct(*TERMS).alias("terms"))
    return terms.groupBy("quarter", "hts8").agg(F.map_from_entries(F.collect_list(entry)).alias("adj"))


def build_adjustments(measures: DataFrame, tree: DataFrame, concordance: DataFrame, partners: DataFrame,
                      aliases: DataFrame | None = None, exact_lines: bool = False, quarters: list | None = None, cutoff: str = ms.CUTOFF) -> Adjustments:
    """What the measures add to or put in place of the schedule rates.

    With ``aliases``, names that no partner has are also looked up among other spellings and
    former names.  With ``exact_lines``, a measure covers the lines it lists and not the
    other lines of their HS6 groups.  ``quarters`` limits the result to some quarters.
    """
    rows = durable(ms.measure_rows(measures).where(is_rated()))
    codes = ms.partner_name_index(partners) if aliases is None else partner_codes(partners, aliases)
    held = partner_quarters(rows, codes, cutoff)
    held = durable(held if quarters is None else held.where(F.col("quarter").isin(quarters)))
    lines, tree_lines = (listed_lines if exact_lines else ms.row_lines_by_vintage)(rows, tree, concordance), durable(ms.tree_lines(tree))
    by_line = listed_terms(held, lines, tree_lines)
    defaults = combine_terms(held.where("all_scope").withColumn("hts8", F.lit("any"))).drop("hts8")
    return Adjustments(compact(by_line), durable(defaults), tree_lines)


def attach_adjustments(lines: DataFrame, adjustments: Adjustments) -> DataFrame:
    """Line rates with the line's map of terms, and whether defaults hold on the line (``in_tree``).

    Both sides are spread over a fixed number of partitions by the join key, so the join needs
    no further shuffle and the partner cross that follows runs in that many tasks.
    """
    known = adjustments.tree_lines.withColumn("in_tree", F.lit(True))
    rows = lines.withColumn("vintage", vintage_at("quarter")).join(known, ["vintage", "hts8"], "left").drop("vintage")
    return spread(rows, "quarter", "hts8").join(spread(adjustments.by_line, "quarter", "hts8"), ["quarter", "hts8"], "left")


def with_terms(grid: DataFrame, defaults: DataFrame | None) -> DataFrame:
    """Add ``terms``, the partner's surcharge and override on the line: its own, else the default, else null.

    The defaults have at most one row per partner code and quarter, so they are broadcast
    like the partners themselves and the grid stays where it is.
    """
    own = F.try_element_at(F.col("adj"), F.col("i_iso3"))
    if defaults is None:
        return grid.withColumn("terms", own)
    usual = defaults.select("quarter", "i_iso3", F.struct(*TERMS).alias("usual"))
    joined = grid.join(F.broadcast(usual), ["quarter", "i_iso3"], "left")
    return joined.withColumn("terms", F.coalesce(own, F.when(F.col("in_tree"), F.col("usual")))).drop("usual")
