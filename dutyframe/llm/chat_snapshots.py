"""Chat logs that store a conversation again after every turn, reduced to the longest versions and rendered.

A rolling hash names every beginning of a conversation.  A conversation that is the
beginning of a longer one is left out by an anti-join on those hashes, so only hashes
are shuffled until the texts of the remaining conversations are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, n, h1, h2, last) for each beginning of n turns; ``last`` marks the whole conversation.

    The hash of a beginning combines those of (position, role, text) of its turns.
    """
    digests = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(7), "text", "role").alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        digests.withColumn("n", F.row_number().over(order)).withColumn("last", F.lead("n").over(order).isNull())
        .select("conv_id", "n", "last", F.bit_xor(F.xxhash64("n", "a")).over(rolling).alias("h1"), F.bit_xor(F.xxhash64("n", "b")).over(rolling).alias("h2"))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, n_turns) of conversations that begin no longer one; of equal ones the smallest id stays."""
    prefixes = prefix_hashes(turns)
    key = ["n", "h1", "h2"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes.where("NOT last").select(*key).distinct(), key, "left_anti").select("conv_id", F.col("n").cast("long").alias("n_turns"))


def render(role: Column, text: Column, turn_format: str = TURN_FORMAT) -> Column:
    return F.format_string(turn_format, F.coalesce(role, F.lit("user")), F.coalesce(text, F.lit("")))


def format_chats(conversations: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """Rows (conv_id, n_turns, text): each maximal conversation of (conv_id, turn, role, text) as one training text.

    Repeated rows count once; rows without a conversation id are left out; a null role
    is rendered as the user's and a null text as empty.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    parts = turns.join(maximal_conversations(turns), "conv_id").select(
        "conv_id", "n_turns", F.struct("turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(7), "text", "role").alias("b"), render(F.col("role"), F.col("text"), turn_format).alias("t")).alias("part"))
    return parts.groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_set("part")).alias("parts")).select(
        "conv_id", "n_turns", F.array_join("parts.t", "").alias("text"))
