"""Render logged conversations, leaving out earlier snapshots of the same conversation.

Chat logs often store a conversation again after each turn. Every turn gets a rolling hash of all turns up to
it. A conversation whose last hash occurs in the middle of a longer one is a snapshot of that, and an anti-join
drops it. Only hashes are compared; texts move once, for conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import materialize


def longest_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and copies of the conversations that no other continues; of equal ones the smallest id stays."""
    # Spark's hash skips nulls, so a flag tells where one stands.
    content = F.struct(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    rows = turns.select("conv_id", "turn", F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    rows = rows.withColumn("k", F.row_number().over(order))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each turn is hashed with its place, so the combination depends on the order of turns.
    rolled = materialize(rows.select(
        "conv_id", "k", F.bit_xor(F.xxhash64("k", "a")).over(upto).alias("a"), F.bit_xor(F.xxhash64("b", "k")).over(upto).alias("b"),
        F.lead("k").over(order).isNull().alias("last")), "chat_prefixes")
    ends = rolled.where("last").groupBy("k", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inside = rolled.where("not last").select("k", "a", "b").distinct()
    return ends.join(inside, ["k", "a", "b"], "left_anti").select("conv_id", F.col("k").cast("long").alias("n_turns"), "copies")


def render_conversations(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """conv_id, n_turns, copies and text: one row per conversation that no other continues.

    Turns (conv_id, turn, role, text) are rendered in order of turn between ``opening`` and ``closing``. Repeated
    rows count once; rows that share a turn but differ follow each other. A null role reads ``unknown`` and a null
    text is empty, in the rendering only. Rows without a conv_id are left out; other columns play no part.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    kept = longest_conversations(turns)
    before, after = opening.split("{role}")
    line = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(after), F.coalesce("text", F.lit("")), F.lit(closing))
    place = F.struct("turn", F.xxhash64(F.struct("role", "text")).alias("a"), line.alias("line"))
    parts = turns.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(F.sort_array(F.collect_set(place)).alias("parts"))
    return kept.join(parts, "conv_id").select("conv_id", "n_turns", "copies", F.array_join(F.transform("parts", lambda p: p["line"]), "").alias("text"))
