"""Logged chats: keep each conversation once, at its longest, and render it for training.

Chat logs hold cumulative snapshots: the same conversation is stored again after
every turn. A snapshot is a strict prefix of a longer conversation, so it is
found by comparing whole conversations with the turn prefixes of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Role markers of the rendered text.
TURN_OPEN, TURN_CLOSE = "<|im_start|>", "<|im_end|>"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) with two rolling 64-bit hashes of the turns up to each position.

    Turns are ordered by turn number (NULL last), role and text; a turn logged
    twice counts once, a NULL role or text differs from an empty one. Each
    turn's hash covers its position, so the running XOR names the sequence.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turn = (F.isnull("role"), "role", F.isnull("text"), "text")
    placed = rows.withColumn("position", F.row_number().over(order)).select(
        "*",
        F.xxhash64("position", *turn).alias("_a"),
        F.xxhash64(F.lit("second"), "position", *turn).alias("_b"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "position", "role", "text", F.bit_xor("_a").over(so_far).alias("hash_a"), F.bit_xor("_b").over(so_far).alias("hash_b")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations (conv_id, n_turns, n_copies) that are no strict prefix of another one.

    Of equal conversations the smallest conv_id stays and ``n_copies`` counts
    them. A NULL conv_id is a conversation like any other.
    """
    placed = numbered_turns(turns)
    names = ["position", "hash_a", "hash_b"]
    heads = placed.groupBy("conv_id").agg(F.max_by(F.struct(*names), "position").alias("head"))
    whole = heads.groupBy("head").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    last = Window.partitionBy("conv_id")
    prefixes = (
        placed.withColumn("_length", F.max("position").over(last)).where("position < _length").select(F.struct(*names).alias("head")).distinct()
    )
    return whole.join(prefixes, "head", "left_anti").select("conv_id", F.col("head.position").cast("long").alias("n_turns"), "n_copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_copies and its rendered text.

    Every turn becomes ``<|im_start|>role\\ntext<|im_end|>``, joined by line feeds.
    Marker strings inside a text get a space after ``<`` so that they can't end a
    turn. A missing role renders as ``unknown``, a missing text as nothing.
    """
    kept = maximal_conversations(turns)
    rows = turns.select("conv_id", "turn", "role", "text").distinct().alias("t").join(kept.alias("k"), F.expr("t.conv_id <=> k.conv_id"), "left_semi")
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    line = F.concat(F.lit(TURN_OPEN), F.coalesce("role", F.lit("unknown")), F.lit("\n"), safe, F.lit(TURN_CLOSE))
    ordered = F.sort_array(F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text", line.alias("line"))))
    chats = rows.groupBy("conv_id").agg(F.array_join(ordered["line"], "\n").alias("chat"))
    return kept.alias("k").join(chats.alias("c"), F.expr("k.conv_id <=> c.conv_id")).select("k.*", "chat")
