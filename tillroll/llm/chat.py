"""Chat conversations as one prefix tree, laid out for training.

Conversations that start with the same turns share them: each distinct run of
first turns is a node, and its text is emitted once.  Nodes are laid out depth
first.  Each carries the position its text would have in the conversation by
itself, and the intervals of the layout that it may attend to: its ancestors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import cut_lineage

# A turn reads "### role: text</turn>\n".  A backslash before a control string
# (or another backslash) in a text marks it as ordinary text.
OPEN, BETWEEN, CLOSE = "### ", ": ", "</turn>\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Mark the template's control strings inside a text."""
    return F.regexp_replace(text, r"(\\|###|</turn>)", r"\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\(\\|###|</turn>)", "$1")


def _paths(conversations: DataFrame) -> DataFrame:
    """One row per turn with the keys of all turns up to it; equal keys mean equal beginnings."""
    turns = conversations.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            )
        ).alias("turns")
    )

    def step(keys: Column, turn: Column) -> Column:
        before = F.coalesce(F.try_element_at(keys, F.lit(-1)), F.lit(""))
        content = F.concat_ws(":", before, F.length(turn["role"]), turn["role"], turn["text"])
        return F.concat(keys, F.array(F.sha2(content, 256)))

    keyed = turns.withColumn("keys", F.aggregate("turns", F.array().cast("array<string>"), step))
    return keyed.select("conv_id", "keys", F.posexplode("turns").alias("depth", "turn")).select(
        "conv_id",
        "depth",
        F.slice("keys", F.lit(1), F.col("depth") + 1).alias("path"),
        F.get("keys", F.col("depth")).alias("node"),
        F.col("turn.role").alias("role"),
        F.col("turn.text").alias("text"),
    )


def format_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lay (conv_id, turn, role, text) rows out as a prefix tree.

    Returns two tables.  ``nodes`` has one row per distinct beginning: node,
    parent, segment (the formatted turn), start and stop (its place in the
    layout), position (of its first character within the conversation), attends
    (the (start, stop) intervals of its ancestors, outermost first), and
    body_start and body_chars (where the text lies in the segment), learnt
    (whether the loss counts it).  ``members`` tells the nodes of each
    conversation: conv_id, depth, node.  Places are counted in characters.

    Turns are ordered by number; rows that repeat a number are turns of their
    own, ordered by role and text.  A null role or text counts as empty, and
    rows without a conv_id form one conversation.  Other columns are ignored.
    """
    paths = cut_lineage(_paths(conversations))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BETWEEN))
    distinct = paths.drop("conv_id").dropDuplicates(["node"]).select(
        "node",
        "path",
        F.concat(head, escape(F.col("text")), F.lit(CLOSE)).alias("segment"),
        F.length(head).alias("body_start"),
        F.length(escape(F.col("text"))).alias("body_chars"),
        (F.col("role") == LEARNT_ROLE).alias("learnt"),
    )
    # Sorting by path is depth-first order.  The sort is split into ranges; the
    # layout adds up the lengths within a range and then the ranges.
    order = F.array_join(F.transform("path", lambda key: F.left(key, F.lit(32))), "")
    ranged = distinct.withColumn("order", order).repartitionByRange("order").withColumn("range", F.spark_partition_id())
    ranged = cut_lineage(ranged.withColumn("chars", F.length("segment").cast("long")))
    sizes = ranged.groupBy("range").agg(F.sum("chars").alias("total")).alias("sizes")
    # One row per range: as few as the sort has tasks.
    before = F.expr("sum(total) OVER (ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    offsets = sizes.select("range", F.coalesce(before, F.lit(0)).alias("offset"))
    placed = (
        ranged.withColumn("stop", F.expr("sum(chars) OVER (PARTITION BY range ORDER BY order)"))
        .join(F.broadcast(offsets), "range")
        .withColumn("stop", F.col("stop") + F.col("offset"))
        .withColumn("start", F.col("stop") - F.col("chars"))
    )
    placed = cut_lineage(placed.drop("order", "range", "offset", "chars"))
    above = (
        placed.select("node", F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("ancestor"))
        .join(placed.select(F.col("node").alias("ancestor"), "start", "stop"), "ancestor")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("attends"))
    )
    nothing = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    nodes = (
        placed.join(above, "node", "left")
        .withColumn("attends", F.coalesce("attends", nothing))
        .withColumn("parent", F.get("path", F.size("path") - 2))
        .withColumn("position", F.aggregate("attends", F.lit(0).cast("long"), lambda n, a: n + a["stop"] - a["start"]))
        .drop("path")
    )
    return nodes, paths.select("conv_id", "depth", "node")


def read_conversations(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Read each conversation back from the layout.

    Returns (conv_id, turns, loss_text, formatted_chars): the (role, text) turns
    and the text under the loss mask, unescaped.
    """
    body = F.substring("segment", F.col("body_start") + 1, F.col("body_chars"))
    name = F.substring("segment", F.lit(len(OPEN) + 1), F.col("body_start") - len(OPEN) - len(BETWEEN))
    turn = F.struct(
        "depth",
        unescape(name).alias("role"),
        unescape(body).alias("text"),
        "learnt",
        F.length("segment").cast("long").alias("chars"),
    )
    turns = members.join(nodes, "node").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    learnt = F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: t["text"])
    return turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        F.array_join(learnt, "").alias("loss_text"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]).alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(*format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
