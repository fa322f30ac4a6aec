"""Chat training texts from reply trees.

Messages name the message that they answer. Iterative self-joins lead every
message to its root, over twice as many messages in each pass. Branches are
ranked by the mean score of their messages, further joins list the messages of
the chosen ones, and each is written as one conversation. The template marks turns
with control strings. Where a text holds such a string itself, it is escaped, so
formatting can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.session import shared_dir

# Every turn is <|role|>, a new line, its text, a new line and this ending.
END = "<|end|>\n"

# A backslash escapes itself and the opening of any control string.
ESCAPED = r"([\\<\[])"


def escape(text: Column) -> Column:
    """Text in which no control string can occur; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPED, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\<\[])", "$1")


def format_turns(turns: Column) -> Column:
    """One text from an array of (role, text): each turn between its control strings."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), escape(F.coalesce(t["role"], F.lit("user"))), F.lit("|>\n"), escape(t["text"]), F.lit("\n" + END))), "")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, with ``masked``: whether the loss covers the turn's text."""
    turn = r"(?s)<\|((?:[^\\|]|\\.|\|(?!>))*)\|>\n(.*?)\n<\|end\|>\n"
    return F.transform(F.regexp_extract_all(formatted, F.lit(turn), F.lit(0)), lambda t: F.struct(
        unescape(F.regexp_extract(t, turn, 1)).alias("role"),
        unescape(F.regexp_extract(t, turn, 2)).alias("text"),
        (F.regexp_extract(t, turn, 1) == "assistant").alias("masked")))


def _passes_to_roots(nodes: DataFrame) -> list[DataFrame]:
    """Pass k knows for every message its ancestor ``above``, 2^k messages away, and
    the ``length`` and the ``total`` score of the path up to there.

    ``above`` is null where the path ends before. It does for all messages of the last
    pass, but for those on a cycle or below one: a pass that ends no path meets only these.
    """
    passes = [nodes]
    left = nodes.where("above is not null").count()
    while left:
        last = passes[-1]
        further = last.select("tree", F.col("message_id").alias("above"), F.col("above").alias("next"),
                              F.col("length").alias("more"), F.col("total").alias("more_total"))
        # Paths that have ended only wait for those below them.
        longer = last.where("above is not null").join(further, ["tree", "above"], "left").select(
            "tree", "message_id", F.col("next").alias("above"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("more_total", F.lit(0.0))).alias("total"))
        passes.append(last.where("above is null").union(longer).checkpoint())
        before, left = left, passes[-1].where("above is not null").count()
        if left == before:
            break
    return passes


def best_paths(spark: SparkSession, messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, one row per message.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``.
    Returns ``tree_id``, ``leaf_id``, ``rank``, ``score`` (mean over the path, a
    missing score counts as 0), ``at`` (0 at the root) and ``message_id``. The
    number of passes grows with the logarithm of the depth.

    A message whose parent is missing from the table is a root. Messages on a
    cycle have no root and are left out, as are those without a ``message_id``.
    Messages without a ``tree_id`` form one tree. Of rows that repeat a message
    the one with the smallest parent and score counts.
    """
    shared_dir(spark)
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    nodes = (messages.where("message_id is not null").groupBy(F.struct("tree_id").alias("tree"), "message_id")
             .agg(F.min(F.struct("parent_id", score.alias("score"))).alias("kept"))
             .select("tree", "message_id", F.col("kept.parent_id").alias("above"), F.lit(1).alias("length"),
                     F.col("kept.score").alias("total")).checkpoint())
    passes = _passes_to_roots(nodes)

    answered = nodes.select("tree", F.col("above").alias("message_id")).where("message_id is not null").distinct()
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "leaf_id")
    steps = (passes[-1].where("above is null").join(answered, ["tree", "message_id"], "left_anti")
             .select("tree", F.col("message_id").alias("leaf_id"), "length", (F.col("total") / F.col("length")).alias("score"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
             .select("tree", "leaf_id", "rank", "score", (F.col("length") - 1).alias("at"),
                     F.col("leaf_id").alias("message_id")).checkpoint())
    # Every distance from the leaf is a sum of different powers of two, so each message is met once.
    for k in range(len(passes) - 1, -1, -1):
        hops = passes[k].where("above is not null").select("tree", "message_id", "above")
        reached = (steps.where(F.col("at") >= 2 ** k).join(hops, ["tree", "message_id"])
                   .select("tree", "leaf_id", "rank", "score", (F.col("at") - 2 ** k).alias("at"),
                           F.col("above").alias("message_id")))
        steps = steps.union(reached).checkpoint()
    return steps.select("tree.tree_id", "leaf_id", "rank", "score", "at", "message_id")


def format_trees(spark: SparkSession, messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of every tree, each formatted as one conversation.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` (null at a root),
    ``role``, ``text`` and ``score``; further columns are ignored. Returns
    ``tree_id``, ``leaf_id``, ``rank`` (1 is the best; ties go to the longer path,
    then the smaller leaf id), ``score`` and ``formatted``. A missing role is a
    user's, a missing text is empty, and an empty table gives an empty result. Of
    rows that repeat a message the first by role and text is written; see
    :func:`best_paths` for messages without ids and on cycles. Texts join the
    chosen paths only at the end, so the passes move ids alone.
    """
    steps = best_paths(spark, messages, branches).withColumn("tree", F.struct("tree_id"))
    texts = messages.select(F.struct("tree_id").alias("tree"), "message_id", "role", "text")
    turns = F.array_sort(F.collect_list(F.struct("at", "role", "text")))
    is_first = lambda turn, i: (i == 0) | (F.get("turns", i - 1)["at"] != turn["at"])
    return (steps.join(texts, ["tree", "message_id"]).groupBy("tree", "leaf_id", "rank", "score").agg(turns.alias("turns"))
            .select("tree.tree_id", "leaf_id", "rank", "score", format_turns(F.filter("turns", is_first)).alias("formatted")))


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Each row answers the one before it. Rows of one turn follow each other in
    order of role and text, and rows without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id"))
    return numbered.select(
        F.col("conv_id").alias("tree_id"), "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the formatted text."""
    turns = formatted.select(F.col("tree_id").alias("conv_id"), "formatted", parse_turns(F.col("formatted")).alias("turns"))
    spoken = F.array_join(F.transform(F.filter("turns", lambda t: t["masked"]), lambda t: t["text"]), "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(spoken).cast("long").alias("loss_chars"), F.sha2(spoken, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
