"""Conversations from trees of replies, in a chat template.

A message names the message it answers. Every leaf of a tree ends one branch.
Pointer doubling (a self-join per doubling of the depth) sums the scores of each
branch, the best branches of a tree are chosen by their mean score (ties: the
smaller leaf), and the same pointers list the messages of the chosen ones.

A turn is written ``<|role|>``, a line break, the text and ``</s>`` with a line
break. Control strings inside texts and roles get a backslash after their first
character, one more if they already have some, so reading takes one away again.

Results: null texts and roles count as empty; a message whose parent is null or
missing starts a conversation; of rows that repeat a message id one is used; rows
without tree or message id, and messages that answer each other in a circle, are
left out; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crewbook.llm.common import stored

END = "</s>\n"
_CONTROL = r"(\||/?s>|/?INST\])"
_ID = ["tree_id", "node_id"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _pointers(messages: DataFrame) -> list[DataFrame]:
    """For 1, 2, 4, ... steps: each message's ancestor so far up, with score and length of the way there.

    The last table has no ancestors left, so its ways reach from each message to its root.
    """
    nodes = messages.select(*_ID, "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    steps = [stored(nodes.join(known, ["tree_id", "parent_id"], "left").select(
        *_ID, F.when(F.col("known"), F.col("parent_id")).alias("up"), "total", F.lit(1).cast("long").alias("length")))]
    count = steps[0].count()
    while 2 ** (len(steps) - 1) <= count and not steps[-1].where("up is not null").isEmpty():
        now = steps[-1]
        above = now.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next_up"),
                           F.col("total").alias("more"), F.col("length").alias("further"))
        steps.append(stored(now.join(above, ["tree_id", "up"], "left").select(
            *_ID, F.col("next_up").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("further", F.lit(0))).alias("length"))))
    return steps


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id, leaf, node_id, place``: messages of the best branches, ``place`` 0 at the leaf and rising to the root."""
    steps = _pointers(messages)
    inner = messages.select("tree_id", F.col("parent_id").alias("node_id")).where("node_id is not null").distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("length")), "node_id")
    paths = (steps[-1].where("up is null").join(inner, _ID, "left_anti").withColumn("rank", F.row_number().over(best))
             .where(F.col("rank") <= branches).select("tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("place")))
    for i, step in enumerate(steps[:-1]):
        up = step.where("up is not null").select(*_ID, "up")
        paths = stored(paths.unionByName(paths.join(up, _ID).select(
            "tree_id", "leaf", F.col("up").alias("node_id"), (F.col("place") + 2**i).alias("place"))))
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """``tree_id, leaf, formatted, loss_spans`` of the best branches of every tree.

    ``messages`` has ``tree_id, node_id, parent_id, role, text, score``. ``loss_spans`` are start
    (from 0) and length, in characters of ``formatted``, of the texts of role ``learn_from``.
    """
    messages = messages.where("tree_id is not null and node_id is not null").dropDuplicates(_ID)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit("<|"), F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>"), F.lit("|>\n"))
    turns = messages.select(*_ID, (role == learn_from).alias("learn"), head.alias("head"), escape(text).alias("body"))
    before = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = best_branches(messages, branches).join(turns, _ID).withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)))
    turn = F.struct("start", "learn", F.length("head").alias("head"), F.length("body").alias("length"),
                    F.concat("head", "body", F.lit(END)).alias("piece"))
    return placed.groupBy("tree_id", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "tree_id", "leaf", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]),
                    lambda t: F.struct((t["start"] + t["head"]).alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    def turn(piece: Column) -> Column:
        end = F.instr(piece, "|>\n")
        role = F.regexp_replace(F.substring(piece, F.lit(3), end - 3), r"\|\\(\\*)>", "|$1>")
        return F.struct(unescape(role).alias("role"), unescape(F.substring(piece, end + 3, F.length(piece))).alias("text"))

    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, in order and as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")
