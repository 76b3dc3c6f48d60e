"""Reply trees turned into training conversations.

Messages reply to one another, so that a tree has one conversation for each message that
nobody answered. Self-joins enumerate these paths: the first table leads from a message to the
one it answers, the next one two steps up, then four, and so on. With these jumps, each path
is filled in as many joins again, so even a path of a million messages takes about forty.

Branches of a tree are ranked by the sum of their messages' scores, and the best become
conversations. A conversation is one string: ``<|im_start|>role``, a line end, the text and
``<|im_end|>`` for each turn. A control string inside a text can't end a turn, since ``<|``
gets a backslash in between; so does ``<\\|``, and so on, which makes it reversible. The loss
mask covers the assistants' texts and nothing else.

The joins look for messages of one tree only, so all tables lie in buckets by tree. They are
joined where they lie, and texts are shuffled once, straight to where their conversation is
put together.

Defined results: a NULL text or role counts as empty. A message whose parent is NULL or
unknown begins a tree of its own. Messages that answer each other in a circle belong to no
conversation. Equal scores are ranked by the last message's id. Rows with the same id in a
tree are one message, whose texts are turns of their own. NULL is a tree and an id like others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkshape.session import fresh_name, fresh_path, send_package

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def join_within_buckets(spark: SparkSession) -> None:
    """Let tables in buckets by one key be joined by that key and others without a shuffle."""
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def escape(text: str) -> str:
    """A text without control strings."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that was escaped."""
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(roles: Sequence[str | None], texts: Sequence[str | None]) -> tuple[str, list[int], list[int]]:
    """One string for all turns, and where each learned text begins and ends in it (in code points)."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in zip(roles, texts):
        head, body = f"{START}{escape_role(role or '')}\n", escape(text or "")
        if role == LEARNED_ROLE:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = [turn.removesuffix(END + "\n").partition("\n") for turn in formatted.split(START)[1:]]
    return [(unescape_role(role), unescape(text)) for role, _, text in turns]


class TreeTables:
    """Intermediate tables in buckets by tree, so that joins within trees need no shuffle."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets = spark, buckets
        join_within_buckets(spark)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        table = fresh_name(name)
        df.write.bucketBy(self.buckets, "tree").option("path", fresh_path(self.spark, name)).saveAsTable(table)
        return self.spark.table(table)

    def paths(self, nodes: DataFrame) -> DataFrame:
        """``tree, leaf, message, height``: every message on the way from each leaf up to its root.

        ``nodes`` is a stored table of ``tree, message, parent``. ``height`` counts from the leaf.
        The last message of a path may be an unknown parent.
        """
        jump = nodes.where(F.col("parent.id").isNotNull()).select("tree", "message", F.col("parent").alias("up"))
        leaves = nodes.join(jump.select("tree", F.col("up").alias("message")), ["tree", "message"], "left_anti")
        paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("height"))
        jumps, most = [], nodes.count()
        while not (jump := self.store(jump, "jumps")).isEmpty():
            if 1 << len(jumps) > most:  # only a circle is longer than all messages together
                paths = paths.join(jump.select("tree", F.col("message").alias("leaf")), ["tree", "leaf"], "left_anti")
                break
            jumps.append(jump)
            further = jump.select("tree", F.col("message").alias("up"), F.col("up").alias("further"))
            jump = jump.join(further, ["tree", "up"]).select("tree", "message", F.col("further").alias("up"))
        for power, jump in reversed(list(enumerate(jumps))):
            here = F.struct("message", "height")
            above = F.struct(F.col("up").alias("message"), (F.col("height") + (1 << power)).alias("height"))
            both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
            paths = paths.join(jump, ["tree", "message"], "left").select("tree", "leaf", F.explode(both).alias("at"))
            paths = paths.select("tree", "leaf", "at.message", "at.height")
        return paths


def best_branches(paths: DataFrame, nodes: DataFrame, branches: int) -> DataFrame:
    """``tree, leaf, rank`` of the branches with the highest scores in each tree."""
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")
    totals = paths.join(nodes, ["tree", "message"]).groupBy("tree", "leaf").agg(F.sum("score").alias("total"))
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).drop("total")


def format_trees(
    df: DataFrame, tree: str, message: str, parent: str, role: str = "role", text: str = "text", score: str | None = None, branches: int = 1
) -> DataFrame:
    """``tree, rank, formatted, loss_starts, loss_ends``: the best ``branches`` of each tree as conversations."""
    spark = df.sparkSession
    send_package(spark)
    tables = TreeTables(spark, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # In structs, NULL equals NULL, and joins need no other key than the columns themselves.
    keys = [F.struct(F.col(c).alias("id")).alias(name) for c, name in ((tree, "tree"), (message, "message"))]
    value = F.lit(0.0) if score is None else F.coalesce(F.col(score).cast("double"), F.lit(0.0))
    nodes = df.select(*keys, F.struct(F.col(parent).alias("id")).alias("parent"), value.alias("score"))
    nodes = nodes.groupBy("tree", "message").agg(F.min("parent").alias("parent"), F.sum("score").alias("score"))
    nodes = tables.store(nodes.repartition(tables.buckets, "tree"), "messages")
    paths = tables.store(tables.paths(nodes.select("tree", "message", "parent")), "paths")
    places = paths.join(best_branches(paths, nodes.select("tree", "message", "score"), branches), ["tree", "leaf"])
    texts = df.select(*keys, F.col(role).alias("role"), F.col(text).alias("text")).repartition(tables.buckets, "tree")
    turn = F.struct((-F.col("height")).alias("place"), "role", "text")
    turns = texts.join(places.select("tree", "message", "rank", "height"), ["tree", "message"])
    whole = turns.groupBy("tree", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    whole = whole.select(F.col("tree.id").alias("tree"), "rank", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [format_turns(r, t) for r, t in zip(batch["roles"], batch["texts"])]
            made = pd.DataFrame(made, columns=["formatted", "loss_starts", "loss_ends"], index=batch.index)
            yield batch[["tree", "rank"]].join(made)

    tree_type = df.schema[tree].dataType.simpleString()
    return whole.mapInPandas(write, f"tree {tree_type}, rank int, formatted string, loss_starts array<long>, loss_ends array<long>")


def reply_to_previous(df: DataFrame, tree: str, turn: str) -> DataFrame:
    """``df`` with ``parent``: the turn before each numbered turn of a tree; NULL for the first.

    Rows that repeat a turn number are one message.
    """
    order = Window.partitionBy(tree).orderBy(turn).rangeBetween(Window.unboundedPreceding, -1)
    return df.withColumn("parent", F.max(turn).over(order))


def read_back(formatted: str, starts: Sequence[int], ends: Sequence[int]) -> tuple[int, str, int, str, int]:
    """What a formatted conversation holds: its turns, and the text under its loss mask, by digest."""
    turns = read_turns(formatted)
    learned = "".join(unescape(formatted[a:b]) for a, b in zip(starts, ends))
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [hashlib.sha256(x.encode("utf-8", "replace")).hexdigest() for x in (whole, learned)]
    return len(turns), digests[0], len(learned), digests[1], len(formatted)


def audit(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``tree, rank``, counts and digests of turns and learned text."""
    send_package(conversations.sparkSession)
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_back(*row) for row in zip(batch["formatted"], batch["loss_starts"], batch["loss_ends"])]
            yield batch[["tree", "rank"]].join(pd.DataFrame(found, columns=names, index=batch.index))

    tree_type = conversations.schema["tree"].dataType.simpleString()
    facts = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return conversations.mapInPandas(read, f"tree {tree_type}, rank int, {facts}")
