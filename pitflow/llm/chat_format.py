"""Reply trees as training conversations: root-to-leaf paths are found and scored by self-joins, and the best ones formatted.

A turn is written ``<turn>role``, a line feed, the text, ``</turn>`` and a line feed.  Control strings inside
texts get a backslash after their ``<``, which reading takes off again, so any text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitflow.llm.shared_tables import written

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>)", r"<$1$2")


def linear_replies(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Plain conversations as reply trees with one branch: each row answers the one before it.

    Rows go by turn; rows without a turn come last, and rows that share a turn go by role, then text.  Every row counts, repeated ones too,
    but rows that name no conversation are left out.
    """
    rows = turns.filter(F.col(conversation_col).isNotNull()).select(F.col(conversation_col).alias("tree"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    order = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    node = F.row_number().over(order).cast("bigint")
    return rows.select("tree", node.alias("node"), "role", "text", F.lit(0.0).alias("score")).withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))


def reply_steps(nodes: DataFrame) -> list[DataFrame]:
    """Steps of 1, 2, 4, ... replies up the trees, one table for each length: (tree, node, up, total), total = scores from the node up to below ``up``.

    Each table comes from joining the one before with itself, so a chain of n replies takes log n joins.  The last table is empty.
    """
    links = nodes.filter("parent is not null").select("tree", "node", F.col("parent").alias("up"), F.col("score").alias("total"))
    known = nodes.select("tree", F.col("node").alias("up"))
    steps = [written(links.join(known, ["tree", "up"], "left_semi").select("tree", "node", "up", "total"), "reply-steps")]
    n_links = steps[0].count()
    while not steps[-1].isEmpty():
        if 1 << len(steps) > 2 * n_links + 2:
            raise ValueError("some replies answer each other in a circle")
        near, far = steps[-1], steps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("total").alias("more"))
        steps.append(written(near.join(far, ["tree", "up"]).select("tree", "node", F.col("top").alias("up"), (F.col("total") + F.col("more")).alias("total")), "reply-steps"))
    return steps


def leaf_scores(nodes: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """The mean score of the nodes from each leaf up to its root: (tree, leaf, score).

    A leaf goes up by the longest step that is left, then by shorter ones, so there is one row for each leaf however long its path."""
    leaves = nodes.select("tree", "node").join(steps[0].select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    at = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0.0).alias("sum"), F.lit(1).cast("bigint").alias("n"))
    for k in reversed(range(len(steps) - 1)):
        taken = F.when(F.col("up").isNotNull(), F.lit(1 << k)).otherwise(0)
        at = at.join(steps[k], ["tree", "node"], "left").select("tree", "leaf", F.coalesce("up", "node").alias("node"), (F.col("sum") + F.coalesce("total", F.lit(0.0))).alias("sum"), (F.col("n") + taken).alias("n"))
    root = nodes.select("tree", "node", "score")
    return at.join(root, ["tree", "node"]).select("tree", "leaf", ((F.col("sum") + F.col("score")) / F.col("n")).alias("score"))


def reply_paths(leaves: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """The paths from the given leaves (tree, leaf, ...) up to their roots: a row for each node, with the columns node and above, the replies from it to the leaf.

    Going through the steps from the longest down reaches each node of a path exactly once."""
    kept = leaves.columns
    paths = leaves.withColumn("node", F.col("leaf")).withColumn("above", F.lit(0).cast("bigint"))
    for k in reversed(range(len(steps) - 1)):
        higher = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("above") + (1 << k)).alias("above")))
        both = F.explode(F.array_compact(F.array(F.struct("node", "above"), higher)))
        paths = paths.join(steps[k].drop("total"), ["tree", "node"], "left").select(*kept, both.alias("at")).select(*kept, "at.*")
    return paths


def format_conversations(nodes: DataFrame, best: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The ``best`` branches of each tree, each formatted as one conversation.

    ``nodes`` has tree, node, parent (null for a root), role, text and score; (tree, node) is unique and neither is null; a node whose parent doesn't exist is a root.
    Branches rank by the mean score of their nodes, ties by the smaller leaf.  Returns tree, leaf, rank, formatted and loss_spans: where
    the texts of ``trained_role`` lie in formatted (code points, end exclusive).  Null texts and roles are written as empty ones; null scores count as 0.
    """
    plain = nodes.select("tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    nodes = written(plain, "reply-nodes")
    steps = reply_steps(nodes)
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = written(leaf_scores(nodes, steps).withColumn("rank", rank).filter(F.col("rank") <= best).drop("score"), "reply-branches")

    start = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n"))
    turns = reply_paths(chosen, steps).join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree", "leaf", "rank", "above", "role", start.alias("start"), escape(F.col("text")).alias("text"))
    size = F.length("start") + F.length("text") + len(CLOSE)
    end = F.sum(size).over(Window.partitionBy("tree", "leaf", "rank").orderBy(F.desc("above"))) - len(CLOSE)
    span = F.when(F.col("role") == trained_role, F.struct((end - F.length("text")).alias("start"), end.alias("end")))
    placed = turns.select("tree", "leaf", "rank", (-F.col("above")).alias("place"), F.concat("start", "text", F.lit(CLOSE)).alias("written"), span.alias("span"))
    return placed.groupBy("tree", "leaf", "rank").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "written"))), lambda t: t["written"]), "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>."""
    parts = F.split(formatted, CLOSE, -1)
    body = lambda part: F.substring(part, F.lit(len(OPEN) + 1), F.length(part))
    role = lambda part: F.substring_index(body(part), "\n", 1)
    read = lambda part: F.struct(F.url_decode(role(part)).alias("role"), unescape(F.substring(body(part), F.length(role(part)) + 2, F.length(part))).alias("text"))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), read)


def read_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order and as they were before escaping."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
