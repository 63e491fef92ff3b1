"""A Merkle manifest of a dataset, with a proof for every row that it belongs to the published root.

Rows are leaves.  Each group (a source, say) has its own tree, whose nodes are digests of three nodes below; the groups' subroots are the leaves
of the tree above them.  Who holds a row, its proof and the root can check the row without the rest of the data.

Proofs are found by pointer jumping.  Every inner node starts with a pointer to its parent and the digests of its siblings.
A self-join then adds what the node at the pointer's end has, which doubles the distance, until all pointers reach the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitflow.llm.ordering import running_totals, same, to_every_task
from pitflow.llm.shared_tables import written

RUN = 3
#: The level of the subroots.  Trees of groups stay far below it.
TOP = 1_000
#: Steps of paths that are broadcast, some 150 bytes each.
BROADCAST_STEPS = 400_000
STEPS = "array<struct<before: string, after: string, subroot: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each written as its length in bytes, a colon and the value, or as a hyphen if null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("bigint").alias("tree"), level.cast("int").alias("level"), place.cast("bigint").alias("place"))


def _runs(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Gather nodes (tree, place, n, hash, row), n = nodes in the tree at this level, in runs until each tree has one node.

    Returns the runs of each level (tree, level, place, n, members, hash) and the last nodes (tree, hash).
    """
    runs, last = [], [nodes.filter("n = 1").select("tree", "hash")]
    while not (rest := nodes.filter("n > 1")).isEmpty():
        members = F.array_sort(F.collect_list(F.struct("place", "hash", "row")))
        gathered = rest.groupBy("tree", F.expr(f"place div {RUN}").alias("run"), "n").agg(members.alias("members"))
        hashed = gathered.withColumn("hash", digest(F.array_join("members.hash", ""))).withColumnRenamed("run", "place").withColumn("level", F.lit(level))
        runs.append(written(hashed, "merkle-runs", compression="zstd"))
        nodes = runs[-1].select("tree", "place", F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"), "hash", F.lit(None).cast("string").alias("row"))
        last.append(nodes.filter("n = 1").select("tree", "hash"))
        level += 1
    return runs, reduce(DataFrame.union, last)


def _steps(runs: DataFrame) -> DataFrame:
    """One step up for each member of the runs: (node, up, path, row, hash).  The path's only entry has the digests of the siblings before and after the
    node, and the run's digest if that is a subroot."""
    at, hashes = F.col("at"), F.col("members.hash")
    subroot = (F.col("n") <= RUN) & (F.col("level") < TOP)
    step = F.struct(F.array_join(F.slice(hashes, 1, at), "").alias("before"), F.array_join(F.slice(hashes, at + 2, RUN), "").alias("after"), F.when(subroot, F.col("hash")).alias("subroot"))
    up = F.when(subroot, _node(F.lit(-1), F.lit(TOP), F.col("tree"))).otherwise(_node(F.col("tree"), F.col("level") + 1, F.col("place")))
    return runs.select("*", F.posexplode("members").alias("at", "member")).select(
        _node(F.col("tree"), F.col("level"), F.col("member.place")).alias("node"), up.alias("up"), F.array(step).alias("path"), F.col("member.row").alias("row"), F.col("member.hash").alias("hash"))


def _paths_to_root(steps: DataFrame) -> DataFrame:
    """The whole path of every node that has a step: (node, path)."""
    pointers, distance = written(steps.select("node", "up", "path"), "merkle-paths", compression="zstd"), 1
    arrived = F.col("up.level") == F.lit(pointers.agg(F.max("up.level")).first()[0])
    while not (short := pointers.filter(~arrived)).isEmpty():
        # Pointers start above the leaves, so their ends lie higher than the distance.
        ends = pointers.filter(F.col("node.level") > distance).select(F.col("node").alias("up"), F.col("up").alias("end"), F.col("path").alias("more"))
        if ends.count() * distance <= BROADCAST_STEPS:
            ends = F.broadcast(ends)
        longer = short.join(ends, "up").select("node", F.col("end").alias("up"), F.concat("path", "more").alias("path"))
        pointers, distance = written(pointers.filter(arrived).union(longer), "merkle-paths", compression="zstd"), 2 * distance
    return pointers.select("node", "path")


def manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with the columns subroot, root and path added, one row for each row given.

    In a group, leaves go by id, then by digest; a null id comes first, a null group is a group of its own and the first one.  Repeated rows are leaves each.
    A group with one leaf has it as its subroot; a table with one group has that group's subroot as its root.  path lists the steps from leaf to root:
    array<struct<before, after, subroot>>, see ``siblings`` and ``folded``.
    """
    rows = leaves.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"), F.struct("*").alias("row"))
    placed = running_totals(rows, ["group"], ["id", "hash"], F.lit(1), "place")
    groups = to_every_task(running_totals(placed.groupBy("group").agg(F.count("*").alias("n")), [], ["group"], F.lit(1), "tree"))
    nodes = written(placed.join(groups, same(placed, groups, ["group"])).select("tree", "place", "n", "hash", "row"), "merkle-leaves", compression="zstd")

    runs, subroots = _runs(nodes, 0)
    n_groups = subroots.count()
    above = subroots.select(F.lit(-1).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).cast("bigint").alias("n"), "hash", F.lit(None).cast("string").alias("row"))
    top_runs, top = _runs(above, TOP)
    root = top.first()

    alone = nodes.filter("n = 1").select(_node(F.lit(-1), F.lit(TOP), F.col("tree")).alias("up"), F.expr(f"cast(array() as {STEPS})").alias("path"), "row", "hash")
    starts = [alone, *(_steps(r).select("up", "path", "row", "hash") for r in runs[:1])]
    found = reduce(DataFrame.union, starts)
    inner = [_steps(r).drop("row") for r in runs[1:] + top_runs]
    if inner:
        paths = _paths_to_root(reduce(DataFrame.union, inner)).select(F.col("node").alias("up"), F.col("path").alias("more"))
        found = found.join(paths, "up", "left").withColumn("path", F.concat("path", F.coalesce("more", F.expr(f"cast(array() as {STEPS})"))))
    subroot = F.get(F.filter("path", lambda s: s["subroot"].isNotNull()), 0)["subroot"]
    return found.select("row.*", F.coalesce(subroot, "hash").alias("subroot"), F.lit(root and root["hash"]).cast("string").alias("root"), "path")


def siblings(path: Column) -> Column:
    """All sibling digests on a path, from the leaf up and left to right, as one text."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path give; any other root means that the row was changed."""
    return F.aggregate(path, leaf, lambda below, s: digest(F.concat(s["before"], below, s["after"])))
