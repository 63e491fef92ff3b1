"""Hard negatives for contrastive training: for an anchor and each of its positives, the nearest rows of other labels that aren't too near.

Anchors are compared with all rows, a block of anchors at a time.  The anchors of a block form a spanning tree of short edges.  A row's score
with an anchor differs from its score with the anchor's parent by no more than the length of their edge times the row's norm, so most scores follow
within bounds from those above, and only rows whose bounds overlap the wanted window are scored anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitflow.llm.ordering import running_totals
from pitflow.llm.shared_tables import written
from pitflow.session import run_dir

#: Anchors that are sent to every task at once, a few MB.
ANCHORS_AT_ONCE = 4096
#: Rows that a task scores at once.
ROWS_AT_ONCE = 1 << 14
#: Vectors must be shorter than this, so that scores fit into 64 bits.
LONGEST = 2.0**31
#: Up to this length, scores are exact in floating point.
EXACT = 2.0**26


def quantised(vector: Column, scale: int) -> Column:
    """Components as whole numbers, floor(scale * x); null if any is null or not finite, or if the vector is LONGEST or longer."""
    wide = F.transform(vector, lambda x: x.cast("double") * scale)
    length = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) * (F.abs(x) + 1)))
    return F.when(length < LONGEST, F.transform(wide, lambda x: F.floor(x)))


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree from the first point: an order in which parents come first and large branches last, each point's parent, and the edge's length."""
    n = len(points)
    parent, length = np.full(n, -1), np.full(n, np.inf)
    joined, children, at, added = np.zeros(n, dtype=bool), [[] for _ in range(n)], 0, []
    squares = (points**2).sum(axis=1)
    for _ in range(n):
        joined[at] = True
        added.append(at)
        far = squares + squares[at] - 2 * (points @ points[at])
        nearer = ~joined & (far < length)
        length[nearer], parent[nearer] = far[nearer], at
        at = int(np.argmin(np.where(joined, np.inf, length)))
    length = np.sqrt(((points - points[parent]) ** 2).sum(axis=1))  # exact, unlike the differences above
    size = np.ones(n, dtype=int)
    for i in reversed(added[1:]):
        size[parent[i]] += size[i]
        children[parent[i]].append(i)
    order, stack = [], [0] if n else []
    while stack:
        order.append(stack.pop())
        stack += sorted(children[order[-1]], key=lambda i: -size[i])
    return np.array(order, dtype=int), parent, length


class Anchors:
    """A block of anchors as arrays, with their tree."""

    def __init__(self, rows: list):
        self.ids = np.array([r.id for r in rows], dtype=np.int64)
        self.labels = np.array([r.label for r in rows], dtype=np.int64)
        width = max((len(r.vector) for r in rows), default=0)
        self.vectors = np.array([r.vector + [0] * (width - len(r.vector)) for r in rows], dtype=np.int64).reshape(len(rows), width)
        self.norm = float(np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1)).max(initial=0.0))
        self.order, self.parent, self.length = spanning_tree(self.vectors.astype(float))
        self.last_child = np.full(len(rows), -1)
        for i in self.order[1:]:
            self.last_child[self.parent[i]] = i


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components count as 0, and those that no anchor has make no difference."""
    sizes = np.asarray(vectors.value_lengths())
    values, row = np.asarray(vectors.flatten()), np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    used = place < width
    out[row[used], place[used]] = values[used]
    return out


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:n]
    return scores[first], ids[first]


class Search:
    """The best rows of each anchor's windows among all rows seen so far.

    ``windows`` has an array of (lowest, highest) scores for each anchor; ``alike`` tells whether rows of the anchor's label are wanted or of others.
    """

    def __init__(self, anchors: Anchors, windows: list[np.ndarray], alike: bool, n: int):
        self.anchors, self.windows, self.alike, self.n = anchors, [w.copy() for w in windows], alike, n
        none = np.zeros(0, dtype=np.int64)
        self.found = [[(none, none)] * len(w) for w in windows]
        self.rescored = 0

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree, norms = self.anchors, np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        longest = max(norms.max(initial=0.0), tree.norm)
        exact, margin = longest < EXACT, 1 + 1e-14 * longest**2
        kind = np.float64 if exact else np.int64
        vectors, known = vectors.astype(kind), {}
        for a in tree.order.tolist():
            above, anchor = int(tree.parent[a]), tree.vectors[a].astype(kind)
            if above < 0:
                scores, far = (vectors @ anchor).astype(np.int64), np.zeros(len(ids))
            else:
                scores, far = known.pop(above) if tree.last_child[above] == a else tuple(x.copy() for x in known[above])
                far += tree.length[a]
            windows = self.windows[a]
            if len(windows):
                slack = far * norms * (1 + 1e-9) + margin
                near = np.flatnonzero((scores + slack >= windows[:, 0].min()) & (scores - slack <= windows[:, 1].max()) & ((labels == tree.labels[a]) == self.alike))
                old = near[far[near] > 0]
                scores[old], far[old] = (vectors[old] @ anchor).astype(np.int64), 0.0
                self.rescored += len(old)
                self._keep(a, scores[near], ids[near])
            if tree.last_child[a] >= 0:
                known[a] = scores, far

    def _keep(self, a: int, scores: np.ndarray, ids: np.ndarray) -> None:
        other = ids != self.anchors.ids[a]
        for w, (low, high) in enumerate(self.windows[a].tolist()):
            inside = other & (scores >= low) & (scores <= high)
            if inside.any():
                old = self.found[a][w]
                new = _best(np.concatenate([old[0], scores[inside]]), np.concatenate([old[1], ids[inside]]), self.n)
                self.found[a][w] = new
                if len(new[0]) == self.n:  # only better rows, or as good ones with a smaller id, can still enter
                    self.windows[a][w, 0] = new[0][-1]

    def rows(self) -> pa.RecordBatch:
        found = [(self.anchors.ids[a], w, s, i) for a, windows in enumerate(self.found) for w, (scores, ids) in enumerate(windows) for s, i in zip(scores.tolist(), ids.tolist())]
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "window", "score", "id"])


def _search(rows: DataFrame, anchors: Anchors, windows: list[np.ndarray], alike: bool, n: int) -> DataFrame:
    """The first ``n`` rows of each anchor's windows: (anchor, window, score, id, rank).  Each task sends on its own first ``n``."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = sent.value
        search = Search(anchors, windows, alike, n)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                search.see(np.asarray(part.column("id")), np.asarray(part.column("label")), _matrix(part.column("vector"), anchors.vectors.shape[1]))
        yield search.rows()

    found = rows.mapInArrow(scan, "anchor bigint, window bigint, score bigint, id bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= n)


def mine(rows: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the first ``negatives`` rows of other labels whose score lies between ``least`` and ``most`` per cent
    of the positive's: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor; ``vector_col`` has whole numbers, see ``quantised``.  Higher scores come first, ties by the smaller id.
    Positives are the first ``positives`` rows of the anchor's label with another id than its own.  Rows without an id, label or vector take no part.  Missing
    components of shorter vectors count as 0.  Repeated rows count as often as they occur, but an anchor's id counts once, with its smallest label and vector.
    """
    chosen = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor"))
    chosen = written(chosen.dropna(subset=["id", "label", "vector"]), "vectors")
    single = chosen.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    anchors = written(running_totals(single, [], ["label", "id"], F.lit(1), "place"), "anchors")  # anchors of one label are more alike
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "hard-negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    others = chosen.select("id", "label", "vector")
    for first in range(0, anchors.count(), ANCHORS_AT_ONCE):
        block = Anchors(anchors.filter((F.col("place") >= first) & (F.col("place") < first + ANCHORS_AT_ONCE)).collect())
        any_score = np.array([[-(1 << 62), 1 << 62]])
        near = written(_search(others, block, [any_score] * len(block.ids), True, positives), "positives")
        windows = {int(i): [] for i in block.ids}
        for r in near.orderBy("anchor", "rank").collect():  # few for each anchor of the block
            windows[r.anchor].append((-(-least * r.score // 100), most * r.score // 100))
        wanted = [np.array(windows[int(i)], dtype=np.int64).reshape(-1, 2) for i in block.ids]
        of = near.select("anchor", (F.col("rank") - 1).cast("bigint").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = _search(others, block, wanted, False, negatives).join(F.broadcast(of), ["anchor", "window"])
        found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
