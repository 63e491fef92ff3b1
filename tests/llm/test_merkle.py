"""Manifests and proofs against plain recursion over small made-up tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pitflow.llm import merkle

h = lambda text: hashlib.sha256(text.encode()).hexdigest()


def slow_paths(hashes):
    """The root of a list of leaves, and each leaf's (before, after) steps."""
    paths, groups = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    paths[leaf].append(("".join(hashes[run[0] : i]), "".join(hashes[i + 1 : run[-1] + 1])))
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        hashes = [h("".join(hashes[i] for i in run)) for run in runs]
    return hashes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3}, {"a": 4}, {None: 1, "b": 1}, {None: 10, "a": 1, "b": 3, "z": 31, "zz": 100, "é": 9}])
def test_proofs_match_recursion(spark, sizes):
    rows = [(i, source, h(f"{source}{i}"), "x") for source, n in sizes.items() for i in range(n, 0, -1)]
    leaves = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, place string").repartition(5)
    trees = {s: slow_paths([h(f"{s}{i}") for i in range(1, n + 1)]) for s, n in sizes.items()}
    root, above = slow_paths([trees[s][0] for s in sizes])
    want = {(i, s): (trees[s][0], trees[s][1][i - 1] + above[k]) for k, s in enumerate(sizes) for i in range(1, sizes[s] + 1)}
    found = merkle.manifest(leaves)
    assert found.columns == ["doc_id", "source", "leaf", "place", "subroot", "root", "path"]
    found = found.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("siblings", merkle.siblings(F.col("path"))).collect()
    assert len(found) == len(rows)
    for r in found:
        subroot, path = want[r.doc_id, r.source]
        assert (r.root, r.subroot, [(s.before, s.after) for s in r.path]) == (root, subroot, path)
        assert r.folded == root and r.siblings == "".join(a + b for a, b in path)


def test_changed_rows_lead_elsewhere(spark):
    leaves = spark.createDataFrame([(i, "s", h(str(i)), h(str(i) + "!" * (i % 2))) for i in range(20)], "doc_id bigint, source string, leaf string, got string")
    found = merkle.manifest(leaves).withColumn("folded", merkle.folded(F.col("got"), F.col("path"))).collect()
    assert {r.doc_id for r in found if r.folded == r.root} == set(range(0, 20, 2))


def test_nulls_repeats_and_no_rows(spark):
    rows = [(None, None, h("a")), (None, None, h("a")), (None, "s", h("b")), (3, "s", h("b")), (3, "s", h("b")), (3, "s", h("c"))]
    leaves = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string")
    found = merkle.manifest(leaves).withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == 6 and all(r.folded == r.root for r in found)
    assert merkle.manifest(leaves.limit(0)).count() == 0


def test_leaf_digest_tells_values_apart(spark):
    row = spark.createDataFrame([(12, None, "é"), (12, "-", ""), (1, "2", "é")], "a bigint, b string, c string")
    got = [r[0] for r in row.select(merkle.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [h("2:12-2:é"), h("2:121:-0:"), h("1:11:22:é")]
