"""Source mixes against their targets, over small made-up documents."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitflow.llm import mixing

DOCS = "row bigint, source string, size bigint, text string"


def documents(spark, sizes):
    """sizes: for each source the sizes of its documents; word i of document r is r.i"""
    rows = [(s, n) for s, ns in sizes.items() for n in ns]
    return spark.createDataFrame([(r, s, n, "  ".join(f"{r}.{i}" for i in range(n))) for r, (s, n) in enumerate(rows)], DOCS).repartition(3)


def weighted(docs, weights):
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.coalesce(*(F.when(F.col("source").eqNullSafe(F.lit(s)), w) for s, w in weights.items()))
    return mixing.targets(sources.withColumn("weight", weight))


def test_excess_goes_to_the_others(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 100, 5), ("c", 1000, 1), (None, 0, 3), ("d", 890, 1)], "source string, source_size bigint, weight int")
    found = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert found == pytest.approx({"a": 30, "b": 300, "c": 835, "d": 835, None: 0})
    assert mixing.targets(sources.limit(0)).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    sizes = {"a": [900] * 4, "b": [400] * 9, None: [37] * 100}
    docs = documents(spark, sizes)
    sources = weighted(docs, {"a": 3, "b": 2, None: 1})
    pieces = mixing.mix(docs, sources, seed=5, block_words=50, shard_blocks=40).collect()
    target = {r.source: r.target for r in sources.collect()}
    heap, want = [(-t, 1, str(s)) for s, t in target.items()], []
    heapq.heapify(heap)
    for _ in range(round(sum(target.values()) / 50)):
        _, turn, s = heap[0]
        want.append(s)
        heapq.heapreplace(heap, (-target[None if s == "None" else s] / (turn + 2), turn + 2, s))
    seats = {p.seat: str(p.source) for p in pieces}
    per_shard = lambda order: [Counter(order[i : i + 40]) for i in range(0, len(order), 40)]
    assert sorted(seats) == list(range(len(want)))
    assert per_shard([seats[i] for i in sorted(seats)]) == per_shard(want)
    assert all(p.shard == p.seat // 40 for p in pieces)


def test_mix_is_near_its_targets_and_repeats_no_document_too_often(spark):
    sizes = {"a": [5, 700, 0, 3], "b": [1] * 500, "c": [20_000], None: [90] * 30, "tiny": [40]}
    docs = documents(spark, sizes).withColumn("seat", F.lit("x"))
    sources = weighted(docs, {"a": 9, "b": 1, "c": 1, None: 3, "tiny": 9})
    pieces = mixing.mix(docs, sources, seed=1)
    taken = defaultdict(int)
    for r in pieces.groupBy("row", "source").agg(F.sum("n_words").alias("n")).collect():
        taken[r.source] += r.n
        size = next(n for i, n in enumerate(n for ns in sizes.values() for n in ns) if i == r.row)
        assert 0 < r.n <= 3 * size
    for r in sources.collect():
        assert abs(taken[r.source] - r.target) <= 2 * mixing.BLOCK_WORDS
    assert sorted(map(tuple, pieces.collect())) == sorted(map(tuple, mixing.mix(docs.repartition(5), sources, seed=1).collect()))
    assert mixing.mix(docs.limit(0), sources.limit(0), seed=1).count() == 0


def test_texts_of_the_mix(spark):
    sizes = {"a": [130, 20, 75], "b": [10]}
    docs = documents(spark, sizes)
    sources = weighted(docs, {"a": 1, "b": 1})
    pieces = mixing.mix(docs, sources, seed=3, block_words=16)
    texts = mixing.mixed_texts(docs, pieces).orderBy("seat").collect()
    words = [w for t in texts if t.source == "a" for w in t.text.split(" ")]
    assert len(words) == pieces.filter("source = 'a'").agg(F.sum("n_words")).first()[0]
    assert all(len(t.text.split(" ")) == 16 for t in texts if t.source == "a")
    starts = [i for i, w in enumerate(words) if w.endswith(".0")]  # documents come whole and in order until the mix ends
    for i, j in zip(starts, starts[1:]):
        assert [w.split(".")[1] for w in words[i:j]] == [str(k) for k in range(j - i)]


def test_word_counts(spark):
    rows = spark.createDataFrame([("a b c\n d",), (None,), ("",), ("  ",), ("x " * 2_000_000,)], "text string")
    assert [r[0] for r in rows.select(mixing.count_words(F.col("text"))).collect()] == [3, 0, 0, 0, 2_000_000]
