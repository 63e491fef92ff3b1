"""Repeated passages against a plain search over small made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from pitflow.llm import substring_dedup as dedup


def searched(docs, k):
    """{id: (n_words, n_removed, kept text)} by looking every window up in a dictionary."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - k + 1):
            first.setdefault(tuple(words[i][at : at + k]), i)
    out = {}
    for i, w in words.items():
        gone = {at + j for at in range(len(w) - k + 1) if first[tuple(w[at : at + k])] < i for j in range(k)}
        out[i] = len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)
    return out


def passages(rng, n, k):
    some = lambda size: [rng.choice(["the", "a", "of", "Öl", "x.", "é"]) + str(rng.randrange(30)) for _ in range(size)]
    shared = [some(rng.randrange(k, 3 * k)) for _ in range(6)]
    docs = {-3: None, -2: "", -1: " \n", 0: "w " * 5000, 1: "w " * 300}
    for i in range(2, n):
        parts = [p for _ in range(rng.randrange(4)) for p in (some(rng.randrange(k)), rng.choice(shared)[rng.randrange(5) :])]
        docs[i] = rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p) + " " + " ".join(some(3))
    return docs


@pytest.mark.parametrize("k, common, batch", [(50, 2000, 10_000), (12, 3, 10_000), (5, 20, 7), (1, 2000, 50)])
def test_matches_a_plain_search(spark, documents, monkeypatch, k, common, batch):
    monkeypatch.setattr(dedup, "COMMON", common)
    docs = passages(random.Random(k), 150, k)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = dedup.remove_repeated_passages(documents(list(docs.items())).withColumnRenamed("lang", "id"), window_words=k).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = searched(docs, k)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.n_removed, r.text) == want[r.doc_id], r.doc_id


def test_rows_sharing_or_lacking_an_id(documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents([(5, text), (5, text), (5, "more " + text), (None, text), (6, text + " end")])
    rows = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in dedup.remove_repeated_passages(docs).collect())
    assert rows == [("5", 60, 0), ("5", 60, 0), ("5", 61, 0), ("6", 61, 60), ("None", 60, 0)]
    assert dedup.remove_repeated_passages(docs.limit(0)).count() == 0
