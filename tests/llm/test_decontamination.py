"""Contaminated words against a plain search, over made-up documents and benchmark items."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from pitflow.llm import decontamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        known = words(item_text)
        n = min(10, len(known))
        for window in {tuple(known[i : i + n]) for i in range(len(known) - n + 1)} if n else ():
            for i in range(len(doc) - n + 1):
                if tuple(doc[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def inputs():
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["red", "Blue", "é", "9", "É", "x-y"]) for _ in range(n))
    items = [(i, some(rng.choice([10, 11, 25]))) for i in range(12)] + [(100, None), (101, " .,"), (102, "lone-wolf"), (103, "Blue É é 9 red"), (2, some(14))]
    docs = [None, "", "...", "LONE! wolf", "lone wölf", "word " * 50_000]
    for _ in range(60):
        copied = words(rng.choice(items)[1])
        at = rng.randrange(len(copied) + 1)
        docs.append(some(rng.randrange(30)) + "\n" + ", ".join(copied[at:]).upper() + " " + some(rng.randrange(20)) + " " + " ".join(copied))
    return docs, items


@pytest.mark.parametrize("at_once", [300_000, 40])
def test_matches_a_plain_search(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", at_once)
    texts, items = inputs()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(texts).withColumnRenamed("lang", "items").withColumnRenamed("source", "row")
    rows = decontamination.contamination(docs.union(docs.filter("doc_id = 3")), benchmark).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == searched(texts[r.doc_id], items), texts[r.doc_id]


def test_several_scans_of_rows_without_a_fixed_order(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 10)
    texts, items = inputs()
    anew = F.udf(lambda: random.SystemRandom().random(), "double").asNondeterministic()
    docs = documents(texts).coalesce(1).withColumn("order", anew()).sortWithinPartitions("order").drop("order")
    for r in decontamination.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect():
        assert (r.n_words, r.n_hit, r["items"]) == searched(texts[r.doc_id], items), texts[r.doc_id]


def test_contaminated_documents_go(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id bigint, text string")
    docs = documents(["clean text", "say ONE two three four five six seven eight nine ten!", None, "one two three"])
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0


def test_clean_rows_stay_whatever_their_ids(spark, documents):
    copied = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, copied)], "item_id bigint, text string")
    docs = documents([(None, copied), (None, "clean"), (5, copied), (5, "clean too")])
    assert sorted(r.text for r in decontamination.drop_contaminated(docs, benchmark).collect()) == ["clean", "clean too"]
