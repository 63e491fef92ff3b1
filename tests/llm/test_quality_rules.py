"""The measurements against plain loops, the policies and the ablation counts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pitflow.llm import quality_rules as rules

SPACE = r"[^\x20\x09-\x0D]+"


def measured(text):
    """The same figures, counted word by word."""
    text = text or ""
    words = re.findall(SPACE, text)
    seen, dup = set(), 0
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    for line in lines:
        dup += line in seen
        seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), dup, len(hit)


def odd_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a a", "x\n\nx\nx ", "\x85no break\x1cone", "é ü\nñ" * 30, "last\n", "\nfirst"]
    for _ in range(200):
        texts.append("".join(rng.choice(["the ", "a ", "öl ", "\n", "#x ", "| ", "\t", "𝒳"]) for _ in range(rng.randrange(120))))
    return [*texts, "word " * 300_000]


def test_measures_match_plain_counts(documents):
    texts = odd_texts()
    rows = rules.quality_ledger(documents(texts)).select("doc_id", "quality.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[m] for m in rules.MEASURES) == measured(texts[r.doc_id]), texts[r.doc_id]


def test_policy_keeps_rows_and_columns(documents):
    good = " ".join(f"word{i}" for i in range(80))
    docs = documents([good, good, "too short", None, "# " * 100]).withColumn("quality_ledger", F.lit("mine"))
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert rules.keep_good(docs.limit(0)).count() == 0


def test_ablation_counts(documents):
    ledger = rules.quality_ledger(documents(["short", "# # #", " ".join(f"#{i}" for i in range(60))])).select("quality.*")
    got = {r.rule: (r.documents, r.failed, r.rejected_alone) for r in rules.ablation(ledger).collect()}
    assert got["few_words"] == (3, 2, 1)
    assert got["symbols"] == (3, 2, 1)
    assert got["long_words"] == (3, 0, 0)
