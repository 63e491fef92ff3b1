"""The language model against a plain Kneser-Ney recursion, and its verdicts on held-out made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitflow.llm import language_model as lm


class Plain:
    """Interpolated modified Kneser-Ney over dictionaries of word pairs, straight from its definition."""

    def __init__(self, texts):
        padded = [[None, *t.split(), None] for t in texts if t and t.split()]
        self.n = Counter(pair for words in padded for pair in zip(words, words[1:]))
        self.follows = Counter(b for _, b in self.n)
        self.after = defaultdict(dict)
        for (a, b), n in self.n.items():
            self.after[a][b] = n
        self.d2, self.d1 = (self._discounts(Counter(c.values())) for c in (self.n, self.follows))

    def _discounts(self, n):
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        return [0] + [min(i, max(0.1, i - (i + 1) * y * n[i + 1] / n[i])) if n[1] and n[i] else 0.5 for i in (1, 2, 3)]

    def _p(self, counts, d, word, lower):
        total, count = sum(counts.values()), counts.get(word, 0)
        return (count - d[min(count, 3)]) / total + sum(d[min(c, 3)] for c in counts.values()) / total * lower

    def p(self, a, b):
        lower = self._p(self.follows, self.d1, b, 1 / (len(self.follows) + 1))
        return self._p(self.after[a], self.d2, b, lower) if self.after.get(a) else lower

    def perplexity(self, text):
        words = [None, *text.split(), None]
        return np.exp2(-np.mean([np.log2(self.p(a, b)) for a, b in zip(words, words[1:])]))


def scores(spark, trained_on, texts):
    model = lm.train(spark.createDataFrame([(t,) for t in trained_on], "text string"))
    rows = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "id bigint, lang string, text string")
    return [r.perplexity for r in lm.perplexities(rows, *model).orderBy("id").collect()]


def test_perplexities_match_the_definition(spark):
    rng = random.Random(1)
    text = lambda words: " ".join(rng.choice(words) for _ in range(rng.randrange(1, 40)))
    texts = [text(["a", "a", "b", "cé.", "слово", "𝒳A", "d", "e", "f"]) for _ in range(25)]
    new = [text(["a", "b", "слово", "new", "newer"]) for _ in range(25)]
    found = scores(spark, [*texts, None, "", " \n"], [*texts, *new, None, "", " \n"])
    plain = Plain(texts)
    assert found[:50] == pytest.approx([plain.perplexity(t) for t in texts + new], rel=1e-6)
    assert found[50:] == [None] * 3


@pytest.mark.parametrize("words", [["the old", "miners dig", "deep holes", "at night", "near town"], ["старый дом", "стоит у", "тихой реки", "за лесом"]])
def test_word_order_counts(spark, words):
    rng = random.Random(3)
    text = lambda: " ".join(rng.choice(words) for _ in range(40))
    good = [text() for _ in range(20)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in good]
    found = scores(spark, [text() for _ in range(60)], good + shuffled)
    assert max(found[:20]) < min(found[20:])


def made_up(rng, good):
    syllables = ["lo", "ren", "ta", "mi", "ost", "e", "dan"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(60, 200))]
    return " ".join(words) + "." if good else " | ".join(w.upper() + rng.choice("#$%") for w in words)


def test_held_out_texts(spark, documents):
    rng = random.Random(2)
    texts = [made_up(rng, good=i % 4 > 0) for i in range(240)]
    docs = documents([*texts, None, ""]).withColumnRenamed("n_chars", "q").withColumnRenamed("source", "perplexity")
    trusted = spark.createDataFrame([(i,) for i in range(120) if i % 4 > 0] * 2 + [(None,)], "doc_id bigint")
    rows = {r.doc_id: r.kept for r in lm.judge_by_perplexity(docs, trusted).collect()}
    assert len(rows) == 242 and not rows[240] and not rows[241]
    right = sum(rows[i] == (i % 4 > 0) for i in range(120, 240))
    assert right >= 118
    assert lm.judge_by_perplexity(docs, trusted.limit(0)).filter("kept").count() == 0
    assert lm.judge_by_perplexity(docs.limit(0), trusted).count() == 0


def test_one_common_word_repeated_is_not_kept(spark, documents):
    rng = random.Random(4)
    good = [made_up(rng, good=True) for _ in range(200)]
    docs = documents([*good, *(" ".join([word] * 150) for word in ("lo", "ta", "dan"))])
    trusted = spark.createDataFrame([(i,) for i in range(150)], "doc_id bigint")
    kept = {r.doc_id: r.kept for r in lm.judge_by_perplexity(docs, trusted).collect()}
    assert not any(kept[i] for i in (200, 201, 202))
    assert sum(kept[i] for i in range(150, 200)) >= 49
