"""SimHash fingerprints, links and groups against plain loops over small made-up inputs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from pitflow.llm import simhash
from pitflow.llm.components import connected_components


def slow_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    votes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def roots(n, links):
    root = list(range(n))
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def parts(values, links):
    """The groups that links make of the values."""
    at = {v: i for i, v in enumerate(values)}
    found = roots(len(values), [(at[a], at[b]) for a, b in links])
    return sorted(tuple(sorted(v for v, r in zip(values, found) if r == g)) for g in set(found))


def near_pairs(values, limit):
    return [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= limit]


def clustered(rng, n, flips):
    centres = [rng.getrandbits(64) for _ in range(max(1, n // 8))]
    out = {0, (1 << 64) - 1}
    while len(out) < n:
        v = rng.choice(centres)
        for _ in range(rng.randrange(flips)):
            v ^= 1 << rng.randrange(64)
        out.add(v)
    return sorted(out)


@pytest.mark.parametrize("limit", [0, 3, 4, 7])
def test_links_inside_buckets(limit, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARISONS", 50)
    rng = random.Random(limit)
    buckets = [clustered(rng, n, 9) for n in (2, 3, 63, 64, 65, 200)]
    values = np.array([v for b in buckets for v in b], dtype="<u8")
    links = list(simhash._spanning_links(values, np.cumsum([len(b) for b in buckets]), limit))
    assert len(links) < len(values)
    for bucket in buckets:
        mine = [(a, b) for a, b in links if a in bucket and b in bucket]
        assert parts(bucket, mine) == parts(bucket, near_pairs(bucket, limit))


@pytest.mark.parametrize("usual_bucket, tile", [(64, 2048), (0, 2048), (64, 7)])
def test_no_link_is_lost(spark, monkeypatch, usual_bucket, tile):
    monkeypatch.setattr(simhash, "USUAL_BUCKET", usual_bucket)
    monkeypatch.setattr(simhash, "TILE", tile)
    values = clustered(random.Random(tile), 400, 8)
    frame = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "v bigint")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(frame).collect()]
    assert parts(values, links) == parts(values, near_pairs(values, 4))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (70, 71), (71, 70), (70, 71)]
    rng.shuffle(links)
    want = {i: r for i, r in enumerate(roots(140, links)) if i != r}
    got = connected_components(spark.createDataFrame([*links, (None, 3)], "x bigint, y bigint"))
    assert {r.node: r.root for r in got.collect()} == want


def test_groups_match_brute_force(documents):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(n)) for n in (200, 300, 2, 3, 4, 5)]
    texts = [None, "", " \n", *base, base[0], base[0].upper(), base[0] + " tail", "x y " + base[1], "Éa é " * 40, "w " * 200_000]
    docs = documents([(i + 10, t) for i, t in enumerate(texts)] + [(None, base[0]), (None, "alone in the world of words"), (10, None)])
    prints = [slow_fingerprint(t, 4) for t in texts]
    root = roots(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4])
    rows = simhash.near_duplicate_groups(docs.withColumnRenamed("lang", "fingerprint").withColumnRenamed("source", "id")).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        if r.doc_id is not None:
            assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.doc_id - 10], root[r.doc_id - 10] + 10)
    assert sorted(str(r.component_id) for r in rows if r.doc_id is None) == ["13", "None"]
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == sorted({r + 10 for r in root})
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(documents):
    texts = ["the old miners dig deep holes at night", "trucks carry ore to the crusher all day", "rain fell on the quiet town for a week"]
    pairs = [(i, t) for i in (None, 7) for t in texts]
    kept = simhash.keep_one_of_each_group(documents([*pairs, (3, texts[0])])).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(3, texts[0]), (7, texts[1]), (7, texts[2])])
    kept = simhash.keep_one_of_each_group(documents([(None, t) for t in texts * 2])).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
