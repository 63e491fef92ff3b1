"""Packing, the permutation and the shards, read back and compared with the tokenizer's own ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from pitflow.llm import training_order as order
from pitflow.session import run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts():
    rng = random.Random(9)
    parts = ["the", " ", "  ", "\n", " word", "é", "𝒳", "1234", "'ll", "\t", "　", ".", "x"]
    return ["", " ", "  a", " a b\nc d", *("".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(700)), "long word " * 20_000]


def test_ids_are_the_tokenizers_own():
    with open(PATH, "rb") as f:
        tokens = order.RankTokens(f.read())
    for text in texts():
        assert tokens.encode([text]).tolist() == [*tokens._encode(text), tokens.end], text


@pytest.mark.parametrize("size", [1, 2, 3, 17, 256, 1000])
def test_permutation(size):
    slots = order.permuted(np.arange(size), size, key=5)
    assert sorted(slots) == list(range(size))
    assert size < 17 or (slots != order.permuted(np.arange(size), size, key=6)).any()


def test_shards_hold_every_token_once(spark, documents):
    rows = [*texts(), None]
    ranks = order.load_ranks(spark, PATH)
    packed = order.pack_sequences(documents(rows).select("text"), ranks, 64)
    path = run_dir(spark, "shards-test")
    n = order.write_shards(packed, path, key=1, shard_records=100)
    read = {r.slot: r.ids for r in order.read_shards(spark, path, 64, 100).collect()}
    assert sorted(read) == list(range(n))
    in_order = sorted((r.part, r.place, bytes(r.ids)) for r in packed.collect())
    slots = order.permuted(np.arange(n), n, 1).tolist()
    assert [bytes(read[s]) for s in slots] == [ids for _, _, ids in in_order]
    tokens = order._tokens(ranks.value)
    ids = np.frombuffer(b"".join(ids for *_, ids in in_order), dtype="<u2")
    assert (ids != tokens.end).sum() == sum(len(tokens._encode(t)) for t in texts())
    assert sorted(r.slot for r in order.read_shards(spark, path, 64, 100, first_slot=250).collect()) == list(range(250, n))


def test_no_texts(spark, documents):
    packed = order.pack_sequences(documents(["x"]).limit(0).select("text"), order.load_ranks(spark, PATH), 8)
    path = run_dir(spark, "shards-test")
    assert order.write_shards(packed, path, 1, 10) == 0
    assert order.read_shards(spark, path, 8, 10).count() == 0
