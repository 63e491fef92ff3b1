"""Word and line hashes on texts made to collide under weak hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pitflow.llm import quality_rules, substring_dedup
from pitflow.llm.words import text_blocks


def alike_twins(n=4096):
    """Two different strings whose letters differ in sign like the Thue-Morse sequence: sums of powers modulo 2**64 can't tell them apart."""
    odd = [i.bit_count() % 2 for i in range(n)]
    return "".join("ab"[x] for x in odd), "".join("ba"[x] for x in odd)


def test_equal_hashes_mean_equal_words():
    words = ["", "a", "a\0", "\0a", "abcdefg", "abcdefg\0", "abcdefgh", "é", "x" * 100, *alike_twins()]
    (block,) = text_blocks(pa.array([" ".join(words), "abcdefgh a " + "x" * 100]))
    found = dict(zip(words[1:], block.word_hashes().tolist()))
    assert len(set(found.values())) == len(words) - 1
    assert block.word_hashes()[-3:].tolist() == [found["abcdefgh"], found["a"], found["x" * 100]]
    assert block.hashes(np.array([0]), np.array([0])) != block.hashes(np.array([0]), np.array([1]))


def test_twins_are_different_lines_and_words(documents):
    first, second = alike_twins()
    ledger = quality_rules.quality_ledger(documents([f"{first}\n{second}\n{first}"])).select("quality.*").first()
    assert ledger.n_dup_lines == 1
    text = " ".join(f"w{i}" for i in range(49))
    rows = substring_dedup.remove_repeated_passages(documents([f"{text} {first}", f"{text} {second}", f"{text} {first}"])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(0, 0), (1, 0), (2, 50)]
