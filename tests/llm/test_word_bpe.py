"""Encoding and decoding against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitflow.llm import word_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def texts():
    rng = random.Random(3)
    odd = [None, "", "  \n", "Don't  you'll 's '", "x<|endoftext|>y <|startoftext|>", "<|EndOfText|>", "a\x1cb\x85c d　e",
           "é é ́x", "ΣΑΣ İstanbul ß ﬁ", "日本語のテキスト 12345 ½ ²", "a" * 5000, "!?" * 400, "\x00\x07", "𝒳𝒴 👩‍👩‍👧 🇩🇪", "aaa aaaa aaaaa"]
    parts = ["the", "tion", "ing", "er", "e", "q", "Z", "é", "ü", "ß", "'t", "9", "!", "$$", " ", "\n", "Ω", "न", "‍", "</w>"]
    return odd + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]


def test_same_ids_and_text_as_the_library(spark, documents, library):
    rows = texts()
    tokenizer = word_bpe.load_tokenizer(spark, PATH)
    got = documents(rows).withColumn("ids", word_bpe.encode(F.col("text"), tokenizer)).withColumn("back", word_bpe.decode(F.col("ids"), tokenizer))
    got = got.collect()
    assert len(got) == len(rows)
    for r in got:
        want = library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want, rows[r.doc_id]
        assert r.back == library.decode(want, skip_special_tokens=False)


def test_known_words_can_be_forgotten(monkeypatch, library):
    monkeypatch.setattr(word_bpe, "KNOWN_WORDS", 5)
    with open(PATH, encoding="utf-8") as f:
        encoder = word_bpe.WordBpe(f.read())
    for _ in range(3):
        for text in ("the thing they thought of", "other things entirely, then"):
            assert encoder.encode_texts([text.encode()])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_other_tokenizers_are_refused(spark):
    with pytest.raises(ValueError):
        word_bpe.load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
