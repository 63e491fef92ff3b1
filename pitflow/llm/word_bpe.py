"""Byte-pair encoding of whole texts with a word-end vocabulary, and decoding back to token text.

Words are encoded along a prefix tree.  The last token of a prefix depends only on the last tokens of
shorter prefixes: it is the one suffix that is a token and may follow the last token of what comes
before it.  Walking the distinct words in sorted order is a depth-first walk of their prefix tree, so a
stack of last tokens serves all words that share a prefix, and each shared prefix is worked out once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are encoded in runs of about so many bytes, and so many distinct words stay known between runs.
RUN_BYTES = 1 << 20
KNOWN_WORDS = 200_000


class Recent(dict):
    """A dictionary of bounded size: entries in use stay, those not asked for in a while are forgotten."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def unknown(self, keys: set) -> set:
        """The keys without an entry.  The entries of all others stay at least until the next call."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()
        new = keys.difference(self)
        self.update((k, self.older[k]) for k in new if k in self.older)
        return new.difference(self)


class WordBpe:
    """Encoder for a tokenizer file with a BPE model, a word-end suffix and no decoder."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        model = parts["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end or parts.get("decoder") or model.get("continuing_subword_prefix"):
            raise ValueError("needs a BPE tokenizer with an end-of-word suffix and no decoder")
        library = Tokenizer.from_str(definition)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.names = {i: t for t, i in self.vocab.items()}
        self._inner = {t: i for t, i in self.vocab.items() if not t.endswith(self.end)}
        self._final = {t.removesuffix(self.end): i for t, i in self.vocab.items() if t.endswith(self.end)}
        self._suffixes = {t[i:] for t in [*self._inner, *self._final] for i in range(len(t))}
        self._follows: dict[int, bool] = {}
        self._texts, self._words = Recent(KNOWN_WORDS), Recent(KNOWN_WORDS)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging, best rank first; used for a pair of tokens only."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merging the letters of two tokens gives these tokens back; before the first is -1."""
        tokens = [self.names[t] for t in (before, token) if t >= 0]
        letters = [s for t in tokens for s in t.removesuffix(self.end)]
        if tokens[-1].endswith(self.end):
            letters[-1] += self.end
        return self._merged(letters) == tokens

    def _unfit(self, word: str) -> ValueError:
        return ValueError(f"the vocabulary can't spell {word!r}")

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids of pre-split words, each shared prefix worked out once."""
        found, previous = {}, ""
        last, starts = [-1], [0]  # of each prefix of the current word: its last token and where that begins
        follows, suffixes = self._follows, self._suffixes
        for word in sorted(words):
            shared = len(os.path.commonprefix((previous, word)))
            del last[min(shared + 1, len(word)) :], starts[min(shared + 1, len(word)) :]
            for end in range(len(last), len(word) + 1):
                tokens = self._final if end == len(word) else self._inner
                for start in range(end - 1, -1, -1):
                    if (part := word[start:end]) not in suffixes:
                        raise self._unfit(word)
                    if (token := tokens.get(part)) is not None:
                        pair = (last[start] + 1) << 32 | token
                        if (fits := follows.get(pair)) is None:
                            fits = follows[pair] = self._may_follow(last[start], token)
                        if fits:
                            break
                else:
                    raise self._unfit(word)
                last.append(token)
                starts.append(start)
            ids, at = [], len(word)
            while at:
                ids.append(last[at])
                at = starts[at]
            found[word] = ids[::-1]
            previous = word[:-1]  # the whole word's token has a word end, which no prefix of another word has
        if len(follows) > KNOWN_WORDS:
            follows.clear()
        return found

    def _pieces(self, text: str) -> list[str | int]:
        """What the tokenizer splits a text without plain white space into; special tokens as ids."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        pieces: list[str | int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                pieces.append(self.special[part])
            elif part:
                pieces += [p for p, _ in self._split(self._normalize(part))]
        return pieces

    def encode_texts(self, texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """The token ids of all texts in a row, and how many each text has."""
        split = [t.split() for t in texts]  # ASCII white space always parts tokens
        pieces = {t: self._pieces(t.decode("utf-8", "replace")) for t in self._texts.unknown({t for parts in split for t in parts})}
        words = {p for found in pieces.values() for p in found if isinstance(p, str)}
        self._words.update((w, array("i", ids).tobytes()) for w, ids in self.encode_words(self._words.unknown(words)).items())
        for t, found in pieces.items():
            self._texts[t] = b"".join(self._words[p] if isinstance(p, str) else array("i", [p]).tobytes() for p in found)
        encoded = [b"".join(map(self._texts.__getitem__, parts)) for parts in split]
        return np.frombuffer(b"".join(encoded), dtype=np.int32), [len(e) // 4 for e in encoded]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordBpe:
    return WordBpe(definition)


def _runs(texts: pa.Array) -> list[list[bytes]]:
    runs, size = [[]], 0
    for text in texts.fill_null("").cast(pa.large_binary()):
        runs[-1].append(text.as_py())
        size += len(runs[-1][-1])
        if size > RUN_BYTES:
            runs.append([])
            size = 0
    return runs


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Read a tokenizer file on the driver and hand it to every executor (a file of a few MB)."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    _encoder(definition)  # an unfit file fails here, not in a task
    return spark.sparkContext.broadcast(definition)


def encode(text: Column, tokenizer: Broadcast[str]) -> Column:
    """Token ids of each whole text as an array of int; a null or empty text has none.

    Same ids as the tokenizer's own library gives without added special tokens, padding or truncation.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        parts = [_encoder(tokenizer.value).encode_texts(run) for run in _runs(texts)]
        ends = np.cumsum([0, *(n for _, counts in parts for n in counts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([ids for ids, _ in parts])))

    return F.arrow_udf(encoded, T.ArrayType(T.IntegerType())).asNondeterministic()(text)


def decode(ids: Column, tokenizer: Broadcast[str]) -> Column:
    """The text of token ids, special tokens included: without a decoder, tokens joined by one space.

    Runs as plain expressions over a constant array of the vocabulary, which has no spaces in its tokens.  Unknown ids give
    nothing, and null gives null.
    """
    encoder = _encoder(tokenizer.value)
    names = encoder.names | {i: t for t, i in encoder.special.items()}
    if sorted(names) != list(range(len(names))):
        raise ValueError("the vocabulary's ids have gaps")
    tokens = F.split(F.lit(" ".join(names[i] for i in range(len(names)))), " ")
    return F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), " ")
