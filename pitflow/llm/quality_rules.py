"""Quality rules kept as a ledger: every rule is evaluated once per document, its failure is one bit.

The ledger row holds the measurements and the failure bits.  Policies are versioned bit masks over
it: applying another policy, or asking what each rule costs, never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitflow.llm.words import TextBlock, text_blocks

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Rule:
    """A rule fails a document when its condition over the struct of measurements holds."""

    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document stays if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]


#: A rule's place in this list is its bit.  Append new rules; never reorder, or stored ledgers change meaning.
RULES = (
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("symbols", lambda m: 100 * m.n_symbols > 20 * m.n_words),
    # One or two repeats say nothing about a text of a few lines.
    Rule("repeated_lines", lambda m: (m.n_dup_lines > 2) & (100 * m.n_dup_lines > 30 * m.n_lines)),
    Rule("short_words", lambda m: m.word_chars < 2 * m.n_words),
    Rule("long_words", lambda m: m.word_chars > 15 * m.n_words),
)
BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(r.name for r in RULES))


def _repeats(text_of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal in the same text, and which of those are not the first."""
    keys = hashes + text_of.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_equal, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    any_equal[order[1:][same]] = any_equal[order[:-1][same]] = later[order[1:][same]] = True
    return any_equal, later


def _measure_block(block: TextBlock) -> list[np.ndarray]:
    data, n = block.data, block.n_texts
    n_words = np.diff(block.word_at)
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[block.starts] += 1
    in_word[block.ends] -= 1  # a word may start where another text's word ends
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    code_points = (data & 0xC0) != 0x80

    line_ends = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([block.text_at[:-1], line_ends + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(starts) else ends[:0]
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(block.text_at, starts, side="right") - 1
    _, dup_lines = _repeats(line_text, block.hashes(starts, ends))

    words = block.word_hashes()
    repeated = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        a, b, c = words[:-2], words[1:-1], words[2:]
        windows = (a * np.uint64(3) + b) * np.uint64(0x9E3779B97F4A7C15) + c
        whole = np.flatnonzero(block.text_of[:-2] == block.text_of[2:])
        twice, _ = _repeats(block.text_of[whole], windows[whole])
        for step in range(3):
            repeated[whole[twice] + step] = True
    count = lambda text, chosen: np.bincount(text[chosen], minlength=n)
    return [n_words, block.count_bytes(in_word & code_points), block.count_bytes(_SYMBOL[data]),
            np.bincount(line_text, minlength=n), count(line_text, dup_lines), count(block.text_of, repeated)]


@F.arrow_udf(returnType=T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    blocks = [_measure_block(b) for b in text_blocks(texts)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*blocks)] or [np.zeros(0, dtype=np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))


# Marked so that a filter on its result never makes the optimiser evaluate it twice.
_measure = _measure.asNondeterministic()


def policy_mask(policy: Policy) -> int:
    names = [r.name for r in RULES]
    return sum(1 << names.index(rule) for rule in policy.rules)


def fails(policy: Policy, failed_rules: Column) -> Column:
    """Whether a ledger row's failure bits touch the policy's rules."""
    return failed_rules.bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) != 0


def quality_ledger(docs: DataFrame, text_col: str = "text", ledger_col: str = "quality") -> DataFrame:
    """``docs`` with one more column, a struct of the measurements and ``failed_rules`` (a bit per rule).

    Whole texts are measured.  A null or empty text has no words and fails ``few_words``.  Rows are
    judged one by one, so repeated rows get equal ledgers; a column already called ``ledger_col`` is replaced.
    """
    measured, ledger = docs.withColumn(ledger_col, _measure(F.col(text_col))), F.col(ledger_col)
    bits = [F.when(rule.fails(ledger), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, rule in enumerate(RULES)]
    return measured.withColumn(ledger_col, ledger.withField("failed_rules", reduce(Column.bitwiseOR, bits)))


def keep_good(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their own columns."""
    ledger = "quality_ledger"
    while ledger in docs.columns:
        ledger += "_"
    judged = quality_ledger(docs, text_col, ledger)
    return judged.filter(~fails(policy, F.col(ledger).failed_rules)).select(*docs.columns)


def ablation(ledger: DataFrame, policy: Policy = STANDARD, failed_col: str = "failed_rules") -> DataFrame:
    """What each rule of the policy costs: one row per rule with the documents that fail it and those
    that only it rejects (they would stay without it).  One pass of bit arithmetic over the ledger;
    an empty ledger gives zeros."""
    names, mask = [r.name for r in RULES], policy_mask(policy)
    bits = F.col(failed_col)
    counts = []
    for rule in policy.rules:
        bit = F.lit(1 << names.index(rule)).cast("bigint")
        counts += [F.count_if(bits.bitwiseAND(bit) != 0).alias(f"{rule}_failed"),
                   F.count_if(bits.bitwiseAND(F.lit(mask).cast("bigint")) == bit).alias(f"{rule}_alone")]
    total = ledger.agg(F.count("*").alias("n"), *counts)
    rows = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("failed"), F.col(f"{r}_alone").alias("rejected_alone"))
            for r in policy.rules]
    return total.select("n", F.explode(F.array(*rows)).alias("r")).select("r.rule", F.col("n").alias("documents"), "r.failed", "r.rejected_alone")
