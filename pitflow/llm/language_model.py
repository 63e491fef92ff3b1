"""Text quality by perplexity under a word model trained on trusted texts.

The model is an interpolated, modified Kneser-Ney model of words and pairs of neighbouring words.  It grows with the texts, so it
stays a distributed table: each n-gram has one number, and a text's log probability is the sum of the numbers of its n-grams, plus a constant
for each word.  N-grams that the model lacks add nothing, so one join scores all documents.  Trusted documents that the model hasn't
seen show which perplexity is usual in a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitflow.llm.bitmaps import accepted, bitmap
from pitflow.llm.ordering import to_every_task
from pitflow.llm.shared_tables import written
from pitflow.llm.words import TextBlock, text_blocks

#: Stands before the first and after the last word of a text.
EDGE = 1
#: A document's perplexity may lie so many interquartile ranges above the upper quartile of its language's held-out documents (on a log scale),
#: and its variety so many below the lower quartile.  Variety falls with length, so its limit is wider.
FENCE, VARIETY_FENCE = 3.0, 10.0
#: Variety is never held to more than this part of the lower quartile, as most short texts repeat no pair at all.
MOST_VARIETY = 0.9
#: One in so many trusted documents is kept out of training.
HELD_OUT = 5
#: A language with fewer held-out documents is judged by those of all languages.
LEAST_HELD_OUT = 30
LEAST_DISCOUNT = 0.1
#: So many of the most frequent words are known by their rank instead of a hash, which makes most pairs small numbers; 16 MB in every task.
RANKED_WORDS = 1 << 20
#: Bits of the map that tells which pairs the model may have (16 MB); a fuller map only sends more pairs in vain.
FILTER_BITS = 27
#: Ids of trusted documents that are broadcast, about 100 MB.
BROADCAST_IDS = 5_000_000


def rank_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the RANKED_WORDS most frequent words of a one-column table of texts, sorted, and each one's number from EDGE + 1 on."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                words, n = np.unique(block.word_hashes(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = texts.mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = counts.orderBy(F.desc("n"), "word").limit(RANKED_WORDS).select("word").toArrow()["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], order.astype(np.uint64) + np.uint64(EDGE + 1)


def _numbered(words: np.ndarray, ranked: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Ranks of frequent words; others keep their hash, with the highest bit set."""
    known, ranks = ranked
    out = words | np.uint64(1 << 63)
    if len(known):
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        found = known[at] == words
        out[found] = ranks[at[found]]
    return out


def _pairs(block: TextBlock, ranked: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of neighbouring words, edges included: the text each is in, and the numbers of its first and second word."""
    words, at = _numbered(block.word_hashes(), ranked), np.arange(len(block.starts)) + block.text_of
    text_of = np.repeat(np.arange(block.n_texts), np.diff(block.word_at) + 1)
    first, second = np.full((2, len(text_of)), EDGE, dtype=np.uint64)
    first[at + 1] = second[at] = words
    return text_of, first, second


def _pair_number(first: Column, second: Column) -> Column:
    """The number of a pair of words as an n-gram, as in ``_text_grams``; pairs of ranked words lie above single ones."""
    return F.shiftleft(first, 22).bitwiseOR(F.shiftrightunsigned(first, 42)).bitwiseXOR(second)


def count_pairs(texts: DataFrame, ranked: Broadcast) -> DataFrame:
    """How often each pair of neighbouring words occurs in a one-column table of texts: (first, second, n)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                _, first, second = _pairs(block, ranked.value)
                worded = (first != EDGE) | (second != EDGE)
                columns = [pa.array(x[worded].view(np.int64)) for x in (first, second)]
                yield pa.RecordBatch.from_arrays(columns, names=["first", "second"])

    return texts.mapInArrow(counted, "first bigint, second bigint").groupBy("first", "second").agg(F.count("*").alias("n"))


def _discount(grams: DataFrame) -> Column:
    """How much to take off counts of one, two, and three or more, from how many n-grams have counts one to four.

    Never less than LEAST_DISCOUNT, and 0.5 where there are no such counts, so that every unseen word keeps some chance.
    """
    n1, n2, n3, n4 = grams.agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first()
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    d1, d2, d3 = (min(i, max(LEAST_DISCOUNT, i - (i + 1) * y * more / n)) if n1 and n else 0.5 for i, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def train(trusted: DataFrame) -> tuple[DataFrame, float, Broadcast]:
    """A Kneser-Ney model of the trusted texts: (gram, bits) for each word and pair seen, the log2 probability of an unseen word, and the words' ranks.

    A pair's bits are what its having been seen adds to the log probability of its second word.  A word's bits are what it adds to its own,
    by how many different words it follows, and what it leaves to the next word for pairs that weren't seen.
    """
    ranked = trusted.sparkSession.sparkContext.broadcast(rank_words(trusted))
    pairs = written(count_pairs(trusted, ranked), "pair-counts", compression="zstd")
    pairs = pairs.withColumn("discount", _discount(pairs))
    before = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("total"), F.sum("discount").alias("owed"))
    words = written(pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("n")).join(before, "word"), "word-counts")
    words = words.withColumn("discount", _discount(words))
    n_words, kinds, owed = words.agg(F.count("*"), F.sum("n"), F.sum("discount")).first()
    unseen = owed / kinds / (n_words + 1) if kinds else 1.0
    words = words.withColumn("p", (F.col("n") - F.col("discount")) / F.lit(kinds or 1) + F.lit(unseen))

    seconds = to_every_task(words.select(F.col("word").alias("second"), "p"))
    firsts = to_every_task(words.select(F.col("word").alias("first"), "owed"))
    gain = F.log2(1 + (F.col("n") - F.col("discount")) / (F.col("owed") * F.col("p")))
    of_pairs = pairs.select("first", "second", "n", "discount").join(firsts, "first").join(seconds, "second").select(_pair_number(F.col("first"), F.col("second")).alias("gram"), gain.alias("bits"))
    of_words = words.select(F.col("word").alias("gram"), F.log2(F.col("p") / F.lit(unseen) * F.col("owed") / F.col("total")).alias("bits"))
    model = of_words.union(of_pairs).withColumn("bits", F.col("bits").cast("float"))
    return written(model, "word-model", compression="zstd"), float(np.log2(unseen)), ranked


def _text_grams(docs: DataFrame, ranked: Broadcast, known: Broadcast) -> DataFrame:
    """Each document's words and pairs that the bitmap ``known`` accepts, with their counts: (row, id, lang, n_words, n_pairs, gram, n); n_pairs counts different pairs.

    Every document has at least one row, and only its first one has id, lang, n_words and n_pairs.
    """
    kept = ["row", "id", "lang"]
    schema = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in kept), *(T.StructField(c, T.IntegerType()) for c in ("n_words", "n_pairs")), T.StructField("gram", T.LongType()), T.StructField("n", T.IntegerType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column("text")):
                text_of, first, second = _pairs(block, ranked.value)
                found = []
                for grams in (second, (first << np.uint64(22) | first >> np.uint64(42)) ^ second):
                    order = np.lexsort((grams, text_of))
                    grams, of = grams[order], text_of[order]
                    new = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])])
                    found.append((of[new], grams[new], np.diff(new, append=len(grams))))
                n_pairs = np.bincount(found[1][0], minlength=block.n_texts)
                of, grams, counts = map(np.concatenate, zip(*found))
                leads = np.zeros(len(of), dtype=bool)
                leads[np.unique(of, return_index=True)[1]] = True
                sent = leads | accepted(known.value, grams)
                of, grams, counts, rest = of[sent], grams[sent], counts[sent], ~leads[sent]
                rows = pa.array(at + of, mask=rest)
                columns = [batch.column("row").take(pa.array(at + of)), *(batch.column(c).take(rows) for c in kept[1:])]
                columns += [pa.array(x.astype(np.int32), mask=rest) for x in (np.diff(block.word_at)[of], n_pairs[of])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int32))], names=schema.names)
                at += block.n_texts

    return docs.select(*kept, "text").mapInArrow(counted, schema)


def perplexities(docs: DataFrame, model: DataFrame, unseen: float, ranked: Broadcast) -> DataFrame:
    """Perplexity per word of each row of ``docs`` (id, lang, text) under a model from ``train``: (id, lang, perplexity, variety).

    variety is the share of different pairs among all pairs of neighbouring words.  Both are null for texts without words.
    """
    known = docs.sparkSession.sparkContext.broadcast(bitmap(model.select("gram"), 1 << FILTER_BITS))
    grams = _text_grams(docs.withColumn("row", F.monotonically_increasing_id()), ranked, known)
    figures = [F.max(F.when(F.col("n_words").isNotNull(), F.struct("id", "lang", "n_words", "n_pairs"))).alias("doc"), F.sum(F.col("n") * F.col("bits")).alias("bits")]
    sums = grams.join(model, "gram", "left").groupBy("row").agg(*figures).select("doc.*", "bits")
    length = F.col("n_words") + 1
    worded = lambda x: F.when(F.col("n_words") > 0, x)
    return sums.select("id", "lang", worded(F.pow(F.lit(2.0), -F.lit(unseen) - F.coalesce("bits", F.lit(0.0)) / length)).alias("perplexity"), worded(F.col("n_pairs") / length).alias("variety"))


def _chosen(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is listed.  Up to BROADCAST_IDS ids go to every task, so that texts stay where they are; more are joined by key."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def judge_by_perplexity(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        fence: float = FENCE, variety_fence: float = VARIETY_FENCE) -> DataFrame:
    """Score all of ``docs`` with a model of those whose id is in the one column of ``trusted_ids``, but for one in HELD_OUT.

    Returns one row for each row of ``docs``: (``id_col``, ``lang_col``, perplexity, high, variety, least_variety, kept).  The limits high and least_variety
    come from the quartiles of the language's held-out documents, or of all held-out documents where a language, null included, has few.
    Perplexity has no lower limit, as texts that the model was trained on, and copies of them, are rightly the least surprising.
    A common word repeated over and over has a usual perplexity; its variety gives it away.
    Texts without words have a null perplexity and aren't kept.  Without any held-out text all limits are null and nothing is kept.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    trusted = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("id")).distinct()
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    scored = written(perplexities(rows, *train(_chosen(rows, trusted.filter(~held_out)).select("text"))), "perplexities")

    known = _chosen(scored, trusted.filter(held_out)).filter("perplexity is not null")
    quartiles = lambda x: F.percentile_approx(x, [0.25, 0.75], 10_000)
    bits, variety = quartiles(F.log2("perplexity")), quartiles("variety")
    limits = F.struct(F.pow(F.lit(2.0), bits[1] + fence * (bits[1] - bits[0])).alias("high"),
                      F.least(variety[0] - variety_fence * (variety[1] - variety[0]), MOST_VARIETY * variety[0]).alias("least_variety"))
    own = written(known.groupBy(F.col("lang").alias("of")).agg(limits.alias("own"), F.count("*").alias("n")).filter(F.col("n") >= LEAST_HELD_OUT), "perplexity-limits")
    overall = known.agg(limits).first()[0]
    limit = lambda name: F.coalesce(F.col("own")[name], F.lit(overall[name]).cast("double")).alias(name)
    judged = scored.join(F.broadcast(own), F.col("lang").eqNullSafe(F.col("of")), "left").select("id", "lang", "perplexity", limit("high"), "variety", limit("least_variety"))
    kept = F.coalesce((F.col("perplexity") <= F.col("high")) & (F.col("variety") >= F.col("least_variety")), F.lit(False))
    return judged.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", "high", "variety", "least_variety", kept.alias("kept"))
