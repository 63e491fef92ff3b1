"""A training mix of sources with chosen weights, as equal blocks of words dealt out by the Sainte-Laguë method.

The documents of each source are laid end to end in a seeded order, up to three times over, and cut into blocks of equally many words.
A source's first block claims the next seat in the mix with its target size, the second with a third of that, then a fifth and so on; the highest claims win.
Seats are cut into shards, so each shard has a whole number of blocks of each source, in nearly the wanted proportions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitflow.llm.ordering import running_totals, same, to_every_task
from pitflow.llm.shared_tables import written
from pitflow.llm.words import text_blocks

#: Smaller blocks come nearer to the targets of small sources and make more rows.
BLOCK_WORDS = 64
SHARD_BLOCKS = 16_384
#: How often a source may be repeated.
MOST_REPEATS = 3


def count_words(text: Column) -> Column:
    """Number of words in a whole text; 0 for null."""

    def counted(texts: pa.Array) -> pa.Array:
        counts = [np.diff(block.word_at) for block in text_blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *counts]).astype(np.int64))

    return F.arrow_udf(counted, T.LongType())(text)


def targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (with source_size and weight) and the column target: shares of the total size by weight.

    No target exceeds ``most_repeats`` times its source's size.  What such sources leave goes to the others by weight, until none is above its limit.
    """
    sources = written(sources, "source-weights")
    most = F.lit(most_repeats) * F.col("source_size")
    total, per_weight, n_full = sources.agg(F.sum("source_size")).first()[0], 0.0, -1
    while True:  # each turn fills at least one more source
        full = most < F.lit(per_weight) * F.col("weight")
        taken, weight, n = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if n == n_full or not weight:
            break
        per_weight, n_full = (total - (taken or 0)) / weight, n
    return sources.withColumn("target", F.least(most.cast("double"), F.lit(float(per_weight)) * F.col("weight")))


def mix(docs: DataFrame, sources: DataFrame, seed: int, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Which words of which documents make up the mix: (shard, seat, source, place, row, first_word, n_words).

    ``docs`` has row (unique), source and size in words; ``sources`` has source, source_size and target, see ``targets``.  A null source is a source like others.
    Each row returned is a piece of a document, ``place`` words from the start of its seat's block.  The mix is as large as all of ``docs``, but for a part of a block.
    No document comes more often than its source is repeated, and documents without words never do.
    """
    total, n_sources = sources.agg(F.sum("target"), F.count("*")).first()
    n_blocks = (total or 0) / block_words
    # So many times its share wins a source all the seats that it can get, whatever the rounding of the others.
    share = F.col("target") / block_words * (1 + (n_sources / 2 + 1) / max(n_blocks, 1.0))
    most = F.least(F.ceil(share + 0.5).cast("bigint") * block_words, F.lit(MOST_REPEATS) * F.col("source_size"))
    sources = to_every_task(written(sources.filter("target > 0").withColumn("most", most), "mix-sources"))

    order = F.xxhash64(F.lit(seed), "row")
    laid = running_totals(docs.select("source", order.alias("order"), "row", "size").filter("size > 0"), ["source"], ["order", "row"], F.col("size"), "start")
    laid = laid.join(sources, same(laid, sources, ["source"])).select(laid["source"], "row", "size", "start", "source_size", "target", "most")
    copies = laid.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))).withColumn("from", F.col("turn") * F.col("source_size") + F.col("start"))
    copies = copies.filter("from < most").withColumn("to", F.least(F.col("from") + F.col("size"), "most"))
    cut = copies.withColumn("block", F.explode(F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})")))
    begin, end = F.greatest("from", F.col("block") * block_words), F.least("to", (F.col("block") + 1) * block_words)
    pieces = written(cut.select("source", "target", "block", "row", (begin - F.col("from")).alias("first_word"), (end - begin).alias("n_words"), (begin - F.col("block") * block_words).alias("place")), "mix-pieces")

    claims = pieces.filter("place = 0").select(((2 * F.col("block") + 1) / F.col("target")).alias("claim"), "source", "block")
    seats = running_totals(claims, [], ["claim", "source", "block"], F.lit(1), "seat").filter(F.col("seat") < round(n_blocks))
    found = pieces.join(seats, same(pieces, seats, ["source", "block"]))
    return found.select(F.expr(f"seat div {shard_blocks}").alias("shard"), "seat", pieces["source"], "place", "row", "first_word", "n_words")


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mix's texts, one row for each seat: (shard, seat, source, text), words joined by single spaces.  ``docs`` has row and text."""
    words = F.regexp_extract_all(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    cut = pieces.join(docs.select("row", words.alias("words")), "row").withColumn("words", F.slice("words", F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")))
    ordered = F.array_sort(F.collect_list(F.struct("place", "words")))["words"]
    return cut.groupBy("shard", "seat", "source").agg(F.array_join(F.flatten(ordered), " ").alias("text"))
