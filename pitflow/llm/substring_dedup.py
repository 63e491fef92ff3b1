"""Removal of long passages that an earlier document already has.

A passage repeats if ``window_words`` consecutive words of it do.  Each window belongs to the bucket of its
minimiser, the smallest hash among its short runs of words, so equal windows meet in one bucket.  Consecutive
windows with the same minimiser travel there as one packed string of word hashes, and sorting the bucket's windows shows
which document has each one first.

A first scan counts minimisers: one that a single document has can't carry a repeat, and its windows stay home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitflow.llm.bitmaps import accepted, bitmap
from pitflow.llm.shared_tables import written
from pitflow.llm.words import TextBlock, mix, running_hashes, text_blocks

WINDOW_WORDS = 50
#: Words in a minimiser.
RUN_WORDS = 8
#: Most windows in one packed string.
PACKED_WINDOWS = 256
#: Minimisers are looked up in bitmaps of 2**FILTER_BITS bits (8 MB).  Two that share a bit only send some windows in vain; a corpus with
#: hundreds of millions of shared minimisers fills the bitmap and wants a larger one.
FILTER_BITS = 26
#: A minimiser found more often than this is dealt out over SPLITS parts of its bucket.
COMMON, SPLITS = 2_000, 1_009
PACKED = "minimiser bigint, part bigint, id bigint, text_hash bigint, at bigint, words binary"
MARKS = "id bigint, text_hash bigint, at bigint, n bigint, window bigint"


def _runs(block: TextBlock, window: int, run: int) -> tuple[np.ndarray, ...]:
    """The block's word hashes and its packed strings: first window, number of windows and minimiser of each."""
    words = block.word_hashes()
    n = len(words) - window + 1
    if n <= 0:
        return words, *(np.zeros(0, dtype=np.int64),) * 2, np.zeros(0, dtype=np.uint64)
    lowest, reach, span = running_hashes(words, run), 1, window - run + 1
    while 2 * reach <= span:  # the smallest of 1, 2, 4, ... hashes from each place on
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = mix(np.minimum(lowest[:n], lowest[span - reach : span - reach + n]))
    whole = block.text_of[:n] == block.text_of[window - 1 :]
    new = np.ones(n, dtype=bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (block.text_of[1:n] != block.text_of[: n - 1]) | ~whole[:-1]
    starts = np.flatnonzero(new)
    place = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    starts = np.flatnonzero(place % PACKED_WINDOWS == 0)
    sizes = np.diff(np.append(starts, n))
    kept = whole[starts]
    return words, starts[kept], sizes[kept], lowest[starts[kept]]


def _minimisers(ids: pa.Array, texts: pa.Array, window: int, run: int) -> Iterator[list[pa.Array]]:
    ids, at = ids.to_numpy(zero_copy_only=False), 0
    for block in text_blocks(texts):
        _, starts, _, minimisers = _runs(block, window, run)
        yield [pa.array(minimisers.view("<i8")), pa.array(ids[at + block.text_of[starts]].astype("<i8"))]
        at += block.n_texts


def _mark(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sort the windows of packed strings and mark those that a smaller id has too.

    A bucket that may go on outside the batch isn't settled by it: its windows that no smaller id has here go
    on under their own hash.
    """
    minimiser, part, ids, text_hash, at = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:5])
    packed = batch.column(5)
    ends = np.frombuffer(packed.buffers()[1], dtype=np.int32)[packed.offset : packed.offset + len(packed) + 1] // 8
    words = np.frombuffer(packed.buffers()[2], dtype="<u8")[ends[0] : ends[-1]]
    starts, sizes = ends[:-1] - ends[0], np.diff(ends) - window + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = running_hashes(words, window)[starts[row] + step]
    order = np.lexsort((ids[row], hashes))
    first = np.ones(len(order), dtype=bool)
    first[1:] = hashes[order][1:] != hashes[order][:-1]
    lowest = np.empty(len(order), dtype=ids.dtype)
    lowest[order] = ids[row][order][np.flatnonzero(first)][np.cumsum(first) - 1]
    later = ids[row] > lowest

    unsettled = (part >= 0) | (minimiser == minimiser[0]) | (minimiser == minimiser[-1])
    alone = np.flatnonzero(~later & unsettled[row])
    marked = np.flatnonzero(later)
    new = np.ones(len(marked), dtype=bool)
    new[1:] = (np.diff(marked) != 1) | (np.diff(row[marked]) != 0)
    heads = np.flatnonzero(new)
    chosen = np.concatenate([marked[heads], alone])
    counts = np.concatenate([np.diff(np.append(heads, len(marked))), np.ones(len(alone), dtype=np.int64)])
    of = row[chosen]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[of]), pa.array(text_hash[of]), pa.array(at[of] + step[chosen]), pa.array(counts.astype(np.int64)),
         pa.array(hashes[chosen].view("<i8"), mask=np.arange(len(chosen)) < len(heads))], names=["id", "text_hash", "at", "n", "window"])


def repeated_windows(docs: DataFrame, window_words: int = WINDOW_WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The windows of ``docs`` (id, text, text_hash) that a smaller id has too: (id, text_hash, at, n) for n windows from word ``at`` on."""
    run = min(RUN_WORDS, window_words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _minimisers(batch.column(0), batch.column(1), window_words, run):
                yield pa.RecordBatch.from_arrays(columns, names=["minimiser", "id"])

    counts = docs.select("id", "text").mapInArrow(scan, "minimiser bigint, id bigint").groupBy("minimiser").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    shared = written(counts.filter("first < last").select("minimiser", "n"), "shared-minimisers")
    maps = [bitmap(found.select("minimiser"), 1 << filter_bits) for found in (shared, shared.filter(F.col("n") > COMMON))]
    filters = docs.sparkSession.sparkContext.broadcast(maps)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_bits, common_bits = filters.value
        for batch in batches:
            ids, hashes = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 2))
            text = 0
            for block in text_blocks(batch.column(1)):
                words, starts, sizes, minimisers = _runs(block, window_words, run)
                sent = accepted(shared_bits, minimisers)
                starts, sizes, minimisers = starts[sent], sizes[sent] + window_words - 1, minimisers[sent]
                ends = np.concatenate(([0], np.cumsum(sizes)))
                data = words[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
                packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(data)])
                of = block.text_of[starts]
                part = np.where(accepted(common_bits, minimisers), ids[text + of] % SPLITS, -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(minimisers.view("<i8")), pa.array(part.astype(np.int64)), pa.array(ids[text + of].astype(np.int64)), pa.array(hashes[text + of].astype(np.int64)),
                     pa.array(starts - block.word_at[of]), packed], names=["minimiser", "part", "id", "text_hash", "at", "words"])
                text += block.n_texts

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _mark(batch, window_words)

    packed = docs.select("id", "text", "text_hash").mapInArrow(pack, PACKED)
    buckets = packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
    marks = written(buckets.mapInArrow(mark, MARKS), "repeated-windows")
    open_windows = marks.filter("window is not null")
    lowest = written(open_windows.groupBy("window").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).filter("lowest < highest"), "open-windows")
    settled = open_windows.join(lowest, "window").filter("id > lowest")
    return marks.filter("window is null").select("id", "text_hash", "at", "n").union(settled.select("id", "text_hash", "at", "n"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS,
                             filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row for each row of ``docs``: (``id_col``, n_words, n_removed, text), text being the words left, joined by one space.

    A word goes if a window over it also starts in a document with a smaller id.  Windows are judged on the texts as given, and the first document keeps its
    passage.  Words are runs of anything but ASCII white space, unchanged.  Null texts have no words and give an empty text.  Rows that
    share an id never take words from each other; rows without an id keep all words and take none from others.  ``filter_bits`` sets the size of the bitmaps
    that keep texts without repeats from being sent; it never changes the result.
    """

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.cast(pa.large_binary()), ranges):
            words, kept, at = (text.as_py() or b"").split(), [], 0
            for span in spans.as_py() or ():
                kept += words[at : span["at"]]
                at = max(at, span["at"] + span["n"] + window_words - 1)
            kept += words[at:]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["n_words", "n_removed", "text"])

    kept_type = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    repeats = repeated_windows(rows.filter("id is not null"), window_words, filter_bits)
    ranges = repeats.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("at", "n"))).alias("ranges"))
    joined = rows.join(ranges, ["id", "text_hash"], "left")
    kept = F.arrow_udf(cut, kept_type).asNondeterministic()(F.col("text"), F.col("ranges"))
    return joined.select(F.col("id").alias(id_col), kept.alias("kept")).select(id_col, "kept.*")
