"""Token ids on disk in training order: fixed-length sequences, shuffled once, for plain sequential reads.

Texts are packed end to end into sequences.  A keyed Feistel permutation of 0 .. n - 1 gives each one its global slot,
so the order is random, repeatable from the key, and needs no sort of random numbers.  Slots are cut into shards whose records all have
the same size: record i of a shard lies at i times the stride, and a reader resumes anywhere by multiplying.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitflow.llm.shared_tables import written
from pitflow.llm.word_bpe import Recent
from pitflow.llm.words import mix

#: How the vocabulary's texts were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS_AT_ONCE = 500
#: Parts of texts whose ids stay known, some 100 MB in each Python process.
KNOWN_PARTS = 500_000
ROUNDS = 6
#: Two zero bytes follow every record.
RECORD_END = "\0\0"
READ_RECORDS = 4096


class RankTokens:
    """Token ids for a file of byte-pair ranks; the id after the last rank ends a text and fills up the last sequence."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end = len(table)
        if self.end >= 1 << 16:
            raise ValueError("token ids must fit into 16 bits")
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self._known = Recent(KNOWN_PARTS)
        self._mixed_spaces = re.compile(r" \s|\s ")

    def encode(self, texts: list[str]) -> np.ndarray:
        """All texts' ids in a row, each text followed by ``end``.

        A single space always begins a token, so what follows one is encoded once and remembered.
        """
        parts = [[t] if self._mixed_spaces.search(t) else _at_spaces(t) for t in texts]
        for part in self._known.unknown({p for split in parts for p in split}):
            self._known[part] = np.array(self._encode(part), dtype="<u2").tobytes()
        end = np.array([self.end], dtype="<u2").tobytes()
        return np.frombuffer(b"".join(b"".join(map(self._known.__getitem__, split)) + end for split in parts), dtype="<u2")


def _at_spaces(text: str) -> list[str]:
    first, *others = text.split(" ")
    return [first, *(" " + o for o in others)]


@lru_cache(maxsize=1)
def _tokens(ranks: bytes) -> RankTokens:
    return RankTokens(ranks)


def load_ranks(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Read a rank file on the driver and hand it to every task (a file of about a MB)."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def pack_sequences(texts: DataFrame, ranks: Broadcast[bytes], length: int) -> DataFrame:
    """Whole texts of a one-column table as sequences of ``length`` 16-bit ids: (part, place, ids).

    Texts follow each other without gaps; each task's last sequence is filled up.  Null texts are left out, and empty ones are just an end.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens, rest, place = _tokens(ranks.value), np.zeros(0, dtype="<u2"), 0

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            n = len(ids) // length
            part = TaskContext.get().partitionId()
            data = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(0, 2 * length * (n + 1), 2 * length, dtype=np.int32)), pa.py_buffer(ids)])
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, part)), pa.array(np.arange(place, place + n)), data], names=["part", "place", "ids"])

        for batch in batches:
            column = batch.column(0).drop_null()
            for at in range(0, len(column), TEXTS_AT_ONCE):
                ids = np.concatenate([rest, tokens.encode(column[at : at + TEXTS_AT_ONCE].to_pylist())])
                whole = len(ids) // length * length
                rest = ids[whole:]
                yield rows(np.ascontiguousarray(ids[:whole]))
                place += whole // length
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), tokens.end, dtype="<u2")]))

    return texts.mapInArrow(packed, "part bigint, place bigint, ids binary")


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, applied to some of its numbers.

    A Feistel network permutes the next power of four; results of ``size`` or more go through it again until they fall below.
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], dtype=np.uint64)))
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _slot(number: Column, size: int, key: int) -> Column:
    return F.arrow_udf(lambda n: pa.array(permuted(n.to_numpy(zero_copy_only=False), size, key)), T.LongType())(number)


def write_shards(sequences: DataFrame, path: str, key: int, shard_records: int) -> int:
    """Write packed sequences in the key's order under ``path``, one file for each run of ``shard_records`` slots; returns how many there are."""
    sequences = written(sequences, "packed-sequences", compression="zstd")
    counts = sequences.groupBy("part").count().orderBy("part").collect()  # a row for each task that packed
    starts = np.cumsum([0, *(n for _, n in counts)]).tolist()
    first = sequences.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(counts, starts)], "part bigint, first bigint")
    placed = sequences.join(F.broadcast(first), "part").withColumn("slot", _slot(F.col("first") + F.col("place"), starts[-1], key))
    sharded = placed.withColumn("shard", F.expr(f"slot div {shard_records}"))
    ordered = sharded.repartitionById(max(1, -(-starts[-1] // shard_records)), F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")
    # Spark's text writer puts out a string's bytes as they are and adds the record's end.
    ordered.select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").option("lineSep", RECORD_END).text(path)
    return starts[-1]


def read_shards(spark: SparkSession, path: str, length: int, shard_records: int, first_slot: int = 0) -> DataFrame:
    """Records from ``first_slot`` on: (slot, ids), ids as little-endian 16-bit numbers.

    Each shard is read from front to back, a few MB at a time; earlier shards aren't opened, and reading starts inside the first one.
    """
    stride = 2 * length + len(RECORD_END)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, shard in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            store, file = fs.FileSystem.from_uri(uri)
            slot = max(first_slot, shard * shard_records)
            with store.open_input_file(file) as stream:
                stream.seek((slot - shard * shard_records) * stride)
                while data := stream.read(READ_RECORDS * stride):
                    ids = np.frombuffer(data, dtype=np.uint8).reshape(-1, stride)[:, : 2 * length]
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(slot, slot + len(ids))), pa.array([i.tobytes() for i in ids], pa.binary())], names=["slot", "ids"])
                    slot += len(ids)

    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # nothing was written
        files = files.withColumn("shard", F.lit(0))
    chosen = files.filter(F.col("shard") >= first_slot // shard_records).select("path", F.col("shard").cast("bigint"))
    # A task for each shard: their names are few bytes, which must not count as their size.
    first = first_slot // shard_records
    return chosen.repartitionById(max(1, chosen.count()), (F.col("shard") - first).cast("int")).mapInArrow(records, "slot bigint, ids binary")
