"""Near-duplicate groups by SimHash: one 64-bit fingerprint a text, linked at a few differing bits.

Two fingerprints within distance d agree on at least n - d of any n blocks of bits, so fingerprints
meet in buckets keyed by every choice of n - d blocks and no link is missed.  Inside a bucket the
fingerprints are stored as bit planes: one machine word holds one bit of 64 fingerprints, and a few
bitwise operations update 64 distance counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitflow.llm.components import connected_components
from pitflow.llm.shared_tables import numbered, written

SEED = 42
BITS = 64
#: Larger buckets are cut into tiles of about so many fingerprints; every two tiles still meet.
TILE = 2048
#: Blocks of bits are added until unrelated fingerprints fill a bucket with no more than this many.
USUAL_BUCKET = 64
#: Word-by-fingerprint comparisons held at once.
COMPARISONS = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _fingerprint(text: bytes, shingle_words: int, piece: int = 1 << 17) -> int:
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist()
    counts, digest = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, piece):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + piece], ends[at : at + piece])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a whole text as a bigint.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Each shingle of
    ``shingle_words`` words (a shorter text is one shingle) votes with its XXH64, repeats included; a
    bit is set if more than half the votes have it.  A null or empty text gives zero.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.large_binary())], pa.int64())

    return F.arrow_udf(fingerprints, T.LongType()).asNondeterministic()(text)


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """planes[b, k]: bit b of the 64 values of word k, value j in bit j."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little").view("<u8")[:, :, 0]


def _beyond(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Which of the 64 counters in each word exceed the limit; the last of ``counters`` is the overflow."""
    *digits, over = counters
    equal = np.full_like(over, _ALL)
    for power in reversed(range(len(digits))):
        if limit >> power & 1:
            equal = equal & digits[power]
        else:
            over, equal = over | (equal & digits[power]), equal & ~digits[power]
    return over


def _near(values: np.ndarray, planes: np.ndarray, rows: np.ndarray, words: np.ndarray, out: np.ndarray, limit: int) -> tuple:
    """Compare value rows[i] with the 64 values of word words[i]; ``out`` marks those not to compare.

    Returns the rows and words with a match and the bits of the matches.  Each pair of planes adds to
    carry-save counters; words whose 64 distances all exceed the limit are given up on the way.
    """
    ones = twos = fours = np.zeros_like(out)
    over, own = out, values[rows]
    for bit in range(0, BITS, 2):
        first = planes[bit][words] ^ -(own >> np.uint64(bit) & np.uint64(1))
        second = planes[bit + 1][words] ^ -(own >> np.uint64(bit + 1) & np.uint64(1))
        either = first ^ second
        carry = (first & second) | (ones & either)
        ones = ones ^ either
        twos, carry = twos ^ carry, twos & carry
        fours, carry = fours ^ carry, fours & carry
        over = over | carry
        if bit % 8 == 6:
            beyond = _beyond([ones, twos, fours, over], limit)
            live = beyond != _ALL
            if not live.all():
                rows, words, own, ones, twos, fours, over, beyond = (x[live] for x in (rows, words, own, ones, twos, fours, over, beyond))
    return rows, words, ~beyond


def _spanning_links(values: np.ndarray, ends: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """For buckets laid end to end, links that join what is within the limit: a tree for each connected part."""
    sizes = np.diff(ends, prepend=0)
    n_words = -(-sizes // 64)
    word_at = np.concatenate(([0], np.cumsum(n_words)))
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - (ends - sizes)[bucket]  # within the bucket
    slot = word_at[bucket] * 64 + place  # each bucket begins with a word of its own
    padded = np.zeros(word_at[-1] * 64, dtype="<u8")
    padded[slot] = values
    empty = np.ones(len(padded), dtype=np.uint8)
    empty[slot] = 0
    planes, unused = _bit_planes(padded), np.packbits(empty, bitorder="little").view("<u8")

    width = n_words[bucket]
    item_at = np.concatenate(([0], np.cumsum(width)))
    linked: dict[int, int] = {}  # a value's slot: its matches as bits from the bucket's first slot on
    row = 0
    while row < len(values):
        to = max(row + 1, int(np.searchsorted(item_at, item_at[row] + COMPARISONS, side="right")) - 1)
        rows = np.repeat(np.arange(row, to), width[row:to])
        words = np.arange(item_at[row], item_at[to]) - item_at[rows] + word_at[bucket[rows]]
        itself = np.where(words == slot[rows] // 64, np.uint64(1) << (slot[rows] % 64).astype(np.uint64), np.uint64(0))
        rows, words, match = _near(padded, planes, slot[rows], words, unused[words] | itself, limit)
        first = word_at[np.searchsorted(word_at, rows // 64, side="right") - 1]
        for r, shift, bits in zip(rows.tolist(), ((words - first) * 64).tolist(), match.tolist()):
            linked[r] = linked.get(r, 0) | bits << shift
        row = to
    while linked:
        root, near = next(iter(linked.items()))
        first = int(word_at[np.searchsorted(word_at, root // 64, side="right") - 1]) * 64
        seen, queue = 1 << (root - first), [linked.pop(root)]
        while queue:
            new = queue.pop() & ~seen
            seen |= new
            while new:
                low = new & -new
                new ^= low
                other = first + low.bit_length() - 1
                yield int(padded[root]), int(padded[other])
                queue.append(linked.pop(other))


def near_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints such that any two within ``max_distance`` are connected.

    ``fingerprints`` has one bigint column without repeats.  Not all pairs come out: of a connected part
    of a bucket with n members, n - 1 links do.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 0 and 7")
    value, total = F.col(fingerprints.columns[0]), fingerprints.count()
    blocks = max_distance + 1
    while blocks < max_distance + 4 and total >> (BITS * (blocks - max_distance) // blocks) > USUAL_BUCKET:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), blocks - max_distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m).cast("bigint")).alias("bits")) for i, m in enumerate(signed)))
    keyed = fingerprints.select(value.alias("value"), F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    tiled = keyed.join(shared, "key").withColumn("tiles", F.ceil(F.col("n") / TILE)).withColumn("tile", F.expr("pmod(xxhash64(value), tiles)"))
    met = tiled.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).filter("tiles = 1 or tile != other")
    buckets = met.groupBy("key", F.least("tile", "other"), F.greatest("tile", "other")).agg(F.collect_list("value").alias("values"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype("<i8").view("<u8")
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            found = np.array(list(_spanning_links(values, ends, max_distance)), dtype="<u8").reshape(-1, 2).view("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], names=["a", "b"])

    return buckets.select("values").mapInArrow(link, "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                          max_distance: int = 4) -> DataFrame:
    """One row for each row of ``docs``: (``id_col``, fingerprint, component_id).

    component_id is the smallest id among all documents reachable over links of ``max_distance`` or
    fewer differing bits, itself included.  Texts without words share the fingerprint zero and are linked like
    others.  Repeated rows come out as often as they went in.  A null id gets a component too, but never names
    one; a group without any id has a null component_id.  Other columns of ``docs`` are not read.
    """
    ids = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    ids = written(ids, "fingerprints")
    groups = ids.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_links(groups.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    placed = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.join(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return ids.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                           max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id, or any one if none has an id.

    Rows are told apart even if they share an id or have none, so different texts all stay.
    """
    rows = numbered(docs, "numbered-documents")
    # Ordered by id, those without one last, then by row.
    key = F.struct(F.col("doc")[id_col].isNull().alias("without"), F.col("doc")[id_col].alias("id"), "row")
    groups = near_duplicate_groups(rows.select(key.alias("key"), F.col("doc")[text_col].alias("text")), "key", "text", shingle_words, max_distance)
    kept = groups.filter(F.col("key")["row"] == F.col("component_id")["row"]).select(F.col("key")["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
