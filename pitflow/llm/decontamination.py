"""Benchmark decontamination: find windows of benchmark words in a corpus, then drop what they touch.

The benchmark's distinct windows are broadcast as a hash table and every document window looks itself
up in it, so documents are scanned in place.  A hash hit counts only if the words are equal too.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitflow.llm.shared_tables import numbered, written

WINDOW_WORDS = 10
#: Anything but ASCII letters, digits and non-ASCII characters parts words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows broadcast at once, some tens of MB; one counts once for each item that holds it.  A larger benchmark is looked up in several scans.
BROADCAST_WINDOWS = 300_000


def normalised_words(text: Column) -> Column:
    """Words of a whole text with A-Z lower-cased; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lowered, BREAKS), lambda w: w != "")


def _windows(words: Column, length: Column) -> Column:
    """A hash for each run of ``length`` words; the empty window, which every text has, comes once."""
    last = F.when(length == 0, F.lit(1)).otherwise(F.size(words) - length + 1)
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the benchmark with its hash and the items that hold it.

    An item with fewer words than a window is one window; an item without words has none.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words")).filter("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    windows = items.select("item", "words", length.alias("length"), starts.alias("at")).select("item", F.slice("words", F.col("at"), F.col("length")).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("window"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  benchmark_text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document occurs in the benchmark, one row for each row of ``docs``.

    Columns: ``id_col``, n_words, spans (array of start and end word, sorted, which may overlap), n_hit (words inside any span) and items (the
    benchmark items concerned, as sorted strings).  Whole texts are scanned.  Null and empty texts have no words
    and no hits; repeated rows are judged each on its own; a benchmark row without an id still counts as a hit.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, item_col, benchmark_text_col, window_words)
    sizes = {r["length"]: r["n"] for r in windows.groupBy(F.size("window").alias("length")).agg(F.sum(F.size("items")).alias("n")).collect()}
    # The empty window is in every document, so documents without a hit come through as well.
    empty = spark.range(1).select(F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"))
    windows = windows.unionByName(empty.withColumn("hash", F.xxhash64("window")))
    scans = -(-sum(sizes.values()) // BROADCAST_WINDOWS) or 1

    lengths = F.array(*(F.lit(n) for n in sorted({0, *sizes})))
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    if scans > 1:  # every scan must see the same numbers, even if the rows come in another order
        texts = written(texts, "texts-to-scan")
    words = texts.select("id", "row", normalised_words(F.col("text")).alias("words"))
    hashed = words.withColumn("length", F.explode(lengths)).withColumn("hashes", _windows(F.col("words"), F.col("length")))
    found = None
    for scan in range(scans):
        part = windows.filter(F.expr(f"pmod(hash, {scans}) = {scan}")).select(F.col("hash").alias("known"), "window", "items")
        looked_up = hashed.select("id", "row", "words", "length", F.posexplode_outer("hashes").alias("start", "hash"))
        found_hash = F.col("hash") == F.col("known")
        # Nested, so that the words don't become part of the join key: they are cut out for equal hashes only.
        same_words = F.when(found_hash, F.slice("words", F.col("start") + 1, F.col("length")) == F.col("window"))
        hits = looked_up.join(F.broadcast(part), found_hash & same_words).select("id", "row", F.size("words").alias("n_words"), "start", (F.col("start") + F.col("length")).alias("end"), "items")
        found = hits if found is None else found.unionByName(hits)

    spans = F.array_sort(F.collect_set(F.when(F.col("end") > F.col("start"), F.struct("start", "end"))))
    each = found.groupBy("row", "id").agg(F.max("n_words").cast("bigint").alias("n_words"), spans.alias("spans"),
                                          F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
                          lambda so_far, s: F.struct(F.greatest(so_far["end"], s["end"]).alias("end"),
                                                     (so_far["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], so_far["end"]))).alias("n")),
                          lambda so_far: so_far["n"])
    return each.select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text shares a window with the benchmark.  Each row is judged on its own, whatever its id."""
    rows = numbered(docs, "numbered-documents")
    texts = rows.select("row", F.col("doc")[text_col].alias("text"))
    hit = contamination(texts, benchmark, "row", "text", **options).filter("n_hit > 0").select("row")
    return rows.join(hit, "row", "left_anti").select("doc.*")
