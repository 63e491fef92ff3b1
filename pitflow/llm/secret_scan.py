"""Secrets in a corpus: pattern matches, judged by how many owners share the same value.

A credential copied from documentation turns up in the repositories of many owners; a live one belongs to
one.  Every candidate's hash is counted over the whole corpus by distinct repositories and owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitflow.llm.shared_tables import written

#: kind: (pattern, group that holds the secret value, its least length).  Matches whose value is shorter are dropped.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
    # Tokens with the prefixes that well-known services give them, and signed web tokens.
    "issued": (r"((?:gh[pousr]_|glpat-|sk_live_|rk_live_|xox[abprs]-|npm_|SG\.)[A-Za-z0-9_.-]{16,}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)", 1, 20),
}
#: Every match of these kinds is a secret; those of other kinds only if the corpus shows no wide copying.
ALWAYS = ("assign", "access", "hex")
#: From so many owners on, a value counts as a widely copied example.
COPIED_OWNERS = 3


MASK = "[REDACTED]"


def _lookup(values: dict) -> Column:
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))


def _matches(text: Column, kind: str) -> Column:
    """All leftmost matches that don't overlap, as array<struct<whole, value>>."""
    pattern, group, _ = PATTERNS[kind]
    return F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))


def _placed_matches(text: Column, kind: str) -> Column:
    """The matches with the length of the text before each since the last one; most texts have none and end at one search."""
    gaps = F.split(text, PATTERNS[kind][0], -1)
    place = lambda m, gap: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"),
                                    F.length(m["value"]).alias("value_size"), F.md5(m["value"]).alias("hash"))
    found = F.zip_with(_matches(text, kind), F.slice(gaps, 1, F.size(gaps) - 1), place)
    return F.when(text.rlike(PATTERNS[kind][0]), found).otherwise(F.array())


def _candidates(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row for each match with its place and its value's hash, and one for each text without any.  Written, so texts are searched once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(repository_col).alias("repository"),
                       F.col(owner_col).alias("owner"), F.monotonically_increasing_id().alias("row"))
    keys = ["row", "id", "text_hash", "repository", "owner"]
    found = rows.withColumn("text_hash", F.xxhash64("text")).select(*keys, F.concat(*(_placed_matches(text, kind) for kind in PATTERNS)).alias("found"))
    each = found.select(*keys, F.posexplode_outer("found").alias("at", "m")).select(*keys, "at", "m.*")
    # A match ends after all gaps and matches of its kind up to it.
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("at"))
    fits = F.col("value_size") >= _lookup({k: least for k, (_, _, least) in PATTERNS.items()})[F.col("kind")]
    placed = each.select(*keys, F.when(fits, F.col("kind")).alias("kind"), (end - F.col("size")).alias("start"), end.alias("end"), F.when(fits, F.col("hash")).alias("hash"))
    return written(placed, "secret-candidates")


def _owned(candidates: DataFrame) -> DataFrame:
    """The candidates with their value's distinct repositories and owners over the whole corpus.

    The counts are written before the join, so that a value found everywhere can be split over tasks.
    """
    counts = candidates.filter("hash is not null").groupBy("hash").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    return candidates.join(written(counts, "secret-owners"), "hash", "left").withColumn("copied", F.col("owners") >= COPIED_OWNERS)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """The secrets of each document, one row for each row of ``docs``: (``id_col``, spans).

    A span has start and end (code points, end exclusive), kind, repositories and owners (how many distinct ones hold
    the same value anywhere in the corpus) and copied (so many owners have it that it looks like a copied example).  Spans are sorted by
    start, then by kind as listed in PATTERNS, and may overlap.  Matches of kinds outside ALWAYS are left out if they are copied.
    Null and empty texts have no spans.  Null repositories and owners aren't counted, so their values don't look copied.  Repeated rows
    are scanned each on its own and don't raise the counts.
    """
    found = _owned(_candidates(docs, id_col, text_col, repository_col, owner_col))
    secret = F.col("kind").isin(*ALWAYS) | ~F.col("copied")
    order = _lookup({kind: i for i, kind in enumerate(PATTERNS)})[F.col("kind")]
    span = F.struct("start", order.alias("order"), "end", "kind", "repositories", "owners", "copied")
    spans = F.array_sort(F.collect_list(F.when(secret, span)))
    return found.groupBy("row", "id").agg(spans.alias("spans")).select(F.col("id").alias(id_col), "spans")


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """``docs`` with every secret's value replaced by MASK; what else the texts say stays, as do null texts.

    Secrets are those of ``secret_spans``: copied examples of kinds outside ALWAYS stay readable.
    """
    found = _owned(_candidates(docs, id_col, text_col, repository_col, owner_col)).filter(~F.col("kind").isin(*ALWAYS) & F.col("copied"))
    examples = found.groupBy(F.col("id").alias("example_id"), "text_hash").agg(F.collect_set("hash").alias("example_hashes"))
    same = docs[id_col].eqNullSafe(examples["example_id"]) & (F.xxhash64(docs[text_col]) == examples["text_hash"])
    text = docs[text_col]
    for kind in PATTERNS:
        # A mask looks at its text several times.  As an array's element the text is worked out once, not once for each look.
        text = F.get(F.transform(F.array(text), lambda t: _masked(t, kind, examples["example_hashes"])), F.lit(0))
    return docs.join(examples, same, "left").select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))


def _masked(text: Column, kind: str, example_hashes: Column) -> Column:
    """The text with the values of one kind's secrets replaced, put together from its gaps and matches."""
    pattern, _, least = PATTERNS[kind]

    def piece(gap: Column, m: Column) -> Column:
        before = F.left(m["whole"], F.length(m["whole"]) - F.length(m["value"]))  # each pattern ends with its value
        secret = F.length(m["value"]) >= least
        if kind not in ALWAYS:
            secret &= ~F.coalesce(F.array_contains(example_hashes, F.md5(m["value"])), F.lit(False))
        return F.concat(gap, F.when(secret, F.concat(before, F.lit(MASK))).otherwise(F.coalesce(m["whole"], F.lit(""))))

    return F.when(text.rlike(pattern), F.array_join(F.zip_with(F.split(text, pattern, -1), _matches(text, kind), piece), "")).otherwise(text)
