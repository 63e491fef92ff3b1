"""Each operator applied to its whole table, with production parameters: functions of (spark, data_dir).

Long or private columns are returned as digests, so results stay small enough to compare and store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitflow.llm import chat_format, decontamination, language_model, merkle, mixing, negatives, quality_rules, secret_scan, simhash, substring_dedup, training_order, warc, word_bpe
from pitflow.llm.ordering import running_totals, same, to_every_task
from pitflow.llm.shared_tables import written
from pitflow.session import run_dir
from pitflow.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measurements, failure bits and verdict under the standard policy."""
    q = F.col("quality")
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.quality_ledger(docs).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", quality_rules.fails(quality_rules.BASE, q.failed_rules).alias("base_failed"),
        (~quality_rules.fails(quality_rules.STANDARD, q.failed_rules)).alias("kept"), "quality.failed_rules")


def word_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the word-end vocabulary in ``TOKENIZER_DIR``, then decoded."""
    tokenizer = word_bpe.load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = _read(spark, data_dir, "documents").select("doc_id", word_bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return encoded.select("doc_id", "ids", word_bpe.decode(F.col("ids"), tokenizer).alias("decoded")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicate_groups(_read(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document occur in the benchmark in runs of ten, and from how many items."""
    found = decontamination.contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of them are copied examples or specific to few owners.

    A document stands for a repository, its source for the owner.
    """
    found = secret_scan.secret_spans(_read(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.ALWAYS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    n_copied = F.size(F.filter("spans", lambda s: s["copied"])).cast("bigint")
    return found.select("doc_id", *map(count, secret_scan.ALWAYS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        n_copied.alias("n_copied"), (F.size("spans") - n_copied).alias("n_owner_specific"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of a table (conv_id, turn, role, text) formatted for training and read back from that output."""
    texts = chat_format.format_conversations(chat_format.linear_replies(turns))
    read = texts.select(F.col("tree").alias("conv_id"), F.length("formatted").cast("bigint").alias("formatted_chars"), chat_format.read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(chat_format.read_trained_texts(F.col("formatted"), F.col("loss_spans")), "").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: size and digest of the payload that was read, and what it revisits."""
    path = run_dir(spark, "web-archive")
    warc.write_warc(_read(spark, data_dir, "pages"), path)
    records = warc.measured_payloads(warc.read_warc(spark, path, "record_type string, record_id string, payload_digest string, refers_to string, payload binary"))
    return records.select(warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id(F.col("refers_to")).alias("refers_to"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of fifty or more words that an earlier document has."""
    left = substring_dedup.remove_repeated_passages(_read(spark, data_dir, "documents"), window_words=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of all documents labelled as good, and whether it is usual for its language."""
    trusted = _read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    return language_model.judge_by_perplexity(_read(spark, data_dir, "documents"), trusted)


def shuffled_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as shards of 512-token sequences in a shuffled training order, read back: each slot's token count and digest."""
    length, shard_records = 512, 16_384
    ranks = training_order.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    path = run_dir(spark, "token-shards")
    training_order.write_shards(training_order.pack_sequences(_read(spark, data_dir, "documents").select("text"), ranks, length), path, key=2024, shard_records=shard_records)
    records = training_order.read_shards(spark, path, length, shard_records)
    return records.select("slot", F.expr(f"slot div {shard_records}").alias("shard"), (F.octet_length("ids") / 2).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))


def checked_against_manifest(documents: DataFrame) -> DataFrame:
    """Received documents checked against the manifest of the published ones.

    ``documents`` has the published columns and ``received_text``, the text as it arrived.  Each row's proof is folded with the leaf that the
    received row gives; only an unchanged row leads to the published root.
    """
    leaf = lambda text: merkle.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)))
    leaves = documents.select("doc_id", "source", leaf("text").alias("leaf"), leaf("received_text").alias("received_leaf"))
    proven = merkle.manifest(leaves).withColumn("folded_root", merkle.folded(F.col("received_leaf"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", merkle.digest(merkle.siblings(F.col("path"))).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix as large as the corpus, in which sources weigh 1, 2, 3, 1, ... by name."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    docs = written(docs.withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    named = running_totals(sources, [], ["unnamed", "source"], F.lit(1), "place")
    sources = written(mixing.targets(named.select("source", "source_size", (F.col("place") % 3 + 1).alias("weight"))), "source-targets")
    taken = mixing.mix(docs, sources, seed=2024).groupBy("row").agg(F.sum("n_words").alias("taken"))
    small = to_every_task(sources)
    return docs.join(taken, "row", "left").join(small, same(docs, small, ["source"])).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector (vec_id, embedding, label), scored in whole numbers."""
    whole = vectors.withColumn("embedding", negatives.quantised(F.col("embedding"), 256))
    return negatives.mine(whole, F.col("vec_id") % 100 == 0, "vec_id", "label", "embedding")
