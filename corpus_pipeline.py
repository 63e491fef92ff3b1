"""From raw documents to token ids: five stages, each written before the next one reads it.

Every stage is a function of (spark, docs, data_dir) and returns what it keeps with the columns of ``documents``; the last one
returns token ids.  ``run`` applies them all.

Null and empty texts fail the first stage, which wants 50 words.  A stage that is given them all the same treats both as texts without words, as
its docstring says.  Repeated rows are judged alike, tables without rows stay empty, and further columns are kept by all stages but the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitflow.llm import decontamination, quality_rules, secret_scan, simhash, word_bpe
from pitflow.llm.shared_tables import written
from pitflow.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail the standard quality policy go, those without words among them."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays.  All texts without words are one group."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_distance=4)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share ten words in a row with the benchmark go.  Texts without words stay."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets are masked inside their texts; every document stays, and a null text stays null."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, in the word-end vocabulary of the folder that ``TOKENIZER_DIR`` names.  Null and empty texts have none."""
    tokenizer = word_bpe.load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = docs.select("doc_id", "lang", "source", word_bpe.encode(F.col("text"), tokenizer).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents that the stages keep."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
