"""The stages one after another over a few made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from pitflow.session import run_dir


def test_each_stage_takes_effect(spark, documents):
    text = lambda tag: " ".join(f"{tag}{i}" for i in range(70))
    docs = documents([text("a"), text("a") + " more", "too short", text("b") + " " + text("item"), text("c") + ' password = "hunter2hunter2"', None])
    folder = run_dir(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, text("item"))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    left, kept = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
        kept.append(sorted(r.doc_id for r in left.collect()))
    assert kept == [[0, 1, 3, 4], [0, 3, 4], [0, 4], [0, 4]]
    hidden = next(r for r in left.collect() if r.doc_id == 4)
    assert hidden.text.endswith('password = "[REDACTED]"') and hidden.n_chars == len(hidden.text)
    assert {r.doc_id: r.n_tokens > 70 for r in corpus_pipeline.run(spark, folder).collect()} == {0: True, 4: True}


def test_stages_given_null_empty_and_repeated_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "three plain words"), (3, "three plain words"), (None, "no id here")]).withColumn("row", F.lit("extra"))
    folder = run_dir(spark, "pipeline-odd-rows")
    spark.createDataFrame([(1, None), (2, "another text")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = lambda df: sorted((r.text for r in df.collect()), key=str)
    good, single, clean, hidden, encoded = (stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES)
    assert good.columns == single.columns == clean.columns == hidden.columns == docs.columns
    assert texts(good) == []
    assert sorted(r.doc_id or 0 for r in single.collect()) == [0, 1, 3]
    assert texts(clean) == texts(hidden) == texts(docs)
    assert sorted((r.doc_id or 0, r.n_tokens > 0) for r in encoded.collect()) == [(0, True), (1, False), (2, False), (3, True), (3, True)]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
