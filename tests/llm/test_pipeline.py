"""The pipeline as a whole: columns, decisions that take effect, and clean documents that stay."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {row.doc_id for row in spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1 and toxic = 0").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = stage(spark, docs, folder).cache()
        after = {row.doc_id for row in docs.select("doc_id").collect()}
        assert docs.columns == given.columns and after <= before, name
        assert len(clean & before - after) <= 0.1 * len(clean & before), name
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == after


def test_mixing_writes_each_document_as_often_as_it_is_taken(spark, data_root, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "mix_to_targets", lambda docs, *_: docs.withColumn("copies", F.col("doc_id") % 4))
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(8)], "doc_id long, text string")
    mixed = corpus_pipeline.mix_kinds(spark, docs, f"{data_root}/sf0.001")
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 1, 2: 2, 3: 3, 5: 1, 6: 2, 7: 3}


def test_empty_documents_pass_through(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
    assert docs.count() == 0
