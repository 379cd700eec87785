"""The whole corpus pipeline on documents with repeated and missing ids."""

from __future__ import annotations

import os

import corpus_pipeline
from fitlake.llm.storage import table
from fitlake.plans.workspace import new_folder
from pyspark.sql import functions as F


def test_repeated_and_missing_ids(spark, small_dir):
    root = new_folder(spark, "corpus")
    docs = table(spark, small_dir, "documents")
    plain = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, small_dir).collect()}
    lost = max(plain)
    ids = F.when(F.col("doc_id") != lost, F.col("doc_id")).alias("doc_id")
    changed = docs.select(*(ids if c == "doc_id" else c for c in docs.columns))
    changed.unionByName(changed.filter("doc_id % 3 = 0")).unionByName(changed).write.parquet(f"{root}/documents.parquet")
    for name in ("labels", "benchmark"):
        table(spark, small_dir, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    found = corpus_pipeline.run(spark, root).select("doc_id", "text").collect()
    assert len(found) == len({r["doc_id"] for r in found})
    assert {r["doc_id"] for r in found if r["doc_id"] <= lost} == set(plain) - {lost}
    assert [r["text"] for r in found if r["doc_id"] > lost] == [plain[lost]]


def test_without_labels_and_without_documents(spark, small_dir):
    root = new_folder(spark, "corpus")
    table(spark, small_dir, "documents").write.parquet(f"{root}/documents.parquet")
    for name in ("labels", "benchmark"):
        table(spark, small_dir, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    docs = table(spark, root, "documents")
    assert corpus_pipeline.drop_toxic(spark, docs, root).count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
