"""Held-out accuracy of the language and quality models, and the whole pipeline."""

from __future__ import annotations

import sys
from pathlib import Path

from pyspark.sql import functions as F

from shelfwise.llm import language, quality_model, queries
from shelfwise.session import shared_dir

sys.path.insert(0, str(Path(__file__).parents[2]))


def test_languages_on_documents_kept_out_of_training(spark, data_root, docs, no_docs):
    folder = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.train(language.training_sample(docs))
    odd = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {100, 101, 102, 109}
    assert language.identify_languages(docs, language.train(language.training_sample(no_docs))).where("lang_pred = 'und'").count() == len(odd)


def test_quality_on_labels_kept_out_of_training(spark, data_root, docs, no_docs):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    found = queries.document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    empty = quality_model.train_on(no_docs, no_docs.select("doc_id", F.lit(1).alias("label")))
    assert quality_model.score_quality(docs, empty).where("score = 0.5").count() == docs.count()


def test_pipeline_keeps_the_columns_of_documents(spark, docs):
    from corpus_pipeline import STAGES

    rows = docs
    for _, stage in STAGES[:-1]:
        rows = stage(spark, rows, "")
        assert rows.columns == docs.columns
    ids = {r["doc_id"] for r in rows.collect()}
    assert ids and not ids & {100, 101, 102, 103, 105, 106, 109}  # without words, copies, junk
    assert {r["doc_id"] for r in STAGES[-1][1](spark, rows, "").collect()} == ids


def test_a_pipeline_run_leaves_only_its_stages(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tables = Path(shared_dir(spark)) / "shelfwise"
    before = {name: set((tables / name).glob("*")) for name in ("lineage", "corpus")}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0 and {"doc_id", "sequence_id", "ids"} <= set(packed.columns)
    assert set((tables / "lineage").glob("*")) == before["lineage"]
    assert len(set((tables / "corpus").glob("*")) - before["corpus"]) == len(corpus_pipeline.STAGES)
