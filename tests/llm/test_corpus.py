"""The quality classifier on held-out rows, and the corpus pipeline from end to end."""

from __future__ import annotations

import math

import corpus_pipeline
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from glyphkit.llm.quality import features, fit_classifier, good_labels, quality
from tests.llm.rows import documents


def test_quality_on_held_out_documents(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "labels"))
    known = good_labels(docs, labels)
    held_out = known.where("doc_id % 4 = 0").select("doc_id", F.col("good").alias("label"))
    found = quality(docs, known.where("doc_id % 4 > 0")).join(held_out, "doc_id")
    assert found.agg(F.avg((F.col("kept").cast("int") == F.col("label")).cast("int"))).first()[0] > 0.85
    assert quality(docs, known).count() == docs.count()


def test_quality_follows_sites(spark):
    rows = [(k, ("fine words here " if k % 2 else "awful junk there ") * 3, f"site{k % 2}", "x") for k in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "site0", None), (901, None, "site1", None), (902, None, None, None)],
                                 "doc_id long, text string, source string, lang string")
    labelled = docs.where("doc_id < 200").select("doc_id", "text", (F.col("doc_id") % 2).alias("good"))
    found = {r.doc_id: r for r in quality(docs, labelled).collect()}
    assert found[1].kept and not found[2].kept
    assert found[900].good < found[902].good < found[901].good


def test_quality_without_labels_keeps_all(spark):
    docs = documents(spark)
    none = spark.createDataFrame([], "doc_id long, text string, good int")
    found = quality(docs, none)
    assert found.count() == docs.count() and found.where("not kept").count() == 0


def test_short_benchmark_items_drop_only_documents_made_of_them(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "the"), (2, "Is it?"), (3, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, ["the cat and the dog", "Is it? The end", "is it so or not", f"{passage} " + "more " * 50, "", None])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()) == [0, 2, 4, 5]


def test_pipeline(spark, odd):
    docs = before = spark.read.parquet(f"{odd}/documents.parquet").checkpoint()
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, odd).checkpoint()
        assert 0 < after.count() <= docs.count(), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == before.columns, name
        docs = after
    assert docs.where("copies between 1 and 3").count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, before.limit(0), odd).count() == 0


def test_features_of_repeated_words(spark):
    repeats = [("a  b\ta", 0), ("a a\nab b b b", 6), ("spam " * 100_000, 499_995)]
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(repeats)], "k int, text string")
    found = [r.words[2] for r in rows.orderBy("k").select(features(F.col("text")).alias("words")).collect()]
    assert found == [f"#repeats={min(8, math.ceil(math.log2(1 + 256 * n / len(text))))}" for text, n in repeats]


def test_classifier_has_as_many_tasks_as_cores(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(Pipeline, "fit", lambda self, rows: fitted.append(rows.rdd.getNumPartitions()))
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), (F.col("id") % 2).alias("good"))
    fit_classifier(rows.repartition(40))
    assert fitted == [spark.sparkContext.defaultParallelism]
