"""A training corpus from raw documents, in five stages.

Each stage takes what the one before has kept.  All but the last return the columns of ``documents``; the
last adds how often the mix repeats a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphkit.llm.contamination import contamination
from glyphkit.llm.mixing import cycled_weights, mix_sources
from glyphkit.llm.near_duplicates import near_duplicates
from glyphkit.llm.quality import good_labels, quality
from glyphkit.llm.secrets import mask_secrets
from glyphkit.session import fresh_dir, table_path


def _matched(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to ``rows`` (``doc_id``, ``text_code``) by id and text."""
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & F.xxhash64("d.text").eqNullSafe(F.col("r.text_code"))
    return docs.alias("d").join(rows.alias("r"), same, how)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rejected = quality(docs, good_labels(docs, labels)).where("not kept")
    return _matched(docs, rejected.select("doc_id", "text_code"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.  Documents without words
    stay; rows that repeat id and text become one."""
    found = near_duplicates(docs)
    first = found.where("component is not null").groupBy("component") \
        .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_code")).alias("k")).select("k.doc_id", "k.text_code")
    wordless = found.where("component is null").select("doc_id", "text_code").distinct()
    row = docs.select("doc_id", "text", F.struct("*").alias("row"))
    kept = _matched(row, first.unionByName(wordless), "inner").select("r.doc_id", "r.text_code", "row")
    return kept.groupBy("doc_id", "text_code").agg(F.first("row").alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark.  Items too short for a passage may be common words, so
    they count only in documents that they make up most of."""
    found = contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), short_share=0.5).where("contaminated")
    return _matched(docs, found.select("doc_id", "text_code"), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by their kind."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``; sources weigh 5, 2, 1 in turn."""
    mixed = mix_sources(docs, cycled_weights(docs, (5, 2, 1))).where("taken > 0").distinct()
    taken = mixed.select("doc_id", "text_code", (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return _matched(docs, taken, "inner").select("d.*", "copies")


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
