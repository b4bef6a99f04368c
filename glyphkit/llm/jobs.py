"""Jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.

Each takes the session and the folder that holds the tables and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphkit.llm.archives import read_archives, write_archives
from glyphkit.llm.contamination import contamination
from glyphkit.llm.fingerprints import fingerprint_neighbours
from glyphkit.llm.html_text import page_texts
from glyphkit.llm.mixing import cycled_weights, mix_sources
from glyphkit.llm.near_duplicates import near_duplicates
from glyphkit.llm.nearest import nearest_neighbours
from glyphkit.llm.quality import good_labels, quality
from glyphkit.llm.secrets import BASE_RULES, find_secrets
from glyphkit.llm.token_counts import token_counts
from glyphkit.llm.urls import judge_urls
from glyphkit.session import fresh_dir, table_path

#: The tokenizer whose tokens are counted, below the folder that TOKENIZER_DIR names, and a long document.
TOKENIZER, MOST_TOKENS = "piece_bpe_32k.model", 4096


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url of every page is allowed, by site rules and by token rules mined from the urls."""
    return judge_urls(_table(spark, root, "pages"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to new web archives and returns what reading them back gives."""
    packages = write_archives(_table(spark, root, "pages"), fresh_dir(spark, "archives"))
    return read_archives(spark, packages).drop("url", "record_id", "refers_to_id")


def page_visible_text(spark: SparkSession, root: str) -> DataFrame:
    """The text that a reader of each page sees."""
    return page_texts(_table(spark, root, "pages"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and how alike those of an edited copy and the next document are."""
    return fingerprint_neighbours(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted through a new cache, and whether they are more than 4,096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = token_counts(_table(spark, root, "documents"), tokenizer, fresh_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, from its text, source and language, and whether it is kept."""
    docs = _table(spark, root, "documents")
    return quality(docs, good_labels(docs, _table(spark, root, "labels"))).drop("text_code")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of near-duplicates of every document: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicates(_table(spark, root, "documents"), words=3, percent=85) \
        .drop("text_code", "component")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and a digest of the items concerned."""
    found = contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(_table(spark, root, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *(count(rule.kind) for rule in BASE_RULES),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix as large as all documents takes from each; sources weigh 5, 2, 1 in turn."""
    docs = _table(spark, root, "documents")
    return mix_sources(docs, cycled_weights(docs, (5, 2, 1)), passes=3).drop("text_code")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth vector."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, most=5)
