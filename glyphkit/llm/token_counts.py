"""Token counts of whole texts, kept in a cache so that no text is encoded twice by one tokenizer.

The cache is a Parquet table keyed by the digest of the text and the digest of the tokenizer's file.  A run
joins its texts to the cache, encodes each distinct text that is missing once, and appends the counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphkit.llm.hashing import slices
from glyphkit.llm.sql import text_of
from glyphkit.session import ship_package

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def counter(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """Counts tokens with the library for the file's ``kind``: ``.json`` or ``.model``.  No begin, end or
    other special tokens are added, and nothing is cut or padded."""
    if kind == ".json":
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(model.decode("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    raise ValueError(f"no tokenizer library for {kind or 'a file without a suffix'}")


def _encoded(kind: str, model: bytes, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = counter(kind, model)
        for batch in batches:
            for first, texts in slices(batch.column("text").to_pylist()):
                counts = count([t.decode("utf-8", "surrogatepass") for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest").slice(first, len(texts)), pa.array([version] * len(texts)), pa.array(counts, pa.int64())],
                    ["digest", "tokenizer", "n_tokens"])

    return run


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``(digest, n_tokens)`` of one tokenizer; no rows while the cache does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a tokenizer's file on the machine that starts the job, ``cache`` the folder
    of the cache on shared storage.  The only normalisation before the digest is null to empty: anything
    more could merge texts that the tokenizer tells apart.  Texts are digested with SHA-256.  Runs that
    append at the same time may store a count twice, which does no harm.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as file:
        model = file.read()
    version, kind = hashlib.sha256(model).hexdigest(), os.path.splitext(tokenizer)[1]
    rows = docs.select("doc_id", text_of().alias("text")) \
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    known = read_cache(spark, cache, version)
    missing = rows.select("digest", "text").join(known, "digest", "left_anti") \
        .groupBy("digest").agg(F.first("text").alias("text"))
    missing.mapInArrow(_encoded(kind, model, version), CACHE_SCHEMA).write.mode("append").parquet(cache)
    sizes = rows.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(read_cache(spark, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")
