"""Short digests of whole texts that stay alike when texts do.

Byte triplets taken from a sliding window of five bytes are hashed into buckets.  A digest holds the length
of the text and, for each bucket, the quartile of all buckets that its count falls into.  Two digests are
compared by how far their quartiles and lengths lie apart.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphkit.llm.hashing import multipliers
from glyphkit.session import fresh_dir, ship_package

BUCKETS = 256
#: Places in the window of the two bytes that join its first byte, per triplet.
TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
#: Points at which two texts count as unlike: about what unrelated texts of one language score.
MOST_POINTS = 256
#: Points for quartiles that lie 0, 1, 2 or 3 apart, and for each doubling of the length.
APART, DOUBLING = np.array([0, 1, 2, 6]), 12

_FACTORS = multipliers(4 * len(TRIPLETS)).astype(np.uint32).reshape(-1, 4) | np.uint32(1)


def bucket_counts(data: bytes) -> np.ndarray:
    """How many triplets of ``data`` fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(len(data) - 4, 0), 1 << 18):
        part = np.frombuffer(data[at:at + (1 << 18) + 4], np.uint8).astype(np.uint32)
        n = len(part) - 4
        for (j, k), (a, b, c, d) in zip(TRIPLETS, _FACTORS, strict=True):
            mixed = part[:n] * a + part[j:n + j] * b + part[k:n + k] * c + d
            counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) * a >> np.uint32(24), minlength=BUCKETS)
    return counts


def fingerprint(data: bytes) -> str:
    """The digest of a text in UTF-8: eight hex digits of length, then two bits per bucket.  Texts of fewer
    than five bytes have no triplets; they are told apart by a bucket per byte instead."""
    counts = bucket_counts(data)
    if len(data) < 5:
        counts[list(data)] += 1
    quarters = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    code = (counts[:, None] > quarters).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    return f"{min(len(data), 0xFFFFFFFF):08x}" + (code << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8).tobytes().hex()


def _parts(digest: str) -> tuple[int, np.ndarray]:
    packed = np.frombuffer(bytes.fromhex(digest[8:]), np.uint8)
    return int(digest[:8], 16), (packed[:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3


def likeness(one: str, other: str) -> float:
    """1 for equal digests, down to 0 for digests ``MOST_POINTS`` or more apart."""
    (n, a), (m, b) = _parts(one), _parts(other)
    apart = APART[np.abs(a.astype(np.int8) - b.astype(np.int8))].sum()
    return max(0.0, 1 - (float(apart) + DOUBLING * abs(math.log2((n + 1) / (m + 1)))) / MOST_POINTS)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def _compare(with_edits):
    """For each text of a sorted partition what ``with_edits`` says of it and the text after it.  The first
    and last text of a partition are also returned, as their neighbours lie in other partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, task, first = None, None, None
        for batch in batches:
            out = []
            for task, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("task", "doc_id", "text")), strict=True):
                row = (doc_id, text, fingerprint(text.encode("utf-8", "surrogatepass")))
                if held is None:
                    first = row
                else:
                    out.append((task, None, None, *with_edits(held, row)))
                held = row
            if out:
                yield _batch(out)
        if held is not None:
            yield _batch([(task, "first", first[1], first[0], None, None, first[2], None, None, None),
                          (task, "last", held[1], held[0], None, None, held[2], None, None, None)])

    return run


_COLUMNS = (("task", pa.int32()), ("edge", pa.string()), ("text", pa.string()), ("doc_id", pa.int64()), ("n_chars", pa.int64()),
            ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
            ("near_edited", pa.float64()), ("near_next", pa.float64()))
_SCHEMA = ("task int, edge string, text string, doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows, strict=True), _COLUMNS, strict=True)],
                                      [name for name, _ in _COLUMNS])


def _with_edits(row: tuple, after: tuple) -> tuple:
    doc_id, text, own = row
    changed = edited(text, after[1]).encode("utf-8", "surrogatepass")
    other = fingerprint(changed)
    return (doc_id, len(text), hashlib.sha256(changed).hexdigest(), own, other, likeness(own, other), likeness(own, after[2]))


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Digests of every text of ``docs`` (``doc_id``, ``text``), of the text with its last quarter replaced
    from the next document, and how alike the digests are.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.  The
    next document is the one with the next larger id; after the last comes the first.  Null texts count as
    empty; null ids come first; rows with equal ids follow each other by text.  A single document is its own
    next one.  Other columns are ignored.

    Texts are range-sorted once.  Each task compares neighbours as they pass; the outermost texts of each
    partition are stored with the results and matched afterwards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text") \
        .select(F.spark_partition_id().alias("task"), "doc_id", "text")
    stored = fresh_dir(spark, "fingerprints")
    ordered.mapInArrow(_compare(_with_edits), _SCHEMA).write.parquet(stored)
    compared = spark.read.schema(_SCHEMA).parquet(stored)
    filled = sorted(r.task for r in compared.where("edge = 'first'").select("task").collect())
    following = dict(zip(filled, filled[1:] + filled[:1], strict=True))
    result = [name for name, _ in _COLUMNS[3:]]
    if not filled:
        return compared.select(*result)
    after = F.udf(following.get, "int")
    ends = compared.where("edge = 'last'").select(after("task").alias("task"), F.struct("doc_id", "text", "fingerprint").alias("own"))
    begins = compared.where("edge = 'first'").select("task", F.struct("doc_id", "text", "fingerprint").alias("after"))
    joined = F.udf(lambda own, after: _with_edits(tuple(own), tuple(after)), _SCHEMA.partition("text string, ")[2])
    outer = ends.join(begins, "task").select(joined("own", "after").alias("r")).select("r.*")
    return compared.where("edge is null").select(*result).unionByName(outer)
