"""Benchmark passages in training texts, found with winnowed fingerprints.

Every run of ``GRAM`` words has a hash.  Of each ``WINDOW`` consecutive words only the smallest hash counts
as a fingerprint, on both sides, so any passage of ``WINDOW`` shared words shares a fingerprint.  Matching
fingerprints are then extended to full windows and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphkit.llm.sql import bitmap, in_bitmap, let, plain_words, text_of
from glyphkit.session import ensure_checkpoint_dir

#: Words of a window that counts as a passage, and of the runs that are hashed.
WINDOW, GRAM = 10, 5


def _hashes(words: Column, gram: int) -> Column:
    """The hash of every run of ``gram`` words."""
    runs = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, gram))))
    return F.slice(runs, 1, F.greatest(F.size(words) - gram + 1, F.lit(0)))


def item_windows(items: DataFrame) -> DataFrame:
    """``(item_id, words, n, fingerprint)`` of every distinct window of every item.  An item with fewer
    words than a window is one window of ``n`` words, and its whole hash is the fingerprint."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(text_of()).alias("w")) \
        .withColumn("n", F.least(F.size("w"), F.lit(WINDOW))).where("n > 0")
    starts = F.sequence(F.lit(1), F.size("w") - F.col("n") + 1)
    windows = words.select("item_id", "n", F.explode(F.transform(starts, lambda s: F.slice("w", s, F.col("n")))).alias("words"))
    least = F.when(F.col("n") == WINDOW, F.array_min(_hashes(F.col("words"), GRAM))).otherwise(
        F.xxhash64(*(F.get("words", F.lit(k)) for k in range(WINDOW - 1))))
    return windows.distinct().withColumn("fingerprint", least)


def _found(words: Column, bits: Column, n: int) -> Column:
    """Fingerprints of a text that the bitmap ``bits`` knows, each with the words that windows around it cover."""
    gram, reach = (GRAM, WINDOW - GRAM) if n == WINDOW else (n, 0)

    def least_nearby(hashes: Column, at: Column) -> Column:
        first, last = F.greatest(at - reach, F.lit(1)), F.least(at, F.size(hashes) - reach)
        return (first <= last) & F.exists(F.sequence(first, F.greatest(first, last)), lambda s:
                                          F.array_min(F.slice(hashes, s, reach + 1)) == hashes[at - 1])

    def around(hashes: Column, at: Column) -> Column:
        first = F.greatest(at - reach, F.lit(1))
        return F.struct(F.lit(n).alias("n"), hashes[at - 1].alias("fingerprint"), first.alias("first"),
                        F.slice(words, first, at - first + n).alias("near"))

    def pick(hashes: Column) -> Column:
        places = F.when(F.size(hashes) > 0, F.sequence(F.lit(1), F.size(hashes))).otherwise(F.array().cast("array<int>"))
        seen = F.filter(places, lambda at: in_bitmap(bits, hashes[at - 1]))
        return F.transform(F.filter(seen, lambda at: least_nearby(hashes, at)), lambda at: around(hashes, at))

    return let(_hashes(words, gram), pick)


def contamination(docs: DataFrame, items: DataFrame, short_share: float = 0) -> DataFrame:
    """``(doc_id, text_code, n_words, n_hit, items, contaminated)`` for every row of ``docs`` (``doc_id``, ``text``).

    A window is ``WINDOW`` consecutive words of an item (``item_id``, ``text``); shorter items are one
    window.  ``n_hit`` counts the words of the text inside any occurrence of a window, ``items`` lists the
    ids of items with such windows, sorted as strings.  Letters A-Z count as lower case.  Texts or items
    that are null or have no words never match; items without an id match but are not listed.  Repeated
    rows get equal results.  ``text_code`` is a digest that tells texts with repeated ids apart.

    A text is ``contaminated`` by any full window.  Shorter items alone, which may be common words, do so
    only if they make up more than ``short_share`` of its words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = item_windows(items).checkpoint()
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())
    bits = bitmap(windows, F.col("fingerprint"))

    def summary(words: Column) -> Column:
        found = [_found(words, bits, n) for n in lengths]
        return F.struct(F.size(words).cast("long").alias("n_words"), (F.concat(*found) if found else F.array()).alias("found"))

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_code"), F.xxhash64("doc_id", "text").alias("key"),
                       let(plain_words(text_of()), summary).alias("s")).select("doc_id", "text_code", "key", "s.*")
    if not lengths:
        none = {"n_hit": F.lit(0), "longest": F.lit(0), "items": F.array().cast("array<string>")}
        return _result(rows.withColumns(none), short_share)
    rows = rows.checkpoint()

    near = rows.where(F.size("found") > 0).select("key", F.explode("found").alias("f")).select("key", "f.*")
    distinct = windows.select("n", "words", "fingerprint").distinct()
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("n") + 1, F.lit(1))),
                      lambda s: F.slice("near", s, F.col("n")) == F.col("words"))
    hits = near.join(distinct, ["n", "fingerprint"]) \
        .select("key", "n", "words", F.explode(starts).alias("s"), "first") \
        .select("key", "n", "words", (F.col("first") + F.col("s") - 1).alias("start")).distinct().checkpoint()

    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])
    n_hit = hits.groupBy("key").agg(covered.alias("n_hit"), F.max("n").alias("longest"))
    # Items that share a window, such as a common prompt, meet a text as one set.
    owners = windows.groupBy("n", "words").agg(F.array_sort(F.collect_set("item_id")).alias("owners"))
    listed = hits.select("key", "n", "words").distinct().join(owners, ["n", "words"]) \
        .groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("items"))
    return _result(rows.drop("found").join(n_hit, "key", "left").join(listed, "key", "left"), short_share)


def _result(rows: DataFrame, short_share: float) -> DataFrame:
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    contaminated = (F.coalesce("longest", F.lit(0)) == WINDOW) | (n_hit > F.col("n_words") * short_share)
    return rows.select("doc_id", "text_code", "n_words", n_hit.alias("n_hit"),
                       F.coalesce("items", F.array().cast("array<string>")).alias("items"), contaminated.alias("contaminated"))
