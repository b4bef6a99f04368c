"""Hard negatives for contrastive training: rows of other labels that are near an anchor, but not too near.

Scores are exact integer inner products.  Candidates are stored as bit planes, eight components to a byte; for
each group of eight components of an anchor the sums of all subsets are computed once.  A score is then a lookup
per byte, with the planes shifted and added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphkit.llm.vectors import QUERY_TILE, Best, looked_up, matrix, meet, numbered, ranked, subset_sums
from glyphkit.session import fresh_dir

#: Components are counted in steps of 1/256.
STEPS = 256


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Planes x groups x rows: bit k of all components in plane k, eight components to a byte.  The last plane
    has the signs, as in two's complement."""
    planes = int(np.abs(vectors).max(initial=1)).bit_length() + 1
    return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(planes)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Rows x anchors, from the anchors' subset sums and the rows' bit planes."""
    total = -looked_up(sums, planes[-1])
    for plane in planes[-2::-1]:
        total <<= 1
        total += looked_up(sums, plane)
    return total


def _nearest(most: int, same: bool):
    """The rows with the highest scores within each window of an anchor, of its own label or of others."""
    def search(asked: pa.Table):
        asked = asked.sort_by("label")
        names, labels = (asked.column(c).to_numpy() for c in ("id", "label"))
        anchors = matrix(asked.column("vector")).astype(np.int64)
        windows = asked.column("windows").to_pylist()
        first = np.cumsum([0, *map(len, windows)])
        goals, low, high = (np.array([w[c] for ws in windows for w in ws], np.int64) for c in ("goal", "low", "high"))
        best = Best(len(goals), most, np.int64)

        def add(rows: pa.RecordBatch | None) -> pa.RecordBatch | None:
            if rows is None:
                return best.batch({"anchor": np.repeat(names, np.diff(first)), "goal": goals})
            ids, kinds = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            values = matrix(rows.column("vector")).astype(np.int64)
            for start in range(0, len(names), QUERY_TILE):
                tile = slice(start, start + QUERY_TILE)
                of_tile = np.isin(kinds, labels[tile]) if same else np.ones(len(ids), bool)
                if not of_tile.any():
                    continue
                longest = max((v.astype(float) ** 2).sum(axis=1).max() for v in (values[of_tile], anchors[tile]))
                sums = subset_sums(anchors[tile].astype(np.int32 if longest < 1 << 30 else np.int64))
                scores = np.ascontiguousarray(inner_products(sums, bit_planes(values[of_tile])).T)
                near, kind = ids[of_tile], kinds[of_tile]
                for k, row in enumerate(scores, start):
                    fits = (kind == labels[k]) & (near != names[k]) if same else kind != labels[k]
                    for w in range(first[k], first[k + 1]):
                        at = np.flatnonzero((row > best.least[w]) & (row >= low[w]) & (row <= high[w]) & fits)
                        if len(at):
                            best.offer(w, row[at], near[at])
            return None

        return add

    return search


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows of ``vectors``
    (``vec_id``, ``embedding``, ``label``) that ``anchor`` holds for.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores.  For each, the
    negatives are the ``negatives`` rows of other labels with the highest scores among those between ``percent``
    hundredths of the positive's.  Ties go to the smaller id; a positive with a score below 0 has no negatives.
    A score is the inner product of the vectors in whole steps of 1/256.

    Rows without id, label or vector, with a null or non-finite component, or with a vector longer than 2**30
    steps take no part, nor do vectors of another length than most anchors.  Of repeated anchors with one id,
    the least by label and vector counts; repeated candidates all count.
    """
    steps = F.transform("vector", lambda x: F.floor(x * STEPS).cast("double"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = numbered(vectors, F.col("label")).where("label is not null").withColumn("vector", steps).where(length < 2.0 ** 60)
    chosen = numbered(vectors.where(anchor), F.col("label")).where("label is not null").withColumn("vector", steps).where(length < 2.0 ** 60)
    anchors = chosen.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least")).select("id", "least.*")

    schema = "anchor long, goal long, found long, score long"
    everything = F.array(F.struct(F.lit(0).cast("long").alias("goal"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    stored = fresh_dir(vectors.sparkSession, "positives")
    ranked(meet(anchors.withColumn("windows", everything), rows, _nearest(positives, same=True), schema), ["anchor"], positives) \
        .write.parquet(stored)
    goals = vectors.sparkSession.read.parquet(stored).select("anchor", F.col("found").alias("goal"), F.col("score").alias("positive_score"))

    least, most = percent
    score = F.col("positive_score").cast("decimal(20,0)")
    window = F.struct("goal", F.ceil(score * least / 100).cast("long").alias("low"), F.floor(score * most / 100).cast("long").alias("high"))
    windows = goals.groupBy("anchor").agg(F.collect_list(window).alias("windows"))
    asked = anchors.join(windows.withColumnRenamed("anchor", "id"), "id")
    found = ranked(meet(asked, rows, _nearest(negatives, same=False), schema), ["anchor", "goal"], negatives)
    scores = goals.groupBy("anchor", "goal").agg(F.max("positive_score").alias("positive_score"))
    return found.join(scores, ["anchor", "goal"]).select(
        F.col("anchor").alias("anchor_id"), F.col("goal").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
