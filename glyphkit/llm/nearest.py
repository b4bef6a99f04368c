"""Nearest neighbours by cosine, found through one-bit codes of randomly rotated vectors.

A rotated unit vector is reduced to the signs of its components.  Its inner product with any other vector is
estimated from these bits and one number, the share of the vector that lies along its signs.  The same number
bounds the error of the estimate, so only rows whose bound reaches a query's best rows so far are compared
in full.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphkit.llm.vectors import QUERY_TILE, Best, looked_up, matrix, meet, numbered, ranked, subset_sums

#: Standard errors that a bound allows for; an estimate is off by more, to one side, once in about 700 times.
ERRORS = 3.0


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    return np.linalg.qr(np.random.default_rng(13).standard_normal((size, size)))[0]


def codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of the rotated ``units``, eight to a byte (groups x rows), and how much of each lies along them."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1, bitorder="little").T, np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def _nearest(most: int):
    def search(asked: pa.Table):
        names, queries = asked.column("id").to_numpy(), matrix(asked.column("vector"))
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        size = queries.shape[1]
        turned = (queries / lengths[:, None]) @ rotation(size)
        best = Best(len(names), most, np.float64)

        def add(rows: pa.RecordBatch | None) -> pa.RecordBatch | None:
            if rows is None:
                return best.batch({"query": names})
            ids, values = rows.column("id").to_numpy(), matrix(rows.column("vector"))
            long = np.sqrt((values ** 2).sum(axis=1))
            bits, along = codes(values / long[:, None])
            error = ERRORS * np.sqrt(np.maximum(1 - along ** 2, 0) / max(size - 1, 1)) / along
            for start in range(0, len(names), QUERY_TILE):
                tile = slice(start, start + QUERY_TILE)
                part = turned[tile].astype(np.float32)
                signed = 2 * looked_up(subset_sums(part), bits) - part.sum(axis=1)
                highest = (signed / (np.sqrt(size) * along[:, None]) + error[:, None]).T
                for k, bound in enumerate(highest, start):
                    at = np.flatnonzero((bound >= best.least[k]) & (ids != names[k]))
                    scores = np.einsum("ij,j->i", values[at], queries[k]) / (long[at] * lengths[k])
                    better = scores > best.least[k]
                    if better.any():
                        best.offer(k, scores[better], ids[at][better])
            return None

        return add

    return search


def nearest_neighbours(vectors: DataFrame, query: Column, most: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors`` (``vec_id``, ``embedding``) that ``query``
    holds for, the ``most`` other rows with the largest cosine, nearest first, ties to the smaller id.

    Every row is searched.  A true neighbour is passed over only if its estimate is off by more than
    ``ERRORS`` standard errors.  Scores are computed from the original vectors in double precision.  Rows
    without id or vector, with a null or non-finite component or of length zero take no part, nor do vectors of
    another length than most queries.  Of repeated queries with one id, the least vector counts; repeated
    rows all count.
    """
    directed = F.exists("vector", lambda x: x != 0)
    rows = numbered(vectors).where(directed)
    queries = numbered(vectors.where(query)).where(directed).groupBy("id", "label").agg(F.min("vector").alias("vector"))
    found = meet(queries, rows, _nearest(most), "query long, found long, score double")
    return ranked(found, ["query"], most).select(F.col("query").alias("query_id"), "rank", F.col("found").alias("vec_id"), "score")
