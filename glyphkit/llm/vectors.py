"""What searches over tables of vectors share: chosen queries meet all rows in blocks, and sums of vector parts
are looked up by packed bits.

Every function works on ``(id long, label long, vector array<double>)``, see ``numbered``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphkit.session import ship_package

#: Vector components of the queries that one task holds.
BLOCK_COMPONENTS = 1 << 22
#: Rows that a slice has on average, at least; every slice returns its own best rows of each query.
SLICE_ROWS = 4096
#: Queries and rows that are scored at once, so that the scores stay in the processor's cache.
QUERY_TILE, ROW_TILE = 64, 2048


def numbered(vectors: DataFrame, label: Column | None = None) -> DataFrame:
    """``vectors`` (``vec_id``, ``embedding``) as ``(id, label, vector)``, without rows that have no id, no
    vector, or a vector with a null or non-finite component."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.select(F.col("vec_id").cast("long").alias("id"), (F.lit(None) if label is None else label).cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("vector"))
    return named.where("id is not null and vector is not null").where(sound)


def meet(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table], Callable], schema: str) -> DataFrame:
    """What ``search`` finds for all ``queries`` among all ``rows``; both have columns of ``numbered``.

    Queries are dealt into blocks that fit a task, rows into as many slices as it takes to occupy the
    cluster (fewer if there are few rows), and every block meets every slice in a task of its own.  There ``search`` receives the block and
    returns a function; that takes the slice piece by piece, ordered by id, and at last None, and returns
    batches of ``schema`` or None.  A task so holds one block and one piece.  Vectors of
    another length than most of the queries take no part.
    """
    spark = rows.sparkSession
    ship_package(spark)
    n, size = queries.agg(F.count("id"), F.mode(F.size("vector"), True)).first()
    blocks = max(1, -(-n * (size or 1) // BLOCK_COMPONENTS))
    slices = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks, rows.count() // SLICE_ROWS))

    def dealt(side: int, table: DataFrame, own: int, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id", "vector"), F.lit(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return table.where(F.size("vector") == (size or 0)).withColumn("_own", place).withColumn("_other", every).withColumn("_side", F.lit(side))

    asked = dealt(0, queries, blocks, slices).withColumn("_cell", F.col("_own") * slices + F.col("_other"))
    given = dealt(1, rows, slices, blocks).withColumn("_cell", F.col("_other") * slices + F.col("_own"))
    both = asked.unionByName(given, allowMissingColumns=True).drop("_own", "_other")
    order = ["_side", "id", "label", "vector"]
    return both.repartitionById(blocks * slices, "_cell").sortWithinPartitions(*order).drop("_cell").mapInArrow(_search(search), schema)


def _search(search: Callable[[pa.Table], Callable]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, found = [], None
        for batch in batches:
            ahead = int(np.searchsorted(batch.column("_side").to_numpy(), 1))
            if ahead:
                asked.append(batch.slice(0, ahead))
            if ahead < len(batch) and asked:
                found = found or search(pa.Table.from_batches(asked))
                for first in range(ahead, len(batch), ROW_TILE):
                    found(batch.slice(first, min(ROW_TILE, len(batch) - first)))
        if found:
            yield found(None)

    return run


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, filled up with zeros to a multiple of eight components."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
    return np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """For each group of eight components and each byte, the sums over those components of all ``vectors``
    whose bits the byte has."""
    groups = vectors.T.reshape(-1, 8, len(vectors))
    sums = np.zeros((len(groups), 256, len(vectors)), vectors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def looked_up(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Per row of ``packed`` (groups x rows) and vector of ``sums``, the sum over the row's bits."""
    total = sums[0].take(packed[0], axis=0)
    for table, codes in zip(sums[1:], packed[1:], strict=True):
        total += table.take(codes, axis=0)
    return total


class Best:
    """The ``most`` highest scores in each of ``n`` lists, with ids.  What is offered first wins ties."""

    def __init__(self, n: int, most: int, dtype: type):
        self.least = np.full(n, np.iinfo(dtype).min if np.issubdtype(dtype, np.integer) else -np.inf, dtype)
        self.scores, self.ids, self.most = [np.empty(0, dtype)] * n, [np.empty(0, np.int64)] * n, most

    def offer(self, k: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[k], scores), np.append(self.ids[k], ids)
        order = np.argsort(-scores, kind="stable")[:self.most]
        self.scores[k], self.ids[k] = scores[order], ids[order]
        if len(order) == self.most:
            self.least[k] = scores[order[-1]]

    def batch(self, names: dict[str, np.ndarray]) -> pa.RecordBatch:
        """One row per list and entry: the list's ``names``, ``found`` and ``score``."""
        counts = [len(s) for s in self.scores]
        columns = {name: np.repeat(values, counts) for name, values in names.items()}
        return pa.RecordBatch.from_pydict(columns | {"found": np.concatenate(self.ids), "score": np.concatenate(self.scores)})


def ranked(found: DataFrame, by: list[str], most: int) -> DataFrame:
    """The ``most`` rows with the highest ``score`` of each group, ties by ``found``, with ``rank`` from 1.
    A group has at most ``most`` rows from each slice."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
