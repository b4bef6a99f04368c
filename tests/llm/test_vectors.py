"""Searches over vectors against plain Python over the same rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from glyphkit.llm.hard_negatives import hard_negatives
from glyphkit.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, score int"


def vectors(n: int, size: int, seed: int = 1) -> list[tuple]:
    """Vectors around a few centres, many of them equal, and rows that have to be left out."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = [(k, [draw.choice((-1, 1)) * 0.5 if k % 9 == 0 else c + draw.gauss(0, 1) for c in centres[k % 5]], draw.randrange(3)) for k in range(n)]
    rows += [(n + k, rows[4][1], k % 3) for k in range(30)]
    odd = [None, [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [0.0] * size, [1.0] * (size + 1), []]
    return [*rows, *((2 * n + 10 * k, v, 1) for k, v in enumerate(odd)), (3 * n, rows[0][1], None), (None, rows[0][1], 1)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def sound(spark, rows, size):
    """The rows as stored, in single precision."""
    found = [(r.vec_id, r.embedding, r.label) for r in table(spark, rows).collect()]
    return [r for r in found if r[0] is not None and r[1] and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]


def plain_hard_negatives(rows, every):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None]
    want = []
    for i, v, label in whole:
        if i % every == 0:
            scored = sorted((-sum(map(int.__mul__, v, w)), j, other) for j, w, other in whole if j != i)
            for p, j, _ in [s for s in scored if s[2] == label][:4]:
                fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:6]
                want += [(i, j, k + 1, s[1], -p, -s[0]) for k, s in enumerate(fits)]
    return sorted(want)


def test_hard_negatives(spark):
    for size, scale in ((13, 1), (8, 3000)):
        rows = [(i, v and [None if x is None else x * scale for x in v], label) for i, v, label in vectors(200, size)]
        found = hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0, positives=4, negatives=6)
        want = plain_hard_negatives(sound(spark, rows, size), 10)
        assert want and sorted(map(tuple, found.collect())) == want


def test_hard_negatives_of_nothing(spark):
    empty = table(spark, [])
    assert hard_negatives(empty, F.col("vec_id") == 0).count() == 0
    alone = table(spark, vectors(9, 8)[:1])
    assert hard_negatives(alone, F.col("vec_id") == 0).count() == 0


def test_nearest_neighbours(spark):
    rows, size = vectors(400, 24), 24
    known = [(i, v) for i, v, _ in sound(spark, rows, size) if any(v)]
    want, exact = {}, {}
    for i, v in known:
        if i % 5 == 0:
            near = sorted((-sum(a * b for a, b in zip(v, w, strict=True)) / math.hypot(*v) / math.hypot(*w), j) for j, w in known if j != i)
            want[i], exact[i] = [j for _, j in near[:5]], {j: -s for s, j in near}
    found = nearest_neighbours(table(spark, rows), F.col("vec_id") % 5 == 0).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == sorted((i, k + 1) for i in want for k in range(5))
    assert all(math.isclose(r.score, exact[r.query_id][r.vec_id], abs_tol=1e-12) for r in found)
    assert sum(r.vec_id in want[r.query_id] for r in found) >= 0.97 * len(found)
    for a, b in zip(found, found[1:], strict=False):
        assert a.query_id != b.query_id or (-a.score, a.vec_id) < (-b.score, b.vec_id) or a["rank"] > b["rank"]


def test_nearest_neighbours_of_few(spark):
    assert nearest_neighbours(table(spark, []), F.col("vec_id") == 0).count() == 0
    few = table(spark, [(0, [1.0, 0.0], 1), (1, [2.0, 0.0], None), (2, [0.0, -3.0], 1), (3, None, 1)])
    assert [tuple(r) for r in nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
