"""Jobs that take functions of the user's own, character reading and the check of submissions, against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from glyphkit import HEADS
from glyphkit.operators import scoring as S
from glyphkit.plans import images, scores


@pytest.fixture(params=["tiny", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def test_submission_check(spark, root):
    expected, labels = {r["image_id"] for r in table(root, "test_image_data")}, table(root, "train_labels")
    rows = defaultdict(set)
    for r in table(root, "head_scores"):
        rows[r["model"], r["image_id"]].add(tuple(None if r[h] is None else tuple(r[h]) for h in HEADS))
    want = {}
    for model in {m for m, _ in rows}:
        own = {i: min(s) for (m, i), s in rows.items() if m == model and i.startswith("Test_") and len(s) == 1}
        for k, head in enumerate(HEADS):
            answers = {i: None if s[k] is None else s[k].index(max(s[k])) for i, s in own.items()}
            counts = Counter(a for a in answers.values() if a is not None)
            top = min(counts, key=lambda c: (-counts[c], c), default=None)
            want[model, head] = (len(expected), len(expected - own.keys()), sum(answers[i] is None for i in own.keys() & expected), len(own.keys() - expected), len(counts), top,
                                 None if top is None else pytest.approx(counts[top] / counts.total()), None if top is None else pytest.approx(sum(r[head] == top for r in labels) / len(labels)))
    assert {(r[0], r[1]): tuple(r)[2:] for r in scores.submission_check(spark, root).collect()} == want


def test_read_graphemes(spark, root):
    spellings = defaultdict(Counter)
    for r in table(root, "train_labels"):
        if r["grapheme"] is not None:
            spellings[tuple(r[h] for h in HEADS)][r["grapheme"].strip()] += 1
    want = []
    for r in table(root, "head_scores")[:400]:
        found = (None,) * 5
        if all(r[h] is not None for h in HEADS):
            odds = {c: r[HEADS[0]][c[0]] * r[HEADS[1]][c[1]] * r[HEADS[2]][c[2]] for c in sorted(spellings)}
            best = max(odds, key=odds.get)
            found = (*best, min(spellings[best], key=lambda s: (-spellings[best][s], s)), odds[best])
        want.append((r["image_id"], r["model"], *found))
    got = {(r.image_id, r.model): tuple(r) for r in scores.read_graphemes(spark, root).collect()}
    assert len(got) == len(table(root, "head_scores")) and all(got[w[:2]] == w for w in want)


def test_characters_without_labels(spark, tiny):
    labels = spark.createDataFrame([], "grapheme_root int, vowel_diacritic int, consonant_diacritic int, grapheme string")
    some = spark.read.parquet(f"{tiny}/head_scores.parquet").limit(3)
    assert [r.grapheme for r in S.read_characters(some, labels).collect()] == [None] * 3


def test_characters_in_small_blocks(spark, tiny, monkeypatch):
    some = spark.read.parquet(f"{tiny}/head_scores.parquet").limit(50).checkpoint()
    labels = spark.read.parquet(f"{tiny}/train_labels.parquet")
    whole = S.read_characters(some, labels).collect()
    monkeypatch.setattr(S, "CHARACTER_CELLS", 3 * S.known_characters(labels).count())
    assert S.read_characters(some, labels).collect() == whole
