"""Jobs that learn from stored scores, histories and logs, and the batch feed, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from glyphkit import HEADS
from glyphkit.operators import experiments as H
from glyphkit.plans import datasets, experiments, images, scores

PATIENCES = (0, 1, 2, 3, 4, 5, 6, 8, 16, 32)


def replay(losses: list[float], patience: int) -> tuple:
    best, bad, stop = None, 0, None
    for k, loss in enumerate(losses):
        if not math.isnan(loss) and (best is None or loss < best):
            best, bad = loss, 0
        else:
            bad += 1
        if bad >= max(patience, 1):
            stop = k
            break
    end = len(losses) - 1 if stop is None else stop
    lowest = min(x for x in losses if not math.isnan(x))
    return stop is not None, end, best, None if best is None else best - lowest, len(losses) - 1 - end


def test_patience_by_hand(spark):
    runs = {"a": [0.9, 0.5, 0.6, 0.5, 0.4], "b": [math.nan, math.nan, 0.3], "c": [math.nan], "d": [1.0]}
    rows = [(run, k, loss) for run, losses in runs.items() for k, loss in enumerate(losses)] + [("a", 9, None), ("e", 0, None)]
    found = {(r.run_id, r.patience): tuple(r)[2:] for r in H.patience_replay(
        spark.createDataFrame(rows, "run_id string, epoch int, val_loss double")).collect()}
    assert found["a", 2] == (True, 3, 0.5, pytest.approx(0.1), 1)
    assert found["b", 1] == (True, 0, None, None, 2)
    assert found == {(run, p): pytest.approx(replay(runs[run], p)) for run in "abd" for p in PATIENCES}


def test_patience_on_stored_histories(spark, small):
    runs = defaultdict(list)
    for r in experiments._merged(spark, small).orderBy("run_id", "epoch").collect():
        if r.val_loss is not None:
            runs[r.run_id].append((r.epoch, r.val_loss))
    found = experiments.patience_replay(spark, small).collect()
    assert len(found) == len(PATIENCES) * sum(any(not math.isnan(v) for _, v in run) for run in runs.values())
    for r in found:
        stopped, end, best, cost, saved = replay([v for _, v in runs[r.run_id]], r.patience)
        assert (r.stopped, r.stop_epoch, r.best_loss, r.loss_cost, r.epochs_saved) == (stopped, runs[r.run_id][end][0], best, cost, saved)


def test_recall_weighs_classes_alike(spark, small):
    truth = {r.image_id: r for r in scores.resolved_labels(scores.TB.labels(spark, small), HEADS, all_or_nothing=True).collect() if r.consistent}
    hits = defaultdict(lambda: defaultdict(list))
    for r in scores._clean(spark, small).collect():
        if r.image_id in truth and all(r[h] is not None for h in HEADS):
            for h in HEADS:
                hits[r.model, h][truth[r.image_id][h]].append(int(np.argmax(r[h])) == truth[r.image_id][h])
    found = scores.recall_score(spark, small).orderBy("rank").collect()
    assert {r.model for r in found} == {m for m, _ in hits} and [r.rank for r in found] == list(range(1, len(found) + 1))
    for r in found:
        means = [np.mean([np.mean(x) for x in hits[r.model, h].values()]) for h in HEADS]
        assert [r[f"{h}_recall"] for h in HEADS] == pytest.approx(means)
        assert r.images == sum(map(len, hits[r.model, HEADS[0]].values()))
        assert r.score == pytest.approx((2 * r.grapheme_root_recall + r.vowel_diacritic_recall + r.consonant_diacritic_recall) / 4)


def test_ensemble_averages_what_there_is(spark, small):
    arrays = defaultdict(list)
    for r in scores._clean(spark, small).collect():
        if r.image_id.startswith("Test_"):
            for h in HEADS:
                arrays[f"{r.image_id}_{h}"] += [np.array(r[h], np.float64)] if r[h] is not None else []
    found = scores.ensemble_submission(spark, small).orderBy("rank").collect()
    assert {r.row_id: (r.target, r.models) for r in found} == {
        key: (int(np.argmax(np.mean(a, axis=0))) if a else None, len(a)) for key, a in arrays.items()}
    assert [r["rank"] for r in found] == list(range(1, len(arrays) + 1))


def test_parameter_effects(spark):
    rows = [("s", "lr=0.1-~depth=2", 0.5, 10), ("s", "lr=0.1-depth=3", 0.7, None), ("s", "lr=0.2-depth=2", 0.4, 4), ("s", "lr=0.3", math.nan, 1),
            ("t", "lr=0.1", None, 1)]
    found = H.parameter_effects(spark.createDataFrame(rows, "search string, stem string, val_loss double, epochs int")).collect()
    want = {("lr", "0.1"): (2, 0.5, median([0.5, 0.7]), 10.0, 2), ("lr", "0.2"): (1, 0.4, 0.4, 4.0, 1),
            ("depth", "2"): (2, 0.4, 0.45, 7.0, 1), ("depth", "3"): (1, 0.7, 0.7, None, 2)}
    assert {(r.name, r.value): tuple(r)[3:] for r in found} == {k: pytest.approx(v) for k, v in want.items()}


def test_parameter_effects_of_stored_runs(spark, small):
    found = experiments.parameter_effects(spark, small).collect()
    assert found and all(r.search and r.best_loss <= r.median_loss and not r.name.startswith("~") for r in found)


def test_batches_join_to_whole_tables(spark, tiny):
    rows = defaultdict(list)
    for r in datasets.batch_feed(spark, tiny, batch_size=4).orderBy("split", "shard", "batch_id").collect():
        assert r.images == len(r.image_ids) == len(r.pixels) == len(r.grapheme_root) <= 4
        rows[r.split, r.shard] += zip(r.image_ids, r.pixels, strict=True)
    stored = images.TB.packed(spark, tiny).orderBy("split", "shard", "row_index").collect()
    want = defaultdict(list)
    for r in stored:
        want["test" if r.split == "test" else "valid" if r.shard == 0 else "train", r.shard].append((r.image_id, r.pixels is None))
    assert {k: [(i, p is None) for i, p in v] for k, v in rows.items()} == want


def test_epochs_deliver_every_chunk_in_new_orders(spark, tiny):
    pixels = images.TB.packed(spark, tiny, images.TB.TRAIN_SHARDS[1:], steps=images.I.standard_steps(normalize_out=False)).collect()
    stored, known = defaultdict(list), {(r.shard, r.image_id): r.pixels for r in pixels}
    for r in sorted(pixels, key=lambda r: r.row_index):
        stored[r.shard].append(r.image_id)
    labels = {r.image_id: tuple(r[h] for h in HEADS) for r in datasets.resolved_labels(datasets.TB.labels(spark, tiny), HEADS, all_or_nothing=True).collect()}
    key = ["epoch", "shard", "chunk", "resample", "batch_id"]
    feed = datasets.epoch_feed(spark, tiny, batch_size=4).orderBy(*key).collect()
    passes = defaultdict(list)
    for r in feed:
        assert r.images == len(r.image_ids) and r.batch_id * 4 == len(passes[r.shard, r.chunk, r.epoch, r.resample])
        for image_id, own, *heads in zip(r.image_ids, r.pixels, *(r[h] for h in HEADS), strict=True):
            assert own == known[r.shard, image_id] and tuple(heads) == labels.get(image_id, (None,) * len(HEADS))
        passes[r.shard, r.chunk, r.epoch, r.resample] += r.image_ids
    for shard, ids in stored.items():
        size = -(-len(ids) // 2)
        for chunk in range(2):
            orders = [passes.pop((shard, chunk, epoch, resample)) for epoch in range(2) for resample in range(2)]
            assert all(sorted(o) == sorted(ids[chunk * size:(chunk + 1) * size]) for o in orders)
            assert size < 10 or len(set(map(tuple, orders))) == 4
    assert not passes
    again = datasets.epoch_feed(spark, tiny, batch_size=4).repartition(3).orderBy(*key)
    assert [r.image_ids for r in again.collect()] == [r.image_ids for r in feed]
