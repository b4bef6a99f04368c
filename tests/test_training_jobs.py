"""Jobs around model training: datasets per head and from full scans, fitted searches, submissions with a given
model, and the live standing of searches."""

from __future__ import annotations

import math
import os
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from glyphkit import HEADS
from glyphkit.operators.experiments import expand_grid, trial_key
from glyphkit.plans import datasets, images, scores


def test_numbers_of_options_stay_as_written(spark):
    rows = [("s", "g", "rate", "[0.0001, 1e-05, -1, 12345678.0]"), ("s", "g", "text", '["a, 5, b"]'),
            ("s", "g", "preset", '{"one": {"decay": 0.00010}}')]
    trials = expand_grid(spark.createDataFrame(rows, "search string, grp string, name string, value string"))
    found = {r.key for r in trials.select(trial_key(F.col("params")).alias("key")).collect()}
    assert found == {f"decay=0.00010-preset=one-rate={rate}-text=a,5,b" for rate in ("0.0001", "1e-05", "-1", "12345678.0")}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_submission_with_a_given_model(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    stored = defaultdict(set)
    for r in images.preprocess(spark, root).where(F.col("image_id").isin([*pq.read_table(f"{root}/test_image_data.parquet", columns=["image_id"])[0].to_pylist()])).collect():
        stored[r.image_id].add(None if r.pixels is None else tuple(r.pixels))
    models = {m["head"]: m for m in pq.read_table(f"{root}/softmax_models.parquet").to_pylist()}
    want = {}
    for image_id, pictures in stored.items():
        for head in HEADS:
            picture = pictures.copy().pop()
            bias = np.array(models[head]["bias"])
            right = len(pictures) == 1 and picture is not None
            want[f"{image_id}_{head}"] = int((np.reshape(models[head]["weights"], (len(bias), -1)) @ picture + bias).argmax()) if right else None
    found = scores.submit_with_model(spark, root, out_dir=str(tmp_path / "out")).orderBy("rank").collect()
    assert {r.row_id: r.target for r in found} == want and [r["rank"] for r in found] == list(range(1, len(want) + 1))
    lines = [line for name in os.listdir(tmp_path / "out/csv") if name.endswith(".csv") for line in (tmp_path / "out/csv" / name).read_text().splitlines()]
    assert lines == ["row_id,target", *(f"{r.row_id},{'' if r.target is None else r.target}" for r in found)]


def test_ties_go_to_the_lowest_class(spark, tiny):
    model = spark.createDataFrame([(h, [0.0, 1.0, 1.0], [0.5] * 3 * 608) for h in HEADS], "head string, bias array<double>, weights array<double>")
    assert {r.target for r in scores.submit_with_model(spark, tiny, model).collect()} <= {1, None}
    with pytest.raises(ValueError, match="grapheme_root"):
        scores.submit_with_model(spark, tiny, model.where("head <> 'grapheme_root'"))


def test_dataset_of_one_head(spark, small):
    found = datasets.head_dataset(spark, small, "vowel_diacritic").collect()
    labels = pq.read_table(f"{small}/train_labels.parquet").to_pylist()
    classes = sorted({r["vowel_diacritic"] for r in labels})
    known = defaultdict(set)
    for r in labels:
        known[r["image_id"]].add(r["vowel_diacritic"])
    parts = Counter((r.source, r.split) for r in found)
    for table in (*(f"train_image_data_{k}" for k in range(4)), "test_image_data"):
        n = len(set(pq.read_table(f"{small}/{table}.parquet", columns=["image_id"])[0].to_pylist()))
        valid = math.ceil(n // 2 / 10)
        want = {"test": n} if table.startswith("test") else {"valid": valid, "train": n // 2 - valid}
        assert {split: count for (source, split), count in parts.items() if source == table} == want
    for r in found:
        value = known[r.image_id]
        assert r.target == ([float(c in value) for c in classes] if len(value) == 1 and r.split != "test" else None)
    assert {len(r.pixels) for r in found if r.pixels is not None} == {19 * 32}


def test_dataset_from_a_label_csv(spark, small, tmp_path):
    path = str(tmp_path / "labels.csv")
    spark.read.parquet(f"{small}/train_labels.parquet").toPandas().to_csv(path, index=False)
    found = datasets.scan_dataset(spark, small, path, (37, 64))
    want = datasets.build_image_dataset(spark, small).select(found.columns)
    assert found.exceptAll(want).count() == 0 and found.count() == want.count()
