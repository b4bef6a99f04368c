"""Sampling, splitting, resampling, batching and the labelled dataset table: exact sizes, seeded
membership independent of partitioning, and agreement with a brute-force reading of the files."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glyphkit.plans import datasets

SHARDS = [f"train_image_data_{k}" for k in range(4)]


def stored_ids(root: str) -> dict[int, list[str]]:
    return {k: pq.read_table(os.path.join(root, f"{t}.parquet"), columns=["image_id"]).column("image_id").to_pylist()
            for k, t in enumerate(SHARDS)}


@pytest.fixture(scope="module")
def ids(small):
    return stored_ids(small)


def test_sample_fraction_keeps_exactly_floor_per_shard(spark, small, ids):
    got = datasets.sample_fraction(spark, small, fraction=0.5, seed=0).collect()
    per = Counter(r["shard"] for r in got)
    for k, stored in ids.items():
        assert per[k] == math.floor(0.5 * len(set(stored)))
    assert len({(r["shard"], r["image_id"]) for r in got}) == len(got)


def test_train_valid_split_marks_exactly_ceil_per_shard(spark, small, ids):
    got = datasets.train_valid_split(spark, small, split=0.1, seed=0).collect()
    for k, stored in ids.items():
        n = len(set(stored))
        rows = [r for r in got if r["shard"] == k]
        assert len(rows) == n
        assert sum(r["split"] == "valid" for r in rows) == math.ceil(0.1 * n)


def test_split_membership_does_not_depend_on_partitioning(spark, small):
    first = {(r["shard"], r["image_id"], r["split"]) for r in datasets.train_valid_split(spark, small).collect()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {(r["shard"], r["image_id"], r["split"]) for r in datasets.train_valid_split(spark, small).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first == second


def test_hash_split_share_is_within_tolerance(spark, small, ids):
    got = datasets.hash_split_approx(spark, small, split=0.1, seed=0).collect()
    for k, stored in ids.items():
        rows = [r for r in got if r["shard"] == k]
        n = len(set(stored))
        share = sum(r["split"] == "valid" for r in rows) / n
        assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / n)


def test_shuffle_resample_gives_permutations_that_differ(spark, small, ids):
    got = datasets.shuffle_resample(spark, small, resamples=2, epochs=1, seed=0).collect()
    for k, stored in ids.items():
        n = len(set(stored))
        orders = []
        for resample in (0, 1):
            rows = sorted((r["position"], r["image_id"]) for r in got if r["shard"] == k and r["resample"] == resample)
            assert [p for p, _ in rows] == list(range(n))
            orders.append([i for _, i in rows])
        assert n < 3 or orders[0] != orders[1]


def test_assign_batches_matches_the_file_order_rule(spark, small, ids):
    got = {(r["shard"], r["row_index"]): (r["image_id"], r["chunk"], r["batch_id"])
           for r in datasets.assign_batches(spark, small, batch_size=128, reads_per_file=2).collect()}
    for k, stored in ids.items():
        s = math.ceil(len(stored) / 2)
        per_chunk = math.ceil(s / 128)
        for pos, image_id in enumerate(stored):
            chunk, within = pos // s, (pos % s) // 128
            assert got[(k, pos)] == (image_id, chunk, chunk * per_chunk + within)


def test_head_split_takes_positions_in_file_order(spark, small, ids):
    got = {(r["shard"], r["row_index"]): (r["image_id"], r["split"]) for r in datasets.head_split(spark, small, 20).collect()}
    want = {(k, p): (i, "train" if p < 20 else "valid") for k, stored in ids.items() for p, i in enumerate(stored) if p < 40}
    assert got == want


def test_scan_shards_fails_when_nothing_matches(spark, small):
    with pytest.raises(Exception):
        datasets.scan_shards(spark, small, pattern="no_such_table_*").count()


def test_scan_shards_keeps_position_and_number_order(spark, tiny):
    df = datasets.scan_shards(spark, tiny)
    assert df.columns[:5] == ["shard", "row_index", "image_id", "pixel_0", "pixel_1"]
    assert df.columns[-1] == "pixel_2367" and len(df.columns) == 3 + 2368
    first = pq.read_table(os.path.join(tiny, "train_image_data_2.parquet")).slice(3, 1).to_pylist()[0]
    row = df.where("shard = 2 and row_index = 3").collect()[0]
    assert row["image_id"] == first["image_id"] and row["pixel_2367"] == first["pixel_2367"]


def test_build_image_dataset_is_split_labelled_and_distinct(spark, small, ids):
    got = datasets.build_image_dataset(spark, small).collect()
    assert len({r["image_id"] for r in got}) == len(got)
    for k, stored in ids.items():
        rows = [r for r in got if r["shard"] == k]
        assert len(rows) == len(set(stored))
        assert sum(r["split"] == "valid" for r in rows) == math.ceil(0.1 * len(rows))
    labels = pq.read_table(os.path.join(small, "train_labels.parquet")).to_pylist()
    heads: dict[str, set] = {}
    for lab in labels:
        heads.setdefault(lab["image_id"], set()).add((lab["grapheme_root"], lab["vowel_diacritic"], lab["consonant_diacritic"]))
    for r in got:
        agreed = heads.get(r["image_id"])
        expected = next(iter(agreed)) if agreed and len(agreed) == 1 else (None, None, None)
        assert (r["grapheme_root"], r["vowel_diacritic"], r["consonant_diacritic"]) == expected
        assert r["pixels"] is None or (r["height"], r["width"], len(r["pixels"])) == (19, 32, 608)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 50)), min_size=1, max_size=300),
       st.integers(1, 7))
def test_distributed_rank_equals_a_sorted_enumeration(spark, rows, partitions):
    from glyphkit.operators.joins import rank_within
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, uid int").repartition(partitions)
    got = {(r["g"], r["uid"]): r["pos"] for r in rank_within(df, ["g"], [F.col("v"), F.col("uid")], "pos").collect()}
    want = {}
    for g in {g for g, _, _ in data}:
        ordered = sorted((v, uid) for gg, v, uid in data if gg == g)
        want.update({(g, uid): k for k, (_, uid) in enumerate(ordered)})
    assert got == want


def test_hot_group_of_copies_keeps_one_verdict(spark):
    from glyphkit.operators import labels as L
    # Made-up label rows for the test: a third of them are copies of one row, plus a conflict.
    hot = [("Train_1", 23, 0, 0, "x")] * 40
    rest = [(f"Train_{i}", i % 168, 1, 0, "y") for i in range(2, 82)] + [("Train_2", 5, 1, 0, "y")]
    df = spark.createDataFrame(hot + rest, "image_id string, grapheme_root int, vowel_diacritic int, "
                                           "consonant_diacritic int, grapheme string")
    got = L.validate_labels(df).collect()
    hot_reasons = [r["reason"] for r in got if r["image_id"] == "Train_1"]
    assert hot_reasons.count(None) == 1 and hot_reasons.count("duplicate") == 39
    assert {r["reason"] for r in got if r["image_id"] == "Train_2"} == {"conflict"}


def test_split_class_balance_adds_up(spark, small):
    rows = datasets.split_class_balance(spark, small).collect()
    split = {(r["image_id"]): r["split"] for r in datasets.train_valid_split(spark, small).collect()}
    labels = pq.read_table(os.path.join(small, "train_labels.parquet")).to_pylist()
    roots: dict[str, set] = {}
    for lab in labels:
        roots.setdefault(lab["image_id"], set()).add(lab["grapheme_root"])
    want = Counter()
    for image_id, part in split.items():
        if image_id in roots and len(roots[image_id]) == 1:
            want[(next(iter(roots[image_id])), part)] += 1
    for r in rows:
        if r["head"] == "grapheme_root":
            assert (r["train_images"], r["valid_images"]) == (want[(r["class"], "train")], want[(r["class"], "valid")])
    for head in ("grapheme_root", "vowel_diacritic", "consonant_diacritic"):
        assert abs(sum(r["train_share"] for r in rows if r["head"] == head) - 1) < 1e-9
