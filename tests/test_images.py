"""Image jobs against a brute-force computation that reads the same tables with PyArrow and works
image by image in NumPy."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from glyphkit.functions import kernels as K
from glyphkit.operators import image as I
from glyphkit.plans import images

TABLES = ("train_image_data_0", "train_image_data_1", "train_image_data_2", "train_image_data_3", "test_image_data")


def raw_rows(root: str, tables=TABLES):
    """(table, image_id, 37 x 64 uint8 image or None when a pixel is null) for every stored row."""
    out = []
    for t in tables:
        table = pq.read_table(os.path.join(root, f"{t}.parquet"))
        ids = table.column("image_id").to_pylist()
        cols = [table.column(f"pixel_{j}").to_pylist() for j in range(37 * 64)]
        for i, image_id in enumerate(ids):
            values = [c[i] for c in cols]
            img = None if any(v is None for v in values) else np.array(values, dtype=np.uint8).reshape(37, 64)
            out.append((t, image_id, img))
    return out


def job_images(df, height="height", width="width"):
    got = Counter()
    for r in df.collect():
        px = r["pixels"]
        if px is None:
            got[(r["image_id"], None)] += 1
        elif isinstance(px, (bytes, bytearray)):
            got[(r["image_id"], (r[height], r[width], bytes(px)))] += 1
        else:
            got[(r["image_id"], (r[height], r[width], tuple(round(float(v), 6) for v in px)))] += 1
    return got


def expected_images(rows, fn, floats=False):
    want = Counter()
    for _, image_id, img in rows:
        if img is None:
            want[(image_id, None)] += 1
            continue
        out = fn(img)
        key = tuple(round(float(v), 6) for v in out.ravel()) if floats else out.astype(np.uint8).tobytes()
        want[(image_id, (out.shape[0], out.shape[1], key))] += 1
    return want


def inv(img):
    return 255 - img.astype(np.int64)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(tables):
    return raw_rows(tables)


CASES = {
    "invert": (images.invert, lambda im: inv(im), False),
    "block_reduce": (images.block_reduce, lambda im: K.block_reduce(inv(im).astype(np.uint8)[None], 2, "max")[0], False),
    "rescale": (images.rescale, lambda im: (inv(im) * 255 // max(1, inv(im).max())) * (inv(im).max() > 0), False),
    "denoise": (images.denoise, lambda im: np.where(inv(im) >= 42, inv(im), 0), False),
    "crop_border": (images.crop_border, lambda im: inv(im)[1:36, 1:63], False),
    "normalize": (images.normalize, lambda im: (inv(im) / 255.0).astype(np.float32), True),
    "preprocess": (images.preprocess, lambda im: K.preprocess(im[None])[0], True),
}


@pytest.mark.parametrize("name", list(CASES))
def test_image_job_matches_numpy(spark, tables, rows, name):
    job, fn, floats = CASES[name]
    assert job_images(job(spark, tables)) == expected_images(rows, fn, floats)


def test_adaptive_denoise_matches_integer_rule(spark, tables, rows):
    def rule(im):
        q = inv(im) + 255 - inv(im).max()
        return np.where(q * q.size >= 2 * q.sum(), q, 0)
    assert job_images(images.adaptive_denoise(spark, tables)) == expected_images(rows, rule)


def test_crop_background_drops_every_empty_line(spark, tables, rows):
    def crop(im):
        x = inv(im)[1:36, 1:63]
        keep_r, keep_c = x.max(axis=1) > 0, x.max(axis=0) > 0
        return x[keep_r][:, keep_c] if keep_r.any() else np.zeros((0, 0))
    assert job_images(images.crop_background(spark, tables)) == expected_images(rows, crop)


def test_pack_pixels_orders_columns_by_number_and_nulls_whole_rows(spark, tables, rows):
    got = Counter((r["split"], r["image_id"], r["height"], r["width"], None if r["pixels"] is None else bytes(r["pixels"]))
                  for r in images.pack_pixels(spark, tables).collect())
    want = Counter(("test" if t.startswith("test") else "train", i, 37, 64, None if im is None else im.tobytes())
                   for t, i, im in rows)
    assert got == want


def test_bounding_box_matches_numpy(spark, tables, rows):
    want = Counter()
    for _, image_id, img in rows:
        if img is None or inv(img).max() == 0:
            want[(image_id, None, None, None, None)] += 1
            continue
        r, c = np.nonzero(inv(img))
        want[(image_id, int(r.min()), int(r.max()), int(c.min()), int(c.max()))] += 1
    got = Counter(tuple(r) for r in images.bounding_box(spark, tables).collect())
    assert got == want


def test_brightness_profile_matches_numpy(spark, tables, rows):
    got = {r["split"]: r for r in images.brightness_profile(spark, tables).collect()}
    for split in ("train", "test"):
        imgs = [inv(im) for t, _, im in rows if im is not None and t.startswith("test") == (split == "test")]
        if not imgs:
            assert split not in got
            continue
        r = got[split]
        assert r["images"] == len(imgs)
        assert r["max_mean"] == pytest.approx(max(float(x.mean()) for x in imgs))
        assert r["min_max"] == min(int(x.max()) for x in imgs)
        assert r["max_min"] == max(int(x.min()) for x in imgs)


def test_class_ink_summary_matches_numpy(spark, tables, rows):
    labels = pq.read_table(os.path.join(tables, "train_labels.parquet")).to_pylist()
    by_id: dict[str, set] = {}
    for lab in labels:
        by_id.setdefault(lab["image_id"], set()).add((lab["grapheme_root"], lab["vowel_diacritic"], lab["consonant_diacritic"]))
    distinct = {(i, im.tobytes()): im for t, i, im in rows if im is not None and not t.startswith("test")}
    want: dict[int, list] = {}
    for (image_id, _), im in distinct.items():
        heads = by_id.get(image_id)
        if not heads or len(heads) != 1:
            continue
        root = next(iter(heads))[0]
        out = K.preprocess(im[None], normalize_out=False)[0].astype(np.int64)
        acc = want.setdefault(root, [0, 0, 0])
        acc[0] += 1
        acc[1] += int(out.sum())
        acc[2] += int((out > 0).sum())
    got = {r["grapheme_root"]: [r["images"], r["ink_sum"], r["ink_pixels"]]
           for r in images.class_ink_summary(spark, tables).collect()}
    assert got == want


def test_augment_brightness_rows_equal_their_scaled_input(spark, tables, rows):
    first = images.augment_brightness(spark, tables).collect()
    again = {(r["image_id"], r["copy"]): r["factor"] for r in images.augment_brightness(spark, tables).collect()}
    source: dict[str, set] = {}
    for t, i, im in rows:
        if not t.startswith("test"):
            source.setdefault(i, set()).add(None if im is None else im.tobytes())
    assert len(first) == 2 * sum(1 for t, _, _ in rows if not t.startswith("test"))
    for r in first:
        assert 0.5 <= r["factor"] <= 2.0 and again[(r["image_id"], r["copy"])] == r["factor"]
        if r["pixels"] is None:
            assert None in source[r["image_id"]]
            continue
        candidates = [np.frombuffer(b, np.uint8) for b in source[r["image_id"]] if b is not None]
        scaled = [np.minimum(255, np.floor(c.astype(np.float64) * r["factor"])).astype(np.uint8).tobytes()
                  for c in candidates]
        assert bytes(r["pixels"]) in scaled


def test_standardize_subtracts_the_dataset_mean(spark, tables, rows):
    distinct = {(i, im.tobytes()): im for t, i, im in rows if im is not None and not t.startswith("test")}
    if not distinct:
        assert images.standardize(spark, tables).count() == 0
        return
    mean = np.mean([im.astype(np.float64) / 255.0 for im in distinct.values()])
    got = images.standardize(spark, tables).collect()
    assert len(got) == len(distinct)
    for r in got[:50]:
        candidates = [im for (i, _), im in distinct.items() if i == r["image_id"]]
        assert any(np.allclose(np.array(r["pixels"]), im.ravel() / 255.0 - mean, atol=1e-5) for im in candidates)


@pytest.mark.parametrize(("mode", "std"), [("dataset", True), ("sample", False), ("sample", True)])
def test_standardize_modes(spark, tiny, mode, std):
    distinct = {(i, im.tobytes()): im / 255.0 for t, i, im in raw_rows(tiny, TABLES[:4]) if im is not None}
    everything = np.stack(list(distinct.values()))
    want = defaultdict(list)
    for (image_id, _), im in distinct.items():
        over = everything if mode == "dataset" else im
        want[image_id].append((im - over.mean()).ravel() / ((over.std() or 1) if std else 1))
    got = images.standardize(spark, tiny, mode, std).collect()
    assert len(got) == len(distinct)
    assert all(any(np.allclose(r["pixels"], w, atol=1e-4) for w in want[r["image_id"]]) for r in got)


def test_standardize_shuffles_no_image(spark, small):
    plan = images.standardize(spark, small)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert plan.count("MapInArrow") <= 3 and not any("pixels" in line for line in exchanges)


@pytest.mark.parametrize("images_", [40, 300])
def test_whitening_of_full_size_scans(spark, images_):
    height, width, draw = 69, 118, np.random.default_rng(2)
    base = draw.integers(0, 256, (12, height * width))
    stack = np.stack([(draw.dirichlet([1] * 12) @ base) for _ in range(images_)]).astype(np.uint8)
    table = spark.createDataFrame([(str(k), height, width, bytes(im)) for k, im in enumerate(stack)], "image_id string, height int, width int, pixels binary")
    found = {r.image_id: r.pixels for r in I.whitened(table, I.zca_fit_leading(table, height * width, directions=64)).collect()}
    x = stack / 255.0 - (stack / 255.0).mean(axis=0)
    u, s, v = np.linalg.svd(x, full_matrices=False)
    lead = slice(0, 11)
    want = u[:, lead] * (s[lead] / np.sqrt(s[lead] ** 2 / images_ + 1e-6))
    got = np.array([found[str(k)] for k in range(images_)]) @ v[lead].T
    assert np.allclose(got, want, atol=0.02)
    if images_ <= 64:
        whole = (u * (s / np.sqrt(s ** 2 / images_ + 1e-6))) @ v
        assert np.allclose([found[str(k)] for k in range(images_)], whole, atol=0.02)


def test_augment_affine_copies_are_seeded_and_in_range(spark, small):
    first = images.augment_affine(spark, small).collect()
    again = {(r["image_id"], r["copy"], r["pixels"]) for r in images.augment_affine(spark, small).collect()}
    assert {(r["image_id"], r["copy"], r["pixels"]) for r in first} == again
    stored = sum(1 for t, _, _ in raw_rows(small, TABLES[:4]))
    assert len(first) == 2 * stored
    for r in first:
        assert 0.8 <= r["zoom_row"] <= 1.2 and 0.8 <= r["zoom_col"] <= 1.2
        assert abs(r["shift_row"]) <= 0.1 * 19 and abs(r["shift_col"]) <= 0.1 * 32
        assert abs(r["rotation"]) <= 22.5 and abs(r["shear"]) <= 22.5
        assert r["pixels"] is None or (r["height"], r["width"], len(r["pixels"])) == (19, 32, 608)


def test_zca_whiten_matches_numpy(spark, tables, rows):
    got = {r["image_id"]: np.array(r["pixels"]) for r in images.zca_whiten(spark, tables).collect()}
    distinct = {(i, im.tobytes()): im for t, i, im in rows if im is not None and not t.startswith("test")}
    if not distinct:
        assert got == {}
        return
    x = np.stack([K.preprocess(im[None], normalize_out=False)[0].ravel() / 255.0 for im in distinct.values()])
    mean = x.mean(axis=0)
    cov = (x - mean).T @ (x - mean) / len(x)
    s, u = np.linalg.eigh(cov)
    w = (u * (1 / np.sqrt(np.clip(s, 0, None) + 1e-6))) @ u.T
    want = (x - mean) @ w.T
    assert len(got) == len(distinct)
    for k, (image_id, _) in enumerate(distinct):
        assert np.allclose(got[image_id], want[k], rtol=1e-3, atol=1e-2)


def naive_prepare(raw: np.ndarray) -> np.ndarray:
    """The standard preparation written out pixel by pixel, independently of the kernels."""
    img = 255 - raw.astype(np.int64)
    h, w = img.shape
    ph, pw = (h + 1) // 2, (w + 1) // 2
    pooled = np.zeros((ph, pw), dtype=np.int64)
    for i in range(ph):
        for j in range(pw):
            pooled[i, j] = max(int(img[r, c]) for r in range(2 * i, min(2 * i + 2, h)) for c in range(2 * j, min(2 * j + 2, w)))
    top = pooled.max()
    scaled = pooled * 255 // top if top else pooled
    den = np.where(scaled >= 42, scaled, 0)
    inner = den[2:ph - 2, 2:pw - 2]
    rows = [r for r in range(inner.shape[0]) if inner[r].max() > 42]
    cols = [c for c in range(inner.shape[1]) if inner[:, c].max() > 42]
    out = np.zeros((ph, pw), dtype=np.int64)
    if rows and cols:
        crop = inner[np.ix_(rows, cols)]
        t, l = (ph - len(rows)) // 2, (pw - len(cols)) // 2
        out[t:t + len(rows), l:l + len(cols)] = crop
    return out.astype(np.uint8)


def test_preprocess_matches_a_pixel_by_pixel_preparation(spark, tables, rows):
    got = {}
    for r in images.preprocess(spark, tables).collect():
        got.setdefault(r["image_id"], []).append(None if r["pixels"] is None else np.array(r["pixels"]))
    checked = 0
    for _, image_id, img in rows[:120]:
        want = None if img is None else naive_prepare(img).ravel() / 255.0
        if want is None:
            assert None in got[image_id]
        else:
            assert any(g is not None and np.allclose(g, want, atol=1e-6) for g in got[image_id])
            checked += 1
    assert checked > 0 or all(im is None for _, _, im in rows)


def test_ingest_collapses_repeats_and_quarantines(spark, tables, rows):
    got = {(r["split"], r["image_id"]): r for r in images.image_ingest_with_quarantine(spark, tables).collect()}
    groups: dict[tuple, list] = {}
    for t, image_id, img in rows:
        groups.setdefault(("test" if t.startswith("test") else "train", image_id), []).append(img)
    assert got.keys() == groups.keys()
    for key, copies in groups.items():
        r = got[key]
        assert r["copies"] == len(copies)
        if any(c is None for c in copies):
            assert r["status"] == "null_pixels" and r["pixels"] is None
        elif len({c.tobytes() for c in copies}) > 1:
            assert r["status"] == "conflict" and r["pixels"] is None
        else:
            assert r["status"] == "ok" and bytes(r["pixels"]) == copies[0].tobytes()


def test_hot_group_of_image_copies_collapses(spark):
    # Made-up packed rows for the test: a third of them are copies of one image.
    rows = [("train", "Train_1", b"\x01" * 16, b"a", 4, 4)] * 30
    rows += [("train", f"Train_{i}", bytes([i]) * 16, bytes([i]), 4, 4) for i in range(2, 62)]
    rows += [("train", "Train_2", bytes([99]) * 16, b"z", 4, 4), ("train", "Train_3", None, b"n", 4, 4)]
    df = spark.createDataFrame(rows, "split string, image_id string, pixels binary, fingerprint binary, "
                                     "height int, width int").repartition(7)
    got = {r["image_id"]: r for r in images.I.image_status(df).collect()}
    assert (got["Train_1"]["copies"], got["Train_1"]["status"], bytes(got["Train_1"]["pixels"])) == (30, "ok", b"\x01" * 16)
    assert (got["Train_2"]["status"], got["Train_2"]["pixels"]) == ("conflict", None)
    assert (got["Train_3"]["status"], got["Train_3"]["copies"]) == ("null_pixels", 2)
    assert len(got) == 61
