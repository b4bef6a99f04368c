"""Image kernels on hand-worked cases and on properties that must hold for any image."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from glyphkit.functions import kernels as K
from glyphkit.functions.arrowimg import KERNEL_BYTES, image_kernel_batches, stack_to_binary


def stack(rows) -> np.ndarray:
    return np.array(rows, dtype=np.uint8)[None, ...]


def test_block_reduce_pads_with_zero_that_takes_part():
    img = stack([[1, 2, 3], [4, 5, 6], [7, 8, 9]])
    assert K.block_reduce(img, 2, "max")[0].tolist() == [[5, 6], [8, 9]]
    assert K.block_reduce(img, 2, "min")[0].tolist() == [[1, 0], [0, 0]]
    assert K.block_reduce(img, 2, "mean")[0].tolist() == [[3, 2], [3, 2]]
    assert K.block_reduce(img, 2, "median")[0].tolist() == [[3, 1], [3, 0]]
    assert K.block_reduce(img, 1, "max") is img
    assert K.block_reduce(img, True, "max")[0].tolist() == [[5, 6], [8, 9]]


def test_rescale_truncates_and_keeps_blank():
    assert K.rescale(stack([[0, 10, 50, 100]]))[0].tolist() == [[0, 25, 127, 255]]
    assert K.rescale(stack([[0, 0, 0]]))[0].tolist() == [[0, 0, 0]]


def test_denoise_threshold_is_inclusive():
    assert K.denoise(stack([[41, 42, 43]]))[0].tolist() == [[0, 42, 43]]


def test_adaptive_denoise_lifts_then_keeps_twice_the_mean():
    assert K.adaptive_denoise(stack([[0, 0, 0, 200]]))[0].tolist() == [[0, 0, 0, 255]]


def test_center_trims_twice_drops_empty_lines_and_pads_back():
    img = np.zeros((7, 7), dtype=np.uint8)
    img[2, 2], img[4, 4], img[1, 3] = 100, 200, 255
    out = K.center(img[None, ...], tol=42)[0]
    expected = np.zeros((7, 7), dtype=np.uint8)
    expected[2, 2], expected[3, 3] = 100, 200
    assert out.tolist() == expected.tolist()


def test_crop_background_removes_interior_empty_lines():
    img = np.zeros((6, 6), dtype=np.uint8)
    img[1, 1], img[1, 4], img[4, 1] = 9, 9, 9
    out = K.crop_background_one(img, tol=0)
    assert out.tolist() == [[9, 9], [9, 0]]
    assert K.crop_background_one(np.zeros((5, 5), np.uint8)).shape == (0, 0)


def test_bounding_box_of_blank_image_is_missing():
    img = np.zeros((2, 3, 4), dtype=np.uint8)
    img[0, 1, 2] = 1
    assert K.bounding_box(img).tolist() == [[1, 1, 2, 2], [-1, -1, -1, -1]]


images = arrays(np.uint8, st.tuples(st.integers(1, 4), st.integers(1, 12), st.integers(1, 12)))


@settings(max_examples=60, deadline=None)
@given(images)
def test_double_inversion_is_identity(img):
    assert np.array_equal(K.invert(K.invert(img)), img)


@settings(max_examples=60, deadline=None)
@given(images)
def test_denoise_is_idempotent(img):
    once = K.denoise(img)
    assert np.array_equal(K.denoise(once), once)


@settings(max_examples=60, deadline=None)
@given(images, st.integers(2, 4))
def test_block_max_is_the_max_of_each_padded_block(img, k):
    out = K.block_reduce(img, k, "max")
    n, h, w = img.shape
    assert out.shape == (n, -(-h // k), -(-w // k))
    for i in range(out.shape[1]):
        for j in range(out.shape[2]):
            assert np.array_equal(out[:, i, j], img[:, i * k:(i + 1) * k, j * k:(j + 1) * k].max(axis=(1, 2)))


@settings(max_examples=60, deadline=None)
@given(images)
def test_center_keeps_the_shape_and_the_ink_above_tolerance(img):
    out = K.center(img, tol=42)
    assert out.shape == img.shape
    assert out.astype(np.int64).sum() <= img.astype(np.int64).sum()


@settings(max_examples=30, deadline=None)
@given(images)
def test_identity_affine_changes_nothing(img):
    n = img.shape[0]
    one, zero = np.ones(n), np.zeros(n)
    assert np.array_equal(K.affine(img, one, one, zero, zero, zero, zero), img)


def naive_affine(img, zr, zc, tr, tc, rot, sh):
    h, w = img.shape
    out = np.zeros((h, w))
    cy, cx = (h - 1) / 2, (w - 1) / 2
    for r in range(h):
        for c in range(w):
            a, b = zr * (r - cy), zc * (c - cx)
            b = b + np.tan(sh) * a
            y = np.cos(rot) * a - np.sin(rot) * b + cy + tr
            x = np.sin(rot) * a + np.cos(rot) * b + cx + tc
            y0, x0 = int(np.floor(y)), int(np.floor(x))
            total = 0.0
            for dy, dx in ((0, 0), (0, 1), (1, 0), (1, 1)):
                yy, xx = y0 + dy, x0 + dx
                weight = (y - y0 if dy else 1 - (y - y0)) * (x - x0 if dx else 1 - (x - x0))
                if 0 <= yy < h and 0 <= xx < w:
                    total += weight * img[yy, xx]
            out[r, c] = total
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


@settings(max_examples=20, deadline=None)
@given(arrays(np.uint8, st.tuples(st.integers(1, 9), st.integers(1, 9))),
       st.floats(0.8, 1.2), st.floats(0.8, 1.2), st.floats(-2, 2), st.floats(-2, 2), st.floats(-0.4, 0.4),
       st.floats(-0.4, 0.4))
def test_affine_matches_a_pixel_by_pixel_warp(img, zr, zc, tr, tc, rot, sh):
    got = K.affine(img[None], *[np.array([v]) for v in (zr, zc, tr, tc, rot, sh)])[0]
    assert np.abs(got.astype(int) - naive_affine(img, zr, zc, tr, tc, rot, sh).astype(int)).max() <= 1


def test_zca_whitens_to_unit_covariance():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 3.0
    parts = [K.gram_sums(x[:200]), K.gram_sums(x[200:])]
    n = sum(p[0] for p in parts)
    mean, w = K.zca_matrix(n, parts[0][1] + parts[1][1], parts[0][2] + parts[1][2], eps=1e-9)
    y = (x - mean) @ w.T
    assert np.allclose(np.cov(y, rowvar=False, bias=True), np.eye(6), atol=1e-5)
    assert np.allclose(w, w.T)


def test_saturating_denoise_variant():
    assert K.denoise(stack([[229, 230, 10]]), saturate=230)[0].tolist() == [[229, 255, 10]]


def center_by_image(stack, tol=42):
    """Centering image by image with the crop and pad helpers."""
    n, h, w = stack.shape
    out = np.zeros_like(stack)
    trimmed = K.crop_border(stack, 1)
    for i in range(n):
        out[i] = K.pad_to(K.crop_background_one(trimmed[i], tol, 1), h, w)
    return out


@settings(max_examples=80, deadline=None)
@given(arrays(np.uint8, st.tuples(st.integers(1, 5), st.integers(1, 14), st.integers(1, 14)),
              elements=st.sampled_from([0, 0, 0, 10, 42, 43, 200, 255])), st.sampled_from([0, 42]))
def test_vectorised_center_equals_image_by_image(img, tol):
    assert np.array_equal(K.center(img, tol), center_by_image(img, tol))


def test_kernels_get_a_bounded_part_of_large_batches():
    images = np.random.default_rng(0).integers(0, 256, (5000, 37, 64), np.uint8)
    missing = np.arange(len(images)) % 7 == 0
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(images))), pa.array([37] * len(images), pa.int32()), pa.array([64] * len(images), pa.int32()),
                                        stack_to_binary(images, ~missing)], ["id", "height", "width", "pixels"])
    sizes = []

    def inverted(stack):
        sizes.append(stack.nbytes)
        return 255 - stack

    found = pa.Table.from_batches(image_kernel_batches(iter([batch.slice(0, 0), batch]), inverted, "binary", None, "pixels", "height", "width", "pixels"))
    assert max(sizes) <= KERNEL_BYTES < sum(sizes)
    assert found["id"].to_pylist() == list(range(len(images)))
    assert found["pixels"].to_pylist() == [None if gone else (255 - image).tobytes() for image, gone in zip(images, missing)]
