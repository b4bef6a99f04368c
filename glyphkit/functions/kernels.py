"""NumPy image kernels.

Each kernel works on a stack of equally shaped grey images, ``(n, height, width)`` of ``uint8``, and
returns a new stack, so one call covers a whole Arrow batch.  Kernels whose output shape depends on
the pixels (background cropping) work image by image and return a list of 2-D arrays.

Ink is assumed bright on a 0 background, which is what ``invert`` makes of the stored scans.
"""

from __future__ import annotations

import numpy as np

DENOISE_THRESHOLD = 42
CENTER_TOLERANCE = 42


def invert(stack: np.ndarray) -> np.ndarray:
    """255 - p."""
    return (255 - stack.astype(np.int16)).astype(np.uint8)


def block_reduce(stack: np.ndarray, k: int = 2, how: str = "max", cval: int = 0) -> np.ndarray:
    """Pool k x k blocks; the bottom and right edges are padded with ``cval``, which takes part.

    ``how`` is max, min, mean or median; mean and median are exact and then floored.  k of 0 or 1
    returns the input; ``True`` means 2.
    """
    if k is True:
        k = 2
    k = int(k)
    if k <= 1:
        return stack
    n, h, w = stack.shape
    oh, ow = -(-h // k), -(-w // k)
    padded = np.full((n, oh * k, ow * k), cval, dtype=np.uint8)
    padded[:, :h, :w] = stack
    if how in ("max", "min"):
        # element-wise over the k * k strided views of the blocks: no transposed copy
        pick = np.maximum if how == "max" else np.minimum
        out = padded[:, 0::k, 0::k].copy()
        for dr in range(k):
            for dc in range(k):
                if dr or dc:
                    pick(out, padded[:, dr::k, dc::k], out=out)
        return out
    blocks = padded.reshape(n, oh, k, ow, k).transpose(0, 1, 3, 2, 4).reshape(n, oh, ow, k * k)
    if how == "mean":
        return (blocks.astype(np.int64).sum(axis=3) // (k * k)).astype(np.uint8)
    if how == "median":
        ordered = np.sort(blocks, axis=3).astype(np.int64)
        m = k * k
        if m % 2:
            return ordered[..., m // 2].astype(np.uint8)
        return ((ordered[..., m // 2 - 1] + ordered[..., m // 2]) // 2).astype(np.uint8)
    raise ValueError(f"unknown reducer {how!r}")


def rescale(stack: np.ndarray) -> np.ndarray:
    """floor(p * 255 / max) per image; a blank image stays blank."""
    peak = stack.reshape(stack.shape[0], -1).max(axis=1, initial=0).astype(np.int32)
    safe = np.where(peak == 0, 1, peak)[:, None, None]
    out = (stack.astype(np.int32) * 255) // safe
    out[peak == 0] = 0
    return out.astype(np.uint8)


def denoise(stack: np.ndarray, threshold: int = DENOISE_THRESHOLD, saturate: int | None = None) -> np.ndarray:
    """Keep p >= threshold, else 0.  With ``saturate`` (for scans that are not inverted) pixels at
    or above it become 255 instead, and nothing is set to 0."""
    if saturate is not None:
        return np.where(stack >= saturate, 255, stack).astype(np.uint8)
    return np.where(stack >= threshold, stack, 0).astype(np.uint8)


def adaptive_denoise(stack: np.ndarray) -> np.ndarray:
    """Lift so the maximum is 255, then keep q where q * n >= 2 * sum(q), in integers."""
    n_img = stack.shape[0]
    flat = stack.reshape(n_img, -1).astype(np.int64)
    count = flat.shape[1]
    lifted = flat + 255 - flat.max(axis=1, initial=0)[:, None]
    total = lifted.sum(axis=1)[:, None]
    out = np.where(lifted * count >= 2 * total, lifted, 0)
    return out.reshape(stack.shape).astype(np.uint8)


def crop_border(stack: np.ndarray, px: int = 1) -> np.ndarray:
    """Remove ``px`` pixels from every edge."""
    if px <= 0:
        return stack
    return stack[:, px:max(px, stack.shape[1] - px), px:max(px, stack.shape[2] - px)]


def crop_background_one(img: np.ndarray, tol: int = 0, border: int = 1) -> np.ndarray:
    """Trim ``border`` pixels, then drop every row and column whose maximum is <= tol.

    Interior empty lines go too, so the result is not a bounding box.
    """
    if border > 0:
        img = img[border:max(border, img.shape[0] - border), border:max(border, img.shape[1] - border)]
    if img.size == 0:
        return np.zeros((0, 0), dtype=np.uint8)
    rows = img.max(axis=1) > tol
    cols = img.max(axis=0) > tol
    if not rows.any():
        return np.zeros((0, 0), dtype=np.uint8)
    return img[rows][:, cols]


def crop_background(stack: np.ndarray, tol: int = 0, border: int = 1) -> list[np.ndarray]:
    return [crop_background_one(img, tol, border) for img in stack]


def pad_to(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Pad with 0 to ``height`` x ``width``: floor of half the gap before, ceil after."""
    out = np.zeros((height, width), dtype=np.uint8)
    h, w = img.shape
    if h == 0 or w == 0:
        return out
    top, left = (height - h) // 2, (width - w) // 2
    out[top:top + h, left:left + w] = img
    return out


def center(stack: np.ndarray, tol: int = CENTER_TOLERANCE, border: int = 1) -> np.ndarray:
    """Trim ``border``, crop the background (with its own 1-pixel trim), pad back to the input shape.

    Vectorised over the stack: kept rows and columns are found with masks, and every kept pixel is
    scattered to its place in the padded output (row rank among the kept rows plus the top margin,
    likewise for columns), so no Python loop runs per image.
    """
    n, h, w = stack.shape
    out = np.zeros_like(stack)
    inner = stack[:, border + 1:max(border + 1, h - border - 1), border + 1:max(border + 1, w - border - 1)]
    if inner.size == 0:
        return out
    keep_r = inner.max(axis=2) > tol
    keep_c = inner.max(axis=1) > tol
    top = (h - keep_r.sum(axis=1)) // 2
    left = (w - keep_c.sum(axis=1)) // 2
    rank_r = np.cumsum(keep_r, axis=1) - 1
    rank_c = np.cumsum(keep_c, axis=1) - 1
    i, r, c = np.nonzero(keep_r[:, :, None] & keep_c[:, None, :])
    out[i, top[i] + rank_r[i, r], left[i] + rank_c[i, c]] = inner[i, r, c]
    return out


def normalize(stack: np.ndarray) -> np.ndarray:
    """p / 255 as float32."""
    return (stack.astype(np.float32) / np.float32(255.0)).astype(np.float32)


def preprocess(stack: np.ndarray, resize: int = 2, invert_ink: bool = True, rescale_ink: bool = True,
               denoise_ink: bool = True, center_ink: bool = True, normalize_out: bool = True) -> np.ndarray:
    """The standard fixed-order preparation of raw scans.

    Always invert (so ink is bright), then optionally pool, rescale, denoise and center; invert back
    when ``invert_ink`` is false; finally optionally normalise to floats in [0, 1].
    """
    out = invert(stack)
    if resize:
        out = block_reduce(out, resize, "max")
    if rescale_ink:
        out = rescale(out)
    if denoise_ink:
        out = denoise(out)
    if center_ink:
        out = center(out)
    if not invert_ink:
        out = invert(out)
    if normalize_out:
        return normalize(out)
    return out


def preprocessed_shape(height: int, width: int, resize: int = 2) -> tuple[int, int]:
    if resize and int(resize) > 1:
        k = int(resize)
        return -(-height // k), -(-width // k)
    return height, width


def bounding_box(stack: np.ndarray) -> np.ndarray:
    """Per image the first and last row and column holding a pixel > 0, as ``(n, 4)``; -1 when blank."""
    n = stack.shape[0]
    rows = stack.max(axis=2) > 0
    cols = stack.max(axis=1) > 0
    out = np.full((n, 4), -1, dtype=np.int64)
    has = rows.any(axis=1)
    h, w = stack.shape[1], stack.shape[2]
    out[has, 0] = rows[has].argmax(axis=1)
    out[has, 1] = h - 1 - rows[has][:, ::-1].argmax(axis=1)
    out[has, 2] = cols[has].argmax(axis=1)
    out[has, 3] = w - 1 - cols[has][:, ::-1].argmax(axis=1)
    return out


def scale_brightness(stack: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """min(255, floor(p * factor)) with one factor per image."""
    scaled = np.floor(stack.astype(np.float64) * factors.astype(np.float64)[:, None, None])
    return np.minimum(scaled, 255).astype(np.uint8)


def affine(stack: np.ndarray, zoom_r: np.ndarray, zoom_c: np.ndarray, shift_r: np.ndarray, shift_c: np.ndarray,
           rotation: np.ndarray, shear: np.ndarray) -> np.ndarray:
    """Affine copies of a stack, one parameter set per image, by inverse mapping with bilinear
    interpolation and 0 outside the image.

    Each output pixel (r, c), taken relative to the image centre, reads the input at
    ``R(rotation) . H(shear) . Z(zoom_r, zoom_c) . (r, c) + (shift_r, shift_c)`` (angles in radians,
    shifts in pixels).  Zoom 1, shift 0 and angles 0 return the input unchanged; results are rounded
    to the nearest byte.
    """
    n, h, w = stack.shape
    rr, cc = np.meshgrid(np.arange(h, dtype=np.float64), np.arange(w, dtype=np.float64), indexing="ij")
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    dr, dc = rr - cy, cc - cx
    cos_t, sin_t = np.cos(rotation)[:, None, None], np.sin(rotation)[:, None, None]
    zr, zc = zoom_r[:, None, None], zoom_c[:, None, None]
    tan_s = np.tan(shear)[:, None, None]
    # zoom, then shear along columns, then rotate
    zr_dr, zc_dc = zr * dr, zc * dc
    sh_r, sh_c = zr_dr, zc_dc + tan_s * zr_dr
    y = cos_t * sh_r - sin_t * sh_c + cy + shift_r[:, None, None]
    x = sin_t * sh_r + cos_t * sh_c + cx + shift_c[:, None, None]
    y0, x0 = np.floor(y), np.floor(x)
    fy, fx = y - y0, x - x0
    y0, x0 = y0.astype(np.int64), x0.astype(np.int64)
    src = stack.astype(np.float64)
    index = np.arange(n)[:, None, None]

    def sample(yi, xi):
        inside = (yi >= 0) & (yi < h) & (xi >= 0) & (xi < w)
        return np.where(inside, src[index, np.clip(yi, 0, h - 1), np.clip(xi, 0, w - 1)], 0.0)

    out = ((1 - fy) * (1 - fx) * sample(y0, x0) + (1 - fy) * fx * sample(y0, x0 + 1)
           + fy * (1 - fx) * sample(y0 + 1, x0) + fy * fx * sample(y0 + 1, x0 + 1))
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def gram_sums(flat: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column sums and X^T X of a float matrix, as the mergeable statistics of a
    covariance."""
    x = flat.astype(np.float64)
    return x.shape[0], x.sum(axis=0), x.T @ x


def zca_matrix(n: int, sums: np.ndarray, gram: np.ndarray, eps: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Mean and ZCA whitening matrix ``U diag(1 / sqrt(s + eps)) U^T`` of the population covariance
    given by merged ``gram_sums``."""
    mean = sums / n
    cov = gram / n - np.outer(mean, mean)
    cov = (cov + cov.T) / 2
    s, u = np.linalg.eigh(cov)
    s = np.clip(s, 0.0, None)
    return mean, (u * (1.0 / np.sqrt(s + eps))) @ u.T
