"""Image operators on packed image columns (``height``, ``width``, ``pixels``).

Each operator is a ``Step``; ``apply_steps`` fuses any chain of steps into one NumPy kernel so the
whole chain costs a single pass of Arrow batches through Python, with no shuffle.  Filter and
deduplicate before calling these: Spark cannot push predicates through ``mapInArrow``.
"""

from __future__ import annotations

import math

from dataclasses import dataclass
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphkit.functions import kernels as K
from glyphkit.functions.arrowimg import map_image_values, map_images


@dataclass(frozen=True)
class Step:
    kernel: Callable
    shape: Callable | None  # (h, w) -> (h, w) for fixed-shape steps, None when data-dependent
    floats: bool = False


def _same(h, w):
    return h, w


def invert() -> Step:
    return Step(K.invert, _same)


def block_reduce(k: int = 2, how: str = "max", cval: int = 0) -> Step:
    kk = 2 if k is True else int(k)
    shape = (lambda h, w: (-(-h // kk), -(-w // kk))) if kk > 1 else _same
    return Step(lambda s: K.block_reduce(s, kk, how, cval), shape)


def rescale() -> Step:
    return Step(K.rescale, _same)


def denoise(threshold: int = K.DENOISE_THRESHOLD, saturate: int | None = None) -> Step:
    return Step(lambda s: K.denoise(s, threshold, saturate), _same)


def adaptive_denoise() -> Step:
    return Step(K.adaptive_denoise, _same)


def crop_border(px: int = 1) -> Step:
    return Step(lambda s: K.crop_border(s, px),
                lambda h, w: (max(0, h - 2 * px), max(0, w - 2 * px)) if px > 0 else (h, w))


def crop_background(tol: int = 0) -> Step:
    return Step(lambda s: K.crop_background(s, tol), None)


def center(tol: int = K.CENTER_TOLERANCE) -> Step:
    return Step(lambda s: K.center(s, tol), _same)


def normalize() -> Step:
    return Step(K.normalize, _same, floats=True)


def standard_steps(resize: int = 2, invert_ink: bool = True, rescale_ink: bool = True, denoise_ink: bool = True,
                   center_ink: bool = True, normalize_out: bool = True) -> list[Step]:
    """The standard fixed-order preparation: invert, pool, rescale, denoise, center, (invert back),
    normalise."""
    steps = [invert()]
    if resize and int(resize) > 1:
        steps.append(block_reduce(int(resize), "max"))
    if rescale_ink:
        steps.append(rescale())
    if denoise_ink:
        steps.append(denoise())
    if center_ink:
        steps.append(center())
    if not invert_ink:
        steps.append(invert())
    if normalize_out:
        steps.append(normalize())
    return steps


def fuse(steps: list[Step]) -> Step:
    """One step that runs ``steps`` in order."""

    def kernel(stack):
        out = stack
        for i, step in enumerate(steps):
            if isinstance(out, list):
                # shapes diverged: finish image by image
                out = [_one(step, img) for img in out]
            else:
                out = step.kernel(out)
        return out

    def shape(h, w):
        for step in steps:
            if step.shape is None:
                return None
            h, w = step.shape(h, w)
        return h, w

    return Step(kernel, shape, floats=any(s.floats for s in steps))


def _one(step: Step, img: np.ndarray):
    got = step.kernel(img[None, ...])
    return got[0]


def apply_steps(df: DataFrame, steps: list[Step], pixels: str = "pixels") -> DataFrame:
    """Apply a chain of steps to every image of ``df`` in one fused executor pass."""
    step = fuse(steps)
    return map_images(df, step.kernel, "float" if step.floats else "binary", step.shape, pixels=pixels)


def preprocess(df: DataFrame, **options) -> DataFrame:
    """Standard preparation of raw scans; ``normalize_out=False`` keeps bytes."""
    return apply_steps(df, standard_steps(**options))


def bounding_box(df: DataFrame, before: list[Step] | None = None) -> DataFrame:
    """First and last row and column with a pixel > 0 per image; all null for a blank or null image."""
    pre = fuse(before) if before else None

    def fn(stack, _):
        if pre is not None:
            stack = pre.kernel(stack)
        box = K.bounding_box(stack)
        cols = {}
        for i, name in enumerate(("row_min", "row_max", "col_min", "col_max")):
            cols[name] = [None if v < 0 else int(v) for v in box[:, i]]
        return cols

    fields = [T.StructField(n, T.IntegerType(), True) for n in ("row_min", "row_max", "col_min", "col_max")]
    return map_image_values(df, fn, fields)


def brightness(df: DataFrame, before: list[Step] | None = None) -> DataFrame:
    """Per-image mean, minimum and maximum pixel value (null for an image with null pixels)."""
    pre = fuse(before) if before else None

    def fn(stack, _):
        if pre is not None:
            stack = pre.kernel(stack)
        flat = stack.reshape(stack.shape[0], -1)
        return {"mean": flat.astype(np.float64).mean(axis=1), "min": flat.min(axis=1).astype(np.int64),
                "max": flat.max(axis=1).astype(np.int64)}

    fields = [T.StructField("mean", T.DoubleType(), True), T.StructField("min", T.IntegerType(), True),
              T.StructField("max", T.IntegerType(), True)]
    return map_image_values(df, fn, fields)


def brightness_profile(per_image: DataFrame, by: str = "split") -> DataFrame:
    """Per group, the extremes used to choose a denoise threshold: the largest image mean, the
    smallest image maximum and the largest image minimum, over images without null pixels."""
    ok = per_image.where(F.col("mean").isNotNull())
    return ok.groupBy(by).agg(F.count(F.lit(1)).alias("images"), F.max("mean").alias("max_mean"),
                              F.min("max").alias("min_max"), F.max("min").alias("max_min"))


def ink_totals(df: DataFrame, before: list[Step] | None = None) -> DataFrame:
    """Per image the sum of pixel values and the count of non-zero pixels, after ``before``."""
    pre = fuse(before) if before else None

    def fn(stack, _):
        if pre is not None:
            stack = pre.kernel(stack)
        flat = stack.reshape(stack.shape[0], -1)
        return {"ink_sum": flat.astype(np.int64).sum(axis=1), "ink_pixels": (flat > 0).sum(axis=1).astype(np.int64)}

    fields = [T.StructField("ink_sum", T.LongType(), True), T.StructField("ink_pixels", T.LongType(), True)]
    return map_image_values(df, fn, fields)


def pixel_moments(df: DataFrame) -> DataFrame:
    """Per image the pixel count, sum and sum of squares as exact integers."""

    def fn(stack, _):
        flat = stack.reshape(stack.shape[0], -1).astype(np.int64)
        return {"n": np.full(flat.shape[0], flat.shape[1], np.int64), "s1": flat.sum(axis=1),
                "s2": (flat * flat).sum(axis=1)}

    fields = [T.StructField("n", T.LongType(), True), T.StructField("s1", T.LongType(), True),
              T.StructField("s2", T.LongType(), True)]
    return map_image_values(df, fn, fields)


def uniform_hash(*cols) -> F.Column:
    """A value in [0, 1) from a 64-bit hash of ``cols``: stable across runs and partitionings."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def augment_brightness(df: DataFrame, copies: int = 2, seed: int = 0, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """``copies`` brightness-changed copies of each image: factor in [low, high] hashed from
    (seed, image_id, copy), pixels min(255, floor(p * factor))."""
    expanded = (df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .withColumn("factor", F.lit(low) + F.lit(high - low) * uniform_hash(F.lit(seed), F.col("image_id"), F.col("copy"))))

    def fn(stack, extras):
        out = K.scale_brightness(stack, extras["factor"].astype(np.float64))
        return {"scaled": list(out.reshape(out.shape[0], -1))}

    scaled = map_image_values(expanded, _bytes_fn(fn), [T.StructField("scaled", T.BinaryType(), True)],
                              drop_image=False, extra_inputs=("factor",))
    return scaled.drop("pixels").withColumnRenamed("scaled", "pixels")


def _bytes_fn(fn):
    def wrapped(stack, extras):
        got = fn(stack, extras)
        return {k: [bytes(np.ascontiguousarray(v, dtype=np.uint8)) for v in vals] for k, vals in got.items()}
    return wrapped


def standard_scores(mean: float | None = None, std: float | None = None, by_std: bool = False) -> Step:
    """Values p / 255 less ``mean``, divided by ``std`` if given.  Without ``mean`` each image's own counts, with
    ``by_std`` its own standard deviation too; a flat image then becomes 0."""

    def kernel(stack):
        values = stack / 255.0
        own = values.mean(axis=(1, 2), keepdims=True) if mean is None else mean
        spread = values.std(axis=(1, 2), keepdims=True) if mean is None and by_std else std
        if spread is None:
            return (values - own).astype(np.float32)
        return np.where(spread == 0, 0.0, (values - own) / np.where(spread == 0, 1.0, spread)).astype(np.float32)

    return Step(kernel, _same, floats=True)


def repeated_images(sums: DataFrame) -> DataFrame:
    """``(file, row_index)`` of every stored row that repeats an earlier one of the same ``image_id`` and
    ``fingerprint``."""
    place = F.struct("file", "row_index")
    firsts = sums.groupBy("image_id", "fingerprint").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return sums.join(firsts, ["image_id", "fingerprint"]).where(place != F.col("first")).select("file", "row_index")


def augment_affine(df: DataFrame, copies: int = 2, seed: int = 0, zoom: float = 0.2, shift: float = 0.1,
                   rotation: float = 22.5, shear: float = 22.5) -> DataFrame:
    """``copies`` seeded affine copies of each image: zoom per axis in [1 - zoom, 1 + zoom], shift up
    to ``shift`` of the height and width, rotation and shear up to the given degrees, fill 0.

    Every parameter is a hash of (seed, image_id, copy, parameter), so reruns and repeated rows get
    the same copies; the parameters are kept as columns and the images are warped in one executor
    pass."""
    expanded = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def draw(k: int, scale: F.Column) -> F.Column:
        return (uniform_hash(F.lit(seed), F.col("image_id"), F.col("copy"), F.lit(k)) * 2 - 1) * scale

    expanded = (expanded
                .withColumn("zoom_row", 1 + draw(0, F.lit(zoom)))
                .withColumn("zoom_col", 1 + draw(1, F.lit(zoom)))
                .withColumn("shift_row", draw(2, F.lit(shift) * F.col("height")))
                .withColumn("shift_col", draw(3, F.lit(shift) * F.col("width")))
                .withColumn("rotation", draw(4, F.lit(rotation)))
                .withColumn("shear", draw(5, F.lit(shear))))
    names = ("zoom_row", "zoom_col", "shift_row", "shift_col", "rotation", "shear")

    def fn(stack, extras):
        p = {k: extras[k].astype(np.float64) for k in names}
        out = K.affine(stack, p["zoom_row"], p["zoom_col"], p["shift_row"], p["shift_col"],
                       np.radians(p["rotation"]), np.radians(p["shear"]))
        return {"warped": list(out.reshape(out.shape[0], -1))}

    warped = map_image_values(expanded, _bytes_fn(fn), [T.StructField("warped", T.BinaryType(), True)],
                              drop_image=False, extra_inputs=names)
    return warped.drop("pixels").withColumnRenamed("warped", "pixels")


#: Pixels up to which whitening works with the whole covariance matrix (32 MB).
WHOLE_MATRIX = 2048
#: Values of a larger matrix that are added up in one group.
MERGED = 1 << 17
GRAM_SCHEMA = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("gram", T.ArrayType(T.DoubleType())),
                            T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType()),
                            T.StructField("part", T.IntegerType())])


def zca_fit(images: DataFrame, eps: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Mean and ZCA whitening matrix of images (bytes, all of one shape) scaled to [0, 1].

    The images are read by as many tasks as the cluster runs at a time.  Each merges what it reads into
    one count, sum vector and Gram matrix of d x d values and emits the matrix as d rows.  Rows are summed
    per index in two stages, so a task receives about the square root of the number of partial rows.
    Memory per task, and on the driver, which computes the matrix, is that of a few d x d matrices.
    """
    first = images.select("height", "width").where(F.col("height").isNotNull()).first()
    if first is None:
        raise ValueError("no image to fit on")
    d = int(first["height"]) * int(first["width"])
    tasks = images.sparkSession.sparkContext.defaultParallelism
    parts = math.isqrt(tasks - 1) + 1

    def partials(batches):
        from glyphkit.functions.arrowimg import binary_values
        n, sums, gram = 0, np.zeros(d), np.zeros((d, d))
        for batch in batches:
            offsets, data, valid = binary_values(batch.column(batch.schema.get_field_index("pixels")))
            lengths = np.diff(offsets)
            rows = np.nonzero(valid & (lengths == d))[0]
            if not len(rows):
                continue
            index = offsets[rows].astype(np.int64)[:, None] + np.arange(d)[None, :]
            k, s, g = K.gram_sums(data[index] / 255.0)
            n, sums, gram = n + k, sums + s, gram + g
        if n:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(d, dtype=np.int32)), pa.array(list(gram), pa.list_(pa.float64())),
                pa.array(sums), pa.array(np.full(d, n, dtype=np.int64)),
                pa.array(np.full(d, TaskContext.get().partitionId() % parts, dtype=np.int32))], names=GRAM_SCHEMA.names)

    def merge(pdf):
        import pandas as pd
        return pd.DataFrame({"i": [int(pdf["i"].iloc[0])], "gram": [sum(pdf["gram"])],
                             "total": [float(pdf["total"].sum())], "n": [int(pdf["n"].sum())], "part": [int(pdf["part"].iloc[0])]})

    merged = images.select("pixels").coalesce(tasks).mapInArrow(partials, GRAM_SCHEMA) \
        .groupBy("i", "part").applyInPandas(merge, GRAM_SCHEMA).groupBy("i").applyInPandas(merge, GRAM_SCHEMA)
    rows = sorted(merged.collect(), key=lambda r: r["i"])
    n = rows[0]["n"]
    gram = np.array([r["gram"] for r in rows])
    sums = np.array([r["total"] for r in rows])
    return K.zca_matrix(n, sums, gram, eps)


def _summed(images: DataFrame, d: int, columns: int, contribution: Callable) -> np.ndarray:
    """The sum over all images of ``contribution``, which maps rows of ``d`` values in [0, 1] to a d x ``columns`` matrix.
    Each task adds up what it reads; the matrices are then summed in blocks of ``MERGED`` values across the cluster."""
    schema = "i int, part int, block array<double>"
    tasks = images.sparkSession.sparkContext.defaultParallelism
    parts = math.isqrt(tasks - 1) + 1

    def partials(batches):
        total = np.zeros((d, columns))
        for batch in batches:
            rows = [np.frombuffer(p, np.uint8) for p in batch.column(0).to_pylist() if p is not None and len(p) == d]
            if rows:
                total += contribution(np.stack(rows) / 255.0)
        part, values = TaskContext.get().partitionId() % parts, total.ravel()
        for i, first in enumerate(range(0, len(values), MERGED)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part], pa.int32()), pa.array([values[first:first + MERGED]])], ["i", "part", "block"])

    def merge(rows):
        return rows.iloc[:1].assign(block=[np.sum(rows["block"].to_list(), axis=0)])

    merged = images.select("pixels").coalesce(tasks).mapInArrow(partials, schema) \
        .groupBy("i", "part").applyInPandas(merge, schema).groupBy("i").applyInPandas(merge, schema)
    return np.concatenate([r["block"] for r in sorted(merged.select("i", "block").collect())]).reshape(d, columns)


@dataclass(frozen=True)
class Whitening:
    """Scales each of the ``base`` directions by ``rest + extra`` and all others by ``rest``."""
    mean: np.ndarray
    base: np.ndarray
    extra: np.ndarray
    rest: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        centred = rows - self.mean
        return centred * self.rest + ((centred @ self.base) * self.extra) @ self.base.T


def zca_fit_leading(images: DataFrame, d: int, directions: int = 256, rounds: int = 4, eps: float = 1e-6, seed: int = 0) -> Whitening:
    """ZCA whitening for images of so many pixels (``d``) that a d x d matrix fits no machine.

    Only the ``directions`` in which the images differ most are scaled one by one, all others by their common
    variance; up to so many images this is exact.  The directions come from repeated passes over the images,
    each of which multiplies a d x ``directions`` matrix by the covariance.  No task holds more than a few of these.
    """
    n, total, squares = (column for column in _summed(images, d, 3, lambda x: np.stack([np.full(d, len(x)), x.sum(axis=0), (x * x).sum(axis=0)], axis=1)).T)
    n, mean = n[0], total / n[0]
    spread = np.maximum(squares / n - mean ** 2, 0).sum()
    k = min(directions, d)
    base = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, k)))[0]
    for last in [False] * (rounds - 1) + [True]:
        shared = images.sparkSession.sparkContext.broadcast((mean, base))

        def turned(x, shared=shared):
            centre, vectors = shared.value
            return (x - centre).T @ ((x - centre) @ vectors)

        product = _summed(images, d, k, turned) / n
        if last:
            variances, inner = np.linalg.eigh(base.T @ product)
            base = base @ inner
        else:
            base = np.linalg.qr(product)[0]
    variances = np.clip(variances, 0, None)
    rest = 1 / np.sqrt(max(spread - variances.sum(), 0) / max(d - k, 1) + eps)
    extra = 1 / np.sqrt(variances + eps) - rest
    return Whitening(mean, base, extra, rest)


def whitened(images: DataFrame, whiten: Whitening) -> DataFrame:
    """``whiten`` applied to every image, as float arrays; what it holds travels once per executor."""
    shared = images.sparkSession.sparkContext.broadcast(whiten)
    out = map_image_values(images, lambda stack, _: {"whitened": list(shared.value(stack.reshape(len(stack), -1) / 255.0).astype(np.float32))},
                           [T.StructField("whitened", T.ArrayType(T.FloatType()), True)])
    return out.withColumnRenamed("whitened", "pixels")


def zca_apply(images: DataFrame, mean: np.ndarray, matrix: np.ndarray) -> DataFrame:
    """Whitened images ``W (p / 255 - mean)`` as float arrays; the matrix travels once per executor
    with the task closure."""

    def fn(stack, _):
        flat = stack.reshape(stack.shape[0], -1).astype(np.float64) / 255.0
        out = (flat - mean) @ matrix.T
        return {"whitened": [row.astype(np.float32) for row in out]}

    out = map_image_values(images, fn, [T.StructField("whitened", T.ArrayType(T.FloatType()), True)])
    return out.withColumnRenamed("whitened", "pixels")


def image_status(images: DataFrame, keep_pixels: bool = True, keys=("split", "image_id")) -> DataFrame:
    """One row per ``keys`` (default (split, image_id)): ``copies`` stored, ``status``
    ('null_pixels' if any copy has a null pixel, else 'conflict' if copies differ, else 'ok') and,
    when ok, the pixels.

    Copies are compared by fingerprint (min = max); every aggregate is partial, so repeats are
    combined in the task that read them before anything is shuffled.
    """
    aggs = [F.count(F.lit(1)).cast("int").alias("copies"),
            F.max(F.col("pixels").isNull().cast("int")).alias("_nulls"),
            F.min("fingerprint").alias("_lo"), F.max("fingerprint").alias("_hi")]
    if keep_pixels:
        aggs += [F.first("pixels", ignorenulls=True).alias("_pixels"), F.first("height").alias("height"),
                 F.first("width").alias("width")]
    g = images.groupBy(*keys).agg(*aggs)
    status = F.when(F.col("_nulls") == 1, "null_pixels").when(F.col("_lo") != F.col("_hi"), "conflict").otherwise("ok")
    g = g.withColumn("status", status)
    if keep_pixels:
        g = g.withColumn("pixels", F.when(F.col("status") == "ok", F.col("_pixels")))
    return g.drop("_nulls", "_lo", "_hi", "_pixels")
