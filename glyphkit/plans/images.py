"""Image jobs: packing, single transform steps, the standard preparation, per-image facts,
augmentation, standardisation, ingest with quarantine, PNG export and the ink summary.

The ``*_SQL`` constants state some results in plain SQL over the input tables (registered as views
under their names), working on a long (image, pixel) table; the tests compare the jobs with them.

Every job reads the image shards through the packed source (one task per file row group, each row
packed into ``height``, ``width``, ``pixels`` inside the task) and runs its image work as one fused
NumPy kernel over Arrow batches, with no shuffle.  Grouping (repeats, labels, per-class sums) happens
after the images were reduced to small values wherever the job allows it.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphkit.operators import image as I
from glyphkit.operators.labels import resolved_labels
from glyphkit.plans import tables as TB
from glyphkit.session import ensure_checkpoint_dir, fresh_dir
from glyphkit.sources.export import export_images as write_pngs


def distinct_images(images: DataFrame) -> DataFrame:
    """Exact repeated rows (same id, same pixels) once, keyed by the content fingerprint."""
    return images.dropDuplicates(["image_id", "fingerprint"])


def _image_rows(spark: SparkSession, root: str, steps: list, tables=TB.IMAGE_TABLES) -> DataFrame:
    return TB.packed(spark, root, tables, steps, fingerprint=False).select("image_id", "height", "width", "pixels")


# ----------------------------------------------------------------------------- packing and steps

def pack_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Every stored image row of the five tables as one packed 37 x 64 image with its split.

    A row with any null pixel keeps its shape and gets null pixels."""
    return TB.packed(spark, root, fingerprint=False).select("split", "image_id", "height", "width", "pixels")


def invert(spark: SparkSession, root: str) -> DataFrame:
    """255 - p for every stored image row."""
    return _image_rows(spark, root, [I.invert()])


def block_reduce(spark: SparkSession, root: str, k: int = 2, how: str = "max") -> DataFrame:
    """k x k pooling (max, min, mean or median) of the inverted images, padded with 0."""
    return _image_rows(spark, root, [I.invert(), I.block_reduce(k, how)])


def rescale(spark: SparkSession, root: str) -> DataFrame:
    """Inverted images stretched so each maximum is 255 (blank images stay blank)."""
    return _image_rows(spark, root, [I.invert(), I.rescale()])


def denoise(spark: SparkSession, root: str, threshold: int = 42) -> DataFrame:
    """Inverted images with pixels below ``threshold`` set to 0."""
    return _image_rows(spark, root, [I.invert(), I.denoise(threshold)])


def adaptive_denoise(spark: SparkSession, root: str) -> DataFrame:
    """Inverted images lifted to a maximum of 255, keeping pixels at least twice the lifted mean."""
    return _image_rows(spark, root, [I.invert(), I.adaptive_denoise()])


def crop_border(spark: SparkSession, root: str, px: int = 1) -> DataFrame:
    """Inverted images without ``px`` pixels on every edge."""
    return _image_rows(spark, root, [I.invert(), I.crop_border(px)])


def crop_background(spark: SparkSession, root: str, tol: int = 0) -> DataFrame:
    """Inverted images trimmed by one pixel, then without rows and columns whose maximum is <= tol."""
    return _image_rows(spark, root, [I.invert(), I.crop_background(tol)])


def center(spark: SparkSession, root: str, tol: int = 42) -> DataFrame:
    """Inverted images with their ink moved to the centre at the original size."""
    return _image_rows(spark, root, [I.invert(), I.center(tol)])


def normalize(spark: SparkSession, root: str) -> DataFrame:
    """Inverted images as floats p / 255."""
    return _image_rows(spark, root, [I.invert(), I.normalize()])


def preprocess(spark: SparkSession, root: str) -> DataFrame:
    """The standard preparation of every stored image row: 19 x 32 floats in [0, 1]."""
    return _image_rows(spark, root, I.standard_steps())


# ----------------------------------------------------------------------------- per-image facts

def bounding_box(spark: SparkSession, root: str) -> DataFrame:
    """First and last row and column with ink (pixel > 0 after inversion) per stored image row."""
    images = TB.packed(spark, root).select("image_id", "height", "width", "pixels")
    return I.bounding_box(images, [I.invert()]).select("image_id", "row_min", "row_max", "col_min", "col_max")


def brightness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per split ('train' shards, 'test'), the extremes of per-image brightness of the inverted
    images: largest mean, smallest maximum, largest minimum.  Images are reduced to three numbers
    on the executors that read them; only those are aggregated."""
    images = TB.packed(spark, root).select("split", "image_id", "height", "width", "pixels")
    per_image = I.brightness(images, [I.invert()])
    return I.brightness_profile(per_image, "split").select(
        "split", F.col("images").cast("bigint"), "max_mean", "min_max", "max_min")


def class_ink_summary(spark: SparkSession, root: str) -> DataFrame:
    """After standard preprocessing (bytes, no normalisation), images and ink per grapheme root.

    Distinct training images without null pixels are reduced to two numbers each on the executors
    that read them, so only (id, fingerprint, ink) rows are shuffled to deduplicate and join to the
    labels; ids without one agreed label are dropped.  The final aggregate is partial per task, so a
    root holding a large share of the images costs no more than any other.
    """
    images = TB.packed(spark, root, TB.TRAIN_SHARDS).where(F.col("pixels").isNotNull())
    ink = I.ink_totals(images, I.standard_steps(normalize_out=False))
    ink = ink.select("image_id", "fingerprint", "ink_sum", "ink_pixels").dropDuplicates(["image_id", "fingerprint"])
    labels = resolved_labels(TB.labels(spark, root), all_or_nothing=True).where(F.col("consistent"))
    joined = ink.join(labels.select("image_id", "grapheme_root"), "image_id", "inner")
    return joined.groupBy("grapheme_root").agg(
        F.count(F.lit(1)).alias("images"), F.sum("ink_sum").cast("bigint").alias("ink_sum"),
        F.sum("ink_pixels").cast("bigint").alias("ink_pixels"))


def _union_sql(tables) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS source, * FROM {t}" for t in tables)


def _long_sql(tables, distinct: bool) -> str:
    """Numbered image rows (``rows_``) and their pixels inverted as (rid, r, c, p) (``pix``)."""
    body = f"SELECT DISTINCT * EXCLUDE (source) FROM ({_union_sql(tables)})" if distinct else _union_sql(tables)
    return f"""
rows_ AS (SELECT row_number() OVER () AS rid, * FROM ({body})),
long_ AS (SELECT rid, name, v FROM (SELECT rid, COLUMNS('^pixel_') FROM rows_)
          UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS('^pixel_')))),
pix AS (SELECT rid, CAST(substr(name, 7) AS INTEGER) // 64 AS r, CAST(substr(name, 7) AS INTEGER) % 64 AS c,
               255 - CAST(v AS INTEGER) AS p FROM long_)"""


CLASS_INK_SUMMARY_SQL = f"""
WITH {_long_sql(TB.TRAIN_SHARDS, True)},
complete AS (SELECT rid FROM pix GROUP BY rid HAVING count(p) = 2368),
pooled AS (SELECT rid, r // 2 AS r, c // 2 AS c, max(p) AS p FROM pix WHERE rid IN (SELECT rid FROM complete)
           GROUP BY rid, r // 2, c // 2),
scaled AS (SELECT rid, r, c, CASE WHEN max(p) OVER (PARTITION BY rid) = 0 THEN 0
                                  ELSE p * 255 // max(p) OVER (PARTITION BY rid) END AS p FROM pooled),
trimmed AS (SELECT rid, r, c, CASE WHEN p >= 42 THEN p ELSE 0 END AS p FROM scaled
            WHERE r BETWEEN 2 AND 16 AND c BETWEEN 2 AND 29),
lines AS (SELECT *, max(p) OVER (PARTITION BY rid, r) AS row_max, max(p) OVER (PARTITION BY rid, c) AS col_max FROM trimmed),
ink AS (SELECT rid, sum(CASE WHEN row_max > 42 AND col_max > 42 THEN p ELSE 0 END) AS ink_sum,
               count(*) FILTER (WHERE row_max > 42 AND col_max > 42 AND p > 0) AS ink_pixels FROM lines GROUP BY rid),
agreed AS (SELECT image_id, min(grapheme_root) AS grapheme_root FROM train_labels GROUP BY image_id
           HAVING min(grapheme_root) = max(grapheme_root) AND min(vowel_diacritic) = max(vowel_diacritic)
              AND min(consonant_diacritic) = max(consonant_diacritic) AND count(grapheme_root) = count(*)
              AND count(vowel_diacritic) = count(*) AND count(consonant_diacritic) = count(*))
SELECT a.grapheme_root, count(*)::BIGINT AS images, sum(i.ink_sum)::BIGINT AS ink_sum, sum(i.ink_pixels)::BIGINT AS ink_pixels
FROM ink i JOIN rows_ w ON i.rid = w.rid JOIN agreed a ON w.image_id = a.image_id
GROUP BY a.grapheme_root
"""

BOUNDING_BOX_SQL = f"""
WITH {_long_sql(TB.IMAGE_TABLES, False)},
box AS (SELECT rid, count(p) = 2368 AS complete, min(r) FILTER (WHERE p > 0) AS row_min, max(r) FILTER (WHERE p > 0) AS row_max,
               min(c) FILTER (WHERE p > 0) AS col_min, max(c) FILTER (WHERE p > 0) AS col_max FROM pix GROUP BY rid)
SELECT w.image_id, CASE WHEN complete THEN row_min END::INT AS row_min, CASE WHEN complete THEN row_max END::INT AS row_max,
       CASE WHEN complete THEN col_min END::INT AS col_min, CASE WHEN complete THEN col_max END::INT AS col_max
FROM box b JOIN rows_ w ON b.rid = w.rid
"""

BRIGHTNESS_PROFILE_SQL = f"""
WITH {_long_sql(TB.IMAGE_TABLES, False)},
per_image AS (SELECT rid, avg(p) AS mean, min(p) AS lo, max(p) AS hi FROM pix GROUP BY rid HAVING count(p) = 2368)
SELECT CASE WHEN w.source LIKE 'test%' THEN 'test' ELSE 'train' END AS split, count(*)::BIGINT AS images,
       max(mean) AS max_mean, min(hi)::INT AS min_max, max(lo)::INT AS max_min
FROM per_image i JOIN rows_ w ON i.rid = w.rid GROUP BY 1
"""


# ----------------------------------------------------------------------------- augmentation

def augment_brightness(spark: SparkSession, root: str, copies: int = 2, seed: int = 0) -> DataFrame:
    """``copies`` seeded brightness-changed copies of every stored training image row."""
    images = TB.packed(spark, root, TB.TRAIN_SHARDS).select("image_id", "height", "width", "pixels")
    out = I.augment_brightness(images, copies, seed)
    return out.select("image_id", F.col("copy").cast("int"), F.col("factor").cast("double"), "pixels")


def standardize(spark: SparkSession, root: str, mode: str = "dataset", std: bool = False) -> DataFrame:
    """Distinct training images without null pixels as p / 255 minus the dataset (or per-image)
    mean, optionally over the standard deviation.

    A first pass reduces each image to its sums, a second one subtracts where the image is read.  What is
    shuffled are the sums and the places of repeated rows, not raw images."""
    if mode not in ("dataset", "sample"):
        raise ValueError("mode is 'dataset' or 'sample'")
    ensure_checkpoint_dir(spark)
    sums = I.pixel_moments(TB.packed(spark, root, TB.TRAIN_SHARDS).where(F.col("pixels").isNotNull())) \
        .select("file", "row_index", "image_id", "fingerprint", "n", "s1", "s2").checkpoint()
    repeats = I.repeated_images(sums)
    step = I.standard_scores(by_std=std)
    if mode == "dataset":
        n, s1, s2 = sums.join(repeats, ["file", "row_index"], "left_anti").agg(F.sum("n"), F.sum("s1"), F.sum("s2")).first()
        if n:
            step = I.standard_scores(s1 / n / 255, math.sqrt(max(s2 * n - s1 * s1, 0)) / n / 255 if std else None)
    images = TB.packed(spark, root, TB.TRAIN_SHARDS, [step], fingerprint=False).where(F.col("pixels").isNotNull())
    return images.join(repeats, ["file", "row_index"], "left_anti").select("image_id", "pixels")


def augment_affine(spark: SparkSession, root: str, copies: int = 2, seed: int = 0) -> DataFrame:
    """``copies`` seeded affine copies (zoom, shift, rotation, shear, fill 0) of every stored training
    image row after the standard preparation (19 x 32 bytes), with the parameters drawn for each."""
    prepared = _image_rows(spark, root, I.standard_steps(normalize_out=False), TB.TRAIN_SHARDS)
    out = I.augment_affine(prepared, copies, seed)
    return out.select("image_id", F.col("copy").cast("int"), "zoom_row", "zoom_col", "shift_row", "shift_col",
                      "rotation", "shear", "height", "width", "pixels")


def zca_whiten(spark: SparkSession, root: str, eps: float = 1e-6, out_dir: str | None = None) -> DataFrame:
    """Distinct training images without null pixels, prepared by the standard steps (19 x 32), scaled
    to [0, 1] and ZCA-whitened with the mean and matrix fitted on all of them.  Full-size scans, whose matrix
    would fit no machine, are whitened by their leading directions.

    The prepared images are written once below the shared folder, so the fitting pass and the
    applying pass read the same rows."""
    out_dir = out_dir or fresh_dir(spark, "zca")
    images = TB.packed(spark, root, TB.TRAIN_SHARDS, I.standard_steps(normalize_out=False)).where(F.col("pixels").isNotNull())
    prepared = distinct_images(images).select("image_id", "height", "width", "pixels")
    prepared.write.mode("errorifexists").parquet(f"{out_dir}/prepared")
    stored = spark.read.parquet(f"{out_dir}/prepared")
    size = stored.where(F.col("pixels").isNotNull()).select((F.col("height") * F.col("width")).alias("d")).first()
    if size is None:
        return stored.select("image_id", F.lit(None).cast("array<float>").alias("pixels")).limit(0)
    if size.d > I.WHOLE_MATRIX:
        return I.whitened(stored, I.zca_fit_leading(stored, size.d, eps=eps)).select("image_id", "pixels")
    mean, matrix = I.zca_fit(stored, eps)
    return I.zca_apply(stored, mean, matrix).select("image_id", "pixels")


# ----------------------------------------------------------------------------- ingest and export

def image_ingest_with_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every image row into a packed image table keyed by (split, image_id).

    Re-exported exact repeats collapse into one row; ids with a damaged (null-pixel) copy or with
    differing copies go to a quarantine table with their status.  The rows are written once,
    partitioned by status: ``<out_dir>/ingest/status=ok`` is the packed image table, and the few
    other rows are copied, without pixels, to ``<out_dir>/quarantine`` (partition pruning reads only
    their folders).  The union of both tables is returned.
    """
    out_dir = out_dir or fresh_dir(spark, "image_ingest")
    status = I.image_status(TB.packed(spark, root))
    status = status.select("split", "image_id", "status", "copies", "height", "width", "pixels")
    status.write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/ingest")
    written = spark.read.parquet(f"{out_dir}/ingest")
    written.where(F.col("status") != "ok").select("split", "image_id", "status", "copies").write \
        .mode("errorifexists").parquet(f"{out_dir}/quarantine")
    images = written.where(F.col("status") == "ok").select("split", "image_id", "status", "copies", "pixels")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").select(
        "split", "image_id", "status", "copies", F.lit(None).cast("binary").alias("pixels"))
    return images.unionByName(quarantine)


def export_images(spark: SparkSession, root: str, out_dir: str | None = None, force: bool = False,
                  only: tuple[str, ...] | None = None) -> DataFrame:
    """Write every distinct train and test image, after the standard preparation (bytes), as
    ``<out_dir>/png/<split>/<image_id>.png`` and return the manifest of this run, which is also
    written as a table of its own below ``<out_dir>/manifest``.

    Images are prepared first (a narrow pass), so only the 19 x 32 results are shuffled to collapse
    repeats.  Ids with a null-pixel copy or with differing copies are 'bad'; files already present
    are 'skipped' unless ``force``.  Rerunning after a stop writes only what is missing.  ``only``
    restricts the export to the named splits ('train', 'test'); whole files of other splits are not
    read.
    """
    out_dir = out_dir or fresh_dir(spark, "export_images")
    tables = TB.IMAGE_TABLES
    if only is not None:
        tables = tuple(t for t in tables if ("test" if t.startswith("test") else "train") in only)
    prepared = TB.packed(spark, root, tables, I.standard_steps(normalize_out=False))
    grouped = I.image_status(prepared).withColumn("ok", F.col("status") == "ok")
    manifest = write_pngs(grouped.select("split", "image_id", "ok", "height", "width", "pixels"),
                          f"{out_dir}/png", force=force)
    stored = f"{out_dir}/manifest/run-{uuid.uuid4().hex}"
    manifest.write.parquet(stored)
    return spark.read.parquet(stored).select(
        "split", "image_id", "path", "status", "height", "width", "pixel_sum")
