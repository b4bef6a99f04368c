"""Dataset jobs: scanning shards, shard statistics, whole-file holdout, seeded sampling and
splitting, resampling, batching, and the labelled, split, preprocessed training table.

Jobs that only need ids read ``image_id`` alone (column pruning leaves the pixel columns unread).
Each ``*_SQL`` constant states the same result in plain SQL over the input tables; the tests compare
the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphkit import HEADS
from glyphkit.operators import dataset as D
from glyphkit.operators import image as I
from glyphkit.operators.labels import one_hot, resolved_labels
from glyphkit.plans import tables as TB
from glyphkit.schema import image_size
from glyphkit.session import fresh_dir, ship_package, table_path
from glyphkit.sources.labels import read_label_csv
from glyphkit.sources.shards import scan_shards as scan_wide, table_name


def scan_shards(spark: SparkSession, root: str, pattern: str = "train_image_data_*") -> DataFrame:
    """Wide rows of every shard matching ``pattern`` below ``root`` with shard number and file
    position; pixel columns are declared and ordered by number.  No matching file is an error."""
    ship_package(spark)
    return scan_wide(spark, table_path(root, pattern), *image_size(spark))


def shard_stats(spark: SparkSession, root: str, batch_size: int = 128, resamples: int = 1,
                reads_per_file: int = 2) -> DataFrame:
    """Per split (shards 1-3 'train', shard 0 'valid', test files 'test'): files, stored rows,
    mean rows per file and the fit's step counts."""
    rows = D.shard_holdout(TB.image_ids(spark, root).drop("split", "shard"))
    return D.shard_stats(rows, batch_size, resamples, reads_per_file)


def _ids_union_sql(tables=TB.IMAGE_TABLES) -> str:
    parts = []
    for t in tables:
        split = "'test'" if t.startswith("test") else ("'valid'" if t.endswith("_0") else "'train'")
        shard = "0" if t.startswith("test") else t.rsplit("_", 1)[1]
        parts.append(f"SELECT '{t}' AS file, {split} AS split, {shard} AS shard, image_id FROM {t}")
    return " UNION ALL ".join(parts)


SHARD_STATS_SQL = f"""
WITH f AS (SELECT split, file, count(*) AS n FROM ({_ids_union_sql()}) GROUP BY split, file),
s AS (SELECT split, count(*)::INT AS files, sum(n)::BIGINT AS "rows" FROM f GROUP BY split)
SELECT split, files, "rows", "rows" / files AS mean_rows,
       floor("rows" / files / 128 * 1)::BIGINT AS steps, floor("rows" / files / 128 / 2)::BIGINT AS validation_steps
FROM s
"""


def shard_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Every stored image row with its split by file: shards 1-3 train, shard 0 valid, test files test."""
    rows = D.shard_holdout(TB.image_ids(spark, root).drop("split", "shard"))
    return rows.select("image_id", "split", F.col("shard").cast("int"))


SHARD_HOLDOUT_SQL = f"SELECT image_id, split, shard::INT AS shard FROM ({_ids_union_sql()})"


def _train_ids(spark: SparkSession, root: str) -> DataFrame:
    ids = TB.image_ids(spark, root, TB.TRAIN_SHARDS)
    return D.distinct_ids(ids.select(F.col("shard").cast("int").alias("shard"), "image_id"))


def sample_fraction(spark: SparkSession, root: str, fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """Exactly floor(fraction * n) of the n distinct ids of each training shard, by a seeded order."""
    return D.sample_fraction(_train_ids(spark, root), fraction, seed).select("shard", "image_id")


def train_valid_split(spark: SparkSession, root: str, split: float = 0.1, seed: int = 0) -> DataFrame:
    """Exactly ceil(split * n) of the n distinct ids of each training shard 'valid', the rest 'train'."""
    return D.train_valid_split(_train_ids(spark, root), split, seed).select("shard", "image_id", "split")


def hash_split_approx(spark: SparkSession, root: str, split: float = 0.1, seed: int = 0) -> DataFrame:
    """Each distinct training id 'valid' with probability ``split`` by a seeded hash; no shuffle
    beyond the id deduplication."""
    return D.hash_split(_train_ids(spark, root), split, seed).select("shard", "image_id", "split")


def head_split(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """File positions [0, size) of each training shard 'train', [size, 2 size) 'valid'."""
    rows = TB.image_ids(spark, root, TB.TRAIN_SHARDS)
    out = D.head_split(rows, size)
    return out.select(F.col("shard").cast("int"), F.col("row_index").cast("bigint"), "image_id", "split")


def shuffle_resample(spark: SparkSession, root: str, resamples: int = 2, epochs: int = 1, seed: int = 0) -> DataFrame:
    """Every distinct training id ``resamples`` times per epoch, each time at a seeded position."""
    return D.shuffle_resample(_train_ids(spark, root), resamples, epochs, seed)


def assign_batches(spark: SparkSession, root: str, batch_size: int = 128, reads_per_file: int = 2) -> DataFrame:
    """Chunk and batch numbers of every stored training row, in file order."""
    rows = TB.image_ids(spark, root, TB.TRAIN_SHARDS).select(F.col("shard").cast("int"), "row_index", "image_id")
    out = D.assign_batches(rows, batch_size, reads_per_file)
    return out.select("shard", F.col("row_index").cast("bigint"), "image_id", "chunk", "batch_id")


def build_image_dataset(spark: SparkSession, root: str, fraction: float = 1.0, split: float = 0.1, seed: int = 0,
                        out_dir: str | None = None) -> DataFrame:
    """One labelled, split, preprocessed row per distinct training image.

    Images are prepared where they are read (a narrow pass); only the 19 x 32 results travel to
    collapse exact repeats, and the aggregate's partitioning by (shard, image_id) is reused by the
    join with the small per-id table (split and labels, computed from ids alone), so the images are
    shuffled once.  A null-pixel or conflicting copy makes the pixels null.  The table is
    written under ``<out_dir>/dataset`` partitioned by split, with a report of rows and image shapes
    per split and shard in ``<out_dir>/report``; the written table is returned.
    """
    out_dir = out_dir or fresh_dir(spark, "image_dataset")
    ids = _train_ids(spark, root)
    if fraction < 1:
        ids = D.sample_fraction(ids, fraction, seed)
    marked = D.train_valid_split(ids, split, seed + 1)
    labels = resolved_labels(TB.labels(spark, root), HEADS, all_or_nothing=True).drop("consistent")
    keyed = marked.join(labels, "image_id", "left")
    images = TB.packed(spark, root, TB.TRAIN_SHARDS).select("shard", "image_id", "fingerprint", "height", "width", "pixels")
    prepared = I.apply_steps(images, I.standard_steps(normalize_out=False))
    per_image = I.image_status(prepared, keys=("shard", "image_id"))
    dataset = (per_image.join(keyed, ["shard", "image_id"], "inner")
               .select("image_id", F.col("shard").cast("int"), "split", "height", "width", "pixels", *HEADS))
    dataset.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/dataset")
    stored = spark.read.parquet(f"{out_dir}/dataset")
    stored.groupBy("split", "shard").agg(
        F.count(F.lit(1)).alias("rows"), F.min("height").alias("min_height"), F.max("height").alias("max_height"),
        F.min("width").alias("min_width"), F.max("width").alias("max_width")).write.mode("errorifexists") \
        .parquet(f"{out_dir}/report")
    return stored.select("image_id", "shard", "split", "height", "width", "pixels", *HEADS)


def head_dataset(spark: SparkSession, root: str, head: str = "grapheme_root", fraction: float = 0.5, split: float = 0.1,
                 seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Prepared images and one-hot targets for fitting one label head: a sample of every training shard, split
    into 'train' and 'valid', and all test images.

    ``target`` is as wide as the head has classes in the whole label table; null for test images and for
    ids without one agreed value.  Damaged images and ids with differing pictures have null pixels.  The
    table is written under ``<out_dir>/dataset``, its rows and image shapes per split under ``<out_dir>/report``.
    """
    out_dir = out_dir or fresh_dir(spark, "head_dataset")
    chosen = D.train_valid_split(D.sample_fraction(_train_ids(spark, root), fraction, seed), split, seed + 1)
    labels = TB.labels(spark, root)
    targets = one_hot(resolved_labels(labels, [head]), [head], known=labels).withColumnRenamed(head, "target")
    keyed = chosen.join(targets, "image_id", "left").select("shard", "image_id", F.col("split").alias("part"), "target")

    images = TB.packed(spark, root, steps=I.standard_steps(normalize_out=False)) \
        .withColumn("source", F.regexp_replace(table_name(F.col("file")), r"\.parquet$", ""))
    per_image = I.image_status(images, keys=("split", "source", "shard", "image_id"))
    train = per_image.where("split = 'train'").join(keyed, ["shard", "image_id"]).withColumn("split", F.col("part"))
    test = per_image.where("split = 'test'").withColumn("target", F.lit(None).cast("array<float>"))
    columns = ["source", "image_id", "split", "height", "width", "pixels", "target"]
    train.select(*columns).unionByName(test.select(*columns)).write.partitionBy("split").parquet(f"{out_dir}/dataset")
    stored = spark.read.parquet(f"{out_dir}/dataset")
    stored.groupBy("split", "height", "width").agg(F.count("image_id").alias("rows")).write.parquet(f"{out_dir}/report")
    return stored.select("source", "image_id", "split", "pixels", "target")


def scan_dataset(spark: SparkSession, root: str, label_csv: str, size: tuple[int, int] = (137, 236),
                 out_dir: str | None = None) -> DataFrame:
    """The labelled, prepared dataset from scans of any ``size`` and a label CSV: one row per distinct training
    image, written under ``<out_dir>/dataset``.

    Damaged images and ids with differing pictures have null pixels; ids without label rows that agree in all
    heads have null heads."""
    out_dir = out_dir or fresh_dir(spark, "scan_dataset")
    steps = I.standard_steps(normalize_out=False)
    per_image = I.image_status(TB.packed(spark, root, TB.TRAIN_SHARDS, steps, size=size), keys=("image_id",))
    known = resolved_labels(read_label_csv(spark, label_csv), HEADS, all_or_nothing=True)
    per_image.join(known, "image_id", "left").select("image_id", "height", "width", "pixels", *HEADS) \
        .write.parquet(f"{out_dir}/dataset")
    return spark.read.parquet(f"{out_dir}/dataset")


def read_dataset_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per split and shard of a dataset written by ``build_image_dataset``."""
    return spark.read.parquet(f"{out_dir}/report")



def split_class_balance(spark: SparkSession, root: str, split: float = 0.1, seed: int = 0) -> DataFrame:
    """Per head and class: images in the 'train' and 'valid' parts of the exact per-shard split and
    each part's class shares, showing what an unstratified split does to rare classes.  Images
    without an agreed label for a head are left out of that head.  Counting is a partial aggregate
    over (head, class, split), so a dominant class costs no more than any other."""
    marked = D.train_valid_split(_train_ids(spark, root), split, seed)
    labels = resolved_labels(TB.labels(spark, root), HEADS).drop("consistent")
    joined = marked.join(labels, "image_id", "inner")
    parts = F.array(*[F.struct(F.lit(h).alias("head"), F.col(h).alias("class")) for h in HEADS])
    long = joined.select("split", F.explode(parts).alias("_p")).select("split", "_p.head", "_p.class") \
        .where(F.col("class").isNotNull())
    counts = long.groupBy("head", "class").agg(
        F.count_if(F.col("split") == "train").alias("train_images"),
        F.count_if(F.col("split") == "valid").alias("valid_images"))
    per_head = Window.partitionBy("head")
    return counts.select(
        "head", F.col("class").cast("int"), F.col("train_images").cast("bigint"), F.col("valid_images").cast("bigint"),
        (F.col("train_images") / F.sum("train_images").over(per_head)).alias("train_share"),
        (F.col("valid_images") / F.sum("valid_images").over(per_head)).alias("valid_share"))


def batch_feed(spark: SparkSession, root: str, batch_size: int = 128, reads_per_file: int = 2) -> DataFrame:
    """Every batch of every image table with its prepared images and labels, in file order: one row per
    batch, whose arrays all have an element per stored row."""
    place = ["file", "row_index"]
    ids = TB.image_ids(spark, root)
    batches = D.assign_batches(ids, batch_size, reads_per_file, by="file").select(*place, "batch_id")
    prepared = TB.packed(spark, root, steps=I.standard_steps(normalize_out=False), fingerprint=False) \
        .withColumn("file", table_name(F.col("file")))
    known = resolved_labels(TB.labels(spark, root), HEADS, all_or_nothing=True).select("image_id", *HEADS)
    split = F.when(F.col("split") == "test", "test").when(F.col("shard") == 0, "valid").otherwise("train")
    rows = prepared.join(batches, place).join(known, "image_id", "left") \
        .select(split.alias("split"), "shard", "batch_id", F.struct("row_index", "image_id", "pixels", *HEADS).alias("row"))
    grouped = rows.groupBy("split", "shard", "batch_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return grouped.select("split", "shard", "batch_id", F.size("rows").alias("images"), F.col("rows.image_id").alias("image_ids"),
                          F.col("rows.pixels").alias("pixels"), *[F.col(f"rows.{h}").alias(h) for h in HEADS])


def epoch_feed(spark: SparkSession, root: str, epochs: int = 2, resamples: int = 2, batch_size: int = 128,
               reads_per_file: int = 2, seed: int = 0) -> DataFrame:
    """The batches of several epochs over the training shards, without the held-out shard 0: one row per batch, whose
    arrays have an element per image.

    Every chunk of a shard is given out ``resamples`` times per epoch, each time in another order.  Only ids
    are ranked for this; the prepared images join them once, before they are gathered into batches.
    """
    tables, place = TB.TRAIN_SHARDS[1:], ["file", "row_index"]
    rows = D.epoch_batches(TB.image_ids(spark, root, tables), epochs, resamples, batch_size, reads_per_file, seed, by="file")
    known = resolved_labels(TB.labels(spark, root), HEADS, all_or_nothing=True).select("image_id", *HEADS)
    prepared = TB.packed(spark, root, tables, steps=I.standard_steps(normalize_out=False), fingerprint=False) \
        .select(table_name(F.col("file")).alias("file"), "row_index", "pixels")
    key = ["epoch", "shard", "chunk", "resample", "batch_id"]
    images = rows.join(known, "image_id", "left").join(prepared, place) \
        .select(*key, F.struct("place", "image_id", "pixels", *HEADS).alias("row"))
    grouped = images.groupBy(*key).agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return grouped.select(*[F.col(k).cast("int").alias(k) for k in key], F.size("rows").alias("images"),
                          F.col("rows.image_id").alias("image_ids"), F.col("rows.pixels").alias("pixels"),
                          *[F.col(f"rows.{h}").alias(h) for h in HEADS])
