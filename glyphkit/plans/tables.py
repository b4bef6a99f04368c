"""Where the input tables live and how jobs open them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphkit.operators.image import fuse
from glyphkit.schema import LABEL_SCHEMA, SCORE_SCHEMA, image_size
from glyphkit.session import ship_package, table_path
from glyphkit.sources.shards import is_test_file, read_image_ids, read_packed_images, shard_number

TRAIN_SHARDS = tuple(f"train_image_data_{k}" for k in range(4))
TEST_TABLES = ("test_image_data",)
IMAGE_TABLES = TRAIN_SHARDS + TEST_TABLES


def paths(root: str, tables) -> list[str]:
    return [table_path(root, t) for t in tables]


def packed(spark: SparkSession, root: str, tables=IMAGE_TABLES, steps: list | None = None, fingerprint: bool = True,
           size: tuple[int, int] | None = None) -> DataFrame:
    """Packed image rows of ``tables`` with ``split`` ('train' or 'test') and ``shard`` (k of
    train_image_data_k, 0 for test files), after ``steps`` if given.  ``size`` is the height and width of the
    stored images; without it the session's setting counts."""
    ship_package(spark)
    height, width = size or image_size(spark)
    df = read_packed_images(spark, paths(root, tables), height, width, step=fuse(steps) if steps else None, fingerprint=fingerprint)
    return _placed(df)


def _placed(df: DataFrame) -> DataFrame:
    test = is_test_file(F.col("file"))
    return df.withColumn("split", F.when(test, "test").otherwise("train")) \
        .withColumn("shard", F.when(test, F.lit(0)).otherwise(shard_number(F.col("file"))))


def image_ids(spark: SparkSession, root: str, tables=IMAGE_TABLES) -> DataFrame:
    """``(file, row_index, image_id, split, shard)`` of every stored row; pixel columns stay unread."""
    ship_package(spark)
    df = read_image_ids(spark, paths(root, tables))
    return _placed(df)


def labels(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return spark.read.schema(LABEL_SCHEMA).parquet(table_path(root, "train_labels"))


def scores(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return spark.read.schema(SCORE_SCHEMA).parquet(table_path(root, "head_scores")).select(*SCORE_SCHEMA.names)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))
