"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

IMAGE_HEIGHT = 37
IMAGE_WIDTH = 64


def pixel_columns(height: int = IMAGE_HEIGHT, width: int = IMAGE_WIDTH) -> list[str]:
    """Pixel column names in position order (``pixel_j`` is row ``j // width``, column ``j % width``)."""
    return [f"pixel_{j}" for j in range(height * width)]


def wide_image_schema(height: int = IMAGE_HEIGHT, width: int = IMAGE_WIDTH) -> T.StructType:
    """One row per image: the id, then one unsigned byte per pixel, which Parquet readers give as smallint."""
    fields = [T.StructField("image_id", T.StringType(), False)]
    fields += [T.StructField(c, T.ShortType(), True) for c in pixel_columns(height, width)]
    return T.StructType(fields)


LABEL_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType(), True),
    T.StructField("grapheme_root", T.IntegerType(), True),
    T.StructField("vowel_diacritic", T.IntegerType(), True),
    T.StructField("consonant_diacritic", T.IntegerType(), True),
    T.StructField("grapheme", T.StringType(), True),
])

# Packed image rows as produced by the image shard source.
PACKED_IMAGE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("row_index", T.LongType(), False),
    T.StructField("image_id", T.StringType(), True),
    T.StructField("height", T.IntegerType(), False),
    T.StructField("width", T.IntegerType(), False),
    T.StructField("pixels", T.BinaryType(), True),
    T.StructField("fingerprint", T.BinaryType(), True),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("grapheme_root", T.ArrayType(T.FloatType()), True),
    T.StructField("vowel_diacritic", T.ArrayType(T.FloatType()), True),
    T.StructField("consonant_diacritic", T.ArrayType(T.FloatType()), True),
])

RESULT_COLUMNS = ("time", "epochs", "val_loss", "val_grapheme_root_accuracy",
                  "val_vowel_diacritic_accuracy", "val_consonant_diacritic_accuracy", "file")


def image_size(spark) -> tuple[int, int]:
    """Height and width of the stored images, from the setting ``spark.glyphkit.image.size`` (such as
    ``137x236``); 37 x 64 where it is unset."""
    height, _, width = spark.conf.get("spark.glyphkit.image.size", f"{IMAGE_HEIGHT}x{IMAGE_WIDTH}").partition("x")
    return int(height), int(width)
