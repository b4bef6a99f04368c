"""Image shard sources.

Image shards are wide Parquet files: ``image_id`` then one unsigned byte column per pixel.  Two readers:

* ``scan_shards`` - Spark's own Parquet reader with a declared schema, returning the wide rows as
  stored plus the shard number and the row's position in its file.
* ``read_packed_images`` - lists the files with Spark, spreads their row groups over tasks, and reads
  and packs every row into ``(height, width, pixels)`` inside the task with PyArrow.  Wide rows never
  pass through Spark's row format, which at thousands of columns costs far more than the image work.

Each packed row also carries a 128-bit BLAKE2 ``fingerprint`` of its bytes and null positions, so exact
repeats (same id, same pixels) can be found by a small key instead of shuffling whole images.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphkit.functions.arrowimg import image_kernel_batches, stack_to_binary
from glyphkit.schema import IMAGE_HEIGHT, IMAGE_WIDTH, PACKED_IMAGE_SCHEMA, pixel_columns, wide_image_schema
from glyphkit.sources.files import filesystem

PART_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False), T.StructField("row_group", T.IntegerType(), False),
    T.StructField("first_row", T.LongType(), False), T.StructField("num_rows", T.LongType(), False),
])


def _row_groups(batches):
    """(file, row group, first row, rows) of every row group of the files named in ``path``; only
    the Parquet footers are read."""
    import pyarrow.parquet as pq
    for rb in batches:
        out: dict[str, list] = {name: [] for name in PART_SCHEMA.names}
        for path in rb.column(rb.schema.get_field_index("path")).to_pylist():
            storage, local = filesystem(path)
            with storage.open_input_file(local) as handle:
                meta = pq.ParquetFile(handle).metadata
            first = 0
            for g in range(meta.num_row_groups):
                rows = meta.row_group(g).num_rows
                for name, value in zip(PART_SCHEMA.names, (path, g, first, rows)):
                    out[name].append(value)
                first += rows
        yield pa.RecordBatch.from_arrays([pa.array(out["file"], pa.string()), pa.array(out["row_group"], pa.int32()),
                                          pa.array(out["first_row"], pa.int64()), pa.array(out["num_rows"], pa.int64())],
                                         names=PART_SCHEMA.names)


def row_group_parts(files: DataFrame, partitions: int) -> DataFrame:
    """One row per Parquet row group of the files listed in ``path``, spread over ``partitions``
    tasks.  The explicit number keeps adaptive execution from merging these tiny rows into one task,
    so row groups are read in parallel whatever the number of files."""
    return files.select("path").mapInArrow(_row_groups, PART_SCHEMA).repartition(partitions)


def _read_parts(batches, height: int, width: int, batch_rows: int, fingerprint: bool):
    import pyarrow.parquet as pq
    cols = ["image_id"] + pixel_columns(height, width)
    opened, footer = None, None
    for rb in batches:
        for part in sorted(rb.to_pylist(), key=lambda p: (p["file"], p["row_group"])):
            storage, local = filesystem(part["file"])
            with storage.open_input_file(local) as handle:
                position = part["first_row"]
                # A footer describes every column of every row group: it is read once for all groups of a file.
                source = pq.ParquetFile(handle, metadata=footer if part["file"] == opened else None)
                opened, footer = part["file"], source.metadata
                for wide in source.iter_batches(batch_size=batch_rows, row_groups=[part["row_group"]], columns=cols):
                    yield pack_batch(wide, part["file"], position, height, width, fingerprint)
                    position += wide.num_rows


def read_parts(parts: DataFrame, height: int = IMAGE_HEIGHT, width: int = IMAGE_WIDTH,
               batch_rows: int = 2048, step=None, fingerprint: bool = True) -> DataFrame:
    """Packed image rows of the row groups in ``parts``; each task streams its row groups in Arrow
    batches of ``batch_rows`` rows, so memory stays bounded whatever the file size.

    ``step`` (an image step, or several fused ones) is applied where the image is read, so that only its
    result leaves the task.  Without ``fingerprint`` that column is null and costs nothing."""
    if step is None:
        return parts.mapInArrow(lambda it: _read_parts(it, height, width, batch_rows, fingerprint), PACKED_IMAGE_SCHEMA)
    image = ("height", "width", "pixels")
    pixels = T.ArrayType(T.FloatType()) if step.floats else T.BinaryType()
    schema = T.StructType([f for f in PACKED_IMAGE_SCHEMA.fields if f.name not in image]
                          + [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()), T.StructField("pixels", pixels)])
    kind = "float" if step.floats else "binary"
    return parts.mapInArrow(lambda it: image_kernel_batches(
        _read_parts(it, height, width, batch_rows, fingerprint), step.kernel, kind, step.shape, "pixels", "height", "width", "pixels"), schema)


def pack_batch(rb: pa.RecordBatch, file: str, first_row: int, height: int, width: int, fingerprint: bool = True) -> pa.RecordBatch:
    """Pack one Arrow batch of wide rows (``image_id`` first, then the pixels by number)."""
    n = rb.num_rows
    size = height * width
    columns = [rb.column(j + 1) for j in range(size)]
    # each column is contiguous; stack them as rows, then transpose once to row-major images
    stack = np.ascontiguousarray(np.stack([
        (c.fill_null(0) if c.null_count else c).to_numpy(zero_copy_only=False) for c in columns]).astype(np.uint8, copy=False).T)
    nulls = {j: c.is_null().to_numpy(zero_copy_only=False) for j, c in enumerate(columns) if c.null_count}
    has_null = np.any(list(nulls.values()), axis=0) if nulls else np.zeros(n, dtype=bool)
    prints = [None] * n
    if fingerprint:
        mask = np.zeros((n if nulls else 1, size), dtype=bool)
        for j, null in nulls.items():
            mask[:, j] = null
        packed_mask = np.broadcast_to(np.packbits(mask, axis=1), (n, -(-size // 8)))
        prints = [hashlib.blake2b(stack[i].tobytes() + packed_mask[i].tobytes(), digest_size=16).digest() for i in range(n)]
    return pa.RecordBatch.from_arrays([
        pa.array([file] * n, pa.string()),
        pa.array(np.arange(first_row, first_row + n, dtype=np.int64)),
        rb.column(0).cast(pa.string()),
        pa.array(np.full(n, height, np.int32)),
        pa.array(np.full(n, width, np.int32)),
        stack_to_binary(stack.reshape(n, height, width), ~has_null),
        pa.array(prints, pa.binary()),
    ], names=PACKED_IMAGE_SCHEMA.names)


def list_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(path, length)`` of the files matching ``paths`` (globs allowed), listed by Spark without
    reading their content; a path that matches nothing is an error."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.format("binaryFile").load(list(paths)).select("path", "length")


def part_count(spark: SparkSession, files: DataFrame) -> int:
    """Tasks for reading ``files``: enough for ``spark.sql.files.maxPartitionBytes`` per task, at
    least one per file and at least the default parallelism.  One small aggregate over the listing."""
    row = files.agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files")).collect()[0]
    setting = str(spark.conf.get("spark.sql.files.maxPartitionBytes", "134217728"))
    target = int(setting) if setting.isdigit() else 128 * 1024 * 1024
    by_bytes = -(-int(row["bytes"] or 0) // max(1, target))
    return max(1, by_bytes, int(row["files"]), spark.sparkContext.defaultParallelism)


def read_packed_images(spark: SparkSession, paths: list[str] | str, height: int = IMAGE_HEIGHT,
                       width: int = IMAGE_WIDTH, batch_rows: int = 2048, step=None, fingerprint: bool = True) -> DataFrame:
    """Packed images of every row of the matching shard files, repeats and nulls kept.

    Columns: file, row_index (0-based position in the table), image_id, height, width, pixels (null
    when any pixel is null), fingerprint.  Files are listed by Spark, footers are read in tasks, and
    each row group is read and packed by one task with PyArrow.
    """
    files = list_files(spark, paths)
    groups = files.select("path").mapInArrow(_row_groups, PART_SCHEMA)
    placed = groups.withColumn("first_row", rows_before(groups, ["file", "row_group"]))
    return read_parts(placed.repartition(part_count(spark, files)), height, width, batch_rows, step, fingerprint)


def table_name(path: Column) -> Column:
    """The table that a file belongs to: the ``<table>.parquet`` in its path, be it the file itself or
    the folder of its part files."""
    return F.regexp_extract(path, r"^.*?([^/]+\.parquet)(?:/|$)", 1)


def shard_number(path: Column) -> Column:
    """The number k of a ``..._k.parquet`` table, or 0 when the name has none."""
    num = F.regexp_extract(table_name(path), r"_(\d+)\.parquet$", 1)
    return F.when(num == "", F.lit(0)).otherwise(num.cast("int"))


def is_test_file(path: Column) -> Column:
    return table_name(path).startswith("test")


def rows_before(counts: DataFrame, order: list[str]) -> Column:
    """Rows of the same table before each row of ``counts`` (``file``, ``num_rows``) in ``order``."""
    earlier = Window.partitionBy(table_name(F.col("file"))).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("num_rows").over(earlier), F.lit(0)).cast("long")


def with_positions(df: DataFrame, tables: int) -> DataFrame:
    """Add ``file`` (the table's name) and ``row_index``, the row's place in its whole table.

    Spark numbers rows per file.  When ``df`` reads more files than ``tables``, the row counts of each
    table's earlier part files are added; they come from file metadata alone.  These few rows, one per file,
    go to where the images are read, so that wide rows are not shuffled."""
    placed = df.withColumn("_path", F.col("_metadata.file_path")).withColumn("row_index", F.col("_metadata.row_index"))
    if len(df.inputFiles()) > tables:
        counts = df.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("num_rows"))
        before = counts.select(F.col("file").alias("_path"), rows_before(counts, ["file"]).alias("_before"))
        placed = placed.join(F.broadcast(before), "_path").withColumn("row_index", F.col("row_index") + F.col("_before"))
    return placed.withColumn("file", table_name(F.col("_path")))


def scan_shards(spark: SparkSession, pattern: str, height: int = IMAGE_HEIGHT, width: int = IMAGE_WIDTH) -> DataFrame:
    """Wide rows of all shards matching ``pattern``, with ``shard`` and ``row_index``.

    The schema is declared, so pixel columns come in position order; a pattern that matches no file
    raises an error.
    """
    df = spark.read.schema(wide_image_schema(height, width)).parquet(pattern)
    tables = len({os.path.basename(re.sub(r"(\.parquet)/.*", r"\1", path)) for path in df.inputFiles()})
    return with_positions(df, tables).select(shard_number(F.col("file")).alias("shard"), "row_index", *df.columns)


def read_image_ids(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Only ``image_id`` of every stored row, with its table and position: column pruning keeps the
    pixel columns unread."""
    return with_positions(spark.read.parquet(*paths), len(paths)).select("file", "row_index", "image_id")
