"""Moving packed images between Arrow columns and NumPy stacks, and running kernels through
``DataFrame.mapInArrow``.

A packed image is three columns: ``height int``, ``width int`` and ``pixels`` (row-major bytes, or an
array of floats after normalisation).  Rows are grouped by shape inside each Arrow batch so a kernel
sees one ``(n, height, width)`` stack per shape.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def binary_values(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets, data bytes and validity of a binary Arrow array, without copying the data."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if arr.type != pa.binary():
        arr = arr.cast(pa.binary())
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32)[arr.offset:arr.offset + n + 1] if bufs[1] else np.zeros(n + 1, np.int32)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = arr.is_valid().to_numpy(zero_copy_only=False) if arr.null_count else np.ones(n, dtype=bool)
    return offsets, data, valid


def to_binary_array(images: list, valid: np.ndarray | None = None) -> pa.Array:
    """Arrow binary array from a list of uint8 arrays (``None`` for a null image)."""
    n = len(images)
    lengths = np.array([0 if im is None else im.size for im in images], dtype=np.int64)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.ascontiguousarray(im, dtype=np.uint8).ravel() for im in images if im is not None and im.size]
    data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    mask = np.array([im is None for im in images], dtype=bool)
    if valid is not None:
        mask |= ~valid
    validity = pa.array(~mask).buffers()[1] if mask.any() else None
    return pa.Array.from_buffers(pa.binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(data)],
                                 null_count=int(mask.sum()))


def stack_to_binary(stack: np.ndarray, valid: np.ndarray | None = None) -> pa.Array:
    """Arrow binary array from an ``(n, h, w)`` stack, one image per row."""
    n = stack.shape[0]
    size = int(np.prod(stack.shape[1:])) if stack.ndim > 1 else 0
    offsets = (np.arange(n + 1, dtype=np.int64) * size).astype(np.int32)
    validity = None
    nulls = 0
    if valid is not None and not valid.all():
        validity = pa.array(valid).buffers()[1]
        nulls = int((~valid).sum())
    return pa.Array.from_buffers(pa.binary(), n, [validity, pa.py_buffer(offsets),
                                                  pa.py_buffer(np.ascontiguousarray(stack, dtype=np.uint8).tobytes())],
                                 null_count=nulls)


def to_float_list_array(images: list) -> pa.Array:
    """Arrow ``list<float>`` array from a list of float arrays (``None`` for null)."""
    n = len(images)
    lengths = np.array([0 if im is None else im.size for im in images], dtype=np.int64)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.asarray(im, dtype=np.float32).ravel() for im in images if im is not None and im.size]
    values = pa.array(np.concatenate(parts) if parts else np.zeros(0, np.float32), type=pa.float32())
    mask = pa.array([im is None for im in images], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask if any(im is None for im in images) else None)


def shape_groups(heights: np.ndarray, widths: np.ndarray, offsets: np.ndarray, valid: np.ndarray
                 ) -> dict[tuple[int, int], np.ndarray]:
    """Row indices of valid rows whose stored byte length matches their shape, grouped by shape."""
    lengths = np.diff(offsets)
    ok = valid & (lengths == heights.astype(np.int64) * widths.astype(np.int64))
    groups: dict[tuple[int, int], np.ndarray] = {}
    if not ok.any():
        return groups
    keys = np.stack([heights[ok], widths[ok]], axis=1)
    idx = np.nonzero(ok)[0]
    for shape in np.unique(keys, axis=0):
        sel = idx[(keys[:, 0] == shape[0]) & (keys[:, 1] == shape[1])]
        groups[(int(shape[0]), int(shape[1]))] = sel
    return groups


def gather_stack(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, h: int, w: int) -> np.ndarray:
    """Stack the images of ``rows`` into ``(len(rows), h, w)``."""
    size = h * w
    starts = offsets[rows].astype(np.int64)
    if len(rows) and np.all(np.diff(starts) == size) and starts[0] + size * len(rows) <= data.size:
        return data[starts[0]:starts[0] + size * len(rows)].reshape(len(rows), h, w)
    index = starts[:, None] + np.arange(size, dtype=np.int64)[None, :]
    return data[index].reshape(len(rows), h, w)


def column_index(batch: pa.RecordBatch, name: str) -> int:
    return batch.schema.get_field_index(name)


#: Bytes of pixels that a kernel gets at a time.
KERNEL_BYTES = 1 << 22


def small_batches(batches: Iterator[pa.RecordBatch], pixels: str) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that none has much more than ``KERNEL_BYTES`` of ``pixels``: a kernel needs several times
    the memory of its images, and Spark's batches hold as many rows as the session says, whatever their size."""
    for batch in batches:
        offsets, _, _ = binary_values(batch.column(column_index(batch, pixels)))
        pieces = min(batch.num_rows, int(offsets[-1] - offsets[0]) // KERNEL_BYTES + 1)
        rows = -(-batch.num_rows // max(pieces, 1))
        for first in range(0, max(batch.num_rows, 1), max(rows, 1)):
            yield batch.slice(first, rows)


def image_kernel_batches(batches: Iterator[pa.RecordBatch], kernel: Callable, out_type: str,
                         out_shape: Callable | None, pixels: str, height: str, width: str,
                         out_pixels: str) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to every image of every batch; see ``map_images``."""
    for batch in small_batches(batches, pixels):
        n = batch.num_rows
        hs = batch.column(column_index(batch, height)).to_numpy(zero_copy_only=False).astype(np.int64)
        ws = batch.column(column_index(batch, width)).to_numpy(zero_copy_only=False).astype(np.int64)
        offsets, data, valid = binary_values(batch.column(column_index(batch, pixels)))
        results: list = [None] * n
        new_h = np.full(n, -1, dtype=np.int64)
        new_w = np.full(n, -1, dtype=np.int64)
        for (h, w), rows in shape_groups(hs, ws, offsets, valid).items():
            out = kernel(gather_stack(data, offsets, rows, h, w))
            for j, r in enumerate(rows):
                img = out[j]
                results[r] = img
                new_h[r], new_w[r] = img.shape[0], img.shape[1]
        for r in range(n):
            if results[r] is None and out_shape is not None and hs[r] >= 0:
                sh = out_shape(int(hs[r]), int(ws[r]))
                if sh is not None:
                    new_h[r], new_w[r] = sh
        arrays, names = [], []
        for i, name in enumerate(batch.schema.names):
            if name in (height, width, pixels):
                continue
            arrays.append(batch.column(i))
            names.append(name)
        hmask = new_h < 0
        arrays.append(pa.array(new_h, pa.int32(), mask=hmask if hmask.any() else None))
        arrays.append(pa.array(new_w, pa.int32(), mask=hmask if hmask.any() else None))
        names += [height, width]
        if out_type == "float":
            arrays.append(to_float_list_array(results))
        else:
            arrays.append(to_binary_array(results))
        names.append(out_pixels)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def map_images(df: DataFrame, kernel: Callable, out_type: str = "binary", out_shape: Callable | None = None,
               pixels: str = "pixels", height: str = "height", width: str = "width",
               out_pixels: str | None = None) -> DataFrame:
    """Run a stack kernel over the packed images of ``df`` on the executors, with no shuffle.

    ``kernel`` maps ``(n, h, w) uint8`` to a stack or list of 2-D arrays.  Other columns pass through
    unchanged.  A row with null pixels keeps null pixels; its height and width become
    ``out_shape(h, w)`` when given (a fixed-shape kernel), else null.
    """
    out_pixels = out_pixels or pixels
    pix_type = T.ArrayType(T.FloatType()) if out_type == "float" else T.BinaryType()
    fields = [f for f in df.schema.fields if f.name not in (height, width, pixels)]
    fields += [T.StructField(height, T.IntegerType(), True), T.StructField(width, T.IntegerType(), True),
               T.StructField(out_pixels, pix_type, True)]
    schema = T.StructType(fields)

    def run(batches):
        return image_kernel_batches(batches, kernel, out_type, out_shape, pixels, height, width, out_pixels)

    return df.mapInArrow(run, schema)


def map_image_values(df: DataFrame, fn: Callable, fields: list[T.StructField], pixels: str = "pixels",
                     height: str = "height", width: str = "width", drop_image: bool = True,
                     extra_inputs: tuple[str, ...] = ()) -> DataFrame:
    """Compute per-image values on the executors: ``fn(stack, extras)`` returns a dict of NumPy
    columns (one entry per image) for ``fields``; rows with null pixels get nulls.  With
    ``drop_image`` the image columns are left out of the result.
    """
    kept = [f for f in df.schema.fields if not (drop_image and f.name in (height, width, pixels))]
    schema = T.StructType(kept + fields)

    def run(batches):
        for batch in small_batches(batches, pixels):
            n = batch.num_rows
            hs = batch.column(column_index(batch, height)).to_numpy(zero_copy_only=False).astype(np.int64)
            ws = batch.column(column_index(batch, width)).to_numpy(zero_copy_only=False).astype(np.int64)
            offsets, data, valid = binary_values(batch.column(column_index(batch, pixels)))
            extras = {e: batch.column(column_index(batch, e)).to_numpy(zero_copy_only=False) for e in extra_inputs}
            values = {f.name: [None] * n for f in fields}
            for (h, w), rows in shape_groups(hs, ws, offsets, valid).items():
                got = fn(gather_stack(data, offsets, rows, h, w), {k: v[rows] for k, v in extras.items()})
                for f in fields:
                    col = got[f.name]
                    for j, r in enumerate(rows):
                        v = col[j]
                        values[f.name][r] = None if v is None else v.item() if isinstance(v, np.generic) else v
            arrays = [batch.column(column_index(batch, f.name)) for f in kept]
            for f in fields:
                arrays.append(pa.array(values[f.name], type=arrow_type(f.dataType)))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])

    return df.mapInArrow(run, schema)


def arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.DoubleType(): pa.float64(),
               T.FloatType(): pa.float32(), T.BooleanType(): pa.bool_(), T.StringType(): pa.string(),
               T.BinaryType(): pa.binary(), T.ShortType(): pa.int16()}
    if isinstance(dt, T.ArrayType):
        return pa.list_(arrow_type(dt.elementType))
    return mapping[dt]
