"""Column expressions that several text operators share; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: What separates plain words, once A-Z are in lower case: all of ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: 64-bit cells of a bitmap: 32 kB.
BITMAP_CELLS = 1 << 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_of(column: str = "text") -> Column:
    """The whole text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    plain = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def plain_words(text: Column) -> Column:
    """The runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "")


def _place(code: Column) -> tuple[Column, Column]:
    cell = F.shiftright(code, 6).bitwiseAND(F.lit(BITMAP_CELLS - 1)).cast("int")
    return cell, F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int"))


def bitmap(rows: DataFrame, code: Column) -> Column:
    """A constant array of ``BITMAP_CELLS`` cells in which the bit of each 64-bit ``code`` of ``rows`` is set.
    It sorts out most other rows before a join; its size is the same for any input."""
    cell, bit = _place(code)
    cells = dict(rows.groupBy(cell.alias("cell")).agg(F.bit_or(bit)).collect())
    return F.split(F.lit(",".join(str(cells.get(k, 0)) for k in range(BITMAP_CELLS))), ",").cast("array<bigint>")


def in_bitmap(bits: Column, code: Column) -> Column:
    """False only if ``code`` was not among the codes of the bitmap."""
    cell, bit = _place(code)
    return F.get(bits, cell).bitwiseAND(bit) != 0


def running_total(rows: DataFrame, by: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the total of ``value`` up to and including each row within its ``by`` group under ``order``.

    The rows are range-sorted over many tasks.  Each task totals its own rows, and the totals of earlier
    tasks are added, so a group may span any number of tasks.  ``order`` has to make the order total.  The
    sorted rows are checkpointed, so both passes see the same rows.  Nulls form a group of their own.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(tasks, *by, *order).withColumn("_task", F.spark_partition_id()).checkpoint()
    ahead = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_task", *by).agg(F.sum(value).alias("_sum")) \
        .withColumn("_before", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).drop("_sum")
    here = Window.partitionBy("_task", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = placed.withColumn("_own", F.sum(value).over(here)).alias("r")
    same = F.col("r._task") == F.col("b._task")
    for key in by:
        same &= F.col(f"r.{key}").eqNullSafe(F.col(f"b.{key}"))
    return within.join(before.alias("b"), same) \
        .select(*(f"r.{c}" for c in rows.columns), (F.col("_own") + F.col("_before")).alias(name))
