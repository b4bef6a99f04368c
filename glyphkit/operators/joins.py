"""Join and ranking building blocks that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphkit.session import ensure_checkpoint_dir


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (checked with a count);
    otherwise unchanged, so the join falls back to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def rank_within(df: DataFrame, by: list[str], order: list, name: str = "position",
                checkpoint: bool = True) -> DataFrame:
    """Add a 0-based exact rank of each row within its ``by`` group under the total order ``order``.

    A window partitioned by ``by`` would send each group to one task, which fails when a group is a
    large share of the data.  Instead the rows are range-sorted across many tasks, each task counts
    its rows per group, and a rank is the number of the group's rows in earlier tasks plus the row's
    place in its own task.  ``order`` must make the order total (end it with a unique key) so the
    result does not depend on partitioning.  The sorted rows are checkpointed to the shared folder
    before counting, so a lost executor cannot make the two passes disagree.
    """
    by_cols = [F.col(c) for c in by]
    sorted_rows = df.orderBy(*by_cols, *order)
    local = (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    tagged = sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn("_local", local)
    if checkpoint:
        ensure_checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(offsets.select("_pid", *by, "_before", "_first"), ["_pid", *by], "inner")
    return joined.withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first")).cast("long")) \
        .drop("_pid", "_local", "_before", "_first")


def group_sizes(df: DataFrame, by: list[str], name: str = "n") -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
