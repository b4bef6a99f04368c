"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to ``passes`` times.  A document
leaves its queue at a virtual time: the words of its source so far divided by the source's target.  All
queues are merged by that time, and the mix ends where the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphkit.llm.sql import WORD, running_total, text_of
from glyphkit.session import ensure_checkpoint_dir


def source_targets(sizes: DataFrame, weights: DataFrame, passes: int = 3) -> DataFrame:
    """``(source, source_size, target)``: the words each source gives to a mix as large as all sources.

    ``sizes`` has ``source`` and ``size`` per document, ``weights`` a ``weight`` per source.  Targets are
    in proportion to the weights, but no source gives more than ``passes`` times its size; what it cannot
    give is shared out by weight among the others.  Sources without a weight or a size give nothing.
    The table of sources is small next to the documents and is ranked in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = F.col("t.source").eqNullSafe(F.col("w.source"))
    known = totals.alias("t").join(weights.alias("w"), same, "left") \
        .select("t.source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    most = (F.col("source_size") * passes).cast("double")
    giving = known.withColumn("most", F.when(F.col("weight") > 0, most).otherwise(F.lit(0.0)))
    # A source's level is what one unit of weight gets if it and all sources that are harder to exhaust
    # give their full share.  The highest level is the one at which the budget is met.
    rank = Window.orderBy(F.expr("most / nullif(weight, 0)"), F.col("source"))
    onward, earlier = rank.rowsBetween(0, Window.unboundedFollowing), rank.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything)
    left = budget - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    levels = giving.withColumn("left", left).withColumn("onward", F.sum("weight").over(onward)) \
        .withColumn("level", F.when(F.col("onward") > 0, F.col("left") / F.col("onward")))
    level = F.max("level").over(everything)
    target = F.least(F.col("most"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def cycled_weights(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``(source, weight)``: the sources in code point order, null last, with ``weights`` over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(w) for w in weights))
    return docs.select(F.col("source").cast("string").alias("source")).distinct() \
        .withColumn("weight", F.get(cycle, (place % len(weights)).cast("int")))


def mix_sources(docs: DataFrame, weights: DataFrame, passes: int = 3, seed: int = 7) -> DataFrame:
    """``(doc_id, text_code, size, source_size, target, taken)`` for every row of ``docs`` (``doc_id``,
    ``text``, ``source``).

    ``size`` is the number of words, ``taken`` the words that the mix takes from the document, repeats
    counted: a multiple of its size up to ``passes``.  The order depends on ids, texts and ``seed`` alone,
    so reruns agree.  Empty and null texts have size 0 and give nothing; null is a source like any other.
    ``text_code`` is a digest that tells texts with repeated ids apart.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("text_code"),
        F.xxhash64("doc_id", F.lit(seed)).alias("shuffle"),
        F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sized, weights, passes).checkpoint()
    queued = running_total(sized, ["source"], ["shuffle", "doc_id", "text_code"], "size", "so_far")
    same = F.col("q.source").eqNullSafe(F.col("t.source"))
    queued = queued.alias("q").join(targets.alias("t"), same).select("q.*", "source_size", "target").checkpoint()

    def leaves(run: Column) -> Column:
        finish = (run * F.col("source_size") + F.col("so_far")) / F.col("target")
        return F.struct(finish.alias("finish"), "shuffle", "text_code", run.alias("run"))

    times = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), leaves)
    giving = queued.where("size > 0 and target > 0")
    merged = running_total(giving.select("size", F.explode(times).alias("time")).select("size", "time.*"),
                           [], ["finish", "shuffle", "text_code", "run"], "size", "total")
    budget = sized.agg(F.sum("size")).first()[0] or 0
    last = merged.where(F.col("total") <= budget).agg(F.max(F.struct("finish", "shuffle", "text_code", "run"))).first()[0]
    last = F.struct(*map(F.lit, last)) if last else F.lit(None)
    runs = F.when((F.col("size") > 0) & (F.col("target") > 0), F.size(F.filter(times, lambda t: t <= last)))
    taken = F.col("size") * F.coalesce(runs, F.lit(0))
    return queued.select("doc_id", "text_code", "size", "source_size", "target", taken.cast("long").alias("taken"))
