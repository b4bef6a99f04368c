"""Label encoding, label lookup and label validation.

Label tables hold one row per training image: ``image_id``, the three class heads and the written
``grapheme``.  Exported tables can repeat rows and relabel ids, so lookups first resolve each id to
one agreed value per head.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphkit import HEADS, LABEL_COLUMNS
from glyphkit.operators.joins import broadcast_if_small

HEAD_RANGES = {"grapheme_root": (0, 167), "vowel_diacritic": (0, 10), "consonant_diacritic": (0, 6)}


def vocabulary(labels: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """``(column, value, code)``: each column's sorted distinct non-null values with 0-based codes.

    Numbers sort numerically (compared before casting to text) and strings by code point.  The
    vocabulary is bounded by the label domains, not by the number of rows.
    """
    parts = []
    for c in columns:
        distinct = labels.select(F.col(c).alias("v")).where(F.col("v").isNotNull()).distinct()
        w = Window.orderBy("v")
        parts.append(distinct.select(F.lit(c).alias("column"), F.col("v").cast("string").alias("value"),
                                     (F.row_number().over(w) - 1).cast("int").alias("code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_codes(labels: DataFrame, vocab: DataFrame, columns=LABEL_COLUMNS, max_broadcast_rows: int = 1_000_000
                   ) -> DataFrame:
    """Replace each value of ``columns`` by its code in ``vocab``; nulls stay null, rows are kept."""
    out = labels
    for c in columns:
        codes = vocab.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        codes = broadcast_if_small(codes, max_broadcast_rows)
        out = (out.join(codes, out[c].cast("string") == codes[f"_v_{c}"], "left")
               .drop(c, f"_v_{c}").withColumnRenamed(f"_c_{c}", c))
    return out.select(*labels.columns)


def resolved_labels(labels: DataFrame, heads=HEADS, all_or_nothing: bool = False) -> DataFrame:
    """One row per image id with each head's value, or null where the id's rows disagree.

    Exact repeated rows count once (disagreement is about distinct values).  With ``all_or_nothing``
    an id whose rows disagree in any head gets nulls in every head.  Min and max per head are
    partial aggregates, so a hot id costs nothing extra.

    Joins with the result shuffle both sides: its Parquet file is small for its rows, so by file size alone
    Spark would send every id through the driver to all executors.
    """
    aggs = []
    for h in heads:
        aggs += [F.min(h).alias(f"_lo_{h}"), F.max(h).alias(f"_hi_{h}"),
                 F.max(F.col(h).isNull().cast("int")).alias(f"_null_{h}")]
    g = labels.groupBy("image_id").agg(*aggs)
    agree = {h: (F.col(f"_lo_{h}") == F.col(f"_hi_{h}")) & (F.col(f"_null_{h}") == 0) for h in heads}
    all_agree = None
    for h in heads:
        all_agree = agree[h] if all_agree is None else all_agree & agree[h]
    cols = [F.col("image_id")]
    for h in heads:
        cond = all_agree if all_or_nothing else agree[h]
        cols.append(F.when(cond, F.col(f"_lo_{h}")).cast("int").alias(h))
    cols.append(all_agree.alias("consistent"))
    return g.select(*cols).hint("merge")


def attach_labels(images: DataFrame, labels: DataFrame, heads=HEADS, all_or_nothing: bool = False) -> DataFrame:
    """Left-join image rows to their resolved heads by exact ``image_id``: unknown ids and test
    images get null heads row by row, and every image row is kept."""
    resolved = resolved_labels(labels, heads, all_or_nothing).drop("consistent")
    return images.join(resolved, "image_id", "left")


def class_counts(labels: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """``(column, classes)``: the exact number of distinct non-null values per column."""
    row = labels.agg(*[F.count_distinct(c).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {stack}) as (column, classes)").select(
        "column", F.col("classes").cast("bigint"))


def head_weights(counts: DataFrame) -> DataFrame:
    """Loss weight per head: sqrt(classes) over the sum of the roots (a handful of rows)."""
    total = counts.agg(F.sum(F.sqrt("classes")).alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "column", "classes", (F.sqrt("classes") / F.col("_t")).alias("weight"))


def one_hot(labels: DataFrame, heads=HEADS, max_broadcast_rows: int = 1_000_000, known: DataFrame | None = None) -> DataFrame:
    """One float indicator vector per head, as wide as the head's class count over the whole table;
    the 1.0 sits at the value's category code.  A null value gives a null vector.  Classes are counted over
    ``known`` where ``labels`` is only a part of the table."""
    known = labels if known is None else known
    vocab = vocabulary(known, heads)
    coded = category_codes(labels, vocab, heads, max_broadcast_rows)
    widths = known.agg(*[F.count_distinct(h).alias(f"_n_{h}") for h in heads])
    out = coded.crossJoin(F.broadcast(widths))
    cols = [F.col("image_id")]
    def indicator(h):
        return lambda i: F.when(i == F.col(h), F.lit(1.0)).otherwise(F.lit(0.0))

    for h in heads:
        vec = F.transform(F.sequence(F.lit(0), F.col(f"_n_{h}") - 1), indicator(h))
        cols.append(F.when(F.col(h).isNotNull() & (F.col(f"_n_{h}") > 0), vec.cast("array<float>")).alias(h))
    return out.select(*cols)


def validate_labels(labels: DataFrame, row_id: list[str] | None = None) -> DataFrame:
    """Every label row with ``reason``: null when valid, else the first failing rule of 'null' (a
    null field), 'range' (a head outside its class range), 'conflict' (another row of the id differs
    in a head) and 'duplicate' (a further exact copy of a valid row).

    ``row_id`` names columns that identify each stored row (for example its file and position); of
    a set of exact copies the row with the least id keeps the verdict.  Per-id agreement and the
    keeper of each set of copies are partial aggregates, joined back to the rows: no group is ever
    gathered or re-expanded in one task, and a hot key in the join is split by adaptive execution.
    """
    cols = [c for c in labels.columns if c not in (row_id or [])]
    if row_id is None:
        labels = labels.withColumn("_rid", F.monotonically_increasing_id())
        row_id = ["_rid"]
    ident = F.struct(*[F.col(c) for c in row_id])
    any_null = None
    for c in cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    out_of_range = None
    for h, (lo, hi) in HEAD_RANGES.items():
        cond = (F.col(h) < lo) | (F.col(h) > hi)
        out_of_range = cond if out_of_range is None else out_of_range | cond
    agree = None
    for h in HEADS:
        cond = F.min(h) == F.max(h)
        agree = cond if agree is None else agree & cond
    heads = labels.groupBy("image_id").agg(F.coalesce(agree, F.lit(True)).alias("_agree"))
    keepers = labels.groupBy(*cols).agg(F.min(ident).alias("_keeper"))
    keepers = keepers.select(*[F.col(c).alias(f"_k_{c}") for c in cols], "_keeper")
    on = None
    for c in cols:
        cond = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        on = cond if on is None else on & cond
    tagged = labels.join(keepers, on, "inner").select(*cols, ident.alias("_self"), "_keeper")
    tagged = tagged.join(heads, "image_id", "left")
    reason = (F.when(any_null, "null").when(out_of_range, "range")
              .when(~F.coalesce(F.col("_agree"), F.lit(True)), "conflict")
              .when(F.col("_self") != F.col("_keeper"), "duplicate"))
    return tagged.select(*cols, reason.alias("reason"))


def class_frequency(labels: DataFrame, heads=HEADS) -> DataFrame:
    """Per head and class: label rows, their share of the head's non-null rows, and the class's rank
    by rows (ties by class).  Counting is a partial aggregate; the ranking window runs over one row
    per class of a head, which the label domain bounds."""
    parts = F.array(*[F.struct(F.lit(h).alias("head"), F.col(h).cast("int").alias("class")) for h in heads])
    long = labels.select(F.explode(parts).alias("_p")).select("_p.head", "_p.class").where(F.col("class").isNotNull())
    counts = long.groupBy("head", "class").agg(F.count(F.lit(1)).alias("rows"))
    per_head = Window.partitionBy("head")
    ranked = Window.partitionBy("head").orderBy(F.col("rows").desc(), F.col("class"))
    return counts.select("head", "class", F.col("rows").cast("bigint"),
                         (F.col("rows") / F.sum("rows").over(per_head)).alias("share"),
                         F.row_number().over(ranked).cast("int").alias("rank"))
