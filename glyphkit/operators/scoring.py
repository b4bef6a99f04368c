"""Scores of external models: cleaning, class decoding, evaluation and the long submission table.

Score rows hold one probability array per head.  A (model, image) pair may be stored more than once:
exact repeats count once, and pairs whose stored rows differ are dropped.  Equality of all rows of a
pair is tested by comparing the least and greatest row (min/max of a struct), which are partial
aggregates, so a pair that repeats very often costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphkit import HEADS
from glyphkit.operators.joins import rank_within
from glyphkit.operators.labels import resolved_labels

# Heads in the order their rows appear in a submission.
SUBMISSION_HEADS = ("consonant_diacritic", "grapheme_root", "vowel_diacritic")
PROBABILITY_FLOOR = 1e-7
# How much each head's recall counts in the score of a submission.
RECALL_WEIGHTS = {"grapheme_root": 2.0, "vowel_diacritic": 1.0, "consonant_diacritic": 1.0}
# Pairs of a score row and a character that a task compares at once: 8 MB an array.
CHARACTER_CELLS = 1 << 20


def clean_scores(scores: DataFrame, heads=HEADS) -> DataFrame:
    """One row per (model, image_id) whose stored rows are all identical."""
    row = F.struct(*[F.col(h) for h in heads])
    g = scores.groupBy("model", "image_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    return g.where(same).select("model", "image_id", *[F.col(f"_lo.{h}").alias(h) for h in heads])


def argmax(col: str | F.Column) -> F.Column:
    """0-based index of the first maximum of an array; null for a null array."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def decode_argmax(scores: DataFrame, heads=HEADS) -> DataFrame:
    return scores.select("model", "image_id", *[argmax(h).alias(h) for h in heads])


def to_submission(classes: DataFrame, heads=SUBMISSION_HEADS, bare_id_prefix: str | None = None) -> DataFrame:
    """Three rows per (model, image): ``row_id = <image_id>_<head>``, ``head_order`` and ``target``.
    With ``bare_id_prefix`` an id written as a bare number (``12``) gets the prefix (``Test_12``)."""
    image_id = F.col("image_id")
    if bare_id_prefix is not None:
        image_id = F.when(image_id.rlike("^[0-9]+$"), F.concat(F.lit(bare_id_prefix), image_id)).otherwise(image_id)
    parts = F.array(*[F.struct(F.lit(i).alias("head_order"), F.lit(h).alias("head"), F.col(h).alias("target"))
                      for i, h in enumerate(heads)])
    long = classes.select("model", image_id.alias("image_id"), F.explode(parts).alias("_p"))
    return long.select("model", F.concat_ws("_", "image_id", "_p.head").alias("row_id"),
                       F.col("_p.head_order").cast("int").alias("head_order"), F.col("_p.target").cast("int").alias("target"))


def id_number(row_id: str = "row_id") -> F.Column:
    """The number written in the image-id part of a row id (``Test_12_grapheme_root`` gives 12)."""
    digits = F.regexp_extract(F.col(row_id), r"^[^0-9]*([0-9]+)", 1)
    return F.when(digits == "", F.lit(None)).otherwise(digits.cast("decimal(38,0)"))


def natural_order(rows: DataFrame, by: list[str] | None = None, name: str = "rank") -> DataFrame:
    """1-based rank within ``by`` (default: per model) by the id's number, then by row id.

    Ranking runs across many tasks (``rank_within``), so a model holding most rows is no problem.
    """
    by = ["model"] if by is None else by
    keyed = rows.withColumn("_num", id_number())
    ranked = rank_within(keyed, by, [F.col("_num").asc_nulls_last(), F.col("row_id")], "_pos")
    return ranked.withColumn(name, (F.col("_pos") + 1).cast("int")).drop("_num", "_pos")


def evaluate_heads(scores: DataFrame, labels: DataFrame, heads=HEADS, floor: float = PROBABILITY_FLOOR,
                   weights: dict[str, float] | None = None) -> DataFrame:
    """Per (model, head): rows, accuracy of the first-max class and mean cross-entropy
    -ln(max(p[label], floor)) over labelled scored images; plus a 'total' row per model whose loss
    is the sum of the heads' losses, each multiplied by its weight when ``weights`` is given (for
    example the head weights of the label table)."""
    all_present = None
    for h in heads:
        cond = F.col(h).isNotNull()
        all_present = cond if all_present is None else all_present & cond
    usable = scores.where(all_present)
    agreed = resolved_labels(labels, heads, all_or_nothing=True).where(F.col("consistent"))
    truth = agreed.select("image_id", *[F.col(h).alias(f"_y_{h}") for h in heads])
    joined = usable.join(truth, "image_id", "inner")
    parts = F.array(*[F.struct(F.lit(h).alias("head"), F.col(h).alias("p"), F.col(f"_y_{h}").alias("y")) for h in heads])
    long = joined.select("model", F.explode(parts).alias("_e")).select("model", "_e.head", "_e.p", "_e.y")
    p_true = F.try_element_at(F.col("p"), F.col("y") + 1).cast("double")
    per_head = long.groupBy("model", "head").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((argmax("p") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(F.coalesce(p_true, F.lit(0.0)), F.lit(floor)))).alias("loss"))
    weight = F.lit(1.0)
    for h, w in (weights or {}).items():
        weight = F.when(F.col("head") == h, F.lit(float(w))).otherwise(weight)
    total = per_head.groupBy("model").agg(
        F.max(F.when(F.col("head") == heads[0], F.col("rows"))).alias("rows"),
        F.sum(F.col("loss") * weight).alias("loss")).select("model", F.lit("total").alias("head"), "rows",
                                           F.lit(None).cast("double").alias("accuracy"), "loss")
    return per_head.select("model", "head", F.col("rows").cast("bigint"), "accuracy", "loss").unionByName(
        total.select("model", "head", F.col("rows").cast("bigint"), "accuracy", "loss"))


def model_comparison(evaluation: DataFrame, heads=HEADS) -> DataFrame:
    """One row per model: accuracy per head, their mean, total loss, and rank by total loss then model.
    The table has one row per model, so the ranking window is small."""
    g = evaluation.groupBy("model").agg(
        *[F.max(F.when(F.col("head") == h, F.col("accuracy"))).alias(f"{h}_accuracy") for h in heads],
        F.sum(F.when(F.col("head").isin(*heads), F.col("loss"))).alias("total_loss"))
    mean = sum((F.col(f"{h}_accuracy") for h in heads[1:]), F.col(f"{heads[0]}_accuracy")) / len(heads)
    w = Window.orderBy(F.col("total_loss").asc_nulls_last(), F.col("model"))
    return g.select("model", F.row_number().over(w).cast("int").alias("rank"),
                    *[f"{h}_accuracy" for h in heads], mean.alias("mean_accuracy"), "total_loss")


def confusion_counts(scores: DataFrame, labels: DataFrame, heads=HEADS) -> DataFrame:
    """Per (model, head, true class, predicted class): labelled scored images and their share of the
    true class's images.  Uses images whose three score arrays are present and whose label rows all
    agree.  Counting is a partial aggregate, so a class holding a large share of the images is
    combined in each task before the shuffle."""
    all_present = None
    for h in heads:
        cond = F.col(h).isNotNull()
        all_present = cond if all_present is None else all_present & cond
    agreed = resolved_labels(labels, heads, all_or_nothing=True).where(F.col("consistent"))
    truth = agreed.select("image_id", *[F.col(h).alias(f"_y_{h}") for h in heads])
    joined = scores.where(all_present).join(truth, "image_id", "inner")
    parts = F.array(*[F.struct(F.lit(h).alias("head"), F.col(f"_y_{h}").alias("label"), argmax(h).alias("predicted"))
                      for h in heads])
    long = joined.select("model", F.explode(parts).alias("_e")).select("model", "_e.head", "_e.label", "_e.predicted")
    counts = long.groupBy("model", "head", "label", "predicted").agg(F.count(F.lit(1)).alias("images"))
    per_label = Window.partitionBy("model", "head", "label")
    return counts.select("model", "head", F.col("label").cast("int"), F.col("predicted").cast("int"),
                         F.col("images").cast("bigint"),
                         (F.col("images") / F.sum("images").over(per_label)).alias("share"))


def class_recall(scores: DataFrame, labels: DataFrame, weights: dict[str, float] = RECALL_WEIGHTS) -> DataFrame:
    """Models ranked by the mean recall over classes, each head counting by its weight.

    ``scores`` has one row per model and image, ``labels`` one per image with a class for every head.  Only
    images with all arrays and all classes count.  A rare class weighs as much as a common one.
    """
    heads = list(weights)
    whole = scores.dropna(subset=heads).select("model", "image_id", *[argmax(h).alias(f"_{h}") for h in heads])
    pairs = F.array(*[F.struct(F.lit(h).alias("head"), F.col(h).alias("class"), (F.col(h) == F.col(f"_{h}")).alias("hit")) for h in heads])
    rows = whole.join(labels.dropna(subset=heads), "image_id").select("model", F.inline(pairs))
    classes = rows.groupBy("model", "head", "class").agg(F.count("hit").alias("n"), F.avg(F.col("hit").cast("double")).alias("recall"))
    columns = [F.avg(F.when(F.col("head") == h, F.col("recall"))).alias(f"{h}_recall") for h in heads]
    images = F.sum(F.when(F.col("head") == heads[0], F.col("n"))).alias("images")
    score = sum(F.col(f"{h}_recall") * w for h, w in weights.items()) / sum(weights.values())
    ranked = classes.groupBy("model").agg(images, *columns).withColumn("score", score)
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "model"))  # one row per model
    return ranked.select("model", rank.alias("rank"), "images", *[f"{h}_recall" for h in heads], "score")


def blend_models(scores: DataFrame, heads=HEADS) -> DataFrame:
    """Per image and head the class with the highest probability on average over the models that scored
    it, the lowest one of equals: ``(image_id, head, target, models)``, with null if no model did."""
    arrays = F.array(*[F.struct(F.lit(h).alias("head"), F.col(h).cast("array<double>").alias("p")) for h in heads])
    long = scores.select("image_id", F.inline(arrays))
    classes = long.select("image_id", "head", F.posexplode("p").alias("class", "p")) \
        .groupBy("image_id", "head", "class").agg(F.avg("p").alias("p"), F.count("p").alias("models"))
    best = classes.groupBy("image_id", "head").agg(
        F.max(F.struct("p", (-F.col("class")).alias("last"))).alias("best"), F.max("models").cast("int").alias("models"))
    every = long.select("image_id", "head").distinct()
    return every.join(best, ["image_id", "head"], "left") \
        .select("image_id", "head", (-F.col("best.last")).alias("target"), F.coalesce("models", F.lit(0)).alias("models"))


def submission_check(scores: DataFrame, expected: DataFrame, labels: DataFrame, heads=HEADS) -> DataFrame:
    """What is wrong with each model's submission, per ``head``.

    ``scores`` are the cleaned scores of test images, ``expected`` has the ``image_id`` of every image that a
    submission needs.  ``missing`` counts those without a row, ``empty`` those without a class, ``unexpected``
    other images.  ``top_target`` is the most frequent class (ties: the lowest), ``top_share`` its share of all
    answers and ``label_share`` that in ``labels``.  Rows are reduced to one per class before anything is compared.
    """
    wanted = expected.select("image_id").distinct().withColumn("known", F.lit(1))
    parts = F.explode(F.array(*[F.struct(F.lit(h).alias("head"), F.col(h).cast("int").alias("class")) for h in heads]))
    answers = decode_argmax(scores, heads).join(wanted, "image_id", "left").select("model", "known", parts.alias("p"))
    classes = answers.groupBy("model", "p.head", "p.class").agg(F.count(F.lit(1)).alias("n"), F.count("known").alias("found"))
    given = F.col("class").isNotNull()
    top = F.max(F.when(given, F.struct("n", (-F.col("class")).alias("below"))))
    summary = classes.groupBy("model", "head").agg(
        F.sum("found").alias("found"), F.sum(F.when(~given, F.col("found"))).alias("empty"), F.sum(F.col("n") - F.col("found")).alias("unexpected"),
        F.count("class").alias("classes"), top.alias("top"), F.sum(F.when(given, F.col("n"))).alias("answers"))
    shares = labels.select(parts.alias("p")).groupBy("p.head", "p.class").agg(F.count(F.lit(1)).alias("n"))
    shares = shares.select("head", F.col("class").alias("top_target"), (F.col("n") / F.sum("n").over(Window.partitionBy("head"))).alias("label_share"))
    return summary.crossJoin(F.broadcast(wanted.agg(F.count("known").alias("expected")))) \
        .withColumn("top_target", -F.col("top.below")).join(shares, ["head", "top_target"], "left") \
        .select("model", "head", "expected", (F.col("expected") - F.col("found")).alias("missing"), F.coalesce("empty", F.lit(0)).alias("empty"),
                "unexpected", "classes", "top_target", (F.col("top.n") / F.col("answers")).alias("top_share"),
                F.when(F.col("top_target").isNotNull(), F.coalesce("label_share", F.lit(0.0))).alias("label_share"))


def known_characters(labels: DataFrame) -> DataFrame:
    """Each combination of classes in ``labels`` with its most frequent spelling, outer white space left out;
    ties go to the first by code points."""
    spelled = F.regexp_replace("grapheme", r"(?U)^\s+|\s+$", "")
    counts = labels.where("grapheme is not null").groupBy(*HEADS, spelled.alias("grapheme")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*HEADS).agg(F.min(F.struct((-F.col("n")).alias("n"), "grapheme"))["grapheme"].alias("grapheme"))


def read_characters(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """The most probable of the ``known_characters`` for every row of ``scores``: the product of its classes'
    probabilities, ties going to the lowest classes.  Rows with a null array have no character.

    There are at most as many characters as combinations of classes, so they travel with the tasks.  A task
    compares ``CHARACTER_CELLS`` pairs of a row and a character at a time, however many characters there are.
    """
    known = sorted(map(tuple, known_characters(labels).collect()), key=lambda row: row[:3])
    classes = np.array([row[:3] for row in known], dtype=np.int64).reshape(-1, 3)
    block = max(1, min(1024, CHARACTER_CELLS // max(1, len(known))))

    def choose(batches):
        for batch in batches:
            n, arrays = len(batch), [batch.column(h) for h in HEADS]
            best, odds = np.full(n, -1), np.zeros(n)
            whole = np.flatnonzero(np.all([a.is_valid() for a in arrays], axis=0))
            for rows in np.array_split(whole, len(whole) // block + 1):
                if len(rows) and len(known):
                    each = [np.array(a.take(pa.array(rows)).to_pylist(), dtype=np.float64)[:, c] for a, c in zip(arrays, classes.T, strict=True)]
                    product = each[0] * each[1] * each[2]
                    best[rows], odds[rows] = product.argmax(axis=1), product.max(axis=1)
            found = [known[k] if k >= 0 else (None,) * 4 for k in best.tolist()]
            columns = [pa.array([row[k] for row in found], pa.int32() if k < 3 else pa.string()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("image_id"), batch.column("model"), *columns, pa.array(odds, mask=best < 0)],
                                             ["image_id", "model", *HEADS, "grapheme", "probability"])

    schema = f"image_id string, model string, {', '.join(f'{h} int' for h in HEADS)}, grapheme string, probability double"
    return scores.select("image_id", "model", *HEADS).mapInArrow(choose, schema)
