"""Scoring jobs: class decoding, evaluation and comparison of external models, the long submission
table in natural id order, submission CSV files, and fitting one softmax classifier per head.

Each ``*_SQL`` constant states the same result in plain SQL over the input tables (registered as
views under their names); the tests compare the job with it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphkit import HEADS
from glyphkit.operators import image as I
from glyphkit.operators import scoring as S
from glyphkit.operators.labels import resolved_labels
from glyphkit.plans import tables as TB
from glyphkit.session import fresh_dir
from glyphkit.sources.submission import read_submission, write_submission as write_csv, write_submissions_per_model

SUBMISSION_MODEL = "cnn-cnns_per_maxpool=3-dense_layers=2-dense_units=256-maxpool_layers=4"


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return S.clean_scores(TB.scores(spark, root))


def _test_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("image_id").startswith("Test_"))


def decode_argmax(spark: SparkSession, root: str) -> DataFrame:
    """Class per head (first maximum) of every (model, image) with consistent score rows."""
    return S.decode_argmax(_clean(spark, root))


# One row per (model, image_id) whose stored score rows are all identical.
CLEAN_SCORES_SQL = """
SELECT model, image_id, any_value(grapheme_root) AS grapheme_root, any_value(vowel_diacritic) AS vowel_diacritic,
       any_value(consonant_diacritic) AS consonant_diacritic
FROM (SELECT DISTINCT * FROM head_scores)
GROUP BY model, image_id HAVING count(*) = 1
"""


def _argmax_sql(col: str) -> str:
    return f"(list_position({col}, list_max({col})) - 1)::INT"


DECODE_ARGMAX_SQL = f"""
SELECT model, image_id, {_argmax_sql("grapheme_root")} AS grapheme_root,
       {_argmax_sql("vowel_diacritic")} AS vowel_diacritic, {_argmax_sql("consonant_diacritic")} AS consonant_diacritic
FROM ({CLEAN_SCORES_SQL})
"""


def evaluate_heads(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and mean cross-entropy per model and head on labelled training images, with a
    'total' row per model."""
    scores = _clean(spark, root).where(F.col("image_id").startswith("Train_"))
    return S.evaluate_heads(scores, TB.labels(spark, root))


def _eval_head_sql(head: str) -> str:
    return f"""
SELECT model, '{head}' AS head, count(*)::BIGINT AS "rows",
       avg(CASE WHEN {_argmax_sql("s." + head)} = l.{head} THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(greatest(coalesce(s.{head}[l.{head} + 1], 0.0), 1e-7))) AS loss
FROM scored s JOIN agreed l ON s.image_id = l.image_id
GROUP BY model"""


EVALUATE_HEADS_SQL = f"""
WITH scored AS (SELECT * FROM ({CLEAN_SCORES_SQL}) WHERE image_id LIKE 'Train\\_%' ESCAPE '\\'
                  AND grapheme_root IS NOT NULL AND vowel_diacritic IS NOT NULL AND consonant_diacritic IS NOT NULL),
agreed AS (SELECT image_id, min(grapheme_root) AS grapheme_root, min(vowel_diacritic) AS vowel_diacritic,
                  min(consonant_diacritic) AS consonant_diacritic FROM train_labels GROUP BY image_id
           HAVING min(grapheme_root) = max(grapheme_root) AND min(vowel_diacritic) = max(vowel_diacritic)
              AND min(consonant_diacritic) = max(consonant_diacritic)),
per_head AS ({" UNION ALL ".join(_eval_head_sql(h) for h in HEADS)})
SELECT * FROM per_head
UNION ALL
SELECT model, 'total', max(CASE WHEN head = 'grapheme_root' THEN "rows" END), NULL, sum(loss) FROM per_head GROUP BY model
"""


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each true class is predicted as each class, per model and head, on labelled training
    images with consistent score rows; ``share`` is the fraction of the true class's images."""
    scores = _clean(spark, root).where(F.col("image_id").startswith("Train_"))
    return S.confusion_counts(scores, TB.labels(spark, root))


def _confusion_sql(head: str) -> str:
    return f"""
SELECT model, '{head}' AS head, l.{head} AS label, {_argmax_sql("s." + head)} AS predicted
FROM scored s JOIN agreed l ON s.image_id = l.image_id"""


CONFUSION_COUNTS_SQL = f"""
WITH scored AS (SELECT * FROM ({CLEAN_SCORES_SQL}) WHERE image_id LIKE 'Train\\_%' ESCAPE '\\'
                  AND grapheme_root IS NOT NULL AND vowel_diacritic IS NOT NULL AND consonant_diacritic IS NOT NULL),
agreed AS (SELECT image_id, min(grapheme_root) AS grapheme_root, min(vowel_diacritic) AS vowel_diacritic,
                  min(consonant_diacritic) AS consonant_diacritic FROM train_labels GROUP BY image_id
           HAVING min(grapheme_root) = max(grapheme_root) AND min(vowel_diacritic) = max(vowel_diacritic)
              AND min(consonant_diacritic) = max(consonant_diacritic)),
pairs AS ({" UNION ALL ".join(_confusion_sql(h) for h in HEADS)}),
counts AS (SELECT model, head, label, predicted, count(*) AS images FROM pairs GROUP BY ALL)
SELECT model, head, label::INT AS label, predicted, images::BIGINT AS images,
       images / sum(images) OVER (PARTITION BY model, head, label) AS share
FROM counts
"""


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One ranked row per model: accuracy per head, their mean and the total loss."""
    return S.model_comparison(evaluate_heads(spark, root))


MODEL_COMPARISON_SQL = f"""
WITH e AS ({EVALUATE_HEADS_SQL}),
g AS (SELECT model,
             max(CASE WHEN head = 'grapheme_root' THEN accuracy END) AS grapheme_root_accuracy,
             max(CASE WHEN head = 'vowel_diacritic' THEN accuracy END) AS vowel_diacritic_accuracy,
             max(CASE WHEN head = 'consonant_diacritic' THEN accuracy END) AS consonant_diacritic_accuracy,
             sum(CASE WHEN head <> 'total' THEN loss END) AS total_loss
      FROM e GROUP BY model)
SELECT model, row_number() OVER (ORDER BY total_loss NULLS LAST, model)::INT AS rank,
       grapheme_root_accuracy, vowel_diacritic_accuracy, consonant_diacritic_accuracy,
       (grapheme_root_accuracy + vowel_diacritic_accuracy + consonant_diacritic_accuracy) / 3 AS mean_accuracy,
       total_loss
FROM g
"""


def _submission_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.to_submission(S.decode_argmax(_test_rows(_clean(spark, root))))


def to_submission(spark: SparkSession, root: str) -> DataFrame:
    """Three rows per (model, test image): row id '<image_id>_<head>' and the decoded class."""
    return _submission_rows(spark, root).select("model", "row_id", "head_order", "target")


TO_SUBMISSION_SQL = f"""
WITH d AS (SELECT * FROM ({DECODE_ARGMAX_SQL}) WHERE image_id LIKE 'Test\\_%' ESCAPE '\\')
SELECT model, image_id || '_consonant_diacritic' AS row_id, 0 AS head_order, consonant_diacritic AS target FROM d
UNION ALL SELECT model, image_id || '_grapheme_root', 1, grapheme_root FROM d
UNION ALL SELECT model, image_id || '_vowel_diacritic', 2, vowel_diacritic FROM d
"""


def natural_order(spark: SparkSession, root: str) -> DataFrame:
    """Submission rows ranked within each model by the number in the image id, then the row id."""
    return S.natural_order(_submission_rows(spark, root)).select("model", "row_id", "rank")


NATURAL_ORDER_SQL = f"""
SELECT model, row_id,
       row_number() OVER (PARTITION BY model ORDER BY
         CAST(nullif(regexp_extract(row_id, '^[^0-9]*([0-9]+)', 1), '') AS DECIMAL(38, 0)) NULLS LAST, row_id)::INT AS rank
FROM ({TO_SUBMISSION_SQL})
"""


def score_and_submit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one submission CSV (header ``row_id,target``, rows in natural order) per model under
    ``<out_dir>/model=<name>/`` and return the ranked rows.  An image with any null score array has
    no target for any head."""
    out_dir = out_dir or fresh_dir(spark, "submissions")
    scores = _test_rows(_clean(spark, root))
    present = reduce(and_, (F.col(h).isNotNull() for h in HEADS))
    whole = scores.select("model", "image_id", *[F.when(present, F.col(h)).alias(h) for h in HEADS])
    ranked = S.natural_order(S.to_submission(S.decode_argmax(whole)))
    ranked.select("model", "rank", "row_id", "target").write.mode("errorifexists").parquet(f"{out_dir}/ranked")
    stored = spark.read.parquet(f"{out_dir}/ranked")
    write_submissions_per_model(stored, f"{out_dir}/csv")
    return stored


SCORE_AND_SUBMIT_SQL = f"""
WITH t AS (SELECT *, regexp_extract(row_id, '^(Test_[^_]*)', 1) AS image_id FROM ({TO_SUBMISSION_SQL})),
partly AS (SELECT model, image_id FROM t GROUP BY ALL HAVING count(target) < 3)
SELECT n.model, n.rank, n.row_id, CASE WHEN p.model IS NULL THEN t.target END AS target
FROM ({NATURAL_ORDER_SQL}) n JOIN t ON n.model = t.model AND n.row_id = t.row_id
LEFT JOIN partly p ON p.model = t.model AND p.image_id = t.image_id
"""


def write_submission(spark: SparkSession, root: str, out_dir: str | None = None,
                     model: str = SUBMISSION_MODEL) -> DataFrame:
    """Write the submission of one model (test images whose three score arrays are present) as a
    single CSV file in natural order, and return it read back with its line ranks."""
    out_dir = out_dir or fresh_dir(spark, "submission")
    present = F.col("grapheme_root").isNotNull() & F.col("vowel_diacritic").isNotNull() \
        & F.col("consonant_diacritic").isNotNull()
    scores = _test_rows(S.clean_scores(TB.scores(spark, root).where(F.col("model") == model))).where(present)
    rows = S.to_submission(S.decode_argmax(scores)).select("model", "row_id", "target")
    ranked = S.natural_order(rows, by=["model"])
    write_csv(ranked, f"{out_dir}/csv")
    back = read_submission(spark, f"{out_dir}/csv")
    return back.select("rank", "row_id", "target")


WRITE_SUBMISSION_SQL = f"""
WITH s AS (SELECT * FROM ({CLEAN_SCORES_SQL})
           WHERE model = '{SUBMISSION_MODEL}' AND image_id LIKE 'Test\\_%' ESCAPE '\\'
             AND grapheme_root IS NOT NULL AND vowel_diacritic IS NOT NULL AND consonant_diacritic IS NOT NULL),
d AS (SELECT image_id, {_argmax_sql("grapheme_root")} AS grapheme_root, {_argmax_sql("vowel_diacritic")} AS vowel_diacritic,
             {_argmax_sql("consonant_diacritic")} AS consonant_diacritic FROM s),
r AS (SELECT DISTINCT * FROM (
        SELECT image_id || '_consonant_diacritic' AS row_id, consonant_diacritic AS target FROM d
        UNION ALL SELECT image_id || '_grapheme_root', grapheme_root FROM d
        UNION ALL SELECT image_id || '_vowel_diacritic', vowel_diacritic FROM d))
SELECT row_number() OVER (ORDER BY CAST(nullif(regexp_extract(row_id, '^[^0-9]*([0-9]+)', 1), '') AS DECIMAL(38, 0))
                          NULLS LAST, row_id, target)::INT AS rank, row_id, target
FROM r
"""


def fit_heads(spark: SparkSession, root: str, out_dir: str | None = None, max_iter: int = 30,
              reg: float = 1e-3) -> DataFrame:
    """Fit one multinomial logistic regression per head on standard-prepared training images of
    shards 1-3, validate on shard 0, save the models under ``<out_dir>/models/<head>`` and check that
    the reloaded models predict the same classes.  The labelled features are written once to
    ``<out_dir>/features`` so every head's iterations read the same stored rows."""
    from glyphkit.operators import models as M

    out_dir = out_dir or fresh_dir(spark, "head_models")
    images = TB.packed(spark, root, TB.TRAIN_SHARDS, I.standard_steps())
    M.labelled_features(images, TB.labels(spark, root), steps=[]).write.mode("errorifexists").parquet(f"{out_dir}/features")
    return M.fit_heads(spark, spark.read.parquet(f"{out_dir}/features"), out_dir, max_iter=max_iter, reg=reg)


def score_batches(spark: SparkSession, root: str, out_dir: str | None = None, max_iter: int = 30) -> DataFrame:
    """Probabilities per head for every distinct test image from softmax classifiers fitted on all
    labelled training images (saved under ``<out_dir>/models``), written as a score table in the
    layout of ``head_scores`` and returned from it."""
    from glyphkit.operators import models as M

    out_dir = out_dir or fresh_dir(spark, "scores")
    images = TB.packed(spark, root, TB.TRAIN_SHARDS, I.standard_steps())
    train = M.labelled_features(images, TB.labels(spark, root), valid_shards=(), steps=[])
    train.write.mode("errorifexists").parquet(f"{out_dir}/features")
    test = M.prepared_features(TB.packed(spark, root, TB.TEST_TABLES, I.standard_steps()), steps=[])
    scored = M.score_images(spark, spark.read.parquet(f"{out_dir}/features"), test, out_dir, max_iter=max_iter)
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def submit_with_model(spark: SparkSession, root: str, model: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """One submission CSV for the raw test images from a softmax model of the user's own.

    ``model`` has a row per head: ``head``, ``bias`` and ``weights`` for the prepared image; without it the
    table ``softmax_models`` is taken.  Damaged images and ids with differing pictures keep their rows, without
    a target.  The CSV is written under ``<out_dir>/csv``, the ranked rows that are returned beside it."""
    from glyphkit.operators import models as M

    out_dir = out_dir or fresh_dir(spark, "submission")
    given = {r["head"]: (r["bias"], r["weights"]) for r in (model or TB.table(spark, root, "softmax_models")).collect()}
    if missing := set(HEADS) - set(given):
        raise ValueError(f"the model has no head {', '.join(sorted(missing))}")
    images = TB.packed(spark, root, TB.TEST_TABLES, I.standard_steps(normalize_out=False))
    classes = M.classify(images, given).withColumn("model", F.lit("given"))
    S.natural_order(S.to_submission(classes)).select("rank", "row_id", "target").write.parquet(f"{out_dir}/ranked")
    stored = spark.read.parquet(f"{out_dir}/ranked")
    write_csv(stored, f"{out_dir}/csv")
    return stored


def recall_score(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked by class-averaged recall on labelled training images, the root head counting double."""
    truth = resolved_labels(TB.labels(spark, root), HEADS, all_or_nothing=True)
    return S.class_recall(_clean(spark, root).where(F.col("image_id").startswith("Train_")), truth)


def ensemble_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One submission CSV for the test images from the averaged probabilities of all models."""
    out_dir = out_dir or fresh_dir(spark, "ensemble")
    blended = S.blend_models(_test_rows(_clean(spark, root)))
    rows = blended.select(F.lit(0).alias("all"), F.concat_ws("_", "image_id", "head").alias("row_id"), "target", "models")
    S.natural_order(rows, by=["all"]).drop("all").write.parquet(f"{out_dir}/ranked")
    stored = spark.read.parquet(f"{out_dir}/ranked")
    write_csv(stored, f"{out_dir}/csv")
    return stored.select("rank", "row_id", "target", "models")


def submission_check(spark: SparkSession, root: str) -> DataFrame:
    """Per model and head, what to look at before uploading: lost, unknown and empty images, and a head that
    answers almost always the same.  A model without test scores has all images missing."""
    scores, tests = TB.scores(spark, root), TB.image_ids(spark, root, TB.TEST_TABLES)
    found = S.submission_check(_test_rows(_clean(spark, root)), tests, TB.labels(spark, root))
    every = scores.select("model").distinct().select("model", F.explode(F.array(*map(F.lit, HEADS))).alias("head"))
    expected = tests.agg(F.count_distinct("image_id").alias("expected"))
    filled = every.crossJoin(F.broadcast(expected)).join(found.drop("expected"), ["model", "head"], "left")
    none = {c: 0 for c in ("empty", "unexpected", "classes")}
    return filled.withColumn("missing", F.coalesce("missing", "expected")).fillna(none).select(found.columns)


def read_graphemes(spark: SparkSession, root: str) -> DataFrame:
    """The written character of every scored image: the most probable one that the labels know."""
    return S.read_characters(TB.scores(spark, root), TB.labels(spark, root))
