"""Quality of documents: a text classifier, combined with what is known of their site and section.

The classifier gives each document a probability of being good.  Sites and sections have rates of their own,
estimated from all their documents and shrunk towards the rate above them: a section towards its site, a
site towards all documents.  How strongly follows from how much the rates differ.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphkit.llm.sql import plain_words, text_of
from glyphkit.session import ensure_checkpoint_dir

#: Labelled documents that the classifier is fitted on, at most.
MOST_LABELLED = 20_000
#: Labelled texts that a word has to occur in to count.  There is no limit on the number of words.
LEAST_TEXTS = 10


def features(text: Column) -> Column:
    """Each word in lower case, and signs of the text's shape: the shares of capitals, of symbols and of words
    that repeat the one before, each as one of a few levels."""
    length = F.greatest(F.length(text), F.lit(1))

    def level(name: str, count: Column) -> Column:
        share = F.least(F.ceil(F.log2(1 + 256 * count / length)), F.lit(8))
        return F.concat(F.lit(f"#{name}="), share.cast("int").cast("string"))

    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    symbols = F.length(F.regexp_replace(text, r"[^!#$%&*+<=>@\\^_`{|}~]+", ""))
    # One match per repeated word: Java matches a group that repeats by recursion, which overflows on long runs.
    repeats = length - F.length(F.regexp_replace(text, r"(?<!\S)(\S++)\s++(?=\1(?!\S))", ""))
    shape = F.array(level("capitals", capitals), level("symbols", symbols), level("repeats", repeats))
    return F.concat(shape, plain_words(text))


def fit_classifier(labelled: DataFrame, most: int = MOST_LABELLED, seed: int = 5) -> PipelineModel | None:
    """A logistic model of ``good`` (0 or 1) from the words that occur in ``text``, fitted on at most about
    ``most`` rows.  None if the rows are not of both kinds."""
    known = labelled.where("good is not null and text is not null")
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, most / sum(counts.values()))
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    # Each step of the fit has a task per partition, so their number follows the cores, not the size of the input.
    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    rows = known.repartition(tasks).select(F.col("good").cast("double").alias("good"), features(F.col("text")).alias("words")).persist()
    words = CountVectorizer(inputCol="words", outputCol="features", binary=True, minDF=float(LEAST_TEXTS), vocabSize=(1 << 31) - 1)
    logistic = LogisticRegression(labelCol="good", regParam=0.0001, elasticNetParam=1.0, maxIter=60, standardization=False)
    model = Pipeline(stages=[words, logistic]).fit(rows)
    rows.unpersist()
    return model


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _with_rate(rows: DataFrame, by: list[str], above: Column, name: str) -> DataFrame:
    """Add the rate of each group of ``by`` without the row itself, shrunk towards the rate ``above``."""
    groups = rows.groupBy(*by).agg(F.count("p").alias("n"), F.sum("p").alias("total"), F.avg(above).alias("prior")).checkpoint()
    # By moments: what group means differ beyond chance tells how many documents the prior counts for.
    chance = F.sum(F.col("prior") * (1 - F.col("prior")))
    spread = F.sum(F.col("n") * (F.col("total") / F.col("n") - F.col("prior")) ** 2) - chance
    between, within = groups.where("n > 0").agg(spread / F.sum("n"), chance / F.count("n")).first()
    strength = min(max((within or 0) / between, 1.0), 1e6) if between and between > 0 else 1e6
    same = F.lit(True)
    for key in by:
        same &= F.col(f"r.{key}").eqNullSafe(F.col(f"g.{key}"))
    rate = (F.col("total") - F.col("p") + strength * above) / (F.col("n") - 1 + strength)
    return rows.alias("r").join(groups.alias("g"), same).select("r.*", rate.alias(name))


def quality(docs: DataFrame, labelled: DataFrame, site: str = "source", section: str = "lang", least: float = 0.7) -> DataFrame:
    """``(doc_id, text_code, text_good, site_good, section_good, good, kept)`` for every row of ``docs``
    (``doc_id``, ``text``, and the columns named by ``site`` and ``section``).

    ``labelled`` (``doc_id``, ``text``, ``good``) trains the classifier.  ``text_good`` is its probability,
    ``good`` the one that also counts site and section, ``kept`` whether that is at least ``least``.  Null
    sites and sections are groups like any other, null texts count as empty.  Without labels of both kinds
    nothing is known against a document and all are kept.  ``text_code`` is a digest that tells texts with
    repeated ids apart.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    model = fit_classifier(labelled)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_code"), F.col(site).cast("string").alias("site"),
                       F.col(section).cast("string").alias("section"), features(text_of()).alias("words"))
    if model is None:
        one = F.lit(1.0)
        return rows.select("doc_id", "text_code", one.alias("text_good"), one.alias("site_good"), one.alias("section_good"),
                           one.alias("good"), F.lit(True).alias("kept"))
    scored = model.transform(rows).select("doc_id", "text_code", "site", "section", vector_to_array("probability")[1].alias("p")).checkpoint()
    overall = F.lit(scored.agg(F.avg("p")).first()[0] or 0.5)
    placed = _with_rate(scored, ["site"], overall, "site_good")
    placed = _with_rate(placed, ["site", "section"], F.col("site_good"), "section_good")
    good = 1 / (1 + F.exp(-(_logit(F.col("p")) + _logit(F.col("section_good")) - _logit(overall))))
    return placed.select("doc_id", "text_code", F.col("p").alias("text_good"), "site_good", "section_good", good.alias("good")) \
        .withColumn("kept", F.col("good") >= least)


def good_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that have a label, with ``good``: 1 for those of good quality that are not toxic, else 0.
    Where labels of a document disagree, the worst counts."""
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0).when(F.col("quality") == 1, 1)
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    return docs.select("doc_id", "text").join(known, "doc_id")
