"""Quality classification by co-training two views of a document.

One logistic regression sees what the text is like, another what is known about
the document: source, language, stated length. Both start from the labelled
documents. In every round each view judges all unlabelled documents, and the other
view learns from those that it is sure about. A last regression on
labelled documents that neither view was trained on weighs and calibrates the
two, and its probability scores all documents.

The text is read once, to measure it. A fit takes at most ``MAX_LABELLED`` labelled
documents, picked by a hash of the id, and about ``MAX_TAUGHT`` that the other view
labelled, as many from each source; judging and scoring cover every document.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.tables import materialise, read_table
from seasonflow.llm.words import text_words

MAX_LABELLED, MAX_TAUGHT = 20_000, 20_000
ROUNDS = 2
#: A view labels a document only if it is at least this sure.
SURE = 0.97
#: Share of the labelled documents, in tenths, that only the last regression sees.
HELD_OUT_TENTHS = 3

TEXT_VIEW = ("symbols", "capitals", "marks", "digits", "distinct", "word_chars", "line_chars", "length")
PAGE_VIEW = ("source", "lang", "stated_length")


def _share(text: Column, pattern: str) -> Column:
    """The share of a text's characters that match."""
    left = F.length(F.regexp_replace(text, pattern, ""))
    return F.coalesce(F.try_divide(F.length(text) - left, F.length(text)), F.lit(0.0))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the columns of both views; a null text measures as an empty one."""
    texts = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double")).alias("stated_length"),
        F.coalesce("text", F.lit("")).alias("text"),
        text_words("text").alias("words"),
    )
    text, words = F.col("text"), F.size("words")
    per_word = lambda value: F.coalesce(F.try_divide(value, words), F.lit(0.0))
    lines = F.size(F.split("text", "\n"))
    return texts.select(
        "doc_id",
        *PAGE_VIEW,
        _share(text, r"[#*$%&|<>{}\\^~=+]+").alias("symbols"),
        _share(text, r"\p{Lu}+").alias("capitals"),
        _share(text, r"[!?.,;:]+").alias("marks"),
        _share(text, r"[0-9]+").alias("digits"),
        per_word(F.size(F.array_distinct("words"))).alias("distinct"),
        F.least(per_word(F.length("text")), F.lit(50.0)).alias("word_chars"),
        F.log1p(F.length("text") / lines).alias("line_chars"),
        F.log1p(words.cast("double")).alias("length"),
    )


def _view(features: str) -> Pipeline:
    if features == "text":
        gather = VectorAssembler(inputCols=list(TEXT_VIEW), outputCol="features")
    else:
        gather = FeatureHasher(inputCols=list(PAGE_VIEW), outputCol="features", numFeatures=1024)
    learner = LogisticRegression(
        featuresCol="features", labelCol="label", probabilityCol="sure", rawPredictionCol="raw", regParam=0.001, maxIter=40
    )
    return Pipeline(stages=[gather, learner])


def _scored(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the view's log-odds, limited so that no view can drown the other."""
    odds = F.greatest(F.lit(-20.0), F.least(F.lit(20.0), vector_to_array("raw")[1]))
    return model.transform(rows).withColumn(name, odds).drop("features", "raw", "sure", "prediction")


def _spread(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, an equal number from each source; a source with fewer gives all it has."""
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("of_source"))
    each = most / max(1, counts.count())
    draw = F.pmod(F.xxhash64(F.lit("taught"), "doc_id"), F.lit(1 << 40)) / (1 << 40)
    return rows.join(counts, "source").filter(draw * F.col("of_source") < each).select(rows.columns)


def co_train(labelled: DataFrame, others: DataFrame, rounds: int) -> tuple[PipelineModel, PipelineModel]:
    """The text view and the page view after the given rounds of teaching each other about the ``others``."""
    bar = F.log(F.lit(SURE / (1 - SURE)))

    def taught_by(view: PipelineModel) -> DataFrame:
        sure = _scored(view, others, "odds").filter(F.abs("odds") >= bar)
        sure = sure.withColumn("label", (F.col("odds") > 0).cast("double")).select(labelled.columns)
        return labelled.unionByName(materialise(_spread(sure, MAX_TAUGHT), "taught-documents"))

    text, page = _view("text").fit(labelled), _view("page").fit(labelled)
    for _ in range(rounds):
        by_text, by_page = taught_by(text), taught_by(page)
        text, page = _view("text").fit(by_page), _view("page").fit(by_text)
    return text, page


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, quality (probability that the document is good) and ``kept``, one row per row of ``docs``.

    ``labels`` holds doc_id and quality (1 good, 0 poor); rows with nulls are
    left out. Where the labels lack good or poor documents to learn from, the
    quality is null and everything is kept.
    """
    rows = materialise(measured(docs), "document-measures")
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    joined = rows.join(known, "doc_id", "left")
    picked = lambda wanted, most: wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    labelled = materialise(picked(joined.filter("label IN (0, 1)"), MAX_LABELLED), "labelled-measures")
    others = joined.filter("label IS NULL").drop("label")
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(10)) < HELD_OUT_TENTHS
    folds = labelled.groupBy(held_out).agg(F.countDistinct("label").alias("kinds")).filter("kinds = 2").count()
    if folds < 2:
        return rows.select("doc_id", F.lit(None).cast("double").alias("quality"), F.lit(True).alias("kept"))
    text, page = co_train(labelled.filter(~held_out), others, ROUNDS)
    both = lambda df: _scored(page, _scored(text, df, "text_odds"), "page_odds")
    gather = VectorAssembler(inputCols=["text_odds", "page_odds"], outputCol="features")
    weigh = LogisticRegression(regParam=0.001, maxIter=40).fit(gather.transform(both(labelled.filter(held_out))))
    scored = weigh.transform(gather.transform(both(rows)))
    quality = vector_to_array("probability")[1]
    return scored.select("doc_id", quality.alias("quality"), (quality >= threshold).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps.

    If rows share an id and one of them is rejected, all are. Rows without an id stay.
    """
    poor = classify(docs, labels).filter(~F.col("kept")).select(F.col("doc_id").alias("_poor_id")).distinct()
    return docs.join(poor, F.col("doc_id") == F.col("_poor_id"), "left_anti")


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document and whether it is kept."""
    return classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
