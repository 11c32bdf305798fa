import os

from seasonflow.llm.quality import _spread, classify, keep_good


def test_accuracy_on_documents_the_training_never_saw(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    known, unseen = labels.filter("doc_id % 4 <> 0"), labels.filter("doc_id % 4 = 0")
    judged = {r.doc_id: r.kept for r in classify(docs, known).collect()}
    assert len(judged) == docs.count()
    good, poor = ([judged[r.doc_id] for r in unseen.collect() if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good)
    assert sum(poor) <= 0.1 * len(poor)


def test_nothing_is_rejected_without_labels(spark, documents):
    docs = documents((1, "some text"), (2, None), (2, ""), (None, "#### ****"))
    none = spark.createDataFrame([(1, None), (None, 0), (2, 1)], "doc_id long, quality int")
    assert [(r.quality, r.kept) for r in classify(docs, none).collect()] == [(None, True)] * 4
    assert keep_good(docs, none).count() == 4
    assert classify(docs.filter("false"), none).count() == 0


def test_rare_sources_teach_with_all_they_have(documents):
    rows = documents(*[(i, "x", "common" if i > 30 else "rare") for i in range(4000)])
    got = {r.source: r["count"] for r in _spread(rows, 400).groupBy("source").count().collect()}
    assert got["rare"] == 31 and 120 < got["common"] < 300
