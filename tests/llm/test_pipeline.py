import os

import corpus_pipeline


def test_stages_hand_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert docs.filter("doc_id IS NULL").count() == 0
        if name != "source mixing":
            assert 0.5 * before < docs.count() <= before
            before = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count()
    assert {"doc_id", "n_tokens", "ids"} <= set(last.columns)
