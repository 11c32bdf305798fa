"""From a table of documents to token ids for training a language model.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept. Its result is written as Parquet and read back, so a lost executor or a
stopped job costs one stage at most. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.bpe import encode_documents
from seasonflow.llm.line_dedup import drop_repeated_lines
from seasonflow.llm.mixing import mix_sources
from seasonflow.llm.near_duplicates import keep_one_of_each
from seasonflow.llm.quality import keep_good
from seasonflow.llm.tables import materialise, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the co-trained classifier rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a document of smaller id holds; the stated length follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw every source up to its target; a document appears once for each draw."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and decoded text, with the vocabulary in the folder TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_lines_seen_before),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
