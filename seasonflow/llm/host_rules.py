"""Quality rules judged by host.

Each document is measured once: length, symbols, repeated lines and repeated
passages. Failures are then counted by host. A host with few documents says
little about itself, so its failure rate is shrunk towards the others' by a
beta prior whose mean and spread are estimated from all hosts. Documents of a
host whose shrunk rate is too high are dropped along with those that fail by
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.tables import materialise, read_table
from seasonflow.llm.words import WORD, text_words

#: Words in a window; windows found twice in a text count as repeated.
WINDOW = 5
SYMBOLS = "[#*$%&|<>]+"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the measures of the text; a null text measures 0 throughout.

    ``n_repeat_words`` counts the words that lie in a window found twice or
    more. Windows are compared by 64-bit hashes. Only texts that repeat a
    window have their windows sorted, each by hash and position, so neighbours
    show the repeats and long texts cost no more than a sort.
    """
    last = F.col("n_words") - WINDOW
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    no_windows = F.array().cast("array<bigint>")
    counted = docs.select(
        "doc_id", F.col(host).alias("host"), text.alias("text"), text_words("text").alias("words"), lines.alias("lines")
    ).select(
        "doc_id",
        "host",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
    )
    measures = ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines"]
    hashed = F.when(last >= 0, F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: window(i.cast("int"))))
    windows = counted.select(*measures, F.coalesce(hashed, no_windows).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("at"))))
    same = lambda e, i: (e.x == F.get("by_hash", i - 1).x) | (e.x == F.get("by_hash", i + 1).x)
    found = windows.select(*measures, F.when(repeats, by_hash).alias("by_hash")).select(
        *measures, F.sort_array(F.filter("by_hash", lambda e, i: F.coalesce(same(e, i), F.lit(False))).at).alias("at")
    )
    step = lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - p, F.lit(WINDOW))).cast("long")
    return found.select(*measures, F.coalesce(_sum(F.transform("at", step)), F.lit(0)).alias("n_repeat_words"))


def host_verdicts(judged: DataFrame, max_host_rate: float) -> DataFrame:
    """Per host: documents, failures, failure rate shrunk by the beta prior, and whether the host is kept."""
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("fails").cast("long")).alias("host_failures")
    )
    rate = F.col("host_failures") / F.col("host_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"))
    # Moments of a beta distribution. With no spread every host has the mean rate and any strength does.
    strength = F.greatest(F.lit(1.0), F.coalesce(F.try_divide(F.expr("mean * (1 - mean)"), "spread") - 1, F.lit(1.0)))
    shrunk = (F.col("host_failures") + F.col("mean") * F.col("strength")) / (F.col("host_docs") + F.col("strength"))
    return (
        hosts.join(F.broadcast(prior.select("mean", strength.alias("strength"))))  # one row
        .withColumn("host_rate", shrunk)
        .withColumn("host_kept", F.col("host_rate") <= max_host_rate)
        .select("host", "host_docs", "host_failures", "host_rate", "host_kept")
    )


def judge_by_host(docs: DataFrame, host: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """Every document's measures, its own failures, its host's rate and the verdict ``kept``.

    A document fails by itself (``base_failed``) with under 10 words or over
    20 % of its words in repeated windows. For the host's rate, over 10 %
    symbols or over 30 % repeated lines count as failures too. Documents
    without a host share one. An empty table gives no rows.
    """
    symbols, lines = F.expr("10 * n_symbols > word_chars"), F.expr("10 * n_dup_lines > 3 * n_lines")
    judged = (
        measured(docs, host)
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
        .withColumn("fails", F.col("base_failed") | symbols | lines)
    )
    judged = materialise(judged, "measured-documents")
    hosts = host_verdicts(judged, max_host_rate).withColumnRenamed("host", "named")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("named")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"),
        "host",
        "host_rate",
    )


def documents_by_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host-level verdict on every document; its source is its host."""
    return judge_by_host(read_table(spark, data_dir, "documents"))
