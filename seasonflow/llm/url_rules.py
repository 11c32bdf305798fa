"""URL filtering by a short rule list and by association rules mined from labelled URLs.

A listed rule names a host and the start of a path; the longest rule that fits
decides. The labelled pages that the list does not cover are examples from which
FP-growth mines the combinations of URL tokens that go with a verdict. Tokens that
stand on the same pages, such as the levels of one deep folder, say the same, so they
are mined as one item. Combinations with
enough examples and confidence judge the other pages that the list leaves open. An
inverted index finds the combinations of a page: each stands under its rarest
token, so a page meets few candidates, which are then compared in full.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.tables import materialise, read_table

#: Host and start of path, with the verdict on what they fit.
LISTED = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of its length, text and verdict; null if none does."""
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(
                F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")
            ),
        )
        for name, start, verdict in rules
    ]
    return F.array_max(F.array(*fitting))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct labels of the host and segments of the path, marked by where they stand."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.endswith(":")))


def token_items(labelled: DataFrame, min_pages: int) -> DataFrame:
    """(token, item) for each token on ``min_pages`` labelled pages; tokens on exactly the same pages share an item.

    Page sets are compared by their size and two sums of hashes.
    """
    tokens = labelled.select("page_id", F.explode("tokens").alias("token"))
    sums = [F.sum(F.xxhash64(F.lit(side), "page_id").cast("decimal(20,0)")).alias(f"sum_{side}") for side in "ab"]
    sets = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), *sums).filter(F.col("n") >= min_pages)
    same = ["n", "sum_a", "sum_b"]
    return sets.join(sets.groupBy(*same).agg(F.min("token").alias("item")), same).select("token", "item")


def mine_rules(labelled: DataFrame, min_pages: int, min_confidence: float) -> DataFrame:
    """Association rules (tokens, verdict, confidence) that ``min_pages`` rows of tokens and verdict bear out."""
    mark = "verdict:"
    # Half a page less, so that rounding the share back to a count cannot ask for one more.
    min_support = min(1.0, (min_pages - 0.5) / max(1, labelled.count()))
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(mark), "verdict"))).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (
        model.associationRules.withColumn("then", F.col("consequent")[0])
        .filter(F.col("then").startswith(mark))
        .select(
            F.col("antecedent").alias("if"), F.expr(f"substring(then, {len(mark) + 1})").alias("then"), "confidence"
        )
    )


def _items(pages: DataFrame, names: DataFrame) -> DataFrame:
    """The pages with ``tokens`` replaced by their items; pages without any are left out."""
    others = [c for c in pages.columns if c in ("page_id", "verdict")]
    named = pages.select(*others, F.explode("tokens").alias("token")).join(names, "token")
    return named.groupBy(*others).agg(F.collect_set("item").alias("tokens"))


def mined_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per page_id the verdict of its most confident rule; longer combinations win ties, then ``allow``."""
    tokens = pages.select("page_id", "tokens", F.explode("tokens").alias("token"))
    by_token = rules.withColumn("token", F.explode("if"))
    common = tokens.join(by_token.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    index = (
        by_token.join(common, "token")
        .groupBy("if", "then", "confidence")
        .agg(F.min(F.struct("count", "token")).alias("rarest"))
        .select("if", "then", "confidence", F.col("rarest.token").alias("token"))
    )
    best = F.max(F.struct("confidence", F.size("if").alias("length"), (F.col("then") == "allow").alias("allow"), "then"))
    return (
        tokens.join(index, "token")
        .filter(F.size(F.array_except("if", "tokens")) == 0)
        .groupBy("page_id")
        .agg(best.alias("best"))
        .select(F.col("page_id").alias("judged_id"), F.col("best.then").alias("mined"))
    )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: tuple[tuple[str, str, str], ...] = LISTED,
    min_pages: int = 20,
    min_confidence: float = 0.95,
) -> DataFrame:
    """page_id, host, path, the listed ``rule`` that fits (else null) and the ``verdict`` on every page.

    ``labels`` holds page_id and verdict (``allow`` or ``block``) of known
    pages. A mined rule needs ``min_pages`` of them, however many there are in
    all. Pages that neither the list nor a mined rule covers are allowed. A null URL has an empty host
    and path. Rows that share an id are judged by their own URL under the list
    and together by the mined rules.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    parts = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    parts = materialise(parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "url-tokens")
    known = labels.dropna().groupBy("page_id").agg(F.min("verdict").alias("known")).withColumnRenamed("page_id", "known_id")
    labelled = (
        parts.filter("listed IS NULL")
        .join(known, F.col("page_id") == F.col("known_id"))
        .select("page_id", "tokens", F.col("known").alias("verdict"))
    )
    labelled = materialise(labelled, "labelled-urls")
    result = parts.select("page_id", "host", "path", F.col("listed.rule").alias("rule"), "listed")
    if labelled.isEmpty():
        return result.withColumn("verdict", F.coalesce("listed.verdict", F.lit("allow"))).drop("listed")
    names = materialise(token_items(labelled, min_pages), "url-items")
    mined = mined_verdicts(_items(parts.filter("listed IS NULL"), names), mine_rules(_items(labelled, names), min_pages, min_confidence))
    verdict = F.coalesce("listed.verdict", "mined", F.lit("allow"))
    return (
        result.join(mined, F.col("page_id") == F.col("judged_id"), "left")
        .select("page_id", "host", "path", "rule", verdict.alias("verdict"))
    )


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page.

    A page's path ends in the id of the document that it shows; pages of
    documents labelled as poor are examples of what to block.
    """
    pages = read_table(spark, data_dir, "pages")
    shown = F.regexp_extract(url_path("url"), r"/([0-9]{1,18})[^/]*/?$", 1).try_cast("long")
    verdict = F.when(F.col("quality") == 0, "block").when(F.col("quality") == 1, "allow")
    labels = read_table(spark, data_dir, "labels").select("doc_id", verdict.alias("verdict"))
    return filter_urls(pages, pages.select("page_id", shown.alias("doc_id")).join(labels, "doc_id").drop("doc_id"))
