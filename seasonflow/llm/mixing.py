"""Mixing sources to target weights with a multivariate hypergeometric splitting tree.

Every source is cut into blocks of about equal size by a hash of ``doc_id``. A
source's target fixes how many of its blocks the mixture draws: whole passes
over the source, then a prefix of its permuted blocks, the last one in part. If
that leaves room, documents of the next blocks that still fit join the last one.
These exact quotas enter the root of a binary tree over the output shards. At
each node half of the blocks, drawn without replacement over all sources, go
left and the others right, so the shards' counts follow the multivariate
hypergeometric distribution and still add up to the quotas. Each shard then
takes the next blocks of each source's permutation, disjoint from all others,
and shuffles its documents locally.

Only sizes and block counts take part in the planning; no text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.llm.tables import materialise, read_table
from seasonflow.llm.words import word_count

#: A block that is drawn in part takes documents at random up to this share of what it has to give, then
#: in some rounds the largest that still fit, so the words come out close to the target.
RANDOM_SHARE, FILL_ROUNDS = 0.8, 6


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Each source's number, size and target in words.

    The sources, by code point with null last, carry the ``weights`` in turn
    and divide ``share`` times all words. A target stops at ``max_repeats``
    times its source; the excess goes to the others by weight. The level at
    which this settles is the largest of (what is left / weights still open)
    over the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    all_words = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.lit(list(weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("level", (all_words - before) / still_open)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_no", "source_size", "target")
    )


def _left_share(quotas: Column, seed: int, level: int, node: Column) -> Column:
    """How many blocks of each source go left: half of the node's blocks, drawn without replacement."""

    def draw(state: Column, blocks: Column) -> Column:
        def step(hits: Column, i: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), node, F.size(state.left), i), F.lit(1 << 52))
            return hits + (chance / F.lit(float(1 << 52)) * (state.total - i + 1) < state.wanted - hits).cast("long")

        taken = F.when(blocks > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), blocks), F.lit(0).cast("long"), step))
        taken = F.coalesce(taken, F.lit(0).cast("long"))
        return F.struct(
            (state.total - blocks).alias("total"),
            (state.wanted - taken).alias("wanted"),
            F.concat(state.left, F.array(taken)).alias("left"),
        )

    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(
        total.alias("total"),
        F.floor(total / 2).cast("long").alias("wanted"),
        F.array().cast("array<bigint>").alias("left"),
    )
    return F.aggregate(quotas, start, draw, lambda state: state.left)


def shard_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Divide (source_no, quota) rows among 2**depth shards: rows (shard, source_no, first, count).

    ``first`` counts the source's blocks in the shards before.
    """
    tree = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "quota"))).alias("sources")).select(
        F.lit(0).cast("long").alias("node"), F.col("sources.source_no").alias("ids"), F.col("sources.quota").alias("n")
    )
    for level in range(depth):
        if level and level % 4 == 0:
            tree = tree.repartition("node")
        halves = tree.withColumn("left", _left_share(F.col("n"), seed, level, F.col("node")))
        right = F.zip_with("n", "left", lambda n, left: n - left)
        tree = halves.select(
            "ids",
            F.explode(
                F.array(
                    F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("n")),
                    F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("n")),
                )
            ).alias("half"),
        ).select("half.node", "ids", "half.n")
    leaves = tree.select(F.col("node").alias("shard"), F.explode(F.arrays_zip("ids", "n")).alias("x"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return leaves.select("shard", F.col("x.ids").alias("source_no"), F.col("x.n").alias("count")).withColumn(
        "first", F.coalesce(F.sum("count").over(earlier), F.lit(0))
    )


def _fill(edge: DataFrame) -> DataFrame:
    """Choose documents of blocks drawn in part, as long as they fit into the block's ``room``."""
    block = Window.partitionBy("source_no", "block")
    at_random = block.orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    edge = edge.withColumn("picked", F.sum("size").over(at_random) <= RANDOM_SHARE * F.col("room"))
    in_order = block.orderBy(F.desc("size"), "order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(FILL_ROUNDS):
        used = F.coalesce(F.sum(F.when(F.col("picked"), F.col("size"))).over(block), F.lit(0))
        edge = edge.withColumn("gap", F.col("room") - used)
        fits = ~F.col("picked") & (F.col("size") <= F.col("gap"))
        running = F.sum(F.when(fits, F.col("size"))).over(in_order)
        edge = edge.withColumn("picked", F.col("picked") | (fits & (running <= F.col("gap"))))
    return edge.drop("gap")


def _top_up(rest: DataFrame, gaps: DataFrame) -> DataFrame:
    """Choose documents from one block after the other until none that is left fits into its source's ``gap``."""
    chosen = None
    while True:
        fitting = rest.join(F.broadcast(gaps), "source_no").filter("size <= gap")
        if chosen is not None:
            fitting = fitting.join(chosen, ["source_no", "block", "doc_id"], "left_anti")
        following = fitting.groupBy("source_no").agg(F.min("position").alias("position"))
        block = fitting.join(F.broadcast(following), ["source_no", "position"]).withColumnRenamed("gap", "room")
        found = materialise(_fill(block).filter("picked").select("source_no", "block", "doc_id", "size"), "fitting-documents")
        keys = found.select("source_no", "block", "doc_id")
        chosen = keys if chosen is None else chosen.unionByName(keys)
        if found.isEmpty():
            return chosen
        used = found.groupBy("source_no").agg(F.sum("size").alias("used"))
        gaps = gaps.join(used, "source_no", "left")
        gaps = materialise(gaps.select("source_no", (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap")), "open-room")


def plan_mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 250_000,
    shard_words: int = 4_000_000,
    seed: int = 17,
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken and the shards that draw it.

    ``size`` counts words, 0 for a null or empty text; ``taken`` is the size
    times the number of draws, which is at most ``max_repeats``. A source's
    taken words end just below its target. The plan depends on ids,
    sources, sizes and the seed alone, so a rerun gives the same mixture.
    Documents without a source form one source; rows that share an id are
    drawn together. An empty table gives no rows.
    """
    sizes = materialise(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    sources = materialise(source_targets(sizes, weights, share, max_repeats), "source-targets")
    words = sources.agg(F.sum("target")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1.0, words / shard_words))))

    blocks_of = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    placed = (
        sizes.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("block", F.pmod("order", blocks_of))
        .select("doc_id", "size", "source_no", "source_size", "target", "order", "block")
    )
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    before = F.coalesce(F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    blocks = (
        placed.groupBy("source_no", "block", "source_size", "target")
        .agg(F.sum("size").alias("words"))
        .withColumn("passes", passes)
        .withColumn("room", F.col("target") - F.col("passes") * F.col("source_size") - before)
        .withColumn("position", F.row_number().over(permuted) - 1)
        .withColumn("blocks", F.count("*").over(Window.partitionBy("source_no")))
        .withColumn("draws", F.col("passes") + ((F.col("room") > 0) & (F.col("words") > 0)).cast("long"))
        .withColumn("in_part", (F.col("room") > 0) & (F.col("room") < F.col("words")))
        .select("source_no", "block", "position", "blocks", "draws", "in_part", "room")
    )
    blocks = materialise(blocks, "source-blocks")
    quotas = shard_quotas(blocks.groupBy("source_no").agg(F.sum("draws").alias("quota")), depth, seed)
    tickets = quotas.filter("count > 0").select(
        "shard", "source_no", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("ticket")
    )
    drawn = (
        blocks.filter("draws > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1)))
        .withColumn("ticket", F.col("pass") * F.col("blocks") + F.col("position"))
        .join(tickets, ["source_no", "ticket"])
        .groupBy("source_no", "block")
        .agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("drawn"))
        .select("source_no", "block", F.col("drawn.shard").alias("shards"))
    )
    planned = placed.join(blocks.select("source_no", "block", "position", "in_part", "room"), ["source_no", "block"]).join(
        drawn, ["source_no", "block"], "left"
    )
    at_edge = F.col("in_part") & (F.col("size") > 0)
    whole = planned.filter(~at_edge).withColumn("picked", ~F.col("in_part"))
    edge = materialise(_fill(planned.filter(at_edge)), "edge-documents")
    used = F.coalesce(F.sum(F.when(F.col("picked"), F.col("size"))), F.lit(0))
    last = F.first(F.element_at("shards", -1)).alias("last_shard")
    open_room = materialise(edge.groupBy("source_no").agg((F.first("room") - used).alias("gap"), last), "open-room")
    rest = edge.filter("NOT picked").unionByName(whole.filter("room <= 0 AND size > 0")).dropna(subset=["doc_id"])
    rest = rest.groupBy("source_no", "block", "position", "order", "doc_id").agg(F.sum("size").alias("size"))
    added = _top_up(materialise(rest, "documents-left"), open_room.select("source_no", "gap"))
    added = added.join(open_room.select("source_no", "last_shard"), "source_no")

    drawn_before = F.coalesce("shards", F.array().cast("array<bigint>"))
    earlier = F.when(F.col("picked"), drawn_before).otherwise(F.slice("shards", 1, F.size("shards") - 1))
    more = F.when(F.col("last_shard").isNotNull() & ~(F.col("in_part") & F.col("picked")), F.array("last_shard"))
    return (
        whole.unionByName(edge)
        .join(added, ["source_no", "block", "doc_id"], "left")
        .withColumn("shards", F.concat(earlier, F.coalesce(more, F.array().cast("array<bigint>"))))
        .withColumn("taken", F.col("size") * F.size("shards"))
        .select("doc_id", "size", "source_size", "target", "taken", "shards")
    )


def mix_sources(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mixture itself: a document's row once for each draw, dealt by shard and shuffled within it."""
    plan = plan_mixture(docs, seed=seed, **settings).filter(F.size("shards") > 0)
    draws = plan.groupBy("doc_id").agg(F.first("shards").alias("_shards")).withColumnRenamed("doc_id", "_drawn_id")
    mixed = docs.join(draws, F.col("doc_id").eqNullSafe(F.col("_drawn_id")))
    return (
        mixed.select(*docs.columns, F.posexplode("_shards").alias("_pass", "_shard"))
        .repartition("_shard")
        .sortWithinPartitions("_shard", F.xxhash64(F.lit(seed), "_pass", "_shard", "doc_id"))
        .select(*docs.columns)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mixture takes, with its source's size and target."""
    return plan_mixture(read_table(spark, data_dir, "documents"))
