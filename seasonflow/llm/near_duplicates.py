"""Near-duplicate documents by weighted MinHash with darts.

A document is the bag of its five-word shingles; a shingle's weight is how often
it occurs. Darts fall on each unit of a shingle's weight at hashed ranks and
carry a hashed coordinate of the signature. They are the same in every document
that has the unit. A document keeps the earliest dart of each coordinate, and
only looks at ranks so low that a few darts per coordinate arrive: the cost is
that of its shingles plus a fixed number of darts. Two documents agree in a
coordinate with the probability of their weighted Jaccard similarity.

Bands of coordinates lead similar documents into common buckets. There each
document meets a few leaders of the bucket: first the one that shares buckets
with the most others, as the original of a group of edited copies does. One byte per coordinate tells which
pairs cannot be similar; the others are compared exactly, on the full texts.
Documents that are not yet in one class meet new leaders in further rounds, as
long as that pays.

Leaders join large groups cheaply, but can miss a pair among many documents that
are almost similar enough, such as pages of one template. So the buckets that
still hold several classes are then searched completely: blocks of their members
meet inside tasks, first by their bytes, and what these connect again by the full
texts. A task returns only as many links as it takes to connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonflow.llm.tables import materialise, read_table
from seasonflow.operators.components import connected_components

SHINGLE = 5
#: Texts with a similarity of 0.8 share one of 30 bands of 5 coordinates but for 7 in a million.
BANDS, ROWS = 30, 5
#: Darts thrown at a document for each coordinate. Where one stays empty, twice as many are thrown.
DARTS = 7.0
#: Leaders that every bucket draws in the rounds after the first.
LEADERS = 2
#: Leaders are drawn again as long as one in so many comparisons finds a link; the search of buckets finds the rest.
WORTHWHILE = 10
#: Up to so many ids are sent to all tasks to pick texts; beyond that the texts are joined by shuffling.
BROADCAST_IDS = 500_000
#: Words hashed at a time, which bounds a worker's memory.
BATCH_WORDS = 400_000
#: A block of documents that meet others in one task has about so many of them, or so many bytes of text.
BLOCK_DOCS, BLOCK_BYTES = 1000, 4_000_000
#: Cells of the tables that a task compares documents in.
CELLS = 4_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes) -> np.ndarray:
    """The hashes of a text's five-word windows; a shorter text has one shingle, an empty one none."""
    words = np.array([xxhash.xxh3_64_intdigest(word) for word in text.split()], dtype=np.uint64)
    if 0 < len(words) < SHINGLE:
        words = np.concatenate([words, np.zeros(SHINGLE - len(words), np.uint64)])
    count = max(0, len(words) - SHINGLE + 1)
    found = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        found = _mix(found + words[i : i + count])
    return found


def signatures(bags: list[np.ndarray], coordinates: int = BANDS * ROWS, darts: float = DARTS) -> np.ndarray:
    """One row of earliest darts for each bag of shingles, none of them empty."""
    sizes = np.array([len(bag) for bag in bags])
    row = np.repeat(np.arange(len(bags)), sizes)
    units = np.concatenate(bags)
    order = np.lexsort((units, row))
    units, row = units[order], row[order]
    # The n-th occurrence of a shingle is its n-th unit of weight.
    fresh = np.concatenate([[True], (units[1:] != units[:-1]) | (row[1:] != row[:-1])])
    places = np.arange(len(units))
    nth = places - np.maximum.accumulate(np.where(fresh, places, 0))
    units = _mix(units + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    horizon = (coordinates * darts / sizes)[row]
    earliest = np.full(len(bags) * coordinates, np.iinfo(np.uint64).max, np.uint64)
    rank = np.zeros(len(units))
    while len(units):
        units = _mix(units + np.uint64(0xD1B54A32D192ED03))
        rank = rank - np.log(((units >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
        near = rank <= horizon
        units, rank, row, horizon = units[near], rank[near], row[near], horizon[near]
        name = _mix(units)
        dart = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (name >> np.uint64(32))
        np.minimum.at(earliest, row * coordinates + (name % np.uint64(coordinates)).astype(np.int64), dart)
    earliest = earliest.reshape(len(bags), coordinates)
    short = np.flatnonzero((earliest == np.iinfo(np.uint64).max).any(axis=1))
    if len(short):
        earliest[short] = signatures([bags[i] for i in short], coordinates, 2 * darts)
    return earliest


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    for i in range(ROWS):
        keys = _mix(keys + signature[:, i::ROWS])
    return keys.view(np.int64)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    bags: list[np.ndarray] = []
    copies: list[bytes] = []

    def batch() -> pa.RecordBatch:
        signed = signatures(bags)
        keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(signed).ravel()), BANDS)
        sketches = pa.array([row.tobytes() for row in (signed & np.uint64(0xFF)).astype(np.uint8)], pa.binary())
        columns = [pa.array(ids, pa.int64()), pa.array(copies, pa.binary()), keys.cast(pa.list_(pa.int64())), sketches]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "bands", "sketch"])

    held = 0
    for given in batches:
        for doc_id, text in zip(given["doc_id"], given["text"], strict=True):
            content = text.as_py()
            bag = shingles(content)
            if not len(bag):
                continue
            ids.append(doc_id.as_py())
            bags.append(bag)
            copies.append(xxhash.xxh3_128_digest(b" ".join(content.split())))
            held += len(bag)
            if held >= BATCH_WORDS:
                yield batch()
                ids, bags, copies, held = [], [], [], 0
    if ids:
        yield batch()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The weighted Jaccard similarity of two bags of shingles."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = int(np.minimum(n[i], m[j]).sum())
    return common / max(1, len(a) + len(b) - common)


@F.pandas_udf(T.DoubleType())
def _sketch_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of coordinates whose bytes agree."""
    a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(len(side), BANDS * ROWS) for side in (left, right))
    return pd.Series((a == b).mean(axis=1))


@F.pandas_udf(T.DoubleType())
def _text_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([similarity(shingles(a), shingles(b)) for a, b in zip(left, right, strict=True)], dtype="float64")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each bag on the left has in common with each on the right, repeated ones counted."""
    bags = left + right
    row = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    units = np.concatenate(bags)
    order = np.lexsort((row, units))
    units, row = units[order], row[order]
    places = np.arange(len(units))
    fresh = np.concatenate([[True], (units[1:] != units[:-1]) | (row[1:] != row[:-1])])
    nth = places - np.maximum.accumulate(np.where(fresh, places, 0))
    order = np.lexsort((nth, units))
    units, row, nth = units[order], row[order], nth[order]
    column = np.cumsum(np.concatenate([[False], (units[1:] != units[:-1]) | (nth[1:] != nth[:-1])]))
    several = np.bincount(column)[column] > 1
    row, column = row[several], np.unique(column[several], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)))
    width = max(1, CELLS // len(bags))
    for start in range(0, column[-1] + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(bags), min(width, column[-1] + 1 - start)), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        common += has[: len(left)] @ has[len(left) :].T
    return common


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many coordinates each sketch on the left agrees with each on the right."""
    rows = max(1, CELLS // right.size)
    strips = [left[i : i + rows].T[:, :, None] == right.T[:, None, :] for i in range(0, len(left), rows)]
    return np.concatenate([strip.sum(axis=0, dtype=np.uint8) for strip in strips])


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Marked (row, column) pairs that connect all that the marked pairs connect, fewer than rows and columns."""
    rows, columns = similar.any(axis=1), similar.any(axis=0)
    links = []
    for start in np.flatnonzero(rows):
        reached = [start] if rows[start] else []  # else an earlier start has reached it
        rows[start] = False
        while reached:
            i = reached.pop()
            for j in np.flatnonzero(similar[i] & columns):
                columns[j] = False
                links.append((i, j))
                for other in np.flatnonzero(similar[:, j] & rows):
                    rows[other] = False
                    links.append((other, j))
                    reached.append(other)
    return links


def _beside(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with a column of both documents as ``of_a`` and ``of_b``."""
    for side in "ab":
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), F.col(column).alias(f"of_{side}")), side)
    return pairs


def _least(threshold: float) -> float:
    """The threshold less five standard deviations of what the sketches of such a pair agree in."""
    return threshold - 5 * (threshold * (1 - threshold) / (BANDS * ROWS)) ** 0.5


def _picked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the wanted documents, without shuffling all texts unless very many are wanted."""
    few = wanted.count() <= BROADCAST_IDS
    return materialise(texts.join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi"), "compared-texts")


def _similar(pairs: DataFrame, signed: DataFrame, texts: DataFrame, threshold: float) -> tuple[DataFrame, int]:
    """The pairs (a, b) of documents whose texts are similar enough, and how many were compared to find them."""
    likely = _beside(pairs, signed, "sketch").filter(_sketch_similarity("of_a", "of_b") >= _least(threshold)).select("a", "b")
    likely = materialise(likely, "likely-pairs")
    picked = _picked(texts, likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    similar = _beside(likely, picked, "text").filter(_text_similarity("of_a", "of_b") >= threshold)
    return materialise(similar.select("a", "b").distinct(), "similar-pairs"), likely.count()


def _new_pairs(members: DataFrame, classes: DataFrame, draw: int) -> DataFrame:
    """Documents beside leaders of their buckets, where their classes differ.

    In the first draw a document meets one leader: of all its buckets' leaders
    the one that meets the most others.
    """
    placed = members.join(classes, "doc_id")
    if draw == 0:
        leaders = placed.groupBy("bucket").agg(F.min(F.struct(-F.col("met"), "doc_id", "class_id")).alias("leader"))
        met = placed.join(leaders, "bucket").groupBy("doc_id", "class_id").agg(F.min("leader").alias("leader"))
    else:
        order = [F.xxhash64(F.lit(draw * LEADERS + i), "bucket", "doc_id") for i in range(LEADERS)]
        chosen = [F.min_by(F.struct("doc_id", "class_id"), rank) for rank in order]
        leaders = placed.groupBy("bucket").agg(F.array(*chosen).alias("leaders"))
        others = F.filter("leaders", lambda leader: leader.class_id != F.col("class_id"))
        met = placed.join(leaders, "bucket").select("doc_id", "class_id", F.explode(others).alias("leader"))
    return (
        met.filter("class_id <> leader.class_id")
        .select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b"))
        .distinct()
    )


def _merged(classes: DataFrame, found: DataFrame) -> DataFrame:
    """The classes after joining those that the found pairs (a, b) link."""
    links = found
    for side in "ab":
        links = links.join(classes.select(F.col("doc_id").alias(side), F.col("class_id").alias(f"class_{side}")), side)
    joined = connected_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    joined = joined.withColumnRenamed("node", "class_id")
    return materialise(
        classes.join(joined, "class_id", "left").select(
            "doc_id", F.coalesce("component", "class_id").alias("class_id"), "met"
        ),
        "duplicate-classes",
    )


def _block_links(threshold: float):
    """Finds links (a, b) between the classes of two blocks, by the texts where they are given, else by the sketches."""

    def between(left: pa.StructArray, right: pa.StructArray) -> list[tuple[int, int]]:
        sides = (left, right)
        ids, classes = ([side.field(name).to_numpy() for side in sides] for name in ("doc_id", "class_id"))
        a, b = (np.frombuffer(b"".join(side.field("sketch").to_pylist()), np.uint8).reshape(len(side), -1) for side in sides)
        similar = (_agreeing(a, b) >= _least(threshold) * BANDS * ROWS) & (classes[0][:, None] != classes[1])
        if similar.any() and not left.field("text").null_count:
            rows, columns = np.flatnonzero(similar.any(axis=1)), np.flatnonzero(similar.any(axis=0))
            bags = [
                [shingles(text) for text in side.field("text").take(pa.array(picked)).to_pylist()]
                for side, picked in zip(sides, (rows, columns), strict=True)
            ]
            common = common_shingles(*bags)
            every = np.add.outer(*([len(bag) for bag in side] for side in bags)) - common
            similar[np.ix_(rows, columns)] &= common / np.maximum(1, every) >= threshold
        return [(ids[0][i], ids[1][j]) for i, j in spanning_links(similar)]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for a, b in zip(batch["left"], batch["right"], strict=True) for x in between(a.values, b.values)]
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return links


def _linked_in_buckets(members: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all similar members (bucket, doc_id, class_id, load) of a bucket whose classes differ.

    ``documents`` has the sketches and texts. A block's load is about 1. A class
    that fills blocks has its own, which do not meet each other.
    """
    shares = members.groupBy("bucket", "class_id").agg(F.sum("load").alias("share"))
    mixed = F.sum(F.when(F.col("share") < 1, F.col("share")))
    several = shares.groupBy("bucket").agg(F.count("*").alias("classes"), mixed.alias("mixed")).filter("classes > 1")
    full = F.col("share") >= 1
    dealt = shares.join(several, "bucket").select(
        "bucket",
        "class_id",
        F.when(full, F.col("class_id").cast("string")).otherwise("").alias("owner"),
        F.ceil(F.when(full, F.col("share")).otherwise(F.col("mixed"))).alias("parts"),
    )
    blocks = (
        members.join(dealt, ["bucket", "class_id"])
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        .join(documents, "doc_id")
        .groupBy("bucket", "owner", "part")
        .agg(F.collect_list(F.struct("doc_id", "class_id", "sketch", "text")).alias("docs"))
    )
    blocks = materialise(blocks, "document-blocks")
    key = ["owner", "part"]
    names = blocks.select("bucket", F.struct(*key).alias("one"))
    meeting = names.join(names.withColumnRenamed("one", "other"), "bucket").filter(
        "one < other AND (one.owner <> other.owner OR one.owner = '')"
    )
    for name, side in (("one", "left"), ("other", "right")):
        meeting = meeting.join(blocks.select("bucket", F.struct(*key).alias(name), F.col("docs").alias(side)), ["bucket", name])
    inside = blocks.filter("owner = ''").select(F.col("docs").alias("left"), F.col("docs").alias("right"))
    links = inside.unionByName(meeting.select("left", "right")).mapInArrow(_block_links(threshold), "a long, b long")
    return materialise(links.distinct(), "block-links")


def _missed(members: DataFrame, classes: DataFrame, signed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all documents of shared buckets that are similar, but not yet in one class."""
    classes = classes.select("doc_id", "class_id")
    sketches = signed.select("doc_id", "sketch")
    placed = members.distinct().join(classes, "doc_id").withColumn("load", F.lit(1 / BLOCK_DOCS))
    likely = _linked_in_buckets(placed, sketches.withColumn("text", F.lit(None).cast("binary")), threshold)
    groups = connected_components(likely).select(F.col("component").alias("bucket"), F.col("node").alias("doc_id"))
    groups = materialise(groups, "likely-groups")
    held = _picked(texts, groups.select("doc_id"))
    documents = materialise(groups.join(held, "doc_id").join(sketches, "doc_id"), "likely-texts")
    load = F.lit(1 / BLOCK_DOCS) + F.sum(F.octet_length("text")) / BLOCK_BYTES
    groups = documents.groupBy("bucket", "doc_id").agg(load.alias("load")).join(classes, "doc_id")
    return _linked_in_buckets(groups, documents.select("doc_id", "sketch", "text"), threshold)


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and class_id, one row per distinct ``doc_id``: the smallest id among its direct and indirect duplicates.

    Texts of the same words are duplicates whatever white space lies between
    them. A document without words, or with a null text, is in a class of its
    own. Rows that share an id count as one document with all their texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna()
    signed = texts.mapInArrow(_banded, "doc_id long, copy binary, bands array<bigint>, sketch binary")
    signed = materialise(signed, "signatures")
    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("first"))
    copies = signed.select("doc_id", "copy").join(firsts, "copy").select("doc_id", "first")
    copies = materialise(copies, "exact-copies")

    single = signed.join(copies.filter("doc_id > first"), "doc_id", "left_anti")
    members = single.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("met"))
    members = materialise(members.join(shared.filter("low < high").select("bucket", "met"), "bucket"), "shared-buckets")
    # A document whose id has several texts links the copies of them all.
    repeated = copies.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).filter("a < b")
    classes = copies.select(F.col("first").alias("doc_id"), F.col("first").alias("class_id")).distinct()
    classes = classes.join(members.groupBy("doc_id").agg(F.sum("met").alias("met")), "doc_id", "left")
    members = members.select("doc_id", "bucket")
    classes = _merged(classes, repeated.select("a", "b")) if not repeated.isEmpty() else materialise(classes, "classes")
    draw, worthwhile = 0, True
    while worthwhile:
        found, compared = _similar(_new_pairs(members, classes, draw), signed, texts, threshold)
        links = found.count()
        if links:
            classes = _merged(classes, found)
        draw, worthwhile = draw + 1, links and links * WORTHWHILE >= compared
    if not (found := _missed(members, classes, signed, texts, threshold)).isEmpty():
        classes = _merged(classes, found)
    placed = copies.join(classes.select(F.col("doc_id").alias("first"), "class_id"), "first")
    placed = placed.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    ids = docs.select(F.col("doc_id").cast("long")).distinct()
    return ids.join(placed, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that give their near-duplicate class its name."""
    others = near_duplicate_classes(docs).filter("doc_id <> class_id").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(others, F.col("doc_id") == F.col("_copy_id"), "left_anti")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
