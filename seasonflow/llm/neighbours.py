"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve orders the vectors by the Hilbert index of a random projection with
a random shift, so vectors that one curve tears apart are close on another. The
order is cut into ranges of equal size. A query meets the vectors of its own
range and of the neighbouring ones on every curve. Their distances are computed
on the original vectors, and the nearest over all curves win.

In many dimensions true neighbours are hardly closer than the rest. A range is
therefore a fixed share of the vectors, not a fixed number: recall stays the
same as a table grows, and a query's work grows with the table. Ranges are split
by id into parts of bounded size, so no task holds more than a few thousand
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.llm.tables import materialise, read_table

CURVES, RANGES = 8, 16
#: Dimensions of a curve and bits for each.
DIMENSIONS, BITS = 4, 12
PART_ROWS = 4096
#: Small tables have fewer ranges, so that each holds at least so many vectors.
LEAST_ROWS = 64
SEED = 11


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of non-negative cell numbers on the Hilbert curve through all cells."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(upper, lower, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = (index << 1) | ((x[axis] >> bit) & 1)
    return index


def _projection(size: int) -> tuple[np.ndarray, np.ndarray]:
    """For all curves side by side: the directions to project on and the shifts."""
    rng = np.random.default_rng(SEED)
    across = [np.linalg.qr(rng.normal(size=(max(size, DIMENSIONS), DIMENSIONS)))[0][:size] for _ in range(CURVES)]
    return np.hstack(across), rng.random(CURVES * DIMENSIONS)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(kind))


def _with_keys(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors with their index on each curve as the array ``keys``."""
    directions, shifts = _projection(size)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = _lists(_matrix(batch["vector"], size) @ directions, pa.float64())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], along], ["vec_id", "vector", "along"])

    projected = vectors.mapInArrow(project, "vec_id long, vector array<double>, along array<double>")
    projected = materialise(projected, "projected-vectors")
    # Outliers lie in the outermost cells and don't coarsen the others.
    ends = [F.percentile_approx(F.col("along")[i], [0.005, 0.995]) for i in range(CURVES * DIMENSIONS)]
    low, high = np.array(projected.agg(*ends).first(), dtype=np.float64).T
    width = np.maximum(high - low, 1e-300)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The data fill half of each axis; the shift moves them along it.
            place = np.clip((_matrix(batch["along"], CURVES * DIMENSIONS) - low) / width, 0, 1) / 2 + shifts / 2
            cells = (place * ((1 << BITS) - 1)).astype(np.int64).reshape(-1, CURVES, DIMENSIONS)
            keys = np.stack([hilbert_index(cells[:, c], BITS) for c in range(CURVES)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], _lists(keys, pa.int64())], ["vec_id", "vector", "keys"]
            )

    return materialise(
        projected.mapInArrow(index, "vec_id long, vector array<double>, keys array<bigint>"), "vectors-on-curves"
    )


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, int, int]:
    """(vec_id, vector) of the vectors that can be compared, their length and their number.

    Null and zero vectors and those with null or non-finite components are left
    out, and so are vectors of another length than most have.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"), finite.alias("finite"))
    held = held.filter(F.col("finite") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    sizes = held.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = sizes or (0, 0)
    return held.filter(F.size("vector") == size).select("vec_id", "vector"), size, rows


def nearest_neighbours(embeddings: DataFrame, query_ids, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query.

    ``query_ids`` is a condition that the queries' rows of ``embeddings`` meet.
    The score is the Euclidean distance, nearest first and ties by vec_id. A
    query's own row is no neighbour. There are fewer than ``k`` only where there
    are no more vectors: queries whose ranges hold too few are compared with all.
    Without usable vectors the result is empty.
    """
    spark = embeddings.sparkSession
    vectors, size, rows = usable_vectors(embeddings)
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    keyed = _with_keys(vectors, size)
    # Of equal vectors only those with the smallest ids can be among the nearest.
    first = Window.partitionBy("vector").orderBy("vec_id")
    kept = vectors.distinct().withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= k + 1)
    kept = materialise(kept.select("vec_id", "nth"), "first-of-equal-vectors")
    # Each different vector counts once, so a common one doesn't fill the ranges.
    different = keyed.join(kept.filter("nth = 1"), "vec_id", "left_semi")
    count = max(2, min(RANGES, kept.filter("nth = 1").count() // LEAST_ROWS))
    shares = [i / count for i in range(1, count)]
    bounds = different.agg(*[F.percentile_approx(F.col("keys")[c], shares) for c in range(CURVES)]).first()
    parts = -(-rows // (count * PART_ROWS))
    below = F.zip_with(F.lit([list(cuts) for cuts in bounds]), "keys", lambda cuts, key: F.filter(cuts, lambda c: c < key))
    placed = keyed.select("vec_id", "vector", F.posexplode(F.transform(below, F.size)).alias("curve", "range"))

    stored = placed.join(kept.select("vec_id").distinct(), "vec_id", "left_semi").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    )
    near = F.sequence(F.greatest(F.col("range") - 1, F.lit(0)), F.least(F.col("range") + 1, F.lit(count - 1)))
    queries = placed.filter(query_ids).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("point"), F.col("curve").alias("on"), near.alias("near")
    )

    def nearest(queries: pa.Table, others: pa.Table) -> pa.Table:
        ids, found = others["vec_id"].to_numpy(), []
        matrix = _matrix(others["vector"], size)
        for query, point in zip(queries["query_id"].to_pylist(), _matrix(queries["point"], size), strict=True):
            scores = np.sqrt(((matrix - point) ** 2).sum(axis=1))
            scores[ids == query] = np.inf
            best = np.lexsort((ids, scores))[:k] if len(ids) <= 4 * k else _smallest(scores, ids, k)
            found += [(query, int(ids[i]), float(scores[i])) for i in best if scores[i] < np.inf]
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    def search(asked: DataFrame) -> DataFrame:
        """The ``k`` nearest of all vectors in the ranges that each query asks."""
        dealt = asked.withColumn("near", F.explode("near")).withColumn("of", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        found = (
            dealt.groupBy("on", "near", "of")
            .cogroup(stored.groupBy("curve", "range", "part"))
            .applyInArrow(nearest, "query_id long, vec_id long, score double")
            .distinct()
        )
        ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)

    found = materialise(search(queries), "neighbours-in-ranges")
    full = found.filter(F.col("rank") == min(k, rows - 1)).select("query_id")
    few = queries.filter("on = 0").join(full, "query_id", "left_anti")
    if rows > 1 and not few.isEmpty():  # their ranges hold too few vectors, so they ask them all
        every = search(few.withColumn("near", F.sequence(F.lit(0), F.lit(count - 1))))
        found = found.join(few, "query_id", "left_anti").unionByName(every)
    return found.select("query_id", "rank", "vec_id", "score")


def _smallest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` smallest scores, ties by id."""
    near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
    return near[np.lexsort((ids[near], scores[near]))[:k]]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
